"""Judging URLs by host and path rules, and by rules mined from labelled URLs.

Given rules decide where one fits: the longest wins. For the other URLs,
frequent-pattern mining over the tokens of labelled URLs finds combinations
that foretell a bad label; those with enough support and confidence block every
URL that holds all their tokens. Tokens that are such a rule on their own take no
further part, and tokens that always occur together count as one, as longer
combinations of them could only repeat the verdict. An index from each rule's
rarest token to the rule finds the candidates. Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.llm.common import keep, read_table

# verdict, host, path
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_BAD = "label:bad"


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of the host and of the path, marked as such; numbers take no part."""
    words = lambda text, mark: F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: ~w.rlike(r"^[0-9]*$")), lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


@dataclass(frozen=True)
class MinedRules:
    """``rules``: names (all must be there) and name (the rarest of them); ``names``: the name that stands for each token."""

    rules: DataFrame
    names: DataFrame


def mine_rules(labelled: DataFrame, confidence: float = 0.7, least_rows: int = 30) -> MinedRules:
    """Token combinations that foretell a bad URL.

    ``labelled``: tokens (array) and bad (boolean). A rule is borne out by at
    least ``confidence`` of its URLs, more than by all URLs, and ``least_rows``
    bad URLs hold it, however many other URLs there are.
    """
    rows = labelled.where("tokens is not null and bad is not null").select("tokens", "bad", F.monotonically_increasing_id().alias("row"))
    rows = keep(rows, "url-labels")
    n, bad = rows.agg(F.count("*"), F.coalesce(F.count_if("bad"), F.lit(0))).first()
    held = rows.select("row", "bad", F.explode("tokens").alias("token")).distinct()
    where = F.struct(*[F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(38,0)")) for seed in (1, 2)])  # tokens of the same rows have the same sums
    tokens = held.groupBy("token").agg(F.count("*").alias("freq"), F.count_if("bad").alias("bad"), where.alias("where")).where(F.col("bad") >= least_rows)
    tokens = keep(tokens.groupBy("where").agg(F.min("token").alias("name"), F.collect_list("token").alias("tokens"), F.first("freq").alias("freq"), F.first("bad").alias("bad")).drop("where"), "url-tokens")
    sure = (F.col("bad") >= F.col("freq") * confidence) & (F.col("bad") * n > F.col("freq") * bad)
    alone = tokens.where(sure).select(F.array("name").alias("names"), "name")
    names = tokens.select(F.explode("tokens").alias("token"), "name")
    open_names = tokens.where(~sure).select(F.explode("tokens").alias("token"), "name")
    items = held.join(open_names, "token").groupBy("row").agg(F.collect_set("name").alias("items"), F.first("bad").alias("bad"))
    items = items.select(F.when(F.col("bad"), F.array_append("items", _BAD)).otherwise(F.col("items")).alias("items"))
    items = keep(items, "url-items")
    m = items.count()
    if not m:
        return MinedRules(keep(alone, "url-rules"), names)
    # half a row less, as the miner rounds its least count up
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, (least_rows - 0.5) / m), minConfidence=confidence).fit(items)
    rules = mined.associationRules.where((F.col("consequent")[0] == _BAD) & (F.size("antecedent") > 1) & (F.col("confidence") * n > bad)).select("antecedent")
    rarest = rules.select("antecedent", F.explode("antecedent").alias("name")).join(tokens.select("name", "freq"), "name")
    longer = rarest.groupBy("antecedent").agg(F.min_by("name", F.struct("freq", "name")).alias("name")).select(F.col("antecedent").alias("names"), "name")
    return MinedRules(keep(alone.unionByName(longer), "url-rules"), names)


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]], mined: MinedRules, url: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict in place of columns of these names.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's. The longest (host and path) wins, ties by text. Where none fits,
    ``rule`` is null and the mined rules decide. Null URLs and those without
    ``://`` have an empty host and path. Repeated rows each stay.
    """
    host, path = url_host_and_path(F.col(url))
    rows = urls.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url]).withColumns({"_host": host, "_path": path})
    places = rows.select("_host", "_path").distinct().select("*", url_tokens(F.col("_host"), F.col("_path")).alias("_tokens"))
    labels = F.split("_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    given = F.array(*[F.struct(F.lit(h).alias("on"), F.lit(p).alias("under"), F.lit(v).alias("says")) for v, h, p in rules])
    given = urls.sparkSession.range(1).select(F.inline(given)) if rules else urls.sparkSession.range(0).selectExpr("'' on", "'' under", "'' says")
    fits = places.select("_host", "_path", F.explode(parents).alias("on")).join(given, "on").where(F.col("_path").startswith(F.col("under")))
    name = F.concat("on", "under")
    longest = fits.groupBy("_host", "_path").agg(F.max(F.struct(F.length(name).alias("n"), name.alias("rule"), "says")).alias("best"))
    named = places.select("_host", "_path", F.explode("_tokens").alias("token")).join(mined.names, "token")
    named = named.groupBy("_host", "_path").agg(F.collect_set("name").alias("_names")).withColumn("name", F.explode("_names"))
    found = named.join(mined.rules, "name")
    blocked = found.where(F.size(F.array_except("names", "_names")) == 0).select("_host", "_path").distinct().withColumn("_mined", F.lit("block"))
    verdicts = places.select("_host", "_path").join(longest, ["_host", "_path"], "left").join(blocked, ["_host", "_path"], "left")
    out = rows.join(verdicts, ["_host", "_path"])
    return out.select(
        *[c for c in rows.columns if c not in ("_host", "_path")],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.says", "_mined", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged; rules are mined from the labels of the documents that the URLs name.

    The first number that follows a slash in the URL is that of its document. A document of low quality
    or with toxic text makes a URL bad.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").where("doc_id is not null").groupBy("doc_id")
    labels = labels.agg(F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
    host, path = url_host_and_path(F.col("url"))
    named = pages.select(url_tokens(host, path).alias("tokens"), F.expr("try_cast(regexp_extract(url, '/([0-9]+)', 1) as bigint)").alias("doc_id"))
    return judge_urls(pages, RULES, mine_rules(named.join(labels, "doc_id").select("tokens", "bad"))).select("page_id", "host", "path", "rule", "verdict")
