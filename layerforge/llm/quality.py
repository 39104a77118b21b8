"""A quality score for whole texts from a sparse ensemble of rules.

Statistics of each text (lengths, shares of character classes, repetition) are
plain column expressions. A random forest over labelled rows supplies
candidate rules: every path from a root to a node is a conjunction of bounds on
statistics. A lasso logistic regression keeps few of them and weighs them, and
the result is compiled back into one column expression, so scoring runs no
model code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.llm.common import keep, read_table
from layerforge.llm.language import held_out

Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", bound), all of which hold

# Sizes, repetition, and shares of characters.
STATISTICS = (
    "chars", "words", "word_length", "distinct_words", "distinct_lines", "line_length",
    "upper", "digits", "symbols", "marks", "ascii_letters",
)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text and with STATISTICS; a null text counts as empty (all zero)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.drop(*[c for c in STATISTICS if c != text]).select(
        *[c for c in docs.columns if c != text and c not in STATISTICS],
        whole.alias("_text"),
        F.length(whole).alias("_n"),
        F.array_remove(F.split(whole, r"\s+"), "").alias("_words"),
        F.array_remove(F.split(whole, r"\n+"), "").alias("_lines"),
    )

    def share(pattern: str) -> Column:
        left = F.length(F.regexp_replace("_text", pattern, ""))
        return F.when(F.col("_n") > 0, 1 - left / F.col("_n")).otherwise(0.0)

    def ratio(top: Column, bottom: Column) -> Column:
        return F.when(bottom > 0, top / bottom).otherwise(0.0)

    n_words, n_lines = F.size("_words"), F.size("_lines")
    return split.select(
        *[c for c in split.columns if c not in ("_text", "_n", "_words", "_lines")],
        F.col("_n").cast("double").alias("chars"),
        n_words.cast("double").alias("words"),
        ratio(F.col("_n"), n_words).alias("word_length"),
        ratio(F.size(F.array_distinct("_words")), n_words).alias("distinct_words"),
        ratio(F.size(F.array_distinct("_lines")), n_lines).alias("distinct_lines"),
        ratio(F.col("_n"), n_lines).alias("line_length"),
        share(r"\p{Lu}+").alias("upper"),
        share(r"[0-9]+").alias("digits"),
        share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]+").alias("symbols"),
        share(r"[.,;:!?'\"()-]+").alias("marks"),
        share(r"[A-Za-z]+").alias("ascii_letters"),
    )


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over statistics, with the intercept of their logistic sum."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1, from columns named as the statistics."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether every bound of the rule holds."""
    out = F.lit(True)
    for name, sign, bound in rule:
        out = out & ((F.col(name) <= bound) if sign == "<=" else (F.col(name) > bound))
    return out


def tree_rules(description: str, names: tuple[str, ...]) -> list[Rule]:
    """The conjunction at every node below the root of a fitted tree, from its printed form."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.append(_tightest([p[1] for p in path]))
    return rules


def _tightest(bounds: list[tuple[str, str, float]]) -> Rule:
    """One bound per statistic and side: the narrowest."""
    kept: dict[tuple[str, str], float] = {}
    for name, sign, bound in bounds:
        pick = min if sign == "<=" else max
        kept[name, sign] = pick(bound, kept.get((name, sign), bound))
    return tuple(sorted((name, sign, bound) for (name, sign), bound in kept.items()))


def fit_rules(labelled: DataFrame, label: str, names: tuple[str, ...] = STATISTICS, trees: int = 24, depth: int = 4, penalty: float = 0.001) -> RuleModel:
    """Fit on rows holding the statistics and ``label`` (0 or 1; other labels take no part).

    With one label only, or none, the model is its smoothed share and has no rules.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(*names, F.col(label).cast("double").alias("_label"))
    n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if ones in (0, n):
        share = (ones + 1) / (n + 2)
        return RuleModel((), math.log(share / (1 - share)))
    forest = RandomForestClassifier(
        featuresCol="_x", labelCol="_label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, maxBins=64, subsamplingRate=0.7, seed=7
    ).fit(VectorAssembler(inputCols=list(names), outputCol="_x").transform(rows))
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree.toDebugString, names)})
    if not rules:
        share = ones / n
        return RuleModel((), math.log(share / (1 - share)))
    flags = rows.select("_label", F.array(*[holds(r).cast("double") for r in rules]).alias("_flags"))
    lasso = LogisticRegression(featuresCol="_x", labelCol="_label", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    fitted = lasso.fit(flags.select("_label", array_to_vector("_flags").alias("_x")))
    weighed = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w]
    return RuleModel(tuple(weighed), float(fitted.intercept))


def document_quality(spark: SparkSession, tables_dir: str, most_labelled: int = 50_000) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out fifth.

    Rules are fitted on about ``most_labelled`` labelled documents, chosen by a
    hash of their id; statistics and scores cover every document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    statistics = keep(text_statistics(docs), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").where("quality is not null and doc_id is not null").where(~held_out("doc_id", 5, 0))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most_labelled / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = fit_rules(keep(statistics.join(drawn, "doc_id"), "labelled"), "quality")
    scored = statistics.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), model.score().alias("score"))
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))
