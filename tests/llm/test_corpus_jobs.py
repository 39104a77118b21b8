"""Corpus jobs against brute force, round trips and held-out rows, on small tables built here.

All texts are made up for the tests, repeated and corrupted passages included.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from layerforge.llm import fingerprints, language, mixing, packing, quality, search, simhash, substrings, token_files, url_filter
from layerforge.llm.common import shared_path
from layerforge.llm.tokens import Encoder, read_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, language string, kept string"


def _words(seed: int, n: int, syllables: str = "ba de fi go lu mor nes tip") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, blanks, one long text, and columns named like outputs."""
    shared = _words(1, 60)
    texts = [_words(10 + i, 40 + i) for i in range(20)]
    texts += [texts[0], texts[1] + " end", f"{_words(50, 9)} {shared} {_words(51, 9)}", f"{_words(52, 5)}\n{shared}", None, "", "   ", "é" * 700, "7 7 7", _words(60, 9000)]
    rows = [(i, t, "aa" if i % 7 else None, [None, "s1", "s2", ""][i % 4], None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_languages_of_spans_and_odd_texts(spark):
    greek, latin, other = "αβγδ εζη θικλ", "bade figo lumor", "xyqu wyxx kywq"
    rows = [(t * 3, x) for t, x in ((greek, "el"), (latin, "la"), (other, "xx")) for _ in range(5)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "la"), ("abc", None)], "text string, lang string"))
    asked = [latin * 4 + " " + greek * 2, other, None, "", "12 !?", greek]
    out = language.identify_languages(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(asked)], "id int, text string, language string"), model)
    found = {r["id"]: r for r in out.collect()}
    assert [found[i]["language"] for i in range(6)] == ["la", "xx", "und", "und", "und", "el"]
    assert [s["language"] for s in found[0]["language_spans"]] == ["la", "el"]
    assert asked[0][found[0]["language_spans"][1]["start"] :].startswith("αβγδ")
    nothing = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["language"] for r in language.identify_languages(out.select("id", "text"), nothing).collect()} == {"und"}


def test_more_languages_than_a_byte_counts(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda k: (letters[k % 26] + letters[k // 26 % 26] + letters[(k * 7 + 3) % 26]) * 2
    rows = [(" ".join([word(k)] * 9), f"l{k:03d}") for k in range(300)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 300
    long = " ".join([word(299)] * 10_000)
    found = language.identify_languages(spark.createDataFrame([*rows, (long, "l299")], "text string, lang string"), model).collect()
    assert all(r["language"] == r["lang"] and len(r["language_spans"]) == 1 for r in found)


def test_long_texts_are_labelled_as_a_whole():
    draw = np.random.default_rng(8)
    text_of = np.repeat([0, 1, 3, 4], [3000, 1, 700, 2500])
    spoken = np.repeat(draw.integers(0, 3, 400), 16)[: len(text_of)]
    for noise in (1.0, 4.0, 9.0):
        scores = draw.normal(size=(len(text_of), 3)) * noise
        scores[np.arange(len(text_of)), spoken] += 3.0
        scores -= scores.max(1)[:, None]
        whole = language.label_words(scores, np.array([0, 3000, 3001, 3701, 6201]), 10.0)
        runs = language.independent_runs(cut := scores.copy(), text_of, 10.0, length=50)
        assert len(runs) > 40
        assert np.array_equal(language.label_words(cut, runs, 10.0), whole)


def test_labels_are_the_best_path():
    draw = np.random.default_rng(5)
    scores, runs = draw.normal(size=(9, 3)) * 3, np.array([0, 2, 7, 9])
    got = language.label_words(scores, runs, 2.0)
    for a, b in zip(runs, runs[1:]):
        cost = lambda path: sum(scores[a + i, x] for i, x in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
        best = max(cost([i // 3**k % 3 for k in range(b - a)]) for i in range(3 ** (b - a)))
        assert cost(list(got[a:b])) == pytest.approx(best)


def test_quality_rules_separate_held_out_texts(spark):
    rows = [(i, _words(i, 30) if i % 2 else " ".join(["LOUD!!"] * (i % 30 + 1)), i % 2) for i in range(400)]
    table = quality.text_statistics(spark.createDataFrame(rows, "id int, text string, label int"))
    model = quality.fit_rules(table.where("id % 5 > 0"), "label")
    got = table.where("id % 5 = 0").select("label", model.score().alias("s")).collect()
    assert all((r["s"] > 0.5) == bool(r["label"]) for r in got) and all(0 <= r["s"] <= 1 for r in got)
    one_label = quality.fit_rules(table.where("label = 1"), "label")
    odd = quality.text_statistics(spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string"))
    assert one_label.rules == () and all(0.9 < r[0] <= 1 for r in odd.select(one_label.score()).collect())


def test_top_k_with_ties_and_large_values(spark):
    draw = np.random.default_rng(2)
    for scale in (3, 2**20):
        vectors = draw.integers(-scale, scale, size=(300, 4)) if scale > 3 else draw.integers(-1, 2, size=(300, 4))
        rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(None, [1, 1, 1, 1]), (900, None), (901, [1, None, 1, 1])]
        table = spark.createDataFrame(rows, "id long, vector array<long>")
        got = search.top_k(table.where("id % 50 = 0"), table, 5, block=40).collect()
        want = []
        for q in range(0, 300, 50):
            scores = vectors @ vectors[q]
            want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate([i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5])]
        assert sorted(map(tuple, got)) == want


def test_bit_planes_find_the_links_of_brute_force():
    draw = np.random.default_rng(4)
    seeds = draw.integers(0, 2**63, size=40, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds, *(seeds ^ (np.uint64(1) << draw.integers(0, 64, 40).astype(np.uint64)) for _ in range(5))]))
    draw.shuffle(prints)
    for radius in (0, 1, 2, 3):
        starts = np.array([0, 1, 70, len(prints) - 2])
        a, b = simhash.links_within(prints, starts, radius)
        got = simhash.forest(len(prints), a, b)
        pairs = [(i, j) for s, e in zip(starts, [*starts[1:], len(prints)]) for i in range(s, e) for j in range(i + 1, e) if int(prints[i] ^ prints[j]).bit_count() <= radius]
        want = simhash.forest(len(prints), *np.array(pairs, dtype=int).reshape(-1, 2).T)
        assert np.array_equal(np.stack(got), np.stack(want))


def test_near_duplicates_of_odd_rows(spark, docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert found[20] == 0 and found[25] == found[26] == found[24] == 24 and found[5] == 5 and len(found) == docs.count()
    repeated = docs.unionByName(docs.where("doc_id < 3"))
    kept = [r["doc_id"] for r in simhash.one_of_each_group(repeated).collect()]
    assert len(kept) == len(set(kept)) and not {20, 25} & set(kept) and set(range(20)) <= set(kept)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text, near, other = _words(70, 80), _words(70, 80) + " end", _words(71, 80)
    rows = [(None, text), (None, text), (7, near), (7, other), (None, _words(72, 80)), (7, other), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(docs, 3, 64 // 8).collect()
    assert len(found) == len(rows)
    kept = sorted((str(r["doc_id"]), r["text"]) for r in simhash.one_of_each_group(docs, 3, 64 // 8).collect())
    assert kept == sorted([("7", near), ("7", other), ("None", _words(72, 80)), ("9", None)], key=lambda r: (r[0], r[1]))


def test_repeats_match_brute_force(spark, docs):
    periodic = spark.createDataFrame([(100, "ab" * 300), (101, "z" * 250), (102, "y" * 200)], "doc_id long, text string")
    table = docs.select("doc_id", "text", "kept").unionByName(periodic, allowMissingColumns=True)
    rows = {r["doc_id"]: r for r in substrings.remove_repeats(table, 200).collect()}
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in table.collect()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for k, t in texts.items():
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(rows[k]["kept"]) == bytes(np.frombuffer(t, dtype=np.uint8)[~gone]), k
        assert sum(s["stop"] - s["start"] for s in rows[k]["spans"]) == gone.sum()
    assert len(rows[23]["kept"]) < len(texts[23]) and rows[102]["kept"] == texts[102]
    assert substrings.remove_repeats(table.limit(0)).count() == 0


def test_a_line_in_every_text_does_not_fill_one_shard(spark, monkeypatch):
    line, passage = _words(70, 12)[:60], _words(71, 60)[:230]
    texts = [f"{_words(100 + i, 40)} {line} {passage if i % 9 == 0 else ''} {_words(500 + i, 40)}" for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(substrings, "SHARD_BYTES", 5000)
    sizes, deal = [], substrings.shards_of
    monkeypatch.setattr(substrings, "shards_of", lambda pieces: sizes.append(deal(pieces).select(F.expr("aggregate(all, 0, (n, x) -> n + length(x.piece))"))) or deal(pieces))
    rows = {r["doc_id"]: r for r in substrings.remove_repeats(table, 200).collect()}
    assert max([r[0] for r in sizes[0].collect()], default=0) < 4 * 5000
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for k, t in enumerate(texts):
        gone = {i + j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(200)}
        assert bytes(rows[k]["kept"]).decode() == "".join(c for i, c in enumerate(t) if i not in gone), k
        assert bool(gone) == (k % 9 == 0)


def test_fingerprints_estimate_overlap(spark, docs):
    base = _words(3, 4000).split()
    texts = [" ".join(base), " ".join(base[1000:]), _words(4, 3000), "", ""]
    prints = fingerprints.fingerprints_of(texts)
    near = fingerprints.likeness(prints[[0, 0, 3]], prints[[1, 2, 4]])
    assert near[0] == pytest.approx(0.75, abs=0.12) and near[1] < 0.1 and near[2] == 1
    rows = sorted(fingerprints.compare_with_edits(docs).collect(), key=lambda r: r["doc_id"])
    whole = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    for i, r in enumerate(rows):
        q = len(whole[i]) // 4
        edited = whole[i][: len(whole[i]) - q] + whole[(i + 1) % len(whole)][:q]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(whole[i])
    assert rows[0]["fingerprint"] == rows[20]["fingerprint"]
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0 and fingerprints.compare_with_edits(docs.limit(1)).count() == 1


def test_encoder_forgets_pieces_before_they_take_much_memory():
    letters = [chr(97 + i) for i in range(26)]
    words = ["".join(w) for w in product(letters, repeat=4)]  # made up for the test
    coder = Encoder(read_tokenizer())
    for half in ("x", "y"):
        coder.encode(pa.array([" ".join(half + w for w in words)]))
    coder.encode(pa.array(["a b"]))
    assert len(coder.ends) < 1000


def test_words_encode_like_whole_texts():
    text = read_tokenizer()
    odd = ["a  b", " a", "a ", "a\n b", "a \n b\n ", "don't, stop's.\nNow 12a!", "<|endoftext|> x", "é ü .", "x" * 3000, "\t\ta,,b;; c.", "word,. a.b, c?!", "Éléphant à Łódź, ǅ ªº ß×÷ ſ", None, ""]
    plain, coder = Tokenizer.from_str(text), Encoder(text)
    plain.encode_special_tokens = True
    odd += ["one.\ntwo", "one\n\ntwo three", "one\n two", "one.\n", "\none", "a\u00a0b \u00a0c", "x \u3000y", "ɏ Ɐ ɐa", "l'été d'Œuf!?", "über\u0301 naïve,b"]
    for times in (1, 2):
        ids, at = coder.encode(pa.array([None, *odd])[1:])
        for i, t in enumerate(odd):
            assert ids[at[i] : at[i + 1]].tolist() == plain.encode(t or "", add_special_tokens=False).ids, t
    ended, at = coder.encode(pa.array(["a b", None, "a  b"]), end_id=9)
    assert ended[at[1:] - 1].tolist() == [9, 9, 9] and at[2] - at[1] == 1
    assert coder.encode(pa.array([], pa.string()), end_id=9)[1].tolist() == [0]


def test_packing_and_files_hold_every_token_once(spark, docs):
    text = read_tokenizer()
    plain = Tokenizer.from_str(text)
    ids = {r["doc_id"]: plain.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    pieces = sorted(packing.pack_documents(docs, text, length=256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    back, fill = {}, Counter()
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        back.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], dtype="<u4").tolist())
    for r in pieces:
        assert r["offset"] == fill[r["sequence_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]]) + 1
        fill[r["sequence_id"]] += r["length"]
    assert back == {k: [*v, 1] for k, v in ids.items()} and max(fill.values()) <= 256
    assert sum(256 - n for n in fill.values() if n & (n - 1)) < 0.05 * sum(fill.values())
    rows = token_files.read_tokens(token_files.write_tokens(docs, shared_path(spark, "tokens"), text, 2)).orderBy("start").collect()
    assert [(r["doc_id"], np.frombuffer(r["ids"], dtype="<u4").tolist()) for r in rows] == [(k, [*ids[k], 2]) for k in sorted(ids)]
    assert [r["start"] for r in rows] == (np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1]).tolist()
    assert packing.pack_documents(docs.limit(0), text).count() == 0


def test_cuts_are_as_cheap_as_brute_force():
    draw = random.Random(8)
    at = np.array([0, *sorted(draw.sample(range(1, 60), 25)), 60])
    cost = np.array([0, *(draw.choice([0, 4, 16]) for _ in at[2:]), 0])
    price = dict(zip(at.tolist(), cost.tolist()))
    best = {0: 0}
    for j in at[1:].tolist():
        best[j] = min(best[i] + 16 - (j - i) + price[j] for i in best if j - i <= 16)
    cuts = packing.best_cuts(at, cost, 16)
    assert sum(16 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts)) == best[60]


def test_url_rules_given_and_mined(spark):
    labelled = [(["host:bad", "host:org", "path:x"], True)] * 40 + [(["host:good", "host:org", "path:x"], False)] * 60 + [(None, True)]
    mined = url_filter.mine_rules(spark.createDataFrame(labelled, "tokens array<string>, bad boolean"))
    urls = ["http://bad.org/x", "http://good.org/x", "https://WWW.example.com/en/1?q", "https://a.example.com/en/1", "http://a.net/fr/", "http://notnet/fr/", None, "no url", "http://bad.org/x", "http://com"]
    out = url_filter.judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "id int, url string, rule string"), url_filter.RULES, mined)
    got = {r["id"]: (r["rule"], r["verdict"]) for r in out.collect()}
    assert [got[i] for i in range(10)] == [
        (None, "block"), (None, "allow"), ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"),
    ]


def test_other_urls_do_not_unblock_a_bad_host(spark):
    bad = spark.range(30).select(F.array(F.lit("host:bad")).alias("tokens"), F.lit(True).alias("bad"))
    for others in (100, 60_000):
        good = spark.range(others).select(F.array(F.concat(F.lit("host:good"), F.col("id") % 50)).alias("tokens"), F.lit(False).alias("bad"))
        assert [r["names"] for r in url_filter.mine_rules(bad.unionByName(good)).rules.collect()] == [["host:bad"]]


def test_mined_verdicts_match_all_combinations(spark):
    """Every combination of tokens is tried in plain Python; forty bad URLs share twenty tokens."""
    draw = random.Random(12)
    rows = [([f"host:s{i}" for i in range(20)] + [f"path:{draw.choice('xyz')}"], True) for _ in range(40)]
    rows += [(sorted({draw.choice(["path:a", "path:b", "path:c", "path:d", "host:t"]) for _ in range(3)}), False) for _ in range(150)]
    rows += [(["path:a", "path:b", "host:t"], True)] * 45 + [([], True), (["path:a", "path:a"], False)]
    mined = url_filter.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"), 0.7, 30)
    few = ["host:s3", "path:x", "path:a", "path:b", "path:c", "path:d", "host:t"]
    share = sum(b for _, b in rows) / len(rows)
    rules = []
    for k in range(1, len(few) + 1):
        for tokens in combinations(few, k):
            labels = [b for t, b in rows if set(tokens) <= set(t)]
            if sum(labels) >= 30 and sum(labels) / len(labels) >= 0.7 and sum(labels) / len(labels) > share:
                rules.append(set(tokens))
    assert any(len(r) > 1 for r in rules) and mined.rules.count() < 10
    asked = [t for k in range(len(few) + 1) for t in combinations(few, k)]
    url = lambda tokens: f"http://{'.'.join(t[5:] for t in tokens if t[0] == 'h')}/{'/'.join(t[5:] for t in tokens if t[0] == 'p')}"
    got = url_filter.judge_urls(spark.createDataFrame([(i, url(t)) for i, t in enumerate(asked)], "id int, url string"), (), mined).collect()
    want = {i: "block" if any(r <= set(t) for r in rules) else "allow" for i, t in enumerate(asked)}
    assert {r["id"]: r["verdict"] for r in got} == want


def test_permutation_targets_and_mix(spark, docs):
    for n in (1, 2, 17, 100):
        assert sorted(r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3))).collect()) == list(range(n))
    shares = mixing.share_targets(spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 90, 1), (None, 0, 2)], "source string, source_size long, weight int"), 3)
    assert {r["source"]: r["target"] for r in shares.collect()} == {"a": 30.0, "b": 85.0, "c": 85.0, None: 0.0}
    repeated = docs.unionByName(docs.where("doc_id = 3"))
    lines = mixing.lay_out(repeated)
    targets = mixing.weighted_targets(lines)
    taken = mixing.mix(lines, targets, block=16)
    by_source = {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    assert by_source == {r["source"]: round(r["target"]) for r in targets.collect() if r["target"] > 0}
    assert taken.select("slot").distinct().count() == taken.agg(F.max("slot")).first()[0] + 1
    mixed = mixing.mixed_documents(repeated)
    assert mixed.columns == docs.columns and mixed.select(F.sum(F.size(mixing.words_of("text")))).first()[0] == sum(round(r["target"]) for r in targets.collect())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_a_pass_over_a_document_is_one_row_in_the_drawn_order(spark):
    texts = ["\n  " + "".join(f"w{d}x{i}" + (" ", "\n\t", "  ")[i % 3] for i in range(700)) for d in range(6)]
    table = spark.createDataFrame([(d, t, "s1" if d else "s0") for d, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = mixing.mixed_documents(table).select("*", F.monotonically_increasing_id().alias("nth")).orderBy("nth").collect()
    lines = mixing.lay_out(table)
    drawn = mixing.mix(lines, mixing.weighted_targets(lines)).join(lines.select("source", "start", "doc_id"), ["source", "start"])
    passes = drawn.groupBy("doc_id", "turn").agg(F.sum("n_words").alias("n"), F.min_by("slot", "first").alias("slot")).orderBy("slot", "doc_id").collect()
    assert [(r["doc_id"], len(r["text"].split())) for r in rows] == [(r["doc_id"], r["n"]) for r in passes]
    assert any(r["n"] < 700 for r in passes) and sum(r["text"] == texts[0] for r in rows) == 2
    for r in rows:
        assert r["text"] == texts[r["doc_id"]] or all(part.strip() in texts[r["doc_id"]] for part in r["text"].split("\n\n"))


def test_packed_mix_ends_each_pass_once(spark, docs):
    mixed = mixing.mixed_documents(docs)
    ids = [np.frombuffer(r["ids"], dtype="<u4") for r in packing.pack_documents(mixed, read_tokenizer(), end_id=1).collect()]
    lines = mixing.lay_out(docs)
    assert sum(int((i == 1).sum()) for i in ids) == mixing.mix(lines, mixing.weighted_targets(lines)).select("source", "start", "turn").distinct().count()


def test_pipeline_stages_on_odd_and_empty_tables(spark, docs, tmp_path):
    table = docs.drop("language", "kept")
    for name, rows in (("odd", table), ("empty", table.limit(0))):
        rows.write.parquet(os.path.join(tmp_path, name, "documents.parquet"))
        packed = corpus_pipeline.run(spark, os.path.join(tmp_path, name))
        assert packed.columns[0] == "doc_id" and bool(packed.count()) == (name == "odd")
