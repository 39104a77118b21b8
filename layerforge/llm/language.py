"""Language identification of whole texts, with spans for mixed-language text.

Words are runs of letters. The script of a word's letters leaves only the
languages that write in it; each candidate scores the word by the log
likelihoods of its letter trigrams. A Viterbi pass over the words, with a
penalty for every change of language, then labels spans. The language of the
text is the one with the most letters.

Trigrams are hashed into a fixed number of buckets, so the model's size depends
on the number of languages alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from layerforge.llm.common import append_columns, map_batches, pieces_of, read_table

# Unicode ranges of scripts (first and last code point).
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x137F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
UNKNOWN = "und"
BUCKETS = 1 << 16
RUN = 4096  # words after which a Viterbi run ends at the next settled word
HELD = 1 << 25  # scores of letters held at once
SPANS = "array<struct<start:int,stop:int,language:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log likelihood by trigram bucket and language; ``writes``: scripts by language."""

    languages: tuple[str, ...]
    scores: np.ndarray
    writes: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: its lower case, whether it is a letter, its script (0: none listed)."""
    lower = np.arange(0x110000, dtype=np.uint32)
    letter = np.zeros(0x110000, dtype=bool)
    for i in range(0x32000):
        c = chr(i)
        if c.isalpha():
            letter[i] = True
            small = c.lower()
            if len(small) == 1:
                lower[i] = ord(small)
    script = np.zeros(0x110000, dtype=np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = k
    return lower, letter, script


def _letters(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of the joined texts: each letter's place, trigram bucket and script, the
    first letter of every word, the words' texts, and where each text begins."""
    lower, letter, script = _characters()
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    is_letter = letter[codes]
    c = np.where(is_letter, lower[codes], 0).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    mixed = c[at - 1] * np.uint32(0x9E3779B1) ^ c[at] * np.uint32(0x85EBCA6B) ^ c[at + 1] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    bucket = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    firsts = np.flatnonzero(~is_letter[at - 1])
    text_of = np.searchsorted(begins, at[firsts], side="right") - 1
    return at, bucket, script[codes[at]], firsts, text_of, begins


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram buckets (and, from BUCKETS on, scripts) counted by language over one partition."""
    counts: dict[str, np.ndarray] = {}
    width = BUCKETS + len(SCRIPTS) + 1
    for whole in batches:
        for batch in pieces_of(whole, "text"):
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                _, bucket, script, *_ = _letters([t for t, x in zip(texts, langs) if x == lang])
                total = counts.setdefault(lang, np.zeros(width, dtype=np.int64))
                total += np.bincount(bucket, minlength=width)
                total += np.bincount(script.astype(np.int64) + BUCKETS, minlength=width)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], names=["lang", "slot", "n"])


def fit_languages(labelled: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Learn a model from ``labelled`` (columns text, lang; rows with a null take no part).

    Fits on about ``per_language`` texts of each language, chosen by a hash of
    the text. Every language is learnt; repeated rows count as often as they occur.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    # languages with few texts give all of them
    share = F.from_json(F.lit(json.dumps({r["lang"]: per_language / r["count"] for r in sizes if r["count"] > per_language})), "map<string,double>")
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.coalesce(share[F.col("lang")], F.lit(1.0)) * 1_000_000)
    found = map_batches(drawn, _count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counts[found["slot"], found["lang"].map({x: i for i, x in enumerate(languages)})] = found["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    writes = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), writes)


def label_words(scores: np.ndarray, runs: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word: Viterbi over each run of words at once.

    ``scores``: words by languages. ``runs``: the first word of each run, and
    the number of words at the end. Runs advance in step, longest first.
    """
    sizes = np.diff(runs)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = runs[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    value = np.zeros((len(first), scores.shape[1]), dtype=np.float64)
    changed = np.zeros(scores.shape, dtype=bool)
    source = np.zeros(len(scores), dtype=np.int32)
    for t, k in enumerate(active):
        word, v = first[:k] + t, value[:k]
        top = v.argmax(1)
        switch = v[np.arange(k), top] - penalty
        moved = switch[:, None] > v
        changed[word], source[word] = moved, top
        value[:k] = np.where(moved, switch[:, None], v) + scores[word]
    label = np.zeros(len(scores), dtype=np.int32)
    state = value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        word = first[:k] + t
        label[word] = state[:k]
        state[:k] = np.where(changed[word, state[:k]], source[word], state[:k])
    return label


def independent_runs(scores: np.ndarray, text_of: np.ndarray, penalty: float, length: int = RUN) -> np.ndarray:
    """The first word of each run to label by itself (and the number of words), so that long texts take as few steps as short ones.

    The labels are those of whole texts. A text is cut only behind a settled
    word: one that ends a row of words with the same best language, whose leads
    over the second best add up to more than two penalties. There, the best path
    is in that language whatever comes before and after. A later word in another
    language has changed, so the penalty is taken off the scores of the run's first word.
    """
    edges = np.flatnonzero(np.diff(text_of, prepend=-1))
    within = np.arange(len(text_of)) - np.repeat(edges, np.diff([*edges, len(text_of)]))
    asked = np.flatnonzero((within > 0) & (within % length == 0))
    if len(asked) and scores.shape[1] > 1:
        best, top = scores.argmax(1), np.partition(scores, -2, axis=1)[:, -2:]
        lead = np.cumsum(top[:, 1] - top[:, 0])
        rows = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (within == 0))
        before = np.append(0.0, lead)[rows]
        settled = np.flatnonzero(lead - np.repeat(before, np.diff([*rows, len(best)])) > 2 * penalty + 1e-3)
        next_settled = np.searchsorted(settled, asked - 1)
        asked, next_settled = asked[next_settled < len(settled)], next_settled[next_settled < len(settled)]
        cuts = settled[next_settled] + 1
        inside = cuts < len(text_of)
        asked, cuts = asked[inside], cuts[inside]
        cuts = np.unique(cuts[text_of[cuts] == text_of[asked]])
        kept = scores[cuts, best[cuts - 1]]
        scores[cuts] -= penalty
        scores[cuts, best[cuts - 1]] = kept
        edges = np.union1d(edges, cuts)
    return np.append(edges, len(text_of))


def _word_scores(model: LanguageModel, bucket: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sums of the letters' scores for every word, some words at a time: letters by languages can be many numbers."""
    scores, block = np.empty((len(firsts), len(model.languages))), max(1, HELD // len(model.languages))
    begin, ends = 0, np.append(firsts[1:], len(bucket))
    while begin < len(firsts):
        stop = max(begin + 1, int(np.searchsorted(ends, firsts[begin] + block, side="right")))
        part = model.scores[bucket[firsts[begin] : ends[stop - 1]]]
        scores[begin:stop] = np.add.reduceat(part, firsts[begin:stop] - firsts[begin], axis=0)
        begin = stop
    return scores


def _identify(texts: list[str | None], model: LanguageModel, penalty: float) -> tuple[list, list, list]:
    n = len(texts)
    names, shares, spans = [UNKNOWN] * n, [0.0] * n, [[] for _ in range(n)]
    at, bucket, script, firsts, text_of, begins = _letters([t or "" for t in texts])
    if not len(firsts) or not model.languages:
        return names, shares, spans
    scores = _word_scores(model, bucket, firsts)
    fits = model.writes[script[firsts]]
    scores[~fits & fits.any(1)[:, None]] -= 1e4
    scores -= scores.max(1)[:, None]
    label = label_words(scores, independent_runs(scores, text_of, penalty), penalty)
    sizes = np.diff([*firsts, len(at)])
    letters = np.bincount(text_of * len(model.languages) + label, weights=sizes, minlength=n * len(model.languages)).reshape(n, -1)
    total, best = letters.sum(1), letters.argmax(1)
    for i in np.flatnonzero(total):
        names[i], shares[i] = model.languages[best[i]], float(letters[i, best[i]] / total[i])
    starts = np.flatnonzero(np.diff(text_of * len(model.languages) + label, prepend=-1))
    last = np.append(firsts[1:], len(at)) - 1
    for s, e in zip(starts, [*starts[1:], len(label)]):
        i = text_of[s]
        spans[i].append({"start": int(at[firsts[s]] - begins[i]), "stop": int(at[last[e - 1]] + 1 - begins[i]), "language": model.languages[label[s]]})
    return names, shares, spans


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 10.0) -> DataFrame:
    """``docs`` with ``language``, ``language_score`` and ``language_spans``.

    The score is the share of the text's letters in its language. Spans hold
    code point offsets (stop excluded). A null text, one without letters, or a
    model without languages gives ``und``, 0 and no spans. Columns of these
    names in ``docs`` are replaced; ties go to the language first in order.
    """
    docs = docs.drop("language", "language_score", "language_spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("language", pa.string())]))
        for whole in batches:
            for batch in pieces_of(whole, text, min(4_000_000, HELD // max(1, len(shared.value.languages)))):
                names, shares, spans = _identify(batch.column(text).to_pylist(), shared.value, penalty)
                yield append_columns(batch, ["language", "language_score", "language_spans"], [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)])

    fields = docs.schema.fields + StructType.fromDDL(f"language string, language_score double, language_spans {SPANS}").fields
    return map_batches(docs, run, StructType([StructField(f.name, f.dataType, True) for f in fields]))


def in_one_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` (text, lang and others) without texts whose language can't be told.

    These are null texts, texts without letters, and mixtures in which no
    language has the share ``least`` of the letters. Where no row names a
    language, none can be learnt and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c.startswith("language")}), model)
    stay = found.where((F.col("language") != UNKNOWN) & (F.col("language_score") >= least)).drop("language", "language_score", "language_spans")
    return stay.toDF(*docs.columns)


def held_out(column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out("doc_id", 3, 1)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"),
        F.size("language_spans").alias("n_spans"),
    )
