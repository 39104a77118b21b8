"""Conversation repair, sharding and whitening against brute force, on small tables built here.

All conversations and texts are made up for the tests, damaged ones included.
"""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerforge.llm import conversations, sharding, whitening

NEXT = {("start", "s"): "system", **{(x, "u"): "user" for x in ("start", "system", "assistant")}, ("user", "a"): "assistant"}
TURNS = "conversation long, turn long, role string, text string, edits string"


def cheapest(codes: str) -> tuple[int, str]:
    """The cheapest edits by plain recursion from the end, every string spelled out."""

    @lru_cache(maxsize=None)
    def rest(i: int, state: str, inserts: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(codes) and state in ("start", "assistant") else []
        if inserts < 2:
            ways += [(2 + c, "I" + e) for r in "ua" if (state, r) in NEXT for c, e in [rest(i, NEXT[state, r], inserts + 1)]]
        if i < len(codes):
            role, late = codes[i].lower(), codes[i].isupper()
            ways += [(3 + c, "D" + e) for c, e in [rest(i + 1, state, 0)]]
            for r in "sua" if role != "x" else "":
                if (state, r) in NEXT and (r == role or r != "s"):
                    cost, edits = rest(i + 1, NEXT[state, r], 0)
                    ways.append((cost + late + (0 if r == role else 2), ("K" if r == role else "R") + edits))
        return min(ways, default=(10**9, ""))

    return rest(0, "start", 0)


@pytest.mark.parametrize("prime", [conversations._PRIME, 5])
def test_edits_are_the_cheapest_and_least(monkeypatch, prime):
    monkeypatch.setattr(conversations, "_PRIME", prime)  # with 5, unequal strings often share a hash
    conversations.cheapest_edits.cache_clear()
    draw = random.Random(3)
    more = {0: (0, ""), 1: (4, "II"), 2: (2, "I"), 3: (0, "")}
    for _ in range(400):
        codes = "".join(draw.choices("suaoSUAOx", [1, 4, 4, 1, 1, 1, 1, 1, 2], k=draw.randint(0, 12)))
        got = min((cost + more[state][0], letters + more[state][1]) for state, cost, letters in conversations.cheapest_edits(codes, 0))
        assert got == cheapest(codes), codes
    conversations.cheapest_edits.cache_clear()


def _expected(rows: list[tuple]) -> tuple:
    """The audit of one conversation's (turn, role, text) in plain Python."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, faults, codes = set(), [], ""
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, letters = cheapest(codes)
    lines, left, before = [], list(rows), ""
    for e in letters:
        _, role, text = left.pop(0) if e != "I" else (None, None, "")
        if e != "D":
            role = role if e == "K" else "assistant" if before[:1] == "u" else "user"
            lines.append(f"{role}:{text}")
            before = role
    turns = {r[0] for r in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("bits", [conversations.CHUNK_BITS, 1])
def test_audits_match_plain_python(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)  # with 1, two rows of a conversation are edited at once
    draw = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "and then", "", " \t", None, "é?\n", "Yes. ", "x" * 50_000]
    talk = {c: [(draw.choice([None, *range(9)]), draw.choices(roles, [6, 6, 2, 1, 1, 1])[0], draw.choice(texts)) for _ in range(draw.randint(1, 14))] for c in [None, *range(40)]}
    talk[99] = [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(300)]
    talk[98] = [(None, "user", "Again.")] * 30
    table = spark.createDataFrame([(c, *r, "clash") for c, rows in talk.items() for r in rows], TURNS).repartition(3)
    got = {r[0]: tuple(r[1:]) for r in conversations.audit_conversations(table).collect()}
    assert got == {c: _expected(rows) for c, rows in talk.items()}
    assert conversations.audit_conversations(table.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    draw = random.Random(4)
    texts = [draw.choice("abcdé") * draw.randint(0, 900) + str(i // 2) for i in range(3000)] + [None, "", "z" * 20_000]
    rows = [(i % 2900 or None, t, 1, 1) for i, t in enumerate(texts)]
    for common in (0, 6000):  # in the second table one text and one id hold two thirds of all rows
        table = spark.createDataFrame(rows + [(7, "common " * 20, 1, 1)] * common, "doc_id long, text string, size int, shard int")
        got = sharding.deal_shards(table, 5).toPandas()
        shards = got.groupby("shard").agg(size=("size", "sum"), rows=("slot", "size"), slots=("slot", "nunique"), last=("slot", "max"))
        assert len(got) == len(rows) + common and list(shards.index) == list(range(5))
        assert shards["size"].max() - shards["size"].min() < 0.02 * shards["size"].mean()
        assert (shards["rows"] == shards["slots"]).all() and (shards["rows"] == shards["last"] + 1).all()
        split = got.groupby(["text_crc32", "size"]).shard.nunique()
        assert (split > 1).sum() == (1 if common else 0)
        assert got["size"].sum() == sum(len((t or "").encode()) + 1 for t in texts) + 141 * common
    assert sharding.deal_shards(table.limit(0), 5).count() == 0 and sharding.deal_shards(table.limit(1), 5).count() == 1


def test_whitening_matches_eigenvectors(spark):
    draw = np.random.default_rng(6)
    x = np.round(draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) * 50) + 1e6
    x[:, 5] = x[:, 0] + x[:, 1] - 1e6  # a dependent dimension
    rows = [(i, [float(v) for v in r], None) for i, r in enumerate(x)] + [(1000, [float(v) for v in x[0]], "clash")] * 200
    odd = [(1, None, None), (2, [1.0, None, 3.0, 4.0, 5.0, 6.0], None), (3, [float("nan")] * 6, None), (4, [1.0], None), (5, [], None)]
    table = whitening.whole_vectors(spark.createDataFrame(rows + odd, "id long, embedding array<double>, vector string"), "embedding", 1, 0)
    model = whitening.fit_whitening(table.select("vector").distinct(), 16)
    got = whitening.whiten(table, model, "id").toPandas().set_index("id")
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :5] / np.sqrt(values[:5])
    found = np.stack(got.loc[range(400), "whitened"])
    assert found.shape == (400, 5) and np.allclose(np.abs(found), np.abs(want), atol=1e-7)
    assert len(got) == 600 and model.n == 400 and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:5] / values.sum())
    assert got.loc[0, "deviation"] == int(((400 * x - x.sum(axis=0))[0] ** 2).sum())


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, embedding array<double>")
    rows = whitening.whole_vectors(table, "embedding", 64, 5)
    model = whitening.fit_whitening(rows.select("vector").distinct(), 16)
    assert model.n == 1 and [len(r["whitened"]) for r in whitening.whiten(rows, model, "id").collect()] == [0, 0]
    assert whitening.fit_whitening(whitening.whole_vectors(table.where(F.lit(False)), "embedding", 64, 5).select("vector"), 16) is None
