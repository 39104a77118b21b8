"""Auditing conversations and repairing their structure with the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn. Every row is kept (K), given another role (R) or
deleted (D), and empty turns may be inserted (I). Dynamic programming over the
rows finds the cheapest letters; the roles that may follow each other make four
states. Letters before a state are shared as linked nodes. Of equally cheap
letters the least in ASCII order wins: the nodes' ancestors at powers of two and
rolling hashes of their prefixes find the first letter in which two differ.

Long conversations are cut into chunks. Each chunk gives its cheapest letters
from every state to every state, and the chunks' tables are joined in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerforge.llm.common import keep, map_batches, pieces_of

CHUNK_BITS = 13  # at most 8192 rows of a conversation are edited at once
RETYPE, DELETE, INSERT = 2, 3, 2  # what the edits cost; a kept truncated turn costs one more
START, SYSTEM, USER, ASSISTANT = range(4)  # states, named for the last turn
_PRIME, _BASE = (1 << 61) - 1, 911_382_323
_SPACE = " \t\n\x0b\x0c\r"


class Letters:
    """Strings that share their beginnings: a node is a letter and the node before it; node 0 is the empty string."""

    def __init__(self) -> None:
        self.letter, self.depth, self.hash = [""], [0], [0]
        self.up: list[tuple[int, ...]] = [()]  # the nodes 1, 2, 4, ... letters before

    def add(self, node: int, letter: str) -> int:
        up, level = [node], 0
        while level < len(self.up[up[-1]]):
            up.append(self.up[up[-1]][level])
            level += 1
        self.up.append(tuple(up))
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % _PRIME)
        return len(self.letter) - 1

    def spell(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(found))

    def _back(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings with equal hashes are equal, read back to the node that they share."""
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b`` in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._back(a, depth), self._back(b, depth)
        if self.hash[x] == self.hash[y] and self._same(x, y):
            return self.depth[a] < self.depth[b]
        top_x, top_y = x, y
        for level in reversed(range(len(self.up[x]))):
            if level < len(self.up[x]) and self.hash[self.up[x][level]] != self.hash[self.up[y][level]]:
                x, y = self.up[x][level], self.up[y][level]
        if self.letter[x] != self.letter[y] and self._same(self.up[x][0], self.up[y][0]):
            return self.letter[x] < self.letter[y]
        return self.spell(top_x) < self.spell(top_y)  # two unequal strings had one hash


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, start: int) -> tuple[tuple[int, int, str], ...]:
    """(state, cost, letters) for every state that ``codes`` can lead to from ``start``.

    A code is a row's role initial, in upper case if its text is truncated, or
    ``x`` if the row must go; initials other than s, u and a are ``o``.
    """
    letters = Letters()

    def best(*ways: tuple[int, int, str] | None) -> tuple[int, int] | None:
        """The cheapest of (cost, node, next letter), without a letter if that is empty."""
        open_ways = [w for w in ways if w]
        if not open_ways:
            return None
        least = min(w[0] for w in open_ways)
        found = None
        for cost, node, letter in open_ways:
            if cost == least:
                node = letters.add(node, letter) if letter else node
                found = node if found is None or letters.less(node, found) else found
        return least, found

    def step(from_: tuple[int, int] | None, cost: int, letter: str) -> tuple[int, int, str] | None:
        return from_ and (from_[0] + cost, from_[1], letter)

    at: list[tuple[int, int] | None] = [None] * 4
    at[start] = (0, 0)
    for code in codes:
        before, system, user, assistant = at
        user = best(step(user, 0, ""), *[step(x, INSERT, "I") for x in (before, system, assistant)])
        assistant = best(step(assistant, 0, ""), step(user, INSERT, "I"))
        ways = [[step(x, DELETE, "D")] for x in (before, system, user, assistant)]
        if code != "x":
            role, late = code.lower(), int(code.isupper())
            if role == "s":
                ways[SYSTEM].append(step(before, late, "K"))
            ways[USER] += [step(x, late, "K") if role == "u" else step(x, RETYPE + late, "R") for x in (before, system, assistant)]
            ways[ASSISTANT].append(step(user, late, "K") if role == "a" else step(user, RETYPE + late, "R"))
        at = [best(*w) for w in ways]
    return tuple((state, x[0], letters.spell(x[1])) for state, x in enumerate(at) if x)


def _chunk_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
    for batch in batches:
        found = [
            [(start, *edits) for start in ((START,) if first else range(4)) for edits in cheapest_edits(codes, start)]
            for codes, first in zip(batch.column("codes").to_pylist(), batch.column("first").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("conversation", "chunk", "faults")], pa.array([[dict(zip(("start", "stop", "cost", "letters"), p)) for p in x] for x in found], path)],
            names=["conversation", "chunk", "faults", "paths"],
        )


def _joined(chunks: Column) -> Column:
    """The cheapest (cost, letters) through a conversation's chunks, an array in order, to a state that may be the last."""
    way = "struct<cost:bigint,letters:string>"
    nothing = F.array(F.struct(F.lit(0).cast("long").alias("cost"), F.lit("").alias("letters")), *[F.lit(None).cast(way)] * 3)

    def join(at: Column, paths: Column) -> Column:
        def reach(state: int) -> Column:
            fit = F.filter(paths, lambda p: (p["stop"] == state) & F.get(at, p["start"]).isNotNull())
            return F.array_min(F.transform(fit, lambda p: F.struct((F.get(at, p["start"])["cost"] + p["cost"]).alias("cost"), F.concat(F.get(at, p["start"])["letters"], p["letters"]).alias("letters"))))

        return F.array(*[reach(s).cast(way) for s in range(4)])

    def last(at: Column) -> Column:
        ends = [(START, ""), (SYSTEM, "II"), (USER, "I"), (ASSISTANT, "")]
        ways = [F.when(at[s].isNotNull(), F.struct((at[s]["cost"] + INSERT * len(more)).alias("cost"), F.concat(at[s]["letters"], F.lit(more)).alias("letters"))) for s, more in ends]
        return F.array_min(F.array(*ways))

    return F.aggregate(chunks, nothing.cast(f"array<{way}>"), join, last)


def _order() -> list[Column]:
    return [F.col("conversation").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _faults(rows: DataFrame) -> DataFrame:
    """``rows`` with ``fault`` (b, d, t or -): blank, duplicate, truncated, the first that holds, or none."""
    place = F.struct(F.coalesce(F.col("turn"), F.lit(-(2**63))).alias("turn"), F.col("row"))
    first = rows.groupBy("conversation", "role", "digest").agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    first = first.select(*[F.col(c).alias(f"_{c}") for c in ("conversation", "role", "digest")], "_first")
    same = F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    fault = F.when(F.col("ending") == "", "b").when(F.col("_first") != place, "d")
    return rows.join(first, same, "left").withColumn("fault", fault.when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("-"))


def plan_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: conversation, cost, letters and faults (one letter a row)."""
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    rows = turns.select("conversation", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"), ending.alias("ending"), F.monotonically_increasing_id().alias("row"))
    ordered = _faults(keep(rows, "turns")).repartitionByRange(*_order(), "row").sortWithinPartitions(*_order(), "row")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    code = F.when(F.col("fault").isin("b", "d"), "x").when(F.col("fault") == "t", F.upper(initial)).otherwise(initial)
    ordered = keep(ordered.select("conversation", F.monotonically_increasing_id().alias("place"), code.alias("code"), "fault"), "turns-in-order")
    chunks = ordered.groupBy("conversation", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("place", "code", "fault"))).alias("rows"))
    first = F.col("chunk") == F.min("chunk").over(Window.partitionBy("conversation"))
    chunks = chunks.select("conversation", "chunk", F.array_join("rows.code", "").alias("codes"), F.array_join("rows.fault", "").alias("faults"), first.alias("first"))
    kind = turns.schema["conversation"].dataType.simpleString()
    edited = map_batches(chunks, _chunk_edits, f"conversation {kind}, chunk long, faults string, paths array<struct<start:int,stop:int,cost:long,letters:string>>")
    whole = edited.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("chunk", "faults", "paths"))).alias("chunks"))
    return whole.select("conversation", F.array_join("chunks.faults", "").alias("faults"), _joined(F.col("chunks.paths")).alias("best")).select("conversation", "best.*", "faults")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole conversations in order, the edits' row first, turned into rows with their edits."""
    conversation, letters, faults, at, n, state = None, "", "", 0, 0, START
    out: list[tuple] = []

    def put(edit: str, turn: int | None, role: str | None, text: str, fault: str | None) -> None:
        nonlocal state
        new = role if edit == "K" else None if edit == "D" else "assistant" if state == USER else "user"
        if new:
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[new[0]]
        out.append((conversation, turn, role, text, fault, edit, new))

    def insert() -> None:
        nonlocal at
        while letters[at : at + 1] == "I":
            put("I", None, None, "", None)
            at += 1

    def rows(schema: pa.Schema) -> pa.RecordBatch:
        names = ["conversation", "turn", "role", "text", "fault", "edit", "new_role"]
        kinds = [schema.field("conversation").type, pa.int64(), *[pa.string()] * 5]
        columns = list(zip(*out)) or [()] * 7
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = None
    for whole in batches:
        schema = whole.schema
        for batch in pieces_of(whole, "text"):
            for conv, edits, turn, role, text in zip(*[batch.column(c).to_pylist() for c in ("conversation", "edits", "turn", "role", "text")]):
                if edits:
                    insert()
                    conversation, letters, faults, at, n, state = conv, edits["letters"], edits["faults"], 0, 0, START
                    continue
                insert()
                put(letters[at], turn, role, text, {"b": "blank", "d": "duplicate", "t": "truncated"}.get(faults[n]))
                at, n = at + 1, n + 1
            yield rows(schema)
    insert()
    if out:
        yield rows(schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of every conversation with its fault and edit, and the rows that a repair inserts.

    ``turns``: conversation, turn (long), role, text; other columns are left
    out. Returns conversation, turn, role, text, fault (blank, duplicate,
    truncated or null), edit (K, R, D, I) and new_role (null for deleted rows).
    The rows with a new_role are the repaired conversation. A conversation's rows
    stand together, by turn (nulls first), role and a hash of the text. A null
    role or text counts as one space, a null conversation as one conversation;
    repeated rows are duplicates. A long conversation is planned in parts; only
    its rows are read through by one task, a batch at a time.
    """
    clean = turns.select("conversation", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    edits = plan_edits(clean).select("conversation", F.struct("letters", "faults").alias("edits"))
    rows = edits.unionByName(clean.withColumn("digest", F.unhex(F.sha2("text", 256))), allowMissingColumns=True)
    rows = rows.repartition("conversation").sortWithinPartitions(F.col("conversation").asc_nulls_first(), F.col("edits").isNull(), *_order()[1:])
    kind = turns.schema["conversation"].dataType.simpleString()
    columns = rows.select("conversation", "edits", "turn", "role", "text")
    return map_batches(columns, _repaired, f"conversation {kind}, turn long, role string, text string, fault string, edit string, new_role string")


class _Audit:
    """Counts over one conversation's rows as they come."""

    def __init__(self, conversation: object):
        self.conversation, self.turns, self.first, self.last = conversation, 0, None, None
        self.faults, self.illegal, self.cost, self.letters = Counter(), 0, 0, []
        self.before: str | None = None
        self.sha, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.letters.append(edit)
        self.cost += {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
        if new_role:
            self.sha.update((f"{new_role}:{text}" if self.empty else f"\n{new_role}:{text}").encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *[self.faults[f] for f in ("blank", "duplicate", "truncated")], self.illegal, self.cost, "".join(self.letters), self.sha.hexdigest())


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, schema = None, None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [schema.field("conversation").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 9, kinds)], names=[*AUDIT, "repaired_sha256"])

    for batch in batches:
        schema, done = batch.schema, []
        for conversation, *rest in zip(*[c.to_pylist() for c in batch.columns]):
            if audit is None or audit.conversation != conversation:
                done += [audit.row()] if audit else []
                audit = _Audit(conversation)
            audit.add(*rest)
        yield rows(done)
    if audit:
        yield rows([audit.row()])


AUDIT = ("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a checksum of the repaired text.

    ``turns`` as for :func:`repair_conversations`. ``gaps`` counts turn numbers
    that are missing between the lowest and the highest, ``illegal`` pairs of
    rows whose roles may not follow each other, ``audit`` holds the edits'
    letters, and ``repaired_sha256`` is taken over the lines ``role:text``.
    """
    kind = turns.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in AUDIT[1:-1])
    return map_batches(repair_conversations(turns), _audits, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")
