"""Token ids of whole texts, from a tokenizer file that is sent to the executors."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SLICE = 2_000_000  # characters that are encoded at once
CACHED = 600_000  # pieces whose ids a worker keeps, in about 80 MB
_SPLIT = r" [\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]| \z"  # a space that does not begin a word
_LETTERS, _MARKS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+", "[.,;:!?]*"
# letters and the marks behind them are separate pieces, and so is a line break between two such
_PIECES = rf"\A(?P<stem>{_LETTERS})(?P<mark>{_MARKS})(?:(?P<line>\n)(?P<next>{_LETTERS})(?P<last>{_MARKS}))?\z"


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text; by default the 50,257-entry byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The characters by which a byte-level vocabulary writes the bytes that don't stand for themselves: those from 256 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}


def _gather(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the numbered words end to end, and where each word's begin (and the last one's end).

    Word n has the ids from ``ends[n]`` to ``ends[n + 1]``.
    """
    begin, size = ends[codes], ends[codes + 1] - ends[codes]
    at = np.concatenate([[0], np.cumsum(size)])
    return ids[np.repeat(begin - at[:-1], size) + np.arange(at[-1])], at


class Encoder:
    """Encodes texts to ids, each distinct word of a batch once.

    A byte-level tokenizer starts a new piece at every space that precedes a
    visible character, so a text's ids are those of its words, each with the
    space before it. Words are letters with marks behind them, or two such with a
    line break between them. The letters go straight to the tokenizer's model,
    and their ids are kept for later batches. Words of other kinds are encoded
    one by one; texts with other runs of white space, and all texts if the
    tokenizer is of another kind, are encoded whole.
    """

    def __init__(self, text: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = True
        parts, size = json.loads(text), self.tokenizer.get_vocab_size()
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True) and self.tokenizer.normalizer is None
            and all(t["special"] for t in parts.get("added_tokens") or [])
        )
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.ids = array("HI"[self.dtype.itemsize // 4])
        self.ends = array("q", [0, 0])  # piece 0 is empty
        self.known: dict[str, dict[str, int]] = {"": {"": 0}, " ": {"": 0}}  # by what stands before them

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: pa.Array, before: str, letters: bool) -> np.ndarray:
        """The numbers of pieces with ``before`` in front of them; an empty piece is 0."""
        distinct, known = pieces.dictionary_encode(), self.known[before]
        names = distinct.dictionary.to_pylist()
        numbers = np.fromiter(map(known.get, names, repeat(-1)), np.int64, len(names))
        missing = np.flatnonzero(numbers < 0)
        new = [names[i] for i in missing]
        if letters and new:  # as the model's vocabulary writes them
            written = (before + f"\n{before}".join(new)).encode().decode("latin-1").translate(self.letters).split(self.letters[10])
            tokenize = self.tokenizer.model.tokenize
            learnt = [[t.id for t in tokenize(w)] for w in written]
        else:
            learnt = [ids for at in range(0, len(new), 20_000) for ids in self._whole([before + w for w in new[at : at + 20_000]])]
        numbers[missing] = np.arange(len(new)) + len(self.ends) - 1
        known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
        self.ends.extend(accumulate(map(len, learnt), initial=len(self.ids)))
        self.ends.pop(-1 - len(new))
        self.ids.extend(chain.from_iterable(learnt))
        return numbers[distinct.indices.to_numpy()]

    def _words(self, words: pa.Array, before: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with ``before`` in front of them, and where each word's begin."""
        pieces = pc.extract_regex(words, _PIECES)
        plain = pieces.is_valid()
        stem, mark, line, following, last = pieces.filter(plain).flatten()
        codes, at = np.zeros((len(words), 5), np.int64), plain.to_numpy(zero_copy_only=False)
        codes[at] = np.stack([self._pieces(p, before if p is stem else "", p is stem or p is following) for p in (stem, mark, line, following, last)], axis=1)
        codes[~at, 0] = self._pieces(words.filter(pc.invert(plain)), before, False)
        ids, ends = _gather(np.frombuffer(self.ids, self.dtype), np.frombuffer(self.ends, np.int64), codes.ravel())
        return ids, ends[::5]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin and end there.

        A null text is empty. ``end_id`` is put behind every text.
        """
        if len(self.ends) > CACHED:
            self._forget()
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _SPLIT) if self.by_word else pc.not_equal(texts, "")
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, starts = split.flatten(), split.offsets.to_numpy()
        starts = starts - starts[0]
        distinct, rows = words.dictionary_encode(), np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        found = [self._words(distinct.dictionary, " "), self._words(words.take(pa.array(starts[:-1])), "")]
        for ids in [*self._whole(texts.take(pa.array(rows)).to_pylist()), [] if end_id is None else [end_id]]:
            found.append((np.array(ids, self.dtype), np.array([0, len(ids)])))
        bases = np.cumsum([0, *(len(ids) for ids, _ in found)])
        ends = np.concatenate([*(at[:-1] + base for (_, at), base in zip(found, bases)), bases[-1:]])
        codes = distinct.indices.to_numpy().astype(np.int64)
        codes[starts[:-1]] = len(distinct.dictionary) + np.arange(len(texts))
        codes[starts[rows]] = len(distinct.dictionary) + len(texts) + np.arange(len(rows))
        if end_id is not None:
            codes, starts = np.insert(codes, starts[1:], len(ends) - 2), starts + np.arange(len(starts))
        out, at = _gather(np.concatenate([ids for ids, _ in found]), ends, codes)
        return out, at[starts]


@lru_cache(maxsize=2)
def encoder(text: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    return Encoder(text)
