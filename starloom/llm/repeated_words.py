"""Removal of word sequences that start earlier in the corpus, by recompression.

Words are symbols. A round first names runs of one symbol, then pairs whose left and right symbol fall
into different halves of the alphabet, which a bit of the symbol decides. Names are hashes of content,
so they are global without any exchange, and whether two symbols join depends on their neighbours only:
equal passages get equal symbols but for a few at their ends. After the rounds, the windows of a passage
are anchored at a high-level symbol inside them, and ``repeats`` compares what such symbols share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.repeats import Runs, covered, repeated_windows, run_heads
from starloom.llm.spans import Names, Texts, U, mixed

ROUNDS = 2


def compressed(names: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray, outside: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """One round: names runs and pairs.

    ``low`` and ``high`` bound the words that decide each symbol, and grow by those of its neighbours.
    At the ends of a text they become ``outside``, beyond the text, as nothing there can decide.
    """
    size = len(names)
    joined = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    in_run = np.append(joined, False) | np.append(False, joined)
    left = (mixed(names) & U(1)).astype(bool)
    pair = np.append(left[:-1] & ~left[1:] & ~in_run[:-1] & ~in_run[1:] & (owner[1:] == owner[:-1]), False)
    head = ~(np.append(False, joined) | np.append(False, pair[:-1]))
    first = np.flatnonzero(head)
    last = np.append(first[1:], size) - 1
    name = np.where(last > first, mixed(names[first] * U(3) + names[last] * U(5) + (last - first).astype(U)), names[first])

    def reach(at: np.ndarray, of: np.ndarray, beyond: np.ndarray) -> np.ndarray:
        near = np.clip(at, 0, size - 1)
        return np.where((at == near) & (owner[near] == owner[first]), of[near], beyond[owner[first]])

    before = np.where(in_run[first] | pair[first], 1, 2)
    after = np.where(in_run[first], 1, 2)
    # A pair is looked at from its right symbol: two further symbols decide what follows it.
    after = np.where(pair[first], 1, after)
    return name, reach(first - before, low, outside[0]), reach(last + after, high, outside[1]), owner[first]


class WordWindows:
    """Windows of ``span`` words, anchored at the smallest high-level symbol that they decide alone."""

    within = True
    levels = 1

    def __init__(self, span: int):
        self.span = span

    def bounds(self, texts: Texts) -> np.ndarray:
        return texts.words()[2]

    def runs(self, texts: Texts, level: int, opened: np.ndarray | None = None) -> Runs:
        words, bounds = texts.word_names(31)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        start = opened
        if start is None:
            start = np.flatnonzero(text[: max(len(text) - self.span + 1, 0)] == text[self.span - 1 :])
        names = Names(words)
        if not len(start):
            none = np.zeros(0, np.int64)
            return Runs(none, none, none, none.astype(U), none.astype(U))
        at = np.arange(len(words))
        symbols = words, at, at + 1, text
        for _ in range(ROUNDS):
            symbols = compressed(*symbols, (bounds[:-1] - 1, bounds[1:] + 1))
        _, low, high, _ = symbols
        inside = np.clip(low, 0, None), np.clip(high, None, len(words))
        anchors = names.of(*inside)
        first, last = np.searchsorted(low, start, "left"), np.searchsorted(high, start + self.span, "right")
        # Smallest anchor among the symbols first to last - 1, from minima over powers of two.
        bits = U(len(low).bit_length())
        tables = [(anchors >> bits << bits) | np.arange(len(low)).astype(U)]
        while 2 ** len(tables) <= max(1, (last - first).max()):
            step = 2 ** (len(tables) - 1)
            tables.append(np.append(np.minimum(tables[-1][:-step], tables[-1][step:]), tables[-1][-step:]))
        some = last > first
        level = np.zeros(len(start), np.int64)
        level[some] = np.log2(last[some] - first[some]).astype(np.int64)
        best = np.full(len(start), ~U(0))
        for k, table in enumerate(tables):
            here = some & (level == k)
            best[here] = np.minimum(table[first[here]], table[last[here] - 2**k])
        chosen = np.where(some, (best & ((U(1) << bits) - U(1))).astype(np.int64), -1)
        heads, count = run_heads(np.where(some, chosen, -1 - start), text[start], start)
        start, chosen = start[heads], chosen[heads]
        cover = names.of(start, start + count + self.span - 1)
        anchor = np.where(chosen >= 0, anchors[chosen], cover)
        offset = np.where(chosen >= 0, low[chosen] - start, 0)
        return Runs(text[start], start - bounds[text[start]], count, anchor, cover + offset.astype(U))

    def windows(self, texts: Texts, opened: np.ndarray) -> Runs:
        words, bounds = texts.word_names(31)
        text = np.searchsorted(bounds, opened, "right") - 1
        names = [Names(mixed(words ^ U(seed))).of(opened, opened + self.span) for seed in (33, 34)]
        return Runs(text, opened - bounds[text], np.ones(len(opened), np.int64), *names)


def remove_repeated_words(documents: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the remaining words, joined by spaces, as ``kept``.

    Removed is every word in a window of ``window`` words that also starts earlier: in a document with a
    smaller id, or before in the same one. A null text has no words. Ids must be unique.
    """
    return _removed(documents, window, doc_id, text, "kept string", lambda rest: rest.decode())


def repeated_word_digests(documents: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``remove_repeated_words``, with ``kept_sha256`` in place of the words."""
    return _removed(documents, window, doc_id, text, "kept_sha256 string", lambda rest: hashlib.sha256(rest).hexdigest())


def _removed(documents, window, doc_id, text, column, make) -> DataFrame:
    def finish(texts: Texts, owner: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
        starts, _, bounds = texts.words()
        gone = covered(len(starts), bounds[owner] + start, count + window - 1)
        rest = []
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            words = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().split()
            rest.append(make(b" ".join([w for w, out in zip(words, gone[a:b].tolist(), strict=True) if not out] if gone[a:b].any() else words)))
        return [pa.array(np.diff(bounds)), pa.array(np.diff(np.append(0, np.cumsum(gone))[bounds])), pa.array(rest)]

    return repeated_windows(documents, WordWindows(window), finish, f"n_words long, n_removed long, {column}", doc_id, text)
