"""Removal of byte strings that an earlier document has too, by bucket-pointer refinement.

Suffixes are put in buckets by their first 16 bytes. Buckets that several documents share are
refined by sorting on the bucket identifiers of later offsets, and what two identifiers name is reused
as one identifier of twice the length, until a bucket stands for a whole string of ``length`` bytes.
Identifiers are 64-bit hashes, so all tasks agree on them, and each string is compared by two that
overlap. Only one suffix per run of strings is sorted at first; see ``repeats`` for how runs are dealt.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.repeats import Runs, covered, repeated_windows, run_heads
from starloom.llm.spans import Names, Texts, U, mixed, seeded, windowed_minimum

GRAMS = (16, 32)


class ByteStrings:
    """Strings of ``span`` bytes, anchored at the q-gram of the smallest identifier inside them."""

    within = False
    levels = len(GRAMS)

    def __init__(self, span: int):
        if span < GRAMS[-1]:
            raise ValueError(f"strings need {GRAMS[-1]} bytes at least")
        self.span = span

    def bounds(self, texts: Texts) -> np.ndarray:
        return texts.bounds

    def runs(self, texts: Texts, level: int, opened: np.ndarray | None = None) -> Runs:
        data, bounds, gram = texts.data, texts.bounds, GRAMS[level]
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.arange(max(len(data) - gram + 1, 0))
        names = Names(seeded(21, 256)[data])
        grams = names.of(at, at + gram)
        low = U(len(data).bit_length())
        best = windowed_minimum((mixed(grams) >> low << low) | at.astype(U), self.span - gram + 1)
        start = np.flatnonzero(text[: len(best)] == text[self.span - 1 :][: len(best)]) if opened is None else opened
        anchor = (best[start] & ((U(1) << low) - U(1))).astype(np.int64)
        heads, count = run_heads(anchor, text[start], start)
        start, anchor = start[heads], anchor[heads]
        cover = names.of(start, start + count + self.span - 1) + (anchor - start).astype(U)
        return Runs(text[start], start - bounds[text[start]], count, grams[anchor], cover)

    def windows(self, texts: Texts, opened: np.ndarray) -> Runs:
        names = Names(seeded(21, 256)[texts.data])

        def refined(at: np.ndarray, size: int) -> np.ndarray:
            """The identifier of ``size`` bytes, from two of half or more of its length."""
            if size <= GRAMS[0]:
                return names.of(at, at + size)
            half = GRAMS[0]
            while 2 * half < size:
                half *= 2
            return mixed(refined(at, half) * U(3) + refined(at + size - half, half))

        part = (self.span + 1) // 2 + 4
        text = np.searchsorted(texts.bounds, opened, "right") - 1
        return Runs(text, opened - texts.bounds[text], np.ones(len(opened), np.int64), refined(opened, part), refined(opened + self.span - part, part))


def remove_repeated_bytes(documents: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes as ``kept``.

    Removed is every byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller id. A null text counts as empty; texts shorter than ``length`` stay whole. Ids must be unique.
    """
    return _removed(documents, length, doc_id, text, "kept binary", lambda rest: rest)


def repeated_byte_digests(documents: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``remove_repeated_bytes``, with ``kept_sha256`` in place of the bytes."""
    return _removed(documents, length, doc_id, text, "kept_sha256 string", lambda rest: hashlib.sha256(rest).hexdigest())


def _removed(documents, length, doc_id, text, column, make) -> DataFrame:
    def finish(texts: Texts, owner: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
        bounds = texts.bounds
        gone = covered(len(texts.data), bounds[owner] + start, count + length - 1)
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        starts = bounds[:-1][bounds[:-1] < len(gone)]
        head[starts] = gone[starts]
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
        rest = [make(texts.data[a:b][~gone[a:b]].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.array(np.diff(bounds)), pa.array(total(gone)), pa.array(total(head)), pa.array(rest)]

    return repeated_windows(documents, ByteStrings(length), finish, f"n_bytes long, n_removed long, n_spans long, {column}", doc_id, text)
