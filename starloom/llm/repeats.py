"""Fixed-length windows of texts that also start earlier in the corpus, found without shipping them all.

A window is ``span`` consecutive units (bytes or words). Every window owns an anchor inside it that its
content alone decides, so equal windows have equal anchors, and neighbouring windows share theirs. One
row per run of windows with a common anchor is shuffled:

1. Runs are sorted by anchor, then by everything their windows cover. A run whose whole cover occurs
   earlier is repeated. An anchor seen under one cover only is settled: its windows are new.
2. Where the same anchor lies under different covers, at the edges of repeats and in common phrases, the
   windows get longer anchors of the next level and are sorted again. What is left after the last level
   is compared window by window.

Runs that repeat within one slice of texts are settled in the map task, so a passage that a third of all
documents share is one row per slice and not one per document. Sorted rows stream through the tasks; no
group is ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.spans import Texts, grouped
from starloom.llm.storage import stored

ROW = "anchor long, cover long, doc_id long, start long, count int"


class Runs(NamedTuple):
    """Runs of windows: text, first window and number of windows of each, with its two names."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    cover: np.ndarray


class Scheme(Protocol):
    """How texts are cut into units and windows named."""

    span: int
    levels: int
    within: bool  #: whether an earlier start in the same document counts

    def runs(self, texts: Texts, level: int, opened: np.ndarray | None = None) -> Runs:
        """Runs of all windows, or of those that start at the ``opened`` units, counted over all texts."""


    def windows(self, texts: Texts, opened: np.ndarray) -> Runs:
        """Each of these windows as a run of its own."""

    def bounds(self, texts: Texts) -> np.ndarray:
        """The first unit of each text, and the end."""


def run_heads(anchor: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows with one anchor begin, and how many windows they have."""
    head = np.ones(len(start), bool)
    head[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    heads = np.flatnonzero(head)
    return heads, np.diff(np.append(heads, len(start)))


def _repeated(anchor: np.ndarray, cover: np.ndarray, doc: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows sorted by all three: which repeat an earlier one; where anchors, and where covers begin."""
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_cover = new_anchor | np.append(True, cover[1:] != cover[:-1])
    first = np.flatnonzero(new_cover)[np.cumsum(new_cover) - 1]
    return (~new_cover if within else doc > doc[first]), new_anchor, new_cover


def _batch(anchor, cover, doc, start, count) -> pa.RecordBatch:
    columns = [anchor.view(np.int64), cover.view(np.int64), doc, start.astype(np.int64), count.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "cover", "doc_id", "start", "count"])


def _sliced(runs: Runs, ids: np.ndarray, within: bool) -> pa.RecordBatch:
    """Rows for the shuffle. Runs settled within the slice are joined and carry a negative count."""
    doc = ids[runs.text]
    order = np.lexsort((runs.start, doc, runs.cover, runs.anchor))
    repeated = np.zeros(len(doc), bool)
    if len(doc):
        repeated[order] = _repeated(runs.anchor[order], runs.cover[order], doc[order], within)[0]
    known = np.flatnonzero(repeated)
    head = np.ones(len(known), bool)
    head[1:] = (runs.text[known[1:]] != runs.text[known[:-1]]) | (runs.start[known[1:]] != runs.start[known[:-1]] + runs.count[known[:-1]])
    total = np.add.reduceat(runs.count[known], np.flatnonzero(head)) if len(known) else runs.count[known]
    known, fresh = known[head], np.flatnonzero(~repeated)
    rows = np.concatenate([fresh, known])
    return _batch(runs.anchor[rows], runs.cover[rows], doc[rows], runs.start[rows], np.concatenate([runs.count[fresh], -total]))


def _judged(batches: Iterator[pa.RecordBatch], within: bool, single: bool) -> Iterator[pa.RecordBatch]:
    """Streams sorted runs; passes on the repeated ones and those to be looked at window by window.

    The latter have a negative count. Kept between batches are only the first runs of the last anchor.
    """
    names = ["anchor", "cover", "doc_id", "start", "count"]
    held: list[np.ndarray] | None = None  # of the last anchor: first rows of its first and last cover
    told = several = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch[n].to_numpy() for n in names]
        settled = rows[4] < 0
        if settled.any():
            yield _batch(*[r[settled] for r in rows[:4]], -rows[4][settled])
            rows = [r[~settled] for r in rows]
            if not len(rows[0]):
                continue
        old = len(held[0]) if held else 0
        if held:
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        anchor, cover, doc, start, count = rows
        repeated, new_anchor, new_cover = _repeated(anchor, cover, doc, within)
        owner = np.cumsum(new_anchor) - 1
        covers = np.bincount(owner, new_cover)
        if old and several:
            covers[0] = max(covers[0], 2)
        new = np.arange(len(doc)) >= (old if told else 0)
        opened = ~repeated & (covers[owner] > 1) & new
        repeated &= np.arange(len(doc)) >= old
        out = repeated if single else repeated | opened
        if out.any():
            yield _batch(anchor[out], cover[out], doc[out], start[out], np.where(repeated, count, -count)[out])
        several = told = bool(covers[-1] > 1)
        last = np.flatnonzero(owner == owner[-1])
        first_rows = ~_repeated(anchor[last], cover[last], doc[last], within)[0]
        if told:  # only what later rows of the same cover are compared with
            last = last[np.flatnonzero(new_cover[last])[-1:]]
        else:
            last = last[first_rows]
        held = [r[last] for r in rows]


def _stream(rows: DataFrame, within: bool, single: bool) -> DataFrame:
    keys = ["anchor", "cover", "doc_id", "start"]
    return rows.repartition("anchor").sortWithinPartitions(*keys).mapInArrow(lambda b: _judged(b, within, single), ROW)


def repeated_windows(documents: DataFrame, scheme: Scheme, finish: Callable[[Texts, np.ndarray, np.ndarray, np.ndarray], list[pa.Array]], schema: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, the columns that ``finish(texts, text index, start, count)`` makes of its repeats."""
    whole = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    within, fields = scheme.within, [x.split()[0] for x in schema.split(",")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in grouped(batches, "text"):
            yield _sliced(scheme.runs(texts, 0), batch["doc_id"].to_numpy(), within)

    def listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spans = batch["spans"]
        flat, counts = spans.flatten(), np.diff(spans.offsets.to_numpy())
        counts = np.where(spans.is_valid().to_numpy(zero_copy_only=False), counts, 0)
        return np.repeat(np.arange(len(counts)), counts), flat.field("start").to_numpy(), flat.field("count").to_numpy()

    def open_up(level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in grouped(batches, "text"):
                owner, start, count = listed(batch)
                opened = np.sort(_spans(scheme.bounds(texts)[owner] + start, count))
                runs = scheme.runs(texts, level, opened) if level < scheme.levels else scheme.windows(texts, opened)
                yield _sliced(runs, batch["doc_id"].to_numpy(), within)
        return run

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in grouped(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *finish(texts, *listed(batch))], names=["doc_id", *fields])

    def with_spans(rows: DataFrame, how: str) -> DataFrame:
        spans = rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
        return whole.join(spans, "doc_id", how)

    rows, repeats = whole.mapInArrow(find, ROW), None
    for level in range(1, scheme.levels + 2):
        last = level > scheme.levels
        judged = stored(_stream(rows, within, last).select("doc_id", "start", "count"), "repeated-windows")
        found = judged.where("count > 0")
        repeats = repeats.union(found) if repeats else found
        if not last:
            opened = judged.where("count < 0").select("doc_id", "start", F.abs("count").alias("count"))
            rows = with_spans(opened, "inner").mapInArrow(open_up(level), ROW)
    return with_spans(repeats, "left").mapInArrow(close, f"doc_id long, {schema}")


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in at least one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
