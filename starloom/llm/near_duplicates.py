"""Near-duplicate documents by one-permutation MinHash, with every link confirmed on full shingle sets.

1. Each text's set of word shingles is hashed once. The hashes fall into bins, each bin keeps its
   smallest, and empty bins borrow from bins drawn by a universal hash ("optimal densification").
2. Texts with equal sets are one class from here on; its smallest id stands for it. Large groups of
   exact copies thus cost one row each.
3. Bands of bins name buckets. Buckets with the same members are looked at once.
4. A bucket's sets are compared in blocks of bounded size, and each block returns star-shaped links:
   every linked class points to the smallest class it is connected with in the block. A bucket of n
   classes so gives about n links, not n squared, and no task holds more than two blocks.
5. Connected components of the links give the groups.

A null text, and one without words, has an empty set and is linked with nothing. Ids must be unique;
other columns of the input are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import smallest_reachable
from starloom.llm.spans import GROUP_BYTES, Texts, U, grouped, mixed, seeded, whole_groups
from starloom.llm.storage import stored

ROWS = 8
MISSED = 1e-5  # share of the pairs at the threshold that may have no bucket in common
BLOCK_CLASSES, BLOCK_SHINGLES = 400, 200_000


def bands_for(percent: int, rows: int = ROWS) -> int:
    """How many bands leave at most ``MISSED`` of the pairs with this similarity without a common bucket."""
    alike = (percent / 100) ** rows
    return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, by text and in ascending order, and how many each has.

    A text of fewer words than ``size`` has its whole sequence of words as its only shingle.
    """
    words, bounds = texts.word_names(11, fold_case=True)
    factors = seeded(12, size) | U(1)
    counts = np.diff(bounds)
    starts = np.ones(len(words), bool)
    for back in range(1, size):  # the last words of a text start no shingle
        starts[bounds[1:][counts >= back] - back] = False
    names = np.zeros(len(words), U)
    for i in range(min(size, len(words))):
        names[: len(words) - i] += words[i:] * factors[i]
    owner = np.repeat(np.arange(len(counts)), counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        a, n = bounds[i], counts[i]
        names[a] = (words[a : a + n] * factors[:n]).sum(dtype=U) + U(n)
        starts[a] = True
    names, owner = mixed(names[starts]), owner[starts]
    order = np.lexsort((names, owner))
    names, owner = names[order], owner[order]
    new = np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])) if len(names) else np.zeros(0, bool)
    return names[new], np.bincount(owner[new], minlength=len(counts))


def signatures(shingles: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each set; sets must not be empty."""
    empty = ~U(0)
    owner = np.repeat(np.arange(len(counts)), counts)
    found = np.full(len(counts) * bins, empty)
    np.minimum.at(found, owner * bins + (shingles % U(bins)).astype(np.int64), shingles)
    own = found.reshape(-1, bins)
    full, row, column = own.copy(), *np.nonzero(own == empty)
    attempt = 0
    while len(row):
        attempt += 1
        source = (mixed(column.astype(U) * U(0x9E3779B97F4A7C15) + U(attempt)) % U(bins)).astype(np.int64)
        value = own[row, source]
        full[row, column] = value
        row, column = row[value == empty], column[value == empty]
    return full


def sketches(documents: DataFrame, shingle: int, rows: int, bands: int, doc_id: str, text: str) -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit name of its set, and the names of its buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = seeded(13, rows) | U(1)
        for batch, texts in grouped(batches, text):
            names, counts = shingle_sets(texts, shingle)
            ends = np.append(np.zeros(1, np.int64), np.cumsum(counts))
            total = lambda x: (s := np.append(np.zeros(1, U), np.cumsum(x, dtype=U)))[ends[1:]] - s[ends[:-1]]
            some = counts > 0
            minima = signatures(names, counts[some], rows * bands).reshape(-1, bands, rows)
            buckets = mixed((minima * factors).sum(axis=2, dtype=U) + seeded(14, bands))
            offsets = np.append(0, np.cumsum(np.where(some, bands, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch[doc_id], pa.array(counts, pa.int64()), pa.array(total(names).view(np.int64)), pa.array(total(mixed(names ^ U(99))).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.reshape(-1).view(np.int64))),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return documents.select(doc_id, text).mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>")


def _joined_to_smallest(linked: np.ndarray) -> np.ndarray:
    """For each member of a small graph, given as a matrix, the first member that it is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(linked)).min(axis=1)
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _star_links(ids: np.ndarray, names: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of the sets whose similarity reaches ``percent``, as stars around the smallest id."""
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    owner = np.repeat(place, counts)
    _, column = np.unique(names, return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((len(ids), len(ids)), np.float32)
    step = 4096
    cuts = np.searchsorted(column, np.arange(0, column[-1] + step + 1, step))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        has = np.zeros((len(ids), step), np.float32)
        has[owner[a:b], column[a:b] - i * step] = 1
        common += has @ has.T
    size = counts[order]
    together = common.astype(np.int64)
    label = _joined_to_smallest(100 * together >= percent * (size[:, None] + size[None, :] - together))
    ids, far = ids[order], np.flatnonzero(label != np.arange(len(ids)))
    return ids[far], ids[label[far]]


def confirmed_links(members: DataFrame, documents: DataFrame, shingle: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """Links (a, b) between the classes of each bucket of ``members`` (bucket, doc_id, n_shingles)."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = members.join(sizes.select("bucket", blocks.alias("blocks")), "bucket").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id")
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    keys = ["bucket", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            sizes = np.append(0, np.cumsum(pc.binary_length(table["text"]).to_numpy()))[bounds]
            cut = 0
            while cut < len(bounds) - 1:  # some whole groups at a time, of bounded size together
                end = max(cut + 1, int(np.searchsorted(sizes, sizes[cut] + GROUP_BYTES, "right")) - 1)
                part, own = table.slice(bounds[cut], bounds[end] - bounds[cut]), bounds[cut : end + 1] - bounds[cut]
                ids = part["doc_id"].to_numpy()
                names, counts = shingle_sets(Texts(part["text"].combine_chunks()), shingle)
                ends = np.append(0, np.cumsum(counts))
                found = [_star_links(ids[a:b], names[ends[a] : ends[b]], counts[a:b], percent) for a, b in zip(own[:-1], own[1:], strict=True) if b - a > 1]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)], names=["a", "b"])
                cut = end

    # Texts are dealt by id whatever their number, as a broadcast of the members could not grow with them.
    return dealt.join(texts.hint("merge"), "doc_id").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, percent: int = 80, shingle: int = 5, rows: int = ROWS, bands: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``.

    Two texts are linked if their sets' intersection is at least ``percent`` of their union. Unless
    ``bands`` is given, a pair at ``percent`` shares no bucket in at most 1 of 100,000 cases.
    """
    bands = bands or bands_for(percent, rows)
    sketch = stored(sketches(documents, shingle, rows, bands, doc_id, text), "near-duplicate-sketches")
    classes = sketch.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    named = stored(sketch.drop("buckets").join(classes, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "near-duplicate-classes")
    first = named.where("doc_id = class_id and n_shingles > 0").select("doc_id")
    rows_ = sketch.join(first, "doc_id", "left_semi").select(F.explode("buckets").alias("bucket"), "doc_id", "n_shingles")
    held = rows_.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("doc_id"), 24)).alias("members"), F.min("doc_id").alias("first")).where("n > 1")
    once = held.groupBy("n", "members", "first").agg(F.min("bucket").alias("bucket")).select("bucket")
    members = stored(rows_.join(once, "bucket"), "near-duplicate-buckets")
    components = smallest_reachable(confirmed_links(members, documents, shingle, percent, doc_id, text))
    grouped_ = named.join(components, named["class_id"] == components["node"], "left")
    component = F.coalesce("component", "class_id")
    return grouped_.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
