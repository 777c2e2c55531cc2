"""Documents that hold benchmark passages, also reworded ones, found by latent semantic retrieval.

1. Texts are cut into half-overlapping passages. How many passages hold each hashed word is counted over
   the whole corpus and weighs the words.
2. The items of the benchmark are cut into parts no longer than a passage. A randomised singular value decomposition
   of their weighted words, summed up by Spark tasks, gives one latent space of fixed rank for all of them.
3. Every passage of every document is projected into that space once and compared with all parts by cosine. The
   projection blurs cosines, so the limit leaves room for that, and what passes it is weighed by its own words.
4. Candidates are confirmed on the words themselves: the longest common subsequence has to cover most of
   the item; for a smaller share, the item's answer or else its rarest words must occur there too.

The benchmark may have any number of items. Its parts are broadcast in portions of bounded size, usually a single
one, and the documents are read once for each. These are read in place and never shuffled. A null text holds nothing, and
an item without words is found nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.spans import Texts, U, grouped
from starloom.llm.storage import stored

FEATURES = 1 << 16
STEP = 24  # words between the starts of passages, which have twice as many
HELD = 0.4  # of a part's weight in a passage make it a candidate; one of two passages has half of it
BLUR = 0.7  # share of a limit that a cosine in the latent space has to reach
FREQUENT = 256  # words of the space
RANK = 128  # of the latent space
SPARE = 16  # further columns that make the decomposition exact enough
PRODUCTS = 3  # with all parts that the decomposition takes
CHUNK = 256  # parts that are handled at once
PORTION_PARTS = 1 << 14  # that are searched for at once
LEAK = "doc_id long, item_id long, cosine double, common double"


def _features(names: np.ndarray) -> np.ndarray:
    return (names % U(FEATURES)).astype(np.int64)


def passage_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """For each hashed word, how many stretches of ``STEP`` words hold it; the last value counts all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for _, texts in grouped(batches, text):
            names, bounds = texts.word_names(41, fold_case=True)
            block, blocks = _blocks(bounds)
            seen = np.sort(block * FEATURES + _features(names))
            seen = seen[np.append(True, seen[1:] != seen[:-1])[: len(seen)]]
            total[:FEATURES] += np.bincount(seen % FEATURES, minlength=FEATURES)
            total[FEATURES] += blocks
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["feature", "n"])

    counts = np.zeros(FEATURES + 1, np.int64)
    for row in documents.select(text).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        counts[row["feature"]] = row["n"]
    return counts


def _blocks(bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """The stretch of ``STEP`` words that each word belongs to, counted over all texts, and how many there are."""
    counts = np.diff(bounds)
    blocks = -(-counts // STEP)
    first = np.append(0, np.cumsum(blocks))
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    return np.repeat(first[:-1], counts) + within // STEP, int(first[-1])


class Item(NamedTuple):
    """One item of the benchmark, as names of its words."""

    id: int | None
    names: np.ndarray
    different: np.ndarray
    counts: np.ndarray
    rare: np.ndarray
    answer: np.ndarray

    def shared(self, around: np.ndarray) -> int:
        """How many of the item's words occur among others."""
        at = np.minimum(np.searchsorted(self.different, around), len(self.different) - 1)
        held = np.zeros(len(self.different), bool)
        held[at[self.different[at] == around]] = True
        return int(self.counts[held].sum())


class Space(NamedTuple):
    """The latent space: the row of each hashed word, frequent words first, and the weighted vectors of those rows."""

    row: np.ndarray
    words: np.ndarray


class Parts(NamedTuple):
    """Parts of items: latent directions, lengths, items, and what each of their words adds to a product."""

    latent: np.ndarray
    length: np.ndarray
    owner: np.ndarray
    keys: np.ndarray
    adds: np.ndarray


class LatentIndex(NamedTuple):
    """The benchmark (item_id, text, answer), of any size, the weights of words and the latent space."""

    items: DataFrame
    weights: np.ndarray
    space: Space

    def portions(self) -> Iterator[tuple[list[Item], Parts]]:
        """All items, in portions that are small enough to be held in every task."""
        items, parts = [], []
        for row in self.items.toLocalIterator():
            names, answer = (Texts(pa.array([row[x]], pa.string())).word_names(41, fold_case=True)[0] for x in ("text", "answer"))
            if len(names):
                rare = np.unique(names[np.argsort(-self.weights[_features(names)], kind="stable")[:3]])
                parts += [(len(items), part) for part in _parts(names)]
                items.append(Item(row["item_id"], names, *np.unique(names, return_counts=True), rare, answer))
            if len(parts) >= PORTION_PARTS:
                yield items, self._placed(parts)
                items, parts = [], []
        if items:
            yield items, self._placed(parts)

    def _placed(self, parts: list[tuple[int, np.ndarray]]) -> Parts:
        codes = [_features(names) for _, names in parts]
        latent = np.array([self.space.words[self.space.row[c]].sum(0) for c in codes])
        latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-12)[:, None]
        of = np.repeat(np.arange(len(parts)), [len(c) for c in codes])
        keys, counts = np.unique(of * FEATURES + np.concatenate(codes), return_counts=True)
        squares = self.weights[keys % FEATURES] ** 2 * counts
        length = np.sqrt(np.bincount(keys // FEATURES, squares * counts))
        return Parts(latent, length, np.array([i for i, _ in parts]), keys, squares / length[keys // FEATURES])


def _parts(names: np.ndarray) -> list[np.ndarray]:
    """An item cut into parts no longer than a passage. Two neighbouring passages cover any such part."""
    return np.array_split(names, -(-len(names) // (2 * STEP)))


def _used_features(items: DataFrame) -> np.ndarray:
    """The hashed words that occur in the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(FEATURES, bool)
        for _, texts in grouped(batches, "text"):
            used[_features(texts.word_names(41, fold_case=True)[0])] = True
        yield pa.RecordBatch.from_pydict({"feature": np.flatnonzero(used)})

    return np.sort(np.array([r[0] for r in items.select("text").mapInArrow(run, "feature long").distinct().collect()], np.int64))


def _product(items: DataFrame, weights: np.ndarray, place: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``A.T @ A @ right`` for the matrix ``A`` of all parts by hashed words, each part of length one.

    ``right`` has rows for the words of the items only, and ``place`` gives the row of each hashed word. Each task adds up its
    own parts; the sums travel in slices of rows and are added up again by slice.
    """
    context, width, rows = items.sparkSession.sparkContext, right.shape[1], 256
    shared = context.broadcast((weights, place, right))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, place, right = shared.value
        total = np.zeros(right.shape, np.float32)
        for _, texts in grouped(batches, "text"):
            names, bounds = texts.word_names(41, fold_case=True)
            parts = [_features(part) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a for part in _parts(names[a:b])]
            for i in range(0, len(parts), CHUNK):
                some, column = np.unique(np.concatenate(parts[i : i + CHUNK]), return_inverse=True)
                of = np.repeat(np.arange(len(parts[i : i + CHUNK])), [len(c) for c in parts[i : i + CHUNK]])
                matrix = np.zeros((of[-1] + 1, len(some)), np.float32)
                np.add.at(matrix, (of, column), weights[some[column]])
                matrix /= np.linalg.norm(matrix, axis=1)[:, None]
                total[place[some]] += matrix.T @ (matrix @ right[place[some]])
        for i in np.unique(np.flatnonzero(total.any(axis=1)) // rows).tolist():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "sums": [total[i * rows : (i + 1) * rows].tobytes()]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch["slice"].to_pylist(), batch["sums"], strict=True):
                totals[i] = totals.get(i, np.float32(0)) + np.frombuffer(sums.as_buffer(), np.float32)
        for i, sums in totals.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "sums": [sums.tobytes()]})

    schema = "slice int, sums binary"
    result = np.zeros(right.shape, np.float32)
    for row in items.select("text").mapInArrow(multiply, schema).repartition("slice").mapInArrow(add_up, schema).toLocalIterator():
        result[row["slice"] * rows : (row["slice"] + 1) * rows] = np.frombuffer(row["sums"], np.float32).reshape(-1, width)
    shared.destroy()
    return result


def _decomposed(items: DataFrame, weights: np.ndarray, rank: int) -> Space:
    """The strongest right singular vectors of all parts, by a randomised decomposition.

    Each product with all parts draws random columns closer to the strongest directions. The last one also gives
    the singular values within the plane that they span.
    """
    some = _used_features(items)
    some = some[np.argsort(weights[some], kind="stable")]  # frequent words first
    row = np.full(FEATURES, -1, np.int32)
    row[some] = np.arange(len(some))
    if not len(some):
        return Space(row, np.zeros((0, 1), np.float32))
    random, right = np.random.default_rng(7), np.zeros((len(some), rank + SPARE), np.float32)
    for i in range(0, FEATURES, CHUNK):  # the same numbers for a word whatever other words there are
        own = np.flatnonzero(row[i : i + CHUNK] >= 0)
        right[row[i + own]] = random.standard_normal((CHUNK, rank + SPARE), np.float32)[own]
    drawn = _product(items, weights, row, right)
    for _ in range(PRODUCTS - 1):
        plane = np.linalg.qr(drawn.astype(np.float64))[0]
        drawn = _product(items, weights, row, plane.astype(np.float32))
    squares, turn = np.linalg.eigh(plane.T @ drawn)
    strong = np.flatnonzero(squares > 1e-5 * squares[-1])[-rank:]
    return Space(row, (plane @ turn[:, strong] * weights[some, None]).astype(np.float32))


def build_index(benchmark: DataFrame, counts: np.ndarray, item_id: str = "item_id", text: str = "text", answer: str | None = None, rank: int = RANK) -> LatentIndex:
    """The latent index of all items, in a space of at most ``rank`` dimensions."""
    found = F.col(answer) if answer else F.lit(None).cast("string")
    # No weight is zero: the words of a passage that many documents copy are frequent as well.
    weights = np.maximum(np.log((counts[-1] + 2) / (counts[:-1] + 1)), 0.1).astype(np.float32)
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"), found.alias("answer"))
    return LatentIndex(items, weights, _decomposed(items, weights, rank))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if at := places.get(word):
            match = row & at
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _projected(space: Space, codes: np.ndarray, block: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The latent direction of every passage."""
    known = np.flatnonzero(space.row[codes] >= 0)
    where, rows = block[known], space.row[codes[known]]
    usual, most = rows < FREQUENT, min(FREQUENT, len(space.words))
    # Frequent words are counted and multiplied at once, the others added one by one.
    counts = np.bincount(where[usual] * most + rows[usual], minlength=len(joined) * most)
    latent = counts.reshape(-1, most).astype(np.float32) @ space.words[:most]
    where, rows = where[~usual], rows[~usual]
    place = np.arange(len(where)) - np.searchsorted(where, where)
    order = np.argsort(place.astype(np.uint8), kind="stable")
    for own in np.split(order, np.cumsum(np.bincount(place))):  # the first word of every stretch, then the second
        latent[where[own]] += space.words[rows[own]]
    latent[joined] += latent[np.flatnonzero(joined) + 1]
    return latent / np.maximum(np.linalg.norm(latent, axis=1), 1e-6)[:, None]


def _candidates(latent: np.ndarray, length: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: Parts, space: Space, cosine: float) -> Iterator[tuple[int, int, float]]:
    """Passages and parts that resemble each other, with their cosine.

    A short part has a small cosine with a whole passage, even if all of it is there, so its limit is lower.
    """
    rows = space.row[codes]  # the last column of the table is for words that no part has
    for i in range(0, len(parts.length), CHUNK):
        table = np.zeros((CHUNK, len(space.words) + 1), np.float32)
        own = slice(*np.searchsorted(parts.keys, [i * FEATURES, (i + CHUNK) * FEATURES]))
        table[parts.keys[own] // FEATURES - i, space.row[parts.keys[own] % FEATURES]] = parts.adds[own]
        limit = np.minimum(cosine, HELD * parts.length[i : i + CHUNK] / length[:, None])
        passage, part = np.nonzero(latent @ parts.latent[i : i + CHUNK].T >= BLUR * limit)
        limit, part = limit[passage, part], part + i
        for a in range(0, len(part), 1 << 14):  # weighed by their own words
            own, of = passage[a : a + (1 << 14)], part[a : a + (1 << 14)]
            size = ends[own] - starts[own]
            pair = np.repeat(np.arange(len(own)), size)
            word = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + starts[own][pair]
            near = np.bincount(pair, table[(of - i)[pair], rows[word]], len(own)) / length[own]
            for j in np.flatnonzero(near >= limit[a : a + (1 << 14)]).tolist():
                yield int(own[j]), int(of[j]), float(near[j])


def _search(batches: Iterator[pa.RecordBatch], items: list[Item], parts: Parts, space: Space, weights: np.ndarray, cosine: float, sure: float, likely: float) -> Iterator[pa.RecordBatch]:
    for batch, texts in grouped(batches, "text"):
        names, bounds = texts.word_names(41, fold_case=True)
        block, count = _blocks(bounds)
        if not count:
            continue
        codes = _features(names)
        heads = np.searchsorted(block, np.arange(count))
        owner = np.searchsorted(bounds, heads, "right") - 1
        size = np.bincount(block, weights[codes] ** 2, count)
        # A passage is a stretch with the next one of the same text.
        joined = np.append(owner[1:] == owner[:-1], False)
        size[joined] += size[np.flatnonzero(joined) + 1]
        length = np.sqrt(np.maximum(size, 1e-6))
        ends = np.append(heads[1:], len(codes))
        ends[joined] = ends[np.flatnonzero(joined) + 1]
        latent = _projected(space, codes, block, joined)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for passage, part, near in _candidates(latent, length, codes, heads, ends, parts, space, cosine):
            item = items[parts.owner[part]]
            own, key = item.names, (int(owner[passage]), int(parts.owner[part]))
            if len(own) > 2 * STEP and key in best and best[key][0] == 1:
                continue  # a long item that was found whole
            a, b = bounds[key[0]], bounds[key[0] + 1]
            around = names[max(a, heads[passage] - len(own)) : min(b, heads[passage] + 2 * STEP + len(own))]
            if item.shared(around) < likely * len(own):
                continue
            share = common_subsequence(own, around) / len(own)
            telling = item.answer if len(item.answer) else item.rare
            if share >= sure or share >= likely and np.isin(telling, around).all():
                best[key] = max(best.get(key, (0.0, 0.0)), (share, near))
        if best:
            ids = batch["doc_id"].take(pa.array([k[0] for k in best]))
            columns = [ids, pa.array([items[k[1]].id for k in best], pa.int64()), pa.array([v[1] for v in best.values()]), pa.array([v[0] for v in best.values()])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "cosine", "common"])


def contaminated(documents: DataFrame, index: LatentIndex, cosine: float = 0.3, sure: float = 0.75, likely: float = 0.55, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, item_id, cosine, common) for each item that a document holds.

    ``common`` is the share of the item's words in the common subsequence. From ``sure`` on it is enough;
    from ``likely`` on the answer, or else the item's rarest words, must be near the passage as well.
    """
    context, weights = documents.sparkSession.sparkContext, index.weights
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    leaks = documents.sparkSession.createDataFrame([], LEAK)
    for portion in index.portions():
        shared = context.broadcast((*portion, index.space, weights))
        found = texts.mapInArrow(lambda batches, shared=shared: _search(batches, *shared.value, cosine, sure, likely), LEAK)
        leaks = leaks.union(stored(found, "benchmark-leaks"))
        shared.destroy()
    return leaks
