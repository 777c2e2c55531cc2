"""Audit of how the sources of each language differ in the words they use.

A language keeps the terms found in enough of its documents. Each source gives every kept term a smoothed share in
billionths, and two sources differ by the sum of the differences of their shares; the terms that a source uses more
than its language as a whole explain where it stands out. All arithmetic is on whole numbers, so results don't depend
on how the rows are dealt.

Terms are runs of letters and of signs beyond ASCII; only A to Z are lower-cased. Inside a task they are counted in
numpy by length: terms of up to 8 bytes are packed into one 64-bit word and those of up to 16 into two, radix-sorted and
counted by runs; longer ones are sorted as bytes in buckets of similar length. Documents are read twice: first to find the
terms to keep, then to count them by source, so that rare terms, which are most of them, are never counted or shuffled by source.

Missing text, language and source count as empty. Repeated rows count as often as they occur. A source without terms
takes part with a count of 0 everywhere; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.spans import Texts, U, grouped, mixed
from starloom.llm.storage import stored

SLICE_BYTES = 8_000_000
#: Size of the table of kept terms' slots that every task gets: 2**25 bits are 4 MB, however many terms there are.
SLOT_BITS = 25
#: Shares of so many terms and sources are compared at once.
BLOCK_CELLS = 100_000
CHUNK_CELLS = 4_000_000
#: Counts of a task's slices are added up in memory until there are so many rows.
HELD_ROWS = 500_000

#: Letters and bytes beyond ASCII stand for themselves, A to Z for the small letters, all others for 0.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes, with zeros behind the last, and start and length of every term."""
    data = np.append(FOLDED[texts.data], np.zeros(16, np.uint8))
    inside = data[: len(texts.data) + 1] != 0
    first = np.zeros(len(inside), bool)
    first[texts.bounds] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (first | ~before))
    return data, starts, np.flatnonzero(before & (first | ~inside)) - starts


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Terms by length: which ones they are, and the words or the byte strings that stand for them."""
    at_each_byte = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    def word(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        unused = (8 * (8 - np.minimum(size, 8))).astype(U)
        return at_each_byte[at].astype(U) >> unused << unused

    short = np.flatnonzero(lengths <= 8)
    yield short, [word(starts[short], lengths[short])]
    medium = np.flatnonzero((lengths > 8) & (lengths <= 16))
    yield medium, [word(starts[medium], lengths[medium]), word(starts[medium] + 8, lengths[medium] - 8)]
    long = np.flatnonzero(lengths > 16)
    widths = np.ceil(np.log2(lengths[long])).astype(int)
    for width in np.unique(widths):
        some = long[widths == width]
        spans = zip(starts[some].tolist(), lengths[some].tolist(), strict=True)
        yield some, [np.array([data[a : a + n].tobytes() for a, n in spans], f"S{2**width}")]


def _slots(keys: list[np.ndarray]) -> np.ndarray:
    """The place of each packed term in the table of slots; different terms may share one."""
    found = np.zeros(len(keys[0]), U)
    for key in keys:
        if key.dtype.kind == "S":
            key = np.array([zlib.crc32(term) for term in key.tolist()], U)
        found = mixed(found + key + U(1))
    return (found >> U(64 - SLOT_BITS)).astype(np.int64)


def _sorted(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of the keys, the first key counting most: words by radix, 16 bits a round, byte strings by comparison."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        if key.dtype.kind == "S":
            order = order[np.argsort(key[order], kind="stable")]
            continue
        for shift in range(0, 64, 16):
            digit = (key >> U(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _tallied(texts: Texts, groups: np.ndarray, kept: np.ndarray | None) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each group and different term: the group, the term, its occurrences and the texts that hold it.

    With ``kept``, only terms whose slot is set there.
    """
    data, starts, lengths = _terms(texts)
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    for some, keys in _packed(data, starts, lengths):
        if kept is not None:
            slots = _slots(keys)
            hit = kept[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
            some, keys = some[hit], [key[hit] for key in keys]
        if not len(some):
            continue
        keys = [groups[text[some]].astype(U), *keys]
        order = _sorted(keys)
        some = some[order]
        new_run = np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in (key[order] for key in keys)]))
        heads = np.flatnonzero(new_run)
        # Texts come in order within a run, as the sorting is stable.
        new_text = new_run | np.append(True, np.diff(text[some]) != 0)
        first = some[heads]
        yield groups[text[first]], _strings(data, starts[first], lengths[first]), np.diff(np.append(heads, len(some))), np.add.reduceat(new_text.astype(np.int64), heads)


def _counted(documents: DataFrame, keys: list[str], kept: np.ndarray | None = None) -> DataFrame:
    """Occurrences of each term, and the documents that hold it, by the values of ``keys``."""
    shared = None if kept is None else documents.sparkSession.sparkContext.broadcast(kept)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for part, texts in grouped(batches, "text", SLICE_BYTES):
            table = pa.Table.from_batches([part.select(keys)])
            values = table.group_by(keys).aggregate([]).select(keys)
            numbered = values.append_column("group", pa.array(np.arange(len(values))))
            rows = table.append_column("row", pa.array(np.arange(len(table)))).join(numbered, keys).sort_by("row")
            for group, term, count, docs in _tallied(texts, rows["group"].to_numpy(), shared and shared.value):
                named = values.take(pa.array(group))
                yield pa.table([*named.columns, term, count, docs], [*keys, "term", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def summed() -> pa.Table:
            rows = pa.concat_tables(held).group_by([*keys, "term"]).aggregate([("count", "sum"), ("docs", "sum")])
            return rows.select([*keys, "term", "count_sum", "docs_sum"]).rename_columns([*keys, "term", "count", "docs"])

        for table in tables(batches):
            held.append(table)
            if sum(map(len, held)) > HELD_ROWS:
                held = [summed()]
                if len(held[0]) > HELD_ROWS / 2:
                    yield from held.pop().to_batches(max_chunksize=50_000)
        if held:
            yield from summed().to_batches(max_chunksize=50_000)

    found = documents.mapInArrow(run, ", ".join(f"{key} string" for key in keys) + ", term string, count long, docs long")
    return found.groupBy(*keys, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _slot_table(terms: DataFrame) -> np.ndarray:
    """One bit for each slot that a term has. The table has a fixed size; what shares a slot is told apart by a join later."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in grouped(batches, "term"):
            data, starts, lengths = _terms(texts)
            for _, keys in _packed(data, starts, lengths):
                slots = _slots(keys)
                yield pa.RecordBatch.from_pydict({"part": slots >> 5, "bits": np.left_shift(1, slots & 31)})

    parts = terms.select("term").mapInArrow(run, "part long, bits long").groupBy("part").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(2**SLOT_BITS // 32, "<u4")
    table[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return table.view(np.uint8)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, at least 1; null without terms."""
    scaled = (count + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.nullif(total + 5 * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def _pair_sums(sources: pa.Table, cells: pa.Table) -> pa.Table:
    """The summed differences of all pairs of a language's sources over the terms of one block.

    ``sources`` has each source with its share of a term that it lacks, ``cells`` the shares of the terms it has.
    """
    names, absent = sources["source"].combine_chunks(), sources["absent"].to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source = pc.index_in(cells["source"], names).to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, share = term[order], source[order], cells["share"].to_numpy()[order]
    step = max(1, CHUNK_CELLS // len(names))
    for start in range(0, term[-1] + 1 if len(term) else 0, step):
        a, b = np.searchsorted(term, [start, start + step])
        shares = np.tile(absent, (term[b - 1] + 1 - start, 1))
        shares[term[a:b] - start, source[a:b]] = share[a:b]
        for i in range(len(names) - 1):
            sums[i, i + 1 :] += np.abs(shares[:, i + 1 :] - shares[:, i : i + 1]).sum(axis=0)
    one, other = np.triu_indices(len(names), 1)
    lang = pa.repeat(sources["lang"][0], len(one))
    return pa.table({"lang": lang, "one": names.take(pa.array(one)), "other": names.take(pa.array(other)), "value": sums[one, other]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))


def audit_sources(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """How the sources of each language differ, from the columns ``text``, ``lang`` and ``source``.

    For every source of a language, part ``pair`` lists each other source with the summed difference of their shares, and
    part ``term`` the ``most_terms`` terms whose share most exceeds that in the whole language. ``rank`` counts from 1, the
    largest value first, ties in the order of the item's bytes.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(_counted(documents.select("lang", "text"), ["lang"]).where(F.col("docs") >= least_documents).select("lang", "term"), "kept-terms")
    counts = _counted(documents, ["lang", "source"], _slot_table(kept)).select("lang", "source", "term", "count")
    in_language = Window.partitionBy("lang", "term")
    counts = counts.join(kept, ["lang", "term"], "left_semi").withColumn("lang_count", F.sum("count").over(in_language))
    counts = stored(counts, "term-counts")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = sources.fillna(0, ["total", "terms"]).withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    sources = stored(sources, "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))

    above = F.col("share") - _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = _ranked(shares.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0"), "term")

    # A block has at least as many shares as it gives pairs, so that the pairs' partial sums stay in proportion.
    most_sources = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + counts.count() // max(BLOCK_CELLS, most_sources**2)
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    of_language = sources.select("lang", "source", F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)).alias("absent"), block)
    cells = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    sums = of_language.groupBy("lang", "block").cogroup(cells.groupBy("lang", "block")).applyInArrow(_pair_sums, "lang string, one string, other string, value long")
    pairs = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = _ranked(pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value"), "pair")
    return pairs.unionByName(terms.where(F.col("rank") <= most_terms))
