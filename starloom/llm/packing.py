"""Training sequences without padding: token ids cut into pieces whose lengths are powers of two.

A document's ids and an end token are cut into pieces of the longest length, and the rest by its binary digits
into ever shorter powers of two. Each piece is a sequence of its own, so no sequence crosses documents, and pieces of
equal length form a bucket, from which batches of any size are cut without padding.

A null text counts as empty: its end token alone. Documents are encoded whole and never shuffled; ids of documents may
be missing or repeated. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.bpe import WORDS, BpeModel, groups
from starloom.llm.storage import stored


class Encoder:
    """A byte-level BPE vocabulary for encoding only."""

    def __init__(self, definition: str):
        self.model = BpeModel(definition)
        special = self.model.special
        ranks = {token: at for at, token in enumerate(self.model.token_bytes) if at not in special.values()}
        self.fast = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens inside it become those tokens."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern search gives up on about a million spaces in a row
            return self.model.encode([text])[0]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The worker's own encoder, built once."""
    return Encoder(definition)


def cut(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of all pieces of documents with so many tokens, in order, and how many pieces each document has."""
    sizes = longest >> np.arange(longest.bit_length())
    counts = (tokens[:, None] & sizes) > 0
    counts = np.column_stack([tokens // longest, counts[:, 1:]])
    return np.repeat(np.tile(sizes, len(tokens)), counts.ravel()), counts.sum(axis=1)


def pack_documents(documents: DataFrame, tokenizer_file: str, longest: int = 1024, end_token: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents as pieces of at most ``longest`` tokens, a power of two.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``; ``ids``; ``ids_crc32``, the
    checksum of the ids as little-endian 32-bit integers, by which stored pieces can be verified; ``doc_tokens``, the
    end token included; ``sequence_id``, from 0, longest sequences first, without gaps within a length; ``offset``, the
    place in the sequence.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length has to be a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        seen = np.zeros(longest + 1, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in groups(texts):
                encoded = [part for t in texts[a:b] for part in (encoder.encode(t), [end_token])]
                flat = np.concatenate(encoded).astype("<u4")
                tokens = np.array([len(ids) + 1 for ids in encoded[::2]])
                lengths, pieces = cut(tokens, longest)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                place = np.empty(len(lengths), np.int64)
                for size in np.unique(lengths):
                    same = np.flatnonzero(lengths == size)
                    place[same] = seen[size] + np.arange(len(same))
                    seen[size] += len(same)
                yield pa.RecordBatch.from_pydict({
                    doc_id: batch.column(0).slice(a, b - a).take(pa.array(np.repeat(np.arange(b - a), pieces))),
                    "start": starts - np.repeat(np.cumsum(tokens) - tokens, pieces),
                    "length": lengths,
                    "ids": pa.ListArray.from_arrays(np.append(starts, len(flat)).astype(np.int32), flat.view(np.int32)),
                    "ids_crc32": np.array([zlib.crc32(flat[i:j]) for i, j in zip(starts, ends, strict=True)], np.int64),
                    "doc_tokens": np.repeat(tokens, pieces),
                    "place": place,
                })

    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {id_type}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, place long"
    pieces = documents.select(doc_id, text).mapInArrow(run, schema).withColumn("task", F.spark_partition_id())
    pieces = stored(pieces, "pieces")  # a repeated task may deal rows to other places: numbers come from what is stored
    # One row for each task and length, so the running sum and the broadcast stay small.
    earlier = Window.orderBy(F.desc("length"), "task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    firsts = firsts.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first"))
    numbered = pieces.join(F.broadcast(firsts), ["task", "length"])
    return numbered.select(
        doc_id, "start", "length", "ids", "ids_crc32", "doc_tokens", (F.col("first") + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
