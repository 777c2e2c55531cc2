"""Prepares a corpus for training in five stages, each a function of (spark, docs, folder).

``docs`` has the columns of the documents table. Each stage gets what the one before it kept; the last
returns the token ids. Ids may be missing or repeated: every row counts as a document. ``run`` stores every stage's result in the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, decontaminate, near_duplicates, quality_rules, repeated_bytes
from starloom.llm.row_ids import ROW, with_row_ids
from starloom.llm.storage import stored


def drop_rule_failures(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality_rules.verdict(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    rows = with_row_ids(docs)
    groups = near_duplicates.near_duplicates(rows, doc_id=ROW)
    return rows.join(groups.where("kept").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def _without_broken_signs(kept: Column) -> Column:
    """The text of bytes of which some were cut out, without what cuts leave of a sign; replacement signs of the text stay."""
    marked = F.replace(F.replace(kept.cast("string"), F.lit("\x01"), F.lit("\x010")), F.lit("\ufffd"), F.lit("\x011"))
    whole = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x011"), F.lit("\ufffd")), F.lit("\x010"), F.lit("\x01"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the strings of 50 bytes that an earlier one has too.

    A sign that a cut leaves in part is dropped. Untouched texts stay as they are, null ones too.
    """
    rows = with_row_ids(docs)
    cuts = repeated_bytes.remove_repeated_bytes(rows, doc_id=ROW).where("n_removed > 0")
    rest = cuts.select(F.col("doc_id").alias(ROW), _without_broken_signs(F.col("kept")).alias("__rest__"))
    text = F.coalesce("__rest__", "text")
    return rows.join(rest, ROW, "left").withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    index = decontaminate.build_index(spark.read.parquet(f"{folder}/benchmark.parquet"), decontaminate.passage_counts(docs))
    rows = with_row_ids(docs)
    leaks = decontaminate.contaminated(rows, index, doc_id=ROW).select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(leaks, ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the id and the source of its document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, file, keep=("doc_id", "lang", "source")).drop("decoded")


STAGES = [
    ("quality rules", drop_rule_failures),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
