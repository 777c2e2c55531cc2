"""The corpus operators applied to whole tables of a folder, with digests of their results."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, chat, decontaminate, divergence, language, near_duplicates, packing, quality_model, quality_rules, repeated_bytes, repeated_words, url_reputation, whitening
from starloom.llm.row_ids import by_rows
from starloom.llm.storage import stored

#: Hosts and paths that are allowed or blocked whatever their pages look like.
URL_RULES = tuple(url_reputation.UrlRule(*x.split()) for x in ("block net /", "allow example.net /en/", "block example.com /de/", "allow org /fr/"))

#: Signs of a bad page: advertising words in the url, words ending in rows of symbols, shouted words.
BAD_URL = r"(?i)://[^/?#]*(casino|spam|viagra|porn|lottery|free-?money)"
BAD_TEXT = r"(\w[.,]?(\*\*\*|###|%%%|\$\$\$|&amp;&amp;&amp;) ?){2}|(\p{Lu}{2,}[.,]?!! ){3}"


def rule_filtered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = documents.select("doc_id", quality_rules.verdict(F.col("text")).alias("verdict"))
    counts = [F.col(f"verdict.metrics.{x}").alias(x) for x in quality_rules.COUNTS]
    return rows.select("doc_id", *counts, "verdict.base_failed", "verdict.kept")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url, by rule or by its host's reputation."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    bad = F.col("url").rlike(BAD_URL) | F.col("html").rlike(BAD_TEXT)
    judged = url_reputation.filter_urls(pages, bad, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_low")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the 50,257-token byte-level vocabulary, as digests."""
    def digests(ids: np.ndarray, decoded: str) -> dict:
        return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.tokenized(documents, file, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets overlap by 85 percent or more."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return by_rows(documents, lambda rows: near_duplicates.near_duplicates(rows, percent=85), "doc_id", "component_id")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier document has, as digests."""
    return by_rows(spark.read.parquet(f"{folder}/documents.parquet"), repeated_bytes.repeated_byte_digests, "doc_id")


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word windows that start earlier in the corpus, as digests."""
    return by_rows(spark.read.parquet(f"{folder}/documents.parquet"), repeated_words.repeated_word_digests, "doc_id")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, as digests of what is read back."""
    records = conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = chat.format_chats(records, "conv_id", "record", "turn")
    turns = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = chats.select("conv_id", turns.alias("turns"), chat.loss_text(F.col("segments")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return trained.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the item and how much of it they hold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    index = decontaminate.build_index(spark.read.parquet(f"{folder}/benchmark.parquet"), decontaminate.passage_counts(documents))
    return decontaminate.contaminated(documents, index)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and source; toxic documents count as bad."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return quality_model.score_documents(documents, spark.read.parquet(f"{folder}/labels.parquet"), good, "source", "lang")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates on the eight strongest components, one row each.

    Entries are first brought to whole steps of 1/1024, so that sums over any number of rows are exact. ``deviation`` is
    null where it doesn't fit a long.
    """
    rows = whitening.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = stored(rows.select("vec_id", steps.alias("steps")), "embeddings")
    model = whitening.fit_whitening(rows, "steps", most=8)
    found = stored(whitening.whiten(rows, "steps", model), "whitened")
    error = whitening.identity_error(found, "whitened", len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    away = whitening.deviation(F.col("steps"), model).try_cast("bigint")
    each = found.select("vec_id", away.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms set each source apart."""
    return divergence.audit_sources(spark.read.parquet(f"{folder}/documents.parquet"), least_documents=30, most_terms=50)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as unpadded training sequences of at most 1,024 tokens, with checksums of their ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(documents, file, longest=1024, end_token=0).drop("ids")
