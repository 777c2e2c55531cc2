"""Language identification in two steps: the language family, then the language within it.

A text's features are the shares of its hashed two- and three-byte sequences. A logistic model names the
family; between each two languages of a family a linear support vector machine decides, and the language
with the most wins is the answer. Models are fitted by Spark on at most ``per_language`` labelled texts
of each language, the ones with the smallest hash of their id; every text is then judged whole, in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.spans import Texts, grouped
from starloom.llm.storage import stored

FEATURES = 2048
UNKNOWN = "und"

#: Closely related languages; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "da", "sv", "no"), "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg"), "turkic": ("tr", "az", "kk"), "uralic": ("fi", "et", "hu"),
}


class LanguageModel(NamedTuple):
    """Linear weights: per family, and per pair of languages of one family."""

    families: list[str]
    family_weights: np.ndarray
    family_bias: np.ndarray
    languages: dict[str, list[str]]
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]


def features(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed byte sequences, A-Z as a-z.

    All signs of ASCII but letters count as a blank.
    """
    signs = np.arange(256, dtype=np.int64)
    signs[65:91] += 32
    signs[[b for b in range(128) if not chr(b).isalpha()]] = 32
    data, count = signs[texts.data], len(texts.bounds) - 1
    text = np.repeat(np.arange(count), np.diff(texts.bounds))
    found = np.zeros(count * FEATURES)
    two = data[:-1] * 257 + data[1:]
    for length, code in ((2, two), (3, two[:-1] * 263 + data[2:] if len(data) > 2 else two[:0])):
        own = text[: len(code)] == text[length - 1 :][: len(code)]
        place = text[: len(code)][own] * FEATURES + ((code[own] * 2654435761) >> 12) % FEATURES
        found += np.bincount(place, minlength=count * FEATURES)
    rows = found.reshape(count, FEATURES)
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = 1500) -> LanguageModel:
    """Learns from the rows of ``labelled`` that have a text and a language."""
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # At most ``per_language`` ids for each language, so few that they can go to every task.
    sample = rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").where("text is not null").select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in grouped(batches, "text"):
            rows = features(texts)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES)
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1)))], names=["lang", "features"])

    data = stored(sample.mapInArrow(run, "lang string, features array<float>"), "language-features")
    known = sorted(r["lang"] for r in data.select("lang").distinct().collect())
    languages: dict[str, list[str]] = {}
    for language in known:
        languages.setdefault(family_of(language), []).append(language)
    families = sorted(languages)
    vectors = data.select("lang", array_to_vector("features").alias("features"))

    def labelled_by(groups: list[list[str]]) -> DataFrame:
        label = F.coalesce(*[F.when(F.col("lang").isin(members), float(i)) for i, members in enumerate(groups)])
        return vectors.withColumn("label", label).where("label is not null")

    weights, bias = np.zeros((len(families), FEATURES)), np.zeros(len(families))
    if len(families) > 1:
        fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=8).fit(labelled_by([languages[f] for f in families]))
        weights, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    pairs = {}
    for members in languages.values():
        for a, b in combinations(members, 2):
            fitted = LinearSVC(regParam=1e-3, maxIter=8).fit(labelled_by([[a], [b]]))
            pairs[a, b] = fitted.coefficients.toArray(), fitted.intercept
    return LanguageModel(families, weights, bias, languages, pairs)


def _judge(model: LanguageModel, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row and a score: the family's probability times the mean trust in the wins."""
    logits = rows @ model.family_weights.T + model.family_bias
    shares = np.exp(logits - logits.max(axis=1, keepdims=True))
    shares /= shares.sum(axis=1, keepdims=True)
    family, names, scores = shares.argmax(axis=1), np.full(len(rows), UNKNOWN, object), shares.max(axis=1)
    for i, name in enumerate(model.families):
        own, members = np.flatnonzero(family == i), model.languages[name]
        wins, trust = np.zeros((len(own), len(members))), np.zeros((len(own), len(members)))
        for (a, b), (weights, bias) in model.pairs.items():
            if a in members:
                for_b = 1 / (1 + np.exp(-np.clip(2 * (rows[own] @ weights + bias), -50, 50)))
                for language, share in ((members.index(a), 1 - for_b), (members.index(b), for_b)):
                    wins[:, language] += share > 0.5
                    trust[:, language] += share
        best = (wins * len(members) + trust).argmax(axis=1)
        names[own] = np.array(members, object)[best]
        if len(members) > 1:
            scores[own] *= trust[np.arange(len(own)), best] / (len(members) - 1)
    return names, scores


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``lang_pred`` and ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("written"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in grouped(batches, "text"):
            written = batch["written"].to_numpy(zero_copy_only=False) & bool(shared.value.families)
            names, scores = np.full(len(written), UNKNOWN, object), np.zeros(len(written))
            if written.any():
                names[written], scores[written] = _judge(shared.value, features(texts)[written])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
