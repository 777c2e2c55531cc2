"""Learned operators on the given documents and on made-up passages."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import decontaminate, language, quality_model


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_held_out_languages(documents):
    train, test = documents.where("doc_id % 4 <> 0"), documents.where("doc_id % 4 = 0 and lang is not null and length(text) > 100")
    found = language.identify_languages(test, language.fit_languages(train)).join(test, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_without_letters_or_model(spark):
    rows = spark.createDataFrame([(1, None), (2, "12 .."), (3, "abc")], "doc_id long, text string")
    model = language.fit_languages(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {tuple(r) for r in language.identify_languages(rows, model).collect()} == {(i, "und", 0.0) for i in (1, 2, 3)}


def test_benchmark_items_verbatim_and_reworded(spark, documents, data_root):
    benchmark = spark.read.parquet(os.path.join(data_root, "sf0.01", "benchmark.parquet"))
    item = benchmark.where("item_id = 7").first()["text"].split()
    reworded = " ".join(w for i, w in enumerate(item) if i % 9)  # every ninth word is left out
    clean = documents.where("length(text) > 500").orderBy("doc_id").limit(20)
    made_up = clean.selectExpr("doc_id + 1000000 doc_id", f"concat(text, ' {reworded} ', text) text")
    index = decontaminate.build_index(benchmark, decontaminate.passage_counts(documents))
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(made_up, index).collect()}
    assert {(r["doc_id"], 7) for r in made_up.collect()} <= found
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    verbatim = {(d, b["item_id"]) for b in benchmark.collect() for d, t in texts.items() if b["text"] in t}
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(documents, index).collect()} >= verbatim


def test_every_item_of_a_large_benchmark(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(20000)}" for _ in range(40)) for _ in range(5000)]  # made-up words
    benchmark = spark.range(5000, 50_001).selectExpr("id item_id", "'' text").union(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    filler = lambda: " ".join(f"v{rng.randrange(20000)}" for _ in range(30))
    rows = [(i, f"{filler()} {texts[i]} {filler()}") for i in range(0, 5000, 10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    index = decontaminate.build_index(benchmark, decontaminate.passage_counts(documents))
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(documents, index).collect()) == [(i, i) for i, _ in rows]


def test_reworded_items_of_a_benchmark_far_above_the_rank(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(20000)}" for _ in range(rng.randrange(15, 60))) for _ in range(5000)]  # made-up words
    other = lambda n: " ".join(f"w{rng.randrange(20000)}" for _ in range(n))
    changed = lambda text: " ".join(w if i % 6 else other(1) for i, w in enumerate(text.split(), 1))  # every sixth word is replaced
    rows = [(i, f"{other(40)} {changed(texts[i])} {other(40)}") for i in range(0, 5000, 10)] + [(i, other(120)) for i in range(1, 5000, 10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    index = decontaminate.build_index(benchmark, decontaminate.passage_counts(documents))
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(documents, index).collect()}
    reworded = {(i, i) for i in range(0, 5000, 10)}
    assert len(found & reworded) >= 0.95 * len(reworded) and found <= reworded


def test_latent_space_holds_the_strongest_directions(spark):
    rng = np.random.default_rng(3)
    topics = [[f"t{k}x{i}" for i in range(30)] for k in range(12)]  # made-up words, few of them shared by topics
    texts = [" ".join(rng.choice(topics[i % 12], 20).tolist() + [f"u{i % 7}"]) for i in range(600)]
    items = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    space = decontaminate._decomposed(items, np.ones(decontaminate.FEATURES, np.float32), 12)
    names = [decontaminate._features(decontaminate.Texts(pa.array([t])).word_names(41, True)[0]) for t in texts]
    matrix = np.array([np.bincount(space.row[n], minlength=len(space.words)) for n in names], float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    assert np.allclose(space.words.T @ space.words, np.eye(12), atol=1e-4)
    best = np.linalg.svd(matrix, compute_uv=False)[:12]
    assert np.linalg.norm(matrix @ space.words) >= 0.99 * np.linalg.norm(best)


def test_leaks_in_odd_tables(spark):
    item = " ".join(f"w{i}" for i in range(30))  # made up
    rows = [(1, None, 0), (2, "", 0), (None, item, 1), (3, item, 2), (3, item, 2), (4, "x " * 5000 + item + " y" * 5000, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " ")], "item_id long, text string")
    leaks = lambda docs, items: decontaminate.contaminated(docs, decontaminate.build_index(items, decontaminate.passage_counts(docs)))
    found = leaks(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(None, 7), (3, 7), (4, 7)} and len(found) == 8
    assert leaks(documents.where("false"), benchmark).isEmpty() and leaks(documents, benchmark.where("false")).isEmpty()


def test_long_and_short_items(spark):
    items = [" ".join(f"w{i}" for i in range(1500)), "three short words"]  # made up
    filler = lambda n: " ".join(f"v{n}x{i}" for i in range(100))
    documents = spark.createDataFrame([(i, f"{filler(i)} {t} {filler(i + 10)}") for i, t in enumerate([*items, ""])], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    index = decontaminate.build_index(benchmark, decontaminate.passage_counts(documents))
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(documents, index).collect()) == [(0, 0), (1, 1)]


def test_item_in_a_third_of_short_documents(spark):
    item = " ".join(f"w{i}" for i in range(40))  # made up
    filler = lambda n, size: " ".join(f"v{n}x{i}" for i in range(size))
    rows = [(i, filler(i, 60) if i % 3 else f"{filler(i, 10)} {item} {filler(-i, 10)}") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    index = decontaminate.build_index(benchmark, decontaminate.passage_counts(documents))
    assert sorted(r["doc_id"] for r in decontaminate.contaminated(documents, index).collect()) == list(range(0, 300, 3))


def test_quality_separates_labelled_documents(spark, documents, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    scored = quality_model.score_documents(documents, labels.where("doc_id % 3 <> 0"), good, "source", "lang")
    assert scored.count() == documents.count()
    held_out = scored.join(labels.where("doc_id % 3 = 0").select("doc_id", good.alias("good")).dropna(), "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = {r[0]: r[1] for r in held_out}
    assert shares[True] > 0.95 and shares[False] < 0.5


def test_space_is_fitted_on_the_words_of_the_benchmark_only(spark, monkeypatch):
    """The items are made up for the test."""
    items, rows, product = spark.createDataFrame([("one two three",), ("three four",)], "text string"), [], decontaminate._product
    monkeypatch.setattr(decontaminate, "_product", lambda *given: rows.append(len(given[-1])) or product(*given))
    decontaminate._decomposed(items, np.ones(decontaminate.FEATURES, np.float32), 4)
    assert set(rows) == {4}
