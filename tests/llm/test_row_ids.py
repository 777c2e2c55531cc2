"""Documents whose ids are missing or repeated; all texts are made up."""

import corpus_pipeline
import pytest

from starloom.llm import queries

TEXT = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
ROWS = [(None, TEXT["a"]), (None, TEXT["b"]), (7, TEXT["c"]), (7, TEXT["c"]), (7, TEXT["d"]), (3, TEXT["e"]), (9, f"{TEXT['e']} {TEXT['b']} {TEXT['d']}"), (9, f"{TEXT['e']} {TEXT['b']} {TEXT['d']}")]


@pytest.fixture()
def folder(spark, workdir):
    rows = [(i, t, len(t)) for i, t in ROWS]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    return workdir


def test_every_row_is_a_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in single.collect()) == sorted({(i or 0, t) for i, t in ROWS})
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()
    assert sorted(r["doc_id"] or 0 for r in cut) == sorted(i or 0 for i, _ in ROWS)
    assert sorted(r["text"] == "" for r in cut if r["doc_id"] == 7) == [False, False, True]


def test_stages_keep_columns_of_any_name_and_old_replacement_signs(spark, folder):
    # Made-up texts with signs that an earlier conversion left, and a passage that two documents share in the middle of an accent.
    shared = "é" * 60
    rows = [(1, f"\ufffd first {shared} end", 5, "x"), (2, f"\ufffd\x01 second {shared} \ufffd end", 6, "y"), (2, f"\ufffd third! {shared[1:]}è\ufffd", 6, "z")]
    docs = spark.createDataFrame([(i, t, len(t), r, s) for i, t, r, s in rows], "doc_id long, text string, n_chars long, row_id int, rest string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert sorted((r["row_id"], r["rest"]) for r in found.collect()) == [(5, "x"), (6, "y"), (6, "z")]
    texts = {r["rest"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    assert texts["x"] == rows[0][1]
    assert texts["y"] == "\ufffd\x01 second\ufffd end" and texts["z"] == "\ufffd third!\ufffd"


def test_operators_return_every_row(spark, folder):
    ids = sorted(i or 0 for i, _ in ROWS)
    for job in (queries.near_duplicate_groups, queries.repeated_byte_removal, queries.repeated_word_removal):
        assert sorted(r["doc_id"] or 0 for r in job(spark, folder).collect()) == ids
