"""Repeated bytes and words against a plain search over made-up texts."""

import hashlib
import random

import pytest

from starloom.llm.repeated_bytes import remove_repeated_bytes, repeated_byte_digests
from starloom.llm.repeated_words import remove_repeated_words


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 3)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = [" \n".join(rng.choice(passages) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    texts += [None, "", " \t", "short", "a " * 400, "a " * 90 + "b", "x" * 300, "x" * 49, "x" * 50, texts[0], texts[0]]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i, text, "clash", i) for i, text in enumerate(made_up_texts())]
    rows = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(rows, "doc_id long, text string, anchor string, start int").repartition(3)


def removed(texts, cut, size, same_document):
    """For each text its units and which of them a window covers that starts earlier."""
    first = {}
    units = [cut((t or "").encode()) for t in texts]
    for i, u in enumerate(units):
        for j in range(len(u) - size + 1):
            first.setdefault(tuple(u[j : j + size]), (i, j))
    for i, u in enumerate(units):
        gone = [False] * len(u)
        for j in range(len(u) - size + 1):
            found = first[tuple(u[j : j + size])]
            if found < (i, j) if same_document else found[0] < i:
                gone[j : j + size] = [True] * size
        yield u, gone


def test_repeated_bytes(documents):
    found = {r["doc_id"]: r for r in remove_repeated_bytes(documents).collect()}
    for i, (units, gone) in enumerate(removed(made_up_texts(), lambda b: b, 50, False)):
        row = found[3 * i]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(units), sum(gone), spans)
        assert bytes(row["kept"]) == bytes(u for u, g in zip(units, gone) if not g)


def test_repeated_words(documents):
    found = {r["doc_id"]: r for r in remove_repeated_words(documents).collect()}
    for i, (units, gone) in enumerate(removed(made_up_texts(), bytes.split, 20, True)):
        kept = b" ".join(u for u, g in zip(units, gone) if not g).decode()
        assert tuple(found[3 * i]) == (3 * i, len(units), sum(gone), kept)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_byte_digests(none).count() == remove_repeated_words(none).count() == 0


def test_digest_is_of_the_kept_bytes(spark):
    rows = repeated_byte_digests(spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_sha256"] for r in rows} == {1: hashlib.sha256(b"abc").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
