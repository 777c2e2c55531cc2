import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import Encoder, cut, pack_documents

# Texts made up for the test: empty and missing ones, special signs, a word too long for one sequence, repeats.
TEXTS = [None, "", "a", "a", "one two three <|endoftext|> four", "ünïcödé 한국어 \n\n  x", "ab" * 9000, "the cat sat. " * 700, " " * 5000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_every_token_once_without_padding(spark, tokenizer_file):
    rows = [(i, text, 7, 1) for i, text in enumerate(TEXTS)] + [(None, "no id", 7, 1), (3, "a", 7, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, task int").repartition(3)
    found = [r.asDict() for r in pack_documents(documents, tokenizer_file, longest=256).collect()]

    reference = Tokenizer.from_file(tokenizer_file)
    by_document = {}
    for piece in sorted(found, key=lambda r: r["start"]):
        by_document.setdefault(piece["doc_id"], []).append(piece)
    for doc_id, text, *_ in rows:
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = by_document[doc_id]
        times = sum(r[0] == doc_id for r in rows)
        assert [i for p in pieces[::times] for i in p["ids"]] == expected
        assert {p["doc_tokens"] for p in pieces} == {len(expected)}
    for piece in found:
        assert piece["length"] == len(piece["ids"]) and piece["length"] in [2**i for i in range(9)]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece["ids"], "<u4").tobytes())
        assert piece["offset"] == 0
    numbers = sorted((p["sequence_id"], p["length"]) for p in found)
    assert [n for n, _ in numbers] == list(range(len(found)))
    assert [length for _, length in numbers] == sorted((p["length"] for p in found), reverse=True)


def test_lengths_are_the_binary_digits_of_the_rest():
    lengths, pieces = cut(np.array([1, 8, 13, 27]), 8)
    assert lengths.tolist() == [1, 8, 8, 4, 1, 8, 8, 8, 2, 1]
    assert pieces.tolist() == [1, 1, 3, 5]


def test_very_long_runs_of_spaces_are_encoded(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    short, long = encoder.encode("a" + " " * 1000), encoder.encode("a" + " " * 1_500_000)
    assert len(long) == 1_500_001 and set(long[1:].tolist()) == set(short[1:].tolist())


def test_no_documents_give_no_pieces(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, longest=1000)
