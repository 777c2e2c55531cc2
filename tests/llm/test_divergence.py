import re
from collections import Counter, defaultdict

import pytest

from starloom.llm.divergence import audit_sources


def plain_audit(rows, least_documents, most_terms):
    """The same audit in plain Python, term by term."""
    found, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = sorted((t for t, n in docs[lang].items() if n >= least_documents), key=str.encode)
        share = {}
        sources = [s for la, s in found if la == lang]
        whole = sum((found[lang, s] for s in sources), Counter())
        for name, counts in [*((s, found[lang, s]) for s in sources), (None, whole)]:
            total = sum(counts[t] for t in kept)
            share[name] = {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, share[s][t] - share[None][t]) for t in kept if found[lang, s][t] and share[s][t] > share[None][t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, most_terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(out)


# Texts made up for the test: terms of 1 to 300 bytes that share beginnings, upper case, other scripts, empty and missing values.
WORDS = ["a", "b", "Aa", "straße", "STRASSE", "éclair", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "x" * 300, "汉字汉字汉字", "汉字汉字汉字汉字", "ab-cd", "it's", "\x00", "7"]


def made_up_rows():
    rows = [(None, None, None), ("", "en", "empty"), ("...", "en", "signs"), (None, "xx", "s1"), ("one", "xx", "s2"), ("one", "xx", None)]
    for i in range(400):
        words = [WORDS[(i * k + k * k) % len(WORDS)] for k in range(i % 23)]
        rows.append((" ".join(words), ["en", "de", None][i % 7 % 3], f"s{i % 5}" if i % 3 else "hot"))
    return rows + rows[20:40]


@pytest.mark.parametrize("batch", [10_000, 7])
def test_audit_equals_plain_python(spark, batch):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, count int, term string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = audit_sources(table, least_documents=8, most_terms=5)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(tuple(r) for r in found.collect()) == plain_audit(rows, 8, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_small_blocks_and_chunks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.divergence.BLOCK_CELLS", 10)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(tuple(r) for r in audit_sources(table, 4, 3).collect()) == plain_audit(rows, 4, 3)


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert audit_sources(empty).count() == 0
