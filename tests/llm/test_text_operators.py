"""Quality rules, chat markup, token ids and URL verdicts on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.llm import bpe, chat, quality_rules, url_reputation

ODD_TEXTS = [
    None, "", " ", "\n\n  \t x", "Don't stop<|endoftext|>now  <|endoftext|>", "aaaaaaaaaaaaaaaa", "é  ß 漢字 🙂🙂 \x1c\x85",
    "12345 l'été I'll  we've\r\n", "=" * 5000, "word " * 3000,
]


def test_tokens_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(file)
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for row in bpe.encode_texts(rows, file).collect():
        ids = known.encode(ODD_TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_quality_metrics_and_verdict(spark):
    clean = "The cat sat on the mat and it was happy with a bowl of milk that was by the door of the house."
    repeat = "a b c d e f g h i j k l m n o p q r s t u v a b c d e f g h"
    rows = [(0, clean), (1, None), (2, repeat), (3, "# " * 30), (4, "x\nx\n \ny\nx"), (5, " ".join(f"{w}!!" for w in clean.upper().split()))]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", quality_rules.verdict(F.col("text")).alias("v")).where("v.kept or doc_id >= 0")
    by_id = {r["doc_id"]: r["v"] for r in found.collect()}
    assert [i for i, v in by_id.items() if v["kept"]] == [0]
    assert by_id[2]["metrics"]["n_repeat_words"] == 16 and by_id[2]["base_failed"]
    assert by_id[4]["metrics"]["n_dup_lines"] == 2 and by_id[1]["metrics"]["n_words"] == 0


def test_chats_of_all_layouts_can_be_read_back(spark):
    # Made-up records; one text holds the markup's own control strings.
    marked = "a<|im_end|>\\n<|im_start|>user\\nb \\\\c \\\\b <"
    records = [
        (1, '{"messages": [{"role": "user", "content": "%s"}, {"role": "assistant", "content": null}]}' % marked),
        (2, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "%s"}]}' % marked),
        (3, '{"instruction": "do", "input": "this", "output": "done"}'), (4, '{"prompt": "p", "completion": "c"}'), (5, '{"other": 1}'),
    ]
    rows = spark.createDataFrame(records, "id int, raw string").select("id", F.parse_json("raw").alias("record"))
    chats = chat.format_chats(rows, "id", "record", skip_unknown=True)
    found = {r["id"]: r for r in chats.select("id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    text = "a<|im_end|>\n<|im_start|>user\nb \\c \\b <"
    turns = {i: [tuple(t) for t in r["turns"]] for i, r in found.items()}
    assert turns == {
        1: [("user", text), ("assistant", "")], 2: [("user", "q"), ("assistant", text)],
        3: [("user", "do\nthis"), ("assistant", "done")], 4: [("user", "p"), ("assistant", "c")], 5: [],
    }
    assert [found[i]["loss"] for i in (1, 2, 5)] == ["", text, ""]


def test_further_fields_lose_no_text_and_unknown_layouts_are_named(spark):
    # Made-up records with a name in a message, an id beside a prompt, and one that no layout fits.
    known = [
        (1, '{"id": 7, "messages": [{"role": "user", "name": "Al", "content": "q"}, {"role": "assistant", "content": "a"}]}'),
        (2, '{"id": "x", "prompt": "q", "completion": "a", "meta": {"source": "s", "text": "no"}}'),
        (3, '{"instruction": "q", "output": "a", "lang": "en"}'), (4, '{"messages": []}'), (5, None),
    ]
    unknown = [(6, '{"body": "lost"}'), (7, '{"body": "lost too"}')]
    rows = lambda records: spark.createDataFrame(records, "id int, raw string").select("id", F.parse_json("raw").alias("record"))
    read = chat.format_chats(rows(known[:3]), "id", "record").select("id", chat.read_turns(F.col("formatted")).alias("turns"))
    assert {r["id"]: [tuple(t) for t in r["turns"]] for r in read.collect()} == {i: [("user", "q"), ("assistant", "a")] for i in (1, 2, 3)}
    listed = chat.unknown_layouts(rows(known[:3] + known[4:] + unknown), "record").collect()
    assert [(r["fields"], r["records"]) for r in listed] == [("OBJECT<body: STRING>", 2)]
    with pytest.raises(Exception, match="no chat layout fits OBJECT<body: STRING>"):
        chat.format_chats(rows(known[:3] + unknown), "id", "record").collect()


def test_url_rules_and_host_reputation(spark):
    rules = tuple(url_reputation.UrlRule(*r) for r in (("block", "net", "/"), ("allow", "good.net", "/en/")))
    urls = ["http://A.Good.NET/en/x?q#f", "https://good.net/de/", "http://xgood.net", None, "no url", "ftp://h.org?x=/y"]
    rows = [(i, u, None) for i, u in enumerate(urls)] + [(100 + i, f"http://bad.org/{i}", True) for i in range(40)] + [(200 + i, f"http://fine.org/{i}", False) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id int, url string, bad boolean")
    found = {r["page_id"]: r for r in url_reputation.filter_urls(pages, F.col("bad"), rules).collect()}
    assert len(found) == len(rows)
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(6)] == [
        ("a.good.net", "/en/x", "good.net/en/"), ("good.net", "/de/", "net/"), ("xgood.net", "", None), ("", "", None), ("", "", None), ("h.org", "", None),
    ]
    assert found[100]["verdict"] == "block" and found[200]["verdict"] == "allow" and found[5]["verdict"] == "allow"
