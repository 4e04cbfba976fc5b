"""The corpus pipeline over planted documents.  The personal data is made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture
def folder_of(spark, tmp_path):
    def write(docs, items):
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
            str(tmp_path / "documents.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)
    return write


def test_planted_documents(spark, folder_of):
    rng = random.Random(6)
    words = "the of and house river morning garden window people water letter small green often never walked".split()
    texts = {i: " ".join(rng.choices(words, k=120)) for i in range(60)}
    passage = "what is the capital city of the smallest country on this old map"
    texts |= {100: texts[3], 101: texts[4] + " today", 102: f"{texts[5][:300]} {passage} {texts[6][:300]}", 103: passage,
              104: texts[7] + " mail someone.else@corp.example.com now", 105: None, 106: "12345 !!", 107: "дом река утро " * 50}
    docs = [(i, t, "en" if i != 9 else None, "s", len(t or "")) for i, t in texts.items()]
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder_of(docs, [(1, passage)])).collect()}
    assert set(range(60)) <= set(out)
    assert not {100, 101, 103, 105, 106, 107} & set(out)
    assert out[9]["lang"] == "en" and out[0]["text"] == texts[0] and len(out[0]["token_ids"]) == out[0]["n_tokens"]
    assert "capital city" not in out[102]["text"] and texts[5][:300] in out[102]["text"]
    assert 104 not in out or "someone.else" not in out[104]["text"]


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(7)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=150)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, a), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, min(b, c)), (None, d)], key=str)


def test_columns_of_any_name_survive(spark, folder_of):
    rng = random.Random(8)
    words = "the of and house river morning garden window people water letter small green often never walked".split()
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", f"id{i}", i, "c") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _id string, `a.b` long, clean string")
    folder = folder_of([], [(1, "seven words that no text here has")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert docs.columns == ["doc_id", "text", "lang", "_id", "a.b", "clean"]
    assert sorted(map(tuple, docs.collect())) == rows


def test_empty_table(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([], [])).count() == 0
