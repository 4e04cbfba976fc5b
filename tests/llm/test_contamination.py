"""Benchmark passages: every hit word against a plain search for each phrase."""

from __future__ import annotations

import re

import numpy as np
import pytest

from churnstar.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One two three four five six seven eight nine ten eleven twelve"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    words = words_of(text)
    hit, found = set(), set()
    for item, phrase_text in items:
        phrase = words_of(phrase_text)
        for at in range(max(1, len(phrase) - window + 1) if phrase else 0):
            part = phrase[at:at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


DOCS = [
    (1, PASSAGE), (2, f"lead in, {PASSAGE.upper()}!! and after"), (3, None), (4, ""), (5, " .,; "),
    (6, "two three four five six seven eight nine ten"), (7, f"{PASSAGE} {PASSAGE}"),
    (8, "É été one É été"), (9, "short item here short item"), (10, PASSAGE),
    (11, "na na na na na na na na na na na na na"), (12, "x " * 30000 + PASSAGE),
]
ITEMS = [(1, PASSAGE), (20, "short ITEM"), (3, None), (4, "..."), (5, "É été"), (6, "na " * 11),
         (7, "two three four five six seven eight nine ten eleven"), (None, "lead in and")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_match_a_plain_search(spark, block_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "7 AS n_words")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination.find_passages(docs, bench, block_bytes=block_bytes)
    got = {r["row"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    items = [("null" if i is None else i, t) for i, t in ITEMS]
    assert got == {d: expected(t, items) for d, t in DOCS}


def test_cut_text_has_no_phrase_left(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    bench = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    cut = contamination.cut_passages(contamination.find_passages(docs, bench))
    clean = {r["row"]["doc_id"]: r["clean"] for r in cut.collect()}
    assert clean[2] == "lead in, !! and after"
    assert clean[3] is None and clean[6] == DOCS[5][1]
    assert all(expected(t, [(1, PASSAGE)])[1] == 0 for t in clean.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in contamination.find_passages(docs, none).collect()} == {0}
    assert contamination.find_passages(docs.limit(0), none).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(0, 3, 400), 0)
    tail = [text[i:i + list(text[i:]).index(0)].tolist() for i in range(len(text))]
    order = contamination.sort_suffixes(text)
    assert sorted(order.tolist()) == list(range(len(text)))
    ranked = [tail[i] for i in order]
    assert ranked == sorted(ranked)
