"""Repeated passages against a dictionary of every window."""

from __future__ import annotations

import random
import re

from churnstar.llm import repeats


def expected(docs, window=13):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        cut = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                cut.update(range(i, i + window))
        out[d] = (len(w), len(cut), " ".join(x for i, x in enumerate(w) if i not in cut))
    return out


def test_removed_words_match_all_windows(spark):
    rng = random.Random(8)
    for n_words in (3, 400):
        vocab = [f"w{i}é" for i in range(n_words)]
        passages = [rng.choices(vocab, k=rng.randint(10, 60)) for _ in range(12)]
        docs = [(1, None), (2, ""), (3, " \t\n"), (4, "na " * 40), (5, "x na " * 3 + "na " * 30), (6, "na " * 13)]
        for doc in range(10, 90):
            text = []
            for _ in range(rng.randint(0, 5)):
                text += rng.choices(vocab, k=rng.randint(0, 30)) + rng.choice(passages)
            docs.append((doc * 7 % 101 + 10, "  ".join(text)))
        docs = list({d: (d, t) for d, t in docs}.values())
        df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'k' AS kept").repartition(5)
        got = {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
               for r in repeats.remove_repeats(df).collect()}
        assert got == expected(docs)


def test_documents_without_key_and_empty_table(spark):
    text = " ".join(f"t{i}" for i in range(20))
    df = spark.createDataFrame([(None, text), (5, text), (3, text)], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(df).collect()}
    assert got == {None: 0, 3: 0, 5: 20}
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_keys_with_several_texts(spark):
    shared = " ".join(f"s{i}" for i in range(15))
    rows = [(1, "a"), (1, "a"), (2, shared + " one"), (2, "other " * 3 + shared), (3, "x " + shared), (3, "x " + shared), (4, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["row"]["doc_id"], r["n_words"], r["n_removed"]) for r in repeats.remove_repeats(df).collect())
    assert got[:2] == [(1, 1, 0)] * 2 and got[4:] == [(3, 16, 15)] * 2 + [(4, 1, 0)]
    assert [n for _, n, _ in got[2:4]] == [16, 18] and sorted(r for _, _, r in got[2:4]) == [0, 15]


def test_documents_are_shuffled_once(spark, small_folder):
    df = spark.read.parquet(f"{small_folder}/documents.parquet")
    out = repeats.remove_repeats(df)
    out.collect()
    assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()
