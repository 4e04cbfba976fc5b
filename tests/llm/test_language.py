"""Language identification: probabilities sum to one, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnstar.llm import language


def test_chances_of_the_next_letter_sum_to_one():
    words = {"aa": ["abba", "abab", "ba", "b"], "bb": ["cab", "cc", "abc"]}
    counts = {}
    for name, found in words.items():
        for w in found:
            padded = language.START * 3 + w + language.END
            for i in range(len(w) + 1):
                counts[name, padded[i:i + 4]] = counts.get((name, padded[i:i + 4]), 0) + 1
    models = language.LanguageModels.fit(counts)
    letters = "abc"
    for stem in ("", "a", "ab", "abb", "cc"):
        # The cost of a stem plus one letter and no end, from costs of whole words.
        total = np.zeros(2)
        for last in [*letters, language.END, "?"]:
            text = language.START * 3 + stem + last
            names = language._names(language._codes(text), 4)
            chance, weight = np.full(2, models.unknown), np.ones(2)
            for order in range(4, 0, -1):
                at = np.flatnonzero(models.grams[order - 1] == names[order][-1])
                if len(at):
                    chance = models.chances[order - 1][at[0]]
                    break
                head = np.flatnonzero(models.contexts[order - 1] == names[order - 1][-2])
                weight = weight * (models.left_over[order - 1][head[0]] if len(head) else 1)
            total += chance * weight
        assert total == pytest.approx([1, 1])


def test_held_out_accuracy(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.col("doc_id") % 4 == 2
    models = language.fit_languages(docs.where(~held), rows=100)
    out = language.identify_languages(docs.where(held), models)
    right, kept = out.agg(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int")),
                          F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.97 and kept > 0.99


def test_no_ordinary_document_is_rejected_but_random_text_is(spark, folder):
    docs = spark.read.parquet(f"{folder.replace('sf0.01', 'sf0.1')}/documents.parquet")
    models = language.fit_languages(docs)
    assert language.identify_languages(docs, models).where("letters > 0 AND NOT accepted").count() == 0
    rng = random.Random(3)
    odd = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=400)) for _ in range(20)] + ["Это обычный русский текст о погоде. " * 9]
    judged = language.identify_languages(spark.createDataFrame([(t,) for t in odd], "text string"), models)
    assert judged.where("accepted").count() == 0


def test_odd_texts(spark):
    train = [("en", "the cat and the dog sat on the mat"), ("de", "der hund und die katze sind hier"), (None, "x"), ("fr", None)]
    models = language.fit_languages(spark.createDataFrame(train * 30, "lang string, text string"))
    texts = [None, "", "123 !?", "the dog", "中文文本" * 200, "der Hund " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "score long, text string")
    out = {r["row"]["score"]: r for r in language.identify_languages(df, models).collect()}
    assert [out[i]["lang_pred"] for i in (0, 1, 2, 3, 5)] == ["und"] * 3 + ["en", "de"]
    assert [out[i]["accepted"] for i in range(6)] == [False, False, False, True, False, True]
    assert all(0 <= r["score"] <= 1 for r in out.values())
    nothing = language.fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r["lang_pred"] for r in language.identify_languages(df, nothing).collect()} == {"und"}
