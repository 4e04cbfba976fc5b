"""Boosted trees: sums per bin against a plain count, quality, and what a fit costs."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnstar.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label is 1 inside a square of the first two features, the third is noise."""
    x = [(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000).alias(f"x{i}") for i in range(3)]
    inside = F.col("x0").between(0.3, 0.8) & F.col("x1").between(0.2, 0.9)
    return spark.range(4000).select("id", *x).select("id", F.array("x0", "x1", "x2").alias("features"), inside.cast("int").alias("y"))


def test_boosted_trees_learn_a_square_and_come_back_from_disk_unchanged(spark, rows):
    model = models.train(rows, "boosted", label="y")
    assert model.value.shape == (100, 64)
    path = tempfile.mkdtemp(prefix="trees-", dir="/tmp") + "/b"
    models.save_bundle(models.Bundle(model, []), path)
    loaded = models.load_bundle(spark, path).model
    scored = rows.select("y", model.probability("features").alias("p"), loaded.probability("features").alias("again"))
    assert scored.where("(p > 0.5) != (y = 1)").count() <= 40
    assert scored.where("p != again OR p NOT BETWEEN 0 AND 1").count() == 0


def test_a_fit_bins_its_rows_only_once(spark, rows, monkeypatch):
    """Each level of each tree reads one byte per feature, not the rows again."""
    read = spark.sparkContext.accumulator(0)

    def seen(features):
        read.add(1)
        return features

    counted = rows.select("id", "y", F.udf(seen, "array<double>")("features").alias("features"))
    models.train(counted, "boosted", label="y")
    assert read.value == 4000
