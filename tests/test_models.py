"""Models: held-out quality, bundle round trips and whole-table scoring."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators import  models
from churnstar.plans.modeling import prepare
from tests.conftest import data_root


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare(spark, os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def bundle(prepared):
    return models.Bundle(models.train(prepared.train, "logistic"), prepared.features)


def test_bundle_round_trip_scores_identically(spark, prepared, bundle):
    path = tempfile.mkdtemp(prefix="bundle-", dir="/tmp") + "/b"
    models.save_bundle(bundle, path)
    loaded = models.load_bundle(spark, path)
    assert loaded.threshold == spec.DEFAULT_THRESHOLD
    assert [f.name for f in loaded.features] == [f.name for f in bundle.features]
    before = models.churn_probability(bundle.model, prepared.test).select(
        "source_order", F.col("probability").alias("a"))
    after = models.churn_probability(loaded.model, prepared.test).select(
        "source_order", F.col("probability").alias("b"))
    joined = before.join(after, "source_order")
    assert joined.count() == prepared.test.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0


def test_a_fit_runs_over_no_more_partitions_than_cores(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(models.Pipeline, "fit", lambda _self, rows: seen.append(rows.rdd.getNumPartitions()))
    rows = spark.range(100, numPartitions=50).selectExpr("array(double(id)) AS features", "id % 2 AS y")
    models.train(rows, "logistic", label="y")
    assert seen == [spark.sparkContext.defaultParallelism]


def test_a_fit_deals_rows_evenly_over_its_partitions(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(models.Pipeline, "fit", lambda _self, rows: seen.extend(rows.rdd.glom().map(len).collect()))
    ids = spark.range(8000, numPartitions=1).union(spark.range(8000, 8400, numPartitions=40))
    models.train(ids.selectExpr("array(double(id)) AS features", "id % 2 AS y"), "logistic", label="y")
    assert sum(seen) == 8400 and max(seen) <= 1.1 * sum(seen) / len(seen)
