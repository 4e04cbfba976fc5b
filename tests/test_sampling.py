"""Stratified split and SMOTE against brute force on the small tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators import sampling
from churnstar.plans.modeling import prepare
from tests.conftest import data_root


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare(spark, os.path.join(data_root(), "sf0.01"))


def test_split_is_stratified_exact_and_reproducible(spark, prepared):
    train = prepared.train.groupBy(spec.LABEL).count().collect()
    test = prepared.test.groupBy(spec.LABEL).count().collect()
    n_train = {r[spec.LABEL]: r["count"] for r in train}
    n_test = {r[spec.LABEL]: r["count"] for r in test}
    total = sum(n_train.values()) + sum(n_test.values())
    assert sum(n_test.values()) == math.ceil(0.2 * total)
    for label, count in n_test.items():
        assert abs(count - 0.2 * (count + n_train[label])) < 1
    ids = {r.source_order for r in prepared.test.select("source_order").collect()}
    again = prepare(spark, os.path.join(data_root(), "sf0.01"))
    assert ids == {r.source_order for r in again.test.select("source_order").collect()}
    assert not ids & {r.source_order for r in prepared.train.select("source_order").collect()}


def _brute_force(points: dict[int, np.ndarray], k: int) -> dict[int, list[int]]:
    ids = sorted(points)
    matrix = np.stack([points[i] for i in ids])
    out = {}
    for row, i in enumerate(ids):
        d2 = ((matrix - matrix[row]) ** 2).sum(axis=1)
        order = sorted((d2[j], ids[j]) for j in range(len(ids)) if ids[j] != i)
        out[i] = [n for _, n in order[:k]]
    return out


@pytest.fixture(scope="module")
def minority(prepared):
    rows = prepared.train.where(F.col(spec.LABEL) == 1).collect()
    return {r.source_order: np.array(r.features) for r in rows}


def test_exact_neighbours_match_brute_force(spark, minority):
    points = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in minority.items()],
                                   "id long, x array<double>")
    got = {}
    for r in sampling.exact_neighbours(points, 5, chunk=16).collect():
        got.setdefault(r.q_id, {})[r.rank] = r.n_id
    want = _brute_force(minority, 5)
    assert {q: [ranks[i] for i in sorted(ranks)] for q, ranks in got.items()} == want


def test_approximate_neighbours_reach_recall(spark, minority):
    points = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in minority.items()],
                                   "id long, x array<double>")
    want = _brute_force(minority, 5)
    rows = sampling.approximate_neighbours(points, 5, chunk=16).collect()
    hits = sum(1 for r in rows if r.n_id in want[r.q_id] and r.n_id != r.q_id)
    assert hits / len(rows) >= 0.9


@pytest.mark.parametrize("search", [sampling.exact_neighbours, sampling.approximate_neighbours])
def test_a_large_group_of_equal_points_is_not_compared_in_full(spark, search):
    copies = spark.range(200_000).select("id", F.array(F.lit(1.0), F.lit(2.0)).alias("x"))
    points = copies.unionByName(spark.createDataFrame([(-1, [1.0, 5.0])], copies.schema))
    found = search(points, 2).where("q_id IN (-1, 0, 1, 199999)").orderBy("q_id", "rank").collect()
    assert [(r.q_id, r.n_id, r.d2) for r in found] == [
        (-1, 0, 9.0), (-1, 1, 9.0), (0, 1, 0.0), (0, 2, 0.0), (1, 0, 0.0), (1, 2, 0.0), (199999, 0, 0.0), (199999, 1, 0.0)]


@pytest.mark.parametrize("exact", [True, False])
def test_smote_balances_and_stays_on_segments(prepared, minority, exact):
    out = sampling.smote(prepared.train, spec.LABEL, k=5, seed=42, exact=exact)
    counts = {r[spec.LABEL]: r["count"] for r in out.groupBy(spec.LABEL).count().collect()}
    assert counts[0] == counts[1]
    originals = out.where(~F.col("synthetic")).count()
    assert originals == prepared.train.count()
    near = _brute_force(minority, 5)
    made = out.where("synthetic").collect()
    exact_hits = 0
    for r in made:
        x, n = minority[r.parent_order], minority[r.neighbour_order]
        assert r.parent_order != r.neighbour_order and r.source_order is None
        gap = n - x
        point = np.array(r.features)
        scale = gap.dot(point - x) / gap.dot(gap) if gap.dot(gap) else 0.0
        assert -1e-9 <= scale <= 1 + 1e-9
        assert np.allclose(x + scale * gap, point)
        exact_hits += r.neighbour_order in near[r.parent_order]
    assert exact_hits / len(made) >= (1.0 if exact else 0.9)
    test_ids = {r.source_order for r in prepared.test.select("source_order").collect()}
    assert not {r.parent_order for r in made} & test_ids


def test_smote_prepares_the_training_rows_only_once_for_the_search(spark):
    prepared = spark.sparkContext.accumulator(0)

    def vector(i):
        prepared.add(1)
        return [float(i), float(i % 7)]

    rows = spark.range(300).select(F.col("id").alias("source_order"), (F.col("id") < 100).cast("int").alias("y"),
                                   F.udf(vector, "array<double>")("id").alias("features"))
    assert sampling.smote(rows, "y", exact=False).where(F.size("features") == 2).count() == 400
    assert prepared.value <= 300 + 100  # all rows for the result, the smaller class for the search
