"""Segments, calibration and churn patterns against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from churnstar.operators.insights import calibrate
from churnstar.plans import insights
from churnstar.plans.warehouse import clean_lines
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.001", "odd", "sf0.1"])
def test_segments_are_tight_and_ordered(spark, size):
    folder = os.path.join(data_root(), size)
    rows = insights.customer_segments(spark, folder).toPandas()
    assert len(rows) == clean_lines(spark, folder).where("tenure IS NOT NULL AND MonthlyCharges IS NOT NULL").count()
    raw = rows[["tenure", "MonthlyCharges", "services"]].to_numpy(float)
    points, own = (raw - raw.mean(0)) / raw.std(0), rows["segment"].to_numpy()
    assert sorted(set(own)) == [1, 2, 3, 4, 5]
    means = np.array([points[own == s].mean(0) for s in range(1, 6)])
    charges = [raw[own == s, 1].mean() for s in range(1, 6)]
    assert charges == sorted(charges)
    distances = ((points[:, None] - means[None]) ** 2).sum(2)
    assert (distances.argmin(1) + 1 == own).mean() >= 0.95
    assert distances[np.arange(len(own)), own - 1].sum() <= 0.32 * (points**2).sum()


def pooled(counts):
    """The closest rates that never fall: neighbours that would fall are pooled."""
    pools = []
    for score, (n, m) in sorted(counts.items()):
        pools.append([m, n, [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            m, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + m, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: m / n for m, n, scores in pools for s in scores}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_calibration_matches_pooling_one_by_one(spark, size):
    folder = os.path.join(data_root(), size)
    counts = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in spark.read.parquet(f"{folder}/model_scores.parquet").collect():
        cell = counts[r["model_name"]][r["probability"]]
        cell[0], cell[1] = cell[0] + 1, cell[1] + r["label"]
    got = insights.calibrate_scores(spark, folder).collect()
    want = {(m, p): (*c, rate) for m, own in counts.items() for p, rate in pooled(own).items() for c in [own[p]]}
    assert len(got) == len(want)
    for r in got:
        customers, churned, rate = want[r["model_name"], r["probability"]]
        assert (r["customers"], r["churned"]) == (customers, churned) and abs(r["calibrated"] - rate) < 1e-9
    assert calibrate(spark.read.parquet(f"{folder}/model_scores.parquet").limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_patterns_match_counting_all_combinations(spark, size):
    folder = os.path.join(data_root(), size)
    counts, total, left = defaultdict(lambda: [0, 0]), 0, 0
    for r in clean_lines(spark, folder).collect():
        line = r.asDict() | {"tenure_years": None if r["tenure"] is None else r["tenure"] // 12}
        held = [(a, str(line[a]).lower() if isinstance(line[a], bool) else str(line[a])) for a in insights.ATTRIBUTES if line[a] is not None]
        total, left = total + 1, left + r["Churn"]
        for n in (1, 2, 3):
            for pattern in combinations(held, n):
                counts[pattern][0] += 1
                counts[pattern][1] += r["Churn"]
    want = {p: (n, m) for p, (n, m) in counts.items()
            if n >= Fraction("0.01") * total and m * total >= Fraction("1.5") * left * n}
    got = {tuple((r[f"attribute_{i}"], r[f"value_{i}"]) for i in (1, 2, 3) if r[f"attribute_{i}"]): (r["customers"], r["churned"], r["lift"])
           for r in insights.churn_patterns(spark, folder).collect()}
    assert {p: v[:2] for p, v in got.items()} == want and len(want) > 0
    assert all(abs(lift - m / n / (left / total)) < 1e-9 for n, m, lift in got.values())
