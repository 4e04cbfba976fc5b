"""Physical plans: cleaning, encoding and scoring stay JVM-side, and scans read
only the columns a query needs."""

from __future__ import annotations

import contextlib
import io
import os
import re

from churnstar.operators import models, normalise
from churnstar.operators import warehouse as star
from churnstar.plans import changes, warehouse
from churnstar.plans.modeling import prepare
from churnstar.sources.snapshot import read_snapshot
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_runs_without_python(spark):
    folder = os.path.join(data_root(), "sf0.001")
    prepared = prepare(spark, folder)
    bundle = models.Bundle(models.train(prepared.train, "logistic"), prepared.features)
    scored = models.score(bundle, models.scoring_inputs(read_snapshot(spark, folder)),
                          ["source_order"])
    plan = plan_of(scored)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_are_pruned(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = plan_of(changes.orphan_customer_references(spark, folder))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("note" not in s and "gender" not in s and "TotalCharges" not in s
                           for s in schemas), schemas


def joins_of(df) -> list[str]:
    return re.findall(r"(\w+Join \w+) ", plan_of(df))


def test_tables_that_grow_with_the_customers_are_never_broadcast(spark):
    folder = os.path.join(data_root(), "sf0.001")
    services = warehouse.build_customer_services(spark, folder)
    assert joins_of(services) == ["SortMergeJoin LeftSemi"]
    tables = {name: spark.createDataFrame([], df.schema)
              for name, df in warehouse.operational_tables(spark, folder).items()}
    assert joins_of(normalise.rejoin_operational(tables)).count("SortMergeJoin Inner") == 3


def test_the_services_dimension_joins_without_a_broadcast(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.001")
    joined = []
    monkeypatch.setattr(star, "dense_keys", lambda df, order, name: joined.append(df) or df.withColumn(name, df[order[0]]))
    warehouse.dim_services(spark, folder)
    assert sorted(joins_of(joined[0])) == ["SortMergeJoin Inner"] + ["SortMergeJoin LeftSemi"] * 2
