"""Tables kept in parts: a merge rewrites the parts that it touches and no others."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from churnstar.plans import keyed
from churnstar.plans.store import TableStore


def folders(store, name):
    return {p: v[0] for p, v in json.loads(store.manifest()[name]["parts"]).items()}


def test_a_merge_rewrites_only_touched_parts(spark, tmp_path):
    store, name = TableStore(spark, str(tmp_path)), "x/Customers"
    rows = spark.range(2000).select(F.format_string("CU%04d", "id").alias("CustomerID"), F.col("id").alias("v"))
    store.publish({name: keyed.write_keyed(store, name, rows)})
    assert store.read(name).columns == ["CustomerID", "v"] and store.manifest()[name]["row_count"] == 2000
    before = folders(store, name)
    changed = spark.createDataFrame([("CU0007", 70), ("CU0008", 80), ("new", 1)], "CustomerID string, v long")

    def merge(old):
        return old.join(changed, "CustomerID", "left_anti").union(changed)

    store.publish(keyed.merge_keyed(store, name, keyed.touched_parts(changed), merge))
    after = folders(store, name)
    assert 1 <= sum(after[p] != before.get(p) for p in after) <= 3
    assert store.manifest()[name]["row_count"] == 2001
    reader = TableStore(spark, str(tmp_path))
    assert {r["CustomerID"]: r["v"] for r in reader.read(name).collect()} == \
        {f"CU{i:04d}": i for i in range(2000)} | {"CU0007": 70, "CU0008": 80, "new": 1}
    assert keyed.merge_keyed(store, name, keyed.touched_parts(changed.limit(0)), merge) == {}


def test_parts_can_be_emptied_and_stray_rows_are_refused(spark, tmp_path):
    store, name = TableStore(spark, str(tmp_path)), "x/Fact"
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "day int, v string")
    store.publish({name: store.replace_parts(name, rows, "day")})
    assert sorted(map(tuple, store.read(name, [1]).select("day", "v").collect())) == [(1, "a"), (1, "b")]
    with pytest.raises(ValueError):
        store.replace_parts(name, rows, "day", [1])
    store.publish({name: store.replace_parts(name, rows.limit(0), "day", [1])})
    assert [tuple(r) for r in store.read(name).select("day", "v").collect()] == [(2, "c")]
    assert store.read(name, [1]).count() == 0
    store.publish({name: store.replace_parts(name, rows.limit(0), "day", [2])})
    assert store.read(name).count() == 0 and set(store.read(name).columns) == {"day", "v"}
    store.publish({name: store.replace_parts(name, rows, "day", [1, 2])})
    assert store.read(name).count() == 3


def test_the_run_date_survives_other_publishes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish({"A": store.write("A", spark.range(1))}, "2024-07-01")
    store.publish({"B": store.write("B", spark.range(1))})
    assert TableStore(spark, str(tmp_path)).last_run_date() == "2024-07-01"
