"""The versioned store and the load jobs: atomic publishing, refused writes,
reruns and the calendar guard."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators import warehouse
from churnstar.plans import jobs
from churnstar.plans import warehouse as warehouse_plans
from churnstar.plans.snapshot import clean_snapshot
from churnstar.plans.store import TableStore
from churnstar.sources.snapshot import read_snapshot
from tests.conftest import data_root


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


@pytest.fixture(scope="module")
def raw(spark):
    return read_snapshot(spark, os.path.join(data_root(), "sf0.001"))


def test_publish_is_all_or_nothing(spark, store):
    a = store.write("A", spark.range(3))
    store.publish({"A": a})
    with pytest.raises(Exception):
        # A version that does not fit the schema is refused before anything is published.
        store.write("B", spark.range(2).withColumn("x", F.lit("text")),
                    spec.OPERATIONAL_TABLES["Contracts"])
    assert store.read("A").count() == 3 and not store.exists("B")
    b = store.write("B", spark.range(5))
    store.publish({"B": b})
    assert store.read("A").count() == 3 and store.read("B").count() == 5


def test_refused_warehouse_load_keeps_previous_tables(spark, store, raw):
    jobs.load_operational(store, raw)
    before = store.manifest()
    broken = {n: store.read(jobs.op(n)) for n in jobs.OPERATIONAL}
    # A calendar that lacks the load date makes the fact's TimeKey check fail.
    store.publish({jobs.wh("DimTime"): store.write(
        jobs.wh("DimTime"), warehouse.dim_time(spark, date(2020, 1, 1), date(2020, 1, 31)))})
    with pytest.raises(jobs.RefusedWrite):
        jobs.load_warehouse(store, date(2024, 7, 1), broken)
    after = store.manifest()
    assert {k: v["path"] for k, v in after.items() if k != jobs.wh("DimTime")} == \
        {k: v["path"] for k, v in before.items()}


def test_daily_refresh_reruns_give_the_same_tables(spark, store, raw):
    first = {r.table_name: r.row_count for r in
             jobs.daily_refresh(store, raw, date(2024, 7, 1)).collect()}
    paths = store.manifest()
    again = {r.table_name: r.row_count for r in
             jobs.daily_refresh(store, raw, date(2024, 7, 1)).collect()}
    assert first == again and store.manifest() == paths
    assert len(first) == 14
    # A later day replaces everything but the calendar.
    jobs.daily_refresh(store, raw, date(2024, 7, 2))
    later = store.manifest()
    assert later[jobs.wh("DimTime")]["path"] == paths[jobs.wh("DimTime")]["path"]
    assert later[jobs.wh("DimCustomer")]["path"] != paths[jobs.wh("DimCustomer")]["path"]
    fact = store.read(jobs.wh("FactCustomerChurn"))
    assert fact.select("TimeKey").distinct().collect()[0][0] == 20240702
    # The second load replaced every customer of the first one and logged it.
    log = store.read(jobs.op("CustomerAudit")).orderBy("AuditID").collect()
    assert [r.AuditID for r in log] == list(range(1, first[jobs.op("Customers")] + 1))
    assert {(r.Action, r.ChangedAt) for r in log} == {("DELETE", datetime(2024, 7, 2))}


def test_operational_load_quarantines_each_rejected_line_once(spark, store, raw):
    jobs.load_operational(store, raw)
    quarantine = store.read(jobs.op("Quarantine"))
    customers = store.read(jobs.op("Customers"))
    total = raw.count()
    assert quarantine.count() + customers.count() == total
    assert quarantine.select("source_order").distinct().count() == quarantine.count()
    accounts = store.read(jobs.op("Accounts"))
    contracts = store.read(jobs.op("Contracts"))
    assert accounts.where(F.col("ContractID").isNotNull()).join(
        contracts, "ContractID", "left_anti").count() == 0


def test_store_keeps_empty_partitioned_and_appended_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "TimeKey int, v string")
    one = spark.createDataFrame([(1, "a")], "TimeKey int, v string")
    store.publish({"x/Empty": store.write("x/Empty", empty, partition_by="TimeKey"), "x/Log": store.write("x/Log", one)})
    store.publish({"x/Log": store.append("x/Log", one)})
    assert store.read("x/Empty").count() == 0 and set(store.read("x/Empty").columns) == {"TimeKey", "v"}
    rows = {(r["table_name"], r["column_name"]): r["row_count"] for r in jobs.catalog(store).collect()}
    assert rows == {("Empty", "TimeKey"): 0, ("Empty", "v"): 0, ("Log", "TimeKey"): 2, ("Log", "v"): 2}


def test_calendar_reports_dates_that_it_lacks(spark, tmp_path, caplog):
    spark.sql("SELECT TIMESTAMP_NTZ'2035-01-02 10:00:00' AS changed_at").write.parquet(str(tmp_path / "customer_changes.parquet"))
    assert warehouse_plans.dim_time(spark, str(tmp_path)).count() == 4018
    assert "2035-01-02" in caplog.text
