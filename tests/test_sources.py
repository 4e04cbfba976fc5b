"""Readers: the CSV extract with file positions, records, and appends."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from churnstar import spec
from churnstar.plans.store import TableStore
from churnstar.sources.snapshot import read_snapshot, read_snapshot_csv
from churnstar.sources.tables import from_records
from tests.conftest import data_root


def test_csv_extract_reads_back_in_file_order(spark):
    raw = read_snapshot(spark, os.path.join(data_root(), "sf0.001"))
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/extract"
    # Header names padded with spaces, as a hand-edited export may have them.
    padded = raw.drop("source_order").toDF(*[f" {c} " for c in raw.columns if c != "source_order"])
    (padded.orderBy(raw["source_order"]).coalesce(1).write
     .option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_snapshot_csv(spark, path)
    assert back.columns == spec.RAW_COLUMNS
    ordered = raw.orderBy("source_order").collect()
    got = back.orderBy("source_order").collect()
    assert [r.source_order for r in got] == list(range(1, len(ordered) + 1))
    assert [r.customerID for r in got] == [r.customerID for r in ordered]
    assert [r.tenure for r in got] == [r.tenure for r in ordered]
    same_total = sum(1 for a, b in zip(got, ordered) if (a.TotalCharges or "") == (b.TotalCharges or ""))
    assert same_total == len(ordered)


def test_csv_null_tokens(spark):
    path = tempfile.mkdtemp(prefix="csv-tokens-", dir="/tmp") + "/extract"
    spark.createDataFrame([("C1", "NA", "12"), ("C2", "Male", " ")],
                          "customerID string, gender string, tenure string") \
        .coalesce(1).write.option("header", True).csv(path)
    back = read_snapshot_csv(spark, path, null_tokens=["NA"]).orderBy("source_order").collect()
    assert [(r.customerID, r.gender, r.tenure) for r in back] == [("C1", None, 12), ("C2", "Male", None)]


def test_records_and_appends(spark):
    schema = spec.OPERATIONAL_TABLES["Contracts"]
    one = from_records(spark, [{"ContractID": 1, "ContractType": "One year", "extra": 5}], schema)
    assert one.collect()[0] == (1, "One year")
    store = TableStore(spark, tempfile.mkdtemp(prefix="append-", dir="/tmp"))
    store.publish({"C": store.append("C", one, schema)})
    two = from_records(spark, [{"ContractID": 2, "ContractType": "Two year"}], schema)
    version = store.append("C", two, schema)
    assert store.read("C").count() == 1
    store.publish({"C": version})
    table = store.read("C")
    assert sorted(table.collect()) == [(1, "One year"), (2, "Two year")]
    assert table.where(F.col("ContractID") == 2).count() == 1


def test_scan_table_reads_catalog_tables(spark):
    from churnstar.sources.tables import scan_table
    spark.range(4).createOrReplaceTempView("scan_probe")
    assert scan_table(spark, "scan_probe").count() == 4
