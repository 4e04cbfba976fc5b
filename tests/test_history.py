"""Loads and reports over the change history against changes applied one by one in plain Python."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnstar.operators import changes as ch
from churnstar.plans import changes, keyed
from churnstar.plans.store import TableStore
from churnstar.plans.warehouse import build_customers, operational_tables
from tests.conftest import data_root

BASE = ["Gender", "IsSeniorCitizen", "HasPartner", "HasDependents"]
MONEY = ["Tenure", "MonthlyCharges", "TotalCharges"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def ordered(spark, folder):
    """Known changes, each once, in change order."""
    seen = {}
    for r in changes.feed(spark, folder).drop("note").collect():
        action = r["action"].strip().upper()
        if action in ("UPDATE", "DELETE", "INSERT"):
            seen[r["change_id"]] = r.asDict() | {"action": action}
    return sorted(seen.values(), key=lambda r: (r["changed_at"], r["change_id"]))


def broken(r):
    low = None not in (r["TotalCharges"], r["MonthlyCharges"]) and r["TotalCharges"] < r["MonthlyCharges"] and (r["Tenure"] or 0) > 0
    return "total_below_monthly" if low else "negative_monthly" if (r["MonthlyCharges"] or 0) < 0 else None


def test_refused_batches_leave_accounts_alone(spark, folder, tmp_path):
    accounts = operational_tables(spark, folder)["Accounts"]
    store = TableStore(spark, str(tmp_path))
    store.publish({changes.ACCOUNTS: keyed.write_keyed(store, changes.ACCOUNTS, accounts)})
    want = {r["CustomerID"]: tuple(r[c] for c in MONEY) for r in accounts.collect()}
    batches = {}
    for r in sorted(ordered(spark, folder), key=lambda r: (r["batch_id"], r["changed_at"], r["change_id"])):
        if r["action"] != "DELETE":
            batches.setdefault(r["batch_id"], []).append(r)
    refused = {b for b, rows in batches.items() if any(map(broken, rows))}
    only_refused = changes.feed(spark, folder).where(F.col("batch_id").isin(list(refused)))
    before = store.manifest()[changes.ACCOUNTS]["parts"]
    assert changes.write_accounts_guarded(store, only_refused).where("accepted").count() == 0 < len(refused)
    assert store.manifest()[changes.ACCOUNTS]["parts"] == before
    for batch, rows in batches.items():
        for r in rows if batch not in refused else []:
            if r["action"] == "UPDATE" and r["customerID"] in want:
                want[r["customerID"]] = tuple(r[c] for c in MONEY)
    verdicts = changes.write_accounts_guarded(store, changes.feed(spark, folder)).collect()
    assert {r["batch_id"]: r["accepted"] for r in verdicts} == {b: b not in refused for b in batches}
    assert {r["CustomerID"]: tuple(r[c] for c in MONEY) for r in store.read(changes.ACCOUNTS).collect()} == want


def test_merging_in_two_steps_equals_one(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    store, feed = TableStore(spark, str(tmp_path)), changes.feed(spark, folder)
    opened = ch.open_history(build_customers(spark, folder), changes.HISTORY_START)
    loaded = build_customers(spark, folder).withColumn("last_change_id", F.lit(None).cast("long"))
    store.publish({changes.HISTORY: keyed.write_keyed(store, changes.HISTORY, opened),
                   changes.CUSTOMERS: keyed.write_keyed(store, changes.CUSTOMERS, loaded)})
    for half in ("changed_at < '2024-03-15'", "changed_at >= '2024-03-15'"):
        changes.merge_customer_history(store, feed.where(half))
        changes.merge_customer_changes(store, feed.where(half))
    for name, whole in ((changes.HISTORY, changes.customer_history_scd2), (changes.CUSTOMERS, changes.upsert_customers_from_changes)):
        once = whole(spark, folder)
        assert sorted(map(str, store.read(name).select(once.columns).collect())) == sorted(map(str, once.collect()))
