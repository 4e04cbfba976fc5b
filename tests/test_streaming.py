"""Streams against their batch counterparts, including a restart on the same
checkpoint."""

from __future__ import annotations

import os
import tempfile
from churnstar.operators import changes as ch
from churnstar.plans.store import TableStore
from churnstar.plans.warehouse import operational_tables
from churnstar.streaming import changes as change_stream
from tests.conftest import data_root


def replay(customers, parts):
    """Customers, audit and log after each part's statements, applied one change at a time."""
    seen, audit, log = set(), [], []
    for part in parts:
        statements = {}
        for r in sorted(part, key=lambda r: (r["batch_id"], r["changed_at"], r["change_id"])):
            action = (r["action"] or "").strip().upper()
            if r["change_id"] not in seen and action in ("UPDATE", "DELETE", "INSERT"):
                seen.add(r["change_id"])
                statements.setdefault(r["batch_id"], []).append((action, r))
        for batch, rows in statements.items():
            checked = [r for action, r in rows if action != "DELETE"]
            low = any(r["TotalCharges"] is not None and r["MonthlyCharges"] is not None and (r["Tenure"] or 0) > 0
                      and r["TotalCharges"] < r["MonthlyCharges"] for r in checked)
            negative = any(r["MonthlyCharges"] is not None and r["MonthlyCharges"] < 0 for r in checked)
            logged = 0
            for action, r in [] if low or negative else rows:
                known, new = r["customerID"] in customers, tuple(r[c] for c in ch.CUSTOMER_VALUES)
                if known and action != "INSERT":
                    audit.append((r["change_id"], r["customerID"], *customers[r["customerID"]], action))
                    logged += 1
                if action == "DELETE":
                    customers.pop(r["customerID"], None)
                elif known == (action == "UPDATE"):
                    customers[r["customerID"]] = new
            rule = "total_below_monthly" if low else "negative_monthly" if negative else None
            log.append((batch, len(checked), rule is None, rule, logged))
    return customers, audit, log


def test_changes_in_several_micro_batches_match_a_replay(spark):
    folder = os.path.join(data_root(), "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-store-", dir="/tmp"))
    tables = operational_tables(spark, folder)
    store.publish({
        change_stream.CUSTOMERS: store.write(change_stream.CUSTOMERS, tables["Customers"]),
        change_stream.ACCOUNTS: store.write(change_stream.ACCOUNTS, tables["Accounts"]),
    })
    feed = spark.read.parquet(os.path.join(folder, "customer_changes.parquet"))
    start = {r["CustomerID"]: tuple(r)[1:] for r in tables["Customers"].collect()}
    # Parts cut through batches; the second is delivered twice, as after a restart.
    rows = feed.orderBy("arrived_at", "change_id").collect()
    cut = len(rows) // 3
    parts = [rows[:cut], rows[cut - 5:2 * cut], rows[cut - 5:2 * cut], rows[2 * cut:]]
    for part in parts:
        change_stream.apply_change_batch(store, spark.createDataFrame(part, feed.schema))
    customers, audit, log = replay(start, parts)
    assert {r["CustomerID"]: tuple(r)[1:] for r in store.read(change_stream.CUSTOMERS).collect()} == customers
    found = store.read(change_stream.AUDIT).orderBy("AuditID").select(
        "CustomerID", *ch.CUSTOMER_VALUES, "Action").collect()
    assert [tuple(r) for r in found] == [a[1:] for a in audit]
    assert sorted(map(tuple, store.read(change_stream.APPLIED).collect()), key=str) == sorted(log, key=str)
    assert any(rows == 0 for _, rows, _, _, _ in log)
    accounts = store.read(change_stream.ACCOUNTS)
    assert accounts.where("PaperlessBilling IS NULL AND Churn IS NULL").count() == 0
