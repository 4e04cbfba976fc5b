"""The incremental reload against comparing all customers in plain Python."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from churnstar.operators import changes as ch
from churnstar.plans import reloading
from churnstar.plans.changes import ACCOUNTS, CUSTOMERS, feed
from churnstar.plans.warehouse import operational_tables
from tests.conftest import data_root

COLUMNS = [*ch.CUSTOMER_VALUES, *reloading.ACCOUNT_FIELDS]


def rows_of(customers, accounts):
    joined = customers.join(accounts.select("CustomerID", *reloading.ACCOUNT_FIELDS), "CustomerID")
    return {r["CustomerID"]: tuple(r[c] for c in COLUMNS) for r in joined.collect()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_only_differences_are_written(spark, size):
    folder = os.path.join(data_root(), size)
    tables = operational_tables(spark, folder)
    store = reloading.loaded_store(spark, tables)
    extract = reloading.next_extract(tables, feed(spark, folder))
    old, new = rows_of(tables["Customers"], tables["Accounts"]), rows_of(*extract)
    want = {k: ("new" if k not in old else "gone" if k not in new else "changed",
                [c for c, a, b in zip(COLUMNS, old[k], new[k]) if a != b] if k in old and k in new else [])
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    found = reloading.reload_differences(store, *extract, datetime(2024, 7, 1))
    assert {r["CustomerID"]: (r["change"], r["changed_columns"]) for r in found.collect()} == want
    assert rows_of(store.read(CUSTOMERS), store.read(ACCOUNTS)) == new
    # Accounts that stay keep what the extract doesn't compare.
    before = {r["CustomerID"]: r["ContractID"] for r in tables["Accounts"].collect()}
    assert all(r["ContractID"] == before.get(r["CustomerID"]) for r in store.read(ACCOUNTS).collect())
    logged = {r["CustomerID"]: (r["Action"], tuple(r[c] for c in ch.CUSTOMER_VALUES)) for r in store.read(reloading.AUDIT).collect()}
    assert logged == {k: ("DELETE" if kind == "gone" else "UPDATE", old[k][:4]) for k, (kind, columns) in want.items()
                      if kind == "gone" or set(columns) & set(ch.CUSTOMER_VALUES)}
    manifest = store.manifest()
    assert reloading.reload_differences(store, *extract, datetime(2024, 7, 2)).count() == 0 and store.manifest() == manifest


def test_parts_without_differences_stay(spark):
    folder = os.path.join(data_root(), "sf0.001")
    tables = operational_tables(spark, folder)
    store = reloading.loaded_store(spark, tables)
    gone = tables["Customers"].orderBy("CustomerID").limit(1)
    parts = json.loads(store.manifest()[CUSTOMERS]["parts"])
    reloading.reload_differences(store, tables["Customers"].join(gone, "CustomerID", "left_anti"), tables["Accounts"], datetime(2024, 7, 1))
    after = json.loads(store.manifest()[CUSTOMERS]["parts"])
    assert sum(parts[p] != after.get(p) for p in parts) == 1
