"""Change-feed semantics against a sequential Python model of the same rules."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnstar.operators import changes as ch
from churnstar.plans import changes as plans
from churnstar.plans import jobs
from churnstar.plans.warehouse import build_customers
from churnstar.sources.snapshot import read_snapshot
from tests.conftest import data_root

VALUES = ["Gender", "IsSeniorCitizen", "HasPartner", "HasDependents"]
START = datetime(2024, 1, 1)


def _normalised(feed: pd.DataFrame) -> pd.DataFrame:
    feed = feed.drop_duplicates("change_id").copy()
    feed["action"] = feed["action"].str.strip().str.upper()
    feed = feed[feed["action"].isin(["UPDATE", "DELETE", "INSERT"])]
    return feed.sort_values(["changed_at", "change_id"])


def replay(customers: pd.DataFrame, feed: pd.DataFrame):
    """Apply changes one by one: final table, type 2 history and audit rows."""
    table = {r.CustomerID: tuple(getattr(r, v) for v in VALUES) for r in customers.itertuples()}
    history = {k: [[1, v, START, None]] for k, v in table.items()}
    audit = []
    for r in _normalised(feed).itertuples():
        key, new = r.customerID, tuple(getattr(r, v) for v in VALUES)
        if r.action == "UPDATE" and key in table:
            audit.append((r.change_id, "UPDATE", table[key]))
            if new != table[key]:
                history[key][-1][3] = r.changed_at
                history[key].append([history[key][-1][0] + 1, new, r.changed_at, None])
            table[key] = new
        elif r.action == "DELETE" and key in table:
            audit.append((r.change_id, "DELETE", table.pop(key)))
            history[key][-1][3] = r.changed_at
        elif r.action == "INSERT" and key not in table:
            table[key] = new
            versions = history.setdefault(key, [])
            versions.append([(versions[-1][0] if versions else 0) + 1, new, r.changed_at, None])
    return table, history, audit


def _norm(v):
    return None if (v is None or (isinstance(v, float) and pd.isna(v))) else v


def _customers_and_feed(spark, folder):
    customers = build_customers(spark, folder)
    feed = spark.read.parquet(os.path.join(folder, "customer_changes.parquet"))
    return customers, feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    folder = os.path.join(data_root(), request.param)
    customers, feed = _customers_and_feed(spark, folder)
    model = replay(customers.toPandas(), feed.toPandas().astype(object).where(
        feed.toPandas().notna(), None))
    return folder, customers, feed, model


def test_upsert_matches_sequential_replay(inputs):
    _, customers, feed, (table, _, _) = inputs
    got = {r.CustomerID: tuple(_norm(getattr(r, v)) for v in VALUES)
           for r in ch.upsert_customers(customers, feed).collect()}
    want = {k: tuple(_norm(x) for x in v) for k, v in table.items()}
    assert got == want


def test_history_matches_sequential_replay(inputs):
    _, customers, feed, (_, history, _) = inputs
    got = {(r.CustomerID, r.version): (tuple(_norm(getattr(r, v)) for v in VALUES),
                                       r.valid_from, r.valid_to, r.IsCurrent)
           for r in ch.merge_history(ch.open_history(customers, START), feed).collect()}
    want = {(k, n): (tuple(_norm(x) for x in v), start, end, end is None)
            for k, versions in history.items() for n, v, start, end in versions}
    assert got == want


def test_reload_logs_changes_and_then_every_customer(spark, inputs):
    folder, _, feed, _ = inputs
    loaded = jobs.normalise_with_quarantine(read_snapshot(spark, folder)).tables["Customers"]
    changes = feed.toPandas().astype(object)
    table, _, audit = replay(loaded.toPandas(), changes.where(changes.notna(), None))
    want = audit + [(None, "DELETE", table[k]) for k in sorted(table, key=str.encode)]
    got = plans.reload_with_audit_log(spark, folder).orderBy("AuditID").collect()
    assert [r.AuditID for r in got] == list(range(1, len(want) + 1))
    assert [(r.change_id, r.Action, tuple(_norm(getattr(r, v)) for v in VALUES)) for r in got] == \
        [(c, a, tuple(_norm(x) for x in v)) for c, a, v in want]


def _only(feed, action):
    return feed.where(F.upper(F.trim(F.col("action"))) == action)


def _audit_set(rows):
    return {(r.change_id, r.Action, tuple(_norm(getattr(r, v)) for v in VALUES)) for r in rows}


def test_audit_rows_match_sequential_replay(inputs):
    _, customers, feed, (_, _, audit) = inputs
    base = customers.toPandas()
    for action, audited in (("UPDATE", ch.audit_updates(customers, feed)[0]),
                            ("DELETE", ch.audit_deletes(customers, feed))):
        only = _only(feed, action).toPandas()
        _, _, want = replay(base, only.astype(object).where(only.notna(), None))
        assert _audit_set(audited.collect()) == {(c, a, tuple(_norm(x) for x in v))
                                                 for c, a, v in want}
    combined = ch.statement_audit(customers, feed)
    assert _audit_set(combined.collect()) == {(c, a, tuple(_norm(x) for x in v))
                                              for c, a, v in audit}


def test_as_of_lookup_matches_interval_search(spark, inputs):
    folder, customers, feed, (_, history, _) = inputs
    got = {r.request_id: (r.version, r.Gender)
           for r in plans.customer_as_of_lookup(spark, folder).collect()}
    requests = (spark.read.parquet(os.path.join(folder, "scoring_requests.parquet"))
                .dropDuplicates(["request_id"]).where(F.col("customerID").isNotNull()).collect())
    assert len(got) == len(requests)
    for r in requests:
        match = (None, None)
        for n, v, start, end in history.get(r.customerID, []):
            if start <= r.requested_at and (end is None or r.requested_at < end):
                match = (n, v[0])
        assert got[r.request_id] == match


def test_made_up_feed_edge_cases(spark):
    # Made-up customers and changes covering repeats, padding, unknown actions,
    # re-inserts after a delete and updates that change nothing.
    customers = spark.createDataFrame(
        [("A", "F", False, True, False), ("B", "M", True, False, False)],
        "CustomerID string, Gender string, IsSeniorCitizen boolean, HasPartner boolean, "
        "HasDependents boolean")
    t = [datetime(2024, 2, d) for d in range(1, 10)]
    rows = [
        (1, 1, "A", "UPDATE", "F", False, True, False, t[0]),   # no change: audited only
        (2, 1, "A", " update", "M", False, True, False, t[1]),  # padded, lower case
        (2, 1, "A", " update", "M", False, True, False, t[1]),  # redelivery
        (3, 2, "A ", "DELETE", None, None, None, None, t[2]),   # padded id: no match
        (4, 2, "A", "DELETE", None, None, None, None, t[3]),
        (5, 3, "A", "UPDATE", "F", True, True, True, t[4]),     # after delete: ignored
        (6, 3, "A", "INSERT", "F", True, False, False, t[5]),   # re-insert
        (7, 3, "B", "UPSERT", "X", True, True, True, t[6]),     # unknown action
        (8, 4, "C", "INSERT", None, None, None, None, t[7]),    # explicit nulls
    ]
    feed = spark.createDataFrame(rows, "change_id long, batch_id long, customerID string, "
                                       "action string, Gender string, IsSeniorCitizen boolean, "
                                       "HasPartner boolean, HasDependents boolean, "
                                       "changed_at timestamp_ntz")
    table, history, audit = replay(customers.toPandas(), feed.toPandas().astype(object))
    got = {r.CustomerID: tuple(getattr(r, v) for v in VALUES)
           for r in ch.upsert_customers(customers, feed).collect()}
    assert got == table == {"A": ("F", True, False, False), "B": ("M", True, False, False),
                            "C": (None, None, None, None)}
    assert [a[:2] for a in audit] == [(1, "UPDATE"), (2, "UPDATE"), (4, "DELETE")]
    versions = ch.merge_history(ch.open_history(customers, START), feed)
    assert sorted((r.CustomerID, r.version) for r in versions.collect()) == [
        ("A", 1), ("A", 2), ("A", 3), ("B", 1), ("C", 1)]


def test_a_customer_with_most_changes_is_split_and_still_exact(spark):
    # Made-up feed where one customer holds most changes, so the range-partitioned
    # scans cut its history across several partitions.
    import random
    rnd = random.Random(3)
    customers = spark.createDataFrame(
        [("HOT", "F", False, False, False), ("COLD", "M", True, True, True)],
        "CustomerID string, Gender string, IsSeniorCitizen boolean, HasPartner boolean, "
        "HasDependents boolean")
    rows = []
    for i in range(1500):
        key = "HOT" if rnd.random() < 0.9 else "COLD"
        action = rnd.choice(["UPDATE", "UPDATE", "UPDATE", "DELETE", "INSERT", " update"])
        values = (rnd.choice(["F", "M", None]), rnd.random() < 0.5, rnd.random() < 0.5, False)
        rows.append((i, i // 10, key, action, *values, datetime(2024, 3, 1, 0, i // 60, i % 60)))
    feed = spark.createDataFrame(rows, "change_id long, batch_id long, customerID string, "
                                       "action string, Gender string, IsSeniorCitizen boolean, "
                                       "HasPartner boolean, HasDependents boolean, "
                                       "changed_at timestamp_ntz")
    table, history, audit = replay(customers.toPandas(), feed.toPandas().astype(object))
    got = {r.CustomerID: tuple(getattr(r, v) for v in VALUES)
           for r in ch.upsert_customers(customers, feed).collect()}
    assert got == table
    versions = {(r.CustomerID, r.version): (r.valid_from, r.valid_to)
                for r in ch.merge_history(ch.open_history(customers, START), feed).collect()}
    assert versions == {(k, n): (start, end) for k, vs in history.items()
                        for n, _, start, end in vs}
    assert ch.statement_audit(customers, feed).count() == len(audit)
