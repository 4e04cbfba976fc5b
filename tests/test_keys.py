"""Dense keys and range-partitioned scans against plain Python on small inputs,
including a key that holds most rows and spans several partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnstar.operators.keys import (dense_keys, first_row_per_key, last_before, ordered_scan,
                                      sums_before)


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holds about two thirds of the rows.
        group = "hot" if rnd.random() < 0.66 else f"g{rnd.randint(0, 20)}"
        value = None if rnd.random() < 0.3 else rnd.randint(-5, 9)
        out.append((i, group, rnd.randint(0, 50), value))
    return out


def test_dense_keys_are_gapless_and_partition_independent(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, t int, v int")
    expected = {r[0]: i + 10 for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    for parts in (1, 3, 16):
        got = dense_keys(df.repartition(parts), ["t", "id"], "k", start=10, partitions=parts)
        assert {r.id: r.k for r in got.collect()} == expected


def test_sums_before_matches_running_totals(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, t int, v int").fillna(0, ["v"])
    got = {r.id: r.v_before for r in sums_before(df, ["grp"], ["t", "id"], ["v"], partitions=6).collect()}
    running, expected = {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        expected[r[0]] = running.get(r[1], 0)
        running[r[1]] = running.get(r[1], 0) + (r[3] or 0)
    assert got == expected


def test_last_before_is_a_forward_fill_and_a_lag(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, t int, v int")
    filled = {r.id: r.prev for r in
              last_before(df, ["grp"], ["t", "id"], "v", "prev", partitions=5).collect()}
    lagged = {r.id: (r.prev.id if r.prev else None) for r in
              last_before(df.withColumn("s", F.struct("id", "v")), ["grp"], ["t", "id"], "s", "prev",
                          partitions=5).collect()}
    last_value, last_row, want_fill, want_lag = {}, {}, {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want_fill[r[0]] = last_value.get(r[1])
        want_lag[r[0]] = last_row.get(r[1])
        if r[3] is not None:
            last_value[r[1]] = r[3]
        last_row[r[1]] = r[0]
    assert filled == want_fill
    assert lagged == want_lag


def test_last_before_looks_forward_with_descending_order(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "id long, grp string, t int, v int")
    got = {r.id: r.nxt for r in last_before(
        df, ["grp"], [F.col("t").desc(), F.col("id").desc()], "v", "nxt", partitions=4).collect()}
    upcoming, want = {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0]), reverse=True):
        want[r[0]] = upcoming.get(r[1])
        if r[3] is not None:
            upcoming[r[1]] = r[3]
    assert got == want


def test_first_row_per_key_keeps_the_earliest_line(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, t int, v int")
    got = {r.grp: r.id for r in first_row_per_key(df, ["grp"], "id").collect()}
    want = {}
    for r in rows:
        want.setdefault(r[1], r[0])
    assert got == want


def test_ordered_scan_computes_several_scans_in_one_pass(spark):
    rows = _rows(300, seed=11)
    df = spark.createDataFrame(rows, "id long, grp string, t int, v int")
    out = {r.id: r for r in ordered_scan(
        df, ["grp"], ["t", "id"],
        [("last_before", "v", "prev"), ("first_after", "v", "nxt"), ("sum_before", "v", "total")],
        partitions=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    for i, r in enumerate(ordered):
        same = [x for x in ordered if x[1] == r[1]]
        k = same.index(r)
        earlier = [x[3] for x in same[:k] if x[3] is not None]
        later = [x[3] for x in same[k + 1:] if x[3] is not None]
        got = out[r[0]]
        assert got.prev == (earlier[-1] if earlier else None)
        assert got.nxt == (later[0] if later else None)
        assert got.total == sum(earlier)
