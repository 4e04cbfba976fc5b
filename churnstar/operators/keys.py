"""Dense surrogate keys and positions without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here
the rows are range-partitioned on the ordering (the sampled bounds also split a
hot key across partitions), sorted within each partition and numbered locally
with ``monotonically_increasing_id``.  The sorted result is checkpointed so the
count job and the numbering job see the same partitions even if an executor is
lost.  Per-partition counts (one row per partition, a bounded table) give each
partition its offset, which a broadcast join adds to the local number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnstar.session import reliable_checkpoint

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_keys(df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order``, without gaps.

    The ordering should be unique; ties are numbered in an arbitrary but
    consistent order.  The result does not depend on how the input is
    partitioned.
    """
    n = _partition_count(df, partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_rows = (df.repartitionByRange(n, *order_cols)
                   .sortWithinPartitions(*order_cols)
                   .withColumn("_row_id", F.monotonically_increasing_id()))
    sorted_rows = reliable_checkpoint(sorted_rows)
    part = F.shiftright("_row_id", _PART_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window over it is bounded by the
    # partition count, not by the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (sorted_rows.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.lit(start) + F.col("_offset") + local).cast("long"))
            .drop("_part", "_offset", "_row_id"))


def ordered_scan(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                 outputs: Sequence[tuple[str, str, str]],
                 partitions: int | None = None) -> DataFrame:
    """Scans along ``order`` within each ``group``, in one pass.

    ``outputs`` holds (kind, column, name) triples:

    * ``last_before``: the latest non-null value among earlier rows (a forward
      fill; wrapping columns in a struct, which is never null, gives a lag),
    * ``first_after``: the earliest non-null value among later rows,
    * ``sum_before``: the sum over earlier rows (an exclusive running total).

    ``Window.partitionBy(group)`` would put a large group into one task.  Here
    the rows are range-partitioned on (group, order), which also splits a large
    group across partitions, and each partition scans its own slice.  A group
    cut by a partition boundary takes a carry from the slices before or after
    it; at most one group per partition is cut on each side, so the carry table
    has at most two rows per partition and is broadcast.  The partitioned rows
    are checkpointed so every step sees the same partitions.
    """
    n = _partition_count(df, partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_rows = reliable_checkpoint(
        df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols)
        .withColumn("_part", F.spark_partition_id()))
    in_slice = Window.partitionBy("_part", *group).orderBy(*order_cols)
    before = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    after = in_slice.rowsBetween(1, Window.unboundedFollowing)
    whole = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local, summary = [], []
    for i, (kind, column, _) in enumerate(outputs):
        if kind == "last_before":
            local.append(F.last(column, ignorenulls=True).over(before).alias(f"_l{i}"))
            summary.append(F.last(column, ignorenulls=True).over(whole).alias(f"_s{i}"))
        elif kind == "first_after":
            local.append(F.first(column, ignorenulls=True).over(after).alias(f"_l{i}"))
            summary.append(F.first(column, ignorenulls=True).over(whole).alias(f"_s{i}"))
        elif kind == "sum_before":
            local.append(F.coalesce(F.sum(column).over(before), F.lit(0)).alias(f"_l{i}"))
            summary.append(F.sum(column).over(whole).alias(f"_s{i}"))
        else:
            raise ValueError(f"unknown scan {kind!r}")
    scanned = sorted_rows.select("*", *local, *summary)
    slices = scanned.groupBy("_part", *group).agg(
        *[F.first(f"_s{i}").alias(f"_s{i}") for i in range(len(outputs))])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*group).orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carry_exprs = []
    for i, (kind, _, _) in enumerate(outputs):
        if kind == "last_before":
            carry_exprs.append(F.last(f"_s{i}", ignorenulls=True).over(earlier).alias(f"_c{i}"))
        elif kind == "first_after":
            carry_exprs.append(F.first(f"_s{i}", ignorenulls=True).over(later).alias(f"_c{i}"))
        else:
            carry_exprs.append(F.sum(f"_s{i}").over(earlier).alias(f"_c{i}"))
    carries = slices.select("_part", *group, *carry_exprs)
    carries = carries.where(F.greatest(*[F.col(f"_c{i}").isNotNull()
                                          for i in range(len(outputs))], F.lit(False)))
    joined = scanned.join(F.broadcast(carries), ["_part", *group], "left")
    results = []
    for i, (kind, _, name) in enumerate(outputs):
        if kind == "sum_before":
            results.append((F.col(f"_l{i}") + F.coalesce(F.col(f"_c{i}"), F.lit(0))).alias(name))
        else:
            results.append(F.coalesce(f"_l{i}", f"_c{i}").alias(name))
    return joined.select(*df.columns, *results)


def sums_before(df: DataFrame, group: Sequence[str], order: Sequence[str],
                values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``<value>_before``: the exclusive running total of each value within
    its group (see ``ordered_scan``)."""
    return ordered_scan(df, group, order, [("sum_before", v, f"{v}_before") for v in values],
                        partitions)


def last_before(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among earlier rows of the group
    (see ``ordered_scan``)."""
    return ordered_scan(df, group, order, [("last_before", value, name)], partitions)


def first_row_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """For each key, the row with the smallest ``order`` value (``order`` must be
    unique).  The minimum per key is a hash aggregate combined map-side, so a
    hot key never reaches one task with all its rows; the rows themselves are
    then picked by a semi join on the unique ``order``, which spreads evenly."""
    firsts = df.groupBy(*key).agg(F.min(order).alias(order)).select(order)
    return df.join(grows(firsts), order, "left_semi").select(*df.columns)


def grows(df: DataFrame) -> DataFrame:
    """Marks a join side that grows with the data.  Spark estimates its size from compressed
    files, which is far too low, and would collect it on the driver and copy it to every
    executor; a merge join sorts both sides and holds neither in memory."""
    return df.hint("merge")
