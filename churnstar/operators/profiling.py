"""Profiles of a table: counts of missing values, column types, row counts,
class balance and previews.  Each profile is a single aggregation pass whose
result is reshaped into rows, so it scales with the table, not the columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnstar.functions import parse_number, strip_text


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _per_column(df: DataFrame, value: dict[str, Column], extra: dict[str, Column]) -> DataFrame:
    """One aggregate row with a value per column, turned into one row per column
    with its position."""
    aggs = [v.alias(f"_v{i}") for i, v in enumerate(value.values())]
    one_row = df.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"),
                        *[e(name).alias(k) if callable(e) else e.alias(k) for k, e in extra.items()],
                        F.col(f"_v{i}").alias("value"))
               for i, name in enumerate(value)]
    return one_row.select(F.posexplode(F.array(*entries)).alias("position", "entry")) \
        .select(F.col("position").cast("int"), "entry.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, in column order: position, column_name, null_count.  A NaN in a
    double column counts as missing; blank text does not."""
    counts = {c: F.count_if(_missing(df, c)) for c in df.columns}
    return _per_column(df, counts, {}).withColumnRenamed("value", "null_count")


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, Spark SQL type name and the count of
    present values (a NaN double is not present)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = {c: F.count_if(~_missing(df, c)) for c in df.columns}
    return (_per_column(df, present, {"data_type": lambda name: F.lit(types[name])})
            .withColumnRenamed("value", "non_null_count")
            .select("position", "column_name", "data_type", "non_null_count"))


def row_count(df: DataFrame, distinct_of: str | None = None) -> DataFrame:
    """One row: row_count, and distinct_<col> when a column is named."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias("distinct_count"))
    return df.agg(*aggs)


def coercion_failures(df: DataFrame, column: str) -> DataFrame:
    """Missing values of a text column before and after numeric parsing."""
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(c.isNull()).alias("null_before"),
        F.count_if(parse_number(c).isNull()).alias("missing_after"),
        F.count_if(c.isNotNull() & (strip_text(c) == "")).alias("blank_lines"),
    )


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, share of all rows and rank (largest first, ties to
    the smaller label).  The window runs over one row per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    everything = Window.partitionBy(F.lit(0))
    ranking = Window.orderBy(F.desc("row_count"), F.asc(label))
    return counts.select(
        label, "row_count",
        (F.col("row_count") / F.sum("row_count").over(everything)).alias("share"),
        F.row_number().over(ranking).cast("int").alias("rank"))


def preview(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k, not a full sort."""
    return df.orderBy(order).limit(n)


def duplicate_summary(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """One row: the table's rows, its distinct keys and the rows repeating a key.

    Rows are counted per key first (combined map-side, so a key repeated many
    times moves as one partial count), then summed."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
    return totals.select(F.lit(table_name).alias("table_name"),
                         F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_keys",
                         (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).alias("repeated_rows"))
