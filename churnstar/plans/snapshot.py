"""Reports and preparations over the raw customer extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.plans import sql_parts
from churnstar.operators import cleaning, profiling
from churnstar.operators.keys import dense_keys
from churnstar.operators.normalise import duplicate_report
from churnstar.sources.snapshot import read_snapshot
from churnstar.sources.tables import read_table


def clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract line cleaned: codes, booleans and numeric totals."""
    return cleaning.clean_snapshot(read_snapshot(spark, folder))


def read_snapshot_null_tokens(spark: SparkSession, folder: str,
                              tokens: tuple[str, ...] = tuple(spec.DEFAULT_NULL_TOKENS)) -> DataFrame:
    """The extract as a spreadsheet-style loader sees it: listed tokens in text
    columns (customerID excepted) become nulls."""
    return cleaning.null_tokens_to_nulls(read_snapshot(spark, folder), tokens)


def coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose TotalCharges is missing before and after numeric parsing."""
    return profiling.coercion_failures(read_snapshot(spark, folder), "TotalCharges")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(read_snapshot(spark, folder))


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_schema(read_snapshot(spark, folder))


def snapshot_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, as staging reports it, and the number of distinct customers."""
    return (profiling.row_count(read_snapshot(spark, folder), "customerID")
            .withColumnRenamed("distinct_count", "distinct_customers"))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model input lines: parsable totals, label Churn_Yes."""
    return cleaning.training_rows(read_snapshot(spark, folder))


def reindex_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dense positions from 0 over the model input lines in file order."""
    rows = training_rows(spark, folder).select("source_order")
    return dense_keys(rows, ["source_order"], "row_index", start=0)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_counts(training_rows(spark, folder), spec.LABEL)


def preview_snapshot(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return profiling.preview(read_snapshot(spark, folder), "source_order", n)


def dedupe_snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: kept line, number of lines and whether they disagree."""
    return duplicate_report(read_snapshot(spark, folder))


def check_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that would break the Customers primary key: repeated or null."""
    lines = read_snapshot(spark, folder)
    return (lines.groupBy("customerID").agg(F.count(F.lit(1)).alias("line_count"))
            .where((F.col("line_count") > 1) | F.col("customerID").isNull()))


# The key of each input table: rows equal in it are repeats of one record.
INPUT_KEYS = {
    "churn_snapshot": ["customerID"],
    "scoring_requests": ["request_id"],
    "customer_changes": ["change_id"],
    "model_scores": ["model_name", "customerID"],
    "roster_payloads": ["payload_id"],
}


def duplicate_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per input table: rows, distinct keys and rows repeating a key, the share
    of duplicate data the loads must handle."""
    parts = [profiling.duplicate_summary(read_table(spark, folder, name), name, key)
             for name, key in INPUT_KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL: what each report returns, stated over the input tables.

CLEAN_SNAPSHOT_SQL = f"WITH {sql_parts.CLEAN} SELECT * FROM clean"

_TOKEN_LIST = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A'"
READ_SNAPSHOT_NULL_TOKENS_SQL = "SELECT " + ", ".join(
    c if c in ("source_order", "customerID", "SeniorCitizen", "tenure", "MonthlyCharges")
    else f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}"
    for c in spec.RAW_COLUMNS) + " FROM churn_snapshot"

COERCION_FAILURES_SQL = f"""
SELECT count(*) AS total_lines, count_if(TotalCharges IS NULL) AS null_before,
       count_if({sql_parts.parsed_number('TotalCharges')} IS NULL) AS missing_after,
       count_if(TotalCharges IS NOT NULL AND {sql_parts.stripped('TotalCharges')} = '') AS blank_lines
FROM churn_snapshot"""

_MISSING = {c: (f"({c} IS NULL OR isnan({c}))" if c == "MonthlyCharges" else f"{c} IS NULL")
            for c in spec.RAW_COLUMNS}
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, count_if({_MISSING[c]}) AS null_count "
    f"FROM churn_snapshot" for i, c in enumerate(spec.RAW_COLUMNS))

PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, "
    f"'{spec.RAW_SCHEMA[c].dataType.simpleString()}' AS data_type, "
    f"count_if(NOT ({_MISSING[c]})) AS non_null_count FROM churn_snapshot"
    for i, c in enumerate(spec.RAW_COLUMNS))

SNAPSHOT_ROW_COUNT_SQL = """
SELECT count(*) AS row_count, count(DISTINCT customerID) AS distinct_customers
FROM churn_snapshot"""

TRAINING_ROWS_SQL = f"WITH {sql_parts.TRAINING} SELECT * FROM training"

REINDEX_TRAINING_ROWS_SQL = f"""WITH {sql_parts.TRAINING}
SELECT source_order, row_number() OVER (ORDER BY source_order) - 1 AS row_index FROM training"""

CLASS_COUNTS_SQL = f"""WITH {sql_parts.TRAINING},
c AS (SELECT Churn_Yes, count(*) AS row_count FROM training GROUP BY Churn_Yes)
SELECT Churn_Yes, row_count, row_count / sum(row_count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY row_count DESC, Churn_Yes) AS INTEGER) AS rank
FROM c"""

PREVIEW_SNAPSHOT_SQL = "SELECT * FROM churn_snapshot ORDER BY source_order LIMIT 5"

_OTHERS = ", ".join(c for c in spec.RAW_COLUMNS if c not in ("source_order", "customerID"))
DEDUPE_SNAPSHOT_CUSTOMERS_SQL = f"""
SELECT customerID, min(source_order) AS kept_order, count(*) AS line_count,
       count(DISTINCT row({_OTHERS})) > 1 AS conflicting
FROM churn_snapshot GROUP BY customerID"""

CHECK_UNIQUE_CUSTOMERS_SQL = """
SELECT customerID, count(*) AS line_count FROM churn_snapshot GROUP BY customerID
HAVING count(*) > 1 OR customerID IS NULL"""

DUPLICATE_DATA_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name})) AS distinct_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name})) AS repeated_rows "
    f"FROM {name}" for name, key in INPUT_KEYS.items())
