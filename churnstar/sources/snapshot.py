"""The raw customer extract: CSV files from the source system, or the Parquet copy.

``source_order`` carries file order.  A Parquet copy already has it; for CSV it
is derived at the scan from the file name, the split start and a per-split
counter, which sort back into file order however the file was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators.cleaning import null_tokens_to_nulls, strip_headers
from churnstar.operators.keys import dense_keys
from churnstar.sources.tables import read_table


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's 22 columns with an explicit schema."""
    return read_table(spark, folder, "churn_snapshot", spec.RAW_SCHEMA).select(*spec.RAW_COLUMNS)


def read_snapshot_csv(spark: SparkSession, path: str,
                      null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read the churn CSV with a header, stripped column names and file positions.

    The columns are read as text and typed by name, since the file does not fix
    their order (a column the file lacks is null, a value that does not parse
    as its type is null); ``null_tokens`` are turned into nulls in text columns.
    White space inside values is kept for the cleaning step.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    raw = strip_headers(raw)
    positioned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    numbered = dense_keys(positioned, ["_file", "_block", "_seq"], "source_order")
    present = set(numbered.columns)
    typed = numbered.select(*[
        F.col("source_order") if f.name == "source_order"
        else F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in spec.RAW_SCHEMA.fields])
    return null_tokens_to_nulls(typed, null_tokens)

