"""JSON Lines hand-off between steps.

Schemas are never inferred on the way back: inference would turn an all-digit
id into a number and lose its leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line into a new folder; nulls are written
    explicitly so a read-back cannot confuse them with missing fields."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to ``path`` and read it back with its schema."""
    write_json_lines(df, path)
    return read_json_lines(df.sparkSession, path, df.schema)
