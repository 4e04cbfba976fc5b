"""Table access by name.

Input tables live as ``<folder>/<name>.parquet``; Parquet gives the scans
column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a folder, optionally with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, source: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a catalog table by qualified name, or a JDBC table when ``options``
    carry a ``url``.  For JDBC, pass ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` so the read runs in parallel."""
    if options and "url" in options:
        return spark.read.format("jdbc").options(dbtable=source, **options).load()
    return spark.table(source)


def from_records(spark: SparkSession, records: list[dict], schema: T.StructType) -> DataFrame:
    """A DataFrame from a few dictionaries, such as one scoring form entry; fields
    the schema lacks are ignored and missing ones are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)
