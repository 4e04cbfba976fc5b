"""Readers and writers: Parquet tables in a folder, the raw CSV extract, JSON Lines
hand-offs and JDBC tables."""

from churnstar.sources.tables import read_table

__all__ = ["read_table"]
