"""Tables kept in parts by a hash of the customer, so that changes rewrite few of them.

A table of customers is divided into a fixed number of parts.  A merge finds the parts
that its customers lie in, reads and rewrites these, and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar.plans.store import TableStore, Version

PART = "_part"
PARTS = 64


def part_of(key: str = "CustomerID", parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def in_parts(rows: DataFrame, parts: int = PARTS) -> DataFrame:
    """``rows`` with their part, those of one part together, so that each part gets few files."""
    return rows.withColumn(PART, part_of(parts=parts)).repartition(PART)


def write_keyed(store: TableStore, name: str, rows: DataFrame, parts: int = PARTS) -> Version:
    """A new version of a whole table keyed by CustomerID."""
    return store.replace_parts(name, in_parts(rows, parts), PART)


def touched_parts(changes: DataFrame, key: str = "CustomerID", parts: int = PARTS) -> list[int]:
    """The parts that the customers of ``changes`` lie in: at most ``parts`` numbers."""
    return [r[0] for r in changes.select(part_of(key, parts)).distinct().collect()]


def merge_keyed(store: TableStore, name: str, touched: list[int], merge: Callable[[DataFrame], DataFrame],
                parts: int = PARTS) -> dict[str, Version]:
    """Apply ``merge`` to the ``touched`` parts of a table: it takes their rows and returns their new
    rows, those of new customers included.  Gives the version to publish, or none if no part is touched."""
    if not touched:
        return {}
    if store.manifest()[name]["partition_by"] != PART:  # the first merge divides the table
        return {name: write_keyed(store, name, merge(store.read(name)), parts)}
    return {name: store.replace_parts(name, in_parts(merge(store.read(name, touched)), parts), PART, touched)}
