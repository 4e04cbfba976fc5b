"""A folder of versioned Parquet tables with atomic publishing.

Parquet has no transactions, so a job never overwrites a table in place.  Each
table version is written to its own folder, and a run becomes visible only when
its manifest is written, last, listing every table's current folder and row
count.  Readers take the newest manifest, so they see either the old or the new
set of tables, never a mix.  A failed or stopped run leaves no manifest and the
previous set stays current; restarting writes fresh folders.  Tables a run does
not touch (the calendar, the audit log) are carried over by reference.

A table may be divided into parts by a whole-number column (a load date, or a hash of
its key).  Each part has a folder of its own, so a job replaces the parts that it
touches, and the manifest keeps naming the folders of all others.

One writer per store is assumed.  Old versions are kept; retention is left to
the operator.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATH_SEPARATOR = ","  # an appended table lists its folders, oldest first

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()), T.StructField("run_date", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("partition_by", T.StringType()),
    T.StructField("parts", T.StringType()),
])


@dataclass(frozen=True)
class Version:
    """A written, not yet published, table version.  ``parts`` is JSON: folder and row
    count by part, for tables that are replaced part by part."""
    path: str
    row_count: int
    partition_by: str | None = None
    parts: str | None = None


class TableStore:
    """Versioned tables under ``root``; table names may carry a namespace
    (``warehouse/DimTime``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, dict] | None = None

    # Reading

    def manifest(self, refresh: bool = False) -> dict[str, dict]:
        """The newest published manifest: table name to its entry; empty if none.

        It is read once and then kept, updated by this object's own publishes
        (one writer per store); ``refresh`` reads it again, as a long-lived
        reader should before each use."""
        if self._current is None or refresh:
            self._current = self._read_manifest()
        return dict(self._current)

    def _read_manifest(self) -> dict[str, dict]:
        try:
            # Only names are listed, however many manifests there are; the newest one is read.
            newest = (self.spark.read.format("binaryFile").load(f"{self.root}/_manifests/*/*.json")
                      .agg(F.max("path")).first()[0])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        if newest is None:
            return {}
        rows = self.spark.read.schema(MANIFEST_SCHEMA).json(newest.rpartition("/")[0])
        return {r.table_name: r.asDict() for r in rows.collect()}

    def exists(self, name: str) -> bool:
        return name in self.manifest()

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The current version; an appended table is the union of its folders.

        With ``parts`` only these parts of a table kept in parts.  Its part column comes last, or not
        at all if its name starts with an underscore."""
        entry = self.manifest().get(name)
        if entry is None:
            raise KeyError(f"table {name} has not been published in {self.root}")
        if not entry["parts"]:
            return self.spark.read.parquet(*entry["path"].split(PATH_SEPARATOR))
        known = {int(p): folder for p, (folder, _) in json.loads(entry["parts"]).items()}
        wanted = known if parts is None else known.keys() & set(parts)
        rows = self._read_parts(name, [known[p] for p in wanted or list(known)[:1]])
        rows = rows.drop(entry["partition_by"]) if entry["partition_by"].startswith("_") else rows
        return rows if wanted else rows.limit(0)

    def _read_parts(self, name: str, paths: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("_written")

    def read_newest_part(self, name: str) -> DataFrame:
        """The folder most recently appended to ``name`` (the whole table if it was
        never appended to)."""
        entry = self.manifest().get(name)
        if entry is None:
            raise KeyError(f"table {name} has not been published in {self.root}")
        return self.spark.read.parquet(entry["path"].split(PATH_SEPARATOR)[-1])

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """table_name and row_count of the published tables."""
        entries = self.manifest()
        rows = [(n, int(e["row_count"])) for n, e in entries.items()
                if names is None or n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # Writing

    def write(self, name: str, df: DataFrame, schema: T.StructType | None = None,
              partition_by: str | None = None) -> Version:
        """Write a new version of ``name`` to a fresh folder and count it as read
        back.  With ``schema`` the columns must be exactly the schema's; they are
        cast and ordered to it (a type that cannot be cast fails the write).
        Nullability is checked by the column rules instead."""
        if schema is not None:
            if sorted(df.columns) != sorted(schema.names):
                raise ValueError(f"{name}: columns {df.columns} do not match {schema.names}")
            nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])
            df = df.to(nullable)
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        if not rows and partition_by:
            # Without a partition there is no file that holds the columns.
            path += "-empty"
            df.limit(0).coalesce(1).write.mode("errorifexists").parquet(path)
        return Version(path, rows, partition_by)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> Version:
        """Write ``df`` as a new folder and return a version holding the table's
        current folders plus it, so publishing it appends without rewriting the
        rows already there.  Columns are matched by name."""
        added = self.write(name, df, schema)
        entry = self.manifest().get(name)
        if entry is None:
            return added
        return Version(entry["path"] + PATH_SEPARATOR + added.path,
                       int(entry["row_count"]) + added.row_count, entry["partition_by"])

    def replace_parts(self, name: str, df: DataFrame, part_by: str, replaced: Iterable[int] | None = None) -> Version:
        """Write ``df`` as the new content of the parts ``replaced`` of ``name``, or of the
        whole table if none are given.

        ``part_by`` is a column of whole numbers that are never null; rows of ``df`` in parts not
        named are refused.  A part without rows goes.  Other parts are neither read nor written,
        so the cost is that of the parts replaced.
        """
        entry = self.manifest().get(name)
        known = json.loads(entry["parts"]) if entry and entry["parts"] else {}
        if replaced is not None and entry and int(entry["row_count"]) and entry["partition_by"] != part_by:
            raise ValueError(f"{name} is not kept in parts by {part_by}")
        gone = set(known) if replaced is None else {str(p) for p in replaced}
        folder = f"{self.root}/{name}/_written={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(part_by).parquet(folder)
        try:
            counts = self._read_parts(name, [folder]).groupBy(part_by).count().collect()
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            counts = []  # no part, so no file either
        new = {str(part): [f"{folder}/{part_by}={part}", rows] for part, rows in counts}
        if replaced is not None and not set(new) <= gone:
            raise ValueError(f"{name}: rows of parts {sorted(set(new) - gone)} were not to be replaced")
        parts = {p: v for p, v in known.items() if p not in gone} | new
        if not parts:
            return Version(self.write(name, df.limit(0)).path, 0, part_by)
        return Version("", sum(rows for _, rows in parts.values()), part_by, json.dumps(parts))

    def publish(self, versions: Mapping[str, Version], run_date: str = "",
                carry_over: bool = True) -> str:
        """Make the versions current together by writing one manifest; tables not
        named keep their current version when ``carry_over`` is set, and the store keeps
        the date of its last dated run when ``run_date`` is empty."""
        entries = {}
        run_date = run_date or self.last_run_date() or ""
        if carry_over:
            entries = {n: (e["path"], e["row_count"], e["partition_by"], e["parts"])
                       for n, e in self.manifest().items()}
        entries.update({n: (v.path, v.row_count, v.partition_by, v.parts) for n, v in versions.items()})
        run_key = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = [(run_key, run_date, n, p, int(c), *more) for n, (p, c, *more) in sorted(entries.items())]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_manifests/{run_key}"))
        self._current = {n: dict(zip(MANIFEST_SCHEMA.names, row)) for row in rows
                         for n in [row[2]]}
        return run_key

    def last_run_date(self) -> str | None:
        entries = self.manifest()
        return next(iter(entries.values()))["run_date"] if entries else None
