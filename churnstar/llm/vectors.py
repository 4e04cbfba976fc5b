"""Near-duplicate vectors by sorted projection passes.

In each pass vectors are ordered by the signs of random projections, read as one
long key, so similar vectors tend to stand close together.  Each vector is
compared with a bounded window of neighbours, and verified pairs are united over
all passes.  Vectors of real texts mostly lean in one direction, where signs tell little apart,
so the mean of a label is taken off first.  Passes are made in sets, until a set joins hardly
any vectors that the sets before it had not joined.  Which members of a united group are linked directly is then
counted exactly, in blocks, without writing any pair down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.llm.components import connected_components
from churnstar.operators.keys import dense_keys
from churnstar.session import reliable_checkpoint

COSINE = 0.93
LEAST_PASSES = 4
MISSED = 0.002  # share of the linked vectors that the last set of passes may still join
NEIGHBOURS = 1024
CHUNK = 3072   # sorted rows compared in one go, with the window that follows them
CENTRES = 64   # labels share so many means, which bounds what is sent to the tasks
BLOCK = 1024   # members of a group compared with as many others in one go


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, one row each, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_for(rows: int, cosine: float = COSINE, window: int = NEIGHBOURS) -> int:
    """How many passes a set has: so many find nine in ten pairs at ``cosine`` among ``rows`` vectors in all directions.

    Two vectors are compared in a pass if their first log2(rows / window) signs agree, as no more
    than ``window`` rows share these.  One sign agrees with chance 1 - angle / pi, so a pass finds
    a pair with chance p = (1 - angle / pi) ** log2(rows / window), and n passes miss (1 - p) ** n.
    """
    signs = math.log2(max(rows / window, 1))
    found = (1 - math.acos(min(max(cosine, -1.0), 1.0)) / math.pi) ** signs
    return LEAST_PASSES if found > 0.9 else max(LEAST_PASSES, math.ceil(math.log(0.1) / math.log1p(-found)))


def _by_size(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each vector length; there is one length in practice."""
    lengths = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths):
        yield int(size), batch.filter(pa.array(lengths == size))


def _centres(usable: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """The mean unit vector by length and ``label mod CENTRES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for size, same in _by_size(batch, 1):
                unit, group = _matrix(same.column(1)), same.column(0).to_numpy() % CENTRES
                for g in np.unique(group):
                    own = unit[group == g]
                    sums[size, int(g)] = sums.get((size, int(g)), 0) + np.append(own.sum(0), len(own))
        for (size, g), total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(total), pa.int32()), pa.array([g] * len(total), pa.int32()),
                                              pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["size", "g", "i", "v"])

    rows = usable.select("label", "vector").mapInArrow(run, "size int, g int, i int, v double").groupBy("size", "g", "i").agg(
        F.sum("v").alias("v")).collect()
    totals: dict[tuple[int, int], np.ndarray] = {}
    for r in rows:
        totals.setdefault((r["size"], r["g"]), np.zeros(r["size"] + 1))[r["i"]] = r["v"]
    return {k: v[:-1] / v[-1] for k, v in totals.items()}


def _project(first: int, passes: int, shared):
    """Each vector once per pass, with the signs of its projections as a number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            for size, same in _by_size(batch, 2):
                unit, group = _matrix(same.column(2)), same.column(1).to_numpy() % CENTRES
                for g in np.unique(group):
                    unit[group == g] -= centres[size, int(g)]
                for number in range(first, first + passes):
                    planes = np.random.default_rng([size, number]).standard_normal((size, 64))
                    key = np.packbits(unit @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64) ^ np.uint64(1 << 63)  # signed order
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(same), number), pa.int32()), pa.array(np.full(len(same), size), pa.int32()),
                         pa.array(key.view(np.int64)), *same.columns],
                        names=["pass", "size", "key", "id", "label", "vector"])
    return run


def _near(unit: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rows have a cosine of ``least`` or more.

    Single precision decides all but the closest calls, which double precision settles."""
    rough, near = unit.astype(np.float32), np.zeros((len(unit), len(unit)), bool)
    for start in range(0, len(unit), 512):
        cosines = rough[start:start + 512] @ rough.T
        near[start:start + 512] = cosines >= least
        a, b = np.nonzero(np.abs(cosines - least) < 1e-5)
        for part in range(0, len(a), 1 << 16):
            i, j = a[part:part + (1 << 16)] + start, b[part:part + (1 << 16)]
            near[i, j] = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
    return near


def _unite(near: np.ndarray) -> np.ndarray:
    """The smallest row connected to each row, reading every row of ``near`` once."""
    root = np.arange(len(near))
    left = near.sum(1) > near.diagonal()
    while left.any():
        seed = int(left.argmax())
        members = np.zeros(len(near), bool)
        new = np.arange(len(near)) == seed
        while new.any():
            members |= new
            new = near[new].any(0) & ~members
        root[members] = seed
        left &= ~members
    return root


def _by_group(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of a task as one table per combination of keys, sorted by all of them."""
    rows = [b for b in batches if b.num_rows]
    if rows:
        table = pa.Table.from_batches(rows)
        table = table.take(pa.array(np.lexsort([table[k].to_numpy() for k in reversed(keys)]))).combine_chunks()
        group = table[keys[0]].to_numpy()
        edges = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *edges], [*edges, len(group)], strict=True):
            yield table.slice(a, b - a)


def _compare_neighbours(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_group(batches, "chunk", "place"):
            ids = rows["id"].to_numpy()
            kind = np.stack([rows[k].to_numpy() for k in ("pass", "size", "label")])
            for part in np.split(np.arange(len(ids)), np.flatnonzero((np.diff(kind) != 0).any(axis=0)) + 1):
                root = _unite(_near(_matrix(rows["vector"].combine_chunks().slice(part[0], len(part))), least))
                joined = root != np.arange(len(part))
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][joined]), pa.array(ids[part][root[joined]])], names=["a", "b"])
    return run


def _count_links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_group(batches, "pair", "block"):
            unit, ids = _matrix(rows["vector"].combine_chunks()), rows["id"].to_numpy()
            block = rows["block"].to_numpy()
            cut = int(np.searchsorted(block, block[0], "right"))
            if cut == len(ids):  # a block with itself
                counts = ((unit @ unit.T) >= least).sum(1) - 1 if rows["alone"][0].as_py() else np.zeros(len(ids), np.int64)
            else:
                near = unit[:cut] @ unit[cut:].T >= least
                counts = np.concatenate([near.sum(1), near.sum(0)])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts.astype(np.int64))], names=["id", "n"])
    return run


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE, passes: int | None = None, window: int = NEIGHBOURS) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Vectors of one label and length are linked at ``cosine`` or more.  ``component_id`` is
    the smallest key reachable over links found, and ``kept`` marks that row.  A vector that is
    null, empty, zero or has null or non-finite components, or has no label, is linked
    with nothing.  Rows that share a key are one vector, the least of them by label and components.

    The largest label's rows set the number of ``passes`` in a set, see ``passes_for``.  Sets follow until one joins
    a share of at most ``MISSED`` of the linked vectors anew, however the vectors are spread.  Rarely, a link between groups is
    still missed; no pair below ``cosine`` is ever linked.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = F.col(vector)
    usable = vectors.where(
        F.col(label).isNotNull() & (F.size(values) > 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(values, lambda x: x != 0)
    ).select(F.col(key).cast("long").alias("id"), F.xxhash64(F.col(label)).alias("label"), values.alias("vector"))
    repeated = usable.groupBy("id").count().where("count > 1").select("id")
    if not repeated.isEmpty():
        one = usable.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v"))
        usable = usable.join(repeated, "id", "left_anti").select("id", "label", "vector").union(one.select("id", "v.label", "v.vector"))
    if passes is None:
        largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        passes = passes_for(largest, cosine, window)
    kind = usable.schema["vector"].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast(_centres(usable))
    groups, first = None, 0
    while True:
        projected = usable.mapInArrow(
            _project(first, passes, shared), f"pass int, size int, key long, id long, label long, vector {kind}")
        placed = dense_keys(projected, ["pass", "size", "label", "key", "id"], "place", start=0)
        # The first rows of a chunk also close the window of the chunk before.
        chunk = F.expr(f"place div {CHUNK}")
        chunks = F.when((F.col("place") % CHUNK < window) & (F.col("place") >= CHUNK), F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
        links = (placed.withColumn("chunk", F.explode(chunks)).repartition(parts, "chunk")
                 .mapInArrow(_compare_neighbours(cosine), "a long, b long"))
        before, first = groups, first + passes
        groups = reliable_checkpoint(connected_components(links if before is None else links.union(before)))
        if before is not None:
            known = before.withColumnRenamed("component", "known")
            moved, linked = groups.join(known, "node", "left").agg(
                F.count_if(~F.col("component").eqNullSafe(F.col("known"))), F.count("*")).first()
            if moved <= MISSED * linked:
                break
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (usable.join(groups, usable["id"] == groups["node"]).join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = members.select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
        "block", (F.col("block") == F.col("other")).alias("alone"), "id", "vector")
    counts = (pairs.repartition(parts, "pair").mapInArrow(_count_links(cosine), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    found = groups.join(counts, groups["node"] == counts["id"]).select("node", "component", "n")
    component = F.coalesce("component", F.col(key))
    return vectors.select(key).join(found, F.col(key) == F.col("node"), "left").select(
        key, F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col(key)).alias("kept"))
