"""A Merkle tree over a dataset, and a proof for every row that it belongs to it.

Each row's digest is a leaf.  The rows of a group (a language, say) form a tree in the order of their keys: every
eight consecutive nodes have one parent.  The groups' roots form the last tree, whose root names the dataset.

Leaves are proved in parts of 4096, each in one task.  The task first works out which nodes all its proofs need
beyond those that its own leaves give (an octopus multiproof), and these are fetched by one join.  It then derives
the nodes that its proofs share once, and writes out each leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.operators.keys import dense_keys
from churnstar.session import reliable_checkpoint

FAN_OUT = 8
PART_LEVELS = 4
PART = FAN_OUT**PART_LEVELS
GROUPS = -1  # the number of the tree over the groups' roots
NODES = "tree long, level int, index long, digest string, top boolean"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values in turn: ``-`` for a null, else the byte count, a colon and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def families(nodes: Sequence[str]) -> list[Sequence[str]]:
    """Consecutive nodes with one parent, the last ones possibly fewer."""
    return [nodes[i:i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]


def missing_nodes(known: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """(level, index) of each node that proofs of the ``known`` leaves need and that these leaves do not give.

    ``width`` is the number of leaves of the whole tree.
    """
    level = 0
    while width > 1:
        parents = np.unique(known // FAN_OUT)
        children = arrays.ranges(parents * FAN_OUT, np.minimum(FAN_OUT, width - parents * FAN_OUT))
        yield from ((level, int(i)) for i in np.setdiff1d(children, known))
        known, width, level = parents, -(-width // FAN_OUT), level + 1


def _rise(level: int) -> Callable[[pa.Table], pa.Table]:
    """A function from one part's nodes at ``level`` to the nodes up to ``PART_LEVELS`` levels above them."""
    def rise(part: pa.Table) -> pa.Table:
        part = part.sort_by("index")
        index, width, nodes, rows = part["index"][0].as_py(), part["width"][0].as_py(), part["digest"].to_pylist(), []
        for up in range(level + 1, level + PART_LEVELS + 1):
            if width > 1:  # else the tree is complete
                nodes, index, width = [parent(f) for f in families(nodes)], index // FAN_OUT, -(-width // FAN_OUT)
                rows += [(part["tree"][0].as_py(), up, index + i, n, width == 1) for i, n in enumerate(nodes)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
            pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_()), strict=True)],
            names=["tree", "level", "index", "digest", "top"])
    return rise


def _grow(leaves: DataFrame, widest: int) -> DataFrame:
    """All nodes above ``leaves`` (tree, width, index, digest), in rounds of ``PART_LEVELS`` levels."""
    found, level = leaves.sparkSession.createDataFrame([], NODES), 0
    while widest > 1:
        above = reliable_checkpoint(leaves.where("width > 1").groupBy("tree", F.expr(f"index div {PART}").alias("part"))
                                    .applyInArrow(_rise(level), NODES))
        found, level, widest = found.union(above), level + PART_LEVELS, -(-widest // PART)
        widths = leaves.select("tree", F.expr(f"(width + {PART - 1}) div {PART}").alias("width")).distinct()
        leaves = above.where(f"level = {level} AND NOT top").join(widths, "tree").select("tree", "width", "index", "digest")
    return found


@dataclass
class Manifest:
    """``leaves``: row, tree, width (leaves of the tree), index, leaf and presented.  ``nodes``: tree, level, index
    and digest of the nodes above parts of leaves.  ``trees``: the number of groups."""
    leaves: DataFrame
    nodes: DataFrame
    trees: int


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf",
                   presented: str | None = None) -> Manifest:
    """The trees over ``rows``, whose column ``leaf`` holds each row's digest.

    Groups follow each other by value and rows of a group by ``order``, nulls first; rows that agree in it follow their
    digests.  A null group is a group of its own.  ``presented`` names a second digest of each row, as found in a copy
    of the dataset that ``prove`` is to check.  A large group is split by range like any other rows.
    """
    kept = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       F.col(f"`{group}`").alias("group"), F.col(f"`{leaf}`").alias("leaf"),
                       F.col(f"`{presented or leaf}`").alias("presented"))
    placed = dense_keys(kept, ["group", *[F.col("row").getField(c) for c in order], "leaf"], "place", start=0)
    groups = dense_keys(placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("width")),
                        ["group"], "tree", start=0)
    leaves = placed.join(groups.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g"))).select(
        "row", "tree", "width", (F.col("place") - F.col("first")).alias("index"), "leaf", "presented")
    trees, widest = groups.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    digests = leaves.select("tree", "width", "index", F.col("leaf").alias("digest"))
    nodes = _grow(digests, widest)
    roots = nodes.where("top").select("tree", "digest").union(digests.where("width = 1").select("tree", "digest")).select(
        F.lit(GROUPS).cast("long").alias("tree"), F.lit(trees).alias("width"), F.col("tree").alias("index"), "digest")
    above = nodes.where(f"level >= {PART_LEVELS}").drop("top")
    last = roots.select("tree", F.lit(0).alias("level"), "index", "digest").union(_grow(roots, trees).drop("top"))
    return Manifest(leaves, above.union(last), trees)


def _wanted(manifest: Manifest) -> DataFrame:
    """The nodes that each part of leaves has to fetch."""
    trees = manifest.trees

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tree, part, of, level, index) for tree, part, width in zip(*batch.to_pydict().values(), strict=True)
                    for of, known, size in [(tree, np.arange(part * PART, min(width, (part + 1) * PART)), width),
                                            (GROUPS, np.array([tree]), trees)]
                    for level, index in missing_nodes(known, size)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("tree", pa.int64()), ("part", pa.int64()), ("of", pa.int64()), ("level", pa.int32()),
                        ("index", pa.int64())])
    parts = manifest.leaves.select("tree", F.expr(f"index div {PART}").alias("part"), "width").distinct()
    return parts.mapInArrow(run, "tree long, part long, of long, level int, index long")


def prove(manifest: Manifest) -> DataFrame:
    """For each row: ``row``, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof`` and ``folded_root``.

    ``proof`` holds the digests of 64 characters that lead from the leaf to the root: its siblings, then its parent's,
    and so on, each level from left to right.  ``folded_root`` is what the presented digest gives with this proof, equal to
    ``root`` only if the presented row equals the one in the manifest.  A dataset of one row has an empty proof.
    """
    trees = manifest.trees
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "index", "digest")
    fetched = _wanted(manifest).join(nodes, ["of", "level", "index"])
    leaves = manifest.leaves.withColumn("part", F.expr(f"index div {PART}"))

    def climb(nodes: list[str], first: int, width: int, others: dict[tuple[int, int], str]) -> Iterator[tuple[int, list]]:
        """Each level's first index and families, from the part's own nodes and the fetched ones; lastly the root."""
        level = 0
        while width > 1:
            start = first // FAN_OUT * FAN_OUT
            stop = min(width, -(-(first + len(nodes)) // FAN_OUT) * FAN_OUT)
            whole = [others[level, i] for i in range(start, first)] + nodes + [
                others[level, i] for i in range(first + len(nodes), stop)]
            yield start // FAN_OUT, families(whole)
            nodes, first, width, level = [parent(f) for f in families(whole)], start // FAN_OUT, -(-width // FAN_OUT), level + 1
        yield 0, nodes

    def expand(part: pa.Table, other: pa.Table) -> pa.Table:
        part, known = part.sort_by("index"), {}
        for of, level, index, digest in zip(*(other[c].to_pylist() for c in ("of", "level", "index", "digest")), strict=True):
            known.setdefault(of == GROUPS, {})[level, index] = digest
        tree, width, first = (part[c][0].as_py() for c in ("tree", "width", "index"))
        *own, (_, [subroot]) = climb(part["leaf"].to_pylist(), first, width, known.get(False, {}))
        *last, (_, [root]) = climb([subroot], tree, trees, known.get(True, {}))
        proofs, folded = [], []
        for place, digest in enumerate(part["presented"].to_pylist(), first):
            proof = []
            for levels, index in ((own, place), (last, tree)):
                for start, level in levels:
                    family, i = level[index // FAN_OUT - start], index % FAN_OUT
                    before, after = "".join(family[:i]), "".join(family[i + 1:])
                    proof += before, after
                    digest, index = parent((before, digest, after)), index // FAN_OUT
            proofs.append("".join(proof))
            folded.append(digest)
        same = [pa.array([v] * len(part), pa.string()) for v in (subroot, root)]
        return pa.Table.from_arrays([part["row"], part["leaf"], *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                                    names=["row", "leaf", "subroot", "root", "proof", "folded_root"])

    row = leaves.schema["row"].dataType.simpleString()
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        expand, f"row {row}, leaf string, subroot string, root string, proof string, folded_root string")
