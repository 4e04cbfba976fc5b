"""Reproducible stratified splits and SMOTE oversampling as distributed jobs.

Randomness comes from hashes of (seed, id), so results do not depend on
partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar.operators.keys import dense_keys, grows
from churnstar.operators.neighbours import approximate_neighbours, exact_neighbours
from churnstar.session import reliable_checkpoint

_UNIT = 1 << 30


def unit_hash(*parts: Column) -> Column:
    """A reproducible number in [0, 1) from the given columns."""
    return (F.pmod(F.xxhash64(*parts), F.lit(_UNIT)) / F.lit(float(_UNIT)))


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's share.

    ceil(test_share * n) rows go to test, shared among the classes by largest
    remainder (ties to the smaller label).  Within a class, rows are ranked by
    a hash of (seed, key), so the split is reproducible for a seed.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).collect()
    total = sum(r["_n"] for r in counts)
    n_test = -(-int(round(test_share * total * 1e9)) // int(1e9)) if total else 0
    exact = {r[label]: r["_n"] * n_test / total for r in counts} if total else {}
    quota = {c: int(v) for c, v in exact.items()}
    spare = n_test - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:spare]:
        quota[c] += 1
    # Position of each row inside its class, from a distributed dense key.
    ranked = dense_keys(df.withColumn("_h", unit_hash(F.lit(seed), F.col(key))),
                        [label, "_h", key], "_pos", start=0)
    starts, running = {}, 0
    for c in sorted(exact):
        starts[c] = running
        running += next(r["_n"] for r in counts if r[label] == c)
    offsets = df.sparkSession.createDataFrame(
        [(c, starts[c], quota[c]) for c in exact], f"{label} {df.schema[label].dataType.simpleString()}, "
                                                    "_start long, _quota long")
    return (ranked.join(F.broadcast(offsets), label)
            .withColumn("split", F.when(F.col("_pos") - F.col("_start") < F.col("_quota"), "test")
                        .otherwise("train"))
            .drop("_h", "_pos", "_start", "_quota"))


def smote(train: DataFrame, label: str, k: int = 5, seed: int = 42, exact: bool = True,
          key: str = "source_order", features: str = "features") -> DataFrame:
    """Grow the minority class to the majority's count with synthetic rows.

    Each synthetic row lies on the segment from a minority parent x to one of
    its k nearest minority neighbours n: x + u (n - x), u in [0, 1].  Parents
    are used in turn (every minority row about equally often) and the
    neighbour and u are drawn from hashes of the seed and the synthetic row's
    number.  Returns the input rows (synthetic false) and the new rows.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(key, F.lit(False).alias("synthetic"), label,
                        F.lit(None).cast("long").alias("parent_order"),
                        F.lit(None).cast("long").alias("neighbour_order"), features)
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority_n = max(counts.values())
    m = counts[minority]
    needed = majority_n - m
    if needed == 0 or m < 2:
        return base
    # Read many times below: materialised, or each time would prepare all training rows again.
    points = reliable_checkpoint(train.where(F.col(label) == minority).select(
        F.col(key).alias("id"), F.col(features).alias("x")))
    nbrs = exact_neighbours(points, k) if exact else approximate_neighbours(points, k)
    k_eff = min(k, m - 1)
    parents = dense_keys(points, ["id"], "_p", start=0)
    per_parent = needed // m
    extra = needed % m
    copies = parents.withColumn("_copies", F.lit(per_parent) + (F.col("_p") < extra).cast("long"))
    synthetic = (copies.where(F.col("_copies") > 0)
                 .select("id", "x", "_p",
                         F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)).alias("_t"))
                 .withColumn("_j", F.col("_t") * m + F.col("_p")))
    synthetic = synthetic.withColumns({
        "rank": (F.pmod(F.xxhash64(F.lit(seed), F.col("_j"), F.lit("neighbour")), F.lit(k_eff))
                 + 1).cast("int"),
        "_u": unit_hash(F.lit(seed), F.col("_j"), F.lit("gap")),
    })
    neighbour_x = points.select(F.col("id").alias("n_id"), F.col("x").alias("n_x"))
    chosen = (synthetic.join(grows(nbrs.select(F.col("q_id").alias("id"), "rank", "n_id")), ["id", "rank"])
              .join(grows(neighbour_x), "n_id"))
    made = chosen.select(
        F.lit(None).cast("long").alias(key), F.lit(True).alias("synthetic"),
        F.lit(minority).cast(train.schema[label].dataType).alias(label),
        F.col("id").alias("parent_order"), F.col("n_id").alias("neighbour_order"),
        F.zip_with("x", "n_x", lambda a, b: a + F.col("_u") * (b - a)).alias(features))
    return base.unionByName(made)
