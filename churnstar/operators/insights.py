"""Statistics over customers: survival, drift of model inputs, segments, calibration and churn patterns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnstar.session import reliable_checkpoint

LEAST_SHARE = 0.0001


def survival(customers: DataFrame, group: str, months: str = "tenure", left: str = "Churn") -> DataFrame:
    """The Kaplan-Meier estimate of the share of customers still subscribed after each month, per group.

    A customer was watched for ``months`` and then left, or is still there.  Customers are counted per group and month
    first, so the windows run over at most one row per month."""
    counts = customers.where(F.col(months).isNotNull() & F.col(group).isNotNull()).groupBy(
        group, F.col(months).alias("month")).agg(F.count_if(left).alias("churned"), F.count_if(~F.col(left)).alias("still_subscribed"))
    by_month = Window.partitionBy(group).orderBy("month")
    at_risk = F.sum(F.col("churned") + F.col("still_subscribed")).over(by_month.rowsBetween(0, Window.unboundedFollowing))
    stay = 1 - F.col("churned") / F.col("at_risk")
    return counts.withColumn("at_risk", at_risk).select(
        group, "month", "at_risk", "churned", "still_subscribed",
        F.product(stay).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def _share_term(p: Column, q: Column) -> Column:
    return (p - q) * F.log(p / q)


def input_drift(base: DataFrame, live: DataFrame, period: str, inputs: Sequence[str], widths: Mapping[str, float],
                limit: float = 0.2) -> DataFrame:
    """The population stability index of each input per period of ``live``, against ``base``.

    Inputs in ``widths`` are cut into intervals of that width from 0 on, others count by value; null and NaN are one
    group.  Shares below ``LEAST_SHARE`` count as that, so a value new to one side has a finite weight.
    """
    def groups(rows: DataFrame, *keys: str) -> DataFrame:
        def group(c: str) -> Column:
            if c not in widths:
                return F.col(c).cast("string")
            value = F.col(c).cast("double")
            return F.when(~F.isnan(value), F.floor(value / widths[c]).cast("string"))

        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), group(c).alias("value")) for c in inputs])
        return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))

    def share(total: str) -> Column:
        return F.greatest(F.col("n") / F.col(total), F.lit(LEAST_SHARE))

    total = max(base.count(), 1)
    expected = groups(base).withColumn("total", F.lit(total)).select("feature", "value", share("total").alias("q"))
    # What a period adds that has none of the base's groups; each group that it has is then put right.
    least = F.lit(LEAST_SHARE)
    absent = expected.groupBy("feature").agg(F.sum(_share_term(least, F.col("q"))).alias("absent"))
    found = groups(live, period)
    sizes = found.groupBy(period, "feature").agg(F.sum("n").alias("requests"))
    rows = found.join(sizes, [period, "feature"]).select(period, "feature", "value", "requests", share("requests").alias("p"))
    q = F.coalesce("q", least)
    e = expected.select(F.col("feature").alias("f"), F.col("value").alias("v"), "q")
    compared = rows.join(e, (F.col("feature") == F.col("f")) & F.col("value").eqNullSafe(F.col("v")), "left")
    psi = compared.groupBy(period, "feature", "requests").agg(
        F.sum(_share_term(F.col("p"), q) - F.when(F.col("q").isNotNull(), _share_term(least, F.col("q"))).otherwise(0.0)).alias("psi"))
    psi = psi.join(absent, "feature", "left").withColumn("psi", F.col("psi") + F.coalesce("absent", F.lit(0.0)))
    return psi.select(period, "feature", "requests", "psi", (F.col("psi") > limit).alias("drifted"))


def segments(customers: DataFrame, measures: Sequence[str], order: str, count: int = 5, seed: int = 42) -> DataFrame:
    """``customers`` with ``segment`` 1 to ``count``: groups of similar measures, numbered by their mean ``order``.

    Each measure is scaled to mean 0 and deviation 1.  Only the groups' centres and means reach the driver."""
    features = VectorAssembler(inputCols=list(measures), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True)
    groups = KMeans(featuresCol="_scaled", predictionCol="_group", k=count, seed=seed, maxIter=100, tol=1e-6, initSteps=5)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(None).cast("int"))
    found = Pipeline(stages=[features, scaler, groups]).fit(customers).transform(customers)
    means = found.groupBy("_group").agg(F.avg(order).alias("mean")).orderBy("mean", "_group").collect()
    number = F.create_map(*[F.lit(v) for i, r in enumerate(means, 1) for v in (r["_group"], i)])
    return found.withColumn("segment", number[F.col("_group")]).drop("_raw", "_scaled", "_group")


def calibrate(scores: DataFrame) -> DataFrame:
    """The churn rate to expect at each probability of each model: the closest fit that never falls.

    Rows of one model and probability are counted first; the fit runs over these counts, and neighbours that would fall are
    pooled in each task before the pools meet."""
    counts = scores.groupBy("model_name", "probability").agg(F.count("*").alias("customers"), F.sum("label").alias("churned")).withColumns(
        {"_rate": F.col("churned") / F.col("customers"), "_weight": F.col("customers").cast("double")})
    fit = IsotonicRegression(featuresCol="probability", labelCol="_rate", weightCol="_weight", predictionCol="calibrated")
    fitted = []
    for name in [r[0] for r in scores.select("model_name").distinct().orderBy("model_name").collect()]:  # one per model
        own = counts.where(F.col("model_name") == name)
        fitted.append(fit.fit(own).transform(own))
    rows = reduce(DataFrame.union, fitted) if fitted else counts.withColumn("calibrated", F.lit(None).cast("double"))
    return rows.select("model_name", "probability", "customers", F.col("churned").cast("long").alias("churned"), "calibrated")


def churn_patterns(lines: DataFrame, attributes: Sequence[str], label: str = "Churn", support: str = "0.01",
                   lift: str = "1.5", size: int = 3) -> DataFrame:
    """Combinations of up to ``size`` attribute values that a share ``support`` of the lines hold and whose churn rate is at
    least ``lift`` times that of all lines.

    A combination can only be frequent if its parts are, so each round extends the frequent ones of the round before.  At most
    1 / ``support`` combinations of the same attributes are frequent, whatever the number of lines, and these reach the driver.
    Lines with the same frequent values are counted together.  Both limits are compared as exact fractions.
    """
    total, churned = lines.agg(F.count("*"), F.count_if(label)).first()
    names = [f"{kind}_{i}" for i in range(1, size + 1) for kind in ("attribute", "value")]
    rows, least = [], math.ceil(Fraction(support) * total)

    def frequent(held: DataFrame, items: str) -> list:
        return held.select(F.explode(items).alias("item"), "n", "m").groupBy("item").agg(
            F.sum("n").alias("n"), F.sum("m").alias("m")).where(F.col("n") >= least).collect()

    def report(values: Sequence[tuple[str, str]], n: int, m: int) -> None:
        if churned and m * total >= Fraction(lift) * churned * n:
            texts = [t for pair in values for t in pair]
            rows.append((*texts, *[None] * (2 * size - len(texts)), n, m, m / n / (churned / total)))

    pairs = F.array(*[F.struct(F.lit(i).alias("a"), F.col(c).cast("string").alias("v")) for i, c in enumerate(attributes)])
    held = lines.select(F.filter(pairs, lambda p: p["v"].isNotNull()).alias("pairs"), F.lit(1).alias("n"),
                        F.when(F.col(label), 1).otherwise(0).alias("m"))
    singles = sorted(frequent(held, "pairs"), key=lambda r: r["item"])
    values = [(attributes[r["item"]["a"]], r["item"]["v"]) for r in singles]
    for value, r in zip(values, singles, strict=True):
        report([value], r["n"], r["m"])
    if values:
        # A value is its position; a combination is a number whose digits to this base are positions.
        base, number = len(values), F.create_map(*[F.lit(x) for i, r in enumerate(singles) for x in (f"{r['item']['a']}={r['item']['v']}", i)])
        ids = F.filter(F.transform("pairs", lambda p: number[F.concat_ws("=", p["a"].cast("string"), p["v"])].cast("long")), lambda i: i.isNotNull())
        held = reliable_checkpoint(held.select(ids.alias("ids"), "n", "m").groupBy("ids").agg(F.sum("n").alias("n"), F.sum("m").alias("m")))
        held = held.withColumn("held", F.col("ids"))
    for length in range(2, size + 1 if values else 2):
        longer = F.flatten(F.transform("held", lambda c: F.transform(
            F.filter("ids", lambda i: i > c % base), lambda i: c * base + i)))
        held = held.withColumn("held", longer)
        found = frequent(held, "held")
        for r in found:
            report([values[r["item"] // base**k % base] for k in reversed(range(length))], r["n"], r["m"])
        held = held.withColumn("held", F.array_intersect("held", F.array(*[F.lit(r["item"]) for r in found]).cast("array<long>")))
    return lines.sparkSession.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", customers long, churned long, lift double")
