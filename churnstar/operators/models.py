"""Churn classifiers and the saved scoring bundle.

Features are one numeric array per row in vocabulary order.  Boosted trees and
forests take it as it is; MLlib's regression sees it as a vector built JVM-side
(``array_to_vector``).  Only the vocabulary, metrics and models whose size does
not follow the rows reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.functions import parse_number
from churnstar.operators import boosting, forest
from churnstar.session import reliable_checkpoint


ROWS_A_PARTITION = 250_000  # of training rows, at most
Model = PipelineModel | boosting.BoostedTrees | forest.Forest
KINDS = {"boosted": boosting.BoostedTrees, "forest": forest.Forest}  # those that save themselves


@dataclass(frozen=True)
class Feature:
    name: str
    column: str
    level: str | None


def vocabulary_features(vocabulary: DataFrame) -> list[Feature]:
    """The encoder's feature list, in position order (a model-sized list)."""
    return [Feature(r.feature_name, r.source_column, r.level)
            for r in vocabulary.orderBy("position").collect()]


def feature_value(feature: Feature, present: set[str]) -> Column:
    """A numeric feature as a double (null and NaN as 0), or a 0/1 indicator of an
    exact level match; a column the input lacks gives 0."""
    if feature.column not in present:
        return F.lit(0.0)
    c = F.col(feature.column)
    if feature.level is None:
        value = c.cast("double")
        return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)
    return c.cast("string").eqNullSafe(F.lit(feature.level)).cast("double")


def feature_array(df: DataFrame, features: Sequence[Feature]) -> Column:
    present = set(df.columns)
    return F.array(*[feature_value(f, present) for f in features])


def with_features(df: DataFrame, features: Sequence[Feature], out: str = "features") -> DataFrame:
    return df.withColumn(out, feature_array(df, features))


def scoring_inputs(lines: DataFrame) -> DataFrame:
    """Extract lines as scoring inputs: TotalCharges parsed as in cleaning (blank
    and junk as 0); the other inputs stay as they are."""
    return lines.withColumn("TotalCharges", F.coalesce(parse_number("TotalCharges"), F.lit(0.0)))


def _estimator(kind: str, n_train: int, label: str, seed: int):
    common = {"featuresCol": "_vector", "labelCol": label}
    if kind == "logistic":
        # L2 with C = 1 on the summed log loss equals regParam = 1 / n on MLlib's
        # mean loss; the stopping tolerance is the usual 1e-4 of that solver.
        return LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1), tol=1e-4,
                                  elasticNetParam=0.0, standardization=False, **common)
    raise ValueError(f"unknown model kind {kind!r}")


def train(train_rows: DataFrame, kind: str, label: str = spec.LABEL, seed: int = 42,
          features: str = "features") -> Model:
    """Fit one classifier on rows holding a feature array and a 0/1 label."""
    # Materialised once: the solvers pass over the rows many times, and the rows
    # may come from a long oversampling lineage.
    rows = reliable_checkpoint(train_rows.select(F.col(features).alias("_features"),
                                                 F.col(label).cast("double").alias(label)))
    n = rows.count()
    # A fit runs hundreds of short jobs over all partitions: no more of them than there are
    # cores, unless they would grow too large.  Rows are dealt out evenly, as every job waits
    # for its largest partition; merging neighbours would leave most rows in one.
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_A_PARTITION))
    dealt = rows.repartition(parts)
    if kind == "boosted":
        return boosting.fit(dealt, label, "_features", rounds=100, depth=6, step=0.3)
    if kind == "forest":
        return forest.fit(dealt, label, "_features", trees=100, seed=seed)
    return Pipeline(stages=[_estimator(kind, n, label, seed)]).fit(
        dealt.select(array_to_vector("_features").alias("_vector"), label))


def churn_probability(model: Model, rows: DataFrame, features: str = "features") -> DataFrame:
    """Add ``probability``: the model's probability of churn (class 1)."""
    if isinstance(model, boosting.BoostedTrees):
        return rows.withColumn("probability", model.probability(features))
    if isinstance(model, forest.Forest):
        return model.scored(rows, features)
    scored = model.transform(rows.withColumn("_vector", array_to_vector(features)))
    return (scored.withColumn("_p", vector_to_array("probability")[1])
            .drop("_vector", "rawPrediction", "prediction", "probability")
            .withColumnRenamed("_p", "probability"))


@dataclass
class Bundle:
    """A fitted model with its ordered features and decision threshold."""
    model: Model
    features: list[Feature]
    threshold: float = spec.DEFAULT_THRESHOLD


def save_bundle(bundle: Bundle, path: str) -> None:
    """Write the model and, beside it, a JSON manifest of features and threshold."""
    spark = SparkSession.getActiveSession()
    kind = next((name for name, of in KINDS.items() if isinstance(bundle.model, of)), None)
    (bundle.model if kind else bundle.model.write()).save(f"{path}/model")
    manifest = json.dumps({"threshold": bundle.threshold, "kind": kind,
                           "features": [[f.name, f.column, f.level] for f in bundle.features]})
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.text(f"{path}/manifest")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    features = [Feature(*f) for f in manifest["features"]]
    kind = manifest.get("kind") or ("boosted" if manifest.get("boosted") else None)  # as older bundles say it
    model = KINDS[kind].load(spark, f"{path}/model") if kind else PipelineModel.load(f"{path}/model")
    return Bundle(model, features, float(manifest["threshold"]))


def score(bundle: Bundle, inputs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Probability, churn flag at the bundle's threshold, verdict and display text
    for every input row: one narrow stage, no shuffle."""
    from churnstar.operators.metrics import apply_threshold
    rows = with_features(inputs, bundle.features).select(*keep, "features")
    return apply_threshold(churn_probability(bundle.model, rows), bundle.threshold).drop("features")
