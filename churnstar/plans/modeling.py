"""Training, evaluation and scoring jobs for the churn models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators import metrics, models, retention, sampling
from churnstar.operators.cleaning import clean_snapshot, training_rows
from churnstar.operators.features import one_hot_vocabulary
from churnstar.operators.normalise import kept_lines
from churnstar.plans.bundles import BundleStore, extract_id
from churnstar.session import reliable_checkpoint, scratch_folder
from churnstar.sources.snapshot import read_snapshot

SEED = 42
BUNDLE = "boosted"  # the model in use for scoring


@dataclass
class Prepared:
    features: list[models.Feature]
    train: DataFrame
    test: DataFrame


def prepare(spark: SparkSession, folder: str, seed: int = SEED) -> Prepared:
    """Model input lines, the one-hot vocabulary over all of them (fitted before
    the split, as the original notebook does), and an 80/20 stratified split."""
    rows = training_rows(read_snapshot(spark, folder))
    features = models.vocabulary_features(one_hot_vocabulary(rows))
    split = sampling.stratified_split(rows, spec.LABEL, "source_order", 0.2, seed)
    encoded = models.with_features(split, features).select(
        "source_order", "customerID", spec.LABEL, "features", "split")
    return Prepared(features, encoded.where(F.col("split") == "train").drop("split"),
                    encoded.where(F.col("split") == "test").drop("split"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = training_rows(read_snapshot(spark, folder))
    return sampling.stratified_split(rows, spec.LABEL, "source_order", 0.2, SEED).select(
        "source_order", spec.LABEL, "split")


def _smote(spark: SparkSession, folder: str, exact: bool) -> DataFrame:
    prepared = prepare(spark, folder)
    return sampling.smote(prepared.train, spec.LABEL, k=5, seed=SEED, exact=exact).select(
        "source_order", "synthetic", spec.LABEL, "parent_order", "neighbour_order", "features")


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    return _smote(spark, folder, exact=True)


def smote_oversample_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _smote(spark, folder, exact=False)


def balanced_train(prepared: Prepared) -> DataFrame:
    """The training rows with SMOTE rows added.  Neighbours are searched approximately, at a
    cost in proportion to the rows."""
    return sampling.smote(prepared.train, spec.LABEL, k=5, seed=SEED, exact=False)


def _scored_test(prepared: Prepared, kind: str, balanced: bool | DataFrame, name: str):
    train = prepared.train
    if isinstance(balanced, DataFrame):
        train = balanced
    elif balanced:
        train = balanced_train(prepared)
    model = models.train(train, kind, seed=SEED)
    scored = models.churn_probability(model, prepared.test)
    return model, scored.select(F.lit(name).alias("model_name"), "source_order", "customerID",
                                F.col(spec.LABEL).alias("label"), "probability")


MODELS = {
    "logistic": ("logistic", False),
    "forest": ("forest", False),
    "forest_balanced": ("forest", True),
    "boosted": ("boosted", True),
}


def train_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    kind, balanced = MODELS[name]
    return as_predictions(_scored_test(prepare(spark, folder), kind, balanced, name)[1])


def as_predictions(scored: DataFrame) -> DataFrame:
    """The scored test rows as a training job returns them; a prediction of 1 takes more
    than half the probability."""
    return scored.select("source_order", F.col("label").alias(spec.LABEL), "probability",
                         (F.col("probability") > 0.5).cast("int").alias("prediction"))


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression on the unbalanced training rows; test rows scored."""
    return train_model(spark, folder, "logistic")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree random forest on the unbalanced training rows; test rows scored."""
    return train_model(spark, folder, "forest")


def train_forest_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """The same forest on SMOTE-balanced training rows; test rows scored."""
    return train_model(spark, folder, "forest_balanced")


def scoring_bundle(spark: SparkSession, folder: str) -> models.Bundle:
    """The saved bundle for this extract; only if there is none is the boosted model trained and saved."""
    saved, extract = BundleStore(spark), extract_id(read_snapshot(spark, folder))
    bundle = saved.load(BUNDLE, extract)
    if bundle is None:
        prepared = prepare(spark, folder)
        model = models.train(balanced_train(prepared), "boosted", seed=SEED)
        saved.publish(BUNDLE, extract, models.Bundle(model, prepared.features))
        bundle = saved.load(BUNDLE, extract)
    return bundle


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on SMOTE-balanced rows; the model is saved as the scoring
    bundle, in place of an earlier one, and the test rows are scored."""
    prepared = prepare(spark, folder)
    model, scored = _scored_test(prepared, "boosted", True, "boosted")
    BundleStore(spark).publish(BUNDLE, extract_id(read_snapshot(spark, folder)), models.Bundle(model, prepared.features))
    return as_predictions(scored)


def compare_churn_models(spark: SparkSession, folder: str) -> DataFrame:
    """All four models on one split, compared on the test rows (AUC, accuracy and
    churn metrics at 0.25, plus each model's best sweep threshold); the boosted
    model is saved as the scoring bundle."""
    prepared = prepare(spark, folder)
    balanced_rows = reliable_checkpoint(balanced_train(prepared))  # two models use them
    scored, boosted = None, None
    for name, (kind, balanced) in MODELS.items():
        model, rows = _scored_test(prepared, kind, balanced_rows if balanced else False, name)
        scored = rows if scored is None else scored.unionByName(rows)
        if name == "boosted":
            boosted = model
    BundleStore(spark).publish(BUNDLE, extract_id(read_snapshot(spark, folder)), models.Bundle(boosted, prepared.features))
    scored = reliable_checkpoint(scored)  # both reports read the scores several times
    best = metrics.choose_threshold(metrics.threshold_sweep(scored)).select(
        "model_name", F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"))
    return metrics.model_comparison(scored).join(best, "model_name")


def save_and_reload_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the test rows by the scoring bundle before saving it to a new folder
    and after loading it from there."""
    bundle, test = scoring_bundle(spark, folder), prepare(spark, folder).test
    path = scratch_folder(spark, "bundle")
    models.save_bundle(bundle, path)
    reloaded = models.load_bundle(spark, path)
    if reloaded.threshold != spec.DEFAULT_THRESHOLD:
        raise ValueError("the reloaded bundle lost its threshold")
    before, after = (models.churn_probability(b.model, test).select("source_order", F.col("probability").alias(name))
                     for b, name in ((bundle, "probability_before"), (reloaded, "probability_after")))
    return before.join(after, "source_order").withColumn("feature_count", F.lit(len(reloaded.features)).cast("int"))


def score_lines(spark: SparkSession, folder: str, lines: DataFrame, keep: list[str],
                threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Extract lines scored with the saved bundle, in one stage without a shuffle."""
    bundle = scoring_bundle(spark, folder)
    bundle.threshold = threshold
    return models.score(bundle, models.scoring_inputs(lines), keep)


def score_customer_table(spark: SparkSession, folder: str,
                         threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Every extract line scored with the saved bundle."""
    return score_lines(spark, folder, read_snapshot(spark, folder).drop("Churn"), ["source_order", "customerID"],
                       threshold).select("source_order", "customerID", "probability", "churn", "verdict",
                                         "probability_text")


def score_requests(spark: SparkSession, folder: str, asks: DataFrame) -> DataFrame:
    """The probability that the scoring stream gives each request."""
    return models.score(scoring_bundle(spark, folder), asks, ["request_id", "customerID", "requested_at"]).select(
        "request_id", "customerID", "requested_at", "probability")


def _call_list(spark: SparkSession, folder: str, threshold: float) -> DataFrame:
    """Raw extract lines of subscribers worth a call, with probability and expected loss."""
    lines = kept_lines(read_snapshot(spark, folder))
    active = clean_snapshot(lines).where("NOT Churn AND MonthlyCharges > 0").select("source_order")
    lines = lines.join(active, "source_order", "left_semi").drop("Churn")
    return retention.worth_a_call(score_lines(spark, folder, lines, lines.columns, threshold))


def retention_call_list(spark: SparkSession, folder: str, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Subscribers predicted to churn, ranked by the monthly revenue expected to be lost."""
    return retention.rank_by_loss(_call_list(spark, folder, threshold)).select(
        "rank", "customerID", "source_order", "probability", "MonthlyCharges", "expected_loss")


def best_retention_offer(spark: SparkSession, folder: str, threshold: float = spec.DEFAULT_THRESHOLD,
                         offers: retention.Offers = retention.OFFERS) -> DataFrame:
    """For each subscriber on the call list, the one change that lowers the predicted churn most."""
    called = _call_list(spark, folder, threshold)
    offered = retention.with_offers(called, offers)
    scored = score_lines(spark, folder, offered, ["customerID", "offer"]).select(
        "customerID", "offer", F.col("probability").alias("probability_after"))
    return retention.best_offer(called, scored)
