"""Model features: the one-hot vocabulary, fixed encoding of scoring inputs and
the scoring form's input rules."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators.keys import dense_keys
from churnstar.session import reliable_checkpoint


def feature_column_name(feature: str) -> str:
    """Each run of characters other than letters, digits and underscores becomes
    one underscore, none at the end: ``PaymentMethod_Credit card (automatic)``
    gives ``PaymentMethod_Credit_card_automatic``."""
    return re.sub(r"[^A-Za-z0-9_]+", "_", feature).rstrip("_")


def split_feature(feature: str) -> tuple[str, str | None]:
    """(source column, level) of a feature name; numeric features have no level."""
    if feature in spec.NUMERIC_FEATURES:
        return feature, None
    for column in spec.CATEGORICAL_FEATURES:
        if feature.startswith(column + "_"):
            return column, feature[len(column) + 1:]
    raise ValueError(f"unknown feature {feature!r}")


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ("customerID",)) -> list[str]:
    """The text columns of ``df`` in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


def one_hot_vocabulary(rows: DataFrame, numeric: Sequence[str] = tuple(spec.NUMERIC_FEATURES),
                       categorical: Sequence[str] = tuple(spec.CATEGORICAL_FEATURES)) -> DataFrame:
    """The encoder's feature list: numeric columns first, then for each text column
    its distinct non-null levels sorted by code point, the first dropped.

    Levels are gathered with one unpivot and a distinct (combined map-side), and
    positions come from the distributed dense key, so a column with many levels
    never meets in one task.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("col_index"), F.lit(c).alias("source_column"),
                               F.col(c).cast("string").alias("level"))
                      for i, c in enumerate(categorical)])
    # Materialised, as the steps below would each gather the levels from all rows again.
    levels = reliable_checkpoint(rows.select(F.inline(pairs)).where(F.col("level").isNotNull())
                                 .distinct())
    firsts = levels.groupBy("col_index").agg(F.min("level").alias("level"))
    kept = levels.join(firsts, ["col_index", "level"], "left_anti")
    keyed = dense_keys(kept, ["col_index", "level"], "position", start=len(numeric))
    encoded = keyed.select(
        F.col("position").cast("int"),
        F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("feature_name"),
        "source_column", "level")
    spark = rows.sparkSession
    numeric_rows = spark.createDataFrame(
        [(i, c, c, None) for i, c in enumerate(numeric)],
        "position int, feature_name string, source_column string, level string")
    return numeric_rows.unionByName(encoded)


def encode_features(df: DataFrame, features: Sequence[str] = tuple(spec.FEATURES),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Encode inputs into the fixed feature list: numeric features as doubles with
    null as 0.0, indicators 1 when the column equals the level exactly.  Unknown
    levels and nulls give zeros, a feature whose column is absent is 0, and other
    columns are dropped except ``keep``.  Output names are sanitised."""
    present = set(df.columns)
    exprs: list[Column] = [F.col(k) for k in keep]
    for feature in features:
        column, level = split_feature(feature)
        name = feature_column_name(feature)
        if column not in present:
            value = F.lit(0.0) if level is None else F.lit(0)
        elif level is None:
            value = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
        else:
            value = F.col(column).eqNullSafe(F.lit(level)).cast("int")
        exprs.append(value.alias(name))
    return df.select(*exprs)


def input_rule_failures(df: DataFrame, columns: Sequence[str],
                        levels: Mapping[str, Sequence[str]] = spec.FORM_LEVELS,
                        limits: Mapping[str, tuple[float, float]] = spec.FORM_LIMITS) -> Column:
    """Array of ``column:rule`` for every broken input rule, in column order:
    missing, out_of_range (numeric limits, SeniorCitizen 0 or 1) or
    unknown_level (text not exactly one of the listed values)."""
    checks = []
    for c in columns:
        col = F.col(c)
        if c in levels:
            broken = F.when(~col.isin(list(levels[c])), F.lit(f"{c}:unknown_level"))
        elif c == "SeniorCitizen":
            broken = F.when(~col.isin(0, 1), F.lit(f"{c}:out_of_range"))
        elif c in limits:
            low, high = limits[c]
            broken = F.when(~col.between(low, high), F.lit(f"{c}:out_of_range"))
        else:
            continue
        checks.append(F.when(col.isNull(), F.lit(f"{c}:missing")).otherwise(broken))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def check_scoring_input(requests: DataFrame) -> DataFrame:
    """Per request, the list of broken form rules; no request is dropped."""
    inputs = [c for c in requests.columns
              if c in spec.FORM_LEVELS or c in spec.FORM_LIMITS or c == "SeniorCitizen"]
    return requests.select("request_id", input_rule_failures(requests, inputs).alias("failed_rules"))


def distinct_requests(requests: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per request_id.  Retries are exact copies, so with ``columns`` the
    needed columns are kept and whole rows de-duplicated, a hash aggregate
    combined map-side; without, any copy of each id is kept."""
    if columns:
        return requests.select(*columns).distinct()
    return requests.dropDuplicates(["request_id"])
