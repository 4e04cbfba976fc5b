"""Cleaning of the raw extract: one projection, no shuffle, no row dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.functions import gender_code, one_is_true, parse_number, yes_is_true


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names, keeping case."""
    return df.toDF(*[c.strip() for c in df.columns])


def clean_snapshot(raw: DataFrame) -> DataFrame:
    """Clean extract lines one by one.

    gender becomes its code (first character after stripping), IsSeniorCitizen
    is added (true exactly for 1), the twelve Yes/No columns become booleans,
    TotalCharges becomes a number with blank, junk and null as 0, and a NaN
    MonthlyCharges becomes null.  Other columns pass unchanged.
    """
    exprs = {
        "gender": gender_code("gender"),
        "IsSeniorCitizen": one_is_true("SeniorCitizen"),
        "TotalCharges": F.coalesce(parse_number("TotalCharges"), F.lit(0.0)),
        "MonthlyCharges": F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges")),
    }
    exprs.update({flag: yes_is_true(flag) for flag in spec.YES_FLAGS})
    return raw.withColumns(exprs).select(*spec.CLEAN_COLUMNS)


def null_tokens_to_nulls(raw: DataFrame, tokens: Sequence[str] = tuple(spec.DEFAULT_NULL_TOKENS),
                         keep: Sequence[str] = ("customerID",)) -> DataFrame:
    """Turn listed tokens in text columns into nulls, as a spreadsheet-style loader
    does.  Matching is exact: case and spaces count.  Columns in ``keep`` and
    non-text columns are unchanged; an empty token list changes nothing."""
    tokens = list(tokens)
    if not tokens:
        return raw
    text_cols = [f.name for f in raw.schema.fields
                 if f.dataType.simpleString() == "string" and f.name not in keep]
    return raw.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in text_cols})


def training_rows(raw: DataFrame) -> DataFrame:
    """Model input: extract lines whose TotalCharges parses as a number, the total
    as a double and the churn label as 0/1 (1 exactly for ``Yes``).  The text
    features stay as they are; the one-hot encoder works on them."""
    total = parse_number("TotalCharges")
    return (raw.withColumn("TotalCharges", total)
            .where(F.col("TotalCharges").isNotNull())
            .withColumn(spec.LABEL, yes_is_true("Churn").cast("int"))
            .select(*[c for c in spec.RAW_COLUMNS if c != "Churn"], spec.LABEL))
