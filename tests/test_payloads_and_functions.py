"""Payload parsing and the column functions on hand-made rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from churnstar.functions import gender_code, parse_number, probability_text, us_week
from churnstar.operators.cleaning import null_tokens_to_nulls


def test_cleaning_functions_edge_cases(spark):
    texts = [" Male", "\tFemale", "male", "  ", None, "Female​", "　F"]
    got = [r.c for r in spark.createDataFrame([(t,) for t in texts], "g string")
           .select(gender_code("g").alias("c")).collect()]
    assert got == ["M", "F", "m", None, None, "F", "F"]
    numbers = [" ", "abc", "1,000", "1.5d", "NaN", None, " 1.5 ", "1e3", "-2", "n/a"]
    got = [r.n for r in spark.createDataFrame([(t,) for t in numbers], "s string")
           .select(parse_number("s").alias("n")).collect()]
    assert got == [None, None, None, None, None, None, 1.5, 1000.0, -2.0, None]


def test_probability_text_rounds_the_exact_binary_value(spark):
    values = [0.125, 0.375, 0.165, 0.145, 0.2499, 0.25, 1.0, 0.0]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "p double")
           .select(probability_text("p").alias("t")).collect()]
    assert got == ["%.2f" % v for v in values] == ["0.12", "0.38", "0.17", "0.14", "0.25", "0.25",
                                                   "1.00", "0.00"]


def test_us_week_edges(spark):
    days = [datetime.date(2020, 1, 4), datetime.date(2020, 1, 5), datetime.date(2021, 1, 1),
            datetime.date(2024, 12, 30), datetime.date(2028, 12, 31)]
    got = [r.w for r in spark.createDataFrame([(d,) for d in days], "d date")
           .select(us_week(F.col("d")).alias("w")).collect()]
    assert got == [1, 2, 1, 53, 54]


def test_null_tokens_exact_match_and_empty_list(spark):
    df = spark.createDataFrame([("NA", " NA", "x", "NULL")], "customerID string, a string, b string, c string")
    assert null_tokens_to_nulls(df).first() == ("NA", " NA", "x", None)
    assert null_tokens_to_nulls(df, []).first() == df.first()
