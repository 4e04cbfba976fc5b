"""Reports on how customers behave and whether the churn model still fits them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators import insights
from churnstar.operators.cleaning import training_rows
from churnstar.plans import sql_parts
from churnstar.plans.requests import requests
from churnstar.plans.warehouse import clean_lines
from churnstar.sources.snapshot import read_snapshot
from churnstar.sources.tables import read_table

SERVICES = ["PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
            "StreamingTV", "StreamingMovies"]
#: Interval widths of the model's numeric inputs when their distributions are compared.
INTERVALS = {"tenure": 12, "MonthlyCharges": 20, "TotalCharges": 1000}
ATTRIBUTES = ["gender", "IsSeniorCitizen", "Partner", "Dependents", "tenure_years", "PhoneService", "MultipleLines",
              "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
              "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod"]


def survival_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers stay: the share still subscribed after each month of tenure, per contract type."""
    lines = clean_lines(spark, folder).withColumnRenamed("Contract", "ContractType")
    return insights.survival(lines, "ContractType")


def scoring_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's scoring inputs have moved away from the training data."""
    inputs = spec.NUMERIC_FEATURES + spec.CATEGORICAL_FEATURES
    live = requests(spark, folder, ["request_id", "requested_at", *inputs]).withColumn("month", F.trunc("requested_at", "month"))
    return insights.input_drift(training_rows(read_snapshot(spark, folder)), live, "month", inputs, INTERVALS)


def customer_segments(spark: SparkSession, folder: str, segments: int = 5, seed: int = 42) -> DataFrame:
    """Customers of similar tenure, spending and number of services, in segments of rising monthly charges."""
    services = sum((F.col(c).cast("int") for c in SERVICES[1:]), F.col(SERVICES[0]).cast("int"))
    customers = clean_lines(spark, folder).where("tenure IS NOT NULL AND MonthlyCharges IS NOT NULL").select(
        "customerID", "tenure", "MonthlyCharges", services.alias("services"))
    return insights.segments(customers, ["tenure", "MonthlyCharges", "services"], "MonthlyCharges", segments, seed)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The churn rate really observed at each model's scores."""
    return insights.calibrate(read_table(spark, folder, "model_scores"))


def churn_patterns(spark: SparkSession, folder: str, support: str = "0.01", lift: str = "1.5") -> DataFrame:
    """Combinations of up to three attributes that go with unusually high churn."""
    lines = clean_lines(spark, folder).withColumn("tenure_years", F.floor(F.col("tenure") / 12))
    return insights.churn_patterns(lines.select(*ATTRIBUTES, "Churn"), ATTRIBUTES, support=support, lift=lift)


# Reference SQL: what a report holds, stated over the input tables.

SURVIVAL_BY_CONTRACT_SQL = f"""WITH {sql_parts.OPERATIONAL},
n AS (
  SELECT c.ContractType, a.Tenure AS month, count_if(a.Churn) AS churned, count_if(NOT a.Churn) AS still_subscribed
  FROM accounts a JOIN contracts c ON a.ContractID = c.ContractID WHERE a.Tenure IS NOT NULL GROUP BY ALL),
r AS (SELECT n.*, (SELECT sum(m.churned + m.still_subscribed) FROM n m
                   WHERE m.ContractType = n.ContractType AND m.month >= n.month) AS at_risk FROM n)
SELECT ContractType, month, CAST(at_risk AS BIGINT) AS at_risk, churned, still_subscribed,
  (SELECT product(1 - s.churned / s.at_risk) FROM r s WHERE s.ContractType = r.ContractType AND s.month <= r.month) AS survival
FROM r"""


def _drift_group(column: str) -> str:
    if column in INTERVALS:
        return f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST(floor({column} / {INTERVALS[column]}) AS BIGINT)::VARCHAR END"
    return f"CAST({column} AS VARCHAR)"


def _drift_rows(table: str, *keys: str) -> str:
    return " UNION ALL ".join(f"SELECT {''.join(k + ', ' for k in keys)}'{c}' AS feature, {_drift_group(c)} AS g FROM {table}"
                              for c in spec.NUMERIC_FEATURES + spec.CATEGORICAL_FEATURES)


SCORING_INPUT_DRIFT_SQL = f"""WITH {sql_parts.REQUESTS}, {sql_parts.TRAINING},
live AS (SELECT *, CAST(date_trunc('month', requested_at) AS DATE) AS month FROM requests),
p AS (SELECT month, feature, g, count(*) AS n FROM ({_drift_rows('live', 'month')}) GROUP BY ALL),
q AS (SELECT feature, g, count(*) / (SELECT count(*) FROM training) AS q FROM ({_drift_rows('training')}) GROUP BY ALL),
sizes AS (SELECT month, count(*) AS requests FROM live GROUP BY month),
cells AS (
  SELECT DISTINCT month, requests, feature, g FROM sizes, (SELECT feature, g FROM p UNION SELECT feature, g FROM q)),
shares AS (
  SELECT c.month, c.requests, c.feature, greatest(coalesce(p.n / c.requests, 0), 0.0001) AS p, greatest(coalesce(q.q, 0), 0.0001) AS q,
         p.n IS NULL AND q.q IS NULL AS unseen
  FROM cells c LEFT JOIN p ON p.month = c.month AND p.feature = c.feature AND p.g IS NOT DISTINCT FROM c.g
  LEFT JOIN q ON q.feature = c.feature AND q.g IS NOT DISTINCT FROM c.g)
SELECT month, feature, requests, sum((p - q) * ln(p / q)) AS psi, sum((p - q) * ln(p / q)) > 0.2 AS drifted
FROM shares WHERE NOT unseen GROUP BY month, feature, requests"""
