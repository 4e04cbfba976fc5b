"""Churn measures over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def churn_by_contract(fact: DataFrame, dim_contract: DataFrame) -> DataFrame:
    """Customers, churned customers, churn rate and summed monthly charges per
    contract type, reached through the fact's ContractKey.  The dimension is
    small and is joined after the fact has been reduced to one row per key."""
    per_key = fact.groupBy("ContractKey").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("ChurnFlag")).alias("churned"),
        F.sum("MonthlyCharges").alias("monthly_charges"))
    return (per_key.join(dim_contract.select("ContractKey", "ContractType"), "ContractKey")
            .groupBy("ContractType")
            .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"),
                 F.sum("monthly_charges").cast("decimal(20,2)").alias("monthly_charges"))
            .select("ContractType", "customers", "churned",
                    (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "monthly_charges"))


def churn_by_segment_rollup(fact: DataFrame, dim_contract: DataFrame, services: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge by contract type and internet service,
    with subtotals per contract type (level 1) and a grand total (level 2).
    ``services`` has one row per CustomerID."""
    joined = (fact.join(dim_contract.select("ContractKey", "ContractType"), "ContractKey")
              .join(services.select("CustomerID", "InternetService"), "CustomerID"))
    rolled = joined.rollup("ContractType", "InternetService").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("ChurnFlag")).alias("churned"),
        F.avg(F.col("MonthlyCharges").cast("double")).alias("avg_monthly"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)).cast("int")
    return rolled.select(level.alias("level"), "ContractType", "InternetService", "customers",
                         "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"),
                         "avg_monthly")


def _churn_measures() -> list:
    """Customers, churned customers and mean monthly charge of a group of fact rows."""
    return [F.count(F.lit(1)).alias("customers"), F.count_if(F.col("ChurnFlag")).alias("churned"),
            F.avg(F.col("MonthlyCharges").cast("double")).alias("avg_monthly")]


def churn_by_payment_method(fact: DataFrame, methods: DataFrame) -> DataFrame:
    """Customers, churned, churn rate and mean monthly charge per payment method."""
    joined = fact.join(methods, "PaymentMethodID")
    out = joined.groupBy("PaymentMethodName").agg(*_churn_measures())
    return out.select("PaymentMethodName", "customers", "churned",
                      (F.col("churned") / F.col("customers")).alias("churn_rate"), "avg_monthly")


def churn_by_tenure_band(fact: DataFrame, band_months: int = 12) -> DataFrame:
    """The same measures per tenure band of ``band_months`` months (band_start is
    the band's first month; a null tenure forms its own band)."""
    band = (F.floor(F.col("TenureMonths") / band_months) * band_months).cast("int")
    out = fact.groupBy(band.alias("band_start")).agg(*_churn_measures())
    return out.select("band_start", "customers", "churned",
                      (F.col("churned") / F.col("customers")).alias("churn_rate"), "avg_monthly")


def late_arrivals(events: DataFrame, relation: str, event_time: str, arrival_time: str,
                  late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: rows, rows arriving more than ``late_after_seconds`` after
    their event time, and the largest delay in hours."""
    # Differences of zone-less times, so no session time zone shifts them.
    delay = F.timestamp_diff("MICROSECOND", F.col(event_time), F.col(arrival_time)) / 1e6
    return (events.groupBy(F.to_date(event_time).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_seconds).alias("late_rows"),
                 (F.max(delay) / 3600.0).alias("max_delay_hours"))
            .select(F.lit(relation).alias("relation"), "event_date", "rows", "late_rows",
                    "max_delay_hours"))
