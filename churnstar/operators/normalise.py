"""Normalisation of cleaned extract lines into the operational tables.

Every builder takes the kept lines (one per customer) so the tables rejoin
into the cleaned extract.  Lookup ids follow first appearance in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.operators.keys import dense_keys, first_row_per_key, grows


def kept_lines(lines: DataFrame, key: str = "customerID", order: str = "source_order") -> DataFrame:
    """For each customer (compared exactly) the line with the smallest file position."""
    return first_row_per_key(lines, [key], order)


def duplicate_report(lines: DataFrame, key: str = "customerID",
                     order: str = "source_order") -> DataFrame:
    """Per customer: the kept line's position, the number of lines and whether two
    lines disagree in any column but the position.

    Lines agree exactly when the smallest and largest tuple of their other
    columns are equal (null equals null, NaN equals NaN), so one aggregate with
    map-side combining answers it, even for a customer holding most lines.
    """
    others = F.struct(*[c for c in lines.columns if c not in (key, order)])
    return (lines.groupBy(key)
            .agg(F.min(order).alias("kept_order"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.min(others).alias("_lo"), F.max(others).alias("_hi"))
            .select(key, "kept_order", "line_count",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def lookup_table(kept: DataFrame, value: str, id_name: str, name: str,
                 order: str = "source_order") -> DataFrame:
    """Distinct non-null values with ids 1, 2, ... by first appearance."""
    firsts = (kept.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.min(order).alias("_first")))
    return (dense_keys(firsts, ["_first"], id_name)
            .select(id_name, F.col(value).alias(name)))


def build_contracts(kept: DataFrame) -> DataFrame:
    return lookup_table(kept, "Contract", "ContractID", "ContractType")


def build_payment_methods(kept: DataFrame) -> DataFrame:
    return lookup_table(kept, "PaymentMethod", "PaymentMethodID", "PaymentMethodName")


def build_customers(kept: DataFrame) -> DataFrame:
    return kept.select(F.col("customerID").alias("CustomerID"), F.col("gender").alias("Gender"),
                       "IsSeniorCitizen", F.col("Partner").alias("HasPartner"),
                       F.col("Dependents").alias("HasDependents"))


def to_money(c: str) -> F.Column:
    """Double to decimal(10,2), rounded half away from zero; a value that does not
    fit becomes null (and then breaks the NOT NULL or range rules)."""
    return F.col(c).try_cast("decimal(10,2)")


def build_accounts(kept: DataFrame, contracts: DataFrame, methods: DataFrame) -> DataFrame:
    """Accounts with lookup ids.  The lookups are joined without a hint: adaptive
    execution broadcasts them when their measured size is small and falls back
    to a shuffle join otherwise."""
    return (kept
            .join(contracts, kept["Contract"] == contracts["ContractType"], "left")
            .join(methods, kept["PaymentMethod"] == methods["PaymentMethodName"], "left")
            .select(F.col("customerID").alias("CustomerID"), F.col("tenure").alias("Tenure"),
                    "ContractID", "PaymentMethodID", "PaperlessBilling",
                    to_money("MonthlyCharges").alias("MonthlyCharges"),
                    to_money("TotalCharges").alias("TotalCharges"), "Churn"))


def build_customer_services(kept: DataFrame) -> DataFrame:
    return kept.select(F.col("customerID").alias("CustomerID"), "PhoneService",
                       "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                       "DeviceProtection", "TechSupport")


def build_entertainment_services(kept: DataFrame) -> DataFrame:
    return kept.select(F.col("customerID").alias("CustomerID"), "StreamingTV",
                       "StreamingMovies")


def build_operational(kept: DataFrame) -> dict[str, DataFrame]:
    """All six operational tables from the kept, cleaned lines."""
    contracts = build_contracts(kept)
    methods = build_payment_methods(kept)
    return {
        "Contracts": contracts,
        "PaymentMethods": methods,
        "Customers": build_customers(kept),
        "Accounts": build_accounts(kept, contracts, methods),
        "CustomerServices": build_customer_services(kept),
        "EntertainmentServices": build_entertainment_services(kept),
    }


def rejoin_operational(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per customer from the operational tables, restoring the
    cleaned extract's columns (charges as doubles)."""
    customers = tables["Customers"]
    accounts = tables["Accounts"]
    return (customers
            .join(grows(accounts), "CustomerID")
            .join(grows(tables["CustomerServices"]), "CustomerID")
            .join(grows(tables["EntertainmentServices"]), "CustomerID")
            .join(tables["Contracts"], "ContractID", "left")
            .join(tables["PaymentMethods"], "PaymentMethodID", "left")
            .select(F.col("CustomerID").alias("customerID"), F.col("Gender").alias("gender"),
                    F.col("Tenure").alias("tenure"), F.col("ContractType").alias("Contract"),
                    F.col("PaymentMethodName").alias("PaymentMethod"),
                    F.col("MonthlyCharges").cast("double").alias("MonthlyCharges"),
                    F.col("TotalCharges").cast("double").alias("TotalCharges"),
                    "Churn", "InternetService", "StreamingTV"))


def contract_billing_pairs(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each observed (ContractID, PaperlessBilling) with its type and account count.
    The pairs are reduced before the lookup join."""
    pairs = (accounts.where(F.col("ContractID").isNotNull())
             .groupBy("ContractID", "PaperlessBilling")
             .agg(F.count(F.lit(1)).alias("accounts")))
    return pairs.join(contracts, "ContractID").select(
        "ContractID", "PaperlessBilling", "ContractType", "accounts")
