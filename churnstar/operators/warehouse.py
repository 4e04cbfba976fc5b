"""Star-schema builders: four dimensions, the calendar and the churn fact.

Dimensions are full refreshes stamped current as of a load date; surrogate keys
are dense and follow the business key, so a rebuild gives the same keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.functions import date_key, day_name, is_weekend, month_name, us_week
from churnstar.operators.keys import dense_keys, grows
from churnstar.operators.normalise import contract_billing_pairs


def stamp_validity(df: DataFrame, as_of: date) -> DataFrame:
    """Add StartDate = as_of, EndDate = null and IsCurrent = true."""
    return df.withColumns({"StartDate": F.lit(as_of).cast("date"),
                           "EndDate": F.lit(None).cast("date"),
                           "IsCurrent": F.lit(True)})


def current_rows(dim: DataFrame) -> DataFrame:
    """Rows valid now; a null IsCurrent is not current."""
    return dim.where(F.col("IsCurrent"))


def dim_customer(customers: DataFrame, as_of: date) -> DataFrame:
    keyed = dense_keys(customers, ["CustomerID"], "CustomerKey")
    return stamp_validity(keyed, as_of).select(*spec.WAREHOUSE_TABLES["DimCustomer"].names)


def dim_contract(accounts: DataFrame, contracts: DataFrame, as_of: date) -> DataFrame:
    """One row per observed (contract, paperless billing) pair."""
    pairs = contract_billing_pairs(accounts, contracts).drop("accounts")
    keyed = dense_keys(pairs, ["ContractID", "PaperlessBilling"], "ContractKey")
    return stamp_validity(keyed, as_of).select(*spec.WAREHOUSE_TABLES["DimContract"].names)


def dim_payment_method(methods: DataFrame, as_of: date) -> DataFrame:
    keyed = dense_keys(methods, ["PaymentMethodID"], "PaymentMethodKey")
    return stamp_validity(keyed, as_of).select(*spec.WAREHOUSE_TABLES["DimPaymentMethod"].names)


def dim_services(services: DataFrame, entertainment: DataFrame, as_of: date) -> DataFrame:
    """Customers present in both service tables; both sides grow with the
    customers, so this is a shuffle join on CustomerID."""
    joined = services.join(grows(entertainment), "CustomerID")
    keyed = dense_keys(joined, ["CustomerID"], "ServiceKey")
    return stamp_validity(keyed, as_of).select(*spec.WAREHOUSE_TABLES["DimServices"].names)


def dim_time(spark: SparkSession, start: date = spec.CALENDAR_START,
             end: date = spec.CALENDAR_END) -> DataFrame:
    """One row per day from start to end, both included, generated in parallel
    from a range rather than exploded from one row."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("FullDate")).select(
        date_key(F.col("FullDate")).alias("TimeKey"), "FullDate",
        F.dayofmonth("FullDate").alias("Day"), F.month("FullDate").alias("Month"),
        F.year("FullDate").alias("Year"), F.quarter("FullDate").alias("Quarter"),
        us_week(F.col("FullDate")).alias("WeekOfYear"),
        month_name(F.col("FullDate")).alias("MonthName"),
        day_name(F.col("FullDate")).alias("DayName"),
        is_weekend(F.col("FullDate")).alias("IsWeekend"))


def calendar_gaps(calendar: DataFrame, times: DataFrame, column: str) -> DataFrame:
    """Dates of ``column`` that have no calendar row (nulls pass)."""
    dates = times.where(F.col(column).isNotNull()).select(
        F.to_date(column).alias("FullDate")).distinct()
    return dates.join(calendar.select("FullDate"), "FullDate", "left_anti")


def fact_rows(accounts: DataFrame, dim_cust: DataFrame, dim_serv: DataFrame,
              dim_contr: DataFrame, dim_pay: DataFrame, as_of: date,
              match_billing: bool = True) -> DataFrame:
    """Accounts with their resolved dimension keys (no FactID yet).

    The two CustomerID joins sit next to each other so they share one
    partitioning; the contract and payment dimensions are small and are
    broadcast by adaptive execution when their measured size allows.  With
    ``match_billing=False`` the contract is matched on ContractID alone, which
    repeats an account once per billing flag of its contract.
    """
    cust = current_rows(dim_cust).select("CustomerID", "CustomerKey")
    serv = current_rows(dim_serv).select("CustomerID", "ServiceKey")
    contr = current_rows(dim_contr).select(
        F.col("ContractID").alias("_cid"), F.col("PaperlessBilling").alias("_pb"), "ContractKey")
    pay = current_rows(dim_pay).select(F.col("PaymentMethodID").alias("_pid"), "PaymentMethodKey")
    on_contract = F.col("ContractID") == F.col("_cid")
    if match_billing:
        on_contract = on_contract & (F.col("PaperlessBilling") == F.col("_pb"))
    return (accounts
            .join(cust, "CustomerID")
            .join(serv, "CustomerID")
            .join(contr, on_contract)
            .join(pay, F.col("PaymentMethodID") == F.col("_pid"))
            .select("CustomerKey", "ServiceKey", "ContractKey",
                    date_key(F.lit(as_of)).alias("TimeKey"), "PaymentMethodKey",
                    F.col("Tenure").alias("TenureMonths"), "MonthlyCharges", "TotalCharges",
                    F.col("Churn").alias("ChurnFlag")))


def contract_fact(accounts: DataFrame, dim_contr: DataFrame) -> DataFrame:
    """The fact's rows with only their contract key, for reports that need no other.

    Every account has a customer and services, so the keys that aren't looked up can only be missing where the
    account names no payment method."""
    dim = current_rows(dim_contr).select("ContractID", "PaperlessBilling", "ContractKey")
    return accounts.where(F.col("PaymentMethodID").isNotNull()).join(dim, ["ContractID", "PaperlessBilling"]).select(
        "CustomerID", "ContractKey", F.col("PaymentMethodID"), F.col("Tenure").alias("TenureMonths"), "MonthlyCharges",
        "TotalCharges", F.col("Churn").alias("ChurnFlag"))


def fact_customer_churn(accounts: DataFrame, dim_cust: DataFrame, dim_serv: DataFrame,
                        dim_contr: DataFrame, dim_pay: DataFrame, as_of: date,
                        match_billing: bool = True) -> DataFrame:
    """The churn fact: one row per account whose keys all resolve, FactID in
    (CustomerKey, ContractKey) order."""
    rows = fact_rows(accounts, dim_cust, dim_serv, dim_contr, dim_pay, as_of, match_billing)
    keyed = dense_keys(rows, ["CustomerKey", "ContractKey"], "FactID")
    return keyed.select(*spec.WAREHOUSE_TABLES["FactCustomerChurn"].names)


def build_dimensions(tables: dict[str, DataFrame], as_of: date) -> dict[str, DataFrame]:
    """The four dimensions from the operational tables."""
    return {
        "DimCustomer": dim_customer(tables["Customers"], as_of),
        "DimContract": dim_contract(tables["Accounts"], tables["Contracts"], as_of),
        "DimPaymentMethod": dim_payment_method(tables["PaymentMethods"], as_of),
        "DimServices": dim_services(tables["CustomerServices"],
                                    tables["EntertainmentServices"], as_of),
    }


def build_star(tables: dict[str, DataFrame], as_of: date, match_billing: bool = True) -> dict[str, DataFrame]:
    """The dimensions and the fact."""
    dims = build_dimensions(tables, as_of)
    dims["FactCustomerChurn"] = fact_customer_churn(tables["Accounts"], dims["DimCustomer"], dims["DimServices"],
                                                    dims["DimContract"], dims["DimPaymentMethod"], as_of, match_billing)
    return dims
