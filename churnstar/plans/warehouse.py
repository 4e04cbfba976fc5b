"""Operational tables, the star schema and churn measures built from the extract."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.plans import jobs, sql_parts
from churnstar.operators import analytics, normalise, warehouse
from churnstar.operators.cleaning import clean_snapshot
from churnstar.plans.store import TableStore
from churnstar.session import reliable_checkpoint, scratch_folder
from churnstar.sources.snapshot import read_snapshot
from churnstar.sources.tables import read_table


log = logging.getLogger(__name__)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first line of each customer, cleaned; a single reader scans only its columns."""
    return clean_snapshot(normalise.kept_lines(read_snapshot(spark, folder)))


def kept_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``clean_lines``, materialised once in the shared checkpoint folder for jobs in which
    every operational table and dimension reads it."""
    return reliable_checkpoint(clean_lines(spark, folder))


def operational_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return normalise.build_operational(kept_clean_lines(spark, folder))


ACCOUNT_COLUMNS = ["source_order", "customerID", "tenure", "Contract", "PaymentMethod", "PaperlessBilling",
                   "MonthlyCharges", "TotalCharges", "Churn"]


def account_tables(spark: SparkSession, folder: str, *more: str) -> dict[str, DataFrame]:
    """Contracts, PaymentMethods and Accounts, with the ``Lines`` they come from: only the columns that these
    tables and ``more`` need are read and materialised."""
    lines = reliable_checkpoint(clean_lines(spark, folder).select(*ACCOUNT_COLUMNS, *more))
    contracts, methods = normalise.build_contracts(lines), normalise.build_payment_methods(lines)
    return {"Contracts": contracts, "PaymentMethods": methods, "Lines": lines,
            "Accounts": normalise.build_accounts(lines, contracts, methods)}


def build_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.build_contracts(clean_lines(spark, folder))


def build_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.build_payment_methods(clean_lines(spark, folder))


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reliable_checkpoint(normalise.build_customers(clean_lines(spark, folder)))


def build_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return account_tables(spark, folder)["Accounts"]


def build_customer_services(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.build_customer_services(clean_lines(spark, folder))


def build_entertainment_services(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.build_entertainment_services(clean_lines(spark, folder))


def rejoin_operational_tables(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.rejoin_operational(operational_tables(spark, folder))


def contract_billing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    tables = account_tables(spark, folder)
    return normalise.contract_billing_pairs(tables["Accounts"], tables["Contracts"])


def dim_customer(spark: SparkSession, folder: str, as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    return warehouse.dim_customer(build_customers(spark, folder), as_of)


def dim_contract(spark: SparkSession, folder: str, as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    tables = account_tables(spark, folder)
    return warehouse.dim_contract(tables["Accounts"], tables["Contracts"], as_of)


def dim_payment_method(spark: SparkSession, folder: str,
                       as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    return warehouse.dim_payment_method(build_payment_methods(spark, folder), as_of)


def dim_services(spark: SparkSession, folder: str, as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    return warehouse.dim_services(build_customer_services(spark, folder), build_entertainment_services(spark, folder), as_of)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar.  Dates of changes in the feed that it lacks are logged as a warning."""
    calendar = warehouse.dim_time(spark)
    changes = read_table(spark, folder, "customer_changes").select("changed_at")
    gaps = warehouse.calendar_gaps(calendar, changes, "changed_at").orderBy("FullDate").collect()
    if gaps:
        log.warning("calendar lacks %d change dates: %s", len(gaps), ", ".join(str(r.FullDate) for r in gaps))
    return calendar


def fact_customer_churn(spark: SparkSession, folder: str,
                        as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    """The stored fact, partitioned by load date and written after its dimensions."""
    store = TableStore(spark, scratch_folder(spark, "churn-fact"))
    jobs.write_star(store, operational_tables(spark, folder), as_of)
    fact = jobs.wh("FactCustomerChurn")
    return store.read(fact).select(*spec.WAREHOUSE_TABLES["FactCustomerChurn"].names)


def fact_churn_reference_join(spark: SparkSession, folder: str,
                              as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    """The fact with the contract matched on ContractID alone (one row per billing
    flag of the account's contract)."""
    return warehouse.build_star(operational_tables(spark, folder), as_of, match_billing=False)["FactCustomerChurn"]


def _contract_star(spark: SparkSession, folder: str, as_of: date, *more: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """The fact with its contract key, the contract dimension and the tables behind them."""
    tables = account_tables(spark, folder, *more)
    dim = warehouse.dim_contract(tables["Accounts"], tables["Contracts"], as_of)
    return warehouse.contract_fact(tables["Accounts"], dim), dim, tables


def churn_by_contract(spark: SparkSession, folder: str,
                      as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    """Customers, churned, churn rate and monthly charges per contract type."""
    fact, dim, _ = _contract_star(spark, folder, as_of)
    return analytics.churn_by_contract(fact, dim)


def churn_by_segment_rollup(spark: SparkSession, folder: str,
                            as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    fact, dim, tables = _contract_star(spark, folder, as_of, "InternetService")
    services = tables["Lines"].select(F.col("customerID").alias("CustomerID"), "InternetService")
    return analytics.churn_by_segment_rollup(fact, dim, services)


def churn_by_payment_method(spark: SparkSession, folder: str,
                            as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    """Churn measures per payment method over the star."""
    fact, _, tables = _contract_star(spark, folder, as_of)
    return analytics.churn_by_payment_method(fact, tables["PaymentMethods"])


def churn_by_tenure_band(spark: SparkSession, folder: str,
                         as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    """Churn measures per 12-month tenure band over the star."""
    return analytics.churn_by_tenure_band(_contract_star(spark, folder, as_of)[0])


# Reference SQL: what each table or report holds, stated over the input tables
# (load date 2024-07-01).

BUILD_CONTRACTS_SQL = f"WITH {sql_parts.OPERATIONAL} SELECT * FROM contracts"
BUILD_PAYMENT_METHODS_SQL = f"WITH {sql_parts.OPERATIONAL} SELECT * FROM methods"
BUILD_CUSTOMERS_SQL = f"WITH {sql_parts.OPERATIONAL} SELECT * FROM customers"
BUILD_ACCOUNTS_SQL = f"WITH {sql_parts.OPERATIONAL} SELECT * FROM accounts"
BUILD_CUSTOMER_SERVICES_SQL = f"WITH {sql_parts.OPERATIONAL} SELECT * FROM services"
BUILD_ENTERTAINMENT_SERVICES_SQL = f"WITH {sql_parts.OPERATIONAL} SELECT * FROM entertainment"

REJOIN_OPERATIONAL_TABLES_SQL = f"""WITH {sql_parts.OPERATIONAL}
SELECT c.CustomerID AS customerID, c.Gender AS gender, a.Tenure AS tenure,
       k.ContractType AS Contract, m.PaymentMethodName AS PaymentMethod,
       CAST(a.MonthlyCharges AS DOUBLE) AS MonthlyCharges,
       CAST(a.TotalCharges AS DOUBLE) AS TotalCharges, a.Churn, s.InternetService, e.StreamingTV
FROM customers c JOIN accounts a USING (CustomerID) JOIN services s USING (CustomerID)
JOIN entertainment e USING (CustomerID)
LEFT JOIN contracts k ON a.ContractID = k.ContractID
LEFT JOIN methods m ON a.PaymentMethodID = m.PaymentMethodID"""

CONTRACT_BILLING_PAIRS_SQL = f"""WITH {sql_parts.OPERATIONAL}
SELECT a.ContractID, a.PaperlessBilling, c.ContractType, count(*) AS accounts
FROM accounts a JOIN contracts c ON a.ContractID = c.ContractID
GROUP BY a.ContractID, a.PaperlessBilling, c.ContractType"""

DIM_CUSTOMER_SQL = f"WITH {sql_parts.STAR} SELECT * FROM dim_customer"
DIM_CONTRACT_SQL = f"WITH {sql_parts.STAR} SELECT * FROM dim_contract"
DIM_PAYMENT_METHOD_SQL = f"WITH {sql_parts.STAR} SELECT * FROM dim_payment"
DIM_SERVICES_SQL = f"WITH {sql_parts.STAR} SELECT * FROM dim_services"
FACT_CUSTOMER_CHURN_SQL = f"""WITH {sql_parts.STAR}
SELECT FactID, CustomerKey, ServiceKey, ContractKey, TimeKey, PaymentMethodKey, TenureMonths,
       MonthlyCharges, TotalCharges, ChurnFlag FROM fact"""

FACT_CHURN_REFERENCE_JOIN_SQL = f"""WITH {sql_parts.STAR},
loose AS (
  SELECT dc.CustomerKey, ds.ServiceKey, dk.ContractKey, 20240701 AS TimeKey,
         dp.PaymentMethodKey, a.Tenure AS TenureMonths, a.MonthlyCharges, a.TotalCharges,
         a.Churn AS ChurnFlag
  FROM accounts a
  JOIN dim_customer dc ON a.CustomerID = dc.CustomerID
  JOIN dim_services ds ON a.CustomerID = ds.CustomerID
  JOIN dim_contract dk ON a.ContractID = dk.ContractID
  JOIN dim_payment dp ON a.PaymentMethodID = dp.PaymentMethodID)
SELECT row_number() OVER (ORDER BY CustomerKey, ContractKey) AS FactID, * FROM loose"""

DIM_TIME_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS TimeKey, CAST(d AS DATE) AS FullDate,
       CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month,
       CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS Quarter,
       CAST(floor((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) / 7) + 1 AS INTEGER)
         AS WeekOfYear,
       monthname(d) AS MonthName, dayname(d) AS DayName, dayofweek(d) IN (0, 6) AS IsWeekend
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)"""

CHURN_BY_CONTRACT_SQL = f"""WITH {sql_parts.STAR}
SELECT k.ContractType, count(*) AS customers, count_if(f.ChurnFlag) AS churned,
       count_if(f.ChurnFlag) / count(*) AS churn_rate,
       CAST(sum(f.MonthlyCharges) AS DECIMAL(20,2)) AS monthly_charges
FROM fact f JOIN dim_contract k ON f.ContractKey = k.ContractKey
GROUP BY k.ContractType"""

CHURN_BY_SEGMENT_ROLLUP_SQL = f"""WITH {sql_parts.STAR}
SELECT CAST(grouping(k.ContractType) + grouping(s.InternetService) AS INTEGER) AS level,
       k.ContractType, s.InternetService, count(*) AS customers,
       count_if(f.ChurnFlag) AS churned, count_if(f.ChurnFlag) / count(*) AS churn_rate,
       avg(CAST(f.MonthlyCharges AS DOUBLE)) AS avg_monthly
FROM fact f JOIN dim_contract k ON f.ContractKey = k.ContractKey
JOIN dim_services s ON f.ServiceKey = s.ServiceKey
GROUP BY ROLLUP (k.ContractType, s.InternetService)"""

CHURN_BY_PAYMENT_METHOD_SQL = f"""WITH {sql_parts.STAR}
SELECT p.PaymentMethodName, count(*) AS customers, count_if(f.ChurnFlag) AS churned,
       count_if(f.ChurnFlag) / count(*) AS churn_rate,
       avg(CAST(f.MonthlyCharges AS DOUBLE)) AS avg_monthly
FROM fact f JOIN dim_payment p ON f.PaymentMethodKey = p.PaymentMethodKey
GROUP BY p.PaymentMethodName"""

CHURN_BY_TENURE_BAND_SQL = f"""WITH {sql_parts.STAR}
SELECT CAST(floor(TenureMonths / 12) * 12 AS INTEGER) AS band_start, count(*) AS customers,
       count_if(ChurnFlag) AS churned, count_if(ChurnFlag) / count(*) AS churn_rate,
       avg(CAST(MonthlyCharges AS DOUBLE)) AS avg_monthly
FROM fact GROUP BY 1"""
