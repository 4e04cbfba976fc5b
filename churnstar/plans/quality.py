"""Constraint reports over the operational tables built from the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnstar.operators import checks
from churnstar.plans import sql_parts
from churnstar.plans.warehouse import build_customers, operational_tables


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL, length and money range violations of five operational tables."""
    tables = operational_tables(spark, folder)
    names = ["Contracts", "PaymentMethods", "Customers", "Accounts", "CustomerServices"]
    return checks.check_columns({n: tables[n] for n in names})


def check_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose gender code is neither M nor F, case ignored."""
    customers = build_customers(spark, folder)
    return checks.check_domain(customers, "Gender", ["M", "F"]).select("CustomerID", "Gender")


# Reference SQL over the input tables.

CHECK_GENDER_DOMAIN_SQL = f"""WITH {sql_parts.OPERATIONAL}
SELECT CustomerID, Gender FROM customers
WHERE Gender IS NOT NULL AND upper(Gender) NOT IN ('M', 'F')"""

CHECK_COLUMN_RULES_SQL = f"""WITH {sql_parts.OPERATIONAL}
SELECT 'Customers' AS table_name, CustomerID AS row_key, 'Gender' AS column_name,
       'not_null' AS rule FROM customers WHERE Gender IS NULL
UNION ALL SELECT 'Customers', CustomerID, 'Gender', 'too_long' FROM customers
  WHERE length(Gender) > 1
UNION ALL SELECT 'Customers', CustomerID, 'CustomerID', 'too_long' FROM customers
  WHERE length(CustomerID) > 255
UNION ALL SELECT 'Contracts', CAST(ContractID AS VARCHAR), 'ContractType', 'too_long'
  FROM contracts WHERE length(ContractType) > 50
UNION ALL SELECT 'PaymentMethods', CAST(PaymentMethodID AS VARCHAR), 'PaymentMethodName',
  'too_long' FROM methods WHERE length(PaymentMethodName) > 100
UNION ALL SELECT 'Accounts', CustomerID, 'Tenure', 'not_null' FROM accounts WHERE Tenure IS NULL
UNION ALL SELECT 'Accounts', CustomerID, 'MonthlyCharges', 'not_null' FROM accounts
  WHERE MonthlyCharges IS NULL
UNION ALL SELECT 'Accounts', CustomerID, 'CustomerID', 'too_long' FROM accounts
  WHERE length(CustomerID) > 255
UNION ALL SELECT 'CustomerServices', CustomerID, 'InternetService', 'not_null' FROM services
  WHERE InternetService IS NULL
UNION ALL SELECT 'CustomerServices', CustomerID, 'InternetService', 'too_long' FROM services
  WHERE length(InternetService) > 50
UNION ALL SELECT 'CustomerServices', CustomerID, 'CustomerID', 'too_long' FROM services
  WHERE length(CustomerID) > 255"""
