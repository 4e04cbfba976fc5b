"""Common table expressions shared by the reference SQL of the queries.

The reference SQL states what a query returns in plain SQL over the input
tables (registered as views under their names).  It runs in a single-node SQL
engine as an independent cross-check of the Spark jobs; the jobs never use it.
"""

# Unicode white space, as in churnstar.functions.UNICODE_SPACE.
WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A plain decimal number, as in churnstar.functions.text.NUMBER_PATTERN.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def stripped(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def parsed_number(expr: str) -> str:
    s = stripped(expr)
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _yes(c: str) -> str:
    return f"coalesce({c} = 'Yes', false) AS {c}"


_FLAGS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn", "MultipleLines",
          "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
          "StreamingMovies"]

# Every extract line cleaned (columns in the cleaned order).
CLEAN = f"""clean AS (
  SELECT source_order, customerID,
    NULLIF(substring({stripped('gender')}, 1, 1), '') AS gender,
    SeniorCitizen, coalesce(SeniorCitizen = 1, false) AS IsSeniorCitizen,
    {_yes('Partner')}, {_yes('Dependents')}, tenure, {_yes('PhoneService')},
    {_yes('MultipleLines')}, InternetService, {_yes('OnlineSecurity')},
    {_yes('OnlineBackup')}, {_yes('DeviceProtection')}, {_yes('TechSupport')},
    {_yes('StreamingTV')}, {_yes('StreamingMovies')}, Contract, {_yes('PaperlessBilling')},
    PaymentMethod,
    CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
    coalesce({parsed_number('TotalCharges')}, 0.0) AS TotalCharges,
    {_yes('Churn')}
  FROM churn_snapshot)"""

# The first line of each customer, cleaned.
KEPT = CLEAN + """,
kept AS (
  SELECT * FROM clean
  WHERE source_order IN (SELECT min(source_order) FROM churn_snapshot GROUP BY customerID))"""

# The six operational tables over the kept lines.
OPERATIONAL = KEPT + """,
contracts AS (
  SELECT row_number() OVER (ORDER BY min(source_order)) AS ContractID, Contract AS ContractType
  FROM kept WHERE Contract IS NOT NULL GROUP BY Contract),
methods AS (
  SELECT row_number() OVER (ORDER BY min(source_order)) AS PaymentMethodID,
         PaymentMethod AS PaymentMethodName
  FROM kept WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod),
customers AS (
  SELECT customerID AS CustomerID, gender AS Gender, IsSeniorCitizen,
         Partner AS HasPartner, Dependents AS HasDependents FROM kept),
accounts AS (
  SELECT k.customerID AS CustomerID, k.tenure AS Tenure, c.ContractID, m.PaymentMethodID,
         k.PaperlessBilling,
         CAST(CAST(k.MonthlyCharges AS VARCHAR) AS DECIMAL(10,2)) AS MonthlyCharges,
         CAST(CAST(k.TotalCharges AS VARCHAR) AS DECIMAL(10,2)) AS TotalCharges, k.Churn
  FROM kept k LEFT JOIN contracts c ON k.Contract = c.ContractType
  LEFT JOIN methods m ON k.PaymentMethod = m.PaymentMethodName),
services AS (
  SELECT customerID AS CustomerID, PhoneService, MultipleLines, InternetService, OnlineSecurity,
         OnlineBackup, DeviceProtection, TechSupport FROM kept),
entertainment AS (
  SELECT customerID AS CustomerID, StreamingTV, StreamingMovies FROM kept)"""

# The star schema for a load date of 2024-07-01.
STAR = OPERATIONAL + """,
dim_customer AS (
  SELECT row_number() OVER (ORDER BY CustomerID) AS CustomerKey, *,
         DATE '2024-07-01' AS StartDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
  FROM customers),
pairs AS (
  SELECT a.ContractID, a.PaperlessBilling, c.ContractType
  FROM (SELECT DISTINCT ContractID, PaperlessBilling FROM accounts WHERE ContractID IS NOT NULL) a
  JOIN contracts c ON a.ContractID = c.ContractID),
dim_contract AS (
  SELECT row_number() OVER (ORDER BY ContractID, PaperlessBilling) AS ContractKey,
         ContractID, ContractType, PaperlessBilling,
         DATE '2024-07-01' AS StartDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
  FROM pairs),
dim_payment AS (
  SELECT row_number() OVER (ORDER BY PaymentMethodID) AS PaymentMethodKey,
         PaymentMethodID, PaymentMethodName,
         DATE '2024-07-01' AS StartDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
  FROM methods),
dim_services AS (
  SELECT row_number() OVER (ORDER BY s.CustomerID) AS ServiceKey, s.CustomerID,
         s.InternetService, s.OnlineSecurity, s.OnlineBackup, s.DeviceProtection,
         s.PhoneService, s.MultipleLines, s.TechSupport, e.StreamingTV, e.StreamingMovies,
         DATE '2024-07-01' AS StartDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
  FROM services s JOIN entertainment e ON s.CustomerID = e.CustomerID),
fact_rows AS (
  SELECT dc.CustomerKey, ds.ServiceKey, dk.ContractKey, 20240701 AS TimeKey,
         dp.PaymentMethodKey, a.Tenure AS TenureMonths, a.MonthlyCharges, a.TotalCharges,
         a.Churn AS ChurnFlag
  FROM accounts a
  JOIN dim_customer dc ON a.CustomerID = dc.CustomerID
  JOIN dim_services ds ON a.CustomerID = ds.CustomerID
  JOIN dim_contract dk ON a.ContractID = dk.ContractID AND a.PaperlessBilling = dk.PaperlessBilling
  JOIN dim_payment dp ON a.PaymentMethodID = dp.PaymentMethodID),
fact AS (
  SELECT row_number() OVER (ORDER BY CustomerKey, ContractKey) AS FactID, * FROM fact_rows)"""

# Change feed: one row per change id, action trimmed and upper-cased, known actions only.
CHANGES = f"""changes AS (
  SELECT * REPLACE (upper({stripped('action')}) AS action)
  FROM (SELECT DISTINCT ON (change_id) * FROM customer_changes)
  WHERE upper({stripped('action')}) IN ('UPDATE', 'DELETE', 'INSERT'))"""

# Scoring requests, one row per request id.
REQUESTS = """requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests)"""

# Model input lines.
TRAINING = f"""training AS (
  SELECT source_order, customerID, gender, SeniorCitizen, Partner, Dependents, tenure,
         PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
         DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
         PaperlessBilling, PaymentMethod, MonthlyCharges, {parsed_number('TotalCharges')} AS TotalCharges,
         CAST(coalesce(Churn = 'Yes', false) AS INTEGER) AS Churn_Yes
  FROM churn_snapshot
  WHERE {parsed_number('TotalCharges')} IS NOT NULL)"""
