"""The telecom churn data model: raw extract, operational and warehouse tables,
the scoring form's categories and the model's feature list.

Operators take column names and rules as arguments; this module is the one
place that knows the concrete churn schema.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import types as T

# The raw extract: the 21 columns of the churn CSV plus the file position.
RAW_COLUMNS = [
    "source_order", "customerID", "gender", "SeniorCitizen", "Partner", "Dependents",
    "tenure", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges",
    "Churn",
]

_RAW_TYPES = {"source_order": T.LongType(), "SeniorCitizen": T.IntegerType(),
              "tenure": T.IntegerType(), "MonthlyCharges": T.DoubleType()}

RAW_SCHEMA = T.StructType([T.StructField(c, _RAW_TYPES.get(c, T.StringType()), True)
                           for c in RAW_COLUMNS])

# Twelve Yes/No columns that cleaning turns into booleans (exactly "Yes" is true).
YES_FLAGS = [
    "Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn", "MultipleLines",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies",
]

# Column order of the cleaned extract.
CLEAN_COLUMNS = [
    "source_order", "customerID", "gender", "SeniorCitizen", "IsSeniorCitizen", "Partner",
    "Dependents", "tenure", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges",
    "TotalCharges", "Churn",
]

# Text values a spreadsheet-style loader reads as missing.
DEFAULT_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None",
                       "<NA>", "#N/A"]

# The scoring form's listed categories, per text input.
_YES_NO = ["No", "Yes"]
_ADD_ON = ["No", "No internet service", "Yes"]
FORM_LEVELS = {
    "gender": ["Female", "Male"],
    "Partner": _YES_NO,
    "Dependents": _YES_NO,
    "PhoneService": _YES_NO,
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": _ADD_ON,
    "OnlineBackup": _ADD_ON,
    "DeviceProtection": _ADD_ON,
    "TechSupport": _ADD_ON,
    "StreamingTV": _ADD_ON,
    "StreamingMovies": _ADD_ON,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": _YES_NO,
    "PaymentMethod": ["Bank transfer (automatic)", "Credit card (automatic)",
                      "Electronic check", "Mailed check"],
}

# The scoring form's numeric limits, both ends included.
FORM_LIMITS = {
    "tenure": (0, 72),
    "MonthlyCharges": (0, 200),
    "TotalCharges": (0, 10000),
}

# Model inputs: numeric features first, then the one-hot encoded text columns.
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
CATEGORICAL_FEATURES = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]
LABEL = "Churn_Yes"

# The 30 trained features in model order: levels sorted, the first level of
# each text column dropped.
FEATURES = NUMERIC_FEATURES + [
    f"{column}_{level}"
    for column in CATEGORICAL_FEATURES
    for level in sorted(FORM_LEVELS[column])[1:]
]

DEFAULT_THRESHOLD = 0.25
DEFAULT_LOAD_DATE = date(2024, 7, 1)
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)


_TYPE_NAMES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(10,2)": T.DecimalType(10, 2),
}


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``name type[!]`` pairs; ``!`` marks a NOT NULL column."""
    fields = []
    for item in spec.split(", "):
        name, dtype = item.split()
        required = dtype.endswith("!")
        fields.append(T.StructField(name, _TYPE_NAMES[dtype.rstrip("!")], not required))
    return T.StructType(fields)


_VALIDITY = "StartDate date!, EndDate date, IsCurrent boolean"

# Operational tables (third normal form) and the audit log.
OPERATIONAL_TABLES = {
    "Customers": _schema("CustomerID string!, Gender string!, IsSeniorCitizen boolean!, "
                         "HasPartner boolean!, HasDependents boolean!"),
    "Contracts": _schema("ContractID bigint!, ContractType string!"),
    "PaymentMethods": _schema("PaymentMethodID bigint!, PaymentMethodName string!"),
    "Accounts": _schema("CustomerID string!, Tenure int!, ContractID bigint, "
                        "PaymentMethodID bigint, PaperlessBilling boolean!, "
                        "MonthlyCharges decimal(10,2)!, TotalCharges decimal(10,2), "
                        "Churn boolean!"),
    "CustomerServices": _schema("CustomerID string!, PhoneService boolean!, "
                                "MultipleLines boolean!, InternetService string!, "
                                "OnlineSecurity boolean!, OnlineBackup boolean!, "
                                "DeviceProtection boolean!, TechSupport boolean!"),
    "EntertainmentServices": _schema("CustomerID string!, StreamingTV boolean!, "
                                     "StreamingMovies boolean!"),
    "CustomerAudit": _schema("AuditID bigint!, CustomerID string!, Gender string, "
                             "IsSeniorCitizen boolean, HasPartner boolean, "
                             "HasDependents boolean, Action string!, "
                             "ChangedAt timestamp_ntz!"),
}

# Star schema: four dimensions with validity columns, the calendar and the fact.
WAREHOUSE_TABLES = {
    "DimCustomer": _schema("CustomerKey bigint!, CustomerID string!, Gender string, "
                           "IsSeniorCitizen boolean, HasPartner boolean, "
                           "HasDependents boolean, StartDate date!, EndDate date, "
                           "IsCurrent boolean!"),
    "DimContract": _schema("ContractKey bigint!, ContractID bigint, ContractType string, "
                           "PaperlessBilling boolean, " + _VALIDITY),
    "DimPaymentMethod": _schema("PaymentMethodKey bigint!, PaymentMethodID bigint, "
                                "PaymentMethodName string, " + _VALIDITY),
    "DimServices": _schema("ServiceKey bigint!, CustomerID string!, InternetService string, "
                           "OnlineSecurity boolean, OnlineBackup boolean, "
                           "DeviceProtection boolean, PhoneService boolean, "
                           "MultipleLines boolean, TechSupport boolean, StreamingTV boolean, "
                           "StreamingMovies boolean, StartDate date!, EndDate date, "
                           "IsCurrent boolean!"),
    "DimTime": _schema("TimeKey int!, FullDate date!, Day int!, Month int!, Year int!, "
                       "Quarter int!, WeekOfYear int!, MonthName string!, DayName string!, "
                       "IsWeekend boolean!"),
    "FactCustomerChurn": _schema("FactID bigint!, CustomerKey bigint, ServiceKey bigint, "
                                 "ContractKey bigint, TimeKey int, PaymentMethodKey bigint, "
                                 "TenureMonths int, MonthlyCharges decimal(10,2), "
                                 "TotalCharges decimal(10,2), ChurnFlag boolean"),
}

# Creation order: parents before the tables that reference them.
OPERATIONAL_ORDER = ["Customers", "Contracts", "PaymentMethods", "Accounts",
                     "CustomerServices", "EntertainmentServices", "CustomerAudit"]
WAREHOUSE_ORDER = ["DimCustomer", "DimContract", "DimPaymentMethod", "DimServices",
                   "DimTime", "FactCustomerChurn"]

# Text length limits of the operational schema, in characters.
TEXT_LIMITS = {
    ("Customers", "CustomerID"): 255, ("Customers", "Gender"): 1,
    ("Contracts", "ContractType"): 50, ("PaymentMethods", "PaymentMethodName"): 100,
    ("Accounts", "CustomerID"): 255, ("CustomerServices", "CustomerID"): 255,
    ("CustomerServices", "InternetService"): 50, ("EntertainmentServices", "CustomerID"): 255,
}
# decimal(10,2) money columns must lie strictly inside this bound.
MONEY_BOUND = 100_000_000
