"""Load the next full extract by writing only the customers that differ from the loaded ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar.operators import changes as ch
from churnstar.operators import history
from churnstar.operators.keys import dense_keys
from churnstar.plans import jobs, keyed
from churnstar.plans.changes import ACCOUNTS, CUSTOMERS, HISTORY_START, feed
from churnstar.plans.jobs import op
from churnstar.plans.store import TableStore
from churnstar.plans.warehouse import operational_tables
from churnstar.session import reliable_checkpoint, scratch_folder

AUDIT = op("CustomerAudit")
ACCOUNT_FIELDS = [*ch.ACCOUNT_VALUES, "Churn"]


def extract_differences(loaded: DataFrame, extract: DataFrame, columns: list[str]) -> DataFrame:
    """CustomerIDs that are ``new``, ``gone`` or ``changed`` in the extract, with the columns that differ (nulls are equal)."""
    old, new = (rows.select("CustomerID", F.struct(*columns).alias(name)) for rows, name in ((loaded, "old"), (extract, "new")))
    both = old.join(new, "CustomerID", "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.size(differing) > 0, "changed")
    nothing = F.array().cast("array<string>")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "CustomerID", "change", F.when(F.col("change") == "changed", differing).otherwise(nothing).alias("changed_columns"))


def reload_differences(store: TableStore, customers: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Bring the stored Customers and Accounts up to the extract and return what differed.

    Only parts that hold a differing customer are rewritten, and there only its rows change.  An account keeps its contract,
    payment method and billing; a new one has none.  The old row of each customer that is gone or changed in Customers is
    logged.  Tables and log are published together, so a second run on the same extract finds and writes nothing.
    """
    columns = [*ch.CUSTOMER_VALUES, *ACCOUNT_FIELDS]
    loaded = store.read(CUSTOMERS)
    found = reliable_checkpoint(extract_differences(
        loaded.join(store.read(ACCOUNTS).select("CustomerID", *ACCOUNT_FIELDS), "CustomerID"),
        customers.join(accounts.select("CustomerID", *ACCOUNT_FIELDS), "CustomerID"), columns))
    touched, ids = keyed.touched_parts(found), found.select("CustomerID")
    if not touched:
        return found

    def replace(extract: DataFrame):
        def merge(old: DataFrame) -> DataFrame:
            kept = [c for c in old.columns if c not in extract.columns]
            new = extract.join(ids, "CustomerID", "left_semi").join(old.select("CustomerID", *kept), "CustomerID", "left")
            return old.join(ids, "CustomerID", "left_anti").unionByName(new)
        return merge

    in_customers = F.exists("changed_columns", lambda c: c.isin(ch.CUSTOMER_VALUES))
    logged = found.where((F.col("change") == "gone") | in_customers).join(loaded, "CustomerID").select(
        "CustomerID", *ch.CUSTOMER_VALUES, F.when(F.col("change") == "gone", "DELETE").otherwise("UPDATE").alias("Action"),
        F.lit(as_of).cast("timestamp_ntz").alias("ChangedAt"))
    log = dense_keys(logged, ["CustomerID"], "AuditID", start=jobs.next_audit_id(store))
    store.publish(keyed.merge_keyed(store, CUSTOMERS, touched, replace(customers))
                  | keyed.merge_keyed(store, ACCOUNTS, touched, replace(accounts.select("CustomerID", *ACCOUNT_FIELDS)))
                  | {AUDIT: store.append(AUDIT, log.select("AuditID", *logged.columns))})
    return found


def loaded_store(spark: SparkSession, tables: dict[str, DataFrame]) -> TableStore:
    """A store with Customers and Accounts as first loaded."""
    store = TableStore(spark, scratch_folder(spark, "incremental"))
    store.publish({name: keyed.write_keyed(store, name, tables[name.rpartition("/")[2]]) for name in (CUSTOMERS, ACCOUNTS)})
    return store


def next_extract(tables: dict[str, DataFrame], changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers and Accounts as the next full extract would hold them after all changes."""
    customers = ch.merge_history(ch.open_history(tables["Customers"], HISTORY_START), changes).where("IsCurrent")
    accounts = history.account_history(tables["Accounts"], changes, HISTORY_START).where("IsCurrent")
    return (reliable_checkpoint(customers.select("CustomerID", *ch.CUSTOMER_VALUES)),
            reliable_checkpoint(accounts.select("CustomerID", *ACCOUNT_FIELDS)))


def incremental_reload(spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """What differs between the loaded tables and the next extract, after writing just that."""
    tables = operational_tables(spark, folder)
    return reload_differences(loaded_store(spark, tables), *next_extract(tables, feed(spark, folder)), as_of)
