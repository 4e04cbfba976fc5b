"""Jobs over the customer change feed and the scoring request log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.plans import jobs, keyed, sql_parts
from churnstar.operators import changes as ch
from churnstar.operators import analytics, normalise, warehouse
from churnstar.operators.checks import charge_violations
from churnstar.plans.jobs import op, wh
from churnstar.plans.requests import requests
from churnstar.plans.store import TableStore, Version
from churnstar.plans.warehouse import build_customers, clean_lines, operational_tables
from churnstar.session import reliable_checkpoint, scratch_folder
from churnstar.sources.snapshot import read_snapshot
from churnstar.sources.tables import read_table

HISTORY_START = datetime(2024, 1, 1)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_changes")


CHILDREN = ["Accounts", "CustomerServices", "EntertainmentServices"]


def _load_customer_tables(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A fresh store holding Customers and its child tables as the extract gives them."""
    store = TableStore(spark, scratch_folder(spark, label))
    tables = operational_tables(spark, folder)
    store.publish({op(n): store.write(op(n), tables[n], spec.OPERATIONAL_TABLES[n])
                   for n in ["Customers", *CHILDREN]})
    return store


def _delete_customers(store: TableStore, changes: DataFrame) -> dict[str, Version]:
    """New versions of the four tables without the customers that the feed deletes."""
    kept = ch.cascade_delete({n: store.read(op(n)) for n in ["Customers", *CHILDREN]},
                             ch.changes_of(changes, "DELETE").withColumnRenamed("customerID", "CustomerID"))
    return {op(n): store.write(op(n), df, spec.OPERATIONAL_TABLES[n]) for n, df in kept.items()}


def audit_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's updates to Customers and append each old row to the audit log,
    published together; the rows logged."""
    store = TableStore(spark, scratch_folder(spark, "updated-customers"))
    audit, updated = ch.audit_updates(build_customers(spark, folder), feed(spark, folder))
    store.publish({op("Customers"): store.write(op("Customers"), updated, spec.OPERATIONAL_TABLES["Customers"]),
                   op("CustomerAudit"): store.append(op("CustomerAudit"), audit)})
    return store.read_newest_part(op("CustomerAudit"))


def audit_customer_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove deleted customers from Customers and its child tables and append their old
    rows to the audit log, published together; the rows logged."""
    store = _load_customer_tables(spark, folder, "deleted-customers")
    audit = ch.audit_deletes(store.read(op("Customers")), feed(spark, folder))
    store.publish(_delete_customers(store, feed(spark, folder))
                  | {op("CustomerAudit"): store.append(op("CustomerAudit"), audit)})
    return store.read_newest_part(op("CustomerAudit"))


def cascade_delete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the feed's deleted customers from Customers and its three child tables; rows
    before, deleted and after per table."""
    store = _load_customer_tables(spark, folder, "cascade")
    before = {n: e["row_count"] for n, e in store.manifest().items()}
    after = _delete_customers(store, feed(spark, folder))
    store.publish(after)
    return spark.createDataFrame(
        [(n.rpartition("/")[2], before[n], before[n] - v.row_count, v.row_count) for n, v in after.items()],
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def reload_with_audit_log(spark: SparkSession, folder: str,
                          as_of: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """Apply the change feed to the loaded customers, then reload the extract; the whole
    audit log.

    Each update or deletion logs the customer as it was before.  The reload removes every
    customer still present and logs it as deleted at ``as_of``, without a change id, even
    though the extract brings it back.  Tables and log are published together, and the log
    is only appended to.
    """
    store, log = TableStore(spark, scratch_folder(spark, "reload")), op("CustomerAudit")
    raw, changes = read_snapshot(spark, folder), feed(spark, folder)
    jobs.load_operational(store, raw)
    customers = store.read(op("Customers"))
    logged = store.append(log, ch.statement_audit(customers, changes))
    deleted = spark.read.parquet(logged.path).where("Action = 'DELETE'")
    tables = {"Customers": ch.upsert_customers(customers, changes)} | ch.cascade_delete(
        {n: store.read(op(n)) for n in CHILDREN}, deleted)
    store.publish({log: logged} | {op(n): store.write(op(n), df, spec.OPERATIONAL_TABLES[n])
                                   for n, df in tables.items()})
    removed = ch.audit_all_rows(store.read(op("Customers")), as_of, jobs.next_audit_id(store)).withColumn(
        "change_id", F.lit(None).cast("long"))
    store.publish(jobs.write_operational(store, jobs.normalise_with_quarantine(raw))
                  | {log: store.append(log, removed.select(*ch.AUDIT_COLUMNS))})
    return store.read(log)


CUSTOMERS, ACCOUNTS, HISTORY = op("Customers"), op("Accounts"), op("CustomerHistory")
WRITE_LOG = op("AccountWrites")


def merge_customer_changes(store: TableStore, changes: DataFrame) -> None:
    """Apply changes to the stored Customers, each row keeping the id of its last change."""
    changes = ch.normalise_changes(changes)
    store.publish(keyed.merge_keyed(
        store, CUSTOMERS, keyed.touched_parts(changes, "customerID"),
        lambda old: ch.upsert(old, changes, ch.CUSTOMER_VALUES, last_change="last_change_id")))


def merge_customer_history(store: TableStore, changes: DataFrame) -> None:
    """Close and open versions in the stored history as the changes say.  They must follow those merged before."""
    changes = ch.normalise_changes(changes)
    store.publish(keyed.merge_keyed(store, HISTORY, keyed.touched_parts(changes, "customerID"),
                                    lambda old: ch.merge_history(old, changes)))


def write_accounts_guarded(store: TableStore, changes: DataFrame) -> DataFrame:
    """Apply each batch of changes to the stored Accounts as one statement, or refuse it whole.

    A batch with a row that breaks a charge rule changes nothing.  Updates of the others set tenure and charges of accounts
    that exist; an INSERT is checked, but brings no contract or billing and so no account.  Tables and the verdicts, which
    are returned, are published together.
    """
    changes = ch.normalise_changes(changes)
    verdicts = reliable_checkpoint(ch.guard_batches(changes))
    accepted = changes.where("action = 'UPDATE'").join(verdicts.where("accepted").select("batch_id"), "batch_id", "left_semi")
    accepted = reliable_checkpoint(accepted.select("change_id", "customerID", "action", *ch.STATEMENT_ORDER[:2], *ch.ACCOUNT_VALUES))
    merged = keyed.merge_keyed(store, ACCOUNTS, keyed.touched_parts(accepted, "customerID"),
                               lambda old: ch.upsert(old, accepted, ch.ACCOUNT_VALUES, ch.STATEMENT_ORDER))
    store.publish(merged | {WRITE_LOG: store.append(WRITE_LOG, verdicts)})
    return store.read_newest_part(WRITE_LOG)


def upsert_customers_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored Customers after every change in order, with the last change applied to each."""
    store = TableStore(spark, scratch_folder(spark, "merged-customers"))
    loaded = build_customers(spark, folder).withColumn("last_change_id", F.lit(None).cast("long"))
    store.publish({CUSTOMERS: keyed.write_keyed(store, CUSTOMERS, loaded)})
    merge_customer_changes(store, feed(spark, folder))
    return store.read(CUSTOMERS)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of all customers."""
    return ch.merge_history(ch.open_history(build_customers(spark, folder), HISTORY_START), feed(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The stored type 2 history after the change feed has been merged into it."""
    store = TableStore(spark, scratch_folder(spark, "customer-history"))
    opened = ch.open_history(build_customers(spark, folder), HISTORY_START)
    store.publish({HISTORY: keyed.write_keyed(store, HISTORY, opened)})
    merge_customer_history(store, feed(spark, folder))
    return store.read(HISTORY)


def customer_as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    asks = requests(spark, folder, ["request_id", "customerID", "requested_at"], named_only=True)
    return ch.as_of_versions(asks, customer_history(spark, folder))


def new_customer_dimension_rows(spark: SparkSession, folder: str,
                                as_of: date = spec.DEFAULT_LOAD_DATE) -> DataFrame:
    dim = warehouse.dim_customer(build_customers(spark, folder), as_of)
    store = TableStore(spark, scratch_folder(spark, "new-dimension-rows"))
    store.publish({wh("DimCustomer"): store.write(wh("DimCustomer"), dim, spec.WAREHOUSE_TABLES["DimCustomer"])})
    added = ch.new_dimension_rows(store.read(wh("DimCustomer")), feed(spark, folder), as_of)
    store.publish({wh("DimCustomer"): store.append(wh("DimCustomer"), added, spec.WAREHOUSE_TABLES["DimCustomer"])})
    return store.read_newest_part(wh("DimCustomer"))


def guarded_account_write(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each batch of changes, after the accepted ones were written to Accounts."""
    store = TableStore(spark, scratch_folder(spark, "guarded-accounts"))
    store.publish({ACCOUNTS: keyed.write_keyed(store, ACCOUNTS, operational_tables(spark, folder)["Accounts"])})
    return write_accounts_guarded(store, feed(spark, folder))


def validate_charges(spark: SparkSession, folder: str) -> DataFrame:
    lines = clean_lines(spark, folder)
    return charge_violations(lines.select(F.col("customerID").alias("CustomerID"), F.col("tenure").alias("Tenure"),
                                          *[normalise.to_money(c).alias(c) for c in ("MonthlyCharges", "TotalCharges")]))


def orphan_customer_references(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and changes naming a customer the extract does not hold.

    Children are counted per customer first, so a busy customer reaches the
    anti join as one row."""
    parents = read_snapshot(spark, folder).select(F.col("customerID")).distinct()
    asks = (requests(spark, folder, ["request_id", "customerID"], named_only=True)
            .groupBy("customerID").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("relation", F.lit("scoring_requests")))
    touched = (ch.normalise_changes(feed(spark, folder))
               .where(F.col("action").isin("UPDATE", "DELETE"))
               .groupBy("customerID").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("relation", F.lit("customer_changes")))
    children = asks.unionByName(touched)
    return children.join(parents, "customerID", "left_anti").select("relation", "customerID", "rows")


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How late scoring requests and changes reach the logs, per event day: the
    basis for the streams' watermark delays.  Repeated ids count once."""
    asks = analytics.late_arrivals(
        requests(spark, folder, ["request_id", "requested_at", "received_at"]),
        "scoring_requests", "requested_at", "received_at")
    changed = analytics.late_arrivals(feed(spark, folder).dropDuplicates(["change_id"]),
                                      "customer_changes", "changed_at", "arrived_at")
    return asks.unionByName(changed)


# Reference SQL: what each job returns, stated over the input tables.

_UPDATES = f"""{sql_parts.OPERATIONAL}, {sql_parts.CHANGES},
updates AS (
  SELECT c.* FROM changes c WHERE action = 'UPDATE'
  AND customerID IN (SELECT CustomerID FROM customers))"""

AUDIT_CUSTOMER_UPDATES_SQL = f"""WITH {_UPDATES},
chained AS (
  SELECT u.change_id, u.customerID AS CustomerID, u.changed_at,
    lag(row(u.Gender, u.IsSeniorCitizen, u.HasPartner, u.HasDependents))
      OVER (PARTITION BY u.customerID ORDER BY u.changed_at, u.change_id) AS prev,
    row(k.Gender, k.IsSeniorCitizen, k.HasPartner, k.HasDependents) AS base
  FROM updates u JOIN customers k ON u.customerID = k.CustomerID),
old AS (SELECT change_id, CustomerID, changed_at, coalesce(prev, base) AS o FROM chained)
SELECT row_number() OVER (ORDER BY changed_at, change_id) AS AuditID, change_id, CustomerID,
       o[1] AS Gender, o[2] AS IsSeniorCitizen, o[3] AS HasPartner, o[4] AS HasDependents,
       'UPDATE' AS Action, changed_at AS ChangedAt
FROM old"""

AUDIT_CUSTOMER_DELETES_SQL = f"""WITH {sql_parts.OPERATIONAL}, {sql_parts.CHANGES},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS rn
    FROM changes WHERE action = 'DELETE' AND customerID IN (SELECT CustomerID FROM customers))
  WHERE rn = 1)
SELECT row_number() OVER (ORDER BY f.changed_at, f.change_id) AS AuditID, f.change_id,
       k.CustomerID, k.Gender, k.IsSeniorCitizen, k.HasPartner, k.HasDependents,
       'DELETE' AS Action, f.changed_at AS ChangedAt
FROM firsts f JOIN customers k ON f.customerID = k.CustomerID"""

CASCADE_DELETE_CUSTOMERS_SQL = f"""WITH {sql_parts.OPERATIONAL}, {sql_parts.CHANGES},
gone AS (SELECT DISTINCT customerID AS CustomerID FROM changes WHERE action = 'DELETE'),
t AS (
  SELECT 'Customers' AS table_name, CustomerID FROM customers UNION ALL
  SELECT 'Accounts', CustomerID FROM accounts UNION ALL
  SELECT 'CustomerServices', CustomerID FROM services UNION ALL
  SELECT 'EntertainmentServices', CustomerID FROM entertainment)
SELECT table_name, count(*) AS rows_before,
       count_if(CustomerID IN (SELECT CustomerID FROM gone)) AS rows_deleted,
       count(*) - count_if(CustomerID IN (SELECT CustomerID FROM gone)) AS rows_after
FROM t GROUP BY table_name"""

GUARDED_ACCOUNT_WRITE_SQL = f"""WITH {sql_parts.CHANGES},
r AS (
  SELECT batch_id,
    CASE WHEN TotalCharges < MonthlyCharges AND Tenure > 0 THEN 'total_below_monthly'
         WHEN MonthlyCharges < 0 THEN 'negative_monthly' END AS rule
  FROM changes WHERE action IN ('UPDATE', 'INSERT'))
SELECT batch_id, count(*) AS rows, count(rule) = 0 AS accepted,
  CASE WHEN count_if(rule = 'total_below_monthly') > 0 THEN 'total_below_monthly'
       WHEN count(rule) > 0 THEN 'negative_monthly' END AS failed_rule
FROM r GROUP BY batch_id"""

VALIDATE_CHARGES_SQL = f"""WITH {sql_parts.OPERATIONAL}
SELECT CustomerID,
  CASE WHEN TotalCharges < MonthlyCharges AND Tenure > 0 THEN 'total_below_monthly'
       ELSE 'negative_monthly' END AS rule
FROM accounts
WHERE coalesce(TotalCharges < MonthlyCharges AND Tenure > 0, false)
   OR coalesce(MonthlyCharges < 0, false)"""

ORPHAN_CUSTOMER_REFERENCES_SQL = f"""WITH {sql_parts.CHANGES}, {sql_parts.REQUESTS}
SELECT 'scoring_requests' AS relation, customerID, count(*) AS rows FROM requests
WHERE customerID IS NOT NULL AND customerID NOT IN (SELECT customerID FROM churn_snapshot)
GROUP BY customerID
UNION ALL
SELECT 'customer_changes', customerID, count(*) FROM changes
WHERE action IN ('UPDATE', 'DELETE') AND customerID NOT IN (SELECT customerID FROM churn_snapshot)
GROUP BY customerID"""

NEW_CUSTOMER_DIMENSION_ROWS_SQL = f"""WITH {sql_parts.STAR}, {sql_parts.CHANGES},
ins AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS rn
    FROM changes WHERE action = 'INSERT'
      AND customerID NOT IN (SELECT CustomerID FROM dim_customer))
  WHERE rn = 1)
SELECT (SELECT max(CustomerKey) FROM dim_customer)
         + row_number() OVER (ORDER BY changed_at, change_id) AS CustomerKey,
       customerID AS CustomerID, Gender, IsSeniorCitizen, HasPartner, HasDependents,
       DATE '2024-07-01' AS StartDate, CAST(NULL AS DATE) AS EndDate, true AS IsCurrent
FROM ins"""

LATE_ARRIVALS_BY_DAY_SQL = f"""WITH {sql_parts.REQUESTS}, c AS (SELECT DISTINCT ON (change_id) * FROM customer_changes)
SELECT 'scoring_requests' AS relation, CAST(requested_at AS DATE) AS event_date, count(*) AS rows,
       count_if(epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late_rows,
       max(epoch_us(received_at) - epoch_us(requested_at)) / 1e6 / 3600.0 AS max_delay_hours
FROM requests GROUP BY 2
UNION ALL
SELECT 'customer_changes', CAST(changed_at AS DATE), count(*),
       count_if(epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000),
       max(epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6 / 3600.0
FROM c GROUP BY 2"""
