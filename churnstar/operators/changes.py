"""Change feeds for Customers and Accounts: audits, deletes, merges and a type 2
history.

Changes to one customer apply in (changed_at, change_id) order.  Sequential
state per customer (whether it exists, its current values, its version) is
derived with the scans of ``operators.keys``, which split a busy customer
across range partitions instead of sending all its changes to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar.functions import strip_text
from churnstar.operators.keys import dense_keys, last_before, ordered_scan

CUSTOMER_VALUES = ["Gender", "IsSeniorCitizen", "HasPartner", "HasDependents"]
ACCOUNT_VALUES = ["Tenure", "MonthlyCharges", "TotalCharges"]
AUDIT_COLUMNS = ["AuditID", "change_id", "CustomerID", *CUSTOMER_VALUES, "Action", "ChangedAt"]
CHANGE_ORDER = ["changed_at", "change_id"]
# Statements apply in arrival-batch order and, within a batch, in change order,
# so the outcome does not depend on how several batches are grouped.
STATEMENT_ORDER = ["batch_id", *CHANGE_ORDER]
KNOWN_ACTIONS = ["UPDATE", "DELETE", "INSERT"]


def normalise_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries are exact copies), the action trimmed
    and upper-cased; unknown actions such as UPSERT are dropped."""
    action = F.upper(strip_text("action"))
    return (changes.withColumn("action", action)
            .where(F.col("action").isin(KNOWN_ACTIONS))
            .dropDuplicates(["change_id"]))


def changes_of(changes: DataFrame, action: str) -> DataFrame:
    return normalise_changes(changes).where(F.col("action") == action)


def _audit(rows: DataFrame, action: str, start: int = 1) -> DataFrame:
    keyed = dense_keys(rows, ["ChangedAt", "change_id"], "AuditID", start=start)
    return keyed.withColumn("Action", F.lit(action)).select(*AUDIT_COLUMNS)


def audit_updates(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply UPDATE changes of existing customers in order.

    Returns (audit rows, new Customers).  Each matched update logs the values
    just before it (the previous update's values, or the table's), even when it
    changes nothing.  The new table replaces each updated customer's values by
    its last update's values.
    """
    updates = (changes_of(changes, "UPDATE")
               .withColumnRenamed("customerID", "CustomerID")
               .join(customers.select("CustomerID"), "CustomerID", "left_semi"))
    values = F.struct(*CUSTOMER_VALUES)
    chained = last_before(updates.withColumn("_values", values), ["CustomerID"], CHANGE_ORDER,
                          "_values", "_before")
    base = customers.select("CustomerID", values.alias("_base"))
    audited = (chained.join(base, "CustomerID")
               .withColumn("_old", F.coalesce("_before", "_base"))
               .select("change_id", "CustomerID", *[F.col(f"_old.{c}").alias(c) for c in CUSTOMER_VALUES],
                       F.col("changed_at").alias("ChangedAt")))
    last = updates.groupBy("CustomerID").agg(
        F.max_by(values, F.struct(*CHANGE_ORDER)).alias("_last"))
    new_customers = (customers.join(last, "CustomerID", "left")
                     .select("CustomerID", *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}"))
                                             .otherwise(F.col(c)).alias(c)
                                             for c in CUSTOMER_VALUES]))
    return _audit(audited, "UPDATE"), new_customers


def effective_deletes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The first DELETE of each existing customer (later ones find nothing).  The
    minimum is combined map-side, so a customer with many deletes is cheap."""
    deletes = (changes_of(changes, "DELETE")
               .withColumnRenamed("customerID", "CustomerID")
               .join(customers.select("CustomerID"), "CustomerID", "left_semi"))
    return deletes.groupBy("CustomerID").agg(
        F.min(F.struct(*CHANGE_ORDER)).alias("_first")).select(
        "CustomerID", F.col("_first.changed_at").alias("changed_at"),
        F.col("_first.change_id").alias("change_id"))


def audit_deletes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One DELETE audit row per removed customer, holding its values."""
    removed = effective_deletes(customers, changes).join(customers, "CustomerID").select(
        "change_id", "CustomerID", *CUSTOMER_VALUES, F.col("changed_at").alias("ChangedAt"))
    return _audit(removed, "DELETE")


def cascade_delete(tables: dict[str, DataFrame], deleted_ids: DataFrame,
                   key: str = "CustomerID") -> dict[str, DataFrame]:
    """Remove the deleted customers from every table keyed by customer."""
    ids = deleted_ids.select(key).distinct()
    return {name: df.join(ids, key, "left_anti") for name, df in tables.items()}


def audit_all_rows(customers: DataFrame, as_of: datetime, start: int = 1) -> DataFrame:
    """DELETE audit rows for every customer, as a full reload logs them:
    AuditID from ``start`` in CustomerID order, ChangedAt the clock value."""
    keyed = dense_keys(customers, ["CustomerID"], "AuditID", start=start)
    return keyed.select("AuditID", "CustomerID", *CUSTOMER_VALUES, F.lit("DELETE").alias("Action"),
                        F.lit(as_of).cast("timestamp_ntz").alias("ChangedAt"))


def states_before(base: DataFrame, changes: DataFrame, values: list[str] = CUSTOMER_VALUES,
                 order: list[str] = CHANGE_ORDER) -> DataFrame:
    """Per change: whether the customer existed just before it (``_exists``), its values
    then (``_current``) and the values that the change sets, if any (``_sets``).

    ``base`` holds the current rows (CustomerID and the values) before the feed.
    Existence after an INSERT is true and after a DELETE false; values are set
    by updates of existing customers and inserts of absent ones.
    """
    extra = [c for c in order if c not in ("change_id", "changed_at")]
    events = (normalise_changes(changes).withColumnRenamed("customerID", "CustomerID")
              .select("change_id", "CustomerID", "action", "changed_at", *extra, *values))
    marks = base.select("CustomerID", F.lit(True).alias("_initially"),
                        F.struct(*values).alias("_base"))
    exists_after = (F.when(F.col("action") == "INSERT", True)
                    .when(F.col("action") == "DELETE", False))
    ev = last_before(events.withColumn("_exists_after", exists_after), ["CustomerID"],
                     order, "_exists_after", "_exists_prior")
    ev = ev.join(marks, "CustomerID", "left").withColumn(
        "_exists", F.coalesce("_exists_prior", "_initially", F.lit(False)))
    sets = (((F.col("action") == "UPDATE") & F.col("_exists"))
            | ((F.col("action") == "INSERT") & ~F.col("_exists")))
    ev = ev.withColumn("_sets", F.when(sets, F.struct(*values)))
    ev = last_before(ev, ["CustomerID"], order, "_sets", "_set_prior")
    return ev.withColumn("_current", F.coalesce("_set_prior", "_base"))


def upsert(base: DataFrame, changes: DataFrame, values: list[str],
           order: list[str] = CHANGE_ORDER, last_change: str | None = None) -> DataFrame:
    """``base`` (keyed by CustomerID) after every change in ``order``: updates
    change the values of existing rows, deletes remove rows, inserts add absent
    ones.  Columns of ``base`` other than the values are kept (null on inserted
    rows).  ``last_change`` names a column for the id of the last change applied to
    a row; if ``base`` has it, rows that no change touches keep their id, else it is null."""
    ev = states_before(base, changes, values, order)
    final = ev.groupBy("CustomerID").agg(
        F.max_by(F.col("_sets"), F.when(F.col("_sets").isNotNull(), F.struct(*order)))
        .alias("_last_set"),
        F.max_by("change_id", F.when(F.col("_sets").isNotNull(), F.struct(*order))).alias("_last_change"),
        F.max_by(F.col("action"), F.when(F.col("action") != "UPDATE", F.struct(*order)))
        .alias("_last_membership"))
    merged = base.withColumn("_initially", F.lit(True)).join(final, "CustomerID", "full")
    alive = F.when(F.col("_last_membership").isNotNull(), F.col("_last_membership") == "INSERT") \
        .otherwise(F.coalesce(F.col("_initially"), F.lit(False)))
    return merged.where(alive).select(*[
        F.when(F.col("_last_set").isNotNull(), F.col(f"_last_set.{c}")).otherwise(F.col(c)).alias(c)
        if c in values else F.col(c) for c in base.columns if c != last_change],
        *([F.coalesce("_last_change", last_change if last_change in base.columns else F.lit(None)).alias(last_change)]
          if last_change else []))


def upsert_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The Customers table after every change in order."""
    return upsert(customers.select("CustomerID", *CUSTOMER_VALUES), changes, CUSTOMER_VALUES)


def statement_audit(customers: DataFrame, changes: DataFrame, start: int = 1,
                    order: list[str] = CHANGE_ORDER) -> DataFrame:
    """Audit rows for a set of changes applied in ``order``: every UPDATE or
    DELETE that finds its customer logs the values just before it; AuditIDs
    follow the same order."""
    ev = states_before(customers.select("CustomerID", *CUSTOMER_VALUES), changes,
                      CUSTOMER_VALUES, order)
    hits = ev.where(F.col("action").isin("UPDATE", "DELETE") & F.col("_exists"))
    rows = hits.select(*order, "CustomerID",
                       *[F.col(f"_current.{c}").alias(c) for c in CUSTOMER_VALUES],
                       F.col("changed_at").alias("ChangedAt"), F.col("action").alias("Action"))
    keyed = dense_keys(rows, order, "AuditID", start=start)
    return keyed.select(*AUDIT_COLUMNS)


def open_history(customers: DataFrame, start: datetime, values: Sequence[str] = CUSTOMER_VALUES) -> DataFrame:
    """Every customer opens version 1 of its ``values`` at ``start``."""
    return customers.select("CustomerID", F.lit(1).alias("version"), *values,
                            F.lit(start).cast("timestamp_ntz").alias("valid_from"),
                            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                            F.lit(True).alias("IsCurrent"))


def merge_history(history: DataFrame, changes: DataFrame, values: Sequence[str] = CUSTOMER_VALUES) -> DataFrame:
    """Merge a change feed into a type 2 history of ``values``.

    An UPDATE of a current customer whose values differ (null equals null)
    closes the current version at changed_at and opens the next; a DELETE
    closes it; an INSERT of a customer without a current version opens the next
    one.  Closed versions are carried over unchanged.
    """
    current = history.where(F.col("IsCurrent"))
    closed = history.where(~F.col("IsCurrent"))
    ev = states_before(current, changes, list(values))
    new_values = F.struct(*values)
    opens = (((F.col("action") == "INSERT") & ~F.col("_exists"))
             | ((F.col("action") == "UPDATE") & F.col("_exists")
                & ~new_values.eqNullSafe(F.col("_current"))))
    closes = ((opens & (F.col("action") == "UPDATE"))
              | ((F.col("action") == "DELETE") & F.col("_exists")))
    ev = ev.withColumns({"_opens": opens.cast("long"),
                         "_close_at": F.when(closes, F.col("changed_at"))})
    # One pass gives version numbers (the openings before each change) and the
    # end of each version (the first closing change after the one opening it).
    ev = ordered_scan(ev, ["CustomerID"], CHANGE_ORDER,
                      [("sum_before", "_opens", "_opens_before"),
                       ("first_after", "_close_at", "_next_close")])
    last_version = history.groupBy("CustomerID").agg(F.max("version").alias("_last_version"))
    ev = ev.join(last_version, "CustomerID", "left")
    opened = ev.where(F.col("_opens") == 1).select(
        "CustomerID",
        (F.coalesce("_last_version", F.lit(0)) + F.col("_opens_before") + 1).cast("int").alias("version"),
        *values, F.col("changed_at").alias("valid_from"),
        F.col("_next_close").alias("valid_to"))
    first_close = ev.groupBy("CustomerID").agg(F.min("_close_at").alias("_first_close"))
    still = (current.join(first_close, "CustomerID", "left")
             .withColumn("valid_to", F.coalesce("valid_to", "_first_close")))
    columns = ["CustomerID", "version", *values, "valid_from", "valid_to"]
    reopened = still.select(*columns)
    versions = reopened.unionByName(opened).withColumn("IsCurrent", F.col("valid_to").isNull())
    return closed.select(*versions.columns).unionByName(versions)


def as_of_versions(requests: DataFrame, history: DataFrame, key: str = "customerID",
                   time: str = "requested_at") -> DataFrame:
    """For each request, the history version valid at its time (valid_from <= t <
    valid_to), or null.

    Requests and versions are merged into one time line per customer; each
    request takes the latest version that started at or before it.  No request
    is paired with more than that one version, however many a customer has.
    """
    versions = history.select(
        F.col("CustomerID").alias(key), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
        F.col("version").cast("long").alias("_seq"), F.lit(None).cast("long").alias("request_id"),
        F.struct("version", "Gender", "valid_to").alias("_version"))
    asks = requests.select(key, F.col(time).alias("_t"), F.lit(1).alias("_kind"),
                           F.col("request_id").alias("_seq"), "request_id",
                           F.lit(None).cast(versions.schema["_version"].dataType).alias("_version"))
    timeline = versions.unionByName(asks)
    # Versions opened at the same instant follow their version numbers, so the
    # later one (a zero-length version precedes it) is the one found.
    found = last_before(timeline, [key], ["_t", "_kind", "_seq"], "_version", "_valid")
    hit = F.col("_valid").isNotNull() & (F.col("_valid.valid_to").isNull()
                                         | (F.col("_t") < F.col("_valid.valid_to")))
    return found.where(F.col("_kind") == 1).select(
        "request_id", key, F.when(hit, F.col("_valid.version")).alias("version"),
        F.when(hit, F.col("_valid.Gender")).alias("Gender"))


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add defaults only for absent columns; a present column, nulls included, is kept."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def new_dimension_rows(dim: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Dimension rows for inserted customers the dimension lacks: the first insert
    per id, validity defaults filled, keys continuing after the largest key."""
    inserts = (changes_of(changes, "INSERT").withColumnRenamed("customerID", "CustomerID")
               .join(dim.select("CustomerID"), "CustomerID", "left_anti"))
    firsts = inserts.groupBy("CustomerID").agg(
        F.min(F.struct(*CHANGE_ORDER, *CUSTOMER_VALUES)).alias("_f")).select(
        "CustomerID", "_f.*")
    top = dim.agg(F.max("CustomerKey")).first()[0] or 0
    keyed = dense_keys(firsts, CHANGE_ORDER, "CustomerKey", start=top + 1)
    rows = apply_defaults(keyed.select("CustomerKey", "CustomerID", *CUSTOMER_VALUES), {
        "StartDate": F.lit(as_of).cast("date"), "EndDate": F.lit(None).cast("date"),
        "IsCurrent": F.lit(True)})
    return rows.select(*dim.columns)


def charge_violation(tenure: str = "Tenure", monthly: str = "MonthlyCharges",
                     total: str = "TotalCharges") -> Column:
    """The first broken charge rule, or null: total below the monthly charge on an
    active account, then a negative monthly charge.  Nulls pass."""
    rule1 = (F.col(total) < F.col(monthly)) & (F.col(tenure) > 0)
    rule2 = F.col(monthly) < 0
    return (F.when(F.coalesce(rule1, F.lit(False)), F.lit("total_below_monthly"))
            .when(F.coalesce(rule2, F.lit(False)), F.lit("negative_monthly")))


def guard_batches(changes: DataFrame, batch: str = "batch_id",
                  actions: Sequence[str] = ("UPDATE", "INSERT")) -> DataFrame:
    """Per batch: rows checked, whether it is accepted and the rule that refused it
    (total_below_monthly reported before negative_monthly)."""
    rows = normalise_changes(changes).where(F.col("action").isin(list(actions)))
    rule = charge_violation()
    stats = rows.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rule == "total_below_monthly").alias("_r1"),
        F.count_if(rule.isNotNull()).alias("_bad"))
    return stats.select(
        batch, "rows", (F.col("_bad") == 0).alias("accepted"),
        F.when(F.col("_r1") > 0, "total_below_monthly")
        .when(F.col("_bad") > 0, "negative_monthly").alias("failed_rule"))
