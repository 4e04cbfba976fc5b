"""Apply the customer change feed as a stream, one micro-batch at a time.

Each micro-batch is handled by ``foreachBatch`` as a set of statements (one per
``batch_id``): a statement with a row that breaks a charge rule is refused as a
whole; the accepted changes are applied in change order to Customers and
Accounts, and every UPDATE or DELETE that finds its customer logs the old row.
Spark keeps no state here: the tables in the store are the state, and the ids of
the changes seen are published with them, so a micro-batch replayed after a
restart, or a change delivered again, changes nothing (exactly once).  Rows of a
``batch_id`` that arrive in a later micro-batch are a statement of their own.

Customers and Accounts are kept in parts by customer.  A micro-batch reads and rewrites the parts
that its accepted changes touch, so its cost follows the changes, not the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnstar import spec
from churnstar.operators import changes as ch
from churnstar.plans import keyed
from churnstar.plans.jobs import next_audit_id
from churnstar.plans.store import TableStore
from churnstar.session import reliable_checkpoint

APPLIED = "operational/AppliedBatches"
CUSTOMERS = "operational/Customers"
ACCOUNTS = "operational/Accounts"
AUDIT = "operational/CustomerAudit"
SEEN = "operational/SeenChanges"


def apply_change_batch(store: TableStore, batch: DataFrame) -> None:
    """Apply one micro-batch of changes to the store (idempotent per change_id),
    statement by statement in ``STATEMENT_ORDER``.

    A statement of deletes alone has no charges to check and is accepted.  An INSERT
    adds the customer only: it names no contract, billing or churn values, which
    an account must have.
    """
    fresh = ch.normalise_changes(batch)
    if store.exists(SEEN):
        fresh = fresh.join(store.read(SEEN), "change_id", "left_anti")
    fresh = reliable_checkpoint(fresh)
    if fresh.isEmpty():
        return
    verdicts = reliable_checkpoint(
        fresh.select("batch_id").distinct().join(ch.guard_batches(fresh), "batch_id", "left").select(
            "batch_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("accepted", F.lit(True)).alias("accepted"), "failed_rule"))
    accepted = fresh.join(verdicts.where("accepted").select("batch_id"), "batch_id", "left_semi")
    touched = keyed.touched_parts(accepted, "customerID")
    start = next_audit_id(store)
    audit_rows = ch.statement_audit(store.read(CUSTOMERS, touched), accepted, start, ch.STATEMENT_ORDER)
    audit_rows = reliable_checkpoint(audit_rows)
    per_batch = (audit_rows.join(accepted.select("change_id", "batch_id"), "change_id")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("audit_rows")))
    log = (verdicts.join(per_batch, "batch_id", "left")
           .select("batch_id", "rows", "accepted", "failed_rule",
                   F.coalesce("audit_rows", F.lit(0)).cast("long").alias("audit_rows")))
    audit_schema = spec.OPERATIONAL_TABLES["CustomerAudit"]
    def new_customers(old: DataFrame) -> DataFrame:
        return ch.upsert(old, accepted, ch.CUSTOMER_VALUES, ch.STATEMENT_ORDER)

    def new_accounts(old: DataFrame) -> DataFrame:
        return ch.upsert(old, accepted.where("action != 'INSERT'"), ch.ACCOUNT_VALUES, ch.STATEMENT_ORDER)

    versions = keyed.merge_keyed(store, CUSTOMERS, touched, new_customers) | keyed.merge_keyed(
        store, ACCOUNTS, touched, new_accounts) | {
        AUDIT: store.append(AUDIT, audit_rows.select(*audit_schema.names), audit_schema),
        APPLIED: store.append(APPLIED, log),
        SEEN: store.append(SEEN, fresh.select("change_id")),
    }
    store.publish(versions)


def start_change_stream(spark: SparkSession, source: str, schema, store: TableStore,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream change files under ``source`` into the store's tables."""
    stream = spark.readStream.schema(schema).parquet(source)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _epoch: apply_change_batch(store, df)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
