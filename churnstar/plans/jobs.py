"""The load jobs: staging, the operational load, the warehouse load and the
daily refresh that chains them, publishing through a ``TableStore``.

Every job validates before it publishes; a failed check raises and leaves the
previously published tables current.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar import spec
from churnstar.operators import changes as ch
from churnstar.operators import checks, normalise, warehouse
from churnstar.operators.cleaning import clean_snapshot, strip_headers
from churnstar.plans.store import PATH_SEPARATOR, TableStore, Version
from churnstar.session import reliable_checkpoint

OPERATIONAL = ["Contracts", "PaymentMethods", "Customers", "Accounts", "CustomerServices",
               "EntertainmentServices"]
WAREHOUSE = ["DimCustomer", "DimContract", "DimPaymentMethod", "DimServices", "DimTime",
             "FactCustomerChurn"]


class RefusedWrite(RuntimeError):
    """A check failed; nothing was published."""


def op(name: str) -> str:
    return f"operational/{name}"


def wh(name: str) -> str:
    return f"warehouse/{name}"


# Creating tables

def ensure_tables(store: TableStore) -> dict[str, Version]:
    """Create every operational and warehouse table that is missing, empty and
    typed, in dependency order; existing tables are left as they are.  Running
    twice equals running once."""
    current = store.manifest()
    created = {}
    specs = ([(op(n), spec.OPERATIONAL_TABLES[n]) for n in spec.OPERATIONAL_ORDER]
             + [(wh(n), spec.WAREHOUSE_TABLES[n]) for n in spec.WAREHOUSE_ORDER])
    for name, schema in specs:
        if name not in current:
            created[name] = store.write(name, store.spark.createDataFrame([], schema))
    if created:
        store.publish(created)
    return created


def catalog(store: TableStore) -> DataFrame:
    """One row per published table column: namespace, table, position, column,
    type and the table's row count."""
    rows = []
    for name, entry in sorted(store.manifest().items()):
        namespace, _, table = name.rpartition("/")
        schema = store.read(name).schema
        for position, field in enumerate(schema.fields):
            rows.append((namespace, table, position, field.name, field.dataType.simpleString(),
                         int(entry["row_count"])))
    return store.spark.createDataFrame(
        rows, "namespace string, table_name string, position int, column_name string, "
              "data_type string, row_count bigint")


# Staging

def stage_raw(store: TableStore, raw: DataFrame) -> Version:
    """Copy the raw extract unchanged (names stripped of white space) into the
    staging table, replacing the previous copy.  The version carries the line
    count as read back."""
    version = store.write("Staging", strip_headers(raw).select(*spec.RAW_COLUMNS))
    store.publish({"Staging": version})
    return version


# Operational load

@dataclass
class OperationalLoad:
    tables: dict[str, DataFrame]
    quarantine: DataFrame


def normalise_with_quarantine(raw: DataFrame) -> OperationalLoad:
    """Clean the extract, keep each customer's first line, quarantine later lines
    and lines that break a rule, and build the six tables from the rest."""
    clean = clean_snapshot(raw)
    kept = normalise.kept_lines(clean)
    later = (clean.join(kept.select("source_order"), "source_order", "left_anti")
             .withColumn("broken_rules", F.array(F.lit("Customers.CustomerID:duplicate"))))
    checked = reliable_checkpoint(checks.with_rule_failures(kept))
    rejected = checked.where(F.size("broken_rules") > 0)
    loaded = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
    return OperationalLoad(normalise.build_operational(loaded), later.unionByName(rejected))


def load_operational(store: TableStore, raw: DataFrame, run_date: str = "") -> dict[str, Version]:
    """Replace the six operational tables and the quarantine together.

    Every Accounts lookup id is checked against its lookup before publishing."""
    load = normalise_with_quarantine(raw)
    versions = write_operational(store, load)
    store.publish(versions, run_date)
    return versions


def write_operational(store: TableStore, load: OperationalLoad) -> dict[str, Version]:
    tables = load.tables
    orphans = (checks.check_foreign_key(tables["Accounts"], tables["Contracts"], "ContractID")
               .unionByName(checks.check_foreign_key(tables["Accounts"], tables["PaymentMethods"],
                                                     "PaymentMethodID")))
    if checks.any_violation(orphans):
        raise RefusedWrite("an account names a lookup id that does not exist")
    versions = {op(n): store.write(op(n), tables[n], spec.OPERATIONAL_TABLES[n]) for n in OPERATIONAL}
    versions[op("Quarantine")] = store.write(op("Quarantine"), load.quarantine)
    return versions


# Warehouse load

def load_warehouse(store: TableStore, as_of: date, operational: dict[str, DataFrame] | None = None,
                   run_date: str = "") -> dict[str, Version]:
    """Build and publish the dimensions, then the fact; seed the calendar only when
    it is missing or empty.  Every non-null fact key must exist in its dimension
    and every TimeKey in the calendar, or nothing is published."""
    if operational is None:
        operational = {n: store.read(op(n)) for n in OPERATIONAL}
    versions = write_warehouse(store, operational, as_of)
    store.publish(versions, run_date)
    return versions


def write_dimensions(store: TableStore, operational: dict[str, DataFrame], as_of: date) -> dict[str, Version]:
    star = warehouse.build_dimensions(operational, as_of)
    return {wh(name): store.write(wh(name), dim, spec.WAREHOUSE_TABLES[name]) for name, dim in star.items()}


def write_fact(store: TableStore, accounts: DataFrame, dims: dict[str, DataFrame], as_of: date) -> Version:
    """The churn fact over the written dimensions, partitioned by load date."""
    fact = warehouse.fact_customer_churn(accounts, dims["DimCustomer"], dims["DimServices"], dims["DimContract"],
                                         dims["DimPaymentMethod"], as_of)
    return store.write(wh("FactCustomerChurn"), fact, spec.WAREHOUSE_TABLES["FactCustomerChurn"], partition_by="TimeKey")


def _written(store: TableStore, versions: dict[str, Version]) -> dict[str, DataFrame]:
    return {name.rpartition("/")[2]: store.spark.read.parquet(v.path) for name, v in versions.items()}


def write_star(store: TableStore, operational: dict[str, DataFrame], as_of: date) -> None:
    """Write the dimensions, then the fact that names their keys, and publish all together."""
    versions = write_dimensions(store, operational, as_of)
    versions[wh("FactCustomerChurn")] = write_fact(store, operational["Accounts"], _written(store, versions), as_of)
    store.publish(versions)


def write_warehouse(store: TableStore, operational: dict[str, DataFrame],
                    as_of: date) -> dict[str, Version]:
    versions = write_dimensions(store, operational, as_of)
    dims = _written(store, versions)
    calendar_version = seed_calendar(store)
    if calendar_version is not None:
        versions[wh("DimTime")] = calendar_version
        calendar = store.spark.read.parquet(calendar_version.path)
    else:
        calendar = store.read(wh("DimTime"))
    fact_version = write_fact(store, operational["Accounts"], dims, as_of)
    written = store.spark.read.schema(spec.WAREHOUSE_TABLES["FactCustomerChurn"]).parquet(fact_version.path)
    for rows, key in [*((dims[f"Dim{n}"], f"{k}Key") for n, k in (
            ("Customer", "Customer"), ("Services", "Service"), ("Contract", "Contract"), ("PaymentMethod", "PaymentMethod"))),
            (calendar, "TimeKey")]:
        if checks.any_violation(checks.check_foreign_key(written, rows, key)):
            raise RefusedWrite("a fact key has no dimension row; nothing was published")
    versions[wh("FactCustomerChurn")] = fact_version
    return versions


def seed_calendar(store: TableStore, start: date = spec.CALENDAR_START,
                  end: date = spec.CALENDAR_END) -> Version | None:
    """Write the calendar when it is missing or empty; a filled calendar, even a
    partial one, is left untouched (None)."""
    if store.exists(wh("DimTime")) and not store.read(wh("DimTime")).isEmpty():
        return None
    return store.write(wh("DimTime"), warehouse.dim_time(store.spark, start, end),
                       spec.WAREHOUSE_TABLES["DimTime"])


# Clearing

def clear_operational(store: TableStore, as_of: datetime, start: int | None = None) -> DataFrame:
    """Empty the six operational tables, children first, as a full reload does,
    and append a DELETE audit row for every removed customer.  Returns the
    audit rows added."""
    versions = log_removed_customers(store, as_of, start)
    added = store.spark.read.parquet(versions[op("CustomerAudit")].path.split(PATH_SEPARATOR)[-1])
    for name in ["EntertainmentServices", "CustomerServices", "Accounts", "PaymentMethods",
                 "Contracts", "Customers"]:
        versions[op(name)] = store.write(
            op(name), store.spark.createDataFrame([], spec.OPERATIONAL_TABLES[name]))
    store.publish(versions)
    return added


def log_removed_customers(store: TableStore, as_of: datetime, start: int | None = None) -> dict[str, Version]:
    """The audit log with a DELETE row appended for every current customer; not yet published."""
    added = ch.audit_all_rows(store.read(op("Customers")), as_of, next_audit_id(store) if start is None else start)
    schema = spec.OPERATIONAL_TABLES["CustomerAudit"]
    return {op("CustomerAudit"): store.append(op("CustomerAudit"), added.select(*schema.names), schema)}


def next_audit_id(store: TableStore) -> int:
    """One past the largest AuditID.  Ids grow with every append, so only the
    newest appended folder is read, not the whole log."""
    if not store.exists(op("CustomerAudit")):
        return 1
    top = store.read_newest_part(op("CustomerAudit")).agg(F.max("AuditID")).first()[0]
    if top is None:
        top = store.read(op("CustomerAudit")).agg(F.max("AuditID")).first()[0]
    return (top or 0) + 1


# Daily refresh

def daily_refresh(store: TableStore, raw: DataFrame, as_of: date) -> DataFrame:
    """Ensure the tables, stage the extract, load the operational tables and the
    warehouse, and publish all of them in one manifest written last.

    A run for a date that is already published does nothing, so reruns and
    restarts after a stop end with the same tables; a stopped run published
    nothing, so readers never see two runs mixed.  A later date replaces
    everything but the calendar, and logs each customer that it replaces as deleted."""
    run_date = as_of.isoformat()
    names = ["Staging", *[op(n) for n in OPERATIONAL], op("Quarantine"),
             *[wh(n) for n in WAREHOUSE]]
    if store.last_run_date() == run_date:
        return store.row_counts(names)
    ensure_tables(store)
    versions = {"Staging": store.write("Staging", strip_headers(raw).select(*spec.RAW_COLUMNS))}
    staged = store.spark.read.parquet(versions["Staging"].path)
    load = normalise_with_quarantine(staged)
    versions.update(write_operational(store, load))
    operational = {n: store.spark.read.parquet(versions[op(n)].path) for n in OPERATIONAL}
    versions.update(write_warehouse(store, operational, as_of))
    versions.update(log_removed_customers(store, datetime.combine(as_of, time.min)))
    store.publish(versions, run_date)
    return store.row_counts(names)
