"""Shared builders used by the query functions: tables read from a folder, cleansed feeds, curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.feeds import PRODUCTS, STATUS, Feed
from waybill.operators import arrival, cleanse, event_time
from waybill.sources.tables import read_table
from waybill.plans.store import TableStore
from waybill.session import apply_conf, fresh_workdir

# A fixed load time for full builds, so rebuilt tables compare equal.
def build_time():
    return F.lit("1970-01-01 00:00:00").cast("timestamp")


def session_ready(spark: SparkSession) -> SparkSession:
    apply_conf(spark)
    return spark


def raw(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return read_table(session_ready(spark), root, feed.raw_table)


def landing(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return read_table(session_ready(spark), root, feed.landing_table)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(session_ready(spark), root, "run_history")


def cleansed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Full build of a feed's cleansed table from its whole raw log, written once.

    Curated models read the cleansed table in several branches (latest
    event, product lines, lineage).  As in the cleanse and curate jobs, the
    table is written below the checkpoint folder and read back, so the
    payload rebuild runs once instead of once per branch, and lineage is cut.
    """
    built = cleanse.cleanse(raw(spark, root, feed), feed, build_time())
    return TableStore(spark, fresh_workdir(spark, f"cln-{feed.short}")).write(f"cln_{feed.short}", built)


def arrival_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Arrival-policy header, status and product tables, curated in one run from empty targets.

    The status job runs before the products job; as one run over all rows
    of each feed, that is one header merge per feed and one upsert per child.
    """
    return curated(cleansed(spark, root, STATUS), cleansed(spark, root, PRODUCTS))


def curated(cln_s: DataFrame, cln_p: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Arrival-policy header, status and product tables over cleansed rows of both feeds."""
    header = arrival.merge_header(arrival.merge_header(None, cln_s, build_time()), cln_p, build_time())
    status = arrival.merge_status(None, cln_s, build_time())
    products = arrival.merge_products(None, cln_p, build_time())
    return header, status, products


def arrival_status(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-policy status table; reads the status feed only."""
    return arrival.merge_status(None, cleansed(spark, root, STATUS), build_time())


def arrival_products(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-policy product table; reads the products feed only."""
    return arrival.merge_products(None, cleansed(spark, root, PRODUCTS), build_time())


def staged_status(spark: SparkSession, root: str) -> DataFrame:
    """Event-time staging of the status feed, full build."""
    return event_time.stage_status(cleansed(spark, root, STATUS))


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    """Event-time staging of the products feed, full build."""
    return event_time.stage_products(cleansed(spark, root, PRODUCTS))


def staging(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Event-time staging (status, products), full build."""
    return staged_status(spark, root), staged_products(spark, root)


def event_time_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staging and models of the event-time policy, full build; each is written once and read back by what builds on it."""
    store = TableStore(spark, fresh_workdir(spark, "event-time"))
    stg_ss, stg_sp = (store.write(name, df) for name, df in zip(("stg_ss", "stg_sp"), staging(spark, root)))
    models = {
        "cur_shipment": event_time.header(stg_ss, stg_sp),
        "cur_shipment_status": event_time.status_model(stg_ss),
        "cur_shipment_products": event_time.product_model(stg_sp),
    }
    return {"stg_ss": stg_ss, "stg_sp": stg_sp} | {name: store.write(name, df) for name, df in models.items()}


def resume_mark(ledger_df: DataFrame, job: str) -> int:
    """A job's resume offset as a number on the driver (one aggregated value)."""
    ok = (F.col("job_name") == job) & (F.col("status") == "success") & F.col("to_id_inclusive").isNotNull()
    value = ledger_df.filter(ok).agg(F.max("to_id_inclusive")).first()[0]
    return int(value or 0)
