"""Cleanse and curate jobs: resume from the ledger, process offset batches, log each batch.

A job reads its mark (the highest offset its successful batches reached),
takes the pending rows above it in offset order, cuts them into batches and
merges each batch into the parts of its tables that hold the batch's keys.  One
ledger row then publishes all of the batch's tables at once (see ``store``).
The run ends with an empty batch (cleanse logs ``to = from``, curate logs
``to = NULL``).  A failing batch is recorded as ``failed`` with its error, its
writes stay invisible, and the exception is raised again; the next run
resumes after the last successful batch.

Batch boundaries come from one distributed numbering of the pending rows,
so no batch has to search for its successor, and only the boundary list
(one row per batch) reaches the driver.
"""

from __future__ import annotations

import traceback
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from waybill.feeds import PRODUCTS, STATUS, Feed
from waybill.operators import arrival
from waybill.operators import ingest as I
from waybill.operators.cleanse import merge_cleansed
from waybill.operators.sequence import dense_number
from waybill.plans.store import Ledger, TableStore
from waybill.session import checkpoint_root
from waybill.sources.tables import INGEST_RUNS, QUARANTINE, RAW_LOG

#: What an ingest run needs to know of the rows loaded before.
KNOWN = ["offset_id", "meta_source_file_path", "content_digest"]


@dataclass(frozen=True)
class Batch:
    batch_id: int
    from_exclusive: int
    to_inclusive: int
    rows: int


def plan_batches(pending: DataFrame, offset_col: str, mark: int, batch_size: int | None) -> Iterator[Batch]:
    """The boundaries of the pending rows' batches, in order.

    ``batch_size=None`` puts every pending row in one batch.  Only offsets are
    numbered, so payloads are neither moved nor copied.  Boundaries are
    streamed to the driver one partition at a time, so a small batch size
    over a long backlog does not gather every boundary at once.
    """
    if batch_size is None:
        stats = pending.agg(F.max(offset_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
        return iter([Batch(1, mark, int(stats["hi"]), int(stats["n"]))] if stats["n"] else [])
    numbered = dense_number(pending.select(offset_col), [F.col(offset_col)], out="_seq").withColumn(
        "_batch", ((F.col("_seq") - 1) / F.lit(batch_size)).cast("bigint") + 1
    ).drop("_seq")
    bounds = numbered.groupBy("_batch").agg(F.max(offset_col).alias("hi"), F.count(F.lit(1)).alias("n")).orderBy("_batch")
    rows = bounds.toLocalIterator(prefetchPartitions=True)

    def walk() -> Iterator[Batch]:
        lo = mark
        for row in rows:
            yield Batch(int(row["_batch"]), lo, int(row["hi"]), int(row["n"]))
            lo = int(row["hi"])

    return walk()


def run_ingest(feed: Feed, landing: DataFrame, store: TableStore, earlier: DataFrame, as_of: Column) -> None:
    """Append a feed's new landing files to the stored raw log or quarantine, and the run's counts to ``ingest_runs``.

    The raw log is ``earlier`` plus what runs appended to the store.  Files
    found in it or in the quarantine with the same content are skipped, so a
    run that stopped between its writes is completed by the next one.  Contents
    are compared by digests, which the first run also stores for ``earlier``.  Rows are
    counted while they are written, and files of the raw log hold ranges of
    offsets, so a job that resumes at a mark skips the older ones.
    """
    raw_log, quarantine = f"raw_{feed.short}", f"quarantine_{feed.short}"
    seen = store.read(f"{raw_log}_before")
    if seen is None:
        seen = store.write(f"{raw_log}_before", I.load_digests(earlier).select(*KNOWN))
    known = seen.unionByName(store.appended(raw_log, RAW_LOG).select(*KNOWN))
    processed, kept, bad = Observation(), Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    loaded, refused, _ = I.ingest(landing, known, feed, as_of, lambda classified: classified.observe(processed, rows))
    before = store.appended(quarantine, QUARANTINE).select(F.col("file_path").alias("_path"), F.col("payload").alias("_text"))
    refused = refused.join(before, (F.col("file_path") == F.col("_path")) & F.col("payload").eqNullSafe(F.col("_text")), "left_anti")
    store.append(raw_log, loaded.observe(kept, rows))
    store.append(quarantine, refused.observe(bad, rows))
    n, new, wrong = (observed.get["rows"] for observed in (processed, kept, bad))
    counts = store.spark.createDataFrame([(feed.name, n, new, wrong, n - new - wrong, None)], INGEST_RUNS)
    store.append("ingest_runs", counts.withColumn("meta_insert_tmst", as_of))


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _ledger_row(run_id, batch, job, status, start_mark, started, rows_written=None, error=None, to=None):
    return {
        "run_id": run_id,
        "batch_id": batch.batch_id,
        "job_name": job,
        "status": status,
        "started_at": started,
        "finished_at": _now(),
        "starting_from_id_exclusive": start_mark,
        "from_id_exclusive": batch.from_exclusive,
        "to_id_inclusive": to,
        "rows_read": batch.rows if status == "success" else None,
        "rows_written": rows_written,
        "error_message": error,
        "traceback_message": traceback.format_exc() if error else None,
    }


def _parts(rows: DataFrame, *columns: Column) -> list[set[int]]:
    """For each column the distinct parts that the rows touch; a list is as short as the table has parts."""
    found = rows.agg(*[F.collect_set(c).alias(str(i)) for i, c in enumerate(columns)]).first()
    return [set(parts) for parts in found]


def cleanse_batch(feed: Feed, store: TableStore, rows: DataFrame, stamp: Column, after: int = 0, table: str | None = None) -> int:
    """Merge raw rows with offsets above ``after`` into the cleansed table; returns how many events they touched.

    The caller publishes the result with ``store.commit``.
    """
    table = table or f"cln_{feed.short}"
    touched = _parts(rows, store.part(table, "event_id"))[0]
    new = F.element_at("raw_offset_id_lst", 1) > after
    return store.update(table, "event_id", touched, lambda stored: merge_cleansed(stored, rows, feed, stamp), new)


def curate_batch(feed: Feed, store: TableStore, rows: DataFrame, stamp: Column, after: int = 0) -> int:
    """Merge cleansed rows of ``feed`` with offsets above ``after`` into the header table and the feed's child table.

    Returns how many header and child rows were written.  The caller publishes
    both tables with ``store.commit``.  All rows of a shipment lie in one part of
    each table.  Two shipments can share a product key (their ids and product ids joined
    give the same text); for these the key column of the other parts is searched too.
    """
    child = "shipment_status" if feed.name == STATUS.name else "shipment_product"
    headers, children = _parts(rows, store.part("shipment", "shipment_uuid"), store.part(child, "shipment_uuid"))
    won = (F.col("winner_event_type") == feed.name) & (F.col("winner_offset_id") > after)
    written = store.update("shipment", "shipment_uuid", headers, lambda stored: arrival.merge_header(stored, rows, stamp), won)
    new = F.col("meta_raw_offset_id") > after
    if feed.name == STATUS.name:
        return written + store.update(child, "shipment_uuid", children, lambda stored: arrival.merge_status(stored, rows, stamp), new)
    lines = arrival.product_rows(rows)
    versions = store.current().get(child, [])
    others = store.read_parts(child, versions, set(range(len(versions))) - children)
    if others is not None:
        lines = lines.checkpoint()
        taken = others.select("shipment_product_uuid", "shipment_uuid").join(lines.select("shipment_product_uuid"), "shipment_product_uuid", "left_semi")
        children |= _parts(taken, store.part(child, "shipment_uuid"))[0]
    touched = rows.select("shipment_uuid").distinct()
    return written + store.update(child, "shipment_uuid", children, lambda stored: arrival.replace_products(stored, lines, touched, stamp), new)


def _run(job: str, rows: DataFrame | None, offset: str, store: TableStore, ledger: Ledger, batch_size: int | None, as_of: Column | None, on_batch, apply) -> tuple[int, int, int, int]:
    """Apply ``rows`` above the job's mark batch by batch; returns run id, first mark, last offset and batch count."""
    checkpoint_root(store.spark)
    run_id, mark = ledger.next_run_id(), ledger.resume_offset(job)
    last, done = mark, 0
    if rows is None:
        return run_id, mark, last, done
    for batch in plan_batches(rows.filter(F.col(offset) > F.lit(mark)), offset, mark, batch_size):
        started = _now()
        try:
            if on_batch is not None:
                on_batch(job, batch)
            part = rows.filter((F.col(offset) > batch.from_exclusive) & (F.col(offset) <= batch.to_inclusive))
            written = apply(part, as_of if as_of is not None else F.lit(started), batch.from_exclusive)
        except Exception as exc:
            store.discard()
            ledger.append([_ledger_row(run_id, batch, job, "failed", mark, started, error=str(exc), to=batch.to_inclusive)])
            raise
        store.commit(ledger, _ledger_row(run_id, batch, job, "success", mark, started, rows_written=written, to=batch.to_inclusive))
        last, done = batch.to_inclusive, done + 1
    return run_id, mark, last, done


def run_cleanse(
    feed: Feed,
    raw: DataFrame,
    store: TableStore,
    ledger: Ledger,
    batch_size: int | None = None,
    env: str = "dev",
    table: str | None = None,
    as_of: Column | None = None,
    on_batch=None,
) -> int:
    """One cleanse run: raw rows above the job's mark merged into the cleansed table; returns the batch count.

    ``on_batch(job, batch)``, if given, is called before each batch is
    processed (for metrics or interruption); an exception it raises is
    treated like a failure of the batch.
    """
    job = feed.job_name("cleanse", env)
    merge = lambda rows, stamp, after: cleanse_batch(feed, store, rows, stamp, after, table)
    run_id, mark, last, done = _run(job, raw, "offset_id", store, ledger, batch_size, as_of, on_batch, merge)
    ledger.append([_ledger_row(run_id, Batch(done + 1, last, last, 0), job, "success", mark, _now(), rows_written=0, to=last)])
    return done


def changed_events(feed: Feed, store: TableStore, ledger: Ledger, env: str = "dev") -> DataFrame | None:
    """The cleansed rows that the feed's curate job has not seen, read from only those parts that changed since its last success."""
    return store.changed_now(f"cln_{feed.short}", ledger.versions(feed.job_name("curate", env)))


def run_curate(
    feed: Feed,
    cln: DataFrame | None,
    store: TableStore,
    ledger: Ledger,
    batch_size: int | None = None,
    env: str = "dev",
    as_of: Column | None = None,
    on_batch=None,
) -> int:
    """One arrival-policy curate run over cleansed rows above the job's mark (see ``run_cleanse``); returns the batch count.

    Without ``cln`` the rows come from the store's cleansed table, of which only
    the parts that changed since the last run are read.
    """
    job = feed.job_name("curate", env)
    if cln is None:
        cln = changed_events(feed, store, ledger, env)
    merge = lambda rows, stamp, after: curate_batch(feed, store, rows, stamp, after)
    run_id, mark, last, done = _run(job, cln, "raw_offset_id", store, ledger, batch_size, as_of, on_batch, merge)
    # The closing row also notes which parts the run has seen.
    store.commit(ledger, _ledger_row(run_id, Batch(done + 1, last, last, 0), job, "success", mark, _now(), rows_written=0, to=None))
    return done


__all__ = ["PRODUCTS", "STATUS", "run_cleanse", "run_curate", "plan_batches"]
