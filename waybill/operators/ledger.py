"""Run ledger: run ids, resume marks, backlog, failures and per-day summaries.

The ledger has one row per batch attempt of a cleanse or curate job and
doubles as the checkpoint: a job resumes after the highest offset its
successful batches reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.feeds import FEEDS

JOB_PATTERN = r"^(cleanse|curate)_(shipment_status|shipment_products)_(.+)$"


def next_run_id(ledger: DataFrame) -> DataFrame:
    """One row: the highest run id plus one, or 1 for an empty ledger."""
    return ledger.agg((F.coalesce(F.max("run_id"), F.lit(0)) + 1).cast("bigint").alias("next_run_id"))


def resume_offsets(ledger: DataFrame) -> DataFrame:
    """Per job: the highest ``to_id_inclusive`` of its successful batches, else 0.

    Failed batches never move the mark; empty curate batches (NULL ``to``)
    do not either.
    """
    ok = (F.col("status") == "success") & F.col("to_id_inclusive").isNotNull()
    return ledger.groupBy("job_name").agg(
        F.coalesce(F.max(F.when(ok, F.col("to_id_inclusive"))), F.lit(0)).cast("bigint").alias("resume_offset")
    )


def job_parts(ledger: DataFrame) -> DataFrame:
    """Ledger rows of recognised jobs with ``stage`` and ``feed`` split out."""
    return ledger.withColumns(
        {
            "stage": F.regexp_extract("job_name", JOB_PATTERN, 1),
            "feed": F.regexp_extract("job_name", JOB_PATTERN, 2),
        }
    ).filter(F.col("stage") != "")


def backlog(ledger: DataFrame, raw_offsets: DataFrame, cln_offsets: DataFrame) -> DataFrame:
    """Per job: its mark and how many rows wait beyond it.

    ``raw_offsets`` has (feed, offset_id) of both raw logs; ``cln_offsets``
    has (feed, offset_id) of both cleansed tables (their raw_offset_id).
    Cleanse jobs count raw rows, curate jobs count cleansed rows.  The job
    list is tiny, so the marks are broadcast and the counting is one pass
    with partial aggregation over each source.
    """
    marks = resume_offsets(ledger).join(job_parts(ledger).select("job_name", "stage", "feed").distinct(), "job_name")
    sources = raw_offsets.withColumn("stage", F.lit("cleanse")).unionByName(cln_offsets.withColumn("stage", F.lit("curate")))
    waiting = (
        sources.join(F.broadcast(marks), ["stage", "feed"])
        .filter(F.col("offset_id") > F.col("resume_offset"))
        .groupBy("job_name")
        .agg(F.count(F.lit(1)).alias("backlog"))
    )
    return marks.join(waiting, "job_name", "left").select(
        "job_name", F.col("resume_offset").alias("mark"), F.coalesce("backlog", F.lit(0)).cast("bigint").alias("backlog")
    )


def failures(ledger: DataFrame) -> DataFrame:
    """Per job: failed batches, the latest failure time and error, and whether it is stuck."""
    failed = F.col("status") == "failed"
    return ledger.groupBy("job_name").agg(
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.col("finished_at"))).alias("last_failed_at"),
        F.max_by(F.when(failed, F.col("error_message")), F.when(failed, F.col("history_id"))).alias("last_error"),
        (F.max_by(F.col("status"), F.col("history_id")) == "failed").alias("open"),
    )


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Per job and UTC day of ``started_at``: runs, batches, failures, rows and busy time."""
    busy = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return ledger.groupBy("job_name", F.to_date("started_at").alias("day")).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum(busy) / F.lit(1e6), F.lit(0.0)).cast("double").alias("busy_seconds"),
    )


__all__ = ["FEEDS", "backlog", "daily_summary", "failures", "next_run_id", "resume_offsets"]
