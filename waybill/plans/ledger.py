"""Ledger queries: next run id, resume marks, backlog, failures and daily summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.feeds import FEEDS
from waybill.operators import ledger as LG
from waybill.operators.cleanse import dedupe_events
from waybill.plans.common import ledger, raw


def next_run_id(spark: SparkSession, root: str) -> DataFrame:
    """The run id the next job invocation takes."""
    return LG.next_run_id(ledger(spark, root))


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per job, the offset its next run resumes after."""
    return LG.resume_offsets(ledger(spark, root))


def backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per job, its mark and the rows waiting beyond it.

    A cleansed row carries the highest offset of its event id, so the raw log's
    ids and offsets give the cleansed offsets without a cleanse.
    """
    raw_offsets = reduce(
        lambda a, b: a.unionByName(b),
        [raw(spark, root, f).select(F.lit(f.name).alias("feed"), "offset_id") for f in FEEDS],
    )
    cln_offsets = reduce(
        lambda a, b: a.unionByName(b),
        [dedupe_events(raw(spark, root, f)).select(F.lit(f.name).alias("feed"), "offset_id") for f in FEEDS],
    )
    return LG.backlog(ledger(spark, root), raw_offsets, cln_offsets)


def ledger_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per job: failures, the latest failure and whether the job is stuck on one."""
    return LG.failures(ledger(spark, root))


def job_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job and day: runs, batches, failures, rows read and written, busy seconds."""
    return LG.daily_summary(ledger(spark, root))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

NEXT_RUN_ID_SQL = """
SELECT CAST(COALESCE(MAX(run_id), 0) + 1 AS BIGINT) AS next_run_id FROM run_history
"""

RESUME_OFFSETS_SQL = """
SELECT job_name,
       CAST(COALESCE(MAX(to_id_inclusive) FILTER (WHERE status = 'success' AND to_id_inclusive IS NOT NULL), 0) AS BIGINT) AS resume_offset
FROM run_history GROUP BY job_name
"""

LEDGER_FAILURES_SQL = """
SELECT job_name,
       COUNT(*) FILTER (WHERE status = 'failed') AS failures,
       MAX(finished_at) FILTER (WHERE status = 'failed') AS last_failed_at,
       ARG_MAX(error_message, history_id) FILTER (WHERE status = 'failed') AS last_error,
       ARG_MAX(status, history_id) = 'failed' AS open
FROM run_history GROUP BY job_name
"""

JOB_RUN_SUMMARY_SQL = """
SELECT job_name, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(DISTINCT run_id) AS runs, COUNT(*) AS batches,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(COALESCE(SUM(rows_read), 0) AS BIGINT) AS rows_read,
       CAST(COALESCE(SUM(rows_written), 0) AS BIGINT) AS rows_written,
       CAST(COALESCE(SUM(epoch_us(finished_at) - epoch_us(started_at)) / 1e6, 0) AS DOUBLE) AS busy_seconds
FROM run_history GROUP BY ALL
"""

BACKLOG_SQL = """
WITH marks AS (
  SELECT job_name,
         regexp_extract(job_name, '^(cleanse|curate)_(shipment_status|shipment_products)_(.+)$', 1) AS stage,
         regexp_extract(job_name, '^(cleanse|curate)_(shipment_status|shipment_products)_(.+)$', 2) AS feed,
         COALESCE(MAX(to_id_inclusive) FILTER (WHERE status = 'success' AND to_id_inclusive IS NOT NULL), 0) AS mark
  FROM run_history GROUP BY job_name
),
raw_rows AS (
  SELECT 'shipment_status' AS feed, offset_id FROM status_raw
  UNION ALL SELECT 'shipment_products', offset_id FROM products_raw
),
cln_rows AS (
  SELECT 'shipment_status' AS feed, MAX(offset_id) AS offset_id FROM status_raw GROUP BY event_id
  UNION ALL SELECT 'shipment_products', MAX(offset_id) FROM products_raw GROUP BY event_id
)
SELECT m.job_name, CAST(m.mark AS BIGINT) AS mark,
       CAST(CASE WHEN m.stage = 'cleanse'
                 THEN (SELECT COUNT(*) FROM raw_rows r WHERE r.feed = m.feed AND r.offset_id > m.mark)
                 ELSE (SELECT COUNT(*) FROM cln_rows c WHERE c.feed = m.feed AND c.offset_id > m.mark) END AS BIGINT) AS backlog
FROM marks m WHERE m.stage <> ''
"""
