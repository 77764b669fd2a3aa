"""Run history: summaries of load attempts.

``load_runs`` has one row per table load attempt. It may hold a row saved twice and rows
written late; every operator here first drops repeated rows and never depends on row
order. All work is grouped aggregation (``max_by`` picks the deciding attempt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE = ("source_database", "source_schema", "table_name")
#: Characters of an error text that identify its cause.
ERROR_HEAD_CHARS = 200


def distinct_attempts(load_runs: DataFrame) -> DataFrame:
    return load_runs.dropDuplicates()


def table_outcomes(attempts: DataFrame) -> DataFrame:
    """Each table's outcome within each job: the status of its highest attempt, ties
    broken by later start, then by the greater attempt id."""
    order = F.struct("attempt", "started_at", "attempt_id")
    return attempts.groupBy("job_id", *TABLE).agg(
        F.max_by("status", order).alias("outcome"),
        F.max_by("job_kind", order).alias("job_kind"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
    )


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per job: tables handled, outcomes, span and duration."""
    agg = outcomes.groupBy("job_id").agg(
        F.max_by("job_kind", "started_at").alias("job_kind"),
        F.count(F.lit(1)).alias("tables"),
        F.count_if(F.col("outcome") == "success").alias("successful"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.min("started_at").alias("started_at"),
        F.when(F.sum("unfinished") > 0, F.lit(None)).otherwise(F.max("finished_at")).alias("finished_at"),
    )
    return agg.select(
        "job_id",
        "job_kind",
        "tables",
        "successful",
        "failed",
        (F.col("tables") - F.col("successful") - F.col("failed")).alias("other"),
        "started_at",
        F.col("finished_at").cast("timestamp_ntz").alias("finished_at"),
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)).alias(
            "duration_seconds"
        ),
    )


def run_summary(load_runs: DataFrame) -> DataFrame:
    return summarise_outcomes(table_outcomes(distinct_attempts(load_runs)))


def latest_run_status(load_runs: DataFrame) -> DataFrame:
    """One current row per table: latest attempt's job, status and error, attempt count
    and last success."""
    attempts = distinct_attempts(load_runs)
    order = F.struct("started_at", "attempt_id")
    return attempts.groupBy(*TABLE).agg(
        F.max_by("job_id", order).alias("job_id"),
        F.max_by("status", order).alias("status"),
        F.max_by("error", order).alias("error"),
        F.count_distinct("attempt_id").alias("attempts"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
    )


def failure_digest(load_runs: DataFrame, head_chars: int = ERROR_HEAD_CHARS) -> DataFrame:
    """Failed or partial attempts grouped by the first characters of their error."""
    attempts = distinct_attempts(load_runs).where(
        F.col("status").isin("failed", "partial") & F.col("error").isNotNull()
    )
    return attempts.groupBy(F.substring("error", 1, head_chars).alias("error_head")).agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.count_distinct(*TABLE).alias("tables"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


# Reference SQL (DuckDB), used by the tests.

RUN_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM load_runs),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id, source_database, source_schema, table_name
                                                  ORDER BY attempt DESC, started_at DESC, attempt_id DESC) AS rn FROM a)
      WHERE rn = 1),
t AS (SELECT job_id, arg_max(job_kind, started_at) AS job_kind, count(*) AS tables,
             count(*) FILTER (WHERE status = 'success') AS successful, count(*) FILTER (WHERE status = 'failed') AS failed
      FROM o GROUP BY job_id),
s AS (SELECT job_id, min(started_at) AS started_at,
             CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) > 0 THEN NULL ELSE max(finished_at) END AS finished_at
      FROM a GROUP BY job_id)
SELECT t.job_id, t.job_kind, t.tables, t.successful, t.failed, t.tables - t.successful - t.failed AS other,
       s.started_at, s.finished_at, (epoch_us(s.finished_at) - epoch_us(s.started_at)) / 1e6 AS duration_seconds
FROM t JOIN s USING (job_id)
"""

LATEST_RUN_STATUS_SQL = """
WITH a AS (SELECT DISTINCT * FROM load_runs),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_database, source_schema, table_name
                                                  ORDER BY started_at DESC, attempt_id DESC) AS rn FROM a) WHERE rn = 1),
g AS (SELECT source_database, source_schema, table_name, count(DISTINCT attempt_id) AS attempts,
             max(finished_at) FILTER (WHERE status = 'success') AS last_success_at
      FROM a GROUP BY source_database, source_schema, table_name)
SELECT l.source_database, l.source_schema, l.table_name, l.job_id, l.status, l.error, g.attempts, g.last_success_at
FROM l JOIN g USING (source_database, source_schema, table_name)
"""

FAILURE_DIGEST_SQL = """
SELECT substring(error, 1, 200) AS error_head, count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT (source_database, source_schema, table_name)) AS tables,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (SELECT DISTINCT * FROM load_runs)
WHERE status IN ('failed', 'partial') AND error IS NOT NULL
GROUP BY 1
"""
