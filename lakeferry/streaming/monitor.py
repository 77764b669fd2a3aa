"""Streaming run monitor: the per-job load summary kept current while attempt records
arrive late, repeated or out of order.

A stateful operator keyed by job keeps, per job, only what decides its summary: each
table's deciding attempt (highest attempt, then later start, then greater attempt id),
the earliest start, the latest finish and whether any attempt is unfinished. Merging a
record into that state is idempotent, so a repeated record changes nothing, and the
order of arrival never matters. State lives in the query's checkpoint, so a restarted
query continues where it stopped. The state of a job is bounded by its number of
tables, never by the number of records.

Each micro-batch writes the summaries it changed under its batch id, replacing any
earlier write of that batch; the current summary is the latest row per job.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The stateful function runs in Python workers; ship this module's code with it, so
# workers need only PySpark and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH = "batch_id"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("job_kind", T.StringType()),
    T.StructField("tables", T.LongType()),
    T.StructField("successful", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("other", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DoubleType()),
])
STATE_SCHEMA = T.StructType([T.StructField("job", T.StringType())])
TABLE = ("source_database", "source_schema", "table_name")


def _micros(v) -> int | None:
    if v is None or pd.isna(v):
        return None
    return int(pd.Timestamp(v).value // 1000)


def merge_attempts(job: dict, rows: pd.DataFrame) -> dict:
    """Fold attempt records into a job's state; folding a record twice is a no-op."""
    tables = job.setdefault("tables", {})
    for r in rows.itertuples(index=False):
        key = "\x1f".join(str(getattr(r, c)) for c in TABLE)
        started, finished = _micros(r.started_at), _micros(r.finished_at)
        rank = [int(r.attempt), started, int(r.attempt_id)]
        best = tables.get(key)
        if best is None or rank > best[0]:
            tables[key] = [rank, r.status]
        if job.get("start") is None or started < job["start"]:
            job["start"] = started
        if job.get("kind_start") is None or started >= job["kind_start"]:
            job["kind_start"], job["kind"] = started, r.job_kind
        if finished is None:
            job["unfinished"] = True
        elif job.get("finish") is None or finished > job["finish"]:
            job["finish"] = finished
    return job


def summarise_job(job_id: str, job: dict) -> dict:
    outcomes = [status for _, status in job["tables"].values()]
    ok, failed = outcomes.count("success"), outcomes.count("failed")
    finish = None if job.get("unfinished") else job.get("finish")
    to_ts = lambda us: None if us is None else pd.Timestamp(us * 1000)
    return {
        "job_id": job_id,
        "job_kind": job.get("kind"),
        "tables": len(outcomes),
        "successful": ok,
        "failed": failed,
        "other": len(outcomes) - ok - failed,
        "started_at": to_ts(job.get("start")),
        "finished_at": to_ts(finish),
        "duration_seconds": None if finish is None else (finish - job["start"]) / 1e6,
    }


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    job = json.loads(state.get[0]) if state.exists else {}
    for rows in batches:
        job = merge_attempts(job, rows)
    state.update((json.dumps(job),))
    yield pd.DataFrame([summarise_job(key[0], job)])


def _write_batch(batch: DataFrame, batch_id: int, summary_path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{summary_path}/{BATCH}={batch_id}")


def start_run_monitor(
    spark: SparkSession,
    input_path: str,
    schema: T.StructType,
    summary_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the per-job summary of the attempt records arriving as Parquet files
    in ``input_path`` (read with the run-history schema)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(input_path).select(
        "job_id", "job_kind", *TABLE, "status", "attempt", "attempt_id", "started_at", "finished_at"
    )
    summaries = records.groupBy("job_id").applyInPandasWithState(
        _update, SUMMARY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    writer = summaries.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(
        lambda batch, batch_id: _write_batch(batch, batch_id, summary_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The latest summary row of every job."""
    df = spark.read.parquet(summary_path)
    w = Window.partitionBy("job_id").orderBy(F.col(BATCH).desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH)
