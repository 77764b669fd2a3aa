"""Streaming resume: lake rows arriving as files are appended to the target only when
their key is not loaded yet.

Each micro-batch anti-joins its rows against the target's keys, materialises the
missing rows and appends them. A batch replayed after a restart finds its rows already
loaded and appends nothing, so the final target is the same however often the stream
stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeferry.operators.resume import missing_rows_null_safe
from lakeferry.plans.load import materialise


def append_unloaded(batch: DataFrame, target, namespace: str, table: str, keys: Sequence[str] | str) -> int:
    """Append the rows of ``batch`` whose key the target lacks; returns how many."""
    todo = materialise(missing_rows_null_safe(batch, target.read(namespace, table), keys))
    n = todo.count()
    if n:
        target.append(todo, namespace, table)
    return n


def start_resume_stream(
    spark: SparkSession,
    input_path: str,
    schema: T.StructType,
    target,
    namespace: str,
    table: str,
    keys: Sequence[str] | str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(input_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _batch_id: append_unloaded(batch, target, namespace, table, keys)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
