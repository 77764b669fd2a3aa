"""Continuous staging: source files arriving in a folder are staged into a lake folder
as they come, exactly once across stops and restarts.

The Parquet file sink records committed files in its own log and the query records
its progress in the checkpoint, so a restarted query neither loses nor repeats rows.
Each micro-batch stamps its rows with the batch time as ``migrated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeferry.operators.profile import col_of
from lakeferry.operators.schema import lowercase_columns
from lakeferry.sources.stores import DAY_COLUMN

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def staged_stream(source: DataFrame, source_schema: str, date_column: str | None) -> DataFrame:
    """The staged form of a stream of source rows: lower-case names, the micro-batch
    time and source schema as audit columns, and the derived day column."""
    staged = lowercase_columns(source).select(
        "*",
        F.date_format(F.current_timestamp(), ISO_SECONDS).alias("migrated_at"),
        F.lit(source_schema).alias("source_schema"),
    )
    if date_column is not None:
        staged = staged.withColumn(DAY_COLUMN, F.to_date(col_of(date_column.lower())))
    return staged


def start_stage_stream(
    spark: SparkSession,
    input_path: str,
    schema: T.StructType,
    lake_path: str,
    checkpoint: str,
    source_schema: str,
    date_column: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start staging the Parquet files of ``input_path`` (read with the source's schema,
    never inferred) into ``lake_path``, split by day of ``date_column``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    staged = staged_stream(reader.parquet(input_path), source_schema, date_column)
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if date_column is not None:
        writer = writer.partitionBy(DAY_COLUMN)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(lake_path)


def read_staged(spark: SparkSession, lake_path: str) -> DataFrame:
    """The staged rows committed so far, without the derived day column."""
    df = spark.read.parquet(lake_path)
    return df.drop(DAY_COLUMN) if DAY_COLUMN in df.columns else df
