"""Extraction: whole-table reads of source base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.rules import DEFAULT_SPLITS
from lakeferry.sources.stores import split_read, stride_bounds


class NotABaseTable(LookupError):
    """Views and unknown objects are never extracted."""


def require_base_table(src_objects: DataFrame, database: str, schema: str, table: str) -> None:
    hit = src_objects.where(
        (F.col("database_name") == database)
        & (F.col("schema_name") == schema)
        & (F.col("table_name") == table)
        & (F.col("table_type") == "BASE TABLE")
    ).limit(1).count()
    if not hit:
        raise NotABaseTable(f"{database}.{schema}.{table} is not a base table of the source")


def scan_table(source, src_objects: DataFrame, database: str, schema: str, table: str) -> DataFrame:
    """Every row of a source base table on one connection, with the schema the source
    reports."""
    require_base_table(src_objects, database, schema, table)
    return source.read(database, schema, table)


def scan_table_partitioned(
    source,
    src_objects: DataFrame,
    database: str,
    schema: str,
    table: str,
    column: str,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Every row of a source base table, one connection per range of ``column``. Bounds
    set the stride only: rows outside them and null keys are still read, once. Omitted
    plan fields default to 20 splits over 0 to 10,000,000."""
    require_base_table(src_objects, database, schema, table)
    k = num_partitions if num_partitions is not None else DEFAULT_SPLITS[0]
    lo = lower_bound if lower_bound is not None else DEFAULT_SPLITS[1]
    hi = upper_bound if upper_bound is not None else DEFAULT_SPLITS[2]
    return split_read(source, database, schema, table, column, stride_bounds(lo, hi, k))


def lake_scan(lake, schema: str, table: str, suffix: str = "_glue") -> DataFrame:
    """A staged lake table by schema and name given in any case; a missing table is an
    error."""
    return lake.read(f"{schema}{suffix}".lower(), table.lower())
