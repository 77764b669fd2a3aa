"""Catalog operators: what tables and columns exist in each tier, and the per-table
choices derived from the source's column catalog.

All inputs are the catalog listings as DataFrames (one row per object, column, key
column or partition). The results stay DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.naming import LAKE_SUFFIX, schema_of_namespace, target_schema_col
from lakeferry.functions.types import DATE_SOURCE_TYPES, INTEGER_SOURCE_TYPES

TABLE_KEY = ("table_catalog", "table_schema", "table_name")
#: Column names that mark row creation or change time (matched exactly).
CHANGE_TIME_NAMES = ("CreatedAt", "UpdatedAt", "created_at", "updated_at", "CreateDate", "ModifiedDate")
CHANGE_TIME_TYPES = ("datetime", "datetime2", "date")
#: Name fragments that make a date column the preferred day-partition column.
DATE_NAME_HINTS = ("create", "date", "time")


def base_tables(src_objects: DataFrame) -> DataFrame:
    """Source base tables (views left out), with their target schema name."""
    return src_objects.where(F.col("table_type") == "BASE TABLE").withColumn(
        "target_schema", target_schema_col(F.col("database_name"), F.col("schema_name"))
    )


def base_table_columns(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Rows of ``src_columns`` that belong to a source base table (semi join: a table
    listed twice never doubles its columns)."""
    tables = base_tables(src_objects).select(
        F.col("database_name").alias("table_catalog"),
        F.col("schema_name").alias("table_schema"),
        "table_name",
    )
    return src_columns.join(tables, list(TABLE_KEY), "left_semi")


def catalog_tables(src_objects: DataFrame, lake_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """One row per base table per tier: ``tier, schema, table_name`` as listed."""
    source = base_tables(src_objects).select(
        F.lit("source").alias("tier"), F.col("target_schema").alias("schema"), "table_name"
    )
    lake = lake_tables.select(
        F.lit("lake").alias("tier"), schema_of_namespace(F.col("namespace")).alias("schema"), "table_name"
    )
    target = target_tables.where(F.col("table_type") == "BASE TABLE").select(
        F.lit("target").alias("tier"), F.col("table_schema").alias("schema"), "table_name"
    )
    return source.unionByName(lake).unionByName(target)


def catalog_columns(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Column metadata of every base table, values as the catalog gives them."""
    return base_table_columns(src_objects, src_columns).select(
        *TABLE_KEY,
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "column_name",
        "data_type",
        F.col("char_max_length").cast("int").alias("char_length"),
        F.col("numeric_precision").cast("int").alias("numeric_precision"),
        F.col("numeric_scale").cast("int").alias("numeric_scale"),
        "is_nullable",
    )


def catalog_primary_keys(src_key_columns: DataFrame) -> DataFrame:
    """Ordered primary-key columns per table, from constraints named like ``PK_%``
    (SQL ``LIKE`` without case: ``pk`` then at least one more character)."""
    pk = src_key_columns.where(F.lower(F.col("constraint_name")).like("pk_%"))
    return pk.groupBy(*TABLE_KEY).agg(
        F.min("constraint_name").alias("constraint_name"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("constraint_name", "ordinal_position", "column_name"))),
            lambda s: s["column_name"],
        ).alias("key_columns"),
    )


def source_catalog_counts(src_objects: DataFrame, src_partitions: DataFrame) -> DataFrame:
    """Statistics row counts of source base tables: the heap or clustered index
    (``index_id`` 0 or 1) summed over partitions. Tables without such rows get null."""
    rows = (
        src_partitions.where(F.col("index_id").isin(0, 1))
        .groupBy("object_id")
        .agg(F.sum("rows").alias("row_count"))
    )
    return base_tables(src_objects).join(rows, "object_id", "left")


def catalog_row_counts(src_objects: DataFrame, src_partitions: DataFrame, target_tables: DataFrame) -> DataFrame:
    source = (
        source_catalog_counts(src_objects, src_partitions)
        .where(F.col("row_count").isNotNull())
        .select(F.lit("source").alias("tier"), F.col("target_schema").alias("schema"), "table_name", "row_count")
    )
    target = target_tables.where(F.col("table_type") == "BASE TABLE").select(
        F.lit("target").alias("tier"),
        F.col("table_schema").alias("schema"),
        "table_name",
        F.col("table_rows").cast("bigint").alias("row_count"),
    )
    return source.unionByName(target)


def _first_by_ordinal(columns: DataFrame, candidate, preference=None) -> DataFrame:
    """Per table with column rows: the candidate column with the lowest ordinal, or,
    when ``preference`` is given, the lowest-ordinal preferred candidate first."""
    order = F.struct(
        (~preference if preference is not None else F.lit(False)).alias("not_preferred"),
        F.col("ordinal_position").alias("ordinal"),
    )
    return columns.groupBy(*TABLE_KEY).agg(
        F.min_by(F.when(candidate, F.col("column_name")), F.when(candidate, order)).alias("chosen")
    )


def split_column(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Column for parallel range reads: the first integer column by ordinal, or null."""
    cols = base_table_columns(src_objects, src_columns)
    candidate = F.lower(F.col("data_type")).isin(*INTEGER_SOURCE_TYPES)
    return _first_by_ordinal(cols, candidate).withColumnRenamed("chosen", "split_column")


def date_column(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Column for day partitions: among date and datetime columns, the first whose
    lower-case name mentions create, date or time; else the first; else null."""
    cols = base_table_columns(src_objects, src_columns)
    candidate = F.lower(F.col("data_type")).isin(*DATE_SOURCE_TYPES)
    name = F.lower(F.col("column_name"))
    preferred = F.lit(False)
    for hint in DATE_NAME_HINTS:
        preferred = preferred | name.contains(hint)
    return _first_by_ordinal(cols, candidate, preferred).withColumnRenamed("chosen", "date_column")


def change_time_columns(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Columns that record when a row was created or changed."""
    cols = base_table_columns(src_objects, src_columns)
    return cols.where(
        F.lower(F.col("data_type")).isin(*CHANGE_TIME_TYPES) & F.col("column_name").isin(*CHANGE_TIME_NAMES)
    ).select(*TABLE_KEY, "column_name", F.col("ordinal_position").cast("int").alias("ordinal"))


def _name_list(spark, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n.lower(),) for n in names], "lname string").distinct()


def select_tables(
    src_objects: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Base tables kept by an include list (None: all) and an exclude list, both
    compared without case and without trimming; exclusion wins."""
    spark = src_objects.sparkSession
    tables = base_tables(src_objects).select("database_name", "schema_name", "table_name").withColumn(
        "lname", F.lower(F.col("table_name"))
    )
    if include is not None:
        tables = tables.join(_name_list(spark, include), "lname", "left_semi")
    if exclude:
        tables = tables.join(_name_list(spark, exclude), "lname", "left_anti")
    return tables.drop("lname")


class UnknownMarker(ValueError):
    """A resume marker names no table of the list."""


def positioned(tables: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Number tables 1..n by ``table_name`` in binary order (one list per ``group``).

    The list is a catalog listing of one schema, so its size is the number of tables,
    never the number of rows."""
    w = Window.partitionBy(*group).orderBy(F.col("table_name"))
    return tables.withColumn("position", F.row_number().over(w))


def apply_marker(tables: DataFrame, resume_from: str | None = None, skip_until: str | None = None) -> DataFrame:
    """Keep tables from ``resume_from`` (exact case, inclusive) or after ``skip_until``
    (any case, exclusive). ``tables`` carries ``table_name`` and ``position``. An unknown
    marker raises :class:`UnknownMarker`."""
    if resume_from is not None and skip_until is not None:
        raise ValueError("give one marker, not both")
    if resume_from is None and skip_until is None:
        return tables
    if resume_from is not None:
        hit = F.col("table_name") == F.lit(resume_from)
        mark = tables.agg(F.min(F.when(hit, F.col("position"))).alias("m")).first()["m"]
        if mark is None:
            raise UnknownMarker(f"resume_from names no table: {resume_from!r}")
        return tables.where(F.col("position") >= F.lit(mark))
    hit = F.lower(F.col("table_name")) == F.lit(skip_until.lower())
    mark = tables.agg(F.max(F.when(hit, F.col("position"))).alias("m")).first()["m"]
    if mark is None:
        raise UnknownMarker(f"skip_until names no table: {skip_until!r}")
    return tables.where(F.col("position") > F.lit(mark))


def resume_tables(
    src_objects: DataFrame,
    database: str,
    schema: str,
    resume_from: str | None = None,
    skip_until: str | None = None,
) -> DataFrame:
    """Base tables of ``database.schema`` in name order, restarted at a marker."""
    tables = base_tables(src_objects).where(
        (F.col("database_name") == database) & (F.col("schema_name") == schema)
    ).select("table_name")
    return apply_marker(positioned(tables), resume_from, skip_until).select(
        "table_name", F.col("position").cast("int")
    )


def _source_names(src_objects: DataFrame) -> DataFrame:
    return base_tables(src_objects).select(
        F.col("target_schema").alias("s"), F.lower(F.col("table_name")).alias("lname")
    )


def missing_tables(src_objects: DataFrame, lake_tables: DataFrame, suffix: str = LAKE_SUFFIX) -> DataFrame:
    """Source base tables without a lake table, in the source's spelling."""
    lake = lake_tables.select(F.col("namespace").alias("ns"), F.col("table_name").alias("lname"))
    src = base_tables(src_objects).select(
        "database_name",
        "schema_name",
        "table_name",
        F.concat(F.col("target_schema"), F.lit(suffix)).alias("ns"),
        F.lower(F.col("table_name")).alias("lname"),
    )
    return src.join(lake, ["ns", "lname"], "left_anti").select("database_name", "schema_name", "table_name")


def extra_tables(
    src_objects: DataFrame, lake_tables: DataFrame, target_tables: DataFrame, suffix: str = LAKE_SUFFIX
) -> DataFrame:
    """Lake and target tables that no source base table accounts for."""
    src = _source_names(src_objects)
    lake = lake_tables.select(
        F.lit("lake").alias("tier"),
        F.col("namespace").alias("schema"),
        "table_name",
        F.col("namespace").alias("ns"),
        F.col("table_name").alias("lname"),
    ).join(
        src.select(F.concat(F.col("s"), F.lit(suffix)).alias("ns"), "lname"), ["ns", "lname"], "left_anti"
    )
    target = target_tables.where(F.col("table_type") == "BASE TABLE").select(
        F.lit("target").alias("tier"),
        F.col("table_schema").alias("schema"),
        "table_name",
        F.col("table_schema").alias("s"),
        F.lower(F.col("table_name")).alias("lname"),
    ).join(src, ["s", "lname"], "left_anti")
    return lake.select("tier", "schema", "table_name").unionByName(target.select("tier", "schema", "table_name"))


def table_presence(src_objects: DataFrame, lake_tables: DataFrame) -> DataFrame:
    """Every lower-case table name of the source or the lake, with where it is present."""
    src = _source_names(src_objects).select(
        F.col("s").alias("target_schema"), F.col("lname").alias("table_name"), F.lit(True).alias("in_source")
    ).distinct()
    lake = lake_tables.select(
        schema_of_namespace(F.col("namespace")).alias("target_schema"),
        F.lower(F.col("table_name")).alias("table_name"),
        F.lit(True).alias("in_lake"),
    ).distinct()
    return src.join(lake, ["target_schema", "table_name"], "full_outer").select(
        "target_schema",
        "table_name",
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"),
        F.coalesce(F.col("in_lake"), F.lit(False)).alias("in_lake"),
    )


# Reference SQL (DuckDB, tables as views under their names), used by the tests.

BASE_COLUMNS_SQL = """
SELECT c.* FROM src_columns c
WHERE EXISTS (SELECT 1 FROM src_objects o WHERE o.table_type = 'BASE TABLE'
  AND o.database_name = c.table_catalog AND o.schema_name = c.table_schema AND o.table_name = c.table_name)
"""

CATALOG_TABLES_SQL = """
SELECT 'source' AS tier, lower(database_name || '_' || schema_name) AS schema, table_name
FROM src_objects WHERE table_type = 'BASE TABLE'
UNION ALL
SELECT 'lake', CASE WHEN ends_with(namespace, '_glue') THEN left(namespace, length(namespace) - 5) ELSE namespace END,
       table_name
FROM lake_tables
UNION ALL
SELECT 'target', table_schema, table_name FROM target_tables WHERE table_type = 'BASE TABLE'
"""

CATALOG_COLUMNS_SQL = f"""
SELECT table_catalog, table_schema, table_name, CAST(ordinal_position AS INT) AS ordinal, column_name, data_type,
       CAST(char_max_length AS INT) AS char_length, CAST(numeric_precision AS INT) AS numeric_precision,
       CAST(numeric_scale AS INT) AS numeric_scale, is_nullable
FROM ({BASE_COLUMNS_SQL})
"""

CATALOG_PRIMARY_KEYS_SQL = """
SELECT table_catalog, table_schema, table_name, min(constraint_name) AS constraint_name,
       list(column_name ORDER BY constraint_name, ordinal_position) AS key_columns
FROM src_key_columns WHERE lower(constraint_name) LIKE 'pk_%'
GROUP BY table_catalog, table_schema, table_name
"""

CATALOG_ROW_COUNTS_SQL = """
SELECT 'source' AS tier, lower(o.database_name || '_' || o.schema_name) AS schema, o.table_name,
       CAST(sum(p.rows) AS BIGINT) AS row_count
FROM src_objects o JOIN src_partitions p ON p.object_id = o.object_id AND p.index_id IN (0, 1)
WHERE o.table_type = 'BASE TABLE'
GROUP BY o.object_id, o.database_name, o.schema_name, o.table_name
UNION ALL
SELECT 'target', table_schema, table_name, CAST(table_rows AS BIGINT) FROM target_tables WHERE table_type = 'BASE TABLE'
"""

SPLIT_COLUMN_SQL = f"""
SELECT table_catalog, table_schema, table_name,
       arg_min(column_name, ordinal_position)
         FILTER (WHERE lower(data_type) IN ('int', 'bigint', 'smallint', 'tinyint')) AS split_column
FROM ({BASE_COLUMNS_SQL}) GROUP BY table_catalog, table_schema, table_name
"""

DATE_COLUMN_SQL = f"""
SELECT table_catalog, table_schema, table_name,
       arg_min(column_name,
               CASE WHEN contains(lower(column_name), 'create') OR contains(lower(column_name), 'date')
                         OR contains(lower(column_name), 'time') THEN 0 ELSE 1000000 END + ordinal_position)
         FILTER (WHERE lower(data_type) IN ('date', 'datetime', 'datetime2', 'smalldatetime')) AS date_column
FROM ({BASE_COLUMNS_SQL}) GROUP BY table_catalog, table_schema, table_name
"""

CHANGE_TIME_COLUMNS_SQL = f"""
SELECT table_catalog, table_schema, table_name, column_name, CAST(ordinal_position AS INT) AS ordinal
FROM ({BASE_COLUMNS_SQL})
WHERE lower(data_type) IN ('datetime', 'datetime2', 'date')
  AND column_name IN ('CreatedAt', 'UpdatedAt', 'created_at', 'updated_at', 'CreateDate', 'ModifiedDate')
"""

SELECT_TABLES_SQL = """
SELECT database_name, schema_name, table_name FROM src_objects WHERE table_type = 'BASE TABLE'
"""

RESUME_TABLES_FROM_LEDGER_SQL = """
WITH l AS (SELECT table_name, CAST(row_number() OVER (ORDER BY table_name) AS INT) AS position
           FROM src_objects WHERE table_type = 'BASE TABLE' AND database_name = 'CoreLedger' AND schema_name = 'dbo')
SELECT table_name, position FROM l
WHERE position >= (SELECT min(position) FROM l WHERE table_name = 'LedgerLines')
"""

MISSING_TABLES_SQL = """
SELECT o.database_name, o.schema_name, o.table_name FROM src_objects o
WHERE o.table_type = 'BASE TABLE' AND NOT EXISTS (
  SELECT 1 FROM lake_tables l
  WHERE l.namespace = lower(o.database_name || '_' || o.schema_name) || '_glue' AND l.table_name = lower(o.table_name))
"""

EXTRA_TABLES_SQL = """
WITH s AS (SELECT DISTINCT lower(database_name || '_' || schema_name) AS s, lower(table_name) AS n
           FROM src_objects WHERE table_type = 'BASE TABLE')
SELECT 'lake' AS tier, namespace AS schema, table_name FROM lake_tables l
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.s || '_glue' = l.namespace AND s.n = l.table_name)
UNION ALL
SELECT 'target', table_schema, table_name FROM target_tables t
WHERE table_type = 'BASE TABLE' AND NOT EXISTS (SELECT 1 FROM s WHERE s.s = t.table_schema AND s.n = lower(t.table_name))
"""

TABLE_PRESENCE_SQL = """
WITH src AS (SELECT DISTINCT lower(database_name || '_' || schema_name) AS target_schema, lower(table_name) AS table_name
             FROM src_objects WHERE table_type = 'BASE TABLE'),
     lk AS (SELECT DISTINCT CASE WHEN ends_with(namespace, '_glue') THEN left(namespace, length(namespace) - 5)
                                 ELSE namespace END AS target_schema,
                            lower(table_name) AS table_name FROM lake_tables)
SELECT coalesce(src.target_schema, lk.target_schema) AS target_schema, coalesce(src.table_name, lk.table_name) AS table_name,
       src.table_name IS NOT NULL AS in_source, lk.table_name IS NOT NULL AS in_lake
FROM src FULL OUTER JOIN lk ON src.target_schema = lk.target_schema AND src.table_name = lk.table_name
"""
