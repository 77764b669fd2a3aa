"""Schema operators: audit columns, name folding, type mapping, target DDL, and
conforming table data to the mapped types."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeferry.functions.naming import quote_ident, quote_ident_col
from lakeferry.functions.types import (
    AUDIT_COLUMN_TYPES,
    KNOWN_SOURCE_TYPES,
    decimal_integer_digits,
    integer_range,
    length_limit,
    spark_type_of,
    target_type_col,
)
from lakeferry.operators.catalog import BASE_COLUMNS_SQL, TABLE_KEY, base_table_columns, base_tables
from lakeferry.operators.profile import col_of

AUDIT_COLUMNS = tuple(name for name, _ in AUDIT_COLUMN_TYPES)


class NameCollision(ValueError):
    """Two column names would become one, or a column would overwrite an audit column."""


def audit_columns(df: DataFrame, run_time: str, source_schema: str) -> DataFrame:
    """Append ``migrated_at`` (one ISO-8601 time for the whole extract) and
    ``source_schema`` as the last two columns. Refuses input that already has either."""
    taken = [c for c in df.columns if c.lower() in AUDIT_COLUMNS]
    if taken:
        raise NameCollision(f"input already has audit column(s): {taken}")
    return df.select("*", F.lit(run_time).alias("migrated_at"), F.lit(source_schema).alias("source_schema"))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form, literally; refuses collisions."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        dupes = sorted({c for c in lowered if lowered.count(c) > 1})
        raise NameCollision(f"column names collide when lower-cased: {dupes}")
    return df.toDF(*lowered)


def map_types(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Target type of every base-table column."""
    cols = base_table_columns(src_objects, src_columns)
    return cols.select(
        *TABLE_KEY,
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "column_name",
        target_type_col(F.col("data_type"), F.col("char_max_length"), F.col("numeric_precision"),
                        F.col("numeric_scale")).alias("target_type"),
    )


def unmapped_types(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Source types outside the type table (they fall back to STRING), with usage."""
    cols = base_table_columns(src_objects, src_columns).withColumn("t", F.lower(F.col("data_type")))
    return (
        cols.where(~F.col("t").isin(*KNOWN_SOURCE_TYPES))
        .groupBy(F.col("t").alias("data_type"))
        .agg(F.count(F.lit(1)).alias("columns"), F.count_distinct(*TABLE_KEY).alias("tables"))
    )


#: Fixed tail of every generated statement: duplicate key and hash distribution on the
#: first column, 10 buckets, one replica, LZ4 compression.
DDL_TAIL = (
    ") ENGINE=OLAP\n"
    "DUPLICATE KEY({c1})\n"
    "DISTRIBUTED BY HASH({c1}) BUCKETS 10\n"
    "PROPERTIES (\n"
    '  "replication_num" = "1",\n'
    '  "compression" = "LZ4"\n'
    ");"
)


def target_ddl(src_objects: DataFrame, src_columns: DataFrame) -> DataFrame:
    """One ``CREATE TABLE IF NOT EXISTS`` statement per base table, assembled by a
    grouped aggregate. A column named like an audit column, or a table without column
    rows, gives a null statement and an error."""
    cols = base_table_columns(src_objects, src_columns).select(
        *TABLE_KEY,
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "column_name",
        "is_nullable",
        target_type_col(F.col("data_type"), F.col("char_max_length"), F.col("numeric_precision"),
                        F.col("numeric_scale")).alias("target_type"),
    )
    line = F.concat(
        F.lit("  "),
        quote_ident_col(F.col("column_name")),
        F.lit(" "),
        F.col("target_type"),
        F.when(F.col("is_nullable") == "NO", F.lit(" NOT NULL")).otherwise(F.lit("")),
        F.lit(","),
    )
    per_table = cols.groupBy(*TABLE_KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", line.alias("line")))), lambda s: s["line"]).alias(
            "lines"
        ),
        F.min_by(quote_ident_col(F.col("column_name")), F.col("ordinal")).alias("c1"),
        F.count_if(F.lower(F.col("column_name")).isin(*AUDIT_COLUMNS)).alias("collisions"),
    )
    tables = base_tables(src_objects).select(
        F.col("database_name").alias("table_catalog"),
        F.col("schema_name").alias("table_schema"),
        "table_name",
        "target_schema",
    ).dropDuplicates(list(TABLE_KEY))
    j = tables.join(per_table, list(TABLE_KEY), "left")
    audit = "\n".join(f"  {quote_ident(n)} {t}," for n, t in AUDIT_COLUMN_TYPES).rstrip(",")
    head = F.concat(
        F.lit("CREATE TABLE IF NOT EXISTS "),
        quote_ident_col(F.col("target_schema")),
        F.lit("."),
        quote_ident_col(F.col("table_name")),
        F.lit(" ("),
    )
    tail = F.replace(F.lit(DDL_TAIL), F.lit("{c1}"), F.col("c1"))
    ddl = F.array_join(F.concat(F.array(head), F.col("lines"), F.array(F.lit(audit), tail)), "\n")
    return j.select(
        *TABLE_KEY,
        F.when(F.col("lines").isNull() | (F.col("collisions") > 0), F.lit(None).cast("string"))
        .otherwise(ddl)
        .alias("ddl"),
        F.when(F.col("lines").isNull(), F.lit("table has no column rows"))
        .when(F.col("collisions") > 0, F.lit("audit column collision"))
        .alias("error"),
    )


def create_statement(namespace: str, table: str, catalog_rows: Sequence[Row]) -> str:
    """The statement of ``target_ddl`` for one table, from its mapped column rows."""
    lines = [f"  {quote_ident(r['column_name'])} {r['target_type']}{' NOT NULL' if r['is_nullable'] == 'NO' else ''}," for r in catalog_rows]
    audit = ",\n".join(f"  {quote_ident(n)} {t}" for n, t in AUDIT_COLUMN_TYPES)
    head = f"CREATE TABLE IF NOT EXISTS {quote_ident(namespace)}.{quote_ident(table)} ("
    return "\n".join([head, *lines, audit, DDL_TAIL.replace("{c1}", quote_ident(catalog_rows[0]["column_name"]))])


def table_catalog_rows(columns: DataFrame, catalog: str, schema: str, table: str) -> list[Row]:
    """The mapped column rows of one table, in ordinal order (one row per column)."""
    own = (F.col("table_catalog") == catalog) & (F.col("table_schema") == schema) & (F.col("table_name") == table)
    return estate_catalog_rows(columns.where(own)).get((catalog, schema, table), [])


def estate_catalog_rows(columns: DataFrame) -> dict[tuple[str, str, str], list[Row]]:
    """The mapped column rows of every table, as ``table_catalog_rows`` gives them for one:
    jobs over many tables read the catalog once."""
    mapped = columns.select(
        *TABLE_KEY,
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "column_name",
        "is_nullable",
        target_type_col(F.col("data_type"), F.col("char_max_length"), F.col("numeric_precision"),
                        F.col("numeric_scale")).alias("target_type"),
    )
    tables: dict[tuple[str, str, str], dict[int, Row]] = {}
    for r in mapped.collect():
        tables.setdefault((r["table_catalog"], r["table_schema"], r["table_name"]), {})[r["ordinal"]] = r
    return {key: [rows[k] for k in sorted(rows)] for key, rows in tables.items()}


def _resolve(df: DataFrame, name: str) -> str | None:
    if name in df.columns:
        return name
    folded = [c for c in df.columns if c.lower() == name.lower()]
    return folded[0] if len(folded) == 1 else None


def conform_table(df: DataFrame, catalog_rows: Sequence[Row]) -> DataFrame:
    """Cast every catalogued column to the Spark type of its mapped target type; a
    value that cannot be cast becomes null. Other columns pass unchanged."""
    types = {}
    for r in catalog_rows:
        actual = _resolve(df, r["column_name"])
        if actual is not None:
            types[actual] = spark_type_of(r["target_type"])
    out = []
    for c in df.columns:
        if c in types and df.schema[c].dataType != types[c]:
            out.append(col_of(c).try_cast(types[c]).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


def violation_aggregates(df: DataFrame, catalog_rows: Sequence[Row]):
    """Aggregate expressions counting, per catalogued column, values that break the
    target's length limit, numeric range or NOT NULL rule; and the column specs
    ``(index, name, target type, column in df or None)`` they belong to."""
    aggs, specs = [], []
    for i, r in enumerate(catalog_rows):
        name, ttype = r["column_name"], r["target_type"]
        actual = _resolve(df, name)
        specs.append((i, name, ttype, actual))
        if actual is None:
            continue
        c = col_of(actual)
        kind = df.schema[actual].dataType.typeName()
        limit = length_limit(ttype)
        if limit is None:
            length_bad = F.lit(False)
        elif kind == "binary":
            length_bad = F.length(c) > limit
        else:
            length_bad = F.octet_length(c.cast("string")) > limit
        rng = integer_range(ttype)
        digits = decimal_integer_digits(ttype)
        if rng is not None and kind in ("byte", "short", "integer", "long", "decimal"):
            range_bad = (c < F.lit(rng[0])) | (c > F.lit(rng[1]))
        elif digits is not None and kind in ("byte", "short", "integer", "long", "decimal"):
            # |x| >= 10^d exactly when x has more than d integer digits; x isn't cast, which
            # would round 9999.99 up
            range_bad = F.abs(c) >= F.lit(Decimal(10**digits)) if digits < 38 else F.lit(False)
        elif digits is not None and kind in ("float", "double"):
            range_bad = F.abs(c.cast("double")) >= F.lit(10.0**digits)
        else:
            range_bad = F.lit(False)
        null_bad = c.isNull() if r["is_nullable"] == "NO" else F.lit(False)
        aggs += [
            F.count_if(c.isNotNull() & length_bad).alias(f"l{i}"),
            F.count_if(c.isNotNull() & range_bad).alias(f"r{i}"),
            F.count_if(null_bad).alias(f"n{i}"),
        ]
    return aggs, specs


def violations_by_column(metrics: dict, specs) -> dict[str, int]:
    """Total violations per column from observed or collected aggregate values."""
    return {
        name: metrics[f"l{i}"] + metrics[f"r{i}"] + metrics[f"n{i}"]
        for i, name, _, actual in specs
        if actual is not None
    }


def conform_violations(df: DataFrame, catalog_rows: Sequence[Row]) -> DataFrame:
    """Per catalogued column, values that break the target's length limit, numeric
    range or NOT NULL rule; one aggregate pass over the data."""
    aggs, specs = violation_aggregates(df, catalog_rows)
    spark = df.sparkSession
    schema = "column_name string, target_type string, length_violations bigint, range_violations bigint, null_violations bigint"
    if not aggs:
        return spark.createDataFrame([(n, t, None, None, None) for _, n, t, _ in specs], schema)
    counted = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ttype).alias("target_type"),
            (F.col(f"l{i}") if actual else F.lit(None)).cast("bigint").alias("length_violations"),
            (F.col(f"r{i}") if actual else F.lit(None)).cast("bigint").alias("range_violations"),
            (F.col(f"n{i}") if actual else F.lit(None)).cast("bigint").alias("null_violations"),
        )
        for i, name, ttype, actual in specs
    ]
    return counted.select(F.inline(F.array(*rows)))


# Reference SQL (DuckDB), used by the tests.

TARGET_TYPE_SQL = """
CASE WHEN t IN ('char', 'varchar') AND n > 0 THEN 'VARCHAR(' || least(n + greatest(50, least(n // 5, 500)), 65535) || ')'
     WHEN t IN ('nchar', 'nvarchar') AND n > 0 THEN 'VARCHAR(' || least(2 * n + greatest(50, least(n // 5, 500)), 65535) || ')'
     WHEN t IN ('varchar', 'nvarchar') AND n = -1 THEN 'STRING'
     WHEN t IN ('char', 'nchar') THEN 'CHAR'
     WHEN t IN ('varchar', 'nvarchar') THEN 'VARCHAR'
     WHEN t IN ('decimal', 'numeric') THEN
       CASE WHEN numeric_precision IS NOT NULL
            THEN 'DECIMAL(' || CAST(numeric_precision AS INT) || ',' || coalesce(CAST(numeric_scale AS INT), 0) || ')'
            ELSE 'DECIMAL' END
     WHEN t IN ('binary', 'varbinary') THEN CASE WHEN n > 0 THEN 'VARBINARY(' || n || ')' ELSE 'VARBINARY' END
     WHEN t = 'bit' THEN 'BOOLEAN' WHEN t IN ('tinyint', 'smallint') THEN 'SMALLINT' WHEN t = 'int' THEN 'INT'
     WHEN t = 'bigint' THEN 'BIGINT' WHEN t = 'money' THEN 'DECIMAL(19,4)' WHEN t = 'smallmoney' THEN 'DECIMAL(10,4)'
     WHEN t = 'float' THEN 'DOUBLE' WHEN t = 'real' THEN 'FLOAT' WHEN t IN ('text', 'ntext', 'xml') THEN 'STRING'
     WHEN t = 'date' THEN 'DATE' WHEN t = 'time' THEN 'VARCHAR(16)'
     WHEN t IN ('datetime', 'datetime2', 'smalldatetime') THEN 'DATETIME' WHEN t = 'datetimeoffset' THEN 'VARCHAR(34)'
     WHEN t = 'image' THEN 'VARBINARY' WHEN t = 'uniqueidentifier' THEN 'VARCHAR(36)' WHEN t = 'json' THEN 'JSON'
     ELSE 'STRING' END
"""

MAPPED_COLUMNS_SQL = f"""
SELECT table_catalog, table_schema, table_name, CAST(ordinal_position AS INT) AS ordinal, column_name, is_nullable,
       {TARGET_TYPE_SQL} AS target_type
FROM (SELECT *, lower(data_type) AS t, CAST(char_max_length AS BIGINT) AS n FROM ({BASE_COLUMNS_SQL}))
"""

MAP_TYPES_SQL = f"""
SELECT table_catalog, table_schema, table_name, ordinal, column_name, target_type FROM ({MAPPED_COLUMNS_SQL})
"""

UNMAPPED_TYPES_SQL = f"""
SELECT lower(data_type) AS data_type, count(*) AS columns,
       count(DISTINCT (table_catalog, table_schema, table_name)) AS tables
FROM ({BASE_COLUMNS_SQL})
WHERE lower(data_type) NOT IN ({", ".join(f"'{t}'" for t in KNOWN_SOURCE_TYPES)})
GROUP BY 1
"""

TARGET_DDL_SQL = f"""
WITH per AS (
  SELECT table_catalog, table_schema, table_name,
         string_agg('  `' || replace(column_name, '`', '``') || '` ' || target_type
                    || CASE WHEN is_nullable = 'NO' THEN ' NOT NULL' ELSE '' END || ',', chr(10) ORDER BY ordinal) AS body,
         arg_min('`' || replace(column_name, '`', '``') || '`', ordinal) AS c1,
         count(*) FILTER (WHERE lower(column_name) IN ('migrated_at', 'source_schema')) AS collisions
  FROM ({MAPPED_COLUMNS_SQL}) GROUP BY table_catalog, table_schema, table_name),
t AS (SELECT DISTINCT database_name AS table_catalog, schema_name AS table_schema, table_name,
             lower(database_name || '_' || schema_name) AS ts
      FROM src_objects WHERE table_type = 'BASE TABLE')
SELECT t.table_catalog, t.table_schema, t.table_name,
       CASE WHEN per.body IS NULL OR per.collisions > 0 THEN NULL ELSE
         'CREATE TABLE IF NOT EXISTS `' || replace(t.ts, '`', '``') || '`.`' || replace(t.table_name, '`', '``') || '` ('
         || chr(10) || per.body || chr(10) || '  `migrated_at` VARCHAR(64),' || chr(10) || '  `source_schema` VARCHAR(255)'
         || chr(10) || ') ENGINE=OLAP' || chr(10) || 'DUPLICATE KEY(' || per.c1 || ')' || chr(10)
         || 'DISTRIBUTED BY HASH(' || per.c1 || ') BUCKETS 10' || chr(10) || 'PROPERTIES (' || chr(10)
         || '  "replication_num" = "1",' || chr(10) || '  "compression" = "LZ4"' || chr(10) || ');' END AS ddl,
       CASE WHEN per.body IS NULL THEN 'table has no column rows'
            WHEN per.collisions > 0 THEN 'audit column collision' END AS error
FROM t LEFT JOIN per USING (table_catalog, table_schema, table_name)
"""
