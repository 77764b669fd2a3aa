"""Where the tiers keep their tables.

* :class:`CatalogStore` keeps tables in a Spark catalog (the session catalog unless a
  catalog name is given). It serves as the lake (Parquet, replaced whole, optionally
  split into day partitions) and as a target when the analytical store is reached
  through a catalog. Tables keep their definition across truncation and overwrite.
* :class:`JdbcStore` creates and loads tables in a database over JDBC, each row once even
  if Spark runs a task twice; :class:`JdbcSource` reads whole tables, on one connection or one
  connection per range split.
* :class:`FolderSource` reads source tables from Parquet files, one file per table; it
  accepts the same range splits, applied as one filtered scan per split.
"""

from __future__ import annotations

import datetime
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.functions.naming import qualified, quote_ident
from lakeferry.operators.profile import col_of, table_row_counts
from lakeferry.session import checkpoint_dir, scratch_path

#: Name of the derived partition column of day-partitioned lake tables. It is part of
#: the layout only: readers drop it and it is never loaded into the target.
DAY_COLUMN = "staging_day"
#: Table property listing the columns declared NOT NULL (catalog Parquet tables keep
#: no nullability of their own, so loads check it).
NOT_NULL_PROPERTY = "lakeferry.not_null"
#: Table property with the exact name of the source table that a table was copied from.
SOURCE_PROPERTY = "lakeferry.source"
#: Table property naming the column whose day splits the table.
DAY_OF_PROPERTY = "lakeferry.day_of"


#: Rows that a write task takes at most where the number of writers is given.
ROWS_PER_TASK = 500_000
#: Splits the stored rows of a load that is written in turns.
TURN_COLUMN = "load_turn"


class TableNotFound(LookupError):
    pass


class NameTaken(ValueError):
    """A table already holds the copy of another source table, whose name differs only by case."""


class NotNullViolation(ValueError):
    pass


_PLAIN = re.compile(r"[a-z0-9_]")
_ESCAPED = re.compile(r"_u([0-9a-f]{4,6})_")


def sql_string(value: str) -> str:
    """The body of a single-quoted Spark SQL string literal holding ``value``."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


#: Marks a table property that is kept as hex digits.
HEX = "hex:"


def property_list(properties: Mapping[str, str]) -> str:
    """Table properties as SQL. The library's own are kept as hex digits: Spark shows no property whose
    value has a word like ``url`` or ``token``, as names of columns, tables and folders may."""
    kept = {k: f"{HEX}{v.encode().hex()}" if k.startswith("lakeferry.") else v for k, v in properties.items()}
    return ", ".join(f"'{sql_string(k)}' = '{sql_string(v)}'" for k, v in kept.items())


def physical_name(name: str) -> str:
    """A name the session catalog accepts (lower-case letters, digits, ``_``): other
    characters become ``_uXXXX_`` with their code point, so names with spaces, dots or
    accents keep distinct, reversible catalog names."""
    return "".join(ch if _PLAIN.fullmatch(ch) else f"_u{ord(ch):04x}_" for ch in name.lower())


def logical_name(physical: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), physical)


def enforce_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the write on a null in a NOT NULL column, checked inline in the write's
    projection (no extra pass over the data)."""
    if not columns:
        return df
    wanted = {c.lower() for c in columns}
    return df.select(
        *[
            F.when(col_of(c).isNull(), F.raise_error(F.lit(f"NOT NULL column {c} of {table} got a null")))
            .otherwise(col_of(c))
            .alias(c)
            if c.lower() in wanted
            else col_of(c)
            for c in df.columns
        ]
    )


def select_by_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project ``df`` onto ``names`` in that order, matching names without case."""
    lookup = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in lookup]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[col_of(lookup[n.lower()]).alias(n) for n in names])


def in_turns(df: DataFrame, writers: int) -> list[DataFrame]:
    """``df`` in parts to write one after another, each with ``writers`` tasks. A large table gets
    more parts, not larger tasks, however few writers its store allows; its rows are then computed
    and stored before the first part is written."""
    turns = -(-df.count() // (writers * ROWS_PER_TASK))
    if turns <= 1:
        return [df.repartition(writers)]
    folder = scratch_path(df.sparkSession, "turns")
    dealt = df.repartition(turns * writers).withColumn(TURN_COLUMN, F.spark_partition_id() % turns)
    dealt.write.partitionBy(TURN_COLUMN).parquet(folder)
    return [df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{TURN_COLUMN}={k}").coalesce(writers) for k in range(turns)]


class CatalogStore:
    """Tables of one tier in a Spark catalog.

    ``location``: folder under which new namespaces are placed (a shared file system or
    object store path); ``prefix``: prepended to every namespace, so several
    environments can share one catalog; ``catalog``: catalog name, None for the
    session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        prefix: str = "",
        catalog: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.prefix = prefix
        self.catalog = catalog
        self.file_format = file_format

    # -- names -----------------------------------------------------------------
    def namespace(self, namespace: str) -> str:
        return physical_name(f"{self.prefix}{namespace}")

    def name(self, namespace: str, table: str) -> str:
        parts = ([self.catalog] if self.catalog else []) + [self.namespace(namespace), physical_name(table)]
        return qualified(*parts)

    def create_namespace(self, namespace: str) -> None:
        ns = self.namespace(namespace)
        full = qualified(*([self.catalog] if self.catalog else []), ns)
        where = f" LOCATION '{self.location}/{ns}.db'" if self.location else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {full}{where}")

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(namespace, table))

    def tables(self, namespace: str) -> DataFrame:
        """Table names of a namespace (empty when the namespace does not exist), without the session's
        temporary views, which Spark lists in every namespace."""
        ns = qualified(*([self.catalog] if self.catalog else []), self.namespace(namespace))
        if not self.spark.catalog.databaseExists(ns):
            return self.spark.createDataFrame([], "table_name string")
        names = [logical_name(r["tableName"]) for r in self.spark.sql(f"SHOW TABLES IN {ns}").where("NOT isTemporary").collect()]
        return self.spark.createDataFrame([(n,) for n in names], "table_name string")

    # -- reading ----------------------------------------------------------------
    def partition_columns(self, namespace: str, table: str) -> list[str]:
        rows = self.spark.sql(f"DESCRIBE TABLE {self.name(namespace, table)}").collect()
        names = [r["col_name"] for r in rows]
        if "# Partition Information" not in names:
            return []
        tail = names[names.index("# Partition Information") + 1:]
        return [n for n in tail if n and not n.startswith("#")]

    def read(self, namespace: str, table: str) -> DataFrame:
        """The table's rows, without the derived day column of a day-partitioned table."""
        df = self.read_layout(namespace, table)
        if DAY_COLUMN in self.partition_columns(namespace, table):
            return df.drop(DAY_COLUMN)
        return df

    def read_layout(self, namespace: str, table: str) -> DataFrame:
        """The table as stored, derived day column included. The file listing is
        refreshed first: other sessions (a streaming query's micro-batches, other jobs)
        may have written since this session last listed it."""
        if not self.exists(namespace, table):
            raise TableNotFound(f"{namespace}.{table}")
        name = self.name(namespace, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def count(self, namespace: str, table: str) -> int:
        return self.read_layout(namespace, table).count()

    def row_counts(self, namespace: str) -> DataFrame:
        """``table_name`` and ``row_count`` of every table of a namespace.

        Parquet tables of the session catalog are counted in one scan over the files of all of
        them, which reads only their footers; other catalogs know themselves which files count."""
        names = [r["table_name"] for r in self.tables(namespace).collect()]  # one row per table
        if not names:
            return self.spark.createDataFrame([], "table_name string, row_count long")
        if self.catalog or self.file_format != "parquet":
            return table_row_counts({n: self.read_layout(namespace, n) for n in names})
        described = self.spark.sql(f"DESCRIBE NAMESPACE {qualified(self.namespace(namespace))}")
        root = described.where("info_name = 'Location'").first()["info_value"]
        root = unquote(root.rstrip("/"))
        folders = {physical_name(n): n for n in names}
        files = self.spark.read.schema("unread int").option("recursiveFileLookup", True).parquet(*[f"{root}/{f}" for f in folders])
        depth = len(re.sub(r"^\w+:/*", "", root).strip("/").split("/"))
        folder = F.get(F.split(F.regexp_replace("_metadata.file_path", r"^\w+:/*", ""), "/"), F.lit(depth))
        counted = files.groupBy(folder.alias("folder")).count()
        listed = self.spark.createDataFrame(list(folders.items()), "folder string, table_name string")
        return listed.join(counted, "folder", "left").select("table_name", F.coalesce("count", F.lit(0)).alias("row_count"))

    def properties(self, namespace: str, table: str) -> dict[str, str]:
        shown = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(namespace, table)}").collect()
        return {r["key"]: bytes.fromhex(v.removeprefix(HEX)).decode() if (v := r["value"]).startswith(HEX) else v for r in shown}

    def not_null_columns(self, namespace: str, table: str) -> list[str]:
        return json.loads(self.properties(namespace, table).get(NOT_NULL_PROPERTY, "[]"))

    def day_column(self, namespace: str, table: str) -> str:
        """The column whose day splits the table."""
        return self.properties(namespace, table)[DAY_OF_PROPERTY]

    def check_owner(self, namespace: str, table: str, source: str) -> None:
        """Raise NameTaken if the table exists as the copy of another source table than ``source``."""
        if self.exists(namespace, table):
            owner = self.properties(namespace, table).get(SOURCE_PROPERTY, source)
            if owner != source:
                raise NameTaken(f"{namespace}.{table} already belongs to {owner}, whose name differs only by case")

    def _set_properties(self, namespace: str, table: str, properties: Mapping[str, str]) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(namespace, table)} SET TBLPROPERTIES ({property_list(properties)})")

    def describe(self, namespace: str, table: str) -> DataFrame:
        """One row per column as created: ordinal, column_name, nullable."""
        fields = self.read(namespace, table).schema.fields
        not_null = {c.lower() for c in self.not_null_columns(namespace, table)}
        return self.spark.createDataFrame(
            [(i + 1, f.name, f.name.lower() not in not_null) for i, f in enumerate(fields)],
            "ordinal int, column_name string, nullable boolean",
        )

    # -- writing ----------------------------------------------------------------
    def replace(self, df: DataFrame, namespace: str, table: str, day_of: str | None = None, source: str | None = None) -> None:
        """Create or replace the table whole with ``df``. With ``day_of``, the table is
        split into day partitions of that column; rows are rebalanced by day first, so a
        hot day is spread over several writers instead of one. ``source`` is the exact name of
        the copied table: the copy of another one is never replaced."""
        self.create_namespace(namespace)
        if source is not None:
            self.check_owner(namespace, table, source)
        writer_input = df
        if day_of is not None:
            if DAY_COLUMN in df.columns:
                raise ValueError(f"input already has a column named {DAY_COLUMN}")
            writer_input = df.withColumn(DAY_COLUMN, F.to_date(col_of(day_of))).hint("rebalance", DAY_COLUMN)
        w = writer_input.write.mode("overwrite").format(self.file_format)
        if day_of is not None:
            w = w.partitionBy(DAY_COLUMN)
        w.saveAsTable(self.name(namespace, table))
        known = {SOURCE_PROPERTY: source, DAY_OF_PROPERTY: day_of}
        if any(known.values()):
            self._set_properties(namespace, table, {k: v for k, v in known.items() if v is not None})

    def replace_days(self, df: DataFrame, namespace: str, table: str, days: Sequence[datetime.date | None]) -> None:
        """Replace the rows of the given ``days`` with ``df``, whose rows all fall on them, in a
        table that is split by day. Files of other days aren't touched. ``df`` mustn't read the
        table itself, unless it is materialised."""
        name, day_of = self.name(namespace, table), self.day_column(namespace, table)
        columns = [c for c in self.spark.table(name).columns if c != DAY_COLUMN]
        out = enforce_not_null(select_by_name(df, columns), self.not_null_columns(namespace, table), name)
        out = out.withColumn(DAY_COLUMN, F.to_date(col_of(day_of)))
        written = {r[0] for r in out.select(DAY_COLUMN).distinct().collect()}  # one row per day
        if written - set(days):
            raise ValueError(f"rows of other days than those to replace: {sorted(map(str, written - set(days)))[:5]}")
        # Only a write to the table's folder takes the overwrite mode for itself; for inserts it is a
        # setting of the session, which would also change what other jobs overwrite.
        where = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
        w = out.hint("rebalance", DAY_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        w.partitionBy(DAY_COLUMN).format(self.file_format).save(where)
        listed = {r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        new = [d for d in written if str(d) not in listed]
        for action, between, some in (("ADD IF NOT EXISTS", " ", new), ("DROP IF EXISTS", ", ", [d for d in days if d not in written])):
            for k in range(0, len(some), 500):
                parts = [f"PARTITION ({DAY_COLUMN} = {'NULL' if d is None else f"DATE '{d}'"})" for d in some[k : k + 500]]
                self.spark.sql(f"ALTER TABLE {name} {action} {between.join(parts)}")

    def create(
        self,
        namespace: str,
        table: str,
        fields: Sequence[tuple[str, T.DataType, bool]],
        properties: Mapping[str, str] | None = None,
        day_of: str | None = None,
        statement: str | None = None,
    ) -> bool:
        """Create the table if absent from ``(name, type, nullable)`` fields, split into day
        partitions of ``day_of`` if given; an existing table is left untouched, but that of
        another source table is refused. Returns whether it was created. ``statement`` is for
        stores that run their own SQL."""
        if not fields:
            raise ValueError(f"{namespace}.{table} has no columns")
        self.create_namespace(namespace)
        if self.exists(namespace, table):
            self.check_owner(namespace, table, table)
            return False
        props = {SOURCE_PROPERTY: table, **(properties or {})}
        split = ""
        if day_of is not None:
            fields = [*fields, (DAY_COLUMN, T.DateType(), True)]
            props[DAY_OF_PROPERTY], split = day_of, f"PARTITIONED BY ({DAY_COLUMN}) "
        props[NOT_NULL_PROPERTY] = json.dumps([n for n, _, nullable in fields if not nullable])
        cols = ", ".join(f"{quote_ident(n)} {t.simpleString()}" for n, t, _ in fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(namespace, table)} ({cols}) "
            f"USING {self.file_format} {split}TBLPROPERTIES ({property_list(props)})"
        )
        return True

    def _prepared(self, df: DataFrame, namespace: str, table: str, writers: int | None) -> tuple[DataFrame, str]:
        name = self.name(namespace, table)
        if not self.exists(namespace, table):
            raise TableNotFound(f"{namespace}.{table}")
        columns = self.spark.table(name).columns
        if columns[-1] == DAY_COLUMN:
            day_of = self.day_column(namespace, table)
            df = df.withColumn(DAY_COLUMN, F.to_date(col_of(day_of)))
            if writers is None:
                df = df.hint("rebalance", DAY_COLUMN)
        return enforce_not_null(select_by_name(df, columns), self.not_null_columns(namespace, table), name), name

    def append(self, df: DataFrame, namespace: str, table: str, writers: int | None = None, batch_size: int | None = None) -> None:
        """Insert ``df`` (columns matched by name, without case) into the table, with
        exactly ``writers`` concurrent writers when given. Files have no batches, so
        ``batch_size`` isn't used here."""
        out, name = self._prepared(df, namespace, table, writers)
        for part in [out] if writers is None else in_turns(out, writers):
            part.write.insertInto(name)

    def overwrite(self, df: DataFrame, namespace: str, table: str, writers: int | None = None, batch_size: int | None = None) -> None:
        """Replace the table's rows with ``df``, keeping its definition. If the table has rows,
        the new ones are computed and checked before the old ones go, so that an input that can't
        be read or breaks a rule leaves the table as it was."""
        out, name = self._prepared(df, namespace, table, writers)
        first, *others = [out] if writers is None else in_turns(out, writers)
        if not others and not self.spark.table(name).isEmpty():
            checkpoint_dir(self.spark)
            first = first.checkpoint()
        first.write.insertInto(name, overwrite=True)
        for part in others:
            part.write.insertInto(name)

    def truncate(self, namespace: str, table: str) -> None:
        """Remove every row, keeping the definition."""
        name = self.name(namespace, table)
        empty = self.spark.table(name).limit(0)
        empty.write.insertInto(name, overwrite=True)


def range_predicates(column: str, bounds: Sequence[int], quote: Callable[[str], str] = quote_ident) -> list[str]:
    """SQL predicates of the splits cut at ascending inner ``bounds``: the first split
    is open below and takes null keys, the last is open above, so every row falls in
    exactly one split whatever the bounds. ``quote`` writes a name as the source's SQL
    wants it."""
    c = quote(column)
    cuts = sorted(set(int(b) for b in bounds))
    if not cuts:
        return ["1 = 1"]
    preds = [f"{c} < {cuts[0]} OR {c} IS NULL"]
    preds += [f"{c} >= {lo} AND {c} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{c} >= {cuts[-1]}")
    return preds


def stride_bounds(lower: int, upper: int, splits: int) -> list[int]:
    """Inner bounds of ``splits`` equal-width ranges over ``[lower, upper]``; a range
    narrower than the split count gives fewer splits."""
    if splits <= 1 or upper <= lower:
        return []
    width = upper - lower + 1
    return sorted({lower + (width * i) // splits for i in range(1, splits)} - {lower})


class FolderSource:
    """Source tables held as Parquet files, standing in for a source database."""

    def __init__(self, spark: SparkSession, paths: Mapping[tuple[str, str, str], str]):
        self.spark = spark
        self.paths = {tuple(k): v for k, v in paths.items()}

    def has(self, database: str, schema: str, table: str) -> bool:
        return (database, schema, table) in self.paths

    def quote(self, name: str) -> str:
        return quote_ident(name)

    def read(self, database: str, schema: str, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        key = (database, schema, table)
        if key not in self.paths:
            raise TableNotFound(".".join(key))
        df = self.rows(key)
        # Spark splits files by itself: one scan takes every row of all ranges.
        return df.where(" OR ".join(f"({p})" for p in predicates)) if predicates else df

    def rows(self, key: tuple[str, str, str]) -> DataFrame:
        return self.spark.read.parquet(self.paths[key])

    def profile(self, database: str, schema: str, table: str, column: str | None) -> tuple[int, object, object]:
        """Row count and the split column's bounds, in one aggregate."""
        df = self.read(database, schema, table)
        if column is None:
            return df.count(), None, None
        r = df.agg(F.count(F.lit(1)), F.min(col_of(column)), F.max(col_of(column))).first()
        return r[0], r[1], r[2]


class JdbcSource:
    """Source tables read over JDBC. Given predicates, a table is read in as many ranges, over
    ``connections`` connections at most: each task reads several ranges in turn, so ranges can be
    small, and quick to read again, however few connections the database allows."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str], fetch_size: int = 50_000, connections: int = 50):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.fetch_size = fetch_size
        self.connections = connections

    def quote(self, name: str) -> str:
        return f"[{name.replace(']', ']]')}]"

    def table_ref(self, database: str, schema: str, table: str) -> str:
        return ".".join(map(self.quote, (database, schema, table)))

    def options(self, database: str, schema: str, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": self.table_ref(database, schema, table),
            "fetchsize": str(self.fetch_size),
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def read(self, database: str, schema: str, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        opts = self.options(database, schema, table)
        if predicates:
            return self.ranges(opts, predicates).coalesce(self.connections)
        return self.spark.read.format("jdbc").options(**opts).load()

    def ranges(self, options: Mapping[str, str], predicates: Sequence[str]) -> DataFrame:
        """A table with one partition per predicate."""
        props = {k: v for k, v in options.items() if k not in ("url", "dbtable")}
        return self.spark.read.jdbc(options["url"], options["dbtable"], predicates=list(predicates), properties=props)

    def profile(self, database: str, schema: str, table: str, column: str | None) -> tuple[int, object, object]:
        """Row count and bounds computed by the database (one pushed-down query)."""
        ref = self.table_ref(database, schema, table)
        if column is None:
            q = f"SELECT COUNT(*) AS n, NULL AS lo, NULL AS hi FROM {ref}"
        else:
            c = "[" + column.replace("]", "]]") + "]"
            q = f"SELECT COUNT(*) AS n, MIN({c}) AS lo, MAX({c}) AS hi FROM {ref}"
        r = self.spark.read.format("jdbc").options(url=self.url, query=q, **self.properties).load().first()
        return r[0], r[1], r[2]

    #: Catalog queries of a SQL Server-style source; each returns its table in the shape
    #: the catalog operators read (same column names as the metadata tables).
    CATALOG_QUERIES = {
        "src_objects": (
            "SELECT CAST(o.object_id AS BIGINT) AS object_id, DB_NAME() AS database_name, s.schema_id,"
            " s.name AS schema_name, o.name AS table_name,"
            " CASE o.type WHEN 'U' THEN 'BASE TABLE' ELSE 'VIEW' END AS table_type, o.create_date, o.modify_date"
            " FROM sys.objects o JOIN sys.schemas s ON s.schema_id = o.schema_id WHERE o.type IN ('U', 'V')"
        ),
        "src_columns": (
            "SELECT TABLE_CATALOG AS table_catalog, TABLE_SCHEMA AS table_schema, TABLE_NAME AS table_name,"
            " ORDINAL_POSITION AS ordinal_position, COLUMN_NAME AS column_name, DATA_TYPE AS data_type,"
            " CHARACTER_MAXIMUM_LENGTH AS char_max_length, NUMERIC_PRECISION AS numeric_precision,"
            " NUMERIC_SCALE AS numeric_scale, IS_NULLABLE AS is_nullable, COLUMN_DEFAULT AS column_default"
            " FROM INFORMATION_SCHEMA.COLUMNS"
        ),
        "src_key_columns": (
            "SELECT CONSTRAINT_NAME AS constraint_name, TABLE_CATALOG AS table_catalog, TABLE_SCHEMA AS table_schema,"
            " TABLE_NAME AS table_name, COLUMN_NAME AS column_name, ORDINAL_POSITION AS ordinal_position"
            " FROM INFORMATION_SCHEMA.KEY_COLUMN_USAGE"
        ),
        "src_partitions": (
            "SELECT partition_id, CAST(object_id AS BIGINT) AS object_id, index_id, partition_number, rows"
            " FROM sys.partitions"
        ),
    }

    def catalog(self, name: str) -> DataFrame:
        """One of the source's catalog tables, read with a single query."""
        q = self.CATALOG_QUERIES[name]
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=q, preferTimestampNTZ="true", **self.properties)
            .load()
        )


#: Numbers the rows of one load in its side table.
LOAD_ROW = "load_row"


class JdbcStore:
    """Target tables in a database reached over JDBC.

    Spark may run a write task twice, and a database keeps what both inserted. So every load goes
    to a side table first, its rows numbered; one statement then moves each number once to the
    target. Replacing a table fills a second one and swaps their names, so readers always see
    either the old rows or all new ones.

    ``swap`` is the database's statement for swapping two tables' names.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str], batch_size: int = 500_000,
                 swap: str = "ALTER TABLE {table} SWAP WITH {other}"):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batch_size = batch_size
        self.swap = swap

    def name(self, namespace: str, table: str) -> str:
        return qualified(namespace, table)

    #: The target's table listing, in the shape of the ``target_tables`` metadata table.
    TABLES_QUERY = (
        "SELECT table_schema, table_name, table_type, engine, table_rows, create_time, update_time"
        " FROM information_schema.tables"
    )

    def query(self, sql: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(url=self.url, query=sql, preferTimestampNTZ="true", **self.properties).load()

    def execute(self, *statements: str) -> None:
        """Run statements one after another on one connection."""
        jvm = self.spark.sparkContext._jvm
        options = jvm.java.util.Properties()
        for key, value in self.properties.items():
            options.setProperty(key, value)
        if driver := self.properties.get("driver"):
            # A driver that came with the session's packages is known to this class loader only.
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            connection = loader.loadClass(driver).getDeclaredConstructor().newInstance().connect(self.url, options)
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
        finally:
            connection.close()

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.query(f"SELECT * FROM {self.name(namespace, table)}")

    def catalog_tables(self) -> DataFrame:
        """Every table and view the target lists, with its statistics row count."""
        return self.query(self.TABLES_QUERY)

    def count(self, namespace: str, table: str) -> int:
        return self.query(f"SELECT COUNT(*) AS n FROM {self.name(namespace, table)}").first()[0]

    def write_rows(self, df: DataFrame, namespace: str, table: str, batch_size: int | None) -> None:
        """Insert rows in batches; Spark creates the table."""
        options = {"url": self.url, "dbtable": self.name(namespace, table), "batchsize": str(batch_size or self.batch_size), "isolationLevel": "NONE"}
        df.write.format("jdbc").options(**options, **self.properties).mode("append").save()

    def append(self, df: DataFrame, namespace: str, table: str, writers: int | None = None, batch_size: int | None = None) -> None:
        """Add the rows of ``df``, each exactly once, with ``writers`` connections at a time if
        given. The target is untouched until all rows are in the side table."""
        side, columns = f"{table}__load_{uuid.uuid4().hex[:8]}", ", ".join(map(quote_ident, df.columns))
        # Stored before they are written: a task that runs again finds the same rows and numbers.
        checkpoint_dir(self.spark)
        rows = df.withColumn(LOAD_ROW, F.monotonically_increasing_id()).checkpoint()
        expected, source = rows.count(), self.name(namespace, side)
        if not expected:
            return
        try:
            for part in [rows] if writers is None else in_turns(rows, writers):
                self.write_rows(part, namespace, side, batch_size)
            arrived = self.query(f"SELECT COUNT(DISTINCT {LOAD_ROW}) AS n FROM {source}").first()[0]
            if arrived != expected:
                raise RuntimeError(f"{arrived} of {expected} rows arrived; {namespace}.{table} is unchanged")
            once = f"SELECT *, ROW_NUMBER() OVER (PARTITION BY {LOAD_ROW} ORDER BY {LOAD_ROW}) AS load_copy FROM {source}"
            self.execute(f"INSERT INTO {self.name(namespace, table)} ({columns}) SELECT {columns} FROM ({once}) AS loaded WHERE load_copy = 1")
        finally:
            self.execute(f"DROP TABLE IF EXISTS {source}")

    def overwrite(self, df: DataFrame, namespace: str, table: str, writers: int | None = None, batch_size: int | None = None) -> None:
        """Replace the table's rows, keeping its definition. A load that fails leaves the old rows."""
        new = f"{table}__new_{uuid.uuid4().hex[:8]}"
        self.execute(f"CREATE TABLE {self.name(namespace, new)} LIKE {self.name(namespace, table)}")
        try:
            self.append(df, namespace, new, writers, batch_size)
            self.execute(self.swap.format(table=self.name(namespace, table), other=quote_ident(new)))
        finally:
            self.execute(f"DROP TABLE {self.name(namespace, new)}")

    def truncate(self, namespace: str, table: str) -> None:
        self.execute(f"TRUNCATE TABLE {self.name(namespace, table)}")

    def create(self, namespace: str, table: str, fields, properties=None, day_of: str | None = None, statement: str | None = None) -> bool:
        """Create the database and the table if absent, by the generated ``statement``. How the
        table is split is the statement's affair, so ``day_of`` isn't used."""
        if not fields or statement is None:
            raise ValueError(f"{namespace}.{table} needs columns and a statement that creates it")
        self.execute(f"CREATE DATABASE IF NOT EXISTS {quote_ident(namespace)}", statement)
        return True


def split_read(source, database: str, schema: str, table: str, column: str | None, bounds: Sequence[int]) -> DataFrame:
    """Read a source table with one range split per connection (one connection when
    there is no split column)."""
    if column is None:
        return source.read(database, schema, table)
    return source.read(database, schema, table, predicates=range_predicates(column, bounds, source.quote))

