"""Loading the target: create from the mapped catalog, batched and throttled loads,
truncate-and-reload, verified append and keyed merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeferry.functions.rules import bounded_writers, writer_count
from lakeferry.functions.types import AUDIT_COLUMN_TYPES, spark_type_of
from lakeferry.operators.changes import same_rows
from lakeferry.operators.profile import col_of
from lakeferry.operators.resume import orphan_rows
from lakeferry.operators.schema import AUDIT_COLUMNS, NameCollision, create_statement
from lakeferry.session import checkpoint_dir
from lakeferry.sources.stores import DAY_COLUMN
from lakeferry.sources.together import Definition, Written, lines_of_tables, renamed, replace_together


@dataclass
class LoadReport:
    table: str
    before: int | None
    input_rows: int | None
    after: int
    passed: bool
    action: str = ""


def target_fields(catalog_rows: Sequence[Row]):
    """``(name, Spark type, nullable)`` of the target table: the mapped source columns in
    ordinal order, then the two audit columns."""
    if not catalog_rows:
        raise ValueError("the table has no column rows in the catalog")
    taken = [r["column_name"] for r in catalog_rows if r["column_name"].lower() in AUDIT_COLUMNS]
    if taken:
        raise NameCollision(f"audit column collision: {taken}")
    fields = [(r["column_name"], spark_type_of(r["target_type"]), r["is_nullable"] != "NO") for r in catalog_rows]
    fields += [(n, spark_type_of(t), True) for n, t in AUDIT_COLUMN_TYPES]
    return fields


def target_create(target, namespace: str, table: str, catalog_rows: Sequence[Row], day_of: str | None = None) -> bool:
    """Create the target database and table if absent, split by the day of ``day_of`` if given;
    an existing table is left as it is. A table without column rows fails and creates nothing."""
    fields = target_fields(catalog_rows)
    return target.create(namespace, table, fields, day_of=day_of, statement=create_statement(namespace, table, catalog_rows))


def filled(df: DataFrame) -> tuple[int, int]:
    """Rows, and values that aren't null, audit columns excluded; one pass."""
    columns = [c for c in df.columns if c.lower() not in AUDIT_COLUMNS]
    counts = df.agg(F.count(F.lit(1)), *[F.count(col_of(c)) for c in columns]).first()
    return counts[0], sum(counts[1:])


def load_together(target, folders: Mapping[int, str], tables: Mapping[int, Definition], parallel: int = 8) -> tuple[Written, dict[int, int]]:
    """Replace the rows of many target ``tables`` in one plan, creating those that are absent, from
    lake copies that were written together; ``folders`` are theirs. A table whose copy has a null in
    a NOT NULL column stays as it was. Returns what was written and the rows read of each copy."""
    lines = lines_of_tables(target.spark, folders)
    needed = target.spark.createDataFrame([(k, [n.lower() for n, _, nullable in t.fields if not nullable]) for k, t in tables.items()], "place long, needed array<string>")
    missing = F.get(F.array_except("needed", F.json_object_keys("value")), F.lit(0))
    found = lines.join(needed, "place").groupBy("place").agg(F.count("*"), F.min(missing)).collect()  # one row per table
    wrong = {r[0]: f"NotNullViolation: NOT NULL column {r[2]} got a null" for r in found if r[2] is not None}
    right = {k: t for k, t in tables.items() if k not in wrong}
    written = replace_together(target, renamed(lines, {k: [n for n, _, _ in t.fields] for k, t in right.items()}), right, parallel=parallel)
    written.errors |= wrong
    return written, dict.fromkeys(tables, 0) | {r[0]: r[1] for r in found}


def without_layout(df: DataFrame) -> DataFrame:
    return df.drop(DAY_COLUMN) if DAY_COLUMN in df.columns else df


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared checkpoint folder, so a
    write may change the tables ``df`` was computed from."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def jdbc_load(df: DataFrame, target, namespace: str, table: str, mode: str = "append", writers: int | None = None) -> None:
    """Batched load: ``append`` adds rows; ``overwrite`` replaces them and keeps the
    table definition."""
    if mode == "append":
        target.append(without_layout(df), namespace, table, writers)
    elif mode == "overwrite":
        target.overwrite(without_layout(df), namespace, table, writers)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def throttled_load(
    df: DataFrame, target, namespace: str, table: str, writers: int | None = None, configured: int = 50
) -> int:
    """Append with exactly ``w`` concurrent writers by the writer rule; returns ``w``."""
    # Counting partitions runs the input's shuffles, so only where the rule asks for them.
    needed = writers is None and configured <= 0
    w = writer_count(df.rdd.getNumPartitions() if needed else 0, writers, configured)
    target.append(without_layout(df), namespace, table, writers=w)
    return w


def truncate_reload(lake_df: DataFrame, target, namespace: str, table: str, writers: int | None = None) -> LoadReport:
    """Resolve and count the lake input first (an unreadable input leaves the target
    untouched), then replace the target's rows keeping its definition, then verify. Unless
    given, there is a writer for every million rows."""
    src = without_layout(lake_df)
    n = src.count()
    target.overwrite(src, namespace, table, writers=writers or bounded_writers(n))
    after = target.count(namespace, table)
    return LoadReport(table, None, n, after, after == n, "TRUNCATE_RELOAD")


def append_verified(df: DataFrame, target, namespace: str, table: str, writers: int | None = None) -> LoadReport:
    """Plain append with ``writers`` writers, or one for every million rows; passes when the target grew by exactly the
    input's row count (an empty input passes)."""
    src = without_layout(df)
    before = target.count(namespace, table)
    n = src.count()
    if n:
        target.append(src, namespace, table, writers=writers or bounded_writers(n))
    after = target.count(namespace, table)
    return LoadReport(table, before, n, after, after == before + n, "APPEND")


def merge_rows(lake_df: DataFrame, target, namespace: str, table: str, key: str) -> LoadReport:
    """Upsert by key: every lake key ends with exactly its lake row; target rows whose
    key the lake lacks stay, each copy. When the target already holds exactly the lake's
    rows for the lake's keys (a rerun), nothing is rewritten; otherwise the merged table
    replaces the old one keeping the definition. Either way the result is
    checked for one row per lake key. A key that repeats in the lake is an error, raised
    before anything is written."""
    lake = without_layout(lake_df)
    repeated = lake.groupBy(col_of(key).alias("_key")).count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"key {repeated['_key']!r} stands in {repeated['count']} lake rows; the target is unchanged")
    current = target.read(namespace, table)
    lake_rows = lake.select(*[col_of(c) for c in current.columns])
    lake_keys = lake.select(col_of(key).alias("_lake_key")).distinct()
    keyed = current.join(lake_keys, col_of(key).eqNullSafe(F.col("_lake_key")), "left_semi")
    if not same_rows(keyed, lake_rows):
        # The target stores what it can't read while it is written.
        merged = lake_rows if current.isEmpty() else orphan_rows(lake, current, key).unionByName(lake_rows)
        target.overwrite(merged, namespace, table)
    after = target.read(namespace, table)
    per_key = after.join(lake_keys, col_of(key).eqNullSafe(F.col("_lake_key")), "left_semi").groupBy(col_of(key)).count()
    check = per_key.agg(F.count_if(F.col("count") != 1).alias("bad"), F.count(F.lit(1)).alias("keys")).first()
    n_keys = lake_keys.count()
    return LoadReport(table, None, n_keys, target.count(namespace, table), check["bad"] == 0 and check["keys"] == n_keys, "MERGE")
