"""Bringing the lake copies of whole databases up to date by writing only what differs.

Tables are compared as bags of rows, all in one plan. Only digests of the rows are shuffled for
that; whole rows are read again where they differ.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.naming import LAKE_SUFFIX, target_schema_col
from lakeferry.plans.load import materialise
from lakeferry.sources.cells import CellLake

REFRESHED = (
    "object_id bigint, database_name string, schema_name string, table_name string, "
    "kept_rows bigint, added_rows bigint, removed_rows bigint, lake_rows bigint, error string"
)
TABLE = ["namespace", "table_name"]
ROW = [*TABLE, "row"]
#: Copies of one row that a task writes in one go.
COPIES_AT_ONCE = 10_000


def staged_tables(src_objects: DataFrame, lake_tables: DataFrame) -> DataFrame:
    """The source's base tables that have a lake table, its ``namespace`` and ``lake_table``, and
    whether it is ``shared`` with another base table."""
    space = F.concat(target_schema_col(F.col("database_name"), F.col("schema_name")), F.lit(LAKE_SUFFIX))
    base = src_objects.where("table_type = 'BASE TABLE'").select(
        "object_id", "database_name", "schema_name", "table_name", space.alias("namespace"), F.lower("table_name").alias("lake_table")
    )
    base = base.withColumn("shared", F.count("*").over(Window.partitionBy("namespace", "lake_table")) > 1)
    return base.join(lake_tables.selectExpr("namespace", "table_name AS lake_table"), ["namespace", "lake_table"], "left_semi")


def with_digest(rows: DataFrame) -> DataFrame:
    """``rows`` with a digest of their cells that tells nulls, empty texts and places apart."""
    return rows.withColumn("row", F.unhex(F.sha2(F.to_json("cells"), 256)))


def table_list(spark: SparkSession, tables: Collection[tuple], schema: str) -> DataFrame:
    """A list of tables whose size Spark knows when it plans a join, so that all rows needn't be
    shuffled to meet a short list."""
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame(pa.table({n: [t[k] for t in tables] for k, n in enumerate(names)}), schema)


def row_changes(source: DataFrame, held: DataFrame) -> DataFrame:
    """Rows whose number in the lake (``held``) must change, and to how many ``copies``. Both sides
    come with their digests.

    ``migrated_at`` tells apart copies that came with different runs, of which the oldest stay; it
    is null for rows to add."""
    wanted = source.select(*ROW, F.lit(None).cast("string").alias("migrated_at"), F.lit(1).alias("wanted"), F.lit(0).alias("held"))
    there = held.select(*ROW, "migrated_at", F.lit(0).alias("wanted"), F.lit(1).alias("held"))
    counted = wanted.unionByName(there).groupBy(*ROW, "migrated_at").agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held"))
    same = Window.partitionBy(*ROW)
    older = same.orderBy("migrated_at").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    added = F.greatest(none, F.col("wanted") - F.sum("held").over(same))
    kept = F.least("held", F.greatest(none, F.sum("wanted").over(same) - F.coalesce(F.sum("held").over(older), none)))
    return counted.withColumn("copies", F.when(F.col("migrated_at").isNull(), added).otherwise(kept)).drop("wanted").where("copies <> held")


def copies_of(rows: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each changed row as often as ``copies`` says, its cells taken from ``rows``, which come with
    their digests. The copies of one row are dealt to several tasks if there are many."""
    found = rows.join(changes.where("copies > 0").select(*keys, "copies"), keys)
    once = found.groupBy(*keys, "copies").agg(F.any_value("cells").alias("cells"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = once.withColumn("part", F.explode(F.expr(f"sequence(0, (copies - 1) div {COPIES_AT_ONCE})"))).repartition(parts, "row", "part")
    return dealt.withColumn("copy", F.explode(F.expr(f"sequence(1, least({COPIES_AT_ONCE}, copies - part * {COPIES_AT_ONCE}))"))).drop("copies", "part", "copy", "row")


def refresh_databases(
    source_rows: DataFrame,
    lake: CellLake,
    src_objects: DataFrame,
    lake_tables: DataFrame,
    run_time: str,
    elsewhere: Collection[tuple[str, str, str]] = (),
) -> DataFrame:
    """Make every staged lake table hold exactly the rows of its source table.

    ``source_rows`` are the rows of all source tables (``object_id``, ``cells``). Rows on both sides
    stay as they are, with the time they came; added ones get ``run_time``. Tables that only gained
    rows are appended to, tables that lost some are written anew, and the rest isn't touched. A run
    that broke off is completed by the next one. Tables named in ``elsewhere`` (database, schema,
    table) are left out.

    Returns one row per staged table with the rows kept, added, removed and then counted in the lake.
    Source tables that share a lake table are reported, and it stays as it is.
    """
    spark = source_rows.sparkSession
    tables = [t for t in staged_tables(src_objects, lake_tables).collect() if (t["database_name"], t["schema_name"], t["table_name"]) not in elsewhere]  # one row per table
    own = [(t["object_id"], t["namespace"], t["lake_table"]) for t in tables if not t["shared"]]
    named = table_list(spark, own, "object_id long, namespace string, table_name string")
    # Digests are made before the joins, so that a shuffle for a long list of tables moves only these.
    # A semi join would be moved below them; each lake table is named once.
    source = with_digest(source_rows.select("object_id", "cells")).join(named, "object_id").drop("object_id")
    held = with_digest(lake.read()).join(named, TABLE).drop("object_id")

    before = lake.counts()
    changes = materialise(row_changes(source, held))
    is_new = F.col("migrated_at").isNull()
    totals = changes.groupBy(*TABLE).agg(F.sum(F.when(is_new, F.col("copies")).otherwise(0)), F.sum(F.when(is_new, 0).otherwise(F.col("held") - F.col("copies"))))
    counts = {(r[0], r[1]): (r[2], r[3]) for r in totals.collect()}  # one row per changed table

    shrunk = table_list(spark, [t for t, (_, removed) in counts.items() if removed], "namespace string, table_name string")
    added = copies_of(source, changes.where(is_new), ROW).withColumn("migrated_at", F.lit(run_time))
    if any(removed for _, removed in counts.values()):
        fewer = changes.where(~is_new)
        timed = [*ROW, "migrated_at"]
        old = held.join(shrunk, TABLE, "left_semi")
        rest = old.join(fewer, timed, "left_anti").drop("row")
        rest = rest.unionByName(copies_of(old, fewer, timed)).unionByName(added.join(shrunk, TABLE, "left_semi"))
        lake.replace_tables(rest, shrunk)
    if any(more and not removed for more, removed in counts.values()):
        lake.append(added.join(shrunk, TABLE, "left_anti"))

    after = lake.counts() if counts else before

    def report(t) -> tuple:
        key = (t["namespace"], t["lake_table"])
        names = (t["object_id"], t["database_name"], t["schema_name"], t["table_name"])
        if t["shared"]:
            return (*names, None, None, None, None, "table name collision")
        more, removed = counts.get(key, (0, 0))
        kept, now = before.get(key, 0) - removed, after.get(key, 0)
        return (*names, kept, more, removed, now, None if now == kept + more else f"the lake has {now} rows instead of {kept + more}")

    return spark.createDataFrame([report(t) for t in tables], REFRESHED)
