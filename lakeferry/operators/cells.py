"""Questions about all tables of a server at once, over their rows as arrays of text cells.

One plan answers for every table, however many there are and whatever their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.catalog import catalog_primary_keys
from lakeferry.operators.profile import col_of


def cells_of(df: DataFrame, object_id: int) -> DataFrame:
    """A table's rows in the form of text cells; equal values give equal text."""
    text = lambda c: F.hex(col_of(c)) if df.schema[c].dataType.typeName() == "binary" else col_of(c).cast("string")
    return df.select(F.lit(object_id).cast("long").alias("object_id"), F.array(*map(text, df.columns)).alias("cells"))


def find_resume_keys(src_objects: DataFrame, src_columns: DataFrame, src_key_columns: DataFrame, rows: DataFrame) -> DataFrame:
    """For every base table its ``row_count``, the ``candidates`` (columns without nulls whose
    values never repeat, in ordinal order) and the ``resume_key``: the primary key if it is a
    single column and a candidate (``is_primary_key``), else the first candidate.

    ``rows`` has ``object_id`` and ``cells``; a missing cell is null. Values are counted by table,
    column and value, and repeated ones collapse before the shuffle. A table without rows has no
    candidates.
    """
    tables = src_objects.where("table_type = 'BASE TABLE'").select("object_id", "database_name", "schema_name", "table_name")
    named = src_columns.select(F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"), "table_name", "ordinal_position", "column_name").distinct()
    own = ["database_name", "schema_name", "table_name"]
    place = F.row_number().over(Window.partitionBy("object_id").orderBy("ordinal_position")) - 1
    columns = tables.join(named, own).select("object_id", "column_name", place.alias("place"))

    counts = rows.groupBy("object_id").agg(F.count("*").alias("row_count"))
    values = rows.select("object_id", F.posexplode("cells").alias("place", "value")).where("value is not null")
    seen = values.groupBy("object_id", "place", "value").agg(F.count("*").alias("n"))
    distinct = seen.groupBy("object_id", "place").agg(F.count("*").alias("different"), F.max("n").alias("most"))
    unique = distinct.where("most = 1").join(counts, "object_id").where("different = row_count").select("object_id", "place")
    listed = columns.join(unique, ["object_id", "place"]).groupBy("object_id").agg(F.array_sort(F.collect_list(F.struct("place", "column_name"))).alias("found"))

    single = catalog_primary_keys(src_key_columns).where(F.size("key_columns") == 1).select(
        F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"), "table_name", F.get("key_columns", F.lit(0)).alias("primary_key")
    )
    joined = tables.join(counts, "object_id", "left").join(listed, "object_id", "left").join(single, own, "left")
    candidates = F.coalesce(F.col("found.column_name"), F.array().cast("array<string>"))
    is_key = F.coalesce(F.array_contains(candidates, F.col("primary_key")), F.lit(False))
    return joined.select(
        "object_id", *own, F.coalesce("row_count", F.lit(0)).alias("row_count"), candidates.alias("candidates"),
        F.when(is_key, F.col("primary_key")).otherwise(F.get(candidates, F.lit(0))).alias("resume_key"), is_key.alias("is_primary_key"),
    )
