"""Reconciliation of live stores with exact counts: a damaged target built from the
TPC-H-style tables gives every status, and the summary adds up."""

from pyspark.sql import functions as F
from lakeferry.session import scratch_path
from lakeferry.sources.stores import CatalogStore


def test_all_tables_are_counted_in_one_scan(spark):
    store = CatalogStore(spark, location=scratch_path(spark, "counted tables"), prefix="counted_")
    sizes = {"plain": 3, "\u00e4rger & co.": 4, "by day": 500, "none": 0}
    for name, n in sizes.items():
        rows = spark.range(n).select("id", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("d"))
        store.replace(rows, "s", name, day_of="d" if name == "by day" else None)
    store.create("s", "created", [("id", rows.schema["id"].dataType, True)])
    assert dict(map(tuple, store.row_counts("s").collect())) == sizes | {"created": 0}
    plan = store.row_counts("s")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "ReadSchema: struct<>" in plan
    assert store.row_counts("absent").count() == 0
