"""Approximate operators against exact brute force, and the models against direct
computations and held-out data."""

import numpy as np
from pyspark.sql import functions as F

from lakeferry.operators import models, profile


def test_balanced_split_plan_on_skewed_keys(spark):
    # keys crowd at the low end: a third of the rows share 100 values
    df = spark.range(30_000).select(
        F.when(F.col("id") < 10_000, F.col("id") % 100).otherwise(F.col("id") * 37).alias("k")
    ).union(spark.createDataFrame([(None,)], "k bigint"))
    plan = profile.balanced_split_plan(df, "k", splits=8).orderBy("split").collect()
    r = df.count()
    assert [p["split"] for p in plan] == list(range(1, 9))
    assert sum(p["rows"] for p in plan) == r
    keys = np.array(sorted(x[0] for x in df.where("k IS NOT NULL").collect()))
    for i, p in enumerate(plan[:-1], start=1):
        b = p["upper_bound"]
        rank_lo = np.searchsorted(keys, b, side="left") + 1
        rank_hi = np.searchsorted(keys, b, side="right")
        target = i * r / 8
        assert min(abs(rank_lo - target), abs(rank_hi - target)) <= 0.01 * r or rank_lo <= target <= rank_hi
    bounds = [p["upper_bound"] for p in plan[:-1]]
    assert bounds == sorted(bounds) and plan[0]["lower_bound"] is None and plan[-1]["upper_bound"] is None


def test_approx_distinct_within_five_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    target = spark.read.parquet(f"{sf001}/ledger_target.parquet")
    cols = ["LineId", "ExternalRef", "BranchCode", "AccountNo"]
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in profile.approx_distinct({"a": lines, "b": target}, cols).collect()}
    for name, df in (("a", lines), ("b", target)):
        for c in cols:
            exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
            assert abs(got[(name, c)] - exact) <= 0.05 * exact


def runs_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "attempt_id bigint, job_id string, job_kind string, source_database string, source_schema string, "
        "table_name string, target_schema string, status string, error string, stage_only boolean, source_rows bigint, "
        "lake_rows bigint, target_rows bigint, attempt int, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
