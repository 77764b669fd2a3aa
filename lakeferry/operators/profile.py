"""Profiling: exact counts, bounds, split plans and distinct-value estimates.

Counts and bounds are global aggregates (partial per task, then one small merge).
Range plans collect at most one row per split to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.naming import quote_ident
from lakeferry.functions.rules import DEFAULT_BOUNDS, split_count, split_count_col


def col_of(name: str) -> Column:
    """A column by its literal name (dots and spaces are not parsed)."""
    return F.col(quote_ident(name))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row counts of many tables in one plan, one row per table (0 when empty)."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("one")).groupBy("table_name").count()
             for name, df in tables.items()]
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    names = next(iter(tables.values())).sparkSession.createDataFrame(
        [(n,) for n in tables], "table_name string"
    )
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def column_bounds(df: DataFrame, column: str, default=DEFAULT_BOUNDS) -> DataFrame:
    """Smallest and largest non-null value; the default pair when there is none."""
    c = col_of(column)
    lo, hi = F.min(c), F.max(c)
    return df.agg(lo.alias("lo"), hi.alias("hi")).select(
        F.lit(column).alias("column_name"),
        F.when(F.col("lo").isNull(), F.lit(default[0])).otherwise(F.col("lo")).cast("bigint").alias("lower_bound"),
        F.when(F.col("hi").isNull(), F.lit(default[1])).otherwise(F.col("hi")).cast("bigint").alias("upper_bound"),
    )


def split_plan(df: DataFrame, column: str | None, default=DEFAULT_BOUNDS) -> DataFrame:
    """A parallel-read plan: split column, row count, split count and bounds, in one
    aggregate. No integer column means no plan (an empty result)."""
    if column is None:
        return df.sparkSession.createDataFrame(
            [], "column string, rows bigint, num_partitions int, lower_bound bigint, upper_bound bigint"
        )
    c = col_of(column)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.min(c).alias("lo"), F.max(c).alias("hi"))
    return agg.select(
        F.lit(column).alias("column"),
        "rows",
        split_count_col(F.col("rows")).alias("num_partitions"),
        F.coalesce(F.when(F.col("hi").isNotNull(), F.col("lo")), F.lit(default[0])).cast("bigint").alias("lower_bound"),
        F.coalesce(F.col("hi"), F.lit(default[1])).cast("bigint").alias("upper_bound"),
    )


def quantile_bounds(df: DataFrame, column: str, splits: int, accuracy: int = 10_000) -> list:
    """Inner split bounds at approximate quantiles of ``column`` (rank error at most
    ``1 / accuracy`` of the rows); ``splits - 1`` values, ascending."""
    if splits <= 1:
        return []
    probs = [i / splits for i in range(1, splits)]
    row = df.agg(F.percentile_approx(col_of(column), probs, accuracy).alias("q")).first()
    return list(row["q"] or [])


def split_index(key: Column, bounds: list) -> Column:
    """1-based split of each key for ascending inner ``bounds``: split 1 is open below
    and takes null keys, the last split is open above."""
    idx = F.lit(1)
    for b in bounds:
        idx = idx + F.when(key >= F.lit(b), 1).otherwise(0)
    return idx


def balanced_split_plan(df: DataFrame, column: str, splits: int | None = None) -> DataFrame:
    """Range splits at approximate quantiles so skewed keys give splits of similar size;
    each split's exact row count comes from one grouped pass."""
    spark = df.sparkSession
    if splits is None:
        splits = split_count(df.count())
    bounds = quantile_bounds(df, column, splits)
    k = len(bounds) + 1
    plan = spark.createDataFrame(
        [(i + 1, bounds[i - 1] if i > 0 else None, bounds[i] if i < k - 1 else None) for i in range(k)],
        "split int, lower_bound bigint, upper_bound bigint",
    )
    counts = df.groupBy(split_index(col_of(column), bounds).alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    return plan.join(counts, "split", "left").select(
        "split", "lower_bound", "upper_bound", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def approx_distinct(tables: Mapping[str, DataFrame], columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, per table and column, one
    aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(*[F.approx_count_distinct(col_of(c), rsd).alias(f"c{i}") for i, c in enumerate(columns)])
        stacked = agg.select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("double").alias("approx_distinct"))
                for i, c in enumerate(columns)
            ]))
        ).select(F.lit(name).alias("table_name"), "column_name", "approx_distinct")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
