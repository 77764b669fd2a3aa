"""Count verification of a copied table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_counts(source: DataFrame, target: DataFrame, table_name: str) -> DataFrame:
    """Exact counts of both sides, validity and absolute difference, as one row. The two
    counts are scalar subqueries over partial aggregates."""
    spark = source.sparkSession
    s = source.agg(F.count(F.lit(1))).scalar()
    t = target.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(table_name).alias("table_name"),
        s.alias("source_rows"),
        t.alias("target_rows"),
        (s == t).alias("is_valid"),
        F.abs(s - t).alias("difference"),
    )
