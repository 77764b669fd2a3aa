"""Keeping copied tables right without copying them again: change feeds and damaged days.

Both jobs find out which days of a table differ and write only these; files of other days stay
as they are, and a second run writes nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.changes import Feed, day_digests, effective_changes, latest_changes
from lakeferry.operators.profile import col_of
from lakeferry.operators.schema import AUDIT_COLUMNS, audit_columns
from lakeferry.plans.load import materialise
from lakeferry.sources.stores import DAY_COLUMN, CatalogStore, select_by_name


@dataclass
class FeedReport:
    """Keys that the feed changed, days rewritten (None: the whole table) and changes set aside."""

    changed: int
    days: int | None
    set_aside: int


def on_days(column: Column, days: Sequence[datetime.date | None]) -> Column:
    """Whether a day is one of ``days``, which may have None for rows without a day."""
    known = column.isin([d for d in days if d is not None])
    return F.coalesce(known, F.lit(None in days))


def apply_change_feed(lake: CatalogStore, namespace: str, table: str, feed: Feed) -> FeedReport:
    """Bring a lake table up to date from its change feed, deletes included.

    For each key the last change decides, whatever the feed's order; repeated rows and changes
    that the table already shows have no effect. In a table split by day only the days of changed
    rows are rewritten, otherwise the whole table.
    """
    current = lake.read(namespace, table)
    columns = current.columns
    changes = materialise(effective_changes(current, latest_changes(feed, columns), feed.key, columns))
    changed, set_aside = changes.count(), feed.set_aside()
    split = DAY_COLUMN in lake.partition_columns(namespace, table)
    if not changed:
        return FeedReport(0, 0 if split else None, set_aside)
    keys = changes.select(col_of(feed.key).alias("__key"))
    is_changed = col_of(feed.key) == F.col("__key")
    written = changes.where("not __deleted").drop("__deleted")
    if not split:
        lake.replace(materialise(current.join(keys, is_changed, "left_anti").unionByName(written)), namespace, table)
        return FeedReport(changed, None, set_aside)
    layout = lake.read_layout(namespace, table)
    day_of = lake.day_column(namespace, table)
    touched = layout.join(keys, is_changed, "left_semi").select(DAY_COLUMN).union(written.select(F.to_date(col_of(day_of))))
    days = [r[0] for r in touched.distinct().collect()]  # one row per day
    kept = layout.where(on_days(F.col(DAY_COLUMN), days)).join(keys, is_changed, "left_anti").drop(DAY_COLUMN)
    lake.replace_days(materialise(kept.unionByName(written)), namespace, table, days)
    return FeedReport(changed, len(days), set_aside)


def damaged_days(lake: DataFrame, target: DataFrame, day_of: str) -> DataFrame:
    """Days on which the two tables hold different rows, as bags over the lake's columns (audit
    columns excluded): ``day``, ``lake_rows`` and ``target_rows``."""
    columns = [c for c in lake.columns if c.lower() not in AUDIT_COLUMNS]
    day = F.to_date(col_of(day_of))
    own = day_digests(lake, columns, day).toDF("day", "lake_rows", "lake_digest")
    other = day_digests(select_by_name(target, columns), columns, day).toDF("target_day", "target_rows", "target_digest")
    both = own.join(other, F.col("day").eqNullSafe(F.col("target_day")), "full").where(~F.col("lake_digest").eqNullSafe(F.col("target_digest")))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return both.select(F.coalesce("day", "target_day").alias("day"), count("lake_rows"), count("target_rows"))


def repair_days(lake: DataFrame, target: CatalogStore, namespace: str, table: str, run_time: str, source_schema: str) -> DataFrame:
    """Reload the days on which a target table differs from the lake, and leave the others alone.

    The target must be split by day. ``lake`` is the source's table as it should be; its rows get
    the run's audit values. Returns one row per damaged day: ``day``, ``lake_rows``, ``rows_before``
    and ``rows_after`` in the target. Raises an error if a day still differs afterwards.
    """
    day_of = target.day_column(namespace, table)
    report = [tuple(r) for r in damaged_days(lake, target.read(namespace, table), day_of).collect()]  # one row per day
    schema = "day date, lake_rows long, rows_before long, rows_after long"
    spark = lake.sparkSession
    if not report:
        return spark.createDataFrame([], schema)
    days = [r[0] for r in report]
    right = lake.where(on_days(F.to_date(col_of(day_of)), days))
    target.replace_days(audit_columns(right, run_time, source_schema), namespace, table, days)
    repaired = target.read_layout(namespace, table).where(on_days(F.col(DAY_COLUMN), days))
    if left := damaged_days(right, repaired.drop(DAY_COLUMN), day_of).take(5):
        raise RuntimeError(f"days still differ after the repair: {[str(r['day']) for r in left]}")
    after = dict(map(tuple, repaired.groupBy(DAY_COLUMN).count().collect()))
    return spark.createDataFrame([(*r, after.get(r[0], 0)) for r in report], schema)
