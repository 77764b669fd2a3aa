"""Change feeds: what a log of inserts, updates and deletes makes of a table.

A feed's rows hold a log position, an operation (``I``, ``U`` or ``D``; others are set aside) and
the whole row after the change. Feeds deliver at least once and in any order, so only the log
position counts: rows with equal positions are one change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.profile import col_of
from lakeferry.session import scratch_path


@dataclass(frozen=True)
class Feed:
    """A change feed and the names of its key, log position, operation and commit time."""

    rows: DataFrame
    key: str
    position: str = "change_id"
    op: str = "op"
    at: str = "committed_at"

    def applied(self) -> DataFrame:
        return self.rows.where(col_of(self.op).isin("I", "U", "D"))

    def set_aside(self) -> int:
        """How many changes have another operation, repeated ones counted once."""
        known = F.coalesce(col_of(self.op).isin("I", "U", "D"), F.lit(False))
        return self.rows.where(~known).select(col_of(self.position)).distinct().count()


def row_digest(columns: Sequence[str]) -> Column:
    """Two independent hashes of a row's values. Nulls are marked, as hashes pass over them."""
    values = [x for c in columns for x in (col_of(c), col_of(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"))


def day_digests(df: DataFrame, columns: Sequence[str], day: Column) -> DataFrame:
    """``day``, its ``rows`` and a digest of them that ignores their order but not their number."""
    hashed = df.select(day.alias("day"), row_digest(columns).alias("d"))
    total = lambda name: F.sum(F.col(f"d.{name}").cast("decimal(20,0)"))
    return hashed.groupBy("day").agg(F.count("*").alias("rows"), F.struct(total("a"), total("b")).alias("digest"))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables with equal columns hold the same rows, each as often."""
    whole = F.lit(None).cast("date")
    return day_digests(one, one.columns, whole).collect() == day_digests(other, one.columns, whole).collect()


def latest_changes(feed: Feed, columns: Sequence[str]) -> DataFrame:
    """The deciding change of every key: ``columns`` and ``__deleted``. Older changes of a key
    drop out before the shuffle, however many it has."""
    row = F.struct(*[col_of(c).alias(f"c{i}") for i, c in enumerate(columns)], (col_of(feed.op) == "D").alias("deleted"))
    last = feed.applied().groupBy(col_of(feed.key).alias("__key")).agg(F.max_by(row, col_of(feed.position)).alias("row"))
    return last.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)], F.col("row.deleted").alias("__deleted"))


def effective_changes(table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The deciding changes that the table doesn't show yet."""
    old = table.select(col_of(key).alias("__key"), row_digest(columns).alias("__old"))
    both = changes.withColumn("__new", row_digest(columns)).join(old, col_of(key) == F.col("__key"), "left")
    differs = F.when(F.col("__deleted"), F.col("__key").isNotNull()).otherwise(~F.col("__new").eqNullSafe(F.col("__old")))
    return both.where(differs).drop("__key", "__old", "__new")


def followers(rows: DataFrame, key: str, position: str, value: str) -> DataFrame:
    """``rows`` with ``next``, the value at the key's next position, null at its last.

    The rows are dealt by ranges of key and position, so a key with very many changes is spread
    over several tasks; the last row of a range looks at the first of the next one."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "ordered-changes")
    dealt = rows.select(key, position, value).repartitionByRange(parts, key, position).sortWithinPartitions(key, position)
    dealt.withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    row = F.struct(key, position, value)
    heads = sorted(dealt.groupBy("part").agg(F.min(row).alias("head")).collect())  # one row per task
    after = [(a["part"], b["head"]) for a, b in zip(heads, heads[1:], strict=False)]
    after = spark.createDataFrame(after, f"after int, head struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in dealt.drop('part').schema)}>")
    own = dealt.withColumn("follower", F.expr(f"lead(struct({key}, {position}, {value})) over (partition by part order by {key}, {position})"))
    own = own.join(F.broadcast(after), F.col("part") == F.col("after"), "left").withColumn("follower", F.coalesce("follower", "head"))
    return own.select(key, position, value, F.when(F.col(f"follower.{key}") == F.col(key), F.col(f"follower.{value}")).alias("next"))


def table_history(base: DataFrame, feed: Feed) -> DataFrame:
    """All versions of every row: the columns of ``base``, the ``change_id`` that began the version
    and when it was valid (``valid_from``, ``valid_to``).

    A row of ``base`` is a version without a beginning. Inserts and updates begin one, even if no
    value changes; the key's next change ends it, and the last version has no end unless deleted.
    """
    columns = base.columns
    changes = feed.applied().dropDuplicates([feed.position])
    narrow = changes.select(col_of(feed.key).alias("key"), col_of(feed.position).alias("position"), col_of(feed.at).alias("at"))
    ends = followers(narrow, "key", "position", "at").select("position", F.col("next").alias("valid_to"))
    begun = changes.where(col_of(feed.op) != "D").join(ends, col_of(feed.position) == F.col("position"))
    first = narrow.groupBy("key").agg(F.min_by("at", "position").alias("valid_to"))
    null = lambda name: F.lit(None).cast(feed.rows.schema[name].dataType)
    untouched = base.join(first, col_of(feed.key) == F.col("key"), "left").select(
        *[col_of(c) for c in columns], null(feed.position).alias("change_id"), null(feed.at).alias("valid_from"), "valid_to"
    )
    later = begun.select(*[col_of(c) for c in columns], col_of(feed.position).alias("change_id"), col_of(feed.at).alias("valid_from"), "valid_to")
    return untouched.unionByName(later)


def changed_versions(lake: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Each differing target version of a row beside the lake's: the key, ``copies`` (target rows
    that hold the version), ``changed_columns``, and ``lake_C`` and ``target_C`` for every other
    column C of ``lake``. Versions equal to the lake row, and keys on one side only, are left out.
    Exact copies collapse before the join, so a key that was loaded many times joins once per version."""
    others = [c for c in lake.columns if c != key]
    versions = target.groupBy(col_of(key).alias("__key"), *[col_of(c).alias(f"target_{c}") for c in others]).agg(F.count("*").alias("copies"))
    both = lake.select(col_of(key), *[col_of(c).alias(f"lake_{c}") for c in others]).join(versions, col_of(key) == F.col("__key"))
    same = lambda c: col_of(f"lake_{c}").eqNullSafe(col_of(f"target_{c}"))
    changed = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in others]))
    sides = [col_of(f"{side}_{c}") for c in others for side in ("lake", "target")]
    return both.select(col_of(key), "copies", changed.alias("changed_columns"), *sides).where(F.size("changed_columns") > 0)
