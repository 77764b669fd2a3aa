"""Decision rules as column expressions: reconciliation statuses, resume actions and
the sizing rules for splits, batches and writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reconciliation statuses, in the order the rule tests them.
STATUSES = ("ERROR", "MISSING_TABLE", "EXTRA_TABLE", "EMPTY", "MATCH", "MISSING_DATA", "MISMATCH")
#: Statuses that make a table need attention.
ATTENTION_STATUSES = ("MISMATCH", "MISSING_TABLE", "MISSING_DATA")
#: Resume actions.
ACTIONS = ("NOTHING_TO_LOAD", "COMPLETE", "FULL_LOAD", "RESUME", "OVERLOADED")

#: Tables with more rows than this are staged in day partitions.
DAY_PARTITION_MIN_ROWS = 1000
#: Failed tables up to this many rows are retried at once; larger ones are deferred.
RETRY_MAX_ROWS = 200_000
#: Default bounds of a range split when the split column has no values.
DEFAULT_BOUNDS = (0, 1_000_000)
#: Split plan used when a partitioned read names no bounds or count.
DEFAULT_SPLITS = (20, 0, 10_000_000)


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative integers."""
    return F.floor(a.cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def reconcile_status(up_present: Column, down_present: Column, a: Column, b: Column) -> Column:
    """Status of one table between an upstream count ``a`` and a downstream count ``b``;
    the first matching rule wins."""
    return (
        F.when((up_present & a.isNull()) | (down_present & b.isNull()), F.lit("ERROR"))
        .when(~down_present, F.lit("MISSING_TABLE"))
        .when(~up_present, F.lit("EXTRA_TABLE"))
        .when((a == 0) & (b == 0), F.lit("EMPTY"))
        .when(a == b, F.lit("MATCH"))
        .when((a > 0) & (b == 0), F.lit("MISSING_DATA"))
        .otherwise(F.lit("MISMATCH"))
    )


def resume_action_col(n: Column, t: Column) -> Column:
    """What to do with a target holding ``t`` rows of a lake table of ``n`` rows."""
    return (
        F.when((n == 0) & (t == 0), F.lit("NOTHING_TO_LOAD"))
        .when(t == n, F.lit("COMPLETE"))
        .when(t == 0, F.lit("FULL_LOAD"))
        .when(t < n, F.lit("RESUME"))
        .otherwise(F.lit("OVERLOADED"))
    )


def resume_action(n: int, t: int) -> str:
    if n == 0 and t == 0:
        return "NOTHING_TO_LOAD"
    if t == n:
        return "COMPLETE"
    if t == 0:
        return "FULL_LOAD"
    if t < n:
        return "RESUME"
    return "OVERLOADED"


def split_count_col(rows: Column) -> Column:
    """Number of parallel range reads for a table of ``rows`` rows."""
    return (
        F.when(rows < 10_000, F.lit(2))
        .when(rows < 100_000, F.lit(4))
        .when(rows < 500_000, F.lit(12))
        .when(rows < 1_000_000, F.lit(16))
        .when(rows < 10_000_000, F.lit(20))
        .otherwise(F.least(int_div(rows, F.lit(500_000)), F.lit(100)))
        .cast("int")
    )


def split_count(rows: int, most: int = 100) -> int:
    """``split_count_col`` of one table, with another limit for the largest."""
    for limit, k in ((10_000, 2), (100_000, 4), (500_000, 12), (1_000_000, 16), (10_000_000, 20)):
        if rows < limit:
            return k
    return min(rows // 500_000, most)


def batch_size_col(rows: Column) -> Column:
    return F.when(rows < 100_000, F.lit(2000)).when(rows <= 1_000_000, F.lit(5000)).otherwise(F.lit(10000))


def load_writers_col(rows: Column) -> Column:
    return F.when(rows < 100_000, F.lit(1)).when(rows <= 1_000_000, F.lit(2)).otherwise(F.lit(4))


def batches_col(rows: Column, writers: Column, batch_size: Column) -> Column:
    return ((int_div(int_div(rows, writers), batch_size) + 1) * writers).cast("bigint")


def writer_count(partitions: int, caller: int | None = None, configured: int = 50) -> int:
    """Concurrent writers for a load: the caller's count; else the configured count when
    positive; else the input's partition count clamped to 4..32."""
    if caller is not None:
        return caller
    if configured > 0:
        return configured
    return max(4, min(partitions, 32))


def load_sizes(rows: int) -> tuple[int, int]:
    """Writers and batch size of one table's load, by the rules of ``load_writers_col`` and
    ``batch_size_col``."""
    if rows < 100_000:
        return 1, 2000
    return (2, 5000) if rows <= 1_000_000 else (4, 10_000)


def bounded_writers(rows: int, most: int = 50, rows_per_writer: int = 1_000_000) -> int:
    """Concurrent writers in proportion to a load's rows, ``most`` at most."""
    return max(1, min(most, -(-rows // rows_per_writer)))


def percent(numerator: Column, denominator: Column) -> Column:
    """``round(100 * numerator / denominator, 2)``; null when the denominator is 0."""
    return F.round(F.try_divide(numerator * F.lit(100.0), denominator.cast("double")), 2)
