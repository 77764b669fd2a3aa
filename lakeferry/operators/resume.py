"""Resume and row-level comparison operators between a lake copy and its target.

Keys stay in DataFrames: loaded keys are a distinct projection (partially aggregated
per task before the shuffle, so a hot key costs one row per task), missing rows are an
anti join, and whole-row comparisons are grouped aggregates. Nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.rules import percent, resume_action_col
from lakeferry.operators.profile import col_of


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def loaded_keys(target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Distinct key values already present in the target (a null key gives one row)."""
    return target.select(*[col_of(k) for k in _keys(keys)]).distinct()


def _anti(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    """``left`` rows whose key matches no key of ``right``; keeps ``left``'s columns and
    their order (the keys are renamed on the right, so names never clash).

    The right side is joined as it is: reducing it to distinct keys first would fix the
    join's partitioning, and adaptive execution could no longer split a hot key. Rows with
    a null in a single key stay out of the join, where they would all meet in one task: a
    global count on the right settles them."""
    present = right.select(*[col_of(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    if null_safe and len(keys) > 1:
        same = [col_of(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
        return left.join(present, reduce(Column.__and__, same), "left_anti")
    for i in range(len(keys)):
        present = present.where(F.col(f"_k{i}").isNotNull())
    same = [col_of(k) == F.col(f"_k{i}") for i, k in enumerate(keys)]
    if not null_safe:
        return left.join(present, reduce(Column.__and__, same), "left_anti")
    key = col_of(keys[0])
    unmatched = left.where(key.isNotNull()).join(present, same[0], "left_anti")
    right_has_null = right.agg(F.count_if(key.isNull()) > 0).scalar()
    return unmatched.unionAll(left.where(key.isNull() & ~right_has_null))


def missing_rows(lake: DataFrame, target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Lake rows whose key is absent from the target; rows with a null key are never
    returned and a null key in the target suppresses nothing."""
    ks = _keys(keys)
    candidates = lake
    for k in ks:
        candidates = candidates.where(col_of(k).isNotNull())
    return _anti(candidates, target, ks, null_safe=False)


def missing_rows_null_safe(lake: DataFrame, target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Lake rows whose key matches no target key, where null equals null."""
    ks = _keys(keys)
    return _anti(lake, target, ks, null_safe=True)


def missing_rows_bag(lake: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lake rows not covered by target rows, compared as whole rows and as a bag:
    each distinct row comes back ``max(0, lake copies - target copies)`` times."""
    cols = [col_of(c) for c in columns]
    return lake.select(*cols).exceptAll(target.select(*cols))


def orphan_rows(lake: DataFrame, target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Target rows (every copy) whose key occurs in no lake row."""
    ks = _keys(keys)
    return _anti(target, lake, ks, null_safe=True)


def key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*[col_of(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def load_progress(lake: DataFrame, target: DataFrame, keys: str | Sequence[str], table_name: str) -> DataFrame:
    """Expected, loaded, missing and extra rows and the resume action, from one full
    outer join of per-key counts (null keys match null keys).

    With a single key the join is on plain equality, so both per-key aggregates keep
    their own shuffle's partitioning; the null key, which plain equality never
    matches, forms at most one group per side and is settled in the final aggregate.
    Composite keys join null-safely."""
    ks = _keys(keys)
    left = key_counts(lake, ks, "n_k").toDF(*[f"_l{i}" for i in range(len(ks))], "n_k")
    right = key_counts(target, ks, "t_k").toDF(*[f"_r{i}" for i in range(len(ks))], "t_k")
    n_k, t_k = F.col("n_k"), F.col("t_k")
    if len(ks) == 1:
        joined = left.join(right, F.col("_l0") == F.col("_r0"), "full_outer")
        lnull = n_k.isNotNull() & F.col("_l0").isNull()
        rnull = t_k.isNotNull() & F.col("_r0").isNull()
        sums = joined.agg(
            F.sum(n_k).alias("n"),
            F.sum(t_k).alias("t"),
            F.sum(F.when(t_k.isNull() & ~lnull, n_k)).alias("miss"),
            F.sum(F.when(n_k.isNull() & ~rnull, t_k)).alias("extra"),
            F.sum(F.when(lnull, n_k)).alias("lake_null"),
            F.sum(F.when(rnull, t_k)).alias("target_null"),
        )
        z = lambda c: F.coalesce(F.col(c), F.lit(0))
        agg = sums.select(
            z("n").cast("bigint").alias("expected_rows"),
            z("t").cast("bigint").alias("loaded_rows"),
            (z("miss") + F.when(z("target_null") == 0, z("lake_null")).otherwise(0)).cast("bigint").alias("missing_rows"),
            (z("extra") + F.when(z("lake_null") == 0, z("target_null")).otherwise(0)).cast("bigint").alias("extra_rows"),
        )
    else:
        cond = None
        for i in range(len(ks)):
            c = F.col(f"_l{i}").eqNullSafe(F.col(f"_r{i}"))
            cond = c if cond is None else cond & c
        joined = left.join(right, cond, "full_outer")
        agg = joined.agg(
            F.coalesce(F.sum(n_k), F.lit(0)).cast("bigint").alias("expected_rows"),
            F.coalesce(F.sum(t_k), F.lit(0)).cast("bigint").alias("loaded_rows"),
            F.coalesce(F.sum(F.when(t_k.isNull(), n_k)), F.lit(0)).cast("bigint").alias("missing_rows"),
            F.coalesce(F.sum(F.when(n_k.isNull(), t_k)), F.lit(0)).cast("bigint").alias("extra_rows"),
        )
    n, t = F.col("expected_rows"), F.col("loaded_rows")
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "expected_rows",
        "loaded_rows",
        "missing_rows",
        "extra_rows",
        F.when(n == 0, F.lit(None).cast("double")).otherwise(percent(n - F.col("missing_rows"), n)).alias("pct_complete"),
        resume_action_col(n, t).alias("action"),
    )


def resume_key_check(tables: dict[str, DataFrame], candidates: Sequence[str]) -> DataFrame:
    """Whether each candidate key identifies rows, per table: rows, null keys, distinct
    keys and keys held by more than one row. All candidates of a table are stacked into
    one (column, value) stream and counted in one grouped pass."""
    parts = []
    for name, df in tables.items():
        stacked = df.select(
            F.inline(F.array(*[
                F.struct(F.lit(k).alias("key_column"), col_of(k).cast("string").alias("v")) for k in candidates
            ]))
        )
        per_value = stacked.groupBy("key_column", "v").agg(F.count(F.lit(1)).alias("n"))
        summary = per_value.groupBy("key_column").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col("v").isNotNull()).alias("distinct_keys"),
            F.count_if(F.col("v").isNotNull() & (F.col("n") > 1)).alias("duplicated_keys"),
        )
        # An empty table has every candidate too, with no rows.
        named = df.sparkSession.createDataFrame([(k,) for k in dict.fromkeys(candidates)], "key_column string")
        counted = named.join(summary, "key_column", "left").fillna(0)
        parts.append(counted.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "key_column",
        F.col("rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        F.col("duplicated_keys").cast("bigint"),
        ((F.col("null_keys") == 0) & (F.col("duplicated_keys") == 0)).alias("usable"),
    )


def duplicate_loads(target: DataFrame, key: str, run_column: str = "migrated_at") -> DataFrame:
    """Keys held by two or more target rows: copies, distinct row versions and the
    number of load runs that wrote them. Exact copies collapse per task first."""
    cols = [col_of(c) for c in target.columns]
    versions = target.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(col_of(key))
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(col_of(run_column)).alias("runs"),
        )
        .where(F.col("copies") >= 2)
    )


def changed_rows(lake: DataFrame, target: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys in both lake and target whose target copy differs, with the differing
    columns in table order. Target versions are deduplicated before the join, so a key
    loaded many times joins once per distinct version."""
    cols = list(columns)
    t_versions = target.select(*[col_of(c) for c in cols]).distinct()
    l_rows = lake.select(*[col_of(c) for c in cols]).distinct()
    t = t_versions.select(*[col_of(c).alias(f"t{i}") for i, c in enumerate(cols)])
    k = cols.index(key)
    j = l_rows.join(t, col_of(key) == F.col(f"t{k}"))
    diffs = [~col_of(c).eqNullSafe(F.col(f"t{i}")) for i, c in enumerate(cols)]
    per_key = j.groupBy(col_of(key)).agg(
        F.count(F.lit(1)).alias("target_versions"),
        *[F.max(d).alias(f"d{i}") for i, d in enumerate(diffs)],
    )
    changed = F.filter(F.array(*[F.when(F.col(f"d{i}"), F.lit(c)) for i, c in enumerate(cols)]), lambda x: x.isNotNull())
    return per_key.select(col_of(key), "target_versions", changed.alias("changed_columns")).where(
        F.size("changed_columns") > 0
    )


def change_time(df: DataFrame, created: Sequence[str], modified: Sequence[str]) -> Column:
    """A row's change time: its latest-change column when set, else its creation column."""
    return F.coalesce(*[col_of(c) for c in list(modified) + list(created)])


def incremental_rows(lake: DataFrame, target: DataFrame, created: Sequence[str], modified: Sequence[str]) -> DataFrame:
    """Lake rows changed after the target's high-water mark (the greatest change time in the
    target); an empty target takes every row. The mark is fetched first, so that the source can
    leave out rows none of whose times is later."""
    mark = target.agg(F.max(change_time(target, created, modified)).cast("string")).first()[0]
    if mark is None:
        return lake
    times = list(created) + list(modified)
    after = lambda time, name: time > F.lit(mark).cast(lake.schema[name].dataType)
    return lake.where(reduce(Column.__or__, [after(col_of(c), c) for c in times]) & after(change_time(lake, created, modified), times[0]))
