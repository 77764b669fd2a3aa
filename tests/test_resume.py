"""Resume semantics on small hand-built tables: null keys, non-unique keys, bag
differences, progress, reruns and plans."""

import pytest
from pyspark.sql import functions as F

from lakeferry.operators import resume
from lakeferry.plans.load import target_create
from lakeferry.plans.resume import resume_load
from lakeferry.session import scratch_path
from lakeferry.sources.stores import CatalogStore


def keys(spark, values):
    return spark.createDataFrame([(v, f"r{i}") for i, v in enumerate(values)], "k bigint, payload string")


def ks(df):
    return sorted((r["k"] is None, r["k"] or 0) for r in df.collect())


def as_keys(values):
    return sorted((v is None, v or 0) for v in values)


@pytest.mark.parametrize("target_keys,anti,null_safe", [
    ([1], [2, 2, 3], [2, 2, 3, None]),
    ([1, None], [2, 2, 3], [2, 2, 3]),
])
def test_null_keys(spark, target_keys, anti, null_safe):
    lake = keys(spark, [1, 2, 2, 3, None])
    target = keys(spark, target_keys)
    assert ks(resume.missing_rows(lake, target, "k")) == as_keys(anti)
    assert ks(resume.missing_rows_null_safe(lake, target, "k")) == as_keys(null_safe)


def test_bag_difference_counts_copies(spark):
    lake = keys(spark, [1, 1, 1, 2]).select("k")
    target = keys(spark, [1, 2, 2, 5]).select("k")
    assert ks(resume.missing_rows_bag(lake, target, ["k"])) == as_keys([1, 1])


def test_non_unique_key_needs_the_bag(spark):
    lake = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2)], "order_key bigint, line int")
    target = lake.where("line % 2 = 1")
    assert resume.missing_rows(lake, target, "order_key").count() == 0
    assert resume.missing_rows(lake, target, ["order_key", "line"]).count() == 2
    assert resume.missing_rows_bag(lake, target, ["order_key", "line"]).count() == 2


def test_load_progress_and_actions(spark):
    lake = keys(spark, [1, 2, 3, 4])
    r = resume.load_progress(lake, keys(spark, [1, 1, 9]), "k", "t").first()
    assert (r["expected_rows"], r["loaded_rows"], r["missing_rows"], r["extra_rows"], r["pct_complete"], r["action"]) == (
        4, 3, 3, 1, 25.0, "RESUME")
    assert resume.load_progress(lake, keys(spark, [1, 2, 3, 4]), "k", "t").first()["action"] == "COMPLETE"
    assert resume.load_progress(lake, keys(spark, []), "k", "t").first()["action"] == "FULL_LOAD"
    assert resume.load_progress(keys(spark, []), keys(spark, []), "k", "t").first()["action"] == "NOTHING_TO_LOAD"
    assert resume.load_progress(keys(spark, [1]), keys(spark, [1, 2]), "k", "t").first()["action"] == "OVERLOADED"


def test_changed_rows_names_columns_in_order(spark):
    lake = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, None, 3.0)], "k bigint, s string, x double")
    target = spark.createDataFrame([(1, "a", 1.0), (2, "B", 2.5), (2, "b", 2.0), (3, None, 3.0), (3, "c", 3.0)],
                                   "k bigint, s string, x double")
    got = {r["k"]: (r["target_versions"], r["changed_columns"]) for r in resume.changed_rows(lake, target, "k", ["k", "s", "x"]).collect()}
    assert got == {2: (2, ["s", "x"]), 3: (2, ["s"])}


def test_duplicate_loads(spark):
    target = spark.createDataFrame([(1, "a", "r1"), (1, "a", "r1"), (1, "b", "r2"), (2, "c", "r1")],
                                   "k bigint, v string, migrated_at string")
    got = [tuple(r) for r in resume.duplicate_loads(target, "k").collect()]
    assert got == [(1, 3, 2, 2)]


def test_missing_rows_plan_is_an_anti_join_without_python(spark, sf001):
    lake = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    target = spark.read.parquet(f"{sf001}/ledger_target.parquet")
    plan = resume.missing_rows_null_safe(lake, target, "LineId")._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    assert "Python" not in plan and "BatchEval" not in plan


def store(spark, label):
    return CatalogStore(spark, location=scratch_path(spark, label), prefix=f"{label}_")


def test_resume_then_rerun_adds_nothing(spark):
    target = store(spark, "resumeprop")
    meta = [{"ordinal": 1, "column_name": "k", "target_type": "BIGINT", "is_nullable": "YES"},
            {"ordinal": 2, "column_name": "payload", "target_type": "VARCHAR(20)", "is_nullable": "YES"}]
    target_create(target, "db", "t", meta)
    lake = keys(spark, list(range(50)) + [None]).withColumn("migrated_at", F.lit("R")).withColumn("source_schema", F.lit("dbo"))
    target.append(lake.where("k < 20"), "db", "t")
    first = resume_load(lake, target, "db", "t", "k")
    assert (first.action, first.appended, first.target_after, first.passed) == ("RESUME", 31, 51, True)
    second = resume_load(lake, target, "db", "t", "k")
    assert (second.action, second.appended, second.target_after) == ("COMPLETE", 0, 51)
    assert ks(target.read("db", "t")) == ks(lake)


def test_overloaded_target_is_refused_unless_truncating(spark):
    target = store(spark, "overload")
    meta = [{"ordinal": 1, "column_name": "k", "target_type": "BIGINT", "is_nullable": "NO"}]
    target_create(target, "db", "t", meta)
    lake = spark.createDataFrame([(1,), (2,)], "k bigint").withColumn("migrated_at", F.lit("R")).withColumn("source_schema", F.lit("dbo"))
    target.append(lake.unionByName(lake), "db", "t")
    rep = resume_load(lake, target, "db", "t", "k")
    assert rep.refused and target.count("db", "t") == 4
    rep = resume_load(lake, target, "db", "t", "k", truncate=True)
    assert rep.passed and target.count("db", "t") == 2


def test_null_safe_paths_agree_with_brute_force(spark):
    import itertools

    lake_keys = [1, 1, 2, None, None, 5]
    for target_keys in ([], [1], [None], [1, None, 9, 9], [2, 5, 7]):
        lake, target = keys(spark, lake_keys), keys(spark, target_keys)
        t_set = set(target_keys)
        expected = [k for k in lake_keys if k not in t_set]
        assert ks(resume.missing_rows_null_safe(lake, target, "k")) == as_keys(expected)
        r = resume.load_progress(lake, target, "k", "t").first()
        extra = [k for k in target_keys if k not in set(lake_keys)]
        assert (r["missing_rows"], r["extra_rows"]) == (len(expected), len(extra))
    pairs = [(a, b) for a, b in itertools.product([1, None], [1, None])]
    lake = spark.createDataFrame(pairs + pairs[:1], "a int, b int")
    target = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    r = resume.load_progress(lake, target, ["a", "b"], "t").first()
    assert (r["expected_rows"], r["loaded_rows"], r["missing_rows"], r["extra_rows"]) == (5, 2, 3, 0)
    assert resume.missing_rows_null_safe(lake, target, ["a", "b"]).count() == 3


def test_orders_resume_slice(spark, sf001):
    """A load of orders died part-way (keys divisible by 3 missing); resume it and count
    per order status."""
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    target = store(spark, "orders")
    fields = [(f.name, f.dataType, f.name != "o_orderkey") for f in orders.schema.fields]
    target.create("shop", "orders", fields)
    target.append(orders.where("o_orderkey % 3 <> 0"), "shop", "orders")
    before = {r[0]: r[1] for r in target.read("shop", "orders").groupBy("o_orderstatus").count().collect()}
    rep = resume_load(orders, target, "shop", "orders", "o_orderkey")
    after = {r[0]: r[1] for r in target.read("shop", "orders").groupBy("o_orderstatus").count().collect()}
    source = {r[0]: r[1] for r in orders.groupBy("o_orderstatus").count().collect()}
    assert rep.passed and rep.appended == orders.count() - sum(before.values())
    assert after == source
    assert resume.missing_rows_bag(orders, target.read("shop", "orders"), orders.columns).count() == 0
