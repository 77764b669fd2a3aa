"""Staging and loading through catalog stores: replace-whole, day partitions, audit
and name rules, create-if-absent, truncation and NOT NULL checks."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.operators.schema import NameCollision, audit_columns, lowercase_columns
from lakeferry.plans import load
from lakeferry.session import scratch_path
from lakeferry.sources import stores
from lakeferry.sources.stores import CatalogStore


def store(spark, label):
    return CatalogStore(spark, location=scratch_path(spark, label), prefix=f"{label}_")


def rows(spark, n):
    return spark.range(n).select(
        F.col("id").alias("Id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 30).cast("int"))).alias("ValueDate"),
        F.concat(F.lit(" x"), F.col("id").cast("string"), F.lit(" ")).alias("Memo"),
    )


def test_audit_and_name_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, `Migrated_At` int")
    with pytest.raises(NameCollision):
        audit_columns(df, "R", "dbo")
    with pytest.raises(NameCollision):
        lowercase_columns(spark.createDataFrame([(1, 2)], "Ab int, aB int"))
    dotted = audit_columns(spark.createDataFrame([(1,)], "`a.b` int"), "R", "dbo")
    assert dotted.columns == ["a.b", "migrated_at", "source_schema"]
    once = lowercase_columns(spark.createDataFrame([(1,)], "`A.B C` int"))
    assert once.columns == ["a.b c"] and lowercase_columns(once).columns == ["a.b c"]


META = [
    {"ordinal": 1, "column_name": "Id", "target_type": "BIGINT", "is_nullable": "NO"},
    {"ordinal": 2, "column_name": "Memo", "target_type": "VARCHAR(60)", "is_nullable": "YES"},
]


def test_target_create_keeps_existing_table(spark):
    target = store(spark, "create")
    assert load.target_create(target, "db", "T", META)
    target.append(spark.createDataFrame([(1, "a", "R", "dbo")], "id bigint, memo string, migrated_at string, source_schema string"), "db", "T")
    assert not load.target_create(target, "db", "T", META)
    assert target.count("db", "T") == 1
    desc = [tuple(r) for r in target.describe("db", "T").collect()]
    assert desc == [(1, "Id", False), (2, "Memo", True), (3, "migrated_at", True), (4, "source_schema", True)]
    with pytest.raises(ValueError):
        load.target_create(target, "db", "Empty", [])
    with pytest.raises(NameCollision):
        load.target_create(target, "db", "Bad", META + [{"ordinal": 3, "column_name": "MIGRATED_AT", "target_type": "INT", "is_nullable": "YES"}])


def test_not_null_is_enforced_on_load(spark):
    target = store(spark, "notnull")
    load.target_create(target, "db", "T", META)
    bad = spark.createDataFrame([(None, "a", "R", "dbo")], "Id bigint, Memo string, migrated_at string, source_schema string")
    with pytest.raises(Exception):
        target.append(bad, "db", "T")
    assert target.count("db", "T") == 0


def test_truncate_reload_and_append_verified(spark):
    target = store(spark, "reload")
    load.target_create(target, "db", "T", META)
    old = spark.createDataFrame([(9, "old", "R0", "dbo")] * 3, "Id bigint, Memo string, migrated_at string, source_schema string")
    target.append(old, "db", "T")
    new = spark.createDataFrame([(1, "a", "R", "dbo"), (2, "b", "R", "dbo")], "Id bigint, Memo string, migrated_at string, source_schema string")
    rep = load.truncate_reload(new, target, "db", "T")
    assert rep.passed and sorted(r["Id"] for r in target.read("db", "T").collect()) == [1, 2]
    assert target.read("db", "T").columns == ["Id", "Memo", "migrated_at", "source_schema"]
    rep = load.append_verified(new, target, "db", "T")
    assert rep.passed and rep.after == 4
    assert load.append_verified(new.limit(0), target, "db", "T").passed


def test_truncate_reload_leaves_target_when_input_unreadable(spark):
    target = store(spark, "unreadable")
    load.target_create(target, "db", "T", META)
    target.append(spark.createDataFrame([(1, "a", "R", "dbo")], "Id bigint, Memo string, migrated_at string, source_schema string"), "db", "T")
    with pytest.raises(Exception):
        load.truncate_reload(spark.read.parquet(scratch_path(spark, "nothing-here")), target, "db", "T")
    assert target.count("db", "T") == 1


def test_merge_keeps_target_only_rows_and_is_repeatable(spark):
    target = store(spark, "merge")
    load.target_create(target, "db", "T", META)
    cols = "Id bigint, Memo string, migrated_at string, source_schema string"
    target.append(spark.createDataFrame([(1, "stale", "R0", "dbo"), (1, "stale", "R0", "dbo"), (7, "orphan", "R0", "dbo")], cols), "db", "T")
    lake = spark.createDataFrame([(1, "fresh", "R", "dbo"), (2, "new", "R", "dbo")], cols)
    for _ in range(2):
        rep = load.merge_rows(lake, target, "db", "T", "Id")
        assert rep.passed
        got = sorted((r["Id"], r["Memo"]) for r in target.read("db", "T").collect())
        assert got == [(1, "fresh"), (2, "new"), (7, "orphan")]


def test_throttled_load_uses_exact_writer_count(spark):
    target = store(spark, "throttle")
    load.target_create(target, "db", "T", META)
    df = spark.range(100).select(F.col("id").alias("Id"), F.lit("m").alias("Memo"), F.lit("R").alias("migrated_at"), F.lit("dbo").alias("source_schema"))
    assert load.throttled_load(df, target, "db", "T", writers=3) == 3
    assert target.count("db", "T") == 100
    files = target.spark.sql(f"SELECT DISTINCT input_file_name() FROM {target.name('db', 'T')}").count()
    assert files <= 3


def test_not_null_names_with_quotes_survive_table_properties(spark):
    from pyspark.sql import types as T

    target = store(spark, "quotes")
    fields = [("it's", T.LongType(), False), ("back\\slash", T.StringType(), False), ("free", T.StringType(), True)]
    assert target.create("db", "q", fields)
    assert target.not_null_columns("db", "q") == ["it's", "back\\slash"]
    assert [r[0] for r in target.tables("db").collect()] == ["q"]


def test_few_writers_take_a_large_table_in_turns(spark, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_TASK", 100)
    target = CatalogStore(spark, location=scratch_path(spark, "turns"), prefix=f"turns_{uuid.uuid4().hex[:8]}_")
    target.create("db", "T", [("Id", T.LongType(), False), ("Name", T.StringType(), True)])
    rows = lambda n: spark.range(n).select(F.col("id").alias("Id"), F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("Name"))
    sizes = lambda: [r["count"] for r in target.read("db", "T").groupBy(F.input_file_name()).count().collect()]
    target.append(rows(5), "db", "T")
    assert load.truncate_reload(rows(950), target, "db", "T", writers=2).passed
    assert target.read("db", "T").exceptAll(rows(950)).isEmpty() and len(sizes()) == 10 and max(sizes()) <= 100
    # An input that breaks a rule is found before the old rows go.
    with pytest.raises(Exception, match="got a null"):
        target.overwrite(rows(950).withColumn("Id", F.nullif("Id", F.lit(949))), "db", "T", writers=2)
    assert target.count("db", "T") == 950


def test_properties_that_name_urls_or_tokens_are_read_whole(spark):
    target = CatalogStore(spark, location=scratch_path(spark, "named"), prefix=f"named_{uuid.uuid4().hex[:8]}_")
    target.create("db", "TokenUrl", [("CallbackUrl", T.StringType(), False)])
    assert target.not_null_columns("db", "TokenUrl") == ["CallbackUrl"]
    target.check_owner("db", "TokenUrl", "TokenUrl")
