"""Fixed rules: type mapping vectors, split and batch sizing, writer counts,
thresholds, column choices and table markers."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeferry.functions import rules
from lakeferry.functions.types import spark_type_of, target_type_col
from lakeferry.operators import catalog
from lakeferry.operators.profile import column_bounds, split_plan
from lakeferry.sources.stores import range_predicates, stride_bounds

# (source type, length, precision, scale) -> target type
TYPE_VECTORS = [
    ("char", 1, None, None, "VARCHAR(51)"),
    ("varchar", 250, None, None, "VARCHAR(300)"),
    ("varchar", 255, None, None, "VARCHAR(306)"),
    ("varchar", 8000, None, None, "VARCHAR(8500)"),
    ("varchar", None, None, None, "VARCHAR"),
    ("NVARCHAR", 50, None, None, "VARCHAR(150)"),
    ("nvarchar", 255, None, None, "VARCHAR(561)"),
    ("nvarchar", 4000, None, None, "VARCHAR(8500)"),
    ("nvarchar", 40000, None, None, "VARCHAR(65535)"),
    ("varchar", -1, None, None, "STRING"),
    ("nvarchar", -1, None, None, "STRING"),
    ("varbinary", -1, None, None, "VARBINARY"),
    ("binary", 16, None, None, "VARBINARY(16)"),
    ("decimal", None, 18, 2, "DECIMAL(18,2)"),
    ("numeric", None, 10, None, "DECIMAL(10,0)"),
    ("decimal", None, None, None, "DECIMAL"),
    ("tinyint", None, None, None, "SMALLINT"),
    ("geography", None, None, None, "STRING"),
    ("bit", None, None, None, "BOOLEAN"),
    ("smallint", None, None, None, "SMALLINT"),
    ("int", None, None, None, "INT"),
    ("bigint", None, None, None, "BIGINT"),
    ("money", None, None, None, "DECIMAL(19,4)"),
    ("smallmoney", None, None, None, "DECIMAL(10,4)"),
    ("float", None, None, None, "DOUBLE"),
    ("real", None, None, None, "FLOAT"),
    ("text", None, None, None, "STRING"),
    ("ntext", None, None, None, "STRING"),
    ("xml", None, None, None, "STRING"),
    ("date", None, None, None, "DATE"),
    ("time", None, None, None, "VARCHAR(16)"),
    ("datetime", None, None, None, "DATETIME"),
    ("DATETIME2", None, None, None, "DATETIME"),
    ("smalldatetime", None, None, None, "DATETIME"),
    ("datetimeoffset", None, None, None, "VARCHAR(34)"),
    ("image", None, None, None, "VARBINARY"),
    ("uniqueidentifier", None, None, None, "VARCHAR(36)"),
    ("json", None, None, None, "JSON"),
    ("nchar", 0, None, None, "CHAR"),
    ("char", -1, None, None, "CHAR"),
    ("hierarchyid", None, None, None, "STRING"),
    ("timestamp", None, None, None, "STRING"),
]


def test_type_vectors(spark):
    df = spark.createDataFrame(
        [(t, n, p, s) for t, n, p, s, _ in TYPE_VECTORS],
        "data_type string, char_length int, numeric_precision int, numeric_scale int",
    )
    got = [r[0] for r in df.select(
        target_type_col(F.col("data_type"), F.col("char_length"), F.col("numeric_precision"), F.col("numeric_scale"))
    ).collect()]
    assert got == [v[-1] for v in TYPE_VECTORS]


def test_spark_types_of_target_types():
    assert spark_type_of("DECIMAL(18,2)").simpleString() == "decimal(18,2)"
    assert spark_type_of("SMALLINT").simpleString() == "smallint"
    assert spark_type_of("DATETIME").simpleString() == "timestamp_ntz"
    assert spark_type_of("VARCHAR(16)").simpleString() == "string"
    assert spark_type_of("VARBINARY(16)").simpleString() == "binary"


@pytest.mark.parametrize(
    "rows,splits",
    [(0, 2), (9_999, 2), (10_000, 4), (100_000, 12), (500_000, 16), (1_000_000, 20), (10_000_000, 20),
     (10_500_000, 21), (50_000_000, 100), (80_000_000, 100)],
)
def test_split_count(spark, rows, splits):
    assert rules.split_count(rows) == splits
    assert spark.range(1).select(rules.split_count_col(F.lit(rows))).first()[0] == splits


@pytest.mark.parametrize("rows,batch,writers,batches", [
    (0, 2000, 1, 1), (99_999, 2000, 1, 50), (100_000, 5000, 2, 22), (1_000_000, 5000, 2, 202),
    (1_000_001, 10000, 4, 104),
])
def test_load_plan_rules(spark, rows, batch, writers, batches):
    r = spark.range(1).select(
        rules.batch_size_col(F.lit(rows)).alias("b"), rules.load_writers_col(F.lit(rows)).alias("w")
    ).select("b", "w", rules.batches_col(F.lit(rows), F.col("w"), F.col("b")).alias("n")).first()
    assert (r["b"], r["w"], r["n"]) == (batch, writers, batches)


def test_writer_count():
    assert rules.writer_count(1, configured=0) == 4
    assert rules.writer_count(10, configured=0) == 10
    assert rules.writer_count(64, configured=0) == 32
    assert rules.writer_count(64) == 50
    assert rules.writer_count(64, caller=3) == 3


def test_bounds_default_when_no_values(spark):
    empty = spark.createDataFrame([(None,), (None,)], "LineId bigint")
    r = column_bounds(empty, "LineId").first()
    assert (r["lower_bound"], r["upper_bound"]) == (0, 1_000_000)
    p = split_plan(empty, "LineId").first()
    assert (p["rows"], p["num_partitions"], p["lower_bound"], p["upper_bound"]) == (2, 2, 0, 1_000_000)
    assert split_plan(empty, None).count() == 0


def _meta(*cols):
    return [Row(ordinal=i + 1, column_name=n, target_type=t, is_nullable="YES") for i, (n, t) in enumerate(cols)]


def _objects(spark, names):
    return spark.createDataFrame(
        [(i, "D", 1, "S", n, "BASE TABLE") for i, n in enumerate(names)],
        "object_id bigint, database_name string, schema_id int, schema_name string, table_name string, table_type string",
    )


def test_table_markers(spark):
    objs = _objects(spark, ["a", "b", "c"])
    assert [r[0] for r in catalog.resume_tables(objs, "D", "S", resume_from="b").orderBy("position").collect()] == ["b", "c"]
    assert [r[0] for r in catalog.resume_tables(objs, "D", "S", skip_until="B").collect()] == ["c"]
    with pytest.raises(catalog.UnknownMarker):
        catalog.resume_tables(objs, "D", "S", resume_from="B")
    with pytest.raises(catalog.UnknownMarker):
        catalog.resume_tables(objs, "D", "S", skip_until="zz")


def test_select_tables_ignores_case_and_exclusion_wins(spark):
    objs = _objects(spark, ["Invoice", "Invoice ", "Order", "Line"])
    got = sorted(r["table_name"] for r in catalog.select_tables(objs, ["INVOICE", "order", "nothing"], ["ORDER"]).collect())
    assert got == ["Invoice"]
    assert catalog.select_tables(objs).count() == 4


def test_range_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([(None,)] + [(i,) for i in range(-5, 40)], "k bigint")
    for bounds in ([], [0], stride_bounds(0, 14_999, 4), stride_bounds(10, 12, 20), [3, 3, 7]):
        parts = [df.where(p) for p in range_predicates("k", bounds)]
        seen = sorted((r[0] is None, r[0] or 0) for p in parts for r in p.collect())
        assert seen == sorted((r[0] is None, r[0] or 0) for r in df.collect())


def test_stride_bounds_give_fewer_splits_on_narrow_ranges():
    assert len(stride_bounds(0, 14_999, 4)) == 3
    assert stride_bounds(5, 6, 20) == [6]
    assert stride_bounds(5, 5, 20) == []
