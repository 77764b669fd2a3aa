"""Migrating all tables of several databases at once, and finding what identifies their rows."""

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.cells import cells_of, find_resume_keys
from tests.compare import duck

OBJECTS = "object_id long, database_name string, schema_name string, table_name string, table_type string"
COLUMNS = "table_catalog string, table_schema string, table_name string, ordinal_position int, column_name string, data_type string, char_max_length int, numeric_precision smallint, numeric_scale int, is_nullable string"
TABLES = {
    1: ("One", "Good", [("Id", "int"), ("At", "datetime"), ("Raw", "varbinary"), ("On", "bit"), ("Odd.Name", "nvarchar")]),
    2: ("One", "NoColumns", []),
    3: ("One", "Audited", [("Id", "int"), ("MIGRATED_AT", "date")]),
    4: ("One", "Twice", [("Id", "int"), ("ID", "int")]),
    5: ("One", "Ragged", [("Id", "int"), ("V", "int")]),
    6: ("One", "good", [("Id", "int")]),
    7: ("Two", "Good", [("Id", "int")]),
    8: ("Two", "Empty", [("Id", "int")]),
    9: ("Two", "Misfit", [("Id", "int")]),
    10: ("Two", "AView", [("Id", "int")]),
}
ROWS = {
    1: [["1", "2024-01-01 10:00:00", "0x00FF", "1", " ä "], ["2", None, None, "0", None], ["2", None, None, "0", None]],
    2: [["1"]], 3: [["1", None]], 4: [["1", "2"]], 5: [["1", "2"], ["1"]], 6: [["7"]], 7: [["8"], [None]], 9: [["1"], ["x1"]],
}
ERRORS = {2: "table has no column rows", 3: "audit column collision", 4: "column name collision", 5: "cell count", 6: "table name collision"}


@pytest.fixture(scope="module")
def server(spark):
    objects = spark.createDataFrame([(k, db, "dbo", t, "VIEW" if t == "AView" else "BASE TABLE") for k, (db, t, _) in TABLES.items()], OBJECTS)
    columns = spark.createDataFrame([(db, "dbo", t, k, c, kind, -1 if "var" in kind else None, None, None, "YES") for db, t, cs in TABLES.values() for k, (c, kind) in enumerate(cs, 1)], COLUMNS)
    rows = spark.createDataFrame([(k, cells) for k, own in ROWS.items() for cells in own], "object_id long, cells array<string>")
    return objects, columns, rows


def test_resume_keys_equal_a_count_per_column(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    found = {r.object_id: r for r in find_resume_keys(read("src_objects"), read("src_columns"), read("src_key_columns"), read("src_rows").select("object_id", "cells")).collect()}
    con = duck(sf001)
    names = {}
    for key, name in con.execute("SELECT DISTINCT object_id, ordinal_position, column_name FROM src_objects o JOIN src_columns c ON table_catalog = database_name AND table_schema = schema_name AND c.table_name = o.table_name WHERE table_type = 'BASE TABLE' ORDER BY 1, 2").df()[["object_id", "column_name"]].itertuples(index=False):
        names.setdefault(key, []).append(name)
    for key, row in found.items():
        cells = [r[0] for r in con.execute("SELECT cells FROM src_rows WHERE object_id = ?", [key]).fetchall()]
        values = [[c[k] if k < len(c) else None for c in cells] for k in range(len(names.get(key, [])))]
        expected = [n for n, v in zip(names.get(key, []), values, strict=True) if cells and None not in v and len(set(v)) == len(v)]
        assert (row.row_count, row.candidates) == (len(cells), expected)
        assert row.resume_key in expected if expected else row.resume_key is None
    assert any(r.is_primary_key for r in found.values())


def test_cells_keep_values_apart(spark):
    df = spark.createDataFrame([(bytearray(b"\xff"), 1.5, None), (bytearray(b"\xfe"), 1.25, "x")], "`a.b` binary, c double, d string")
    assert {tuple(r.cells) for r in cells_of(df, 4).collect()} == {("FF", "1.5", None), ("FE", "1.25", "x")}
    assert cells_of(df, 4).select(F.max("object_id")).first()[0] == 4
