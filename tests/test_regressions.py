"""Regression tests: reruns never double rows, identifiers are quoted, and a table
without catalog columns is reported rather than created."""

from lakeferry.operators.schema import target_ddl


def objects(spark, rows):
    return spark.createDataFrame(
        rows, "object_id bigint, database_name string, schema_id int, schema_name string, table_name string, table_type string"
    )


def columns(spark, rows):
    return spark.createDataFrame(
        rows,
        "table_catalog string, table_schema string, table_name string, ordinal_position int, column_name string, "
        "data_type string, char_max_length int, numeric_precision smallint, numeric_scale int, is_nullable string",
    )


def test_ddl_quotes_identifiers_and_reports_problems(spark):
    objs = objects(spark, [(1, "Db", 1, "s", "Odd`Name", "BASE TABLE"), (2, "Db", 1, "s", "NoCols", "BASE TABLE"),
                           (3, "Db", 1, "s", "Audit", "BASE TABLE"), (4, "Db", 1, "s", "AView", "VIEW")])
    cols = columns(spark, [
        ("Db", "s", "Odd`Name", 2, "b`c", "nvarchar", 10, None, None, "YES"),
        ("Db", "s", "Odd`Name", 1, "Id", "int", None, 10, 0, "NO"),
        ("Db", "s", "Audit", 1, "Migrated_At", "datetime", None, None, None, "YES"),
        ("Db", "s", "AView", 1, "x", "int", None, 10, 0, "YES"),
    ])
    got = {r["table_name"]: (r["ddl"], r["error"]) for r in target_ddl(objs, cols).collect()}
    assert set(got) == {"Odd`Name", "NoCols", "Audit"}
    ddl, err = got["Odd`Name"]
    assert err is None
    assert ddl.splitlines()[:5] == [
        "CREATE TABLE IF NOT EXISTS `db_s`.`Odd``Name` (",
        "  `Id` INT NOT NULL,",
        "  `b``c` VARCHAR(70),",
        "  `migrated_at` VARCHAR(64),",
        "  `source_schema` VARCHAR(255)",
    ]
    assert "DUPLICATE KEY(`Id`)" in ddl and "DISTRIBUTED BY HASH(`Id`) BUCKETS 10" in ddl
    assert got["NoCols"] == (None, "table has no column rows")
    assert got["Audit"] == (None, "audit column collision")
