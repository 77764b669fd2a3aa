"""Conforming ledger data to the mapped target types, checked value by value with
DuckDB over the same file."""

from datetime import datetime
from decimal import Decimal

import pytest

from lakeferry import reports
from lakeferry.operators.schema import MAPPED_COLUMNS_SQL, conform_table
from tests.compare import duck


def expected_violations(con, column, target_type, is_nullable):
    lim = None
    if target_type.startswith(("VARCHAR(", "CHAR(", "VARBINARY(")):
        lim = int(target_type.split("(")[1].rstrip(")"))
    elif target_type in ("STRING", "JSON"):
        lim = 65535
    length = 0
    if lim is not None:
        size = "octet_length" if target_type.startswith("VARBINARY") else "strlen"
        length = con.execute(f"SELECT count(*) FROM ledger_lines WHERE {size}({column}) > {lim}").fetchone()[0]
    rng = 0
    if target_type == "SMALLINT":
        rng = con.execute(f"SELECT count(*) FROM ledger_lines WHERE {column} NOT BETWEEN -32768 AND 32767").fetchone()[0]
    elif target_type.startswith("DECIMAL("):
        p, s = (int(x) for x in target_type[8:-1].split(","))
        rng = con.execute(f"SELECT count(*) FROM ledger_lines WHERE abs(trunc({column})) >= 10::HUGEINT ** {p - s}").fetchone()[0]
    nulls = 0
    if is_nullable == "NO":
        nulls = con.execute(f"SELECT count(*) FROM ledger_lines WHERE {column} IS NULL").fetchone()[0]
    return (length, rng, nulls)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_conform_violations_match_value_checks(spark, folder_name, sf001):
    folder = sf001.replace("sf0.01", folder_name)
    con = duck(folder)
    cat = con.execute(
        f"SELECT column_name, target_type, is_nullable FROM ({MAPPED_COLUMNS_SQL}) "
        "WHERE table_catalog = 'CoreLedger' AND table_schema = 'dbo' AND table_name = 'LedgerLines' ORDER BY ordinal"
    ).fetchall()
    got = {r["column_name"]: (r["target_type"], r["length_violations"], r["range_violations"], r["null_violations"])
           for r in reports.conform_violations(spark, folder).collect()}
    assert list(got) == [c for c, _, _ in cat]
    for column, ttype, nullable in cat:
        assert got[column] == (ttype, *expected_violations(con, column, ttype, nullable)), column
    assert any(v[1] for v in got.values())


def test_values_are_cast_to_the_mapped_types(spark):
    """What can't be cast becomes null; columns that the catalog doesn't know stay as they are."""
    catalog = [{"column_name": n, "target_type": t, "is_nullable": "YES"} for n, t in (("Id", "BIGINT"), ("Price", "DECIMAL(6,2)"), ("At", "DATETIME"), ("On", "BOOLEAN"), ("Name", "VARCHAR(9)"))]
    rows = [("12", "3.456", "2024-02-03 04:05:06", "1", 7, "x"), ("1x", "99999", "never", "perhaps", None, None)]
    found = conform_table(spark.createDataFrame(rows, "id string, price string, at string, on string, name int, other string"), catalog)
    assert [f.dataType.simpleString() for f in found.schema] == ["bigint", "decimal(6,2)", "timestamp_ntz", "boolean", "string", "string"]
    assert list(map(tuple, found.collect())) == [(12, Decimal("3.46"), datetime(2024, 2, 3, 4, 5, 6), True, "7", "x"), (None,) * 6]
