"""Source-to-target type translation.

The source is a SQL Server-style catalog (``INFORMATION_SCHEMA.COLUMNS``); the target is
an OLAP store with MySQL-style type names. Sized character types get head room for
multi-byte text: ``pad(n) = max(50, min(floor(n / 5), 500))`` extra characters, and
``nchar``/``nvarchar`` count two bytes per character. ``MAX`` columns (length -1) become
``STRING`` or ``VARBINARY``; unsigned ``tinyint`` (0..255) needs ``SMALLINT``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Source type names the type table knows (compared lower-cased); anything else maps to STRING.
KNOWN_SOURCE_TYPES = (
    "bit", "tinyint", "smallint", "int", "bigint", "decimal", "numeric", "money",
    "smallmoney", "float", "real", "char", "varchar", "nchar", "nvarchar", "text",
    "ntext", "date", "time", "datetime", "datetime2", "smalldatetime", "datetimeoffset",
    "binary", "varbinary", "image", "uniqueidentifier", "xml", "json",
)

#: Fixed translations of unsized source types to target type names.
FIXED_TARGET_TYPES = {
    "bit": "BOOLEAN",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "bigint": "BIGINT",
    "money": "DECIMAL(19,4)",
    "smallmoney": "DECIMAL(10,4)",
    "float": "DOUBLE",
    "real": "FLOAT",
    "text": "STRING",
    "ntext": "STRING",
    "xml": "STRING",
    "date": "DATE",
    "time": "VARCHAR(16)",
    "datetime": "DATETIME",
    "datetime2": "DATETIME",
    "smalldatetime": "DATETIME",
    "datetimeoffset": "VARCHAR(34)",
    "image": "VARBINARY",
    "uniqueidentifier": "VARCHAR(36)",
    "json": "JSON",
}

#: Audit columns appended to every migrated table, with their target types.
AUDIT_COLUMN_TYPES = (("migrated_at", "VARCHAR(64)"), ("source_schema", "VARCHAR(255)"))

#: Longest VARCHAR the target accepts; also the byte limit applied to STRING and JSON.
MAX_VARCHAR = 65535

INTEGER_SOURCE_TYPES = ("int", "bigint", "smallint", "tinyint")
DATE_SOURCE_TYPES = ("date", "datetime", "datetime2", "smalldatetime")


def pad_col(n: Column) -> Column:
    return F.greatest(F.lit(50), F.least(F.floor(n / F.lit(5)), F.lit(500)))


def target_type_col(data_type: Column, char_length: Column, precision: Column, scale: Column) -> Column:
    """The target type name of a source column, as one ``CASE`` expression."""
    t = F.lower(data_type)
    n = char_length.cast("bigint")
    fixed = F.create_map(*[x for k, v in FIXED_TARGET_TYPES.items() for x in (F.lit(k), F.lit(v))])
    sized = lambda width: F.concat(F.lit("VARCHAR("), F.least(width, F.lit(MAX_VARCHAR)).cast("string"), F.lit(")"))
    return (
        F.when(t.isin("char", "varchar") & (n > 0), sized(n + pad_col(n)))
        .when(t.isin("nchar", "nvarchar") & (n > 0), sized(F.lit(2) * n + pad_col(n)))
        .when(t.isin("varchar", "nvarchar") & (n == -1), F.lit("STRING"))
        .when(t.isin("char", "nchar"), F.lit("CHAR"))
        .when(t.isin("varchar", "nvarchar"), F.lit("VARCHAR"))
        .when(
            t.isin("decimal", "numeric"),
            F.when(
                precision.isNotNull(),
                F.format_string("DECIMAL(%d,%d)", precision.cast("int"), F.coalesce(scale.cast("int"), F.lit(0))),
            ).otherwise(F.lit("DECIMAL")),
        )
        .when(
            t.isin("binary", "varbinary"),
            F.when(n > 0, F.concat(F.lit("VARBINARY("), n.cast("string"), F.lit(")"))).otherwise(F.lit("VARBINARY")),
        )
        .otherwise(F.coalesce(fixed[t], F.lit("STRING")))
    )


_DECIMAL = re.compile(r"DECIMAL\((\d+),(\d+)\)")
_SIZED = re.compile(r"(VARCHAR|CHAR|VARBINARY)\((\d+)\)")


def spark_type_of(target_type: str) -> T.DataType:
    """The Spark type that holds values of a target type."""
    m = _DECIMAL.fullmatch(target_type)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    base = target_type.split("(")[0]
    return {
        "BOOLEAN": T.BooleanType(),
        "SMALLINT": T.ShortType(),
        "INT": T.IntegerType(),
        "BIGINT": T.LongType(),
        "DECIMAL": T.DecimalType(10, 0),
        "DOUBLE": T.DoubleType(),
        "FLOAT": T.FloatType(),
        "DATE": T.DateType(),
        "DATETIME": T.TimestampNTZType(),
        "VARBINARY": T.BinaryType(),
    }.get(base, T.StringType())


def length_limit(target_type: str) -> int | None:
    """Byte limit of a character or binary target type; None when there is none."""
    m = _SIZED.fullmatch(target_type)
    if m:
        return int(m.group(2))
    if target_type in ("STRING", "JSON"):
        return MAX_VARCHAR
    return None


def integer_range(target_type: str) -> tuple[int, int] | None:
    return {
        "SMALLINT": (-(2**15), 2**15 - 1),
        "INT": (-(2**31), 2**31 - 1),
        "BIGINT": (-(2**63), 2**63 - 1),
    }.get(target_type)


def decimal_integer_digits(target_type: str) -> int | None:
    m = _DECIMAL.fullmatch(target_type)
    if m:
        return int(m.group(1)) - int(m.group(2))
    if target_type == "DECIMAL":
        return 10
    return None
