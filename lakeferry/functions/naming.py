"""Naming rules shared by the three tiers.

A source table ``database.schema.Table`` migrates to the target database
``lower(database || '_' || schema)``; its lake namespace is that name plus ``_glue`` and
its lake table name is ``lower(Table)``. Target tables keep the source's spelling.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Suffix that turns a target database name into its lake namespace.
LAKE_SUFFIX = "_glue"


def target_schema_name(database: str, schema: str) -> str:
    return f"{database}_{schema}".lower()


def lake_namespace_name(target_schema: str, suffix: str = LAKE_SUFFIX) -> str:
    return f"{target_schema}{suffix}".lower()


def target_schema_col(database: Column, schema: Column) -> Column:
    """``lower(database || '_' || schema)`` as a column."""
    return F.lower(F.concat(database, F.lit("_"), schema))


def schema_of_namespace(namespace: Column, suffix: str = LAKE_SUFFIX) -> Column:
    """A lake namespace without its trailing suffix; other namespaces stay whole."""
    pattern = "(?s)^(.*)" + re.escape(suffix) + r"\z"
    return F.when(namespace.endswith(suffix), F.regexp_extract(namespace, pattern, 1)).otherwise(namespace)


def quote_ident(name: str) -> str:
    """Back-quote an identifier, doubling inner back-quotes."""
    return "`" + name.replace("`", "``") + "`"


def quote_ident_col(name: Column) -> Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def qualified(*parts: str) -> str:
    return ".".join(quote_ident(p) for p in parts)
