"""Reports and checks over a folder of the service's tables, one function per report.

Every function takes ``(spark, folder)``: ``folder`` holds the metadata tables
(``src_objects``, ``src_columns``, ``src_key_columns``, ``src_partitions``,
``lake_tables``, ``lake_files``, ``target_tables``, ``load_runs``) and, for the
row-level checks, the ledger's source rows (``ledger_lines``) and target copy
(``ledger_target``). Each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators import catalog, cells, changes, lakefiles, models, profile, reconcile, resume, runs, schema
from lakeferry.plans import verify
from lakeferry.sources.estate import METADATA_TABLES, Estate

#: The ledger used by the row-level checks: source table and its key.
LEDGER = ("CoreLedger", "dbo", "LedgerLines")
LEDGER_KEY = "LineId"
#: Candidate resume keys of the ledger.
LEDGER_KEY_CANDIDATES = ("LineId", "ExternalRef", "RowGuid")
#: Columns whose distinct counts size a resume.
LEDGER_DISTINCT_COLUMNS = ("LineId", "ExternalRef", "BranchCode", "AccountNo")
#: A nullable, repeated column, the key that shows how missing rows treat null keys.
LEDGER_EXTERNAL_REF = "ExternalRef"


def _e(spark: SparkSession, folder: str) -> Estate:
    return Estate(spark, folder)


def source_columns_of(e: Estate) -> list[str]:
    """The source table's columns, in the order the lake copy holds them."""
    return e.ledger_lines.columns


# --- catalog ---------------------------------------------------------------

def catalog_tables(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.catalog_tables(e.src_objects, e.lake_tables, e.target_tables)


def catalog_columns(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.catalog_columns(e.src_objects, e.src_columns)


def catalog_primary_keys(spark, folder) -> DataFrame:
    return catalog.catalog_primary_keys(_e(spark, folder).src_key_columns)


def catalog_row_counts(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.catalog_row_counts(e.src_objects, e.src_partitions, e.target_tables)


def split_column(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.split_column(e.src_objects, e.src_columns)


def date_column(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.date_column(e.src_objects, e.src_columns)


def change_time_columns(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.change_time_columns(e.src_objects, e.src_columns)


def select_tables(spark, folder, include=None, exclude=()) -> DataFrame:
    return catalog.select_tables(_e(spark, folder).src_objects, include, exclude)


def resume_tables(spark, folder, database="CoreLedger", schema_name="dbo", resume_from="LedgerLines", skip_until=None):
    """The ledger schema's tables from a marker on (by default its ledger table)."""
    if skip_until is not None:
        resume_from = None
    return catalog.resume_tables(_e(spark, folder).src_objects, database, schema_name, resume_from, skip_until)


def missing_tables(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.missing_tables(e.src_objects, e.lake_tables)


def extra_tables(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.extra_tables(e.src_objects, e.lake_tables, e.target_tables)


def table_presence_report(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return catalog.table_presence(e.src_objects, e.lake_tables)


# --- lake manifest -----------------------------------------------------------

def lake_current_counts(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return lakefiles.lake_current_counts(e.lake_tables, e.lake_files)


def lake_file_layout(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return lakefiles.lake_file_layout(e.lake_tables, e.lake_files)


def load_plan(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return lakefiles.load_plan(e.lake_tables, e.lake_files)


# --- reconciliation ----------------------------------------------------------

def reconcile_source_lake(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.reconcile_source_lake(e.src_objects, e.src_partitions, e.lake_tables, e.lake_files)


def reconcile_source_target(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.reconcile_source_target(e.src_objects, e.src_partitions, e.target_tables)


def reconcile_lake_target(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.reconcile_lake_target(e.lake_tables, e.lake_files, e.target_tables)


def reconcile_summary(spark, folder) -> DataFrame:
    """One-row summary of the source-to-target reconciliation."""
    return reconcile.reconcile_summary(reconcile_source_target(spark, folder))


def rank_discrepancies(spark, folder) -> DataFrame:
    """Source-to-target problems, worst first within each status, matches hidden."""
    return reconcile.rank_discrepancies(reconcile_source_target(spark, folder))


def reconcile_three_tiers(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.reconcile_three_tiers(
        e.src_objects, e.src_partitions, e.lake_tables, e.lake_files, e.target_tables
    )


def failed_loads(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.failed_loads(e.lake_tables, e.lake_files, e.target_tables)


def incomplete_loads(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.incomplete_loads(e.lake_tables, e.lake_files, e.target_tables)


def first_failures(spark, folder) -> DataFrame:
    """The first ten failed loads by name and how many more remain."""
    return reconcile.first_failures(failed_loads(spark, folder))


def retry_triage(spark, folder) -> DataFrame:
    """Failed loads split into those to retry now and those deferred for size."""
    return reconcile.retry_triage(failed_loads(spark, folder))


def schema_load_progress(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return reconcile.schema_load_progress(e.lake_tables, e.lake_files, e.target_tables)


# --- run history ---------------------------------------------------------------

def run_summary(spark, folder) -> DataFrame:
    return runs.run_summary(_e(spark, folder).load_runs)


def latest_run_status(spark, folder) -> DataFrame:
    return runs.latest_run_status(_e(spark, folder).load_runs)


def failure_digest(spark, folder) -> DataFrame:
    return runs.failure_digest(_e(spark, folder).load_runs)


# --- schema ----------------------------------------------------------------------

def map_types(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return schema.map_types(e.src_objects, e.src_columns)


def target_ddl(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return schema.target_ddl(e.src_objects, e.src_columns)


def unmapped_types(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return schema.unmapped_types(e.src_objects, e.src_columns)


def ledger_catalog_rows(e: Estate):
    return schema.table_catalog_rows(e.src_columns, *LEDGER)


def conform_table(spark, folder) -> DataFrame:
    """Ledger rows cast to the Spark types of their mapped target types."""
    e = _e(spark, folder)
    return schema.conform_table(e.ledger_lines, ledger_catalog_rows(e))


def conform_violations(spark, folder) -> DataFrame:
    """Per ledger column, values breaking the target's length, range or NOT NULL rule."""
    e = _e(spark, folder)
    return schema.conform_violations(e.ledger_lines, ledger_catalog_rows(e))


def audit_columns(spark, folder, run_time="2024-01-01T00:00:00", source_schema="dbo") -> DataFrame:
    return schema.audit_columns(_e(spark, folder).ledger_lines, run_time, source_schema)


def lowercase_columns(spark, folder) -> DataFrame:
    return schema.lowercase_columns(_e(spark, folder).ledger_lines)


# --- profile ---------------------------------------------------------------------

def table_row_counts(spark, folder) -> DataFrame:
    """Exact row counts of the ledger, its target copy and every metadata table."""
    e = _e(spark, folder)
    names = ("ledger_lines", "ledger_target") + METADATA_TABLES
    return profile.table_row_counts({n: e.table(n) for n in names})


def column_bounds(spark, folder) -> DataFrame:
    return profile.column_bounds(_e(spark, folder).ledger_lines, LEDGER_KEY)


def ledger_split_column(e: Estate) -> str | None:
    """The ledger's split column, chosen from the source catalog."""
    row = (
        catalog.split_column(e.src_objects, e.src_columns)
        .where(
            (F.col("table_catalog") == LEDGER[0]) & (F.col("table_schema") == LEDGER[1]) & (F.col("table_name") == LEDGER[2])
        )
        .first()
    )
    return row["split_column"] if row else None


def split_plan(spark, folder) -> DataFrame:
    """The ledger's parallel-read plan: split column from the catalog, bounds and split count."""
    e = _e(spark, folder)
    return profile.split_plan(e.ledger_lines, ledger_split_column(e))


def balanced_split_plan(spark, folder) -> DataFrame:
    """Ledger range splits at approximate quantiles of LineId, with exact rows per split."""
    return profile.balanced_split_plan(_e(spark, folder).ledger_lines, LEDGER_KEY)


def approx_distinct_keys(spark, folder) -> DataFrame:
    """Distinct-value estimates of candidate key columns of the ledger and its target copy."""
    e = _e(spark, folder)
    return profile.approx_distinct(
        {"ledger_lines": e.ledger_lines, "ledger_target": e.ledger_target}, list(LEDGER_DISTINCT_COLUMNS)
    )


# --- row-level resume checks ---------------------------------------------------------

def loaded_keys(spark, folder) -> DataFrame:
    """Distinct LineId values already in the target copy, kept distributed."""
    return resume.loaded_keys(_e(spark, folder).ledger_target, LEDGER_KEY)


def missing_rows(spark, folder) -> DataFrame:
    """Ledger rows whose ExternalRef no target row holds; null references are never returned."""
    e = _e(spark, folder)
    return resume.missing_rows(e.ledger_lines, e.ledger_target, LEDGER_EXTERNAL_REF)


def missing_rows_null_safe(spark, folder) -> DataFrame:
    """Ledger rows whose ExternalRef no target row holds, a null reference matching a null one."""
    e = _e(spark, folder)
    return resume.missing_rows_null_safe(e.ledger_lines, e.ledger_target, LEDGER_EXTERNAL_REF)


def missing_rows_bag(spark, folder) -> DataFrame:
    """Ledger rows the target lacks as whole rows, copies counted (audit columns ignored)."""
    e = _e(spark, folder)
    return resume.missing_rows_bag(e.ledger_lines, e.ledger_target, source_columns_of(e))


def orphan_target_rows(spark, folder) -> DataFrame:
    """Target rows, every copy, whose LineId the ledger no longer has."""
    e = _e(spark, folder)
    return resume.orphan_rows(e.ledger_lines, e.ledger_target, LEDGER_KEY)


def load_progress(spark, folder) -> DataFrame:
    """How far the ledger load got: expected, loaded, missing and extra rows and the action."""
    e = _e(spark, folder)
    return resume.load_progress(e.ledger_lines, e.ledger_target, LEDGER_KEY, LEDGER[2])


def validate_counts(spark, folder) -> DataFrame:
    """Exact ledger and target counts, validity and absolute difference."""
    e = _e(spark, folder)
    return verify.validate_counts(e.ledger_lines, e.ledger_target, LEDGER[2])


def resume_key_check(spark, folder) -> DataFrame:
    """Whether LineId, ExternalRef or RowGuid can serve as the resume key, on both sides."""
    e = _e(spark, folder)
    return resume.resume_key_check(
        {"ledger_lines": e.ledger_lines, "ledger_target": e.ledger_target}, LEDGER_KEY_CANDIDATES
    )


def duplicate_loads(spark, folder) -> DataFrame:
    """LineIds loaded into the target more than once, with versions and load runs."""
    return resume.duplicate_loads(_e(spark, folder).ledger_target, LEDGER_KEY)


def changed_rows(spark, folder) -> DataFrame:
    """LineIds whose target copy differs from the ledger row, with the differing columns."""
    e = _e(spark, folder)
    return resume.changed_rows(e.ledger_lines, e.ledger_target, LEDGER_KEY, source_columns_of(e))


def changed_rows_versions(spark, folder) -> DataFrame:
    """Every differing target version of a ledger row beside the row itself."""
    e = _e(spark, folder)
    return changes.changed_versions(e.ledger_lines, e.ledger_target, LEDGER_KEY)


def find_resume_keys(spark, folder) -> DataFrame:
    """A column of every source table that identifies its rows."""
    e = _e(spark, folder)
    ledger = e.src_objects.where("database_name = 'CoreLedger' and schema_name = 'dbo' and table_name = 'LedgerLines'").first()
    rows = e.src_rows.select("object_id", "cells")
    if ledger is not None:
        rows = rows.where(F.col("object_id") != ledger["object_id"]).unionByName(cells.cells_of(e.ledger_lines, ledger["object_id"]))
    return cells.find_resume_keys(e.src_objects, e.src_columns, e.src_key_columns, rows)


def incremental_extract(spark, folder) -> DataFrame:
    """Ledger rows changed since the target's high-water mark; the change-time columns
    come from the source catalog."""
    e = _e(spark, folder)
    found = (
        catalog.change_time_columns(e.src_objects, e.src_columns)
        .where(
            (F.col("table_catalog") == LEDGER[0]) & (F.col("table_schema") == LEDGER[1]) & (F.col("table_name") == LEDGER[2])
        )
        .collect()
    )
    names = [r["column_name"] for r in sorted(found, key=lambda r: r["ordinal"])]
    created = [n for n in names if n.lower().startswith("create")]
    modified = [n for n in names if n not in created]
    return resume.incremental_rows(e.ledger_lines, e.ledger_target, created, modified)


# --- models ------------------------------------------------------------------------

def load_duration_model(spark, folder) -> DataFrame:
    return models.estimate_durations(_e(spark, folder).load_runs)


def failure_risk_model(spark, folder) -> DataFrame:
    e = _e(spark, folder)
    return models.failure_risk(e.load_runs, e.src_objects, e.src_columns, e.src_partitions)


# Reference SQL (DuckDB, tables as views under their names), used by the tests.

#: The ledger's source columns in table order.
LEDGER_COLUMNS = (
    "LineId", "BranchCode", "AccountNo", "EntryType", "IsReversal", "LineNo", "Quantity", "Amount", "FeeAmount",
    "FxRate", "Discount", "CurrencyCode", "Memo", "Notes", "ValueDate", "PostingTime", "CreatedAt", "ModifiedDate",
    "OffsetStamp", "RowGuid", "Payload", "Attributes", "ExternalRef",
)
_COLS = ", ".join(LEDGER_COLUMNS)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}"
    for n in ("ledger_lines", "ledger_target") + METADATA_TABLES
)

COLUMN_BOUNDS_SQL = """
SELECT 'LineId' AS column_name, CAST(coalesce(min(LineId), 0) AS BIGINT) AS lower_bound,
       CAST(coalesce(max(LineId), 1000000) AS BIGINT) AS upper_bound
FROM ledger_lines
"""

SPLIT_PLAN_SQL = """
SELECT 'LineId' AS column, count(*) AS rows,
       CAST(CASE WHEN count(*) < 10000 THEN 2 WHEN count(*) < 100000 THEN 4 WHEN count(*) < 500000 THEN 12
                 WHEN count(*) < 1000000 THEN 16 WHEN count(*) < 10000000 THEN 20
                 ELSE least(count(*) // 500000, 100) END AS INT) AS num_partitions,
       CAST(coalesce(min(LineId), 0) AS BIGINT) AS lower_bound, CAST(coalesce(max(LineId), 1000000) AS BIGINT) AS upper_bound
FROM ledger_lines
"""

LOADED_KEYS_SQL = "SELECT DISTINCT LineId FROM ledger_target"

MISSING_ROWS_SQL = """
SELECT * FROM ledger_lines l
WHERE l.ExternalRef IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_target t WHERE t.ExternalRef = l.ExternalRef)
"""

MISSING_ROWS_NULL_SAFE_SQL = """
SELECT * FROM ledger_lines l
WHERE NOT EXISTS (SELECT 1 FROM ledger_target t WHERE t.ExternalRef IS NOT DISTINCT FROM l.ExternalRef)
"""

MISSING_ROWS_BAG_SQL = f"SELECT {_COLS} FROM ledger_lines EXCEPT ALL SELECT {_COLS} FROM ledger_target"

ORPHAN_TARGET_ROWS_SQL = """
SELECT * FROM ledger_target t WHERE NOT EXISTS (SELECT 1 FROM ledger_lines l WHERE l.LineId IS NOT DISTINCT FROM t.LineId)
"""

LOAD_PROGRESS_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM ledger_lines) AS n, (SELECT count(*) FROM ledger_target) AS t,
         (SELECT count(*) FROM ledger_lines l
          WHERE NOT EXISTS (SELECT 1 FROM ledger_target x WHERE x.LineId IS NOT DISTINCT FROM l.LineId)) AS m,
         (SELECT count(*) FROM ledger_target x
          WHERE NOT EXISTS (SELECT 1 FROM ledger_lines l WHERE x.LineId IS NOT DISTINCT FROM l.LineId)) AS e)
SELECT 'LedgerLines' AS table_name, n AS expected_rows, t AS loaded_rows, m AS missing_rows, e AS extra_rows,
       CASE WHEN n = 0 THEN NULL ELSE round(100.0 * (n - m) / n, 2) END AS pct_complete,
       CASE WHEN n = 0 AND t = 0 THEN 'NOTHING_TO_LOAD' WHEN t = n THEN 'COMPLETE' WHEN t = 0 THEN 'FULL_LOAD'
            WHEN t < n THEN 'RESUME' ELSE 'OVERLOADED' END AS action
FROM c
"""

VALIDATE_COUNTS_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM ledger_lines) AS s, (SELECT count(*) FROM ledger_target) AS t)
SELECT 'LedgerLines' AS table_name, s AS source_rows, t AS target_rows, s = t AS is_valid, abs(s - t) AS difference FROM c
"""

RESUME_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows, count(*) FILTER (WHERE {k} IS NULL) AS null_keys,
       count(DISTINCT {k}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS duplicated_keys,
       count(*) FILTER (WHERE {k} IS NULL) = 0
         AND (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) = 0
         AS usable
FROM {t}"""
    for t in ("ledger_lines", "ledger_target")
    for k in LEDGER_KEY_CANDIDATES
)

DUPLICATE_LOADS_SQL = """
WITH c AS (SELECT LineId, count(*) AS copies, count(DISTINCT migrated_at) AS runs FROM ledger_target
           GROUP BY LineId HAVING count(*) >= 2),
d AS (SELECT LineId, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ledger_target) GROUP BY LineId)
SELECT c.LineId, c.copies, d.distinct_rows, c.runs FROM c JOIN d USING (LineId)
"""

CHANGED_ROWS_SQL = f"""
WITH l AS (SELECT DISTINCT {_COLS} FROM ledger_lines), t AS (SELECT DISTINCT {_COLS} FROM ledger_target),
j AS (SELECT l.LineId, {", ".join(f"(l.{c} IS DISTINCT FROM t.{c}) AS d_{c}" for c in LEDGER_COLUMNS)}
      FROM l JOIN t ON l.LineId = t.LineId)
SELECT LineId, count(*) AS target_versions,
       list_filter([{", ".join(f"CASE WHEN bool_or(d_{c}) THEN '{c}' END" for c in LEDGER_COLUMNS)}], lambda x: x IS NOT NULL)
         AS changed_columns
FROM j GROUP BY LineId
HAVING {" OR ".join(f"bool_or(d_{c})" for c in LEDGER_COLUMNS)}
"""

CHANGED_ROWS_VERSIONS_SQL = f"""
WITH t AS (SELECT {_COLS}, count(*) AS copies FROM ledger_target GROUP BY ALL),
j AS (SELECT l.LineId, t.copies,
        list_filter([{", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in LEDGER_COLUMNS)}], lambda x: x IS NOT NULL)
          AS changed_columns,
        {", ".join(f"l.{c} AS lake_{c}, t.{c} AS target_{c}" for c in LEDGER_COLUMNS[1:])}
      FROM ledger_lines l JOIN t USING (LineId))
SELECT * FROM j WHERE len(changed_columns) > 0
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM ledger_lines
WHERE coalesce(ModifiedDate, CreatedAt) > (SELECT max(coalesce(ModifiedDate, CreatedAt)) FROM ledger_target)
   OR (SELECT max(coalesce(ModifiedDate, CreatedAt)) FROM ledger_target) IS NULL
"""

AUDIT_COLUMNS_SQL = "SELECT *, '2024-01-01T00:00:00' AS migrated_at, 'dbo' AS source_schema FROM ledger_lines"

LOWERCASE_COLUMNS_SQL = f"SELECT {', '.join(f'{c} AS {c.lower()}' for c in LEDGER_COLUMNS)} FROM ledger_lines"

CONFORM_TABLE_SQL = "SELECT * FROM ledger_lines"
