"""The run report: per-table results persisted as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Columns of a run report row.
RUN_COLUMNS = (
    "source_schema string, table_name string, target_schema string, status string, error string, "
    "stage_only boolean, source_rows bigint, lake_rows bigint, target_rows bigint"
)


#: Timestamps keep their microseconds in the report.
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


#: A run report row also carries each column's count of values breaking the target's
#: limits (length, range, NOT NULL), as measured while staging.
RUN_REPORT_COLUMNS = RUN_COLUMNS + ", violations array<struct<column_name:string,count:bigint>>"


def write_run_report(runs: DataFrame, path: str) -> DataFrame:
    """Write the distinct result rows as JSON to ``path``, replacing an earlier report
    there, and return the report read back with the input's schema."""
    opts = {"timestampFormat": MICROS, "timestampNTZFormat": MICROS}
    runs.dropDuplicates().write.mode("overwrite").options(**opts).json(path)
    return runs.sparkSession.read.schema(runs.schema).options(**opts).json(path)
