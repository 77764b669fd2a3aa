"""The service's own metadata and data tables, read from one folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: the source catalog views
(``src_objects``, ``src_columns``, ``src_key_columns``, ``src_partitions``), the lake
listing and file manifest (``lake_tables``, ``lake_files``), the target listing
(``target_tables``), the load history (``load_runs``), and table data such as the
source ledger (``ledger_lines``), its partly loaded target copy (``ledger_target``) and change
feed (``ledger_changes``), and the rows of all other source and lake tables as text cells
(``src_rows``, ``lake_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METADATA_TABLES = (
    "src_objects",
    "src_columns",
    "src_key_columns",
    "src_partitions",
    "lake_tables",
    "lake_files",
    "target_tables",
    "load_runs",
)
DATA_TABLES = ("ledger_lines", "ledger_target", "ledger_changes", "src_rows", "lake_rows")


class Estate:
    """Lazy access to the tables of one folder; every table is a fresh Parquet scan.
    ``frames`` supplies tables from elsewhere (for instance a live source's catalog read
    over JDBC) under the same names."""

    def __init__(self, spark: SparkSession, folder: str, frames: dict | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.frames = dict(frames or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in METADATA_TABLES or name in DATA_TABLES:
            return self.table(name)
        raise AttributeError(name)
