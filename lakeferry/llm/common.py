"""What several text operators share."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.session import scratch_path


def ship_code(spark: SparkSession) -> None:
    """Send this package's source to the Python workers, once per session, so that they
    need only the public libraries installed."""
    context, root = spark.sparkContext, Path(__file__).resolve().parents[1]
    name = f"{root.name}-source-{context.applicationId}.zip"
    if name in {os.path.basename(path) for path in context.listFiles}:
        return
    path = os.path.join(tempfile.mkdtemp(prefix=f"{root.name}-"), name)
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    context.addPyFile(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the session's shared scratch folder and read it back: later steps
    start from the files, so a lost executor costs no recomputation."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row. The optimizer may otherwise copy
    an expression into a lambda, which computes it once per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ranked(df: DataFrame, order: Sequence[Column], name: str, label: str = "ranked") -> DataFrame:
    """Number all rows from 0 in a global order, in column ``name``, without bringing them
    into one task: rows are dealt into sorted ranges, and each range starts where the
    ranges before it end. The order should end in a column that tells equal rows apart;
    rows equal in all of them fall into one range.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn(name, F.monotonically_increasing_id()), label)
    part = F.shiftright(name, 33)
    sizes = placed.groupBy(part.alias("__part")).count().collect()  # one row per partition
    shift, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["__part"]):
        shift[row["__part"]] = total - (row["__part"] << 33)
        total += row["count"]
    if not shift:
        return placed
    shifts = F.create_map(*[F.lit(x) for pair in shift.items() for x in pair])
    return placed.withColumn(name, F.col(name) + shifts[part].cast("long"))


def struct_rows(frame: pa.RecordBatch, columns: Sequence[str]) -> pa.StructArray:
    """The named columns as one column of rows, out of the way of other names."""
    return pa.StructArray.from_arrays([frame.column(c) for c in columns], names=list(columns))
