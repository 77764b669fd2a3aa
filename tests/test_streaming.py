"""Streams stopped and restarted between arrivals end with the batch result, and a
restart with nothing new changes nothing."""

from pyspark.sql import functions as F

from lakeferry.operators.runs import run_summary
from lakeferry.session import scratch_path
from lakeferry.sources.stores import CatalogStore
from lakeferry.streaming.monitor import current_summary, start_run_monitor
from lakeferry.streaming.resume import start_resume_stream
from lakeferry.streaming.stage import read_staged, start_stage_stream
from tests.compare import rows_of


def arrive(df, folder, parts, start, key):
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
    for p in range(parts):
        df.where(bucket == p).repartition(2).write.mode("append").parquet(folder)
        start().awaitTermination()
    start().awaitTermination()


def test_stage_stream_restarts_without_loss_or_doubles(spark, sf001):
    src = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    root = scratch_path(spark, "t-stream-stage")
    arrive(src, f"{root}/in", 3,
           lambda: start_stage_stream(spark, f"{root}/in", src.schema, f"{root}/lake", f"{root}/ckpt", "dbo", "ValueDate",
                                      files_per_batch=1), "LineId")
    out = read_staged(spark, f"{root}/lake")
    assert out.count() == src.count()
    assert out.select("source_schema").distinct().collect()[0][0] == "dbo"
    lowered = src.toDF(*[c.lower() for c in src.columns])
    assert out.drop("migrated_at", "source_schema").exceptAll(lowered).count() == 0
    assert out.where(F.col("migrated_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$")).count() == out.count()


def test_resume_stream_matches_batch_resume(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    target_rows = spark.read.parquet(f"{sf001}/ledger_target.parquet")
    store = CatalogStore(spark, location=scratch_path(spark, "t-stream-resume"), prefix="tsr_")
    store.create("db", "t", [(f.name, f.dataType, True) for f in target_rows.schema.fields])
    store.append(target_rows, "db", "t")
    lake = lines.withColumn("migrated_at", F.lit("R")).withColumn("source_schema", F.lit("dbo"))
    root = scratch_path(spark, "t-stream-resume-in")
    arrive(lake, f"{root}/in", 3,
           lambda: start_resume_stream(spark, f"{root}/in", lake.schema, store, "db", "t", "LineId", f"{root}/ckpt",
                                       files_per_batch=1), "LineId")
    expected = target_rows.unionByName(lake.join(target_rows.select("LineId").distinct(), "LineId", "left_anti"))
    assert rows_of(store.read("db", "t").collect()) == rows_of(expected.select(*store.read("db", "t").columns).collect())


def test_run_monitor_matches_run_summary_with_repeats(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/load_runs.parquet")
    repeated = runs.unionByName(runs.where("attempt_id % 3 = 0"))
    root = scratch_path(spark, "t-stream-monitor")
    arrive(repeated, f"{root}/in", 3,
           lambda: start_run_monitor(spark, f"{root}/in", runs.schema, f"{root}/summary", f"{root}/ckpt",
                                     files_per_batch=1), "attempt_id")
    got = current_summary(spark, f"{root}/summary")
    assert rows_of(got.collect()) == rows_of(run_summary(runs).collect())
