"""Models learned from the run history.

* Load duration: per job kind, seconds as a linear function of rows, fitted by ordinary
  least squares from five sums (one grouped aggregate; exact, any data size).
* Failure risk: a logistic regression on each table's size, width and failure
  history, fitted by Newton's method over aggregate passes, scoring which tables are
  likely to fail so retries can be ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.runs import TABLE, distinct_attempts

FAILED = ("failed", "partial")


def attempt_sizes(load_runs: DataFrame) -> DataFrame:
    """Distinct attempts with their size (the largest row count measured) and, when
    finished, duration in seconds."""
    return distinct_attempts(load_runs).select(
        "*",
        F.greatest("source_rows", "lake_rows", "target_rows").cast("double").alias("rows_x"),
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)).alias("seconds"),
    )


def fit_duration_model(load_runs: DataFrame) -> DataFrame:
    """Per job kind: intercept and seconds per row from successful attempts."""
    ok = attempt_sizes(load_runs).where(
        (F.col("status") == "success") & F.col("rows_x").isNotNull() & F.col("seconds").isNotNull()
    )
    x, y = F.col("rows_x"), F.col("seconds")
    sums = ok.groupBy("job_kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    )
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    den = n * sxx - sx * sx
    slope = F.when(den > 0, (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))
    return sums.select(
        "job_kind",
        F.col("n").alias("samples"),
        ((sy - slope * sx) / n).alias("intercept_seconds"),
        slope.alias("seconds_per_row"),
    )


def estimate_durations(load_runs: DataFrame) -> DataFrame:
    """Estimated seconds for every load not yet done: tables whose latest attempt in a
    job kind did not succeed, sized by the largest count any attempt measured."""
    sized = attempt_sizes(load_runs)
    order = F.struct("started_at", "attempt_id")
    pending = sized.groupBy("job_kind", *TABLE).agg(
        F.max_by("status", order).alias("latest_status"),
        F.max("rows_x").alias("rows_x"),
    ).where(F.col("latest_status") != "success")
    model = fit_duration_model(load_runs)
    est = pending.join(model, "job_kind", "left")
    seconds = F.col("intercept_seconds") + F.col("seconds_per_row") * F.col("rows_x")
    return est.select(
        "job_kind",
        *TABLE,
        "latest_status",
        F.col("rows_x").cast("bigint").alias("rows"),
        # A load of unknown size has no estimate; greatest() would skip the null.
        F.when(seconds.isNotNull(), F.greatest(F.lit(0.0), seconds)).alias("estimated_seconds"),
        F.col("samples").alias("model_samples"),
    )


def table_features(load_runs: DataFrame, src_objects: DataFrame, src_columns: DataFrame, src_partitions: DataFrame) -> DataFrame:
    """Per source table with run history: size and width from the source catalog, and
    attempts and failures before its latest attempt; label = latest attempt failed."""
    attempts = distinct_attempts(load_runs)
    order = F.struct("started_at", "attempt_id")
    hist = attempts.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status").isin(*FAILED)).alias("failures"),
        F.max_by("status", order).alias("latest_status"),
    )
    latest_failed = F.col("latest_status").isin(*FAILED)
    rows = (
        src_partitions.where(F.col("index_id").isin(0, 1)).groupBy("object_id").agg(F.sum("rows").alias("size"))
    )
    sizes = src_objects.join(rows, "object_id", "left").select(
        F.col("database_name").alias("source_database"),
        F.col("schema_name").alias("source_schema"),
        "table_name",
        "size",
    ).dropDuplicates(list(TABLE))
    widths = src_columns.groupBy(
        F.col("table_catalog").alias("source_database"), F.col("table_schema").alias("source_schema"), "table_name"
    ).agg(F.count(F.lit(1)).alias("width"))
    return (
        hist.join(sizes, list(TABLE), "left")
        .join(widths, list(TABLE), "left")
        .select(
            *TABLE,
            F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
            F.coalesce(F.col("width"), F.lit(0)).cast("bigint").alias("width"),
            "attempts",
            "failures",
            (F.col("attempts") - 1).alias("prior_attempts"),
            (F.col("failures") - F.when(latest_failed, 1).otherwise(0)).alias("prior_failures"),
            latest_failed.cast("double").alias("label"),
        )
    )


FEATURES = ("log_size", "width", "prior_attempts", "prior_failures")


@dataclass
class RiskModel:
    """Logistic regression on standardised features: ``coef[0]`` is the intercept."""

    coef: list
    means: list
    stds: list


def _feature_cols(features: DataFrame) -> DataFrame:
    return features.withColumn("log_size", F.log1p(F.col("size").cast("double")))


def _standardised(model_means, model_stds):
    return [
        (F.col(f).cast("double") - F.lit(m)) / F.lit(sd) for f, m, sd in zip(FEATURES, model_means, model_stds)
    ]


def _linear(coef, xs):
    z = F.lit(coef[0])
    for b, x in zip(coef[1:], xs):
        z = z + F.lit(b) * x
    return z


def fit_risk_model(features: DataFrame, reg: float = 0.01, iterations: int = 25) -> RiskModel:
    """Fit by Newton's method (iteratively reweighted least squares): each iteration is
    one aggregate pass computing the gradient and Hessian sums; the small system is
    solved on the driver. Features are standardised first (one pass). The feature
    rows (one per table) are cached for the iterations; a lost cache block is simply
    recomputed from its lineage."""
    df = _feature_cols(features).cache()
    stats = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
                   *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]).first()
    means = [float(stats[f"m{i}"] or 0.0) for i in range(len(FEATURES))]
    stds = [float(stats[f"s{i}"] or 0.0) or 1.0 for i in range(len(FEATURES))]
    xs = [F.lit(1.0)] + _standardised(means, stds)
    d = len(xs)
    beta = np.zeros(d)
    y = F.col("label")
    for _ in range(iterations):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(beta.tolist(), xs[1:])))
        w = p * (F.lit(1.0) - p)
        sums = df.agg(
            *[F.sum((y - p) * xs[i]).alias(f"g{i}") for i in range(d)],
            *[F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)],
        ).first()
        g = np.array([sums[f"g{i}"] or 0.0 for i in range(d)]) - reg * np.r_[0.0, beta[1:]]
        h = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                h[i, j] = h[j, i] = sums[f"h{i}_{j}"] or 0.0
        h += reg * np.diag(np.r_[0.0, np.ones(d - 1)]) + 1e-9 * np.eye(d)
        step = np.linalg.solve(h, g)
        beta = beta + step
        if np.max(np.abs(step)) < 1e-8:
            break
    df.unpersist()
    return RiskModel(beta.tolist(), means, stds)


def score_risk(model: RiskModel, features: DataFrame) -> DataFrame:
    """Failure probability per table."""
    df = _feature_cols(features)
    xs = _standardised(model.means, model.stds)
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(model.coef, xs)))
    return df.select(*TABLE, "size", "width", "attempts", "failures", "label", risk.alias("risk"))


def failure_risk(load_runs, src_objects, src_columns, src_partitions) -> DataFrame:
    """The probability that each table's next load fails. The model learns the latest
    attempt's outcome from the attempts before it; the next attempt is then predicted from
    all attempts, the latest included."""
    feats = table_features(load_runs, src_objects, src_columns, src_partitions)
    model = fit_risk_model(feats)
    upcoming = feats.withColumn("prior_attempts", F.col("attempts")).withColumn("prior_failures", F.col("failures"))
    return score_risk(model, upcoming).select(
        *TABLE, "size", "width", "attempts", "failures", (F.col("label") == 1.0).alias("latest_failed"), "risk"
    )
