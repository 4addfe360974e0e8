"""Volume, freshness and throughput metrics derived from load run reports."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import elapsed, coalesce_zero, total
from quayside.jobs.warehouse import OCTOBER, before, read_source
from quayside.operators.durations import DurationModel
from quayside.operators.joins import join_group_stats
from quayside.operators.sequences import GroupOrder, exact_median
from quayside.storage import materialize

MIN_TRAINING_RUNS = 5
OUTLIER_THRESHOLD = 5


def run_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run and error counts, plus successful runs' volume and throughput, per day, environment and source kind."""
    n_files = F.array_size(F.array_compact("batches"))
    is_measured = _has_valid_duration() & (n_files > 0)

    def sum_measured(metric: Column) -> Column:
        return total(F.when(is_measured, metric))

    total_seconds = (
        sum_measured(_duration_micros().cast("decimal(28,0)")).cast("double") / 1e6
    )
    return (
        read_source(spark, data_dir, "load_runs")
        .groupBy(
            F.col("created_at").cast("date").alias("run_date"),
            "source_env",
            "source_kind",
        )
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(F.col("status") == "error").alias("n_errors"),
            F.count_if(is_measured).alias("n_measured"),
            sum_measured(n_files).alias("n_files"),
            sum_measured(_sum_over_files("n_rows")).alias("n_rows"),
            sum_measured(_sum_over_files("size_bytes")).alias("size_bytes"),
            F.try_divide(sum_measured(_sum_over_files("n_rows")), total_seconds).alias(
                "rows_per_second"
            ),
        )
    )


def run_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data age and the number of failures since the last success, per job and environment."""
    runs = read_source(spark, data_dir, "load_runs")
    job_keys = ["job_name", "source_env"]
    sort_key = F.struct("created_at", "run_id")
    is_error = F.col("status") == "error"
    last_successes = (
        runs.filter(F.col("status") == "done")
        .groupBy(*job_keys)
        .agg(F.max(sort_key).alias("last_done"))
    )
    is_new_error = is_error & (
        F.col("last_done").isNull() | (sort_key > F.col("last_done"))
    )
    latest_run_at = runs.agg(F.max("created_at")).scalar()
    return (
        join_group_stats(runs, last_successes, job_keys)
        .groupBy(*job_keys)
        .agg(
            F.max_by("status", sort_key).alias("last_status"),
            F.max("last_done.created_at").alias("last_done_at"),
            F.count_if(is_new_error).alias("errors_since"),
            F.max_by("error_message", F.when(is_new_error, sort_key)).alias(
                "last_error"
            ),
        )
        .withColumn(
            "age_hours",
            elapsed(F.col("last_done_at"), latest_run_at, timedelta(hours=1)),
        )
    )


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed runs of a job, with its start time, first error and recovery time."""
    job_keys = ["job_name", "source_env"]
    order_by = ["created_at", "run_id"]
    finished_runs = read_source(spark, data_dir, "load_runs").filter(
        F.col("status").isin("done", "error")
    )
    streaks = GroupOrder.measure(finished_runs, job_keys, order_by).stretches(
        finished_runs, ["status"]
    )
    return streaks.filter(F.col("status") == "error").select(
        *job_keys,
        F.col("run_id").alias("first_run_id"),
        F.col("created_at").alias("failing_since"),
        F.col("next_start").alias("recovered_at"),
        F.col("n_rows").alias("n_errors"),
        F.col("error_message").alias("first_error"),
    )


def run_volume_anomalies(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = OCTOBER
) -> DataFrame:
    """Flag production runs whose row count is far below or above their job's historical baseline.

    Uses the median and median absolute deviation (MAD) so that past outliers do not mask new ones.
    """
    is_eligible = (
        (F.col("status") == "done")
        & (F.col("source_env") == "prod")
        & (F.array_size("batches") > 0)
    )
    runs = (
        read_source(spark, data_dir, "load_runs")
        .filter(is_eligible)
        .withColumn("n_rows", _sum_over_files("n_rows"))
    )
    training_runs = runs.filter(before("created_at", training_cutoff)).select(
        "job_name", "n_rows"
    )
    baseline = exact_median(training_runs, ["job_name"], "n_rows").filter(
        F.col("n_values") >= MIN_TRAINING_RUNS
    )
    baseline = materialize(
        baseline.select("job_name", F.col("median").alias("usual_rows")), "usual-rows"
    )
    deviation = F.col("n_rows") - F.col("usual_rows")
    abs_deviations = training_runs.join(baseline, "job_name").withColumn(
        "distance", F.abs(deviation)
    )
    mad_stats = exact_median(abs_deviations, ["job_name", "usual_rows"], "distance")
    tolerance = OUTLIER_THRESHOLD * F.col("median")
    label = (
        F.when(tolerance.isNull(), "unknown")
        .when(deviation < -tolerance, "low")
        .when(deviation > tolerance, "high")
    )
    return join_group_stats(
        runs.filter(~before("created_at", training_cutoff)), mad_stats, ["job_name"]
    ).select(
        "run_id",
        "job_name",
        "n_rows",
        "usual_rows",
        F.col("median").alias("usual_spread"),
        label.otherwise("normal").alias("verdict"),
    )


def run_duration_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = OCTOBER
) -> DataFrame:
    """Fit a model of load duration by source kind and size on runs before the cutoff, and predict later runs."""
    runs = read_source(spark, data_dir, "load_runs").filter(
        _has_valid_duration() & (F.array_size("batches") > 0)
    )
    columns = (
        "run_id",
        "source_kind",
        _sum_over_files("n_rows").alias("n_rows"),
        _sum_over_files("size_bytes").alias("size_bytes"),
        (_duration_micros() / 1e6).alias("actual_seconds"),
    )
    is_training = before("created_at", training_cutoff)
    model = DurationModel.fit(runs.filter(is_training).select(*columns))
    return model.predict(runs.filter(~is_training).select(*columns))


def _has_valid_duration() -> Column:
    return (F.col("status") == "done") & (F.col("stopped_at") > F.col("started_at"))


def _duration_micros() -> Column:
    return elapsed(F.col("started_at"), F.col("stopped_at"))


def _sum_over_files(metric: str) -> Column:
    """Sum a metric across a run's staged files."""
    return F.aggregate(
        F.col("batches")[metric],
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + coalesce_zero(x),
    )
