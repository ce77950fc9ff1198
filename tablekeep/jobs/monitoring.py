"""Monitoring jobs: metrics, approximate statistics and anomaly alerts for ingested data."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.statistics import exact_mean, money_sum
from tablekeep.functions.times import day_of, week_start, to_whole_seconds
from tablekeep.jobs.service import KEY_COLUMNS, Service
from tablekeep.operators import anomalies, learning, metrics, profile, sketches
from tablekeep.operators.calendar import daily_volume, find_missing_days
from tablekeep.operators.explanation import explain_anomalies
from tablekeep.operators.schema_drift import observed_schemas, detect_schema_changes
from tablekeep.plans import monitoring
from tablekeep.plans.refreshing import refresh_metrics
from tablekeep.sources.catalog import Docs
from tablekeep.sources.scratch import materialize
from tablekeep.sources.warehouse import MONITORING_SCHEMA
from tablekeep.spec import Run

_OF_ANY_COLUMN = ("null_rate", "distinct_count")
_OF_NUMBERS = (*_OF_ANY_COLUMN, "min", "max", "mean")
MEASURED = {
    "amount": _OF_NUMBERS,
    "score": _OF_NUMBERS,
    "status": _OF_ANY_COLUMN,
    "contact_id": _OF_ANY_COLUMN,
}
WATCHED = {"score": ["null_rate"], "amount": ["mean"]}


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed's daily row counts to a date spine to find days with no data."""
    return find_missing_days(Service(spark, data_dir).feed, "landed_ts")


def table_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the feed's daily volume, freshness and column metrics, including empty days."""
    service = Service(spark, data_dir)
    metrics_df = metrics.table_metrics(service.feed, "landed_ts", MEASURED)
    return service.record("table_metrics", metrics_df)


def monitor_source(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2024, 2, 1), date(2024, 2, 8)),
) -> DataFrame:
    """Compute feed metrics incrementally per run and flag anomalies against the stored history."""
    service = Service(spark, data_dir)
    landed_date = day_of("landed_ts")
    start, end = service.feed.agg(
        F.min(landed_date), F.date_add(F.max(landed_date), 1)
    ).first()
    start, end = start or cuts[0], end or cuts[0]
    intervals = pairwise(
        [start, *[min(max(cutoff, start), end) for cutoff in cuts], end]
    )
    runs = [
        Run(str(a), str(b), f"monitor_{n}")
        for n, (a, b) in enumerate(intervals, start=1)
    ]
    monitor = monitoring.Monitor(
        "landed_ts", {"amount": _OF_NUMBERS, "score": _OF_NUMBERS}
    )
    for run in [run for run in runs if run.start < run.end] or runs[:1]:
        monitoring.monitor_source(
            service.feed, "response_feed", monitor, run, service.warehouse
        )
    metrics_df = monitoring.get_metrics_store(service.warehouse, "response_feed").read()
    return monitoring.flag_anomalous_metrics(
        metrics_df.select("day", "column_name", "metric", "job_id", "metric_value")
    )


def metrics_store_refresh(
    spark: SparkSession, data_dir: str, cut: str = "2024-02-01"
) -> DataFrame:
    """Store metrics per tenant and source date, then refresh groups with late-arriving data."""
    service = Service(spark, data_dir)
    group_cols = ["tenant", "day"]
    store = service.warehouse.table(
        f"{MONITORING_SCHEMA}.daily_tenant_metrics",
        Docs("Records, responses and rewards per source day"),
    )
    aggregations = {
        "n_responses": F.count_distinct("response_id"),
        "amount_sum": money_sum("amount"),
    }

    def select_inputs(df: DataFrame) -> DataFrame:
        return df.select(
            "record_id", *KEY_COLUMNS, "amount", day_of("modified_ts").alias("day")
        )

    initial_df = select_inputs(service.feed_until(cut))
    full_df = select_inputs(service.feed)
    incremental_df = select_inputs(
        service.feed.where(F.col("landed_ts") >= F.lit(cut).cast("date"))
    )
    refresh_metrics(
        initial_df, initial_df, group_cols, aggregations, store, Run(job_id="refresh_1")
    )
    refresh_metrics(
        full_df,
        incremental_df,
        group_cols,
        aggregations,
        store,
        Run(job_id="refresh_2"),
    )
    last_job = F.col("job_id").alias("last_job")
    return store.read().select(
        *group_cols, "n_records", *aggregations, "first_job", last_job
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each tenant's data freshness and longest gap between arrivals."""
    service = Service(spark, data_dir)
    freshness = metrics.source_freshness(service.feed, "landed_ts", ["tenant"])
    return service.record("freshness", freshness)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's columns to help choose keys and checks."""
    cols = [
        *KEY_COLUMNS,
        "survey_id",
        "contact_id",
        "status",
        "amount",
        "score",
        "note",
        "channel",
    ]
    return profile.profile_columns(Service(spark, data_dir).feed, [*cols, "file_name"])


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift in status, channel and score."""
    weekly_df = Service(spark, data_dir).feed.withColumn(
        "week_start", week_start("landed_ts")
    )
    return profile.distribution_drift(
        weekly_df, "week_start", ["status", "channel", "score"]
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each day's JSON schema and report added fields, removed fields and type changes."""
    service = Service(spark, data_dir)
    schemas = observed_schemas(service.read("json_lines"), "landed_ts")
    return detect_schema_changes(
        service.record("observed_schemas", schemas, about="json_lines")
    )


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when daily volume, score null rate or mean reward deviates from its 14-day baseline."""
    service = Service(spark, data_dir)
    return _record_alerts(
        service, "metric_alerts", _detect_metric_anomalies(service.feed)
    )


def tenant_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on daily volume anomalies per tenant, using separate weekday and weekend baselines."""
    service = Service(spark, data_dir)
    scored_df = anomalies.detect_volume_anomalies(service.feed, "landed_ts", ["tenant"])
    return _record_alerts(service, "volume_alerts", scored_df)


def anomalies_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous daily mean rewards per survey, excluding past anomalies from the baseline."""
    feed = Service(spark, data_dir).feed
    daily_groups = feed.groupBy("survey_id", day_of("landed_ts").alias("day"))
    daily_means = daily_groups.agg(exact_mean(feed, "amount").alias("amount_mean"))
    return anomalies.detect_clean_baseline_anomalies(
        daily_means, ["survey_id"], "amount_mean"
    )


def anomaly_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each daily metric anomaly to contributing tenants, surveys, channels and files."""
    feed = Service(spark, data_dir).feed
    metric_exprs = {
        "row_count": None,
        "score_null_rate": F.col("score").isNull().cast("int"),
        "amount_mean": F.col("amount"),
    }
    dimensions = ["tenant", "survey_id", "channel", "file_name"]
    return explain_anomalies(
        feed, "landed_ts", dimensions, metric_exprs, _detect_metric_anomalies(feed)
    )


def learned_volume_forecast(
    spark: SparkSession, data_dir: str, new_days: int = 7
) -> DataFrame:
    """Fit and store a volume model per tenant, then use it to score the last `new_days` days."""
    service = Service(spark, data_dir)
    volume = daily_volume(service.feed, "landed_ts", ["tenant"])
    cutoff = volume.end - timedelta(days=new_days)
    model = service.record(
        "volume_models", learning.fit_volume_model(volume.rows, ["tenant"], cutoff)
    )
    return learning.score_volume(
        volume.rows.where(F.col("day") >= cutoff), model, ["tenant"]
    )


def approx_distinct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and column, and estimate daily and weekly distinct counts from it."""
    service = Service(spark, data_dir)
    daily_sketches = sketches.build_distinct_sketches(
        service.feed, "landed_ts", ["response_id", "contact_id", "note"]
    )
    stored_sketches = service.record("distinct_sketches", daily_sketches)
    return sketches.estimate_rolling_distinct(
        stored_sketches, distinct_day=1, distinct_week=7
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles per tenant, to decide how long to wait for late data."""
    lag = to_whole_seconds(F.col("landed_ts")) - to_whole_seconds(F.col("modified_ts"))
    lag_df = Service(spark, data_dir).feed.withColumn("lag", lag)
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    return sketches.approx_quantiles(lag_df, ["tenant"], "lag", quantiles)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that occur in at least 1% of feed rows, such as stuck records and placeholders."""
    id_cols = ["response_id", "survey_id", "contact_id"]
    frequent_values = sketches.find_frequent_values(
        Service(spark, data_dir).feed, id_cols, share=0.01
    )
    return frequent_values.withColumnRenamed("value", "id_value")


def approx_delta_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct keys and their overlap with the target table before loading."""
    service = Service(spark, data_dir)
    weekly_df = service.feed.withColumn("week_start", week_start("landed_ts"))
    return sketches.estimate_new_keys(
        weekly_df, service.read("response_store"), KEY_COLUMNS, "week_start"
    )


def _detect_metric_anomalies(feed: DataFrame) -> DataFrame:
    daily_metrics = metrics.table_metrics(feed, "landed_ts", WATCHED)
    column_prefix = F.nullif(F.col("column_name"), F.lit(metrics.WHOLE_TABLE))
    series = daily_metrics.where(F.col("metric") != metrics.FRESHNESS).select(
        "day", F.concat_ws("_", column_prefix, "metric").alias("metric"), "metric_value"
    )
    return anomalies.detect_metric_anomalies(series, ["metric"], "metric_value")


def _record_alerts(
    service: Service, table_name: str, scored_df: DataFrame
) -> DataFrame:
    scored_df = materialize(scored_df)
    service.record(table_name, scored_df.where("is_anomaly"))
    return scored_df
