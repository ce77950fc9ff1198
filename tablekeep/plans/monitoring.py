"""Compute a source's daily metrics incrementally and detect anomalies against their history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.times import at_hour
from tablekeep.operators.anomalies import AnomalyRule, detect_metric_anomalies
from tablekeep.operators.intervals import in_interval
from tablekeep.operators.metrics import FRESHNESS, table_metrics
from tablekeep.plans.loading import load_table
from tablekeep.plans.records import monitoring_log, add_run_columns
from tablekeep.sources.catalog import Docs
from tablekeep.sources.readers import Source, scan_source
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Table
from tablekeep.sources.warehouse import MONITORING_SCHEMA, Warehouse
from tablekeep.spec import LoadSpec, Run, parse_bound

_METRICS_SPEC = LoadSpec(
    key_cols=["day", "column_name", "metric"], tracked_cols=["metric_value"]
)


@dataclass(frozen=True)
class Monitor:
    """The timestamp column and the metrics to compute per column; see `table_metrics`."""

    ts_col: str
    measured: Mapping[str, Sequence[str]] = field(default_factory=dict)


def monitor_source(
    source: Source,
    name: str,
    monitor: Monitor,
    run: Run,
    warehouse: Warehouse,
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Store daily metrics for the run interval, then log and return any anomalies.

    Only rows in the interval are measured. Metrics from earlier runs provide the baseline, and the
    freshness when the interval starts with no data. Reruns do not duplicate metrics or alerts.
    """
    source_df = scan_source(warehouse.spark, source)
    metrics_table = get_metrics_store(warehouse, name)
    first_day = parse_bound(run.start)
    interval = (run.start, run.end)
    metrics_df = table_metrics(
        source_df,
        monitor.ts_col,
        monitor.measured,
        interval,
        _latest_timestamp_before(first_day, metrics_table),
    )
    load_table(metrics_df, metrics_table, _METRICS_SPEC, run)

    flagged_df = flag_anomalous_metrics(
        metrics_table.read().select(*_METRICS_SPEC.columns), rule
    )
    alerts_df = materialize(
        flagged_df.where(F.col("is_anomaly") & in_interval("day", *interval))
    )
    alert_log = monitoring_log(warehouse, "alerts")
    alert_log.append_unseen(
        add_run_columns(alerts_df, name, run), [*_METRICS_SPEC.key_cols, "table_name"]
    )
    return alerts_df


def get_metrics_store(warehouse: Warehouse, name: str) -> Table:
    """Return a source's daily metrics table, where each row has the `job_id` that wrote it."""
    docs = Docs(f"Daily metrics of {name}")
    metrics_table = warehouse.table(
        f"{MONITORING_SCHEMA}.metrics_of_{name.replace('.', '_')}", docs
    )
    return replace(metrics_table, buckets=1)


def flag_anomalous_metrics(
    metrics_df: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Add the baseline and an `is_anomaly` flag to stored metrics."""
    return detect_metric_anomalies(
        metrics_df, ["column_name", "metric"], "metric_value", rule
    )


def _latest_timestamp_before(day: date, metrics_table: Table) -> Column | None:
    if not metrics_table.exists():
        return None
    is_prev_day_freshness = (F.col("day") == day - timedelta(days=1)) & (
        F.col("metric") == FRESHNESS
    )
    freshness_row = metrics_table.read().where(is_prev_day_freshness).first()
    if freshness_row is None:
        return None
    age_seconds = F.lit(freshness_row["metric_value"]).cast("decimal(18,6)")
    return at_hour(F.lit(day)) - F.make_dt_interval(secs=age_seconds)
