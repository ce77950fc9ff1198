"""Daily volume, column metrics and freshness of a table."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions.statistics import COUNT_METRICS, statistic
from tablekeep.functions.times import (
    at_hour,
    day_of,
    from_whole_seconds,
    seconds_between,
    to_whole_seconds,
)
from tablekeep.operators.calendar import date_spine, materialize_with_date_range
from tablekeep.operators.intervals import in_interval
from tablekeep.operators.ordered import pair_with_previous
from tablekeep.sources.scratch import materialize_with_metrics
from tablekeep.spec import parse_bound

WHOLE_TABLE = "*"
FRESHNESS = "freshness_seconds"


def table_metrics(
    df: DataFrame,
    ts_col: str,
    metrics_by_column: Mapping[str, Sequence[str]],
    date_range: tuple[str | date, str | date] | None = None,
    prior_max_ts: Column | None = None,
) -> DataFrame:
    """Compute one `metric_value` per day, `column_name` and `metric`, including empty days.

    `metrics_by_column` lists the statistics to compute for each column. Table-level metrics use the
    column name '*': `row_count` and `freshness_seconds`, the time from the latest row so far to the
    end of the day. `date_range` is half-open and defaults to the table's full range. If its first
    day is empty, earlier rows are scanned for the latest timestamp, unless `prior_max_ts` is given.
    """
    metric_keys = [(WHOLE_TABLE, "row_count")]
    metric_keys += [
        (col, metric) for col, names in metrics_by_column.items() for metric in names
    ]
    rows = df.where(
        in_interval(ts_col, *date_range) if date_range else F.col(ts_col).isNotNull()
    )
    daily = materialize_with_date_range(
        rows.groupBy(day_of(ts_col).alias("day")).agg(
            F.max(ts_col).alias("_newest"),
            F.array(*[statistic(df, metric, col) for col, metric in metric_keys]).alias(
                "_values"
            ),
        )
    )

    def build_entry(col: str, metric: str, value: Column) -> Column:
        value = F.coalesce(value, F.lit(0.0)) if metric in COUNT_METRICS else value
        return F.struct(
            F.lit(col).alias("column_name"),
            F.lit(metric).alias("metric"),
            value.alias("_value"),
        )

    entries = [
        build_entry(*key, F.get("_values", i)) for i, key in enumerate(metric_keys)
    ]
    entries.append(build_entry(WHOLE_TABLE, FRESHNESS, F.lit(None).cast("double")))
    calendar = date_spine(
        df.sparkSession, *(date_range or (daily.start, daily.end))
    ).select("day")
    unpivoted = calendar.join(daily.rows, "day", "left").select(
        "day", "_newest", F.inline(F.array(*entries))
    )
    latest_ts = F.max("_newest").over(
        Window.partitionBy("column_name", "metric").orderBy("day")
    )
    if date_range and daily.start != (first_day := parse_bound(date_range[0])):
        if prior_max_ts is None:
            prior_max_ts = (
                df.where(F.col(ts_col) < F.lit(first_day)).agg(F.max(ts_col)).scalar()
            )
        latest_ts = F.coalesce(latest_ts, prior_max_ts)
    freshness = seconds_between(latest_ts, at_hour(F.col("day"), 24))
    value = F.when(F.col("metric") == FRESHNESS, freshness).otherwise(F.col("_value"))
    return unpivoted.select(
        "day", "column_name", "metric", value.cast("double").alias("metric_value")
    )


def source_freshness(
    df: DataFrame,
    ts_col: str,
    by: Sequence[str],
    warn_after: timedelta = timedelta(hours=12),
    error_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Report each group's lag behind the table's latest row and its longest gap between rows.

    Timestamps are truncated to seconds. If several gaps tie for longest, the earliest is reported.
    """
    gap = F.col("current") - F.col("previous")
    longest_gap = F.max(F.when(gap.isNotNull(), F.array(gap, -F.col("previous"))))
    per_group = pair_with_previous(df, by, to_whole_seconds(F.col(ts_col))).groupBy(*by)
    group_stats, table_stats = materialize_with_metrics(
        per_group.agg(F.max("current").alias("_last"), longest_gap.alias("_longest")),
        newest=F.max("_last"),
    )
    age = F.lit(table_stats["newest"]).cast("long") - F.col("_last")
    status = (
        F.when(age > error_after.total_seconds(), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return group_stats.select(
        *by,
        from_whole_seconds(F.col("_last")).alias("last_landed"),
        age.alias("age_seconds"),
        status.alias("status"),
        F.get("_longest", 0).alias("longest_gap_seconds"),
        from_whole_seconds(-F.get("_longest", 1)).alias("gap_start"),
    )
