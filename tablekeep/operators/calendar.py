"""Date spines and gap filling, so that days with no rows still appear in reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.functions.times import day_of
from tablekeep.sources.scratch import materialize_with_metrics
from tablekeep.spec import parse_bound

# Used as both the start and end date of an empty table.
_PLACEHOLDER_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class Daily:
    """Materialized metrics with a `day` column, and their date range [start, end)."""

    rows: DataFrame
    start: date
    end: date


def materialize_with_date_range(metrics: DataFrame) -> Daily:
    """Materialize daily metrics and collect their date range in the same pass."""
    df, date_range = materialize_with_metrics(
        metrics, first=F.min("day"), last=F.max("day")
    )
    if date_range["first"] is None:
        return Daily(df, _PLACEHOLDER_DATE, _PLACEHOLDER_DATE)
    return Daily(df, date_range["first"], date_range["last"] + timedelta(days=1))


def date_spine(spark: SparkSession, start: str | date, end: str | date) -> DataFrame:
    """Return one row per day in [start, end) with ISO weekday and week, month, quarter and year."""
    start_date = parse_bound(start)
    n_days = max((parse_bound(end) - start_date).days, 0)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range(n_days).select(
        day.alias("day"),
        (F.weekday(day) + 1).alias("iso_weekday"),
        F.weekofyear(day).alias("iso_week"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
    )


def fill_missing_days(metrics: DataFrame) -> DataFrame:
    """Add a row of null metrics for each missing `day` between the first and last."""
    daily = materialize_with_date_range(metrics)
    days = date_spine(metrics.sparkSession, daily.start, daily.end).select("day")
    return days.join(daily.rows, "day", "left")


def find_missing_days(df: DataFrame, ts_col: str) -> DataFrame:
    """Return a date spine over the range of `ts_col`, with daily row counts and `is_missing`."""
    daily = materialize_with_date_range(
        df.groupBy(day_of(ts_col).alias("day")).agg(F.count("*").alias("n_rows"))
    )
    days = date_spine(df.sparkSession, daily.start, daily.end).join(
        daily.rows, "day", "left"
    )
    return days.fillna({"n_rows": 0}).withColumn("is_missing", F.col("n_rows") == 0)


def daily_volume(df: DataFrame, ts_col: str, group_cols: Sequence[str]) -> Daily:
    """Count rows per group and day, zero-filled from the group's first day to the table's last."""
    grouped = df.where(F.col(ts_col).isNotNull()).groupBy(
        *group_cols, day_of(ts_col).alias("day")
    )
    daily = materialize_with_date_range(grouped.agg(F.count("*").alias("n_rows")))
    next_active_day = F.lead("day").over(Window.partitionBy(*group_cols).orderBy("day"))
    intervals = daily.rows.withColumn(
        "_until", F.coalesce(next_active_day, F.lit(daily.end))
    )
    days = F.sequence("day", F.date_sub("_until", 1))
    filled = intervals.select(
        *group_cols, F.posexplode(days).alias("_offset", "day"), "n_rows"
    )
    n_rows = F.when(F.col("_offset") == 0, F.col("n_rows")).otherwise(0)
    return Daily(
        filled.select(*group_cols, "day", n_rows.alias("n_rows")),
        daily.start,
        daily.end,
    )
