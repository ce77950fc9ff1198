"""Data quality checks on group-level aggregates rather than individual rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.statistics import statistic
from tablekeep.operators.joins import join_on
from tablekeep.operators.ordered import RunningAggregate, in_order
from tablekeep.sources.scratch import materialize


@dataclass(frozen=True)
class GroupCheck:
    """A check that a statistic of `col` lies within inclusive bounds.

    The statistic is 'median' or any supported by `functions.statistics.statistic`.
    """

    name: str
    statistic: str
    col: str = "*"
    low: float = float("-inf")
    high: float = float("inf")


def check_groups(
    df: DataFrame, by: Sequence[str], checks: Sequence[GroupCheck]
) -> DataFrame:
    """Return the `observed` value and status ('pass', 'fail' or 'no_data') per group and check."""
    checks_by_alias = {
        f"_observed_{index}": check for index, check in enumerate(checks)
    }
    median_checks = {
        name: check
        for name, check in checks_by_alias.items()
        if check.statistic == "median"
    }
    agg_exprs = [
        statistic(df, check.statistic, check.col).alias(name)
        for name, check in checks_by_alias.items()
        if name not in median_checks
    ]
    groups = df.groupBy(*by).agg(F.count("*"), *agg_exprs)
    for name, check in median_checks.items():
        groups = join_on(
            groups, exact_median(df, by, check.col).toDF(*by, name), by, "left"
        )
    verdicts = [_verdict(check, F.col(name)) for name, check in checks_by_alias.items()]
    return groups.select(*by, F.inline(F.array(*verdicts)))


def exact_median(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Compute the exact `median` of each group's non-null values.

    For an even count, the two middle values are averaged. Spark's built-in median holds all
    distinct values of a group in one task's memory. This instead counts the rows below and above
    each distinct value, in slices.
    """
    counts = (
        df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count("*").alias("_n"))
    )
    ranked = in_order(materialize(counts), by, [col]).with_running(
        _below=RunningAggregate("sum", F.col("_n")),
        _above=RunningAggregate("sum", F.col("_n"), later=True),
    )
    count_diff = F.coalesce("_below", F.lit(0)) - F.coalesce("_above", F.lit(0))
    middle_values = ranked.rows.where(F.abs(count_diff) <= F.col("_n"))
    median = F.min(col) / 2 + F.max(col) / 2
    return middle_values.groupBy(*by).agg(median.cast("double").alias("median"))


def _verdict(check: GroupCheck, observed: Column) -> Column:
    status = (
        F.when(observed.isNull(), "no_data")
        .when(observed.between(check.low, check.high), "pass")
        .otherwise("fail")
    )
    return F.struct(
        F.lit(check.name).alias("check_name"),
        observed.alias("observed"),
        status.alias("status"),
    )
