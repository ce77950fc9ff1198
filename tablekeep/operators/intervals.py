"""Filter source rows by a scheduler's half-open interval, with the bounds truncated to dates."""

import functools
import operator
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.schemas import find_missing_names
from tablekeep.functions.times import day_of
from tablekeep.spec import parse_bound


def in_interval(ts_col: str, start: str | date, end: str | date) -> Column:
    """Return whether the date of `ts_col` is in [start, end), or null if `ts_col` is null.

    The column is compared directly with literals to allow predicate pushdown.
    """
    return (F.col(ts_col) >= F.lit(parse_bound(start))) & (
        F.col(ts_col) < F.lit(parse_bound(end))
    )


def filter_by_interval(
    df: DataFrame,
    ts_cols: Sequence[str],
    start: str | date,
    end: str | date,
    source_dates: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return rows where any of `ts_cols` is in the interval, or all rows if `ts_cols` is empty.

    `source_dates` defines the partition columns, as in `LoadSpec`. The partition filters are
    implied by the row filter, so pruning only reduces I/O and never drops late-arriving rows.
    """
    if not ts_cols:
        return df

    def build_partition_filter(ts_col: str) -> Column:
        # A partition date derived from several timestamps gets no upper bound, because their
        # maximum can be arbitrarily later than the timestamp in the interval.
        predicates = [
            (
                in_interval(date_col, start, end)
                if len(source_cols) == 1
                else F.col(date_col) >= parse_bound(start)
            )
            for date_col, source_cols in (source_dates or {}).items()
            if not find_missing_names([ts_col], source_cols)
        ]
        return functools.reduce(operator.and_, predicates, F.lit(True))

    pruned = df.where(
        functools.reduce(operator.or_, map(build_partition_filter, ts_cols))
    )
    return pruned.where(
        functools.reduce(operator.or_, [in_interval(c, start, end) for c in ts_cols])
    )


def with_source_dates(
    df: DataFrame, source_dates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each partition column in `source_dates` as the latest date of its source columns."""
    partition_exprs = {
        name: F.array_max(F.array(*map(day_of, cols)))
        for name, cols in source_dates.items()
    }
    return df.withColumns(partition_exprs)
