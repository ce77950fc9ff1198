"""Define data quality checks, count their failures and find the failing rows.

Null values fail only `not_null` and pass every other check.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions.quoting import Scalar, identifier, literal
from tablekeep.operators.joins import join_on, lookup
from tablekeep.operators.versions import require_unique_keys
from tablekeep.sources.scratch import materialize

FAILED_CHECKS = "failed_checks"


@dataclass(frozen=True)
class RowCheck:
    """Row-level check: a row fails if the SQL predicate `rule` evaluates to false."""

    name: str
    rule: str


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check on `cols`: all rows that share a duplicate key fail."""

    name: str
    cols: Sequence[str]

    def counterpart(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys, materialized to tell if they are small enough to broadcast."""
        return materialize(
            _count_rows_per_key(df, self.cols).where(_is_duplicate()).select(*self.cols)
        )

    def fails(self, has_match: Column) -> Column:
        """Return the row failure condition."""
        return _all_not_null(self.cols) & has_match


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Check that keys in `cols` exist in `parent`. Set `parent_cols` if the column names differ."""

    name: str
    cols: Sequence[str]
    parent: DataFrame
    parent_cols: Sequence[str] = ()

    def counterpart(self, df: DataFrame) -> DataFrame:
        """Return the distinct parent keys."""
        return (
            self.parent.select(*(self.parent_cols or self.cols))
            .toDF(*self.cols)
            .distinct()
        )

    def fails(self, has_match: Column) -> Column:
        """Return the row failure condition."""
        return _all_not_null(self.cols) & ~has_match


@dataclass(frozen=True)
class MatchCheck:
    """A `RowCheck` whose rule can also reference columns of the matching row in `other`.

    `other` must be unique on `cols`, including null keys. Duplicate keys are rejected because the
    join would double-count rows. Unmatched rows pass.
    """

    name: str
    cols: Sequence[str]
    other: DataFrame
    rule: str

    def counterpart(self, df: DataFrame) -> DataFrame:
        """Return `other`, requiring its join keys to be unique."""
        return require_unique_keys(self.other, self.cols)

    def fails(self, has_match: Column) -> Column:
        """Return the row failure condition."""
        return has_match & _violates(self.rule)


Check = RowCheck | UniqueCheck | ForeignKeyCheck | MatchCheck


def not_null(*cols: str, name: str | None = None) -> RowCheck:
    """Build a check that all of `cols` are non-null."""
    rule = " AND ".join(f"{identifier(col)} IS NOT NULL" for col in cols)
    return RowCheck(name or f"{'_'.join(cols)}_not_null", rule)


def accepted_values(
    col: str, values: Sequence[Scalar], name: str | None = None
) -> RowCheck:
    """Build a check that `col` exactly matches one of `values`."""
    in_list = ", ".join(map(literal, values))
    return RowCheck(name or f"{col}_accepted", f"{identifier(col)} IN ({in_list})")


def in_range(
    col: str,
    low: Scalar | None = None,
    high: Scalar | None = None,
    name: str | None = None,
) -> RowCheck:
    """Build a check that `col` is within the given inclusive bounds."""
    bounds = [
        (op, bound) for op, bound in ((">=", low), ("<=", high)) if bound is not None
    ]
    if not bounds:
        raise ValueError(f"a range check on {col} needs a limit")
    rule = " AND ".join(
        f"{identifier(col)} {op} {literal(bound)}" for op, bound in bounds
    )
    return RowCheck(name or f"{col}_range", rule)


def matches(col: str, pattern: str, name: str | None = None) -> RowCheck:
    """Build a check that `col` fully matches a Java regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return RowCheck(
        name or f"{col}_pattern", f"{identifier(col)} RLIKE {anchored_pattern}"
    )


def count_failures(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows` and `n_failed` per check, optionally grouped by the `by` columns.

    All row checks share one scan. Ungrouped key checks run on row counts per key, so no other
    columns are shuffled and a hot key reduces to a single row.
    """
    _require_distinct_names(checks)
    key_checks = [
        c for c in checks if not by and isinstance(c, UniqueCheck | ForeignKeyCheck)
    ]
    row_checks = [c for c in checks if c.name not in {k.name for k in key_checks}]
    results = [_count_key_failures(df, check) for check in key_checks]
    if row_checks:
        results.insert(0, _count_row_failures(df, row_checks, by))
    return functools.reduce(DataFrame.unionByName, results)


def with_status(counts: DataFrame, tolerated_percent: float | None = None) -> DataFrame:
    """Add a `status` column of 'pass' or 'fail'.

    If `tolerated_percent` is set, failures are 'warn' up to that threshold and 'error' above it.
    A check with null counts could not be evaluated and is always an 'error'.
    """
    if "status" in counts.columns:
        raise ValueError(
            "results get a status of their own; rename the column they are grouped by"
        )
    status = F.when(F.col("n_failed").isNull(), "error").when(
        F.col("n_failed") == 0, "pass"
    )
    if tolerated_percent is None:
        return counts.withColumn("status", status.otherwise("fail"))
    status = status.when(exceeds_failure_threshold(tolerated_percent), "error")
    return counts.withColumn("status", status.otherwise("warn"))


def exceeds_failure_threshold(
    percent: float, failed_col: str = "n_failed", total_col: str = "n_rows"
) -> Column:
    """Return whether the failure rate strictly exceeds `percent`, using exact arithmetic."""
    return F.col(failed_col) * 100 > F.col(total_col) * F.lit(Decimal(str(percent)))


def flag_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `failed_checks`, the names of the checks each row fails (empty for valid rows)."""
    flagged, conditions = _build_failure_conditions(df, checks)
    names = F.array(
        *[
            F.when(condition, name).otherwise("")
            for name, condition in conditions.items()
        ]
    )
    return flagged.select(*df.columns, F.array_remove(names, "").alias(FAILED_CHECKS))


def failing_rows(
    df: DataFrame, checks: Sequence[Check], cols: Sequence[str] = ()
) -> DataFrame:
    """Return `cols` of each check's failing rows, deduplicated and counted in `n_copies`."""
    cols = cols or df.columns
    failures = flag_failures(df, checks).select(
        F.explode(FAILED_CHECKS).alias("check_name"), *cols
    )
    return failures.groupBy("check_name", *cols).agg(F.count("*").alias("n_copies"))


def failure_samples(
    failures: DataFrame, by: Sequence[str], id_col: str, size: int
) -> DataFrame:
    """Return the first `size` rows of `failing_rows` per check and group, with total `n_failed`.

    Spark applies the rank limit in each task before the shuffle, so large groups shuffle few rows.
    """
    group_cols = ["check_name", *by]
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(id_col))
    samples = failures.withColumn("sample_no", rank).where(F.col("sample_no") <= size)
    return join_on(
        samples,
        failures.groupBy(*group_cols).agg(F.count("*").alias("n_failed")),
        group_cols,
    )


def incidents(
    daily_counts: DataFrame, by: Sequence[str], tolerated_percent: float
) -> DataFrame:
    """Merge consecutive days above the failure threshold into one row per incident.

    `daily_counts` is the output of `count_failures` grouped by `day`. An incident `is_open` if it
    extends to the latest day on which its check evaluated any rows.
    """
    group_cols = ["check_name", *by]
    latest_days = daily_counts.groupBy("check_name").agg(
        F.max("day").alias("_newest_day")
    )
    # Gaps and islands: the day minus its rank is constant across consecutive days.
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy("day"))
    islands = (
        daily_counts.where(exceeds_failure_threshold(tolerated_percent))
        .withColumn("_series", F.date_sub("day", rank))
        .groupBy(*group_cols, "_series")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_failed").alias("n_failed"),
        )
    )
    is_open = F.col("last_day") == F.col("_newest_day")
    result = lookup(islands, latest_days, ["check_name"]).withColumn("is_open", is_open)
    return result.drop("_series", "_newest_day")


def _build_failure_conditions(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, dict[str, Column]]:
    _require_distinct_names(checks)
    flagged, conditions = df, {}
    for position, check in enumerate(checks):
        if isinstance(check, RowCheck):
            conditions[check.name] = _violates(check.rule)
            continue
        flag_col = f"_fails_{position}"
        joined = lookup(
            flagged, _add_match_marker(check.counterpart(df)), check.cols, keys_like=df
        )
        flagged = joined.select(
            *flagged.columns, check.fails(_has_match()).alias(flag_col)
        )
        conditions[check.name] = F.col(flag_col)
    return flagged, conditions


def _count_row_failures(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    flagged, conditions = _build_failure_conditions(df, checks)
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("n_rows"),
            F.count_if(condition).alias("n_failed"),
        )
        for name, condition in conditions.items()
    ]
    counts = flagged.groupBy(*by).agg(F.array(*results).alias("_results"))
    return counts.select(*by, F.inline("_results"))


def _count_key_failures(
    df: DataFrame, check: UniqueCheck | ForeignKeyCheck
) -> DataFrame:
    key_counts = _count_rows_per_key(df, check.cols)
    if isinstance(check, UniqueCheck):
        is_failure = check.fails(_is_duplicate())
    else:
        key_counts = key_counts.join(
            _add_match_marker(check.counterpart(df)), list(check.cols), "left"
        )
        is_failure = check.fails(_has_match())
    return key_counts.select(
        F.lit(check.name).alias("check_name"),
        F.coalesce(F.sum("_n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(is_failure, F.col("_n_rows"))), F.lit(0)).alias(
            "n_failed"
        ),
    )


def _count_rows_per_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count("*").alias("_n_rows"))


def _is_duplicate() -> Column:
    return F.col("_n_rows") > 1


def _add_match_marker(df: DataFrame) -> DataFrame:
    return df.withColumn("_mark", F.lit(True))


def _has_match() -> Column:
    return F.col("_mark").isNotNull()


def _all_not_null(cols: Sequence[str]) -> Column:
    return functools.reduce(operator.and_, [F.col(col).isNotNull() for col in cols])


def _violates(rule: str) -> Column:
    return F.expr(rule).eqNullSafe(False)


def _require_distinct_names(checks: Sequence[Check]) -> None:
    names = [check.name for check in checks]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"expected one or more checks with different names, not {names}"
        )
