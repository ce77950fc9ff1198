"""Build, query and validate per-key version history from a change log."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.hashing import to_comparable, surrogate_key
from tablekeep.functions.times import timestamp_literal
from tablekeep.operators.ordered import RunningAggregate, in_order


def build_change_history(
    changelog: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    valid_from: Column,
    tie_break: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with a numbered version for each change to the tracked columns.

    Rows with a null `valid_from` are dropped. For equal timestamps, the greatest `tie_break` wins.
    Each key's validity periods are contiguous, and the current version has a null `valid_to`.
    """
    versions = changelog.select(
        *key_cols, *tracked_cols, *tie_break, valid_from.alias("valid_from")
    )
    versions = versions.where(F.col("valid_from").isNotNull())
    hashed = versions.withColumn("_payload", surrogate_key(versions, tracked_cols))
    periods = (
        in_order(hashed, key_cols, ["valid_from"], tie_break)
        .with_running(
            _previous=RunningAggregate("max", F.struct("valid_from", "_payload"))
        )
        .where(~F.col("_payload").eqNullSafe(F.col("_previous._payload")))
        .with_running(
            _n_earlier=RunningAggregate("sum", F.lit(1)),
            valid_to=RunningAggregate("min", F.col("valid_from"), later=True),
        )
    )
    version_no = (F.coalesce("_n_earlier", F.lit(0)) + 1).alias("version_no")
    return periods.rows.select(
        *key_cols, version_no, *tracked_cols, "valid_from", "valid_to"
    )


def state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows from `build_change_history` that were valid at `as_of`, at most one per key."""
    as_of_ts = timestamp_literal(as_of)
    is_unexpired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return history.where((F.col("valid_from") <= as_of_ts) & is_unexpired)


def changed_columns(
    changelog: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """List the columns that changed since the previous version, skipping each key's first version.

    `changed_columns` holds the names, or 'none'. Rows are deduplicated by key and `order_by`.
    """
    comparable_cols = [to_comparable(changelog, col) for col in tracked_cols]
    selected = changelog.select(*key_cols, *order_by, *comparable_cols)
    versions = in_order(selected, key_cols, order_by).with_running(
        _previous=RunningAggregate("max", F.struct(*order_by, *tracked_cols))
    )
    diff = list_differing_columns(
        {name: (F.col(name), F.col("_previous")[name]) for name in tracked_cols}
    )
    changed = F.when(diff == "", "none").otherwise(diff).alias("changed_columns")
    return versions.rows.where(F.col("_previous").isNotNull()).select(
        *key_cols, *order_by, changed
    )


def check_version_order(
    changelog: DataFrame,
    key_cols: Sequence[str],
    arrival_order: Sequence[str],
    modified_col: str,
    created_col: str,
) -> DataFrame:
    """Find versions whose timestamps conflict with earlier arrivals. Duplicate rows count once.

    'stale_version': older than the latest version already received, which a load would overwrite.
    'created_changed': the creation timestamp differs from the first one received.
    """
    selected = changelog.select(*key_cols, *arrival_order, modified_col, created_col)
    modified = F.col(modified_col)
    created = F.col(created_col)
    versions = in_order(selected, key_cols, arrival_order).with_running(
        _newest=RunningAggregate("max", modified),
        _first=RunningAggregate(
            "min", F.when(created.isNotNull(), F.struct(*arrival_order, created))
        ),
    )

    def build_finding(
        name: str, condition: Column, row_ts: Column, expected_ts: Column
    ) -> Column:
        fields = {"finding": F.lit(name), "row_ts": row_ts, "expected_ts": expected_ts}
        return F.when(
            condition,
            F.struct(*[value.alias(field) for field, value in fields.items()]),
        )

    max_modified = F.col("_newest")
    first_created = F.col("_first")[created_col]
    findings = F.array(
        build_finding("stale_version", modified < max_modified, modified, max_modified),
        build_finding(
            "created_changed", created != first_created, created, first_created
        ),
    )
    return versions.rows.select(
        *key_cols, *arrival_order, F.inline(F.array_compact(findings))
    )


def list_differing_columns(pairs: Mapping[str, tuple[Column, Column]]) -> Column:
    """Return the comma-separated names of the pairs that differ, using null-safe comparison."""
    return F.concat_ws(
        ",", *[F.when(~a.eqNullSafe(b), name) for name, (a, b) in pairs.items()]
    )
