"""Maintain an SCD Type 2 history table from full snapshots with no change or delete markers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.hashing import surrogate_key
from tablekeep.operators.columns import append_new_columns
from tablekeep.operators.merge import hash_and_deduplicate
from tablekeep.sources.readers import Source, scan_source
from tablekeep.sources.scratch import CheckpointScope
from tablekeep.sources.tables import DatedTable, Dating
from tablekeep.spec import KEY_HASH, LoadSpec

CHANGED, VANISHED = "changed", "vanished"
# Open versions are stored in the null partition. Closed versions are never rewritten.
BY_CLOSING_DATE = Dating("closed_on", of="valid_to")


def load_snapshot(
    snapshot: Source, snapshot_date: date, history: DatedTable, spec: LoadSpec
) -> int:
    """Merge a full snapshot into `history`, and return the number of versions opened or closed.

    A key's open version is closed with `end_reason` 'vanished' if the key is missing from the
    snapshot, or 'changed' if a tracked column differs. Every key in the snapshot then has an open
    version, numbered by `version_no`, whose `valid_from` is the date of the snapshot that opened
    it. Reapplying the latest snapshot is a no-op. Raises ValueError if the snapshot would make
    changes on or before a date that was already applied.
    """
    if history.dating != BY_CLOSING_DATE:
        raise ValueError(f"{history.name} must be stored as {BY_CLOSING_DATE}")
    snapshot_df = hash_and_deduplicate(
        scan_source(history.spark, snapshot, spec.columns), spec
    ).select(
        *spec.columns,
        KEY_HASH,
        F.lit(1).cast("long").alias("version_no"),
        F.lit(snapshot_date).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(None).cast("string").alias("end_reason"),
    )
    if not history.exists():
        history.replace(snapshot_df, spec.key_cols)
        return history.read().count()

    with CheckpointScope() as checkpoints:
        versions_df, metrics = checkpoints.write_with(
            _build_next_versions(snapshot_df, history, spec, snapshot_date),
            n_touched=F.count_if("_is_touched"),
        )
        if metrics["n_touched"]:
            applied_df = history.read().where(
                F.coalesce("valid_to", "valid_from") >= snapshot_date
            )
            if not applied_df.isEmpty():
                raise ValueError(
                    f"{history.name} already holds an export of {snapshot_date} or later"
                )
            history.replace_dates(
                versions_df.drop("_is_touched"), [None, snapshot_date]
            )
    return metrics["n_touched"]


def _build_next_versions(
    snapshot_df: DataFrame, history: DatedTable, spec: LoadSpec, snapshot_date: date
) -> DataFrame:
    """Return the versions that are open after applying the snapshot, plus those it closes."""
    current_df = append_new_columns(history.read([None]), snapshot_df)
    snapshot_df = append_new_columns(snapshot_df, current_df).select(
        *current_df.columns
    )

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        payload_hash = surrogate_key(df, spec.tracked_cols).alias(f"{alias}_hash")
        return df.select(KEY_HASH, payload_hash, F.struct("*").alias(alias))

    deleted_df = history.read().where(F.col("end_reason") == VANISHED)
    joined_df = (
        prepare_join_side(current_df, "old")
        .join(prepare_join_side(snapshot_df, "new"), KEY_HASH, "full")
        .join(
            deleted_df.groupBy(KEY_HASH).agg(F.max("version_no").alias("last_no")),
            KEY_HASH,
            "left",
        )
    )
    old, new = F.col("old"), F.col("new")
    is_changed = ~F.col("old_hash").eqNullSafe(F.col("new_hash"))
    opened = new.withField(
        "version_no", F.coalesce(old["version_no"], "last_no", F.lit(0)) + 1
    )
    closed = _close_version(
        old, snapshot_date, F.when(new.isNull(), VANISHED).otherwise(CHANGED)
    )
    versions = F.when(is_changed, F.array_compact(F.array(closed, opened))).otherwise(
        F.array(old)
    )
    return joined_df.select(F.inline(versions), is_changed.alias("_is_touched"))


def _close_version(version: Column, end_date: date, reason: Column) -> Column:
    return version.withField("valid_to", F.lit(end_date).cast("date")).withField(
        "end_reason", reason
    )
