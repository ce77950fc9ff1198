"""Checks that merge keys are unique, consistently formatted and never removed from the source."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.hashing import to_comparable, surrogate_key
from tablekeep.functions.schemas import find_missing_names
from tablekeep.operators.joins import lookup
from tablekeep.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], payload_cols: Sequence[str], record_col: str
) -> DataFrame:
    """Find keys with multiple rows and classify the duplication in `kind`.

    'copy' is a redelivered record, 'same_values' is distinct records with the same payload, and
    'conflict' is records with different payloads, which a load must resolve.
    """
    payloads = df.groupBy(
        *key_cols, *[to_comparable(df, col) for col in payload_cols]
    ).agg(F.count("*").alias("n_rows"), F.count_distinct(record_col).alias("n_records"))
    key_counts = payloads.groupBy(*key_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_payloads"),
    )
    kind = (
        F.when(F.col("n_payloads") > 1, "conflict")
        .when(F.col("n_records") == 1, "copy")
        .otherwise("same_values")
    )
    return key_counts.where(F.col("n_rows") > 1).withColumn("kind", kind)


def find_duplicate_rows(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Return each row's `value_hash` over `cols`, with the lowest ID and row count for that hash."""
    hashed = materialize(df.select(id_col, surrogate_key(df, cols).alias("value_hash")))
    groups = hashed.groupBy("value_hash").agg(
        F.min(id_col).alias("first_row_id"), F.count("*").alias("n_same")
    )
    return lookup(hashed, groups, ["value_hash"], "inner")


def find_key_variants(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find keys whose `text_col` has variants differing only in ASCII case or surrounding spaces.

    Keys with a null in any column are excluded.
    """
    other_cols = find_missing_names(key_cols, [text_col])
    tagged = source.select(*key_cols, F.lit(False).alias("_stored")).unionByName(
        target.select(*key_cols, F.lit(True).alias("_stored"))
    )
    variants = (
        tagged.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.max("_stored").alias("_stored"),
            F.count_if(~F.col("_stored")).alias("_n_rows"),
        )
    )
    normalized = F.translate(
        F.trim(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    grouped = variants.groupBy(normalized.alias(f"plain_{text_col}"), *other_cols).agg(
        F.count("*").alias("n_spellings"),
        F.count_if("_stored").alias("n_stored"),
        F.sum("_n_rows").alias("n_source_rows"),
    )
    return grouped.where(F.col("n_spellings") > 1)


def find_disappeared_keys(
    snapshots: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Find keys that appear in one full snapshot but are missing from a later one.

    A merge never deletes, so these keys remain in the target. `state` is 'returned' if the key is
    in the latest snapshot, otherwise 'vanished'. The set of dates collected per key is bounded by
    the number of calendar days.
    """
    all_dates = snapshots.agg(F.sort_array(F.collect_set(date_col))).first()[0]
    snapshot_dates = F.lit(all_dates).cast("array<date>")
    key_dates = snapshots.groupBy(*key_cols).agg(
        F.min(date_col).alias("first_seen"),
        F.max(date_col).alias("last_seen"),
        F.collect_set(date_col).alias("_seen"),
    )
    missing_dates = F.filter(
        F.array_except(snapshot_dates, "_seen"), lambda day: day > F.col("first_seen")
    )
    in_latest_snapshot = F.col("last_seen") == F.array_max(snapshot_dates)
    missing_keys = key_dates.withColumn("_missed", missing_dates).where(
        F.size("_missed") > 0
    )
    return missing_keys.select(
        *key_cols,
        F.when(in_latest_snapshot, "returned").otherwise("vanished").alias("state"),
        "first_seen",
        "last_seen",
        F.array_min("_missed").alias("first_missed"),
        F.size("_missed").cast("long").alias("n_missed"),
    )
