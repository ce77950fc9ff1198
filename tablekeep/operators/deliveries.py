"""Lineage, duplicate detection and sequence gap detection for delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.operators.joins import join_on, lookup
from tablekeep.operators.ordered import pair_with_previous
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.sources.scratch import materialize

_HEX_DIGITS_PER_CHECKSUM = 15
_N_CHECKSUMS = 3


def file_lineage(
    changelog: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    record_col: str,
    landed_col: str,
) -> DataFrame:
    """Count the rows, records, keys and current rows contributed by each `file_name`."""
    per_file_and_key = changelog.groupBy("file_name", *key_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(record_col).alias("n_records"),
        F.min(landed_col).alias("first_landed"),
        F.max(landed_col).alias("last_landed"),
    )
    per_file = per_file_and_key.groupBy("file_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_keys"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    versions = changelog.select(*key_cols, *order_by, "file_name")
    latest_by_file = get_latest_per_key(versions, key_cols, order_by).groupBy(
        "file_name"
    )
    files = join_on(
        per_file,
        latest_by_file.agg(F.count("*").alias("n_current")),
        ["file_name"],
        "left",
    )
    return files.fillna({"n_current": 0}).select(
        "file_name",
        "n_rows",
        "n_records",
        "n_keys",
        "n_current",
        "first_landed",
        "last_landed",
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the earliest landed file with the same multiset of lines.

    File content is fingerprinted by summing 180 bits of each line's SHA-256. Sums are
    order-independent and can be merged across tasks, so no file needs to be collected or sorted.
    """
    sha = F.sha2("raw_line", 256).alias("_sha")
    hashed = lines.select("file_name", "line_no", "landed_ts", sha)
    starts = range(1, _N_CHECKSUMS * _HEX_DIGITS_PER_CHECKSUM, _HEX_DIGITS_PER_CHECKSUM)
    chunks = [
        F.conv(F.substring("_sha", start, _HEX_DIGITS_PER_CHECKSUM), 16, 10)
        for start in starts
    ]
    checksums = [F.sum(chunk.cast("long").cast("decimal(20,0)")) for chunk in chunks]
    files = materialize(
        hashed.distinct()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.array(*checksums).alias("_content"),
            F.min("landed_ts").alias("_landed"),
        )
    )
    earliest_file = F.min(F.struct("_landed", "file_name"))["file_name"]
    originals = files.groupBy("n_lines", "_content").agg(
        earliest_file.alias("original_file")
    )
    is_resend = (F.col("original_file") != F.col("file_name")).alias("is_resend")
    joined = lookup(files, originals, ["n_lines", "_content"], "inner")
    return joined.select("file_name", "n_lines", "original_file", is_resend)


def find_sequence_gaps(
    df: DataFrame, group_cols: Sequence[str], seq_col: str
) -> DataFrame:
    """Return the ranges of missing sequence numbers between 1 and each group's maximum."""
    pairs = pair_with_previous(
        df.where(F.col(seq_col) >= 1), group_cols, F.col(seq_col)
    )
    previous = F.coalesce("previous", F.lit(0))
    gaps = pairs.select(
        *group_cols,
        (previous + 1).alias("gap_start"),
        (F.col("current") - 1).alias("gap_end"),
        (F.col("current") - previous - 1).cast("long").alias("n_missing"),
    )
    return gaps.where(F.col("n_missing") > 0)
