"""Input schema and normalisation for the corpus operators.

A corpus has an integer `doc_id` column and a `text` column. Rows with a null id cannot be
referenced and are dropped. Rows are deduplicated by id, keeping the lexicographically greatest
text. Null text becomes an empty string. Other columns are never read, so their names cannot collide
with an operator's internal columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `content_col` per non-null id, preserving all columns.

    Checks for duplicates first to avoid shuffling the full table when ids are already unique.
    """
    valid_df = df.where(F.col(id_col).isNotNull())
    id_counts = valid_df.groupBy(F.col(id_col).alias("id")).count()
    if id_counts.where(F.col("count") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    return (
        struct_df.groupBy("id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with `doc_id` cast to long and a non-null `text`."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def assign_fold(n_folds: int) -> Column:
    """Assign a holdout fold from the CRC32 of `doc_id`, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def hash_128(*cols: Column | str) -> Column:
    """Return a 128-bit hash, making collisions unlikely even among trillions of values."""
    return F.struct(
        F.xxhash64(*cols).alias("low"), F.xxhash64(F.lit(1), *cols).alias("high")
    )
