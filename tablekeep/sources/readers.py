"""Readers for upstream tables and directories of input files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekeep.functions.schemas import find_missing_names

Source = DataFrame | str

# Reader options per file format. CSV follows RFC 4180 and preserves whitespace. A record that does
# not match the declared schema fails the read; `plans.ingestion` quarantines such records instead.
READ_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def is_path(name_or_path: str) -> bool:
    """Return whether the string is a path (contains a slash) rather than a table name."""
    return "/" in name_or_path


def scan_source(
    spark: SparkSession, source: Source, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a table, view or Parquet path. A DataFrame is returned unchanged.

    Spark infers a directory's schema from a single file. If that file lacks any of `required_cols`,
    which may have been added in newer files, the schemas of all files are merged.
    """
    if not isinstance(source, str):
        return source
    if not is_path(source):
        return spark.table(source)
    df = spark.read.parquet(source)
    return (
        spark.read.parquet(source, mergeSchema=True)
        if find_missing_names(required_cols, df.columns)
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, based on file sizes. No files are opened."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def ingest_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    file_col: str = "file_name",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory with an explicit schema and add the source file name to each row."""
    reader = spark.read.format(file_format).schema(schema)
    df = reader.options(**{**get_read_options(file_format), **(options or {})}).load(
        path
    )
    return df.withColumn(file_col, source_file_name())


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for a supported file format."""
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"deliveries come as {sorted(READ_OPTIONS)}, not as {file_format!r}"
        )
    return READ_OPTIONS[file_format]


def source_file_name() -> Column:
    """Return the decoded base name of a row's source file. Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
