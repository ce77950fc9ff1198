"""Incrementally ingest text files from a landing directory, preserving source line numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.operators.joins import lookup
from tablekeep.plans.ingestion import IngestionConfig, ingest_lines
from tablekeep.sources.readers import source_file_name
from tablekeep.sources.scratch import CheckpointScope
from tablekeep.streaming.arrivals import StreamRun, for_each_batch


def ingest_folder(
    landing: str, intake: IngestionConfig, progress: str, job_id: str
) -> None:
    """Ingest the unprocessed files in `landing` using the `intake` configuration.

    Each line is stored with its `file_name`, 1-based `line_no` (counting blank lines) and `job_id`.
    Lines end in LF or CRLF. Spark tracks processed files in the shared checkpoint location
    `progress` and does not reread them. The next run resumes an interrupted one without duplicates.
    """
    spark = intake.raw.spark
    stream_df = spark.readStream.text(landing, lineSep="\n").select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )

    def ingest_batch(lines_df: DataFrame, _: object = None) -> None:
        with CheckpointScope() as scope:
            ingest_lines(
                _add_line_numbers(lines_df, scope).withColumn("job_id", F.lit(job_id)),
                intake,
            )

    for_each_batch(stream_df, StreamRun(progress), ingest_batch).awaitTermination()
    if not intake.quarantine.exists():
        ingest_batch(spark.read.schema(stream_df.schema).parquet())


def _add_line_numbers(lines_df: DataFrame, scope: CheckpointScope) -> DataFrame:
    """Number each file's lines. Large files span several splits, so use cumulative split counts."""
    lines_df = scope.write(
        lines_df.withColumn("_order", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("file_name", "_split").agg(
        F.count("*").alias("_n_lines"), F.max("_order").alias("_last")
    )
    last_line_no = F.sum("_n_lines").over(
        Window.partitionBy("file_name").orderBy("_split")
    )
    offsets_df = splits_df.select(
        "file_name", "_split", (last_line_no - F.col("_last")).alias("_shift")
    )
    joined_df = lookup(
        lines_df, scope.write(offsets_df), ["file_name", "_split"], "inner"
    )
    return joined_df.select(
        "file_name", (F.col("_order") + F.col("_shift")).alias("line_no"), "raw_line"
    )
