"""Read a directory as a stream and process each micro-batch with a batch job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablekeep.sources.readers import get_read_options, source_file_name
from tablekeep.spec import Run


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming query.

    checkpoint: checkpoint location on shared storage. A restarted query resumes from it.
    every:      trigger interval, such as "5 minutes". If unset, the query processes all available
                data and stops, which suits scheduled jobs.
    """

    checkpoint: str
    actor: str = "stream_loader"
    every: str | None = None


def read_arrivals(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    file_col: str | None = None,
) -> DataFrame:
    """Stream `input_path` with an explicit schema, adding the file name as `file_col` if given."""
    options = get_read_options(file_format)
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.load(input_path)
    return df.withColumn(file_col, source_file_name()) if file_col else df


def for_each_batch(
    stream_df: DataFrame,
    stream_config: StreamRun,
    handler: Callable[[DataFrame, Run], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `handler` as a separate run.

    After a restart, Spark replays the unfinished batch, so `handler` must be idempotent. A replayed
    batch keeps its job ID, which is unique across all batches and streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(
            batch_df,
            Run(job_id=f"stream_{query_id}_{batch_id}", actor=stream_config.actor),
        )

    trigger = (
        {"processingTime": stream_config.every}
        if stream_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    return (
        writer.option("checkpointLocation", stream_config.checkpoint)
        .trigger(**trigger)
        .start()
    )
