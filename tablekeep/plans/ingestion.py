"""Ingest text lines into a raw table and quarantine invalid ones."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekeep.operators.joins import fits_broadcast
from tablekeep.operators.parsing import OK
from tablekeep.session import task_slots
from tablekeep.sources.logs import LogTable
from tablekeep.sources.scratch import temporarily

LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class IngestionConfig:
    """Parsing options and target tables for a feed. `parse` is a parser from `operators.parsing`."""

    parse: Callable[[DataFrame, StructType | str], DataFrame]
    schema: StructType | str
    raw: LogTable
    quarantine: LogTable
    has_header: bool = False


def ingest_lines(lines_df: DataFrame, config: IngestionConfig) -> None:
    """Append parsed lines to the raw table and quarantine invalid ones with their text and reason.

    `lines_df` has `file_name`, `line_no` and `raw_line`. Each line is stored once even if it is
    redelivered, so an interrupted ingestion is always safe to rerun.
    """
    if config.has_header:
        lines_df = lines_df.where(F.col("line_no") != 1)
    is_valid = F.col("outcome") == OK
    deduped_df = lines_df.dropDuplicates(list(LINE_KEY))
    if fits_broadcast(lines_df):
        # Spark would process such a small input in a single task, but parsing is expensive.
        deduped_df = deduped_df.repartition(task_slots(lines_df.sparkSession))
    parsed_df = config.parse(deduped_df, config.schema)
    with temporarily(
        parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    ) as staged_df:
        valid_df = staged_df.where(is_valid).drop("raw_line", "outcome", "reason")
        config.raw.append_unseen(valid_df, LINE_KEY)
        invalid_df = staged_df.where(~is_valid).select(
            *lines_df.columns, "outcome", "reason"
        )
        config.quarantine.append_unseen(invalid_df, LINE_KEY)


def read_ingested_lines(config: IngestionConfig) -> DataFrame:
    """Return all valid and quarantined lines with their `outcome`."""
    valid_df = config.raw.read().withColumn("outcome", F.lit(OK))
    return valid_df.unionByName(config.quarantine.read(), allowMissingColumns=True)
