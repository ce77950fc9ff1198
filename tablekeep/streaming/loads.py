"""Streaming loads that keep tables up to date.

No watermarks are used, so late rows are never dropped and a far-future timestamp cannot affect
other rows. State is stored in the tables, and results do not depend on micro-batch boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekeep.plans.ingestion import IngestionConfig, ingest_lines
from tablekeep.plans.loading import load_batch
from tablekeep.sources.logs import LogTable
from tablekeep.sources.tables import DatedTable, Table
from tablekeep.spec import LoadSpec, Run
from tablekeep.streaming.arrivals import StreamRun, for_each_batch


@dataclass(frozen=True)
class SummaryTable:
    """A table computed by applying `derive` to the stream's entire target table."""

    table: Table
    derive: Callable[[DataFrame], DataFrame]

    def follow(self, target: Table) -> None:
        """Recompute the summary from `target`."""
        self.table.replace(self.derive(target.read()))


@dataclass(frozen=True)
class IncrementalTotals:
    """Counts and `sums` per `by` group, for a date-partitioned table of any size.

    `parts` stores partial aggregates per date, so a batch only rescans the partitions it rewrote.
    """

    table: Table
    parts: Table
    by: Sequence[str]
    sums: Mapping[str, Column]

    def follow(self, target: DatedTable) -> None:
        """Refresh the totals to reflect all writes to `target` since the last refresh."""
        latest = target.last_write()
        changed_dates = target.dates_written_after(self.parts.source_write())
        grouped = target.read(changed_dates).groupBy(target.dating.value(), *self.by)
        partials_df = grouped.agg(
            *[expr.alias(name) for name, expr in self.sums.items()]
        )
        if changed_dates is not None:
            unchanged_df = self.parts.read().where(
                ~target.dating.is_among(changed_dates).eqNullSafe(True)
            )
            partials_df = partials_df.unionByName(unchanged_df.drop("as_of_write"))
        self.parts.replace_derived(
            partials_df.withColumn("as_of_write", F.lit(latest)), latest
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.sums]
        self.table.replace(self.parts.read().groupBy(*self.by).agg(*sum_exprs))


def stream_load(
    stream_df: DataFrame,
    target: Table,
    spec: LoadSpec,
    stream_config: StreamRun,
    summaries: Sequence[SummaryTable | IncrementalTotals] = (),
) -> StreamingQuery:
    """Upsert each batch into `target`, never replacing a row with an older version.

    A date-partitioned target works best, as each batch only rewrites the affected partitions.
    `spec.order_by` must be tracked columns, so that the table stores each row's version.
    `summaries` are derived from the target table rather than the batch, so superseded rows are
    excluded and replaying a batch after a restart restores consistency between the layers.
    """
    stream_spec = replace(spec, ts_cols=(), newer_only=True)

    def merge_batch(batch_df: DataFrame, run: Run) -> None:
        load_batch(batch_df, target, stream_spec, run)
        for summary in summaries:
            summary.follow(target)

    return for_each_batch(stream_df, stream_config, merge_batch)


def stream_deduplicate(
    stream_df: DataFrame,
    staging: LogTable,
    key_cols: Sequence[str],
    stream_config: StreamRun,
) -> StreamingQuery:
    """Append records to `staging`, deduplicating on `key_cols` within and across batches.

    Streaming `dropDuplicates` is avoided because it would keep every key in the state store
    indefinitely and send all duplicates of a record to a single task.
    """

    def append_batch(batch_df: DataFrame, _: Run) -> None:
        staging.append_unseen(batch_df.dropDuplicates(list(key_cols)), key_cols)

    return for_each_batch(stream_df, stream_config, append_batch)


def stream_ingest(
    lines_df: DataFrame, ingestion_config: IngestionConfig, stream_config: StreamRun
) -> StreamingQuery:
    """Route each incoming line to the raw table or to quarantine exactly once."""
    return for_each_batch(
        lines_df,
        stream_config,
        lambda batch_df, _: ingest_lines(batch_df, ingestion_config),
    )
