"""Log each run's inserts and updates, and load downstream layers incrementally from that log."""

from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from tablekeep.functions.times import timestamp_literal
from tablekeep.plans.layers import filter_by_run_interval
from tablekeep.plans.loading import LoadCounts, apply_delta, find_delta
from tablekeep.sources.logs import ENTRY, LogTable
from tablekeep.sources.readers import Source
from tablekeep.sources.tables import Table
from tablekeep.spec import LoadSpec, Run


@dataclass(frozen=True)
class LoggedLayer:
    """A table with its load spec and change log."""

    table: Table
    spec: LoadSpec
    deltas: LogTable


def load_keeping_delta(
    source: Source, layer: LoggedLayer, run: Run
) -> LoadCounts | None:
    """Append the run's inserts and updates to the change log, then merge them into the table.

    Each delta is keyed by the table version it applies to, so the next run can recover one that was
    logged but not merged. A run without changes skips the table write. If the run's delta is
    already logged, only that recovery is performed and None is returned.
    """
    unmerged_df = layer.deltas.entry(_next_entry_id(layer))
    if unmerged_df is not None:
        apply_delta(unmerged_df, layer.table, layer.spec)
    if _has_delta(layer, run):
        return None
    with find_delta(source, layer.table, layer.spec, run) as delta:
        if delta.counts.n_written:
            apply_delta(
                layer.deltas.append(delta.rows, _next_entry_id(layer)),
                layer.table,
                layer.spec,
            )
        elif not layer.deltas.exists():
            layer.deltas.append(delta.rows, "no change yet")
        return delta.counts


def hand_off(upstream: LogTable, layer: LoggedLayer, run: Run) -> LoadCounts | None:
    """Load `layer` with the latest row per key from the unprocessed upstream deltas.

    Only net changes are propagated. Returns None if there is nothing to process. The checkpoint is
    written last; reprocessing the same deltas after an interruption is a no-op.
    """
    checkpoint_dir = layer.table.home / "_taken"
    last_processed = max(checkpoint_dir.find("*.done"), default="").removesuffix(
        ".done"
    )
    latest_entry = (upstream.last_write() or "").partition("=")[2]
    if latest_entry == last_processed:
        return None
    pending_df = upstream.read_entries().where(
        (F.col(ENTRY) > last_processed) & (F.col(ENTRY) <= latest_entry)
    )
    log_ordered_layer = replace(
        layer, spec=replace(layer.spec, ts_cols=(), order_by=[ENTRY])
    )
    counts = load_keeping_delta(pending_df, log_ordered_layer, run)
    if counts is not None:
        checkpoint_dir.create_text(f"{latest_entry}.done", run.job_id)
    return counts


def _next_entry_id(layer: LoggedLayer) -> str:
    return f"after {layer.table.last_write()}"


def _has_delta(layer: LoggedLayer, run: Run) -> bool:
    if not layer.deltas.exists():
        return False
    is_current_run = (F.col("job_id") == run.job_id) & (
        F.col("loaded_at") == timestamp_literal(run.run_ts)
    )
    return (
        not filter_by_run_interval(layer.deltas.read(), run)
        .where(is_current_run)
        .isEmpty()
    )
