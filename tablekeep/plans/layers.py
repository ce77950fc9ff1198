"""Load multiple tables, sequentially through layers or concurrently for one source system."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.plans.loading import LoadCounts, load_table
from tablekeep.sources.logs import LogTable
from tablekeep.sources.readers import Source
from tablekeep.sources.tables import Table
from tablekeep.spec import LoadSpec, Run


@dataclass(frozen=True)
class Layer:
    """A table and the spec for loading it from the upstream layer."""

    table: Table
    spec: LoadSpec


@dataclass(frozen=True)
class TableLoad:
    """The source, target and load spec for one table of a source system."""

    source: Source
    table: Table
    spec: LoadSpec


def layered_load(
    source: Source, layers: Sequence[Layer], run: Run, run_log: LogTable | None = None
) -> list[LoadCounts]:
    """Load one batch through `layers` in order, each reading the previous layer's table."""
    counts = [load_table(source, layers[0].table, layers[0].spec, run, run_log=run_log)]
    for upstream, layer in pairwise(layers):
        upstream_df = get_upstream_rows(upstream.table, layer, run)
        counts.append(
            load_table(upstream_df, layer.table, layer.spec, run, run_log=run_log)
        )
    return counts


def get_upstream_rows(upstream: Table, layer: Layer, run: Run) -> DataFrame:
    """Return the upstream rows to load into `layer` for this run.

    Rows are selected by run interval, which also works on a retry where the upstream load is a
    no-op. A new layer gets all rows. So does a layer whose spec has `ts_cols`: it filters on the
    upstream load timestamps itself, and lags by one run if runs start after their interval.
    """
    df = upstream.read()
    return (
        filter_by_run_interval(df, run)
        if layer.table.exists() and not layer.spec.ts_cols
        else df
    )


def filter_by_run_interval(df: DataFrame, run: Run) -> DataFrame:
    """Return the rows last written for the run interval, regardless of which attempt wrote them."""
    start = F.col("data_interval_start")
    end = F.col("data_interval_end")
    return df.where((start == run.start) & (end == run.end))


def load_source_system(
    loads: Sequence[TableLoad],
    run: Run,
    *,
    full_refresh: bool = False,
    run_log: LogTable | None = None,
    max_workers: int = 8,
) -> dict[str, LoadCounts]:
    """Load independent tables in one run, `max_workers` at a time, and return counts by table.

    A failed table does not stop the others; all failures are raised together at the end.
    A rerun loads the remaining tables and leaves the completed ones unchanged.
    """
    names = [load.table.name for load in loads]
    if len(set(names)) < len(names):
        raise ValueError(f"each table can be loaded only once per run: {names}")

    def run_load(load: TableLoad) -> LoadCounts:
        return load_table(
            load.source,
            load.table,
            load.spec,
            run,
            full_refresh=full_refresh,
            run_log=run_log,
        )

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            load.table.name: pool.submit(
                inheritable_thread_target(load.table.spark)(run_load), load
            )
            for load in loads
        }
    if failed := {name: f.exception() for name, f in futures.items() if f.exception()}:
        raise ExceptionGroup(
            f"could not load {', '.join(failed)}", list(failed.values())
        )
    return {name: future.result() for name, future in futures.items()}
