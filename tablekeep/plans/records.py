"""Log tables in the monitoring schema for load counts, data quality results and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.schemas import find_missing_names
from tablekeep.functions.times import timestamp_literal
from tablekeep.sources.catalog import Docs
from tablekeep.sources.logs import LogTable
from tablekeep.sources.warehouse import MONITORING_SCHEMA, Warehouse
from tablekeep.spec import Run

_RUN_COLUMN_DOCS = {
    "job_id": "Id of the run that recorded the row",
    "run_ts": "Time of that run",
    "table_name": "The table that the row is about",
}


def monitoring_log(
    warehouse: Warehouse, name: str, partition_by: Sequence[str] = ()
) -> LogTable:
    """Return the log table `name` in the monitoring schema."""
    description = f"{name.replace('_', ' ').capitalize()}, kept for every run"
    return warehouse.log(
        f"{MONITORING_SCHEMA}.{name}", Docs(description, _RUN_COLUMN_DOCS), partition_by
    )


def record(
    log: LogTable, df: DataFrame, table_name: str, run: Run, part: str = ""
) -> DataFrame:
    """Idempotently append a run's results for a table, and return the stored rows.

    `part` distinguishes multiple result sets from the same run. Earlier runs are retained.
    The rows are read back from storage to avoid recomputing them.
    """
    stored_df = log.append(
        add_run_columns(df, table_name, run), entry_id=repr((table_name, run, part))
    )
    return stored_df.select(*df.columns)


def add_run_columns(df: DataFrame, table_name: str, run: Run) -> DataFrame:
    """Prepend any of the audit columns `job_id`, `run_ts` and `table_name` missing from `df`."""
    audit_cols = {
        "job_id": F.lit(run.job_id),
        "run_ts": timestamp_literal(run.run_ts),
        "table_name": F.lit(table_name),
    }
    return df.select(
        *[
            audit_cols[name].alias(name)
            for name in find_missing_names(audit_cols, df.columns)
        ],
        "*",
    )
