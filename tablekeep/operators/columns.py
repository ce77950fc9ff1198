"""Column projection, hash columns and audit metadata for the rows that a load writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.hashing import surrogate_key
from tablekeep.functions.schemas import get_added_fields, find_missing_names
from tablekeep.spec import DATA_HASH, KEY_HASH, LoadSpec, Run


def project_columns(
    df: DataFrame, spec: LoadSpec, also: Sequence[str] = ()
) -> DataFrame:
    """Select the business columns in table order, then `also`. Other source timestamps are dropped."""
    return df.select(*spec.columns, *find_missing_names(also, spec.columns))


def exclude_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop `cols`. Unlike `DataFrame.drop`, raise `ValueError` if a column does not exist."""
    if missing_cols := find_missing_names(cols, df.columns):
        raise ValueError(f"cannot exclude {missing_cols} from {df.columns}")
    return df.drop(*cols)


def add_key_hash(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Append `tech_key_hash`, the single non-null join key used to match rows."""
    return df.withColumn(KEY_HASH, surrogate_key(df, spec.key_cols))


def add_data_hash(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Append `data_hash`, which changes if and only if a tracked column changes."""
    return df.withColumn(DATA_HASH, surrogate_key(df, spec.tracked_cols))


def add_hashes(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Append the key hash and the data hash."""
    return add_data_hash(add_key_hash(df, spec), spec)


def stamp_load_metadata(df: DataFrame, run: Run | Column) -> DataFrame:
    """Append the run's time and its interval bounds as they were given."""
    run = _as_column(run)
    return df.withColumns(
        {
            "loaded_at": run["run_ts"],
            "data_interval_start": run["start"],
            "data_interval_end": run["end"],
        }
    )


def stamp_audit_columns(
    df: DataFrame, run: Run | Column, created_in: Column | None = None
) -> DataFrame:
    """Append the job id, and the timestamp and actor of each row's creation and last update.

    `created_in` is the run that originally created the row, for rows processed by multiple runs.
    """
    run = _as_column(run)
    created_in = run if created_in is None else created_in
    return df.withColumns(
        {
            "job_id": run["job_id"],
            "created_ts": created_in["run_ts"],
            "created_by": created_in["actor"],
            "modified_ts": run["run_ts"],
            "modified_by": run["actor"],
        }
    )


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the columns that exist only in `batch` to `target`, filled with nulls."""
    new_fields = get_added_fields(target.schema, batch.schema)
    return target.select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in new_fields]
    )


def _as_column(run: Run | Column) -> Column:
    return run.as_column() if isinstance(run, Run) else run
