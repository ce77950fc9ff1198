"""Hash-based merge: insert new keys, update keys whose payload changed, and keep all other rows.

A load has three steps. `stage_batch` deduplicates the source by key and adds hashes and run
metadata. `compare` joins the staged rows to the stored rows and classifies each pair.
`build_next_state`, `get_upserted_rows` and `load_summary` derive their results from that one join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablekeep.functions.hashing import serialize_key, surrogate_key
from tablekeep.functions.quoting import identifier
from tablekeep.functions.schemas import find_missing_names, get_column_type
from tablekeep.functions.times import to_utc_ntz
from tablekeep.operators.columns import (
    add_data_hash,
    add_hashes,
    add_key_hash,
    append_new_columns,
    exclude_columns,
    project_columns,
    stamp_audit_columns,
    stamp_load_metadata,
)
from tablekeep.operators.intervals import filter_by_interval
from tablekeep.operators.joins import prefilter_by_key_bitmap
from tablekeep.operators.versions import get_latest_per_key, require_unique_keys
from tablekeep.spec import (
    CHANGE_TYPE,
    CREATION_AUDIT_COLUMNS,
    DATA_HASH,
    KEY_HASH,
    TECHNICAL_COLUMNS,
    LoadSpec,
    Run,
)

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
NOT_READ = "not_read"
DELETE = "delete"
N_SOURCE_ROWS = "_n_source_rows"
# Set when a staged row combines several runs and its values changed between them.
HAS_INTERMEDIATE_CHANGE = "_changed_on_the_way"
_STORED_PREFIX = "_stored_"
_KEY = "_key"
_SERIALIZED_KEY = "_spelled_key"
_IS_INSERTED = f"{CHANGE_TYPE} = '{INSERT}'"
_IS_WRITTEN = f"{CHANGE_TYPE} IN ('{INSERT}', '{UPDATE}')"


def full_load(source: DataFrame, spec: LoadSpec, run: Run) -> DataFrame:
    """Build the table from the entire source for an initial load or full refresh."""
    return build_initial_state(stage_batch(source, spec, run))


def incremental_load(
    source: DataFrame, target: DataFrame, spec: LoadSpec, run: Run
) -> DataFrame:
    """Merge the run's interval of `source` into `target` and return the resulting table."""
    return build_next_state(classify(source, target, spec, run), spec.insert_only)


def filter_incremental_source(source: DataFrame, spec: LoadSpec, run: Run) -> DataFrame:
    """Return the source rows in an incremental run's interval."""
    return filter_by_interval(
        source, spec.ts_cols, run.start, run.end, spec.source_dates
    )


def classify(
    source: DataFrame, target: DataFrame, spec: LoadSpec, run: Run, how: str = "full"
) -> DataFrame:
    """Stage the run's interval of `source` and `compare` it with `target`."""
    spec = align_spec_to_source(spec, source, target)
    incoming = filter_incremental_source(source, spec, run)
    if how == "left":
        target = prefilter_by_key_bitmap(target, incoming, spec.key_cols)
    staged = stage_batch(incoming, spec, run)
    return compare(staged, scan_target(target, spec, staged), spec, how)


def build_initial_batch(batch: DataFrame, spec: LoadSpec, run: Run) -> DataFrame:
    """Return the same rows as `full_load`, for tables that do not need partitioning by key hash."""
    return build_initial_state(
        _stage_by_serialized_key(batch, align_spec_to_source(spec, batch, None), run)
    )


def classify_batch(
    batch: DataFrame, target: DataFrame, spec: LoadSpec, run: Run
) -> DataFrame:
    """Perform a left-join `classify` against an unbucketed `target` without shuffling key hashes."""
    spec = align_spec_to_source(spec, batch, target)
    incoming = filter_incremental_source(batch, spec, run)
    staged = _stage_by_serialized_key(incoming, spec, run)
    stored = scan_target(
        prefilter_by_key_bitmap(target, incoming, spec.key_cols), spec, staged
    )
    return compare(
        staged, _with_serialized_key(stored, spec), spec, "left", on=_SERIALIZED_KEY
    )


def detect_changes(
    source: DataFrame, target: DataFrame, spec: LoadSpec, run: Run
) -> DataFrame:
    """Preview the rows a run would insert or update, with the stored values as `old_*`."""
    spec = align_spec_to_source(spec, source, target)
    value_cols = find_missing_names(spec.columns, spec.key_cols)
    changed = classify(source, target, spec, run, "left").where(_IS_WRITTEN)
    old_values = [_stored(name).alias(f"old_{name}") for name in value_cols]
    return changed.select(*spec.key_cols, CHANGE_TYPE, *value_cols, *old_values)


def resolve_modified(compared: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the post-merge `modified_ts` and `modified_by` for each key the run reads."""
    audit_cols = [
        F.expr(_new_or_stored_expr(_IS_WRITTEN, name))
        for name in ("modified_ts", "modified_by")
    ]
    incoming = compared.where(F.col(CHANGE_TYPE) != NOT_READ)
    return incoming.select(*spec.key_cols, CHANGE_TYPE, *audit_cols)


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    insert_only: Sequence[str] = CREATION_AUDIT_COLUMNS,
    named_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch by key without change detection. Duplicate keys in the batch fail the job.

    Unmatched rows are inserted. Matched rows overwrite the stored row, even with nulls, except for
    `insert_only` columns and columns missing from the batch. Key matching is null-safe. `named_by`
    lists the columns to show in a duplicate key error when the key is a hash.
    """
    if list(key_cols) == [KEY_HASH]:
        join_key = KEY_HASH
    else:
        join_key = _KEY
        key_struct = F.struct(*[F.col(name).alias(name.lower()) for name in key_cols])
        target = target.withColumn(join_key, key_struct)
        batch = batch.withColumn(join_key, key_struct)
    validated = require_unique_keys(batch, [join_key], named_by or key_cols)
    stored = _prefix_stored_columns(append_new_columns(target, batch))
    return _resolve_columns(
        _join_and_classify(validated, stored, join_key, F.lit(True), "full"),
        insert_only,
    )


def align_spec_to_source(
    spec: LoadSpec, source: DataFrame, target: DataFrame | None
) -> LoadSpec:
    """Return `spec` without the target columns that are no longer in the source."""
    missing_cols = find_missing_names(spec.columns, source.columns)
    stored_value_cols = (
        find_missing_names(target.columns, spec.key_cols) if target is not None else []
    )
    if unknown_cols := find_missing_names(missing_cols, stored_value_cols):
        raise ValueError(f"the source lacks {unknown_cols}; it has {source.columns}")
    return spec.without(missing_cols)


def stage_batch(source: DataFrame, spec: LoadSpec, run: Run) -> DataFrame:
    """Hash and deduplicate `source`, then add run metadata as if every row were an insert."""
    return _add_run_metadata(hash_and_deduplicate(source, spec), run)


def hash_and_deduplicate(
    source: DataFrame, spec: LoadSpec, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key and the `per` columns, adding hashes and the source row count.

    Rows are grouped by key hash so that the join with the target can reuse this shuffle.
    """
    keyed = add_key_hash(
        project_columns(source, spec, also=[*spec.order_by, *per]), spec
    )
    return add_data_hash(_deduplicate_by_group(keyed, [KEY_HASH, *per], spec), spec)


def scan_target(
    target: DataFrame, spec: LoadSpec, staged: DataFrame | None = None
) -> DataFrame:
    """Return the target rows with their payload hash, always recomputed from the stored values.

    For an externally created table, the key hash is added before the other technical columns and
    technical timestamps are converted to UTC. Columns that are new in `staged` are added before
    hashing the payload, so a newly tracked column is treated as null.
    """
    if find_missing_names([KEY_HASH], target.columns):
        business_cols = find_missing_names(target.columns, TECHNICAL_COLUMNS)
        technical_cols = find_missing_names(target.columns, business_cols)
        ltz_cols = [
            name
            for name in technical_cols
            if isinstance(get_column_type(target, name), TimestampType)
        ]
        target = target.withColumns(
            {name: to_utc_ntz(F.col(name)) for name in ltz_cols}
        )
        target = add_key_hash(target, spec).select(
            *business_cols, KEY_HASH, *technical_cols
        )
    if staged is not None:
        target = append_new_columns(target, build_initial_state(staged))
    return add_data_hash(target, spec)


def compare(
    staged: DataFrame,
    stored: DataFrame,
    spec: LoadSpec,
    how: str = "full",
    on: str = KEY_HASH,
) -> DataFrame:
    """Join staged and stored rows on the `on` column and label each pair with its `change_type`.

    A "left" join returns only staged keys and needs only the hashes of the stored rows. A "full"
    join carries every stored row with all its columns, so it hashes only the matched rows.
    """
    stored = _prefix_stored_columns(stored)
    stored_hash = _stored(DATA_HASH)
    if how == "full":
        stored_hash = surrogate_key(
            stored, [_STORED_PREFIX + name for name in spec.tracked_cols]
        )
    is_changed = ~F.col(DATA_HASH).eqNullSafe(stored_hash)
    if HAS_INTERMEDIATE_CHANGE in staged.columns:
        # An intermediate change updates the run metadata even if the final values match the
        # stored row, unless that update has already been applied.
        same_job, same_time = (
            F.col(n).eqNullSafe(_stored(n)) for n in ("job_id", "modified_ts")
        )
        is_changed |= F.col(HAS_INTERMEDIATE_CHANGE) & ~(same_job & same_time)
    if spec.newer_only:
        # Ordering columns are tracked, so a newer version always differs; skip comparing payloads.
        stored_version = F.struct(
            *[_stored(name).alias(name) for name in spec.order_by]
        )
        is_changed = F.struct(*spec.order_by) > stored_version
    return _join_and_classify(staged, stored, on, is_changed, how)


def build_initial_state(staged: DataFrame) -> DataFrame:
    """Build the initial table from staged rows by dropping the staging-only columns."""
    df = exclude_columns(staged, [DATA_HASH, N_SOURCE_ROWS])
    return df.drop(HAS_INTERMEDIATE_CHANGE, _SERIALIZED_KEY)


def build_next_state(compared: DataFrame, insert_only: Sequence[str] = ()) -> DataFrame:
    """Return the post-merge state of every compared row."""
    return _resolve_columns(compared, [*CREATION_AUDIT_COLUMNS, *insert_only])


def get_upserted_rows(
    compared: DataFrame, insert_only: Sequence[str] = ()
) -> DataFrame:
    """Return the post-merge state and `change_type` of the inserted and updated rows.

    Only hashes and preserved columns are needed from the stored side, so the join has few columns.
    """
    preserved_cols = [*CREATION_AUDIT_COLUMNS, *insert_only]
    return _resolve_columns(
        compared.where(_IS_WRITTEN), preserved_cols, all_written=True
    )


def change_counts() -> dict[str, Column]:
    """Return aggregate expressions for the source row count and the count of each change type."""
    change_type = F.col(CHANGE_TYPE)
    return {
        "n_source_rows": F.coalesce(F.sum(N_SOURCE_ROWS), F.lit(0)),
        "n_inserted": F.count_if(change_type == INSERT),
        "n_updated": F.count_if(change_type == UPDATE),
        "n_unchanged": F.count_if(change_type == UNCHANGED),
        "n_not_read": F.count_if(change_type == NOT_READ),
    }


def count_changes(compared: DataFrame) -> DataFrame:
    """Aggregate compared rows into a single row of `change_counts`."""
    return compared.agg(*[count.alias(name) for name, count in change_counts().items()])


def load_summary(compared: DataFrame, run: Run) -> DataFrame:
    """Return a one-row dry-run summary with the same metrics that a real run reports on write."""
    return build_run_summary(count_changes(compared), run)


def build_run_summary(counts: DataFrame, run: Run) -> DataFrame:
    """Add the job ID and derived totals to a row of `change_counts`."""
    n_read = F.col("n_inserted") + F.col("n_updated") + F.col("n_unchanged")
    return counts.select(
        F.lit(run.job_id).alias("job_id"),
        "n_source_rows",
        n_read.alias("n_read"),
        "n_inserted",
        "n_updated",
        "n_unchanged",
        "n_not_read",
        (n_read + F.col("n_not_read")).alias("n_rows_after"),
    )


def _stage_by_serialized_key(source: DataFrame, spec: LoadSpec, run: Run) -> DataFrame:
    """Stage rows like `stage_batch`, but group by serialized key and hash after the shuffle."""
    keyed = _with_serialized_key(
        project_columns(source, spec, also=spec.order_by), spec
    )
    return _add_run_metadata(
        add_hashes(_deduplicate_by_group(keyed, [_SERIALIZED_KEY], spec), spec), run
    )


def _with_serialized_key(df: DataFrame, spec: LoadSpec) -> DataFrame:
    return df.withColumn(_SERIALIZED_KEY, serialize_key(df, spec.key_cols))


def _deduplicate_by_group(
    df: DataFrame, group_cols: Sequence[str], spec: LoadSpec
) -> DataFrame:
    count_agg = {N_SOURCE_ROWS: F.count("*")}
    if spec.order_by:
        deduplicated = get_latest_per_key(df, group_cols, spec.order_by, **count_agg)
    else:
        deduplicated = require_unique_keys(
            df, group_cols, named_by=spec.key_cols, **count_agg
        )
    return project_columns(deduplicated, spec, also=[*group_cols, N_SOURCE_ROWS])


def _add_run_metadata(df: DataFrame, run: Run) -> DataFrame:
    run_metadata = run.as_column()
    return stamp_audit_columns(stamp_load_metadata(df, run_metadata), run_metadata)


def _prefix_stored_columns(stored: DataFrame) -> DataFrame:
    return stored.toDF(*[_STORED_PREFIX + name for name in stored.columns])


def _join_and_classify(
    batch: DataFrame, stored: DataFrame, on: str, is_changed: Column, how: str
) -> DataFrame:
    change_type = (
        F.when(F.col(on).isNull(), NOT_READ)
        .when(_stored(on).isNull(), INSERT)
        .when(is_changed, UPDATE)
        .otherwise(UNCHANGED)
    )
    return batch.join(stored, F.col(on) == _stored(on), how).withColumn(
        CHANGE_TYPE, change_type
    )


def _resolve_columns(
    joined: DataFrame, preserved_cols: Sequence[str], all_written: bool = False
) -> DataFrame:
    stored_cols = [
        name.removeprefix(_STORED_PREFIX)
        for name in joined.columns
        if name.startswith(_STORED_PREFIX)
    ]
    cols = find_missing_names(stored_cols, [DATA_HASH, _KEY, _SERIALIZED_KEY])
    stored_only = find_missing_names(cols, joined.columns)
    updatable = find_missing_names(cols, preserved_cols)

    def build_column_expr(name: str) -> str:
        if name in stored_only:
            return f"{identifier(_STORED_PREFIX + name)} AS {identifier(name)}"
        if name in updatable:
            return _new_or_stored_expr("true" if all_written else _IS_WRITTEN, name)
        # Select by change type rather than with `coalesce`, which would overwrite a stored null.
        return _new_or_stored_expr(_IS_INSERTED, name)

    return joined.selectExpr(
        *map(build_column_expr, cols), *([CHANGE_TYPE] if all_written else [])
    )


def _new_or_stored_expr(condition: str, name: str) -> str:
    new_col = identifier(name)
    stored_col = identifier(_STORED_PREFIX + name)
    return f"if({condition}, {new_col}, {stored_col}) AS {new_col}"


def _stored(name: str) -> Column:
    return F.col(_STORED_PREFIX + name)
