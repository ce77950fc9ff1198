"""Initial, incremental and full-refresh loads of a single table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.functions.hashing import to_comparable
from tablekeep.functions.quoting import identifier
from tablekeep.functions.schemas import find_missing_names
from tablekeep.operators import merge
from tablekeep.operators.columns import add_key_hash, append_new_columns
from tablekeep.operators.joins import fits_broadcast, prefilter_by_key_bitmap
from tablekeep.plans.records import record
from tablekeep.session import estimate_partitions
from tablekeep.sources.logs import LogTable
from tablekeep.sources.readers import Source, estimate_size_bytes, scan_source
from tablekeep.sources.scratch import CheckpointScope, observed, temporarily
from tablekeep.sources.tables import DatedTable, Dating, Table
from tablekeep.spec import (
    CHANGE_TYPE,
    CREATION_AUDIT_COLUMNS,
    DATA_HASH,
    KEY_HASH,
    TECHNICAL_COLUMNS,
    LoadSpec,
    Run,
)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load. `n_source_rows` is the count before deduplication by key."""

    n_source_rows: int
    n_inserted: int
    n_updated: int
    n_unchanged: int
    n_not_read: int

    @property
    def n_written(self) -> int:
        return self.n_inserted + self.n_updated

    def summary(self, spark: SparkSession, run: Run) -> DataFrame:
        """Return the counts as a single run log row."""
        counts = [F.lit(n).cast("long").alias(name) for name, n in asdict(self).items()]
        return merge.build_run_summary(spark.range(0, 1, 1, 1).select(*counts), run)


@dataclass(frozen=True)
class Delta:
    """The rows a run writes, in the target schema plus a `change_type` column."""

    rows: DataFrame
    counts: LoadCounts


def load_table(
    source: Source,
    target: Table,
    spec: LoadSpec,
    run: Run,
    *,
    full_refresh: bool = False,
    run_log: LogTable | None = None,
) -> LoadCounts:
    """Load `source` (a DataFrame, table name or Parquet path) into `target`.

    If the target is missing or `full_refresh` is set, load the entire source as new rows.
    Otherwise, merge the run interval into the existing rows. Readers see the previous table version
    until the new one is complete, and a run without changes skips the table write.
    """
    source_df = scan_source(target.spark, source, spec.columns)
    if target.exists() and not full_refresh:
        source_df = merge.filter_incremental_source(source_df, spec, run)
    counts = stage_and_write(
        source_df, partial(merge.stage_batch, run=run), target, spec, full_refresh
    )
    if run_log is not None:
        record(run_log, counts.summary(target.spark, run), target.name, run)
    return counts


def load_batch(batch_df: DataFrame, target: Table, spec: LoadSpec, run: Run) -> None:
    """Like `load_table`, but skip the counts, which cost a full scan of a date-partitioned table.

    `batch_df` must yield the same keys on every read, as a streaming micro-batch does. This avoids
    materializing it and lets the comparison reuse the deduplication shuffle.
    """
    if isinstance(target, DatedTable) and target.exists():
        before = read_with_key_hashes(target, spec)
        spec = merge.align_spec_to_source(spec, batch_df, before)
        with _materialize_delta(
            merge.classify_batch(batch_df, before, spec, run), spec
        ) as delta:
            _apply_delta_if_changed(delta, before, target, spec)
    elif isinstance(target, DatedTable) and target.dating.of in CREATION_AUDIT_COLUMNS:
        # All rows are created by the same run, so they are already clustered by date.
        draft = target.draft(spec.key_cols)
        target.write(draft, merge.build_initial_batch(batch_df, spec, run))
        target.publish(draft)
    else:
        load_table(batch_df, target, spec, run)


def import_table(source: Source, target: Table, spec: LoadSpec) -> None:
    """Copy an externally loaded table into `target`'s layout, preserving its audit columns."""
    imported_df = merge.scan_target(
        scan_source(target.spark, source).drop(KEY_HASH), spec
    )
    target.replace(imported_df.drop(DATA_HASH), spec.key_cols)


def upsert_table(
    batch_df: DataFrame,
    target: Table,
    key_cols: Sequence[str],
    insert_only: Sequence[str] = CREATION_AUDIT_COLUMNS,
    deleted_col: str | None = None,
) -> None:
    """Upsert a batch into `target` with `merge.merge_upsert`, preserving key hashes and bucketing.

    Keys whose batch row has `deleted_col` set to true are deleted.
    """
    spec = LoadSpec(key_cols, tracked_cols=())
    draft = target.draft(key_cols)
    target_df = read_with_key_hashes(target, spec)
    batch_df = add_key_hash(batch_df, spec)
    upsert = partial(merge.merge_upsert, insert_only=insert_only, named_by=key_cols)
    if isinstance(target, DatedTable):
        merged_df = target.arranged(draft, upsert(target_df, batch_df, [KEY_HASH]))
    else:
        merged_df = upsert(
            target.arranged(draft, target_df),
            target.arranged(draft, batch_df),
            [KEY_HASH],
        )
    if deleted_col:
        merged_df = merged_df.where(~F.col(deleted_col).eqNullSafe(True)).drop(
            deleted_col
        )
    target.write(draft, merged_df)
    target.publish(draft)


def stage_and_write(
    source_df: DataFrame,
    stage: Callable[[DataFrame, LoadSpec], DataFrame],
    target: Table,
    spec: LoadSpec,
    full_refresh: bool = False,
) -> LoadCounts:
    """Merge `stage(source_df, spec)` into `target` using the cheapest strategy for its layout."""
    if full_refresh or not target.exists():
        return _write_initial_load(
            stage(source_df, merge.align_spec_to_source(spec, source_df, None)),
            target,
            spec,
        )
    before = read_with_key_hashes(target, spec)
    spec = merge.align_spec_to_source(spec, source_df, before)
    if not isinstance(target, DatedTable):
        return _merge_full_table(stage(source_df, spec), before, target, spec)
    n_target_rows = before.count()
    return _with_unread_count(
        _merge_date_partitions(stage(source_df, spec), before, target, spec),
        n_target_rows,
    )


@contextmanager
def find_delta(
    source: Source, target: Table, spec: LoadSpec, run: Run
) -> Iterator[Delta]:
    """Yield the delta that `load_table` would write. It is valid only inside the `with` block."""
    source_df = scan_source(target.spark, source, spec.columns)
    if target.exists():
        source_df = merge.filter_incremental_source(source_df, spec, run)
        before = read_with_key_hashes(target, spec)
    else:
        before = merge.full_load(
            source_df, merge.align_spec_to_source(spec, source_df, None), run
        ).limit(0)
    spec = merge.align_spec_to_source(spec, source_df, before)
    with _compute_delta(
        merge.stage_batch(source_df, spec, run), before, target, spec
    ) as delta:
        yield Delta(delta.rows, _with_unread_count(delta.counts, before.count()))


def apply_delta(changes_df: DataFrame, target: Table, spec: LoadSpec) -> None:
    """Upsert full rows by key, and delete those whose `change_type` is 'delete'.

    In a date-partitioned table, a change must be in the same partition as the row it replaces.
    Tasks are sized from file sizes, so a large `changes_df` should be file-backed, as in a `Delta`.
    """
    is_deleted = F.col(CHANGE_TYPE) == merge.DELETE
    upserts_df = changes_df.where(~is_deleted).drop(CHANGE_TYPE)
    if not target.exists():
        target.replace(upserts_df, spec.key_cols)
    elif isinstance(target, DatedTable):
        dates = target.dates_of(changes_df)
        target_df = append_new_columns(target.read(dates), upserts_df)
        if fits_broadcast(changes_df):
            unchanged_df = target_df.join(
                changes_df.select(KEY_HASH), KEY_HASH, "left_anti"
            )
            target.replace_dates(upserts_df.unionByName(unchanged_df), dates)
        else:
            merged_df = _merge_and_cluster_by_date(
                target_df, changes_df, target, spec, dates
            )
            target.replace_dates_as_arranged(merged_df, dates)
    else:
        batch_df = changes_df.withColumn("_is_deleted", is_deleted).drop(CHANGE_TYPE)
        upsert_table(
            batch_df, target, spec.key_cols, insert_only=(), deleted_col="_is_deleted"
        )


def read_with_key_hashes(target: Table, spec: LoadSpec) -> DataFrame:
    """Read `target` with valid key hashes, backfilling them once if it is date-partitioned."""
    hashed_key = target.hashed_key()
    key_only_spec = LoadSpec(spec.key_cols, tracked_cols=())
    if hashed_key and hashed_key != [name.lower() for name in spec.key_cols]:
        raise ValueError(
            f"{target.name} is keyed by {hashed_key}; a full refresh changes that"
        )
    if not hashed_key:
        if not isinstance(target, DatedTable):
            return merge.scan_target(target.read().drop(KEY_HASH), key_only_spec).drop(
                DATA_HASH
            )
        import_table(target.read(), target, key_only_spec)
    return target.read()


def _write_initial_load(staged: DataFrame, target: Table, spec: LoadSpec) -> LoadCounts:
    draft = target.draft(spec.key_cols)
    inserts_df = target.arranged(draft, staged).withColumn(
        CHANGE_TYPE, F.lit(merge.INSERT)
    )
    inserts_df, observation = observed(inserts_df, **merge.change_counts())
    target.write(draft, merge.build_initial_state(inserts_df.drop(CHANGE_TYPE)))
    target.publish(draft)
    return LoadCounts(**observation.get)


def _merge_full_table(
    staged: DataFrame, before: DataFrame, target: Table, spec: LoadSpec
) -> LoadCounts:
    """Check for any change, usually scanning only one bucket, then join and write per bucket."""
    draft = target.draft(spec.key_cols)
    target_df = target.arranged(draft, merge.scan_target(before, spec, staged))
    batch_df = target.arranged(draft, staged).persist()
    try:
        compared = merge.compare(batch_df, target_df, spec)
        if not find_missing_names(target_df.columns, [*before.columns, DATA_HASH]):
            classified_df = merge.compare(batch_df, target_df, spec, "left")
            if classified_df.where(F.col(CHANGE_TYPE) != merge.UNCHANGED).isEmpty():
                return _count_unchanged_load(batch_df, before)
        compared, observation = observed(compared, **merge.change_counts())
        target.write(draft, merge.build_next_state(compared, spec.insert_only))
    finally:
        batch_df.unpersist()
    target.publish(draft)
    return LoadCounts(**observation.get)


def _count_unchanged_load(batch_df: DataFrame, before: DataFrame) -> LoadCounts:
    unchanged_df = batch_df.withColumn(CHANGE_TYPE, F.lit(merge.UNCHANGED))
    counts = LoadCounts(**merge.count_changes(unchanged_df).first().asDict())
    return _with_unread_count(counts, before.count())


def _merge_date_partitions(
    staged: DataFrame, before: DataFrame, target: Table, spec: LoadSpec
) -> LoadCounts:
    """Compute the delta and rewrite the affected date partitions. Counts cover only staged keys."""
    with _compute_delta(staged, before, target, spec) as delta:
        _apply_delta_if_changed(delta, before, target, spec)
        return delta.counts


def _apply_delta_if_changed(
    delta: Delta, before: DataFrame, target: Table, spec: LoadSpec
) -> None:
    if delta.counts.n_written or find_missing_names(
        delta.rows.columns, [*before.columns, CHANGE_TYPE]
    ):
        apply_delta(delta.rows, target, spec)


def _merge_and_cluster_by_date(
    target_df: DataFrame,
    changes_df: DataFrame,
    target: DatedTable,
    spec: LoadSpec,
    n_changes_by_date: Mapping[date | None, int],
) -> DataFrame:
    """Apply `changes_df` to `target_df` in a single shuffle that also clusters the rows by date.

    Key hashes do not compress, so they are dropped before the shuffle and recomputed afterwards.
    Audit columns are packed into one struct, which is identical across a run's rows and compresses
    well. The output is sorted by key, which reduces the size of its files and of the next shuffle.
    """
    existing_df = target_df.withColumns(
        {CHANGE_TYPE: F.lit(merge.NOT_READ), "_is_change": F.lit(False)}
    )
    combined_df = target.with_dates(
        changes_df.withColumn("_is_change", F.lit(True)).unionByName(existing_df)
    )
    data_cols = find_missing_names(
        combined_df.columns, [*TECHNICAL_COLUMNS, CHANGE_TYPE, "_is_change"]
    )
    audit_struct = F.struct(
        *find_missing_names(combined_df.columns, [*data_cols, KEY_HASH])
    )
    packed_df = combined_df.select(
        *map(identifier, data_cols), audit_struct.alias("_stamps")
    )
    key_exprs = [to_comparable(combined_df, name) for name in spec.key_cols]
    repartitioned_df = _repartition_by_date_size(
        packed_df,
        target.dating,
        key_exprs,
        _estimate_bytes_per_date(changes_df, target, n_changes_by_date),
    )
    key_window = Window.partitionBy(target.dating.name, *key_exprs, KEY_HASH, "_task")
    return (
        add_key_hash(repartitioned_df.select("*", "_stamps.*").drop("_stamps"), spec)
        .withColumn(
            "_prevails", F.col("_is_change") == F.max("_is_change").over(key_window)
        )
        .where(F.col("_prevails") & (F.col(CHANGE_TYPE) != merge.DELETE))
        .select(
            *map(identifier, find_missing_names(changes_df.columns, [CHANGE_TYPE])),
            target.dating.name,
        )
    )


def _estimate_bytes_per_date(
    changes_df: DataFrame,
    target: DatedTable,
    n_changes_by_date: Mapping[date | None, int],
) -> dict[date | None, int]:
    """Estimate the combined size of existing rows and changes for each affected date partition."""
    stored_bytes = target.stored_bytes(n_changes_by_date)
    change_bytes = estimate_size_bytes(changes_df)
    total_changes = sum(n_changes_by_date.values())
    return {
        day: stored_bytes[day] + change_bytes * n // total_changes
        for day, n in n_changes_by_date.items()
    }


def _repartition_by_date_size(
    df: DataFrame,
    partitioning: Dating,
    key_exprs: Sequence[Column],
    bytes_by_date: Mapping[date | None, int],
) -> DataFrame:
    """Repartition `df` by `_task` so that large dates span many tasks and small dates share one.

    Dates get consecutive ranges proportional to their size, and the key hash sets a row's offset
    within its date's range. `repartitionByRange` would need an extra scan to find these ranges.
    """
    days = sorted(day for day in bytes_by_date if day)
    total_bytes = sum(bytes_by_date.values()) or 1
    n_tasks = estimate_partitions(df.sparkSession, total_bytes)
    date_index = partitioning.position_in(days)
    range_widths = [
        n_tasks * bytes_by_date.get(day, 0) / total_bytes for day in (None, *days)
    ]
    range_starts = list(accumulate(range_widths, initial=0.0))
    hash_fraction = F.xxhash64(*key_exprs) / 2.0**64 + 0.5
    partition_id = (
        F.lit(range_starts)[date_index]
        + hash_fraction * F.lit(range_widths)[date_index]
    ).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(n_tasks, "_task")


@contextmanager
def _compute_delta(
    staged: DataFrame, before: DataFrame, target: Table, spec: LoadSpec
) -> Iterator[Delta]:
    """Yield the delta between the staged rows and the target.

    For a date-partitioned table, only the key hashes are fully scanned; the other columns are read
    only from partitions with matching keys.
    """
    with temporarily(staged) as batch_df:
        candidates_df = prefilter_by_key_bitmap(before, batch_df, [KEY_HASH])
        if isinstance(target, DatedTable) and target.exists():
            dates = target.dates_of(
                candidates_df.join(batch_df.select(KEY_HASH), KEY_HASH, "left_semi")
            )
            candidates_df = prefilter_by_key_bitmap(
                target.read(dates), batch_df, [KEY_HASH]
            )
        compared = merge.compare(
            batch_df, merge.scan_target(candidates_df, spec, batch_df), spec, "left"
        )
        with _materialize_delta(compared, spec) as delta:
            yield delta


@contextmanager
def _materialize_delta(compared: DataFrame, spec: LoadSpec) -> Iterator[Delta]:
    compared, observation = observed(compared, **merge.change_counts())
    with CheckpointScope() as checkpoints:
        changes_df = checkpoints.write(
            merge.get_upserted_rows(compared, spec.insert_only)
        )
        yield Delta(changes_df, LoadCounts(**observation.get))


def _with_unread_count(counts: LoadCounts, n_target_rows: int) -> LoadCounts:
    return replace(
        counts, n_not_read=n_target_rows - counts.n_updated - counts.n_unchanged
    )
