"""Load configuration: column roles (`LoadSpec`) and run metadata (`Run`)."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekeep.functions.times import timestamp_literal

KEY_HASH = "tech_key_hash"
DATA_HASH = "data_hash"
CHANGE_TYPE = "change_type"
MANUAL_JOB_ID = "manual_run"

# Columns that a load appends after the business columns, in table order, with their descriptions.
TECHNICAL_COLUMNS = {
    KEY_HASH: "Hash of the business key; rows are matched on it",
    "loaded_at": "Time of the run that last wrote the row",
    "data_interval_start": "Start of that run's interval, as it was given",
    "data_interval_end": "End of that run's interval, as it was given",
    "job_id": "Id of the run that last wrote the row",
    "created_ts": "Time of the run that inserted the row",
    "created_by": "Actor of the run that inserted the row",
    "modified_ts": "Time of the run that last changed the row",
    "modified_by": "Actor of the run that last changed the row",
}
CREATION_AUDIT_COLUMNS = ("created_ts", "created_by")


@dataclass(frozen=True)
class LoadSpec:
    """The role of each source column in a load. Unlisted source columns are not read.

    key_cols:     the business key, compared with null-safe equality.
    tracked_cols: a change in any of these triggers an update of the existing row.
    carried_cols: written on every insert and update, but excluded from change detection.
    ts_cols:      an incremental run reads the rows where any of these falls in its interval,
                  or the whole source if there are none.
    order_by:     deduplication order. The row with the highest values per key is kept, and nulls
                  sort lowest. If empty, duplicate keys fail the load.
    insert_only:  columns that are never updated, in addition to the creation audit columns.
    newer_only:   ignore a row unless its `order_by` is greater than the existing row's. Otherwise
                  the latest run takes precedence, so that a past interval can be reprocessed.
    source_dates: maps each source date partition column to the `ts_cols` whose greatest value
                  determines it. Used to prune partitions that cannot match the run's interval.
    """

    key_cols: Sequence[str]
    tracked_cols: Sequence[str]
    carried_cols: Sequence[str] = ()
    ts_cols: Sequence[str] = ()
    order_by: Sequence[str] = ()
    insert_only: Sequence[str] = ()
    newer_only: bool = False
    source_dates: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, cols in (vars(self) | dict(self.source_dates)).items():
            if isinstance(cols, str):
                raise TypeError(
                    f"{name} takes a list of column names, not the text {cols!r}"
                )
        if not self.key_cols:
            raise ValueError("a load needs at least one key column")
        names = [name.lower() for name in self.columns]
        if len(set(names)) < len(names):
            raise ValueError(
                f"a column is either key, tracked or carried: {self.columns}"
            )
        if reserved := sorted(
            set(names) & {*TECHNICAL_COLUMNS, DATA_HASH, CHANGE_TYPE}
        ):
            raise ValueError(
                f"the load writes {reserved} itself; rename them in the source"
            )
        if not set(self.insert_only) <= set(self.carried_cols):
            raise ValueError("insert-only columns must be carried columns")
        if self.newer_only and not (
            self.order_by and set(self.order_by) <= set(self.tracked_cols)
        ):
            raise ValueError("newer_only needs an order whose columns are all tracked")

    @property
    def columns(self) -> list[str]:
        """The business columns of the table, in order."""
        return [*self.key_cols, *self.tracked_cols, *self.carried_cols]

    def without(self, cols: Collection[str]) -> LoadSpec:
        """Return a copy of this spec for a source that has dropped `cols`."""
        return replace(
            self,
            tracked_cols=[name for name in self.tracked_cols if name not in cols],
            carried_cols=[name for name in self.carried_cols if name not in cols],
            insert_only=[name for name in self.insert_only if name not in cols],
        )


@dataclass(frozen=True)
class Run:
    """Metadata for a scheduled or manual run: its data interval, who triggered it and when.

    The interval bounds are stored on the rows exactly as given. `run_ts` is in UTC and is fixed
    when the run is created, so all tables and retried tasks in the run use the same timestamp.
    """

    start: str = ""
    end: str = ""
    job_id: str = MANUAL_JOB_ID
    actor: str = "tablekeep"
    run_ts: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is not None:
            object.__setattr__(
                self, "run_ts", self.run_ts.astimezone(UTC).replace(tzinfo=None)
            )

    def as_column(self) -> Column:
        """Return the run metadata as a literal struct column; see `run_struct`."""
        string_fields = (self.start, self.end, self.job_id, self.actor)
        return run_struct(timestamp_literal(self.run_ts), *map(F.lit, string_fields))


def run_struct(
    run_ts: Column, start: Column, end: Column, job_id: Column, actor: Column
) -> Column:
    """Build a run metadata struct from columns, for jobs where the run varies by row."""
    return F.struct(
        run_ts.alias("run_ts"),
        start.alias("start"),
        end.alias("end"),
        F.coalesce(job_id, F.lit(MANUAL_JOB_ID)).alias("job_id"),
        actor.alias("actor"),
    )


def parse_bound(bound: str | date) -> date:
    """The date of an interval bound, which is an ISO date or time. The time of day is ignored."""
    text = str(bound)
    try:
        if re.match(r"\d{4}-\d{2}-\d{2}", text):
            return datetime.fromisoformat(text).date()
    except ValueError:
        pass
    raise ValueError(f"an interval bound must be an ISO date or time, not {bound!r}")
