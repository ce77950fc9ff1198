"""Versioned current-state tables. See `published` for the commit protocol."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekeep.functions.quoting import identifier, literal, quote_qualified_name
from tablekeep.functions.schemas import find_missing_names
from tablekeep.functions.times import day_of
from tablekeep.session import shuffle_partitions
from tablekeep.sources.catalog import NULL_PARTITION
from tablekeep.sources.published import (
    PublishMarker,
    PublishedFolders,
    next_folder_prefix,
)
from tablekeep.sources.readers import estimate_size_bytes, scan_source
from tablekeep.sources.scratch import UniqueFolder
from tablekeep.spec import KEY_HASH

CREATED_DATE = "created_date"
_VERSION = "table_version"


@dataclass
class DraftVersion:
    """The next version of a table, which readers do not see until it is published."""

    folder: UniqueFolder
    follows: str | None
    layout: dict[str, Any]
    schema: StructType = field(default_factory=StructType)


@dataclass
class Table(PublishedFolders):
    """A table in which each version is a full snapshot. Concurrent writers are not supported.

    buckets: number of key hash buckets. Loads bucket the table to avoid shuffling it in the next
             merge. Defaults to the existing count, or initially to `spark.sql.shuffle.partitions`.
    adopts:  name or path of an existing table to read from until the first write.
             It is neither copied nor modified.
    """

    buckets: int | None = None
    adopts: str | None = None

    def exists(self) -> bool:
        """Return whether there is a published version or an adopted table to read."""
        return self.adopts is not None or super().exists()

    def read(self) -> DataFrame:
        """Read the latest published version. Later writes do not affect the returned DataFrame."""
        if version := self.last_write():
            self._register(version)
            return self._by_name()
        if self.adopts is None:
            raise self._missing()
        return scan_source(self.spark, self.adopts)

    def hashed_key(self) -> list[str]:
        """Return the columns used for the stored key hash. Empty unless a load wrote the table."""
        version = self.last_write()
        return self._marker(version).layout["hashed_key"] if version else []

    def replace(self, df: DataFrame, key_cols: Sequence[str] = ()) -> None:
        """Overwrite the table with `df`. Pass `key_cols` if its key hashes are up to date."""
        draft = self.draft(key_cols)
        self.write(draft, self.arranged(draft, df))
        self.publish(draft)

    def replace_derived(self, df: DataFrame, source_version: str | None) -> None:
        """Overwrite the table with `df` and record the source table version it was derived from."""
        draft = self.draft()
        draft.layout["source_write"] = source_version
        self.write(draft, self.arranged(draft, df))
        self.publish(draft)

    def source_write(self) -> str | None:
        """Return the source version if the last write was `replace_derived`. Reads only metadata."""
        version = self.last_write()
        return self._marker(version).layout.get("source_write") if version else None

    def draft(self, key_cols: Sequence[str] = ()) -> DraftVersion:
        """Create a draft of the next version."""
        latest = self.last_write()
        if latest is None:
            self.catalog_entry.require_free()
        layout = {"hashed_key": [name.lower() for name in key_cols]}
        layout |= self._next_layout(latest, is_hashed=bool(key_cols))
        return DraftVersion(
            UniqueFolder(self.home, next_folder_prefix(_VERSION, latest)),
            latest,
            layout,
        )

    def arranged(self, draft: DraftVersion, df: DataFrame) -> DataFrame:
        """Repartition `df` by the draft's buckets, if any, so `write` produces fewer, larger files.

        Spark optimizes away a redundant repartition, so a stored version is not shuffled.
        """
        num_buckets = draft.layout["buckets"]
        return df.repartition(num_buckets, KEY_HASH) if num_buckets else df

    def write(self, draft: DraftVersion, df: DataFrame) -> None:
        """Write `df`, already partitioned by `arranged`, to the draft."""
        draft.schema, num_buckets = df.schema, draft.layout["buckets"]
        if not num_buckets:
            df.write.parquet(draft.folder.path)
            return
        # Spark only supports bucketed writes through the catalog.
        temp_table = quote_qualified_name(f"{self.name}_{draft.folder.name[-12:]}")
        try:
            df.write.bucketBy(num_buckets, KEY_HASH).sortBy(KEY_HASH).saveAsTable(
                temp_table, format="parquet", path=draft.folder.path
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def publish(self, draft: DraftVersion) -> None:
        """Commit a written draft and switch readers to it."""
        self._mark(draft.folder, draft.follows, draft.schema, **draft.layout)
        self._register(draft.folder.name)

    def _next_layout(self, latest: str | None, is_hashed: bool) -> dict[str, Any]:
        if not is_hashed:
            return {"buckets": None}
        num_buckets = self.buckets or (
            latest and self._marker(latest).layout.get("buckets")
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return {
            "buckets": num_buckets or min(shuffle_partitions(self.spark), max_buckets)
        }

    def _readable(
        self, version: str, partition_spec: str | None = None
    ) -> PublishMarker:
        marker = self._marker(version)
        if marker.layout.get("dated_by") != partition_spec:
            raise ValueError(
                f"{self.name} is stored in another layout; a full refresh changes it"
            )
        return marker

    def _register(self, version: str) -> None:
        marker = self._readable(version)
        location = self.home / version
        entry = self.catalog_entry
        num_buckets = marker.layout["buckets"]
        bucketing = f"CLUSTERED BY ({KEY_HASH}) SORTED BY ({KEY_HASH}) INTO {num_buckets} BUCKETS"
        clause = bucketing if num_buckets else ""
        if entry.define(marker.schema, marker.docs, clause, location.path) != version:
            entry.move(location.path)
            entry.mark(version)


@dataclass(frozen=True)
class Dating:
    """Date partition spec: partition column `name` holds the day or month of source column `of`."""

    name: str = CREATED_DATE
    of: str = "created_ts"
    per: Literal["day", "month"] = "day"

    def value(self) -> Column:
        """Return a row's partition date, truncated to the day or month."""
        day = day_of(self.of)
        return (day if self.per == "day" else F.trunc(day, self.per)).alias(self.name)

    def is_among(self, dates: Collection[date | None]) -> Column:
        """Return a predicate that tests whether the partition column is in `dates`."""
        dates_sql = ", ".join(["NULL", *[literal(day) for day in dates if day]])
        return F.expr(
            f"{self.name} IN ({dates_sql}) OR {self.name} IS NULL AND {None in dates}"
        )

    def position_in(self, dates: Sequence[date]) -> Column:
        """Return the 1-based index of the partition date in `dates`, or 0 if null or not found."""
        dates_sql = f"cast(array({', '.join(map(literal, dates))}) AS array<date>)"
        return F.expr(f"int(coalesce(array_position({dates_sql}, {self.name}), 0))")

    def __str__(self) -> str:
        return f"{self.name} per {self.per} of {self.of}"


@dataclass
class DatedTable(Table):
    """A date-partitioned table in which a write overwrites only the affected partitions.

    Partitioned by the date of `created_ts` by default, which never changes for a key. It is not
    bucketed, as that would multiply the file count. The catalog is updated one partition at a time.
    """

    dating: Dating = Dating()

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read all partitions, or only `dates`. Only catalog reads expose the partition column."""
        df = super().read()
        filtered_df = df if dates is None else df.where(self.dating.is_among(dates))
        return filtered_df.drop(self.dating.name)

    def dates_of(self, df: DataFrame) -> dict[date | None, int]:
        """Count rows per partition date. Dates have low cardinality, so collecting is safe."""
        return dict(df.groupBy(self.dating.value()).count().collect())

    def stored_bytes(self, dates: Collection[date | None]) -> dict[date | None, int]:
        """Return the size in bytes of each partition in `dates`."""
        df = super().read()
        return {
            day: estimate_size_bytes(df.where(self.dating.is_among([day])))
            for day in dates
        }

    def dates_written_after(self, version: str | None) -> set[date | None] | None:
        """The dates that have changed since one of the `writes`, or None if all may have."""
        latest = self.last_write()
        if not version or self._marker(latest).layout["whole_in"] > version:
            return None
        self._register(latest)
        changed_partitions = self._partitions_after(version)
        if self.catalog_entry.partitions() <= changed_partitions.keys():
            return None
        values = (partition.split("=")[1] for partition in changed_partitions)
        return {
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def with_dates(self, df: DataFrame) -> DataFrame:
        """Add the date partition column to `df`."""
        if not find_missing_names([self.dating.name], df.columns):
            raise ValueError(
                f"{self.name} derives {self.dating.name} itself; rename that column"
            )
        return df.select("*", self.dating.value())

    def arranged(self, draft: DraftVersion, df: DataFrame) -> DataFrame:
        """Rebalance `df` so small partitions get one file and large ones are split across tasks."""
        return self._rebalanced(df).drop(self.dating.name)

    def write(self, draft: DraftVersion, df: DataFrame) -> None:
        """Write a full snapshot, already rebalanced by `arranged`, to the draft."""
        self._write_dated(draft, self.with_dates(df))

    def replace_dates(self, df: DataFrame, dates: Collection[date | None]) -> None:
        """Overwrite the partitions for `dates` with `df`, leaving all others untouched."""
        self.replace_dates_as_arranged(self._rebalanced(df), dates)

    def replace_dates_as_arranged(
        self, df: DataFrame, dates: Collection[date | None]
    ) -> None:
        """Like `replace_dates` without the shuffle. Expects `with_dates` output clustered by date."""
        draft = self.draft(self.hashed_key())
        self._write_dated(draft, df)
        target_partitions = {
            f"{self.dating.name}={day or NULL_PARTITION}" for day in dates
        }
        for empty_partition in target_partitions.difference(draft.folder.find("*=*")):
            (draft.folder / empty_partition).create_text("_empty", "")
        draft.layout["whole_in"] = self._marker(draft.follows).layout["whole_in"]
        self.publish(draft)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return self.with_dates(df).hint("rebalance", self.dating.name)

    def _write_dated(self, draft: DraftVersion, df: DataFrame) -> None:
        # Use zstd: key hashes are about half of the bytes, and Snappy cannot compress hex digits.
        df.write.partitionBy(self.dating.name).parquet(
            draft.folder.path, compression="zstd"
        )
        draft.schema = df.drop(self.dating.name).schema
        draft.layout["whole_in"] = draft.folder.name

    def _next_layout(self, latest: str | None, is_hashed: bool) -> dict[str, Any]:
        return {"dated_by": str(self.dating)}

    def _partitions_after(self, version: str) -> dict[str, str]:
        later_versions = [
            name for name in self.home.find(f"{_VERSION}=*") if name > version
        ]
        return self._partitions_in(
            [name for name in later_versions if self.last_write(name)]
        )

    def _partitions_in(self, versions: Sequence[str]) -> dict[str, str]:
        folders = [self.home / version for version in versions]
        return {
            name: (folder / name).path
            for folder in folders
            for name in folder.find("*=*")
        }

    def _register(self, version: str) -> None:
        marker = self._readable(version, str(self.dating))
        entry = self.catalog_entry
        schema = marker.schema.add(self.dating.name, "date")
        base_version = marker.layout["whole_in"]
        catalog_version = entry.define(
            schema, marker.docs, f"PARTITIONED BY ({identifier(self.dating.name)})"
        )
        if catalog_version != version:
            replace_all = catalog_version < base_version
            partitions = self._partitions_in([base_version] if replace_all else [])
            entry.set_partitions(
                partitions | self._partitions_after(max(catalog_version, base_version)),
                replace_all,
            )
            entry.mark(version)
