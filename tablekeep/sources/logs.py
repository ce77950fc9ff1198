"""Append-only tables for results, quarantined rows and raw ingested data."""

import hashlib
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType, StructType

from tablekeep.functions.quoting import identifier, literal
from tablekeep.functions.schemas import get_added_fields, get_column_type
from tablekeep.sources.published import (
    PublishedFolders,
    next_folder_prefix,
    parse_write_number,
)
from tablekeep.sources.scratch import UniqueFolder, observed

ENTRY = "log_entry"
_REGISTRATION_LOCK = threading.Lock()
_MAX_RANGES = 64


@dataclass
class LogTable(PublishedFolders):
    """An append-only table with atomic, idempotent appends, each stored in its own folder.

    Runs may `append` concurrently, and an append may add new columns. Within an append, rows
    are partitioned by `partition_by`, which is fixed by the first append.
    """

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return all appended rows."""
        return self.read_entries().drop(ENTRY)

    def read_entries(self) -> DataFrame:
        """Return all rows with their `log_entry`, a string that sorts in append order."""
        if not self.exists():
            raise self._missing()
        columns = self._register().names
        return self._by_name().select(*map(identifier, columns), ENTRY)

    def entry(self, entry_id: str) -> DataFrame | None:
        """Return the rows appended under `entry_id`, or None if there is no such entry."""
        write_id = self.last_write(f"*-{_hash_entry_id(entry_id)}-*")
        return self._read_write(write_id) if write_id else None

    def append(self, df: DataFrame, entry_id: str) -> DataFrame:
        """Append `df` unless `entry_id` already exists, and return the entry's stored rows."""
        write_id = self.last_write(f"*-{_hash_entry_id(entry_id)}-*")
        if write_id is None:
            folder, schema = self._write(df, _hash_entry_id(entry_id))
            self._publish(folder, schema)
            write_id = folder.name
        self._register()
        return self._read_write(write_id)

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> int:
        """Append the rows whose key is not stored yet, and return the number appended.

        `df` must have one row per key. It is deduplicated against the table itself, so duplicates
        are detected however late they arrive, unless another run is still appending the same key.
        """
        is_first_write = not self.exists()
        if not is_first_write:
            stored_keys_df = prune_by_value_ranges(df, self.read(), key_cols[0]).select(
                F.struct(*key_cols).alias("_seen")
            )
            df = df.join(
                stored_keys_df, F.struct(*key_cols) == F.col("_seen"), "left_anti"
            )
        df, observation = observed(df, n_rows=F.count("*"))
        folder, schema = self._write(df, "unseen")
        n_rows = observation.get["n_rows"]
        if n_rows or is_first_write:
            self._publish(folder, schema)
            self._register()
        else:
            folder.remove()
        return n_rows

    def _read_write(self, write_id: str) -> DataFrame:
        schema = self._marker(write_id).schema
        df = self.spark.read.schema(schema).parquet((self.home / write_id).path)
        return df.select(*map(identifier, schema.names))

    def _write(self, df: DataFrame, label: str) -> tuple[UniqueFolder, StructType]:
        latest_write = self.last_write()
        if latest_write is None:
            self.catalog_entry.require_free()
        schema = _merge_schemas(self._columns(latest_write), df.schema)
        partition_by = self._partitioning(latest_write)
        folder = UniqueFolder(
            self.home, f"{next_folder_prefix(ENTRY, latest_write)}-{label}"
        )
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(folder.path)
        return folder, schema

    def _publish(self, folder: UniqueFolder, schema: StructType) -> None:
        latest_write = self.last_write()
        self._mark(
            folder, latest_write, schema, partition_by=self._partitioning(latest_write)
        )

    def _partitioning(self, latest_write: str | None) -> list[str]:
        return (
            self._marker(latest_write).layout["partition_by"]
            if latest_write
            else list(self.partition_by)
        )

    def _columns(self, latest_write: str | None) -> StructType:
        """Merge the schemas of all published writes that share the latest sequence number.

        Each write's schema includes the columns of earlier writes, but not of concurrent ones.
        """
        schema = StructType()
        for write_id in self.home.find(
            f"{ENTRY}={parse_write_number(latest_write):08d}-*"
        ):
            if self.last_write(write_id):
                schema = _merge_schemas(schema, self._marker(write_id).schema)
        return schema

    def _register(self) -> StructType:
        """Register missing log entries as catalog partitions, and return the log's schema."""
        catalog_entry = self.catalog_entry
        with _REGISTRATION_LOCK:
            latest_write = self.last_write()
            data_schema = self._columns(latest_write)
            partition_by = self._partitioning(latest_write)
            layout = (
                f"PARTITIONED BY ({', '.join(map(identifier, [ENTRY, *partition_by]))})"
            )
            table_schema = StructType([*data_schema]).add(ENTRY, "string")
            catalog_state = catalog_entry.define(
                table_schema, self._marker(latest_write).docs, layout
            )
            if catalog_state != _describe_log_state(self.home.find(f"{ENTRY}=*")):
                writes = self.writes()
                n_registered = int(catalog_state.partition(" ")[0] or 0)
                pending_writes = (
                    writes[n_registered:]
                    if catalog_state == _describe_log_state(writes[:n_registered])
                    else writes
                )
                partition_glob = "/*=*" * len(partition_by)
                partitions = [
                    name
                    for write_id in pending_writes
                    for name in self.home.find(write_id + partition_glob)
                ]
                catalog_entry.add_partitions(
                    {name: (self.home / name).path for name in partitions}
                )
                catalog_entry.mark(_describe_log_state(writes))
        return data_schema


def prune_by_value_ranges(
    incoming_df: DataFrame, stored_df: DataFrame, col: str
) -> DataFrame:
    """Filter `stored_df` to a few narrow ranges that cover all incoming values of `col`.

    The range predicates are pushed down to the scan. For increasing ids and dated file names this
    skips nearly all stored files, and a late-arriving row adds only a narrow range of its own.
    """
    for bucket_expr in _coarsening_bucket_exprs(
        F.col(col), get_column_type(incoming_df, col)
    ):
        ranges_df = (
            incoming_df.dropna(subset=col)
            .groupBy(bucket_expr.alias("_block"))
            .agg(F.min(col), F.max(col))
        )
        ranges = ranges_df.limit(_MAX_RANGES + 1).collect()
        if len(ranges) <= _MAX_RANGES:
            predicates = [
                f"BETWEEN {literal(low)} AND {literal(high)}" for _, low, high in ranges
            ]
            return stored_df.where(
                " OR ".join(f"{identifier(col)} {p}" for p in ["IS NULL", *predicates])
            )
    return stored_df


def _coarsening_bucket_exprs(value: Column, dtype: DataType) -> list[Column]:
    match dtype:
        case IntegralType():
            return [F.shiftright(value.cast("long"), bits) for bits in range(12, 64, 6)]
        case StringType():
            return [
                value,
                *[F.substring(value, 1, length) for length in (32, 24, 16, 8, 0)],
            ]
        case DateType():
            return [value, F.trunc(value, "month"), F.year(value)]
    return []


def _hash_entry_id(entry_id: str) -> str:
    return hashlib.sha256(entry_id.encode()).hexdigest()[:24]


def _describe_log_state(writes: Sequence[str]) -> str:
    return f"{len(writes)} up to {max(writes, default='')}"


def _merge_schemas(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    return StructType(
        [*stored_schema, *get_added_fields(stored_schema, incoming_schema)]
    )
