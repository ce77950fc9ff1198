"""A warehouse of layered schemas under one root directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablekeep.functions.quoting import identifier, literal, quote_qualified_name
from tablekeep.sources.catalog import Docs
from tablekeep.sources.folders import Folder
from tablekeep.sources.logs import LogTable
from tablekeep.sources.readers import is_path
from tablekeep.sources.tables import DatedTable, Dating, Table

RAW = "raw"
STAGING = "stg"
PERSISTENT = "psa"
WAREHOUSE = "dwh"
MONITORING_SCHEMA = "monitoring"


def layer_name(layer: str, source: str, table: str) -> str:
    """Each source system has one schema per layer, as in `psa_shop.orders`."""
    return f"{layer}_{source}.{table}"


@dataclass(frozen=True)
class Warehouse:
    """Hands out tables by `schema.table` name and creates their schemas when needed.

    root:    the table `a.b` is kept in `<root>/a/b`.
    prefix:  put before each schema's name in the catalog, to keep environments apart.
    buckets: see `Table`.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    buckets: int | None = None

    def table(
        self, name: str, docs: Docs | None = None, initial_source: str | None = None
    ) -> Table:
        """Return a table that each load fully overwrites."""
        return Table(self.spark, *self._place(name), docs, self.buckets, initial_source)

    def dated_table(
        self,
        name: str,
        docs: Docs | None = None,
        initial_source: str | None = None,
        dating: Dating = Dating(),
    ) -> DatedTable:
        """Return a date-partitioned table in which a load rewrites only the affected partitions."""
        return DatedTable(
            self.spark, *self._place(name), docs, adopts=initial_source, dating=dating
        )

    def log(
        self, name: str, docs: Docs | None = None, partition_by: Sequence[str] = ()
    ) -> LogTable:
        """Return an append-only table."""
        return LogTable(self.spark, *self._place(name), docs, partition_by)

    def publish_table(
        self, df: DataFrame, name: str, docs: Docs | None = None
    ) -> Table:
        """Create or overwrite table `name` with `df` as is, applying the descriptions in `docs`."""
        table = self.table(name, docs)
        table.replace(df)
        return table

    def staging_view(self, source: str, name: str, description: str = "") -> str:
        """Create a pass-through view over a raw table or Parquet path and return its name."""
        view, _ = self._place(name)
        if is_path(source):
            relation = (
                f"parquet.{identifier(Folder(self.spark, source).absolute().path)}"
            )
        else:
            relation = quote_qualified_name(source)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} COMMENT {literal(description)} "
            f"WITH SCHEMA EVOLUTION AS SELECT * FROM {relation}"
        )
        return view

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its target tables."""
        return (self._root / "_progress" / stream_name).path

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.root).absolute()

    def _place(self, name: str) -> tuple[str, str]:
        if not re.fullmatch(r"[a-z]\w*\.[a-z]\w*", name, re.ASCII | re.IGNORECASE):
            raise ValueError(f"expected a name of the form schema.table, not {name!r}")
        schema, table = name.lower().split(".")
        folder = self._root / schema
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(self.prefix + schema)} "
            f"LOCATION {literal(folder.path)}"
        )
        return f"{self.prefix}{schema}.{table}", (folder / table).path
