"""The commit protocol for all tables: write a new folder, add a marker file, update the location.

Plain Parquet has no MERGE, and an overwrite deletes the old data before the new data exists. Every
write therefore goes to a new folder under the table's path and is committed by adding a marker
file. Readers ignore uncommitted folders left by failed runs, so a retry needs no cleanup.
Published files are never modified or deleted. Readers find them through the Spark catalog.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekeep.functions.quoting import quote_qualified_name
from tablekeep.sources.catalog import CatalogEntry, Docs
from tablekeep.sources.folders import Folder

_MARKER_FILE = "_published.json"


@dataclass(frozen=True)
class PublishMarker:
    """Metadata needed to recreate a table's catalog entry in a session where it is missing."""

    schema: StructType
    docs: Docs
    layout: dict[str, Any]


@dataclass
class PublishedFolders:
    """Base class for tables stored as published folders. `docs` overrides stored descriptions."""

    spark: SparkSession
    name: str
    path: str
    docs: Docs | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one published write."""
        return self.last_write() is not None

    def writes(self) -> list[str]:
        """Return the names of the published folders, oldest first."""
        return [marker.split("/")[0] for marker in self.home.find(f"*/{_MARKER_FILE}")]

    def last_write(self, pattern: str = "*=*") -> str | None:
        """Return the name of the latest matching published folder, without checking older ones."""
        newest_first = reversed(self.home.find(pattern))
        return next(
            (name for name in newest_first if (self.home / name).find(_MARKER_FILE)),
            None,
        )

    @property
    def home(self) -> Folder:
        """The table's root directory, which contains all writes."""
        return Folder(self.spark, self.path)

    @property
    def catalog_entry(self) -> CatalogEntry:
        """The table's entry in the Spark catalog."""
        return CatalogEntry(self.spark, self.name, self.path)

    def _by_name(self) -> DataFrame:
        self.spark.catalog.refreshTable(quote_qualified_name(self.name))
        return self.spark.table(quote_qualified_name(self.name))

    def _marker(self, write_id: str) -> PublishMarker:
        metadata = json.loads((self.home / write_id).read_text(_MARKER_FILE))
        docs = self.docs or Docs(**metadata["docs"])
        return PublishMarker(
            StructType.fromJson(metadata["schema"]), docs, metadata["layout"]
        )

    def _mark(
        self,
        folder: Folder,
        previous_write: str | None,
        schema: StructType,
        **layout: Any,
    ) -> None:
        docs = self.docs or (
            self._marker(previous_write).docs if previous_write else Docs()
        )
        descriptions = {"table": docs.table, "columns": dict(docs.columns)}
        metadata = {
            "schema": schema.jsonValue(),
            "docs": descriptions,
            "layout": layout,
        }
        folder.create_text(_MARKER_FILE, json.dumps(metadata))

    def _missing(self) -> FileNotFoundError:
        return FileNotFoundError(f"{self.name} has not been written to {self.path} yet")


def parse_write_number(write_id: str | None) -> int:
    """Parse the 1-based sequence number from `<kind>=<number>-<random>`, or return 0 for None."""
    return int(write_id.split("=")[1].split("-")[0]) if write_id else 0


def next_folder_prefix(kind: str, previous_write: str | None) -> str:
    """Return the folder name prefix for the write after `previous_write`."""
    return f"{kind}={parse_write_number(previous_write) + 1:08d}"
