"""Spark catalog entries, which expose tables by name along with their descriptions.

All entries are external tables, so altering or dropping one never modifies a data file.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tablekeep.functions.quoting import identifier, literal, quote_qualified_name
from tablekeep.sources.folders import Folder
from tablekeep.sources.scratch import is_scratch
from tablekeep.spec import TECHNICAL_COLUMNS

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFINITION_PROPERTY = "tablekeep.definition"
_STORAGE_PROPERTY = "tablekeep.storage"
_TRIAL_PROPERTY = "tablekeep.trial"
_CURRENT_WRITE_PROPERTY = "tablekeep.shows"


@dataclass(frozen=True)
class Docs:
    """Table and column descriptions. Technical columns added by loads have default descriptions."""

    table: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)

    def described(self, schema: StructType) -> StructType:
        """Return a nullable copy of `schema` with the descriptions as column comments."""
        descriptions = dict(TECHNICAL_COLUMNS) if "loaded_at" in schema.names else {}
        descriptions.update(
            (name.lower(), comment) for name, comment in self.columns.items()
        )
        fields = []
        for column in schema:
            comment = descriptions.get(column.name.lower())
            metadata = {"comment": comment} if comment else {}
            fields.append(StructField(column.name, column.dataType, metadata=metadata))
        return StructType(fields).toNullable()


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry for the table stored at `home`. Tracks which write it points to."""

    spark: SparkSession
    name: str
    home: str

    def define(
        self, schema: StructType, docs: Docs, layout: str, location: str = ""
    ) -> str:
        """Create or update the entry, and return the write that was last passed to `mark`.

        New columns and comments are applied in place, so the table stays available to readers
        and keeps its grants. The entry is recreated only if its root directory or layout changes,
        or if a full refresh drops, reorders or retypes a column, which ALTER TABLE does not
        support for Parquet tables.
        """
        schema = docs.described(schema)
        properties = self._own_properties()
        definition = (
            f"({schema.toDDL()}) USING parquet {layout} COMMENT {literal(docs.table)}"
        )
        definition_hash = _digest(definition)
        storage_hash = _digest(f"{layout} {self.home}")
        if properties.get(_STORAGE_PROPERTY) == storage_hash:
            if properties[_DEFINITION_PROPERTY] == definition_hash:
                return properties.get(_CURRENT_WRITE_PROPERTY, "")
            if self._alter_columns(schema, layout):
                self._alter(
                    f"SET {_tblproperties_clause({'comment': docs.table, _DEFINITION_PROPERTY: definition_hash})}"
                )
                return properties.get(_CURRENT_WRITE_PROPERTY, "")
        if properties:
            self.spark.sql(f"DROP TABLE IF EXISTS {quote_qualified_name(self.name)}")
        new_properties = {
            _DEFINITION_PROPERTY: definition_hash,
            _STORAGE_PROPERTY: storage_hash,
            _TRIAL_PROPERTY: str(self._is_trial()),
        }
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_qualified_name(self.name)} {definition} "
            f"LOCATION {literal(location or self.home)} {_tblproperties_clause(new_properties)}"
        )
        return ""

    def mark(self, write_id: str) -> None:
        """Record in the table properties that the entry is up to date with `write_id`."""
        self._alter(f"SET {_tblproperties_clause({_CURRENT_WRITE_PROPERTY: write_id})}")

    def move(self, location: str) -> None:
        """Atomically point the table at a new location."""
        self._alter(f"SET LOCATION {literal(location)}")

    def partitions(self) -> set[str]:
        """Return the names of the registered partitions."""
        rows = self.spark.sql(
            f"SHOW PARTITIONS {quote_qualified_name(self.name)}"
        ).collect()
        return {row[0] for row in rows}

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Register any missing partitions. Names are Hive-style paths such as `a=1/b=2`."""
        clauses = [
            f"{_partition_clause(name)} LOCATION {literal(path)}"
            for name, path in locations.items()
        ]
        if clauses:
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def set_partitions(self, locations: Mapping[str, str], drop_others: bool) -> None:
        """Point partitions at the given locations, one at a time rather than atomically."""
        existing = self.partitions()
        for name in existing & locations.keys():
            self._alter(
                f"{_partition_clause(name)} SET LOCATION {literal(locations[name])}"
            )
        if drop_others and (stale := existing - locations.keys()):
            self._alter(f"DROP {', '.join(map(_partition_clause, stale))}")
        self.add_partitions(
            {name: locations[name] for name in locations.keys() - existing}
        )

    def require_free(self) -> None:
        """Raise ValueError if the name belongs to a table that this entry may not replace."""
        self._own_properties()

    def is_free(self) -> bool:
        """Whether the name is unused or may be taken. A trial never takes a lasting table's."""
        return self._objection(self._stored_properties()) is None

    def _alter_columns(self, schema: StructType, layout: str) -> bool:
        """Add columns and update comments to match `schema`; return False if that is not enough."""

        def get_column_signatures(columns: StructType) -> list[str]:
            partitioning = layout if layout.startswith("PARTITIONED") else ""
            return [
                c.simpleString()
                for c in columns
                if identifier(c.name) not in partitioning
            ]

        stored_schema = self.spark.table(quote_qualified_name(self.name)).schema
        if get_column_signatures(schema)[
            : len(get_column_signatures(stored_schema))
        ] != get_column_signatures(stored_schema):
            return False
        if new_columns := [
            column for column in schema if column.name not in stored_schema.names
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_columns).toDDL()})")
        for column in stored_schema:
            comment = schema[column.name].metadata.get("comment", "")
            if comment != column.metadata.get("comment", ""):
                self._alter(
                    f"ALTER COLUMN {identifier(column.name)} COMMENT {literal(comment)}"
                )
        return True

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {quote_qualified_name(self.name)} {clause}")

    def _stored_properties(self) -> dict[str, str] | None:
        if not self.spark.catalog.tableExists(quote_qualified_name(self.name)):
            return None
        details_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_qualified_name(self.name)} AS JSON"
        )
        return json.loads(details_df.first()[0]).get("table_properties", {})

    def _own_properties(self) -> dict[str, str]:
        properties = self._stored_properties()
        if conflict := self._objection(properties):
            raise ValueError(f"{self.name} already names {conflict}")
        return properties or {}

    def _objection(self, properties: Mapping[str, str] | None) -> str | None:
        if properties is None:
            return None
        if _DEFINITION_PROPERTY not in properties:
            return "a table that this library did not create"
        if properties.get(_TRIAL_PROPERTY) != str(True) and self._is_trial():
            return "a lasting table, which a trial cannot replace"
        return None

    def _is_trial(self) -> bool:
        return is_scratch(Folder(self.spark, self.home))


def _digest(text: str) -> str:
    """Hash a property value for comparison, because Spark redacts values that look like secrets."""
    return hashlib.sha256(text.encode()).hexdigest()


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    pairs = [f"{literal(key)} = {literal(value)}" for key, value in properties.items()]
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _partition_clause(name: str) -> str:
    parts = [part.split("=") for part in name.split("/")]
    values = [
        f"{identifier(column)} = {literal(unquote(value))}" for column, value in parts
    ]
    return f"PARTITION ({', '.join(values)})"
