"""Tables declared in a TOML file, so that a scheduler can load and validate them without any code.

`examples/responses.toml` shows every setting.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tablekeep.operators import checks
from tablekeep.operators.parsing import parse_csv_lines, parse_json_lines
from tablekeep.plans.checking import run_checks
from tablekeep.plans.ingestion import IngestionConfig
from tablekeep.plans.layers import (
    Layer,
    TableLoad,
    get_upstream_rows,
    load_source_system,
)
from tablekeep.plans.loading import LoadCounts, load_table
from tablekeep.plans.monitoring import Monitor, monitor_source
from tablekeep.plans.records import monitoring_log
from tablekeep.plans.replaying import backfill
from tablekeep.sources.catalog import Docs
from tablekeep.sources.readers import ingest_files, scan_source
from tablekeep.sources.tables import Table
from tablekeep.sources.warehouse import Warehouse
from tablekeep.spec import LoadSpec, Run
from tablekeep.streaming.landing import ingest_folder

_LINE_PARSERS = {"csv": parse_csv_lines, "json": parse_json_lines}


@dataclass(frozen=True)
class TableDefinition:
    """One `[[table]]` entry in the project file."""

    name: str
    source: str
    load: LoadSpec
    description: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    file_format: str | None = None
    file_schema: str | None = None
    raw_table: str | None = None
    adopts: str | None = None
    by_created_date: bool = False
    checks: Sequence[Mapping[str, Any]] = ()
    tolerated_percent: float = 0
    monitor: Monitor | None = None

    def __post_init__(self) -> None:
        if bool(self.file_format) != bool(self.file_schema):
            raise ValueError("file_format and file_schema go together")
        if self.raw_table and self.file_format not in _LINE_PARSERS:
            raise ValueError(
                f"a raw_table takes files in one of {sorted(_LINE_PARSERS)}"
            )

    @property
    def schema(self) -> str:
        return self.name.partition(".")[0]


@dataclass(frozen=True)
class Project:
    """Table definitions, their warehouse, and values for `{placeholders}` in paths."""

    warehouse: Warehouse
    definitions: Mapping[str, TableDefinition]
    variables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(
        cls, path: str | Path, warehouse: Warehouse, /, **variables: str
    ) -> Project:
        """Parse a project file. Unknown or missing settings raise a ValueError naming the table."""
        definitions: dict[str, TableDefinition] = {}
        for settings in tomllib.loads(Path(path).read_text(encoding="utf-8")).get(
            "table", []
        ):
            try:
                settings["load"] = LoadSpec(**settings.get("load", {}))
                if "monitor" in settings:
                    settings["monitor"] = Monitor(**settings["monitor"])
                definition = TableDefinition(**settings)
            except (TypeError, ValueError) as error:
                raise ValueError(
                    f"{path}, table {settings.get('name')}: {error}"
                ) from error
            if definitions.setdefault(definition.name, definition) is not definition:
                raise ValueError(f"{path} declares {definition.name} twice")
        return cls(warehouse, definitions, variables)

    def __post_init__(self) -> None:
        earlier_tables: set[str] = set()
        for layer in _group_by_layer(self.selected()):
            for definition in layer:
                if definition.source in self.definitions.keys() - earlier_tables:
                    raise ValueError(
                        f"{definition.name} reads {definition.source}, "
                        "which must be declared before it, in another schema"
                    )
            earlier_tables.update(definition.name for definition in layer)

    def selected(self, names: Sequence[str] = ()) -> list[TableDefinition]:
        """Return the definitions matching these table or schema names, or all if none are given."""
        definitions = list(self.definitions.values())
        if unknown := set(names) - {
            name for d in definitions for name in (d.name, d.schema)
        }:
            raise ValueError(f"no table or schema is declared as {sorted(unknown)}")
        return [
            d for d in definitions if not names or d.name in names or d.schema in names
        ]

    def table(self, definition: TableDefinition) -> Table:
        """Return the warehouse table for a definition."""
        table_factory = (
            self.warehouse.dated_table
            if definition.by_created_date
            else self.warehouse.table
        )
        adopted_source = definition.adopts and self._filled_in(definition.adopts)
        return table_factory(
            definition.name,
            Docs(definition.description, definition.columns),
            adopted_source,
        )

    def read(self, source: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a declared table, any other table by name, or a Parquet path."""
        if source in self.definitions:
            return self.table(self.definitions[source]).read()
        return scan_source(self.warehouse.spark, self._filled_in(source), columns)

    def source_of(self, definition: TableDefinition, run: Run) -> DataFrame:
        """Read all rows of a definition's source. Ingested files get a `file_name` column.

        If `raw_table` is set, new files are first ingested into it and malformed lines are
        quarantined in `<raw_table>_rejected`, so each file is parsed only once and a bad line
        cannot fail the load.
        """
        if not definition.file_format:
            return self.read(definition.source, definition.load.columns)
        source_dir = self._filled_in(definition.source)
        spark = self.warehouse.spark
        if not definition.raw_table:
            return ingest_files(
                spark, source_dir, definition.file_format, definition.file_schema
            )
        ingestion_config = IngestionConfig(
            _LINE_PARSERS[definition.file_format],
            definition.file_schema,
            raw=self.warehouse.log(definition.raw_table),
            quarantine=self.warehouse.log(f"{definition.raw_table}_rejected"),
            has_header=definition.file_format == "csv",
        )
        checkpoint_dir = self.warehouse.progress_folder(definition.raw_table)
        ingest_folder(source_dir, ingestion_config, checkpoint_dir, run.job_id)
        return ingestion_config.raw.read()

    def load(
        self, run: Run, names: Sequence[str] = (), full_refresh: bool = False
    ) -> dict[str, LoadCounts]:
        """Load schemas in declaration order, and the tables within each schema in parallel."""
        run_log = monitoring_log(self.warehouse, "load_counts")
        counts = {}
        for layer in _group_by_layer(self.selected(names)):
            loads = [
                self._table_load(definition, run, full_refresh) for definition in layer
            ]
            counts |= load_source_system(
                loads, run, full_refresh=full_refresh, run_log=run_log
            )
        return counts

    def backfill(
        self, run: Run, name: str, ts_col: str, full_refresh: bool = False
    ) -> dict[str, LoadCounts]:
        """Backfill a table over the run's date range in a single job; an empty bound is unbounded.

        The backfilled rows have audit timestamps spanning many days, so all direct and transitive
        downstream tables are then loaded without a time filter.
        """
        if name not in self.definitions:
            raise ValueError(f"no table is declared as {name}")
        definition = self.definitions[name]
        counts = {
            name: backfill(
                self.source_of(definition, run),
                self.table(definition),
                definition.load,
                ts_col,
                run.start or None,
                run.end or None,
                job_id=run.job_id,
                actor=run.actor,
                full_refresh=full_refresh,
            )
        }
        for downstream in self.selected():
            if downstream.source in counts:
                unfiltered_spec = replace(downstream.load, ts_cols=())
                counts[downstream.name] = load_table(
                    self.source_of(downstream, run),
                    self.table(downstream),
                    unfiltered_spec,
                    run,
                    full_refresh=full_refresh,
                )
        return {self.warehouse.prefix + name: count for name, count in counts.items()}

    def check(self, run: Run, names: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Run the declared data quality checks, log the results, and return them by table."""
        results_log = monitoring_log(self.warehouse, "check_results")
        return {
            d.name: run_checks(
                self.read(d.name),
                self.table(d).name,
                [self._check(**settings) for settings in d.checks],
                run,
                results_log,
                d.tolerated_percent,
            )
            for d in self.selected(names)
            if d.checks
        }

    def monitor(self, run: Run, names: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Run the declared source monitors and return the alerts by table."""
        return {
            d.name: monitor_source(
                self.source_of(d, run), d.name, d.monitor, run, self.warehouse
            )
            for d in self.selected(names)
            if d.monitor
        }

    def _table_load(
        self, definition: TableDefinition, run: Run, full_refresh: bool
    ) -> TableLoad:
        layer = Layer(self.table(definition), definition.load)
        upstream = self.definitions.get(definition.source)
        if upstream and not full_refresh:
            return TableLoad(
                get_upstream_rows(self.table(upstream), layer, run),
                layer.table,
                layer.spec,
            )
        return TableLoad(self.source_of(definition, run), layer.table, layer.spec)

    def _check(self, kind: str = "", **settings: Any) -> checks.Check:
        check_factories = {
            "not_null": lambda cols, name=None: checks.not_null(*cols, name=name),
            "accepted_values": checks.accepted_values,
            "range": checks.in_range,
            "pattern": checks.matches,
            "rule": checks.RowCheck,
            "unique": checks.UniqueCheck,
            "foreign_key": checks.ForeignKeyCheck,
        }
        if kind not in check_factories:
            raise ValueError(
                f"a check's kind is one of {sorted(check_factories)}, not {kind!r}"
            )
        if "parent" in settings:
            settings["parent"] = self.read(settings["parent"])
        try:
            return check_factories[kind](**settings)
        except TypeError as error:
            raise ValueError(
                f"bad settings for a check of kind {kind}: {error}"
            ) from error

    def _filled_in(self, template: str) -> str:
        try:
            return template.format_map(self.variables)
        except KeyError as error:
            raise ValueError(
                f"{template} needs a value for the variable {error}"
            ) from None


def _group_by_layer(
    definitions: Sequence[TableDefinition],
) -> list[list[TableDefinition]]:
    return [list(layer) for _, layer in groupby(definitions, key=lambda d: d.schema)]
