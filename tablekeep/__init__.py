"""Incrementally load warehouse tables with hash-based merges and monitor their data quality."""

from tablekeep.operators.checks import (
    ForeignKeyCheck,
    MatchCheck,
    RowCheck,
    UniqueCheck,
    accepted_values,
    in_range,
    matches,
    not_null,
)
from tablekeep.plans.checking import load_test_promote, load_with_quarantine, run_checks
from tablekeep.plans.deltas import LoggedLayer, hand_off, load_keeping_delta
from tablekeep.plans.layers import Layer, TableLoad, layered_load, load_source_system
from tablekeep.plans.loading import LoadCounts, load_table, upsert_table
from tablekeep.plans.monitoring import Monitor, monitor_source
from tablekeep.plans.records import monitoring_log
from tablekeep.plans.replaying import backfill, catch_up, repair, withdraw
from tablekeep.plans.snapshots import BY_CLOSING_DATE, load_snapshot
from tablekeep.sources.catalog import Docs
from tablekeep.sources.readers import ingest_files, scan_source
from tablekeep.sources.tables import Dating
from tablekeep.sources.warehouse import Warehouse, layer_name
from tablekeep.spec import LoadSpec, Run
from tablekeep.streaming.arrivals import StreamRun, read_arrivals
from tablekeep.streaming.landing import ingest_folder
from tablekeep.streaming.loads import stream_load

__all__ = [
    "BY_CLOSING_DATE",
    "Dating",
    "Docs",
    "ForeignKeyCheck",
    "Layer",
    "LoadCounts",
    "LoadSpec",
    "LoggedLayer",
    "MatchCheck",
    "Monitor",
    "RowCheck",
    "Run",
    "StreamRun",
    "TableLoad",
    "UniqueCheck",
    "Warehouse",
    "accepted_values",
    "backfill",
    "catch_up",
    "hand_off",
    "in_range",
    "ingest_files",
    "ingest_folder",
    "layer_name",
    "layered_load",
    "load_keeping_delta",
    "load_snapshot",
    "load_source_system",
    "load_table",
    "load_test_promote",
    "load_with_quarantine",
    "matches",
    "monitor_source",
    "monitoring_log",
    "not_null",
    "read_arrivals",
    "repair",
    "run_checks",
    "scan_source",
    "stream_load",
    "upsert_table",
    "withdraw",
]
