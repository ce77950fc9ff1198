"""Audit reports on load history, reconciliation, lineage and missed data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.jobs.service import (
    KEY_COLUMNS,
    RESPONSES_LOAD_SPEC,
    SOURCE_TIME_COLUMNS,
    VALUE_COLUMNS,
    VERSION_ORDER,
    Service,
)
from tablekeep.operators import audit, deliveries, history, keys, schedule
from tablekeep.sources.tables import Table
from tablekeep.sources.warehouse import PERSISTENT, STAGING


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each response, skipping unchanged versions."""
    service = Service(spark, data_dir)
    history_table = _get_response_history_table(service)
    valid_from = F.coalesce(*SOURCE_TIME_COLUMNS)
    history_table.replace(
        history.build_change_history(
            service.feed, KEY_COLUMNS, VALUE_COLUMNS, valid_from, ["record_id"]
        )
    )
    return history_table.read()


def state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Return the point-in-time state of each response from the history table.

    The history table is built only if it does not already exist.
    """
    history_table = _get_response_history_table(Service(spark, data_dir))
    history_df = (
        history_table.read()
        if history_table.exists()
        else change_history(spark, data_dir)
    )
    return history.state_as_of(history_df, moment)


def changed_columns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column changes between versions per tenant, to help choose the tracked columns."""
    changes_df = history.changed_columns(
        Service(spark, data_dir).feed, KEY_COLUMNS, VALUE_COLUMNS, VERSION_ORDER
    )
    return changes_df.groupBy("tenant", "changed_columns").agg(
        F.count("*").alias("n_versions"),
        F.count_distinct(F.struct("response_id")).alias("n_keys"),
    )


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key where the target table differs from the latest state of the source feed."""
    service = Service(spark, data_dir)
    return audit.reconcile(
        service.feed, service.read("response_store"), RESPONSES_LOAD_SPEC
    )


def audit_trail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows last written by each run, and count those with inconsistent audit columns."""
    return audit.build_audit_trail(Service(spark, data_dir).read("response_store"))


def vanished_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts that disappeared from the exports (a merge retains them) or later reappeared."""
    exports_df = Service(spark, data_dir).read("contact_exports")
    return keys.find_disappeared_keys(exports_df, ["contact_id"], "export_date")


def missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full feed rows that no scheduled run reads, with the reason, for reprocessing."""
    service = Service(spark, data_dir)
    runs_df = service.read("load_runs")
    missed_df = schedule.find_missed_rows(
        service.feed, runs_df, SOURCE_TIME_COLUMNS, "landed_ts"
    )
    table = service.table(
        STAGING, "missed_responses", "Delivered rows that no scheduled run read"
    )
    table.replace(missed_df.distinct())
    return table.read().select("record_id", *KEY_COLUMNS, "landed_ts", "reason")


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps in the run schedule by day, with the affected row counts."""
    service = Service(spark, data_dir)
    runs_df = service.read("load_runs")
    return schedule.schedule_coverage(service.feed, runs_df, "modified_ts", "landed_ts")


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lineage per source file: the rows it delivered and how many are still current."""
    feed_df = Service(spark, data_dir).feed
    return deliveries.file_lineage(
        feed_df, KEY_COLUMNS, VERSION_ORDER, "record_id", "landed_ts"
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate uploads under a new name, which would update all their rows' audit columns."""
    return deliveries.find_duplicate_files(Service(spark, data_dir).read("csv_lines"))


def _get_response_history_table(service: Service) -> Table:
    return service.table(PERSISTENT, "response_history", "Each change of each response")
