"""Structured Streaming jobs that process incoming files.

Each job processes the Parquet files added to `inbox` since its last run and returns the updated
output table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.statistics import money_sum
from tablekeep.functions.times import day_of, truncate_to_hour
from tablekeep.jobs.ingestion import build_upload_intake
from tablekeep.jobs.service import (
    COLUMN_DOCS,
    KEY_COLUMNS,
    KEY_NOT_NULL,
    SCHEMAS,
    VALUE_CHECKS,
    VALUE_COLUMNS,
    Service,
    get_table_name,
)
from tablekeep.operators.parsing import OK
from tablekeep.plans.ingestion import read_ingested_lines
from tablekeep.sources.catalog import Docs
from tablekeep.sources.tables import DatedTable, Dating
from tablekeep.sources.warehouse import (
    MONITORING_SCHEMA,
    PERSISTENT,
    STAGING,
    WAREHOUSE,
    Warehouse,
)
from tablekeep.spec import LoadSpec
from tablekeep.streaming import loads, monitors
from tablekeep.streaming.arrivals import StreamRun, read_arrivals

_VERSION = ("source_modified_ts", "record_id")


@dataclass(frozen=True)
class Inbox:
    """A Parquet landing folder. A micro-batch reads all new files, up to `files_per_batch` if set."""

    path: str
    files_per_batch: int | None = None

    def arrivals(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the folder as a streaming DataFrame using the schema of the given source table."""
        return read_arrivals(
            spark, self.path, SCHEMAS[table], files_per_batch=self.files_per_batch
        )


def stream_load(
    spark: SparkSession, data_dir: str, inbox: Inbox, into: Warehouse | None = None
) -> DataFrame:
    """Upsert incoming responses, never overwriting a newer version with an older one."""
    service = Service(spark, data_dir, into)
    feed_df = inbox.arrivals(spark, "response_feed")
    responses_table = _partition_by_month(
        service, "streamed_responses", adopts=service.path("response_store")
    )
    spec = LoadSpec(KEY_COLUMNS, [*VALUE_COLUMNS, *_VERSION], order_by=_VERSION)
    loads.stream_load(
        _rename_source_modified_ts(feed_df),
        responses_table,
        spec,
        _build_stream_run(service, "load"),
    ).awaitTermination()
    return responses_table.read().select(
        *KEY_COLUMNS, *VALUE_COLUMNS, "record_id", "source_modified_ts", "created_by"
    )


def stream_layered_load(
    spark: SparkSession, data_dir: str, inbox: Inbox, into: Warehouse | None = None
) -> DataFrame:
    """Upsert responses and incrementally maintain totals by survey and current status."""
    service = Service(spark, data_dir, into)
    feed_df = inbox.arrivals(spark, "response_feed")
    summary_table = service.table(
        WAREHOUSE, "responses_by_status", "Responses per survey_id and status"
    )
    monthly_table = service.table(
        WAREHOUSE, "responses_by_month_and_status", "The same per creation month"
    )
    aggregations = {"n_responses": F.count("*"), "amount_sum": money_sum("amount")}
    loads.stream_load(
        _rename_source_modified_ts(feed_df),
        _partition_by_month(service, "streamed_response_states"),
        LoadSpec(
            KEY_COLUMNS, ["survey_id", *VALUE_COLUMNS, *_VERSION], order_by=_VERSION
        ),
        _build_stream_run(service, "layered_load"),
        summaries=[
            loads.IncrementalTotals(
                summary_table, monthly_table, ["survey_id", "status"], aggregations
            )
        ],
    ).awaitTermination()
    return summary_table.read()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, inbox: Inbox, into: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the feed by `record_id` into a staging table."""
    service = Service(spark, data_dir, into)
    feed_df = inbox.arrivals(spark, "response_feed")
    staging_table = service.log(
        STAGING, "response_versions", "Every delivered version, each once"
    )
    stream_run = _build_stream_run(service, "deduplicate")
    loads.stream_deduplicate(
        feed_df, staging_table, ["record_id"], stream_run
    ).awaitTermination()
    return staging_table.read()


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, inbox: Inbox, into: Warehouse | None = None
) -> DataFrame:
    """Route incoming CSV lines to the raw table or quarantine and return a per-file summary."""
    service = Service(spark, data_dir, into)
    lines_df = inbox.arrivals(spark, "csv_lines")
    intake = build_upload_intake(service)
    loads.stream_ingest(
        lines_df, intake, _build_stream_run(service, "ingest_csv")
    ).awaitTermination()
    lines_by_file = read_ingested_lines(intake).groupBy("file_name")
    return lines_by_file.agg(
        F.count_if(F.col("outcome") == OK).alias("n_accepted"),
        F.count_if(F.col("outcome") != OK).alias("n_rejected"),
        money_sum("amount").alias("amount_sum"),
    )


def stream_checks(
    spark: SparkSession, data_dir: str, inbox: Inbox, into: Warehouse | None = None
) -> DataFrame:
    """Run data quality checks on incoming rows and update the results per landing date."""
    service = Service(spark, data_dir, into)
    feed_df = inbox.arrivals(spark, "response_feed")
    tables = monitors.CheckTables(
        results=service.warehouse.table(
            f"{MONITORING_SCHEMA}.arrival_check_results",
            Docs("Check results per landing day"),
        ),
        batch_counts=service.monitoring("arrival_check_counts"),
        failures=service.monitoring("arrival_failures"),
    )
    checks = [KEY_NOT_NULL, service.survey_known(), *VALUE_CHECKS.values()]
    df = feed_df.withColumn("day", day_of("landed_ts"))
    monitors.stream_checks(
        df, checks, ["day"], tables, _build_stream_run(service, "checks")
    ).awaitTermination()
    return tables.results.read()


def stream_window_metrics(
    spark: SparkSession, data_dir: str, inbox: Inbox, into: Warehouse | None = None
) -> DataFrame:
    """Aggregate row counts, late rows, null scores and amounts per tenant and event-time hour."""
    service = Service(spark, data_dir, into)
    feed_df = inbox.arrivals(spark, "response_feed")
    event_time = F.coalesce("modified_ts", "created_ts")
    windowed_df = feed_df.where(event_time.isNotNull()).withColumn(
        "window_start", truncate_to_hour(event_time)
    )
    metrics = {
        "n_rows": F.count("*"),
        "n_late": F.count_if(
            F.col("landed_ts") > event_time + F.expr("INTERVAL 24 HOURS")
        ),
        "n_null_scores": F.count_if(F.col("score").isNull()),
        "amount_sum": money_sum("amount"),
    }
    group_cols = ["tenant", "window_start"]
    stream_run = _build_stream_run(service, "hourly_metrics")
    table = service.warehouse.table(
        f"{MONITORING_SCHEMA}.hourly_metrics",
        Docs("Metrics per tenant and hour of source time"),
    )
    monitors.stream_metrics(
        windowed_df, group_cols, metrics, table, stream_run
    ).awaitTermination()
    return table.read().select(*group_cols, *metrics)


def _partition_by_month(
    service: Service, table: str, adopts: str | None = None
) -> DatedTable:
    """Return a table partitioned by creation month, so batches rewrite only changed partitions."""
    docs = Docs("The newest streamed version of each response", COLUMN_DOCS)
    partitioning = Dating("created_month", per="month")
    return service.warehouse.dated_table(
        get_table_name(PERSISTENT, table), docs, adopts, partitioning
    )


def _rename_source_modified_ts(feed_df: DataFrame) -> DataFrame:
    """Rename the source `modified_ts` to avoid a collision with the target's audit column."""
    return feed_df.withColumnRenamed("modified_ts", "source_modified_ts")


def _build_stream_run(service: Service, stream_name: str) -> StreamRun:
    return StreamRun(service.warehouse.progress_folder(stream_name))
