"""Jobs across the staging, persistent and warehouse layers."""

import functools
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.statistics import money_sum
from tablekeep.functions.times import day_of
from tablekeep.jobs.service import (
    AMOUNT_RANGE,
    COLUMN_DOCS,
    FIRST_DELIVERY_RUN,
    KEY_COLUMNS,
    KEY_NOT_NULL,
    MAIN_COLUMNS,
    MAIN_AUDIT_COLUMNS,
    RESPONSES_LOAD_SPEC,
    SOURCE_TIME_DOCS,
    SOURCE_TIME_COLUMNS,
    STATUS_ACCEPTED,
    VALUE_COLUMNS,
    WEEK_1_RUN,
    WEEK_2_RUN,
    Service,
    get_table_name,
)
from tablekeep.operators.audit import describe_table
from tablekeep.operators.joins import lookup
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.plans import checking, layers
from tablekeep.plans.deltas import LoggedLayer, hand_off, load_keeping_delta
from tablekeep.plans.layers import Layer, TableLoad
from tablekeep.plans.loading import load_table
from tablekeep.plans.replaying import backfill
from tablekeep.plans.snapshots import BY_CLOSING_DATE, load_snapshot
from tablekeep.sources.catalog import Docs
from tablekeep.sources.scratch import temporarily
from tablekeep.sources.tables import Table
from tablekeep.sources.warehouse import PERSISTENT, STAGING, WAREHOUSE
from tablekeep.spec import CHANGE_TYPE, LoadSpec, Run

LATE_JANUARY = Run(
    "2024-01-25", "2024-01-28", "run_c", "loader_b", datetime(2024, 1, 28, 1)
)
HANDOFF = Run(job_id="handoff", actor="loader_b", run_ts=datetime(2024, 1, 15, 2))

# Monthly runs of the warehouse layer, each paired with its exclusive delivery cutoff date.
MONTHLY_RUNS = (
    (
        Run("2024-01-01", "2024-02-01", "january", run_ts=datetime(2024, 2, 1)),
        "2024-02-01",
    ),
    (Run("2024-02-01", "2024-03-01", "february", run_ts=datetime(2024, 3, 1)), None),
)

CONTACTS = LoadSpec(
    key_cols=["contact_id"],
    tracked_cols=["email", "segment", "opted_out", "tags", "address", "file_name"],
    order_by=["export_row_id"],
)
CONTACT_BASICS = replace(
    CONTACTS,
    tracked_cols=["email", "segment", "opted_out", "file_name"],
    carried_cols=["tags", "address"],
)
SURVEYS = LoadSpec(["survey_id"], ["tenant", "title", "category", "closed_on"])


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the raw feed unchanged as a staging view for downstream loads."""
    return spark.table(_create_feed_staging_view(Service(spark, data_dir)))


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed and stored responses with descriptions, and return their catalog metadata.

    Tables are registered under the names that consumers query. A trial run uses the unprefixed
    names only if no permanent table is registered under them.
    """
    service = Service(spark, data_dir)
    table_names = [
        get_table_name(layer, "responses") for layer in (STAGING, PERSISTENT)
    ]
    warehouse = replace(service.warehouse, prefix="")
    if not all(warehouse.table(name).catalog_entry.is_free() for name in table_names):
        warehouse = service.warehouse
    staged = warehouse.publish_table(
        service.feed,
        table_names[0],
        Docs(
            "Every delivered version of each response", COLUMN_DOCS | SOURCE_TIME_DOCS
        ),
    )
    persistent = warehouse.publish_table(
        service.read("response_store"),
        table_names[1],
        Docs(
            "The current state of each response, one row per business key", COLUMN_DOCS
        ),
    )
    metadata = describe_table(spark, staged.name).unionByName(
        describe_table(spark, persistent.name)
    )
    return metadata.withColumn(
        "schema_name", F.substr("schema_name", F.lit(len(warehouse.prefix) + 1))
    )


def layered_load(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Load one delivery from staging through the persistent layer into the warehouse layer.

    The warehouse tracks only status and amount, so its audit columns are updated less often.
    """
    service = Service(spark, data_dir)
    tables = {layer: service.responses(layer) for layer in (PERSISTENT, WAREHOUSE)}
    warehouse_spec = LoadSpec(
        KEY_COLUMNS, ["status", "amount"], carried_cols=["note", "file_name"]
    )
    target_layers = [
        Layer(tables[PERSISTENT], RESPONSES_LOAD_SPEC),
        Layer(tables[WAREHOUSE], warehouse_spec),
    ]
    layers.layered_load(_create_feed_staging_view(service), target_layers, run)

    output_cols = [
        *KEY_COLUMNS,
        "status",
        "amount",
        "data_interval_start",
        "data_interval_end",
        *MAIN_AUDIT_COLUMNS,
    ]
    psa, dwh = (
        t.read().select(F.lit(name).alias("layer"), *output_cols)
        for name, t in tables.items()
    )
    return psa.unionByName(dwh)


def warehouse_load_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two weekly warehouse loads, filtering on the persistent table's audit timestamps.

    A run starts after its interval has ended, so its rows reach the warehouse one run later.
    """
    service = Service(spark, data_dir)
    persistent_layer = Layer(service.responses(PERSISTENT), RESPONSES_LOAD_SPEC)
    warehouse_layer = Layer(
        service.responses(WAREHOUSE),
        LoadSpec(KEY_COLUMNS, VALUE_COLUMNS, ts_cols=SOURCE_TIME_COLUMNS),
    )
    for run in (WEEK_1_RUN, WEEK_2_RUN):
        layers.layered_load(service.feed, [persistent_layer, warehouse_layer], run)
    return warehouse_layer.table.read().select(*MAIN_COLUMNS)


def delta_handoff_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each weekly run's inserts and updates, and load the warehouse from those deltas only."""
    service = Service(spark, data_dir)
    docs = Docs("The rows that each run inserted or updated", COLUMN_DOCS)
    logged_layers = {
        layer: LoggedLayer(
            service.responses(layer),
            RESPONSES_LOAD_SPEC,
            service.warehouse.log(get_table_name(layer, "response_deltas"), docs),
        )
        for layer in (PERSISTENT, WAREHOUSE)
    }
    for run in (WEEK_1_RUN, WEEK_2_RUN):
        load_keeping_delta(service.feed, logged_layers[PERSISTENT], run)
    hand_off(logged_layers[PERSISTENT].deltas, logged_layers[WAREHOUSE], HANDOFF)

    output_cols = [
        "job_id",
        *KEY_COLUMNS,
        CHANGE_TYPE,
        *VALUE_COLUMNS,
        "created_ts",
        "modified_ts",
    ]
    psa, dwh = (
        layer.deltas.read().select(F.lit(name).alias("layer"), *output_cols)
        for name, layer in logged_layers.items()
    )
    return psa.unionByName(dwh)


def load_test_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two monitored loads, promoting each unless over 8% of its written rows fail a check."""
    service = Service(spark, data_dir)
    first_results, second_results = (
        checking.load_test_promote(
            service.feed,
            tested=Layer(service.responses(PERSISTENT), RESPONSES_LOAD_SPEC),
            guarded=Layer(
                service.responses(WAREHOUSE), LoadSpec(KEY_COLUMNS, VALUE_COLUMNS)
            ),
            checks=[KEY_NOT_NULL, STATUS_ACCEPTED, AMOUNT_RANGE],
            run=run,
            results=service.monitoring("check_results"),
            run_log=service.monitoring("load_counts"),
            tolerated_percent=8,
        )
        for run in (FIRST_DELIVERY_RUN, LATE_JANUARY)
    )
    return first_results.unionByName(second_results)


def source_system_load(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Load responses, contacts and surveys in parallel in one run, and return counts per table.

    The contacts table is seeded from the earliest export, then the latest export is merged in.
    """
    service = Service(spark, data_dir)
    exports = service.read("contact_exports")
    contacts = _get_contacts_table(service)
    earliest_date, latest_date = exports.agg(
        F.min("export_date"), F.max("export_date")
    ).first()
    if not contacts.exists():
        first_export = exports.where(F.col("export_date") == earliest_date)
        load_table(
            first_export, contacts, CONTACT_BASICS, replace(run, job_id="first_export")
        )

    surveys = service.table(PERSISTENT, "surveys", "The questionnaires of all tenants")
    latest_export = exports.where(F.col("export_date") == latest_date)
    loads = {
        "responses": TableLoad(service.feed, service.responses(), RESPONSES_LOAD_SPEC),
        "contacts": TableLoad(latest_export, contacts, CONTACT_BASICS),
        "surveys": TableLoad(service.read("surveys"), surveys, SURVEYS),
    }
    counts = layers.load_source_system(list(loads.values()), run)
    summaries = [
        counts[load.table.name]
        .summary(spark, run)
        .withColumn("table_name", F.lit(name))
        for name, load in loads.items()
    ]
    return functools.reduce(DataFrame.unionByName, summaries).select(
        "table_name", "n_inserted", "n_updated", "n_unchanged", "n_rows_after"
    )


def incremental_load_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contacts from full exports without row timestamps, also comparing nested columns.

    The first export creates the table. All later exports are merged in a single job, each with
    audit timestamps of 01:00 on its export date.
    """
    service = Service(spark, data_dir)
    exports = service.read("contact_exports")
    contacts = _get_contacts_table(service)
    is_first_export = (
        F.col("export_date") == exports.agg(F.min("export_date")).first()[0]
    )
    for batch in (exports.where(is_first_export), exports.where(~is_first_export)):
        backfill(
            batch,
            contacts,
            CONTACTS,
            "export_date",
            job_id="contact_export",
            run_hour=1,
        )
    value_cols = ["email", "segment", "opted_out", "tags", "address.*", "file_name"]
    return contacts.read().select(
        "contact_id", *value_cols, "created_ts", "modified_ts"
    )


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 contact history from full exports, closing changed or deleted versions.

    Exports dated on or before the last change in the stored history are skipped.
    """
    service = Service(spark, data_dir)
    exports = service.read("contact_exports")
    export_date = F.col("export_date")
    docs = Docs(
        "Each version of each contact, with the period in which it held", COLUMN_DOCS
    )
    history = service.warehouse.dated_table(
        get_table_name(PERSISTENT, "contact_history"), docs, dating=BY_CLOSING_DATE
    )
    pending_dates = sorted(
        row[0] for row in exports.select(export_date).distinct().collect()
    )
    if history.exists():
        watermark = (
            history.read().agg(F.max(F.coalesce("valid_to", "valid_from"))).first()[0]
        )
        pending_dates = [
            day for day in pending_dates if watermark is None or day > watermark
        ]
    elif not pending_dates:
        # With no exports, load an empty snapshot so that the table is still created.
        pending_dates = [date.today()]
    spec = CONTACTS.without(["file_name"])
    for day in pending_dates:
        load_snapshot(exports.where(export_date == day), day, history, spec)
    value_cols = ["email", "segment", "opted_out", "tags", "address.*"]
    validity_cols = ["valid_from", "valid_to", "end_reason"]
    return history.read().select(
        "contact_id", "version_no", *value_cols, *validity_cols
    )


def warehouse_enriched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses enriched with survey category and contact segment, over two monthly runs.

    Each run compares all responses, so a change to a contact also updates that contact's responses.
    """
    service = Service(spark, data_dir)
    table = service.table(
        WAREHOUSE, "enriched_responses", "Responses with category and segment"
    )
    spec = LoadSpec(KEY_COLUMNS, ["status", "score", "category", "segment"])
    categories = service.read("surveys").select("survey_id", "category")
    for run, until in MONTHLY_RUNS:
        current = service.current_responses(
            ["status", "score", "survey_id", "contact_id"], until
        )
        with temporarily(current) as responses, temporarily(
            _get_latest_segments(service, until)
        ) as segments:
            with_segment = lookup(responses, segments, ["contact_id"])
            enriched = lookup(
                with_segment, categories, ["survey_id"], keys_like=responses
            )
            load_table(enriched, table, spec, run)
    return table.read().select(*spec.columns, "created_ts", "modified_ts")


def summary_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily aggregates per survey, updating audit columns only for days that changed."""
    service = Service(spark, data_dir)
    table = service.table(
        WAREHOUSE, "daily_responses", "Responses per survey_id and creation date"
    )
    spec = LoadSpec(
        ["survey_id", "created_date"], ["n_responses", "n_closed", "amount_sum"]
    )
    for run, until in MONTHLY_RUNS:
        required_cols = ["survey_id", "created_ts", "status", "amount"]
        responses = service.current_responses(required_cols, until)
        aggregates = responses.groupBy(
            "survey_id", day_of("created_ts").alias("created_date")
        ).agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("status") == "closed").alias("n_closed"),
            money_sum("amount").alias("amount_sum"),
        )
        load_table(aggregates, table, spec, run)
    return table.read().select(*spec.columns, "created_ts", "modified_ts")


def _create_feed_staging_view(service: Service) -> str:
    return service.warehouse.staging_view(
        service.path("response_feed"),
        get_table_name(STAGING, "response_feed"),
        "The raw feed, unchanged",
    )


def _get_contacts_table(service: Service) -> Table:
    return service.table(
        PERSISTENT, "contacts", "The current state of each contact ever exported"
    )


def _get_latest_segments(service: Service, until: str | None) -> DataFrame:
    order_cols = ["export_date", "export_row_id"]
    exports = service.read("contact_exports").select(
        "contact_id", "segment", *order_cols
    )
    if until:
        exports = exports.where(F.col("export_date") < F.lit(until).cast("date"))
    return get_latest_per_key(exports, ["contact_id"], order_cols).drop(*order_cols)
