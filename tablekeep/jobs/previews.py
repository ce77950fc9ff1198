"""Dry-run jobs that preview each load step without writing any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.jobs.service import (
    FIRST_DELIVERY_RUN,
    KEY_COLUMNS,
    RESPONSES_LOAD_SPEC,
    SOURCE_TIME_COLUMNS,
    VALUE_COLUMNS,
    VERSION_ORDER,
    Service,
)
from tablekeep.operators import columns, intervals, merge, versions
from tablekeep.operators.keys import find_duplicate_rows
from tablekeep.sources import readers
from tablekeep.spec import DATA_HASH, KEY_HASH, Run


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source feed from its path, as a load would."""
    return readers.scan_source(spark, Service(spark, data_dir).path("response_feed"))


def scan_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored responses with the key and payload hashes used for change detection."""
    return merge.scan_target(
        Service(spark, data_dir).read("response_store"), RESPONSES_LOAD_SPEC
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the target table's key and value columns from the feed."""
    return columns.project_columns(Service(spark, data_dir).feed, RESPONSES_LOAD_SPEC)


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the feed's free-text and contact columns for consumers without access to PII."""
    return columns.exclude_columns(
        Service(spark, data_dir).feed, ["note", "contact_id"]
    )


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview schema evolution by adding the feed's new columns to the stored responses."""
    service = Service(spark, data_dir)
    return columns.append_new_columns(service.read("response_store"), service.feed)


def stamp_load_metadata(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """The feed's business columns with a run's load time and interval bounds."""
    return columns.stamp_load_metadata(project_columns(spark, data_dir), run)


def stamp_audit_columns(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Add the run's job ID and created/modified audit columns to the feed's business columns."""
    return columns.stamp_audit_columns(project_columns(spark, data_dir), run)


def add_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's key and payload hashes, which are stable across runs and engines."""
    hashed_df = columns.add_hashes(Service(spark, data_dir).feed, RESPONSES_LOAD_SPEC)
    return hashed_df.select("record_id", KEY_HASH, DATA_HASH).distinct()


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each exported contact's values, including nested fields, and identify duplicate rows."""
    value_cols = ["email", "segment", "opted_out", "tags", "address", "merged_into"]
    return find_duplicate_rows(
        Service(spark, data_dir).read("contact_exports"), "export_row_id", value_cols
    )


def interval_filter(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-08T06:00:00+00:00",
    end: str = "2024-01-15T18:00:00+00:00",
) -> DataFrame:
    """Filter the feed to a run's interval and label each row with which timestamps matched."""
    filtered_df = intervals.filter_by_interval(
        Service(spark, data_dir).feed, SOURCE_TIME_COLUMNS, start, end
    )
    modified, created = (
        intervals.in_interval(col, start, end) for col in SOURCE_TIME_COLUMNS
    )
    matched_by = (
        F.when(modified & created, "both")
        .when(modified, "modified")
        .otherwise("created")
    )
    return filtered_df.select(
        "record_id",
        *KEY_COLUMNS,
        *VALUE_COLUMNS,
        "created_ts",
        "modified_ts",
        matched_by.alias("matched_by")
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each response with its version count."""
    output_cols = ["record_id", *VALUE_COLUMNS, "modified_ts"]
    keyed_df = Service(spark, data_dir).feed.select(
        F.struct(*KEY_COLUMNS).alias("key"), *output_cols
    )
    # Count separately: a distinct count in the same aggregation would shuffle every version's values.
    version_counts = keyed_df.groupBy("key").agg(
        F.count_distinct("record_id").alias("n_versions")
    )
    latest_df = versions.get_latest_per_key(keyed_df, ["key"], VERSION_ORDER)
    return latest_df.join(version_counts, "key").select(
        "key.*", *output_cols, "n_versions"
    )


def detect_changes(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Return the rows a run would insert or update, with their new and old values."""
    service = Service(spark, data_dir)
    return merge.detect_changes(
        service.feed, service.read("response_store"), RESPONSES_LOAD_SPEC, run
    )


def resolve_modified(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Resolve `modified_ts` and `modified_by` for each key in a run, including unchanged keys."""
    service = Service(spark, data_dir)
    classified_df = merge.classify(
        service.feed, service.read("response_store"), RESPONSES_LOAD_SPEC, run, "left"
    )
    return merge.resolve_modified(classified_df, RESPONSES_LOAD_SPEC)
