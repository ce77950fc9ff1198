"""Data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.times import day_of
from tablekeep.jobs.service import (
    KEY_COLUMNS,
    RECORD_ID_UNIQUE,
    SCORE_RANGE,
    STATUS_ACCEPTED,
    TENANT_PATTERN,
    TIME_ORDER,
    VALUE_CHECKS,
    Service,
)
from tablekeep.operators import checks, keys, learning, links, outliers, suggestions
from tablekeep.operators.checks import ForeignKeyCheck, in_range, not_null
from tablekeep.operators.deliveries import find_sequence_gaps
from tablekeep.operators.group_checks import GroupCheck, check_groups
from tablekeep.operators.history import check_version_order
from tablekeep.operators.joins import join_on
from tablekeep.operators.relationships import PARENT, count_relationship_failures
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.plans import checking
from tablekeep.sources.catalog import Docs
from tablekeep.sources.warehouse import MONITORING_SCHEMA
from tablekeep.spec import Run

SAMPLES_PER_GROUP = 5
ORDER_LINE_CHECKS = {
    "parent key_unique": "order_key_unique",
    "parent has_children": "order_has_lines",
    "child key_unique": "line_key_unique",
    "child parent_known": "line_order_known",
    "child after_parent": "line_after_order",
}
QUESTIONNAIRE_CHECKS = (
    GroupCheck("row_count", "row_count", low=10),
    GroupCheck("score_mean", "mean", "score", 6, 9),
    GroupCheck("amount_median", "median", "amount", 5, 20),
    GroupCheck("amount_null_share", "null_rate", "amount", high=0.1),
    GroupCheck("status_distinct", "distinct_count", "status", 2, 4),
)


def run_checks(
    spark: SparkSession, data_dir: str, job_id: str = "test_run"
) -> DataFrame:
    """Run the feed's data quality checks and record the results in the monitoring schema."""
    service = Service(spark, data_dir)
    suite = [
        *[not_null(col) for col in (*KEY_COLUMNS, "file_name")],
        *VALUE_CHECKS.values(),
        TENANT_PATTERN,
        TIME_ORDER,
        RECORD_ID_UNIQUE,
        service.survey_known(),
    ]
    results_table = service.monitoring("check_results")
    return checking.run_checks(
        service.feed, "response_feed", suite, Run(job_id=job_id), results_table
    )


def failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the records that fail each check, so they can be fixed at the source."""
    service = Service(spark, data_dir)
    suite = [
        not_null("response_id"),
        STATUS_ACCEPTED,
        SCORE_RANGE,
        TENANT_PATTERN,
        TIME_ORDER,
        RECORD_ID_UNIQUE,
        service.survey_known(),
    ]
    failures = checks.failing_rows(
        service.feed, suite, ["record_id", *KEY_COLUMNS, "file_name"]
    )
    return service.record("failing_rows", failures, by=["check_name"])


def failing_row_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sample failures and the total count per check and tenant, to keep reports small."""
    service = Service(spark, data_dir)
    sample_cols = ["record_id", "tenant", *VALUE_CHECKS]
    failures = checks.failing_rows(
        service.feed, list(VALUE_CHECKS.values()), sample_cols
    )
    samples = checks.failure_samples(
        failures, ["tenant"], "record_id", SAMPLES_PER_GROUP
    )
    failing_value = F.coalesce(
        *[
            F.when(F.col("check_name") == check.name, F.col(col).cast("string"))
            for col, check in VALUE_CHECKS.items()
        ]
    )
    report_df = samples.select(
        "check_name",
        "tenant",
        "sample_no",
        "record_id",
        failing_value.alias("failing_value"),
        "n_failed",
    )
    return service.record("failure_samples", report_df)


def check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days with a failure rate above 5% into incidents per check and tenant."""
    service = Service(spark, data_dir)
    feed = service.feed.withColumn("day", day_of("landed_ts"))
    counts = checks.count_failures(
        feed, list(VALUE_CHECKS.values()), by=["tenant", "day"]
    )
    daily_results = service.record("daily_check_results", counts)
    return service.record(
        "incidents", checks.incidents(daily_results, ["tenant"], tolerated_percent=5)
    )


def cross_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run uniqueness, foreign key and range checks on orders, line items and customers."""
    service = Service(spark, data_dir)
    orders, line_items, customers = map(
        service.read, ("orders", "lineitem", "customer")
    )
    relationship_counts = count_relationship_failures(
        orders.select("o_orderkey", "o_orderdate"),
        line_items.select("l_orderkey", "l_linenumber", "l_shipdate"),
    )
    relationship_results = relationship_counts.select(
        F.concat_ws(" ", "side", "finding").alias("check_name"),
        F.when(F.col("side") == PARENT, "orders")
        .otherwise("lineitem")
        .alias("table_name"),
        "n_rows",
        "n_failed",
    ).replace(ORDER_LINE_CHECKS, subset="check_name")
    order_checks = [
        ForeignKeyCheck("order_customer_known", ["o_custkey"], customers, ["c_custkey"])
    ]
    customer_checks = [in_range("c_acctbal", low=0, name="balance_range")]

    def count_table_failures(
        table_name: str, df: DataFrame, suite: list[checks.Check]
    ) -> DataFrame:
        counts = checks.count_failures(df, suite)
        return counts.select(
            "check_name", F.lit(table_name).alias("table_name"), "n_rows", "n_failed"
        )

    results = (
        count_table_failures("orders", orders, order_checks)
        .unionByName(relationship_results)
        .unionByName(count_table_failures("customer", customers, customer_checks))
    )
    return service.record("check_results", checks.with_status(results))


def aggregate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row count, mean score, reward median and null rate, and distinct statuses by survey."""
    return check_groups(
        Service(spark, data_dir).feed, ["survey_id"], QUESTIONNAIRE_CHECKS
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each file, distinguishing identical payloads from conflicts."""
    feed = Service(spark, data_dir).feed
    return keys.find_duplicate_keys(
        feed, ["file_name", *KEY_COLUMNS], ["status", "amount", "note"], "record_id"
    )


def key_spelling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that load as separate rows because the tenant varies in case or whitespace."""
    service = Service(spark, data_dir)
    key_variants = keys.find_key_variants(
        service.feed, service.read("response_store"), KEY_COLUMNS, "tenant"
    )
    return key_variants.withColumnRenamed("n_source_rows", "n_feed_rows")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each orphaned, late or mismatched survey_id and contact_id with its row count."""
    service = Service(spark, data_dir)
    feed = service.feed
    exports = service.read("contact_exports")
    survey_findings = links.check_parent_references(
        feed.select(
            "survey_id", "tenant", day_of("created_ts").alias("created_on"), "landed_ts"
        ),
        service.read("surveys").select(
            "survey_id", F.col("tenant").alias("owner"), "closed_on"
        ),
        id_col="survey_id",
        landed_col="landed_ts",
        unknown="survey_unknown",
        mismatches={
            "survey_other_tenant": F.col("tenant") != F.col("owner"),
            "survey_closed": F.col("created_on") > F.col("closed_on"),
        },
    )
    contact_findings = links.check_parent_references(
        feed.select("contact_id", day_of("landed_ts").alias("landed_on"), "landed_ts"),
        exports.groupBy("contact_id").agg(F.min("export_date").alias("first_export")),
        id_col="contact_id",
        landed_col="landed_ts",
        unknown="contact_unknown",
        mismatches={
            "contact_exported_later": F.col("first_export") > F.col("landed_on")
        },
    )
    return survey_findings.unionByName(contact_findings)


def reference_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contact's `merged_into` chain, flagging dangling references and cycles."""
    order_cols = ["export_date", "export_row_id"]
    exports = Service(spark, data_dir).read("contact_exports")
    merges = exports.select("contact_id", "merged_into", *order_cols)
    latest_df = get_latest_per_key(merges, ["contact_id"], order_cols)
    return links.resolve_chains(latest_df, "contact_id", "merged_into")


def version_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that arrive out of order or change the creation timestamp."""
    feed = Service(spark, data_dir).feed
    arrival_order = ["landed_ts", "record_id"]
    findings = check_version_order(
        feed, KEY_COLUMNS, arrival_order, "modified_ts", "created_ts"
    )
    return findings.select(
        "record_id", "finding", *KEY_COLUMNS, "row_ts", "expected_ts"
    )


def line_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uploaded files for completeness by finding gaps in their line numbers."""
    return find_sequence_gaps(
        Service(spark, data_dir).read("csv_lines"), ["file_name"], "line_no"
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rewards more than three standard deviations from their survey's mean."""
    feed = Service(spark, data_dir).feed
    return outliers.find_outliers(feed, "record_id", ["survey_id"], "amount")


def robust_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reward limits per survey by iteratively removing outliers until none remain."""
    records = (
        Service(spark, data_dir)
        .feed.select("record_id", "survey_id", "amount")
        .distinct()
    )
    return outliers.compute_robust_limits(records, ["survey_id"], "amount")


def learned_column_rules(
    spark: SparkSession, data_dir: str, until: str = "2024-02-01"
) -> DataFrame:
    """Fit and store reward and score ranges per tenant, then validate later rows against them."""
    service = Service(spark, data_dir)
    cols = ["amount", "score"]
    fitted_ranges = learning.fit_value_ranges(
        service.feed_until(until), ["tenant"], cols
    )
    docs = Docs(
        "The range last learned for each tenant and column; see `learning.range_checks`"
    )
    ranges = service.warehouse.publish_table(
        fitted_ranges, f"{MONITORING_SCHEMA}.learned_ranges", docs
    ).read()

    test_df = service.feed.where(F.col("landed_ts") >= F.lit(until).cast("date"))
    amount_counts, score_counts = (
        checks.count_failures(
            test_df.dropna(subset=col), [check], by=["tenant"]
        ).select(
            "tenant",
            F.lit(col).alias("column_name"),
            F.col("n_rows").alias("n_test"),
            F.col("n_failed").alias("n_violations"),
        )
        for col, check in zip(cols, learning.range_checks(ranges, ["tenant"], cols))
    )
    joined_df = join_on(
        ranges,
        amount_counts.unionByName(score_counts),
        ["tenant", "column_name"],
        "left",
    )
    status = F.when(
        checks.exceeds_failure_threshold(5, "n_violations", "n_test"), "fail"
    ).otherwise("pass")
    metric_cols = ["n_train", "n_test", "lower_bound", "upper_bound", "n_violations"]
    results = joined_df.fillna({"n_test": 0, "n_violations": 0})
    return results.select("tenant", "column_name", *metric_cols, status.alias("status"))


def suggest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest key, not-null, accepted-value, pattern and foreign key checks from the data."""
    service = Service(spark, data_dir)
    table_names = ("response_feed", "contact_exports", "surveys")
    return suggestions.suggest_checks(
        {name: service.read(name) for name in table_names}
    )
