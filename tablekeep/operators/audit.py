"""Audit loaded tables: source reconciliation, audit column checks and catalog metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablekeep.functions.hashing import to_comparable
from tablekeep.operators.columns import project_columns
from tablekeep.operators.history import list_differing_columns
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.spec import LoadSpec


def reconcile(source: DataFrame, target: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the keys where `target` differs from the latest records across all of `source`.

    `finding` is 'source_only', 'target_only' or 'differs'. Only 'differs' sets `differing_columns`.
    """
    key = F.struct(*spec.key_cols)
    versions = project_columns(source, spec, also=spec.order_by)
    latest = get_latest_per_key(
        versions.withColumn("_key", key).drop(*spec.key_cols), ["_key"], spec.order_by
    )
    values = F.struct(*[to_comparable(target, col) for col in spec.tracked_cols])
    joined = latest.select("_key", values.alias("_source")).join(
        target.select(key.alias("_key"), values.alias("_target")), "_key", "full"
    )
    source_row = F.col("_source")
    target_row = F.col("_target")
    diff_cols = list_differing_columns(
        {name: (source_row[name], target_row[name]) for name in spec.tracked_cols}
    )
    finding = (
        F.when(target_row.isNull(), "source_only")
        .when(source_row.isNull(), "target_only")
        .when(diff_cols != "", "differs")
    )
    return joined.select(
        "_key.*",
        finding.alias("finding"),
        F.when(finding == "differs", diff_cols).alias("differing_columns"),
    ).where(F.col("finding").isNotNull())


def build_audit_trail(df: DataFrame) -> DataFrame:
    """Summarize the rows last written by each run and count those with inconsistent audit columns.

    A load always sets `created_by`, never sets `modified_ts` earlier than `created_ts`, and sets
    `modified_ts` equal to `loaded_at`. Rows that violate these invariants were edited manually.
    """
    created = F.col("created_ts")
    modified = F.col("modified_ts")
    is_consistent = F.col("created_by").isNotNull() & (modified >= created)
    is_consistent = F.coalesce(
        is_consistent & (modified == F.col("loaded_at")), F.lit(False)
    )
    return df.groupBy("job_id", "modified_by").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_consistent & (modified == created)).alias("n_inserted"),
        F.count_if(is_consistent & (modified > created)).alias("n_updated"),
        F.count_if(~is_consistent).alias("n_inconsistent"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per catalog table column, with its position, non-null count and comments."""
    table = spark.catalog.getTable(name)
    df = spark.table(name)

    def describe_column(position: int, field: StructField) -> Column:
        return F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("n_rows"),
            F.count(field.name).alias("n_filled"),
            F.lit(table.description or "").alias("table_description"),
            F.lit(field.metadata.get("comment", "")).alias("column_description"),
        )

    columns = F.array(
        *[describe_column(*item) for item in enumerate(df.schema, start=1)]
    )
    return df.agg(columns.alias("_columns")).select(
        F.lit(table.database).alias("schema_name"),
        F.lit(table.name).alias("table_name"),
        F.inline("_columns"),
    )
