"""Source schemas, load configuration and data quality checks for the survey service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.operators.checks import (
    ForeignKeyCheck,
    RowCheck,
    UniqueCheck,
    accepted_values,
    in_range,
    matches,
    not_null,
)
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.plans.records import monitoring_log, record
from tablekeep.sources.catalog import Docs
from tablekeep.sources.folders import Folder
from tablekeep.sources.logs import LogTable
from tablekeep.sources.scratch import create_scratch_folder
from tablekeep.sources.tables import Table
from tablekeep.sources.warehouse import PERSISTENT, Warehouse, layer_name
from tablekeep.spec import LoadSpec, Run

SOURCE_SYSTEM = "survey"
WAREHOUSE_CONFIG_KEY = "spark.tablekeep.warehouse"

_RAW_LINES_SCHEMA = (
    "file_name string, line_no int, raw_line string, landed_ts timestamp_ntz"
)
SCHEMAS = {
    "response_feed": """
        record_id bigint, tenant string, response_id bigint, survey_id bigint, contact_id bigint,
        status string, amount decimal(18,2), score int, note string, channel string,
        file_name string, created_ts timestamp_ntz, modified_ts timestamp_ntz,
        landed_ts timestamp_ntz""",
    "contact_exports": """
        export_row_id bigint, export_date date, contact_id bigint, email string, segment string,
        opted_out boolean, tags array<string>,
        address struct<city:string,postcode:string,country:string>, merged_into bigint,
        file_name string""",
    "surveys": "survey_id bigint, tenant string, title string, category string, closed_on date",
    "csv_lines": _RAW_LINES_SCHEMA,
    "json_lines": _RAW_LINES_SCHEMA,
}

COLUMN_DOCS = {
    "record_id": "Id given at landing; repeats only in exact copies of a row",
    "tenant": "The customer that owns the response; with response_id, the business key",
    "response_id": "The response's id within its tenant",
    "survey_id": "The questionnaire that was answered",
    "contact_id": "The person who answered",
    "status": "open, partial, closed or expired, as delivered",
    "amount": "The reward paid",
    "score": "The rating given, from 0 to 10",
    "note": "Free text",
    "channel": "How the response came in",
    "file_name": "The file that delivered the row",
    "landed_ts": "When the row arrived, in UTC",
}
SOURCE_TIME_DOCS = {
    "created_ts": "When the service created the response, by its own clock",
    "modified_ts": "When the service last changed the response, by its own clock",
}

KEY_COLUMNS = ("tenant", "response_id")
VALUE_COLUMNS = ("status", "amount", "note", "file_name")
SOURCE_TIME_COLUMNS = ("modified_ts", "created_ts")
VERSION_ORDER = ("modified_ts", "record_id")
RESPONSES_LOAD_SPEC = LoadSpec(
    KEY_COLUMNS, VALUE_COLUMNS, ts_cols=SOURCE_TIME_COLUMNS, order_by=VERSION_ORDER
)
MAIN_AUDIT_COLUMNS = ("job_id", "created_ts", "modified_ts")
MAIN_COLUMNS = (*KEY_COLUMNS, *VALUE_COLUMNS, *MAIN_AUDIT_COLUMNS)

FIRST_DELIVERY_RUN = Run(
    "2024-01-01", "2024-01-08", "run_b", "loader_b", datetime(2024, 1, 8, 1)
)
WEEK_1_RUN = Run(
    "2024-01-01", "2024-01-08", "week_1", "loader_b", datetime(2024, 1, 8, 1)
)
WEEK_2_RUN = Run(
    "2024-01-08", "2024-01-15", "week_2", "loader_b", datetime(2024, 1, 15, 1)
)
MARCH_1_RUN_TS = datetime(2024, 3, 1, 1)

KEY_NOT_NULL = not_null(*KEY_COLUMNS, name="key_not_null")
STATUS_ACCEPTED = accepted_values("status", ["open", "partial", "closed", "expired"])
SCORE_RANGE = in_range("score", 0, 10)
AMOUNT_RANGE = in_range("amount", low=0)
TENANT_PATTERN = matches("tenant", "[a-z]+")
TIME_ORDER = RowCheck("time_order", "modified_ts >= created_ts")
RECORD_ID_UNIQUE = UniqueCheck("record_id_unique", ["record_id"])
VALUE_CHECKS = {"status": STATUS_ACCEPTED, "score": SCORE_RANGE, "amount": AMOUNT_RANGE}


def get_table_name(layer: str, table: str) -> str:
    """Return the qualified name of a survey service table in the given layer."""
    return layer_name(layer, SOURCE_SYSTEM, table)


@dataclass
class Service:
    """Provides access to the source tables in `data_dir` and their target warehouse."""

    spark: SparkSession
    data_dir: str
    into: Warehouse | None = None

    def path(self, table: str) -> str:
        """Return the Parquet path of a source table."""
        return (Folder(self.spark, self.data_dir) / f"{table}.parquet").path

    def read(self, table: str) -> DataFrame:
        """Read a source table, applying its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    @cached_property
    def feed(self) -> DataFrame:
        """The response feed, including every version of each response."""
        return self.read("response_feed")

    def feed_until(self, cutoff_date: str | None) -> DataFrame:
        """Return feed rows that landed before `cutoff_date`, or all rows if it is None."""
        return (
            self.feed.where(F.col("landed_ts") < F.lit(cutoff_date).cast("date"))
            if cutoff_date
            else self.feed
        )

    def current_responses(
        self, cols: list[str], cutoff_date: str | None = None
    ) -> DataFrame:
        """Return the key and `cols` of each response's latest version in `feed_until`."""
        versions_df = self.feed_until(cutoff_date).select(
            *KEY_COLUMNS, *VERSION_ORDER, *cols
        )
        return get_latest_per_key(versions_df, KEY_COLUMNS, VERSION_ORDER).drop(
            *VERSION_ORDER
        )

    def survey_known(self) -> ForeignKeyCheck:
        """Build a foreign key check that `survey_id` exists in the surveys table."""
        return ForeignKeyCheck("survey_known", ["survey_id"], self.read("surveys"))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse: `into` if set, otherwise the one at `spark.tablekeep.warehouse`.

        If neither is set, the job is a trial run and uses an empty warehouse in the shared scratch
        folder, with a unique schema prefix.
        """
        if self.into:
            return self.into
        if root := self.spark.conf.get(WAREHOUSE_CONFIG_KEY, None):
            return Warehouse(self.spark, root)
        folder = create_scratch_folder(self.spark, "warehouse")
        return Warehouse(self.spark, folder.path, f"trial_{folder.name[-12:]}_")

    def responses(self, layer: str = PERSISTENT, *, from_store: bool = True) -> Table:
        """Return a layer's current responses table, seeded from `response_store` if `from_store`."""
        docs = Docs(
            "The current state of each response, one row per business key", COLUMN_DOCS
        )
        seed_path = self.path("response_store") if from_store else None
        return self.warehouse.table(get_table_name(layer, "responses"), docs, seed_path)

    def table(self, layer: str, table: str, description: str) -> Table:
        """Return a warehouse table with the service's column documentation."""
        return self.warehouse.table(
            get_table_name(layer, table), Docs(description, COLUMN_DOCS)
        )

    def log(
        self, layer: str, table: str, description: str, by: Sequence[str] = ()
    ) -> LogTable:
        """Return a log table for ingested rows that retain their source timestamps."""
        docs = Docs(description, COLUMN_DOCS | SOURCE_TIME_DOCS)
        return self.warehouse.log(get_table_name(layer, table), docs, by)

    def monitoring(self, log_name: str, by: Sequence[str] = ()) -> LogTable:
        """Return a log table in the monitoring schema."""
        return monitoring_log(self.warehouse, log_name, by)

    def record(
        self,
        log_name: str,
        df: DataFrame,
        about: str = "response_feed",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Append `df` to a monitoring log for this job's run and return the stored rows."""
        return record(self.monitoring(log_name, by), df, about, self._manual_run)

    @cached_property
    def _manual_run(self) -> Run:
        return Run()
