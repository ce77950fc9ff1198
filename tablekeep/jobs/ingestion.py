"""Ingest uploaded CSV files and JSON answer files into warehouse tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.jobs.service import (
    MARCH_1_RUN_TS,
    KEY_COLUMNS,
    MAIN_COLUMNS,
    RESPONSES_LOAD_SPEC,
    Service,
)
from tablekeep.operators.parsing import parse_csv_lines, parse_json_lines
from tablekeep.plans.ingestion import (
    LINE_KEY,
    IngestionConfig,
    ingest_lines,
    read_ingested_lines,
)
from tablekeep.plans.loading import load_table
from tablekeep.sources.warehouse import PERSISTENT, RAW
from tablekeep.spec import LoadSpec, Run
from tablekeep.streaming.landing import ingest_folder

UPLOAD_SCHEMA = """
    tenant string, response_id bigint, status string, amount decimal(18,2), note string,
    created_ts timestamp_ntz, modified_ts timestamp_ntz"""
SUBMISSION_SCHEMA = """
    tenant string, response_id bigint, modified_ts timestamp_ntz, finished boolean,
    duration_s bigint, answers array<map<string,string>>"""
ANSWER_LIST_SCHEMA = """
    tenant string, response_id bigint NOT NULL,
    answers array<struct<question:string,value:string>> NOT NULL"""

UPLOAD = Run(job_id="upload", run_ts=MARCH_1_RUN_TS)
ANSWERS = LoadSpec(
    key_cols=[*KEY_COLUMNS, "question"],
    tracked_cols=["answer_value", "file_name"],
    order_by=["landed_ts", *LINE_KEY, "position"],
)


def build_upload_intake(service: Service) -> IngestionConfig:
    """Build the ingestion config for uploaded CSV response files."""
    return IngestionConfig(
        parse_csv_lines,
        UPLOAD_SCHEMA,
        raw=service.log(RAW, "uploads", "Typed rows of uploaded response files"),
        quarantine=service.log(
            RAW, "rejected_uploads", "Uploaded lines that could not be read"
        ),
        has_header=True,
    )


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded CSV lines into typed rows, quarantine invalid lines, and list each outcome."""
    service = Service(spark, data_dir)
    config = build_upload_intake(service)
    ingest_lines(service.read("csv_lines"), config)
    data_cols = [*KEY_COLUMNS, "status", "amount", "note", "created_ts", "modified_ts"]
    return read_ingested_lines(config).select(*LINE_KEY, "outcome", *data_cols)


def ingest_landed_uploads(service: Service, landing_dir: str, job_id: str) -> DataFrame:
    """Ingest new CSV files from `landing_dir` and return every line ingested so far."""
    config = replace(
        build_upload_intake(service),
        raw=service.log(
            RAW, "landed_uploads", "Typed rows of the files in the landing folder"
        ),
        quarantine=service.log(
            RAW, "rejected_landed_uploads", "Their lines that could not be read"
        ),
    )
    ingest_folder(
        landing_dir, config, service.warehouse.progress_folder("landed_uploads"), job_id
    )
    metadata_cols = [
        "file_name",
        F.col("line_no").alias("file_line"),
        "job_id",
        "outcome",
    ]
    data_cols = [*KEY_COLUMNS, "status", "amount", "note", "created_ts", "modified_ts"]
    return read_ingested_lines(config).select(*metadata_cols, *data_cols, "raw_line")


def ingest_json_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON lines into typed rows with nested answers, and quarantine invalid lines."""
    service = Service(spark, data_dir)
    config = IngestionConfig(
        parse_json_lines,
        SUBMISSION_SCHEMA,
        raw=service.log(RAW, "submissions", "Typed rows of the daily answer files"),
        quarantine=service.log(
            RAW, "rejected_submissions", "Answer lines that could not be read"
        ),
    )
    ingest_lines(service.read("json_lines"), config)
    n_answers = F.array_size("answers").alias("n_answers")
    data_cols = [*KEY_COLUMNS, "modified_ts", "finished", "duration_s"]
    return read_ingested_lines(config).select(
        *LINE_KEY, "outcome", *data_cols, n_answers
    )


def csv_to_table_load(
    spark: SparkSession, data_dir: str, run: Run = UPLOAD
) -> DataFrame:
    """Load CSV uploads end to end: parse, quarantine, and upsert the latest record per key."""
    service = Service(spark, data_dir)
    config = build_upload_intake(service)
    responses_table = service.responses()
    ingest_lines(service.read("csv_lines"), config)
    spec = replace(RESPONSES_LOAD_SPEC, ts_cols=(), order_by=["modified_ts", *LINE_KEY])
    data_rows_df = config.raw.read().where(F.col("line_no") > 1)
    load_table(data_rows_df, responses_table, spec, run)
    return responses_table.read().select(*MAIN_COLUMNS)


def json_answers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest answer per response and question into a child table, in monthly batches."""
    service = Service(spark, data_dir)
    config = IngestionConfig(
        parse_json_lines,
        ANSWER_LIST_SCHEMA,
        raw=service.log(
            RAW, "answer_lists", "The answers of each delivered submission"
        ),
        quarantine=service.log(
            RAW, "rejected_answer_lists", "Lines without usable answers"
        ),
    )
    ingest_lines(service.read("json_lines"), config)
    exploded_df = config.raw.read().select(
        "*", F.posexplode("answers").alias("position", "answer")
    )
    answers_df = exploded_df.withColumns(
        {"question": F.col("answer.question"), "answer_value": F.col("answer.value")}
    ).where(F.col("question").isNotNull())

    table = service.table(PERSISTENT, "answers", "The current answers of each response")
    landed_before_february = F.col("landed_ts") < F.lit("2024-02-01").cast("date")
    january_run = Run(job_id="january", run_ts=datetime(2024, 2, 1, 1))
    february_run = Run(job_id="february", run_ts=MARCH_1_RUN_TS)
    load_table(answers_df.where(landed_before_february), table, ANSWERS, january_run)
    load_table(answers_df.where(~landed_before_february), table, ANSWERS, february_run)
    return table.read().select(*ANSWERS.columns, "created_ts", "modified_ts")
