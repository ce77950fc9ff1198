"""Tests for the CLI, using the example table config."""

import json
from pathlib import Path

import pytest

from tablekeep import Run, cli
from tablekeep.jobs import loading_sql
from tablekeep.jobs.service import WAREHOUSE_CONFIG_KEY
from tablekeep.project import Project
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "responses.toml"
WEEK_1 = ("--start", "2024-01-01", "--end", "2024-01-08")
WEEK_2 = ("--start", "2024-01-08", "--end", "2024-01-15")
TABLE_CONFIG_TEMPLATE = '[[table]]\nname = "{}"\nsource = "{}"\nload = {{ key_cols = ["id"], tracked_cols = [] }}\n'


@pytest.fixture
def call(capsys, warehouse):
    def run_cli(command, data_dir, *arguments):
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--prefix",
            warehouse.prefix,
            "--buckets",
            "2",
        ]
        exit_code = cli.main(
            [
                command,
                str(EXAMPLE_CONFIG_PATH),
                *arguments,
                *warehouse_args,
                "--var",
                f"data={data_dir}",
            ]
        )
        output = capsys.readouterr()
        return (
            exit_code,
            [json.loads(line) for line in output.out.splitlines()],
            output.err,
        )

    return run_cli


def test_loads_and_checks_configured_tables_across_layers(call, warehouse, sample_dir):
    exit_code, (_, responses, _), _ = call("load", sample_dir, *WEEK_1)
    expected = run_sql(sample_dir, loading_sql.LOAD_SUMMARY).select(
        "n_inserted, n_updated"
    )
    assert (exit_code, [(responses["n_inserted"], responses["n_updated"])]) == (
        0,
        expected.fetchall(),
    )

    _, (_, upstream, downstream), _ = call("load", sample_dir, *WEEK_2)
    assert downstream["n_source_rows"] == upstream["n_inserted"] + upstream["n_updated"]
    shared_cols = ("tenant", "response_id", "status", "amount")
    psa_rows = collect_sorted_rows(
        warehouse.table("psa_survey.responses").read(), *shared_cols
    )
    assert (
        collect_sorted_rows(
            warehouse.dated_table("dwh_survey.responses").read(), *shared_cols
        )
        == psa_rows
    )

    _, rerun_output, _ = call("load", sample_dir, *WEEK_2, "--select", "dwh_survey")
    assert [(line["n_inserted"], line["n_updated"]) for line in rerun_output] == [
        (0, 0)
    ]
    exit_code, results, _ = call("check", sample_dir)
    assert (exit_code, len(results)) == (0, 7)


def test_backfill_propagates_to_downstream_layers(call, warehouse, awkward_dir):
    call("load", awkward_dir, *WEEK_1)
    call(
        "backfill",
        awkward_dir,
        "psa_survey.responses",
        "--ts-col",
        "landed_ts",
        *WEEK_2[:2],
    )
    shared_cols = ("tenant", "response_id", "status", "amount")
    psa_df = warehouse.table("psa_survey.responses").read()
    assert not psa_df.where("data_interval_start = '2024-03-10'").isEmpty()
    dwh_df = warehouse.dated_table("dwh_survey.responses").read()
    assert collect_sorted_rows(dwh_df, *shared_cols) == collect_sorted_rows(
        psa_df, *shared_cols
    )


def test_monitor_uses_metrics_from_previous_runs_as_baseline(call, sample_dir):
    call("monitor", sample_dir, "--start", "2024-01-01", "--end", "2024-01-20")
    exit_code, alerts, _ = call(
        "monitor", sample_dir, "--start", "2024-01-20", "--end", "2024-01-21"
    )
    assert exit_code == 0
    assert [(a["day"], a["metric"], a["metric_value"]) for a in alerts] == [
        ("2024-01-20", "freshness_seconds", pytest.approx(25 * 3600, abs=3600)),
        ("2024-01-20", "row_count", 0),
    ]


def test_loads_configured_table_from_landing_files(tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("id\n7\n")
    (tmp_path / "tables.toml").write_text("""
        [[table]]
        name = "psa_shop.ids"
        source = "{inbox}"
        file_format = "csv"
        file_schema = "id int"
        load = { key_cols = ["id"], tracked_cols = ["file_name"] }
        """)
    project = Project.from_file(
        tmp_path / "tables.toml", warehouse, inbox=str(tmp_path / "inbox")
    )
    project.load(Run())
    assert collect_sorted_rows(
        warehouse.table("psa_shop.ids").read(), "id", "file_name"
    ) == [(7, "a.csv")]


def test_raw_table_ingests_each_file_once_and_quarantines_malformed_lines(
    tmp_path, warehouse
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    file_config = (
        'file_format = "csv"\nfile_schema = "id int"\nraw_table = "raw_shop.ids"'
    )
    (tmp_path / "tables.toml").write_text(
        TABLE_CONFIG_TEMPLATE.format("psa_shop.ids", landing_dir) + file_config
    )
    project = Project.from_file(tmp_path / "tables.toml", warehouse)
    for name, text in (("a.csv", "id\n7\nseven\n"), ("b.csv", "id\n8\n")):
        (landing_dir / name).write_text(text)
        project.load(Run())
    assert collect_sorted_rows(warehouse.table("psa_shop.ids").read(), "id") == [
        (7,),
        (8,),
    ]
    rejected_df = warehouse.log("raw_shop.ids_rejected").read()
    assert collect_sorted_rows(rejected_df, "file_name", "line_no") == [("a.csv", 3)]


def test_check_error_returns_failure_exit_code(call, awkward_dir):
    call("load", awkward_dir, "--select", "psa_survey.surveys")
    call(
        "backfill",
        awkward_dir,
        "psa_survey.responses",
        "--ts-col",
        "landed_ts",
        "--full-refresh",
    )
    exit_code, results, _ = call("check", awkward_dir)
    assert exit_code == cli.CHECKS_FAILED
    assert {line["check_name"]: line["status"] for line in results}[
        "key_not_null"
    ] == "error"


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--select", "psa_survey.responses"], "interval bound"),
        (["--select", "psa"], "no table or schema"),
    ],
)
def test_rejects_invalid_arguments_with_error_message(
    call, sample_dir, arguments, complaint
):
    exit_code, output, stderr = call("load", sample_dir, *arguments)
    assert (exit_code, output) == (cli.REFUSED, [])
    assert complaint in stderr


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            TABLE_CONFIG_TEMPLATE.format("a.t", "/x") + "colour = 1",
            "table a.t: .*colour",
        ),
        (TABLE_CONFIG_TEMPLATE.format("a.t", "/x") * 2, "twice"),
        (
            TABLE_CONFIG_TEMPLATE.format("b.t", "a.t")
            + TABLE_CONFIG_TEMPLATE.format("a.t", "/x"),
            "declared before it",
        ),
    ],
)
def test_rejects_invalid_table_config(tmp_path, warehouse, text, complaint):
    (tmp_path / "tables.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Project.from_file(tmp_path / "tables.toml", warehouse)


def test_job_writes_to_given_warehouse_and_output_path(
    spark, set_conf, lasting_warehouse, tmp_path, awkward_dir
):
    set_conf(WAREHOUSE_CONFIG_KEY, "")
    path_args = [
        "--warehouse",
        lasting_warehouse.root,
        "--output",
        str(tmp_path / "result"),
    ]
    assert cli.main(["job", "load_summary", awkward_dir, *path_args]) == 0
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, awkward_dir, loading_sql.LOAD_SUMMARY)
    assert collect_sorted_rows(
        spark.table("monitoring.load_counts"), *result_df.columns
    ) == collect_sorted_rows(result_df)
    assert spark.table("psa_survey.responses").count() == result_df.first().n_rows_after
