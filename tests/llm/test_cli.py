"""Tests for the corpus operator CLI. All texts and hosts are synthetic."""

import random

import pytest

from tablekeep.llm.cli import main
from tablekeep.llm.queries import TOKENIZER_FILE
from tablekeep.llm.token_files import read_token_files
from tests.llm.samples import generate_text
from tests.support import collect_sorted_rows

ENGLISH, GERMAN = (generate_text(random.Random(1), 60, lang) for lang in ("en", "de"))
TOKENIZER_ARGS = ["--tokenizer", TOKENIZER_FILE, "--end-id", "7"]
TABLES = {
    "docs": (
        "doc_id long, text string, lang string",
        [(1, ENGLISH, "en"), (2, ENGLISH, None), (3, GERMAN, "de")],
    ),
    "benchmark": ("item_id long, text string", [(1, GERMAN)]),
    "labels": ("doc_id long, toxic int", [(1, 0), (3, 0)]),
    "pages": (
        "page_id long, url string",
        [(1, "http://a.test/x"), (2, "http://b.test/x")],
    ),
    "rules": ("host string, path string, verdict string", [("a.test", "/", "allow")]),
}


@pytest.fixture(scope="module")
def tables(frame, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        frame(schema, rows).coalesce(1).write.parquet(str(folder / name))
    return {name: str(folder / name) for name in TABLES}


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("languages docs", "lang_pred", ["en", "en", "de"]),
        ("urls --rules rules --default block pages", "verdict", ["allow", "block"]),
        ("toxicity --labels labels docs", "n_words", [60, 60, 60]),
        (
            "contamination --benchmark benchmark docs",
            "contaminated",
            [False, False, True],
        ),
        ("near-duplicates docs", "component_id", [1, 1, 3]),
        ("fingerprints docs", "n_near", [1, 1, 0]),
        ("lines docs", "text", [ENGLISH, "", GERMAN]),
        ("substrings docs", "kept", [ENGLISH.encode(), b"", GERMAN.encode()]),
    ],
)
def test_command_writes_one_row_per_input_row(
    spark, tables, tmp_path, command, column, expected
):
    output_path = str(tmp_path / "result")
    main([*[tables.get(arg, arg) for arg in command.split()], output_path])
    result_df = spark.read.parquet(output_path)
    assert [row[column] for row in sorted(result_df.collect())] == expected


def test_packed_sequences_and_token_files_have_equal_token_counts(
    spark, tables, tmp_path
):
    main(["token-files", tables["docs"], f"{tmp_path}/files", *TOKENIZER_ARGS])
    main(
        [
            "sequences",
            tables["docs"],
            f"{tmp_path}/packed",
            *TOKENIZER_ARGS,
            "--length",
            "64",
        ]
    )
    n_tokens = sum(
        n
        for (n,) in collect_sorted_rows(
            read_token_files(spark, f"{tmp_path}/files"), "n_tokens"
        )
    )
    lengths = [
        n
        for (n,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/packed"), "n_tokens"
        )
    ]
    assert (sum(lengths), max(lengths)) == (n_tokens, 64)


def test_rejects_existing_output_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["lines", f"{tmp_path}/missing", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
