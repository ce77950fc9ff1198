"""Tests for the five-stage corpus pipeline, from raw documents to packed sequences."""

import random

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLS,
    CORPUS_SCHEMA,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = f"{CORPUS_SCHEMA}, lang string, source string, n_chars long"


def make_documents_df(make_df, rows):
    return make_df(
        DOCUMENTS_SCHEMA,
        [
            (i, text, *["other"] * len(CONFLICTING_COLS), lang, None, 0)
            for i, text, lang in rows
        ],
    )


def write_tables(make_df, folder, rows, items) -> str:
    make_documents_df(make_df, rows).write.parquet(str(folder / "documents.parquet"))
    make_df("item_id long, text string", items).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, frame, tmp_path
):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(rng, 150, lang), lang)
        for i, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    footer = generate_text(rng, 15)
    item = generate_text(rng, 25)
    body = generate_text(rng, 80)
    rows = [
        *clean_rows,
        (100, clean_rows[0][1], "en"),
        (101, apply_random_edits(rng, clean_rows[3][1], 1), "en"),
        (102, f"{generate_text(rng, 80)}\n{footer}", "en"),
        (103, f"{body}\n{footer}", None),
        (104, f"{generate_text(rng, 80)} {item}", "en"),
        *[
            (i, text, None)
            for i, text in edge_case_rows()
            if i not in (9004, 9007, 9008)
        ],
    ]
    folder = write_tables(frame, tmp_path, rows, [(1, item)])
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        assert docs_df.schema == input_df.schema
        dropped_ids[name] = {
            i
            for (i,) in set(collect_sorted_rows(input_df, "doc_id"))
            - set(collect_sorted_rows(docs_df, "doc_id"))
        }
    assert dropped_ids == {
        "language_id": {None, 9000, 9001, 9002, 9009},
        "line_dedup": {100, 9003, 2**63 - 1},
        "jaccard_join": {101},
        "decontamination": {104},
    }
    deduplicated_row = docs_df.where("doc_id = 103").first()
    assert (deduplicated_row.text, deduplicated_row.n_chars, deduplicated_row.lang) == (
        body,
        len(body),
        "en",
    )
    assert collect_sorted_rows(docs_df.select(*CONFLICTING_COLS).distinct()) == [
        ("other",) * len(CONFLICTING_COLS)
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert collect_sorted_rows(
        packed_df.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, frame, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(frame, tmp_path, [], [])).isEmpty()


def test_drops_only_texts_without_letters_when_no_language_labels_exist(spark, frame):
    docs_df = make_documents_df(
        frame, [(1, "some words", None), (2, "123", None), (3, None, None)]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [(1, None)]
