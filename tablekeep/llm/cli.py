"""Apply one corpus operator to a Parquet table, and write its whole result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablekeep.llm.decontamination import flag_contamination
from tablekeep.llm.jaccard import jaccard_join
from tablekeep.llm.language import identify_languages, train_language_model
from tablekeep.llm.lines import deduplicate_lines
from tablekeep.llm.packing import assemble_sequences, pack_documents
from tablekeep.llm.simhash import fingerprints, find_near_duplicates
from tablekeep.llm.substrings import remove_repeated_substrings
from tablekeep.llm.token_files import write_token_files
from tablekeep.llm.toxicity import score_toxicity, train_toxicity_model
from tablekeep.llm.urls import ALLOW, BLOCK, classify_urls
from tablekeep.session import session_builder
from tablekeep.sources.folders import Folder
from tablekeep.sources.scratch import temporarily

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, failing fast if the output folder already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("tablekeep-llm").getOrCreate()
    )
    file_system, output_path = Folder(spark, args.output).hadoop_path()
    if file_system.exists(output_path):
        parser.error(f"{args.output} exists already")
    args.command(spark.read.parquet(args.input), args)


def _run_language_id(docs: DataFrame, args: Arguments) -> None:
    model = train_language_model(
        docs.sparkSession.read.parquet(args.examples or args.input)
    )
    identify_languages(docs, model).write.parquet(args.output)


def _run_url_filter(pages: DataFrame, args: Arguments) -> None:
    rules = pages.sparkSession.read.parquet(args.rules)
    classify_urls(pages, rules, args.default).write.parquet(args.output)


def _run_toxicity_scoring(docs: DataFrame, args: Arguments) -> None:
    model = train_toxicity_model(docs, docs.sparkSession.read.parquet(args.labels))
    score_toxicity(docs, model).write.parquet(args.output)


def _run_contamination_check(docs: DataFrame, args: Arguments) -> None:
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    flag_contamination(docs, benchmark).write.parquet(args.output)


def _run_jaccard_join(docs: DataFrame, args: Arguments) -> None:
    jaccard_join(docs, args.shingle_words, args.percent).write.parquet(args.output)


def _run_fingerprint_matching(docs: DataFrame, args: Arguments) -> None:
    with temporarily(fingerprints(docs)) as fingerprints_df:
        find_near_duplicates(fingerprints_df, args.radius, args.blocks).write.parquet(
            args.output
        )


def _run_line_dedup(docs: DataFrame, args: Arguments) -> None:
    deduplicated_df = deduplicate_lines(docs, args.min_lines, args.min_chars)
    deduplicated_df.drop("original").write.parquet(args.output)


def _run_substring_dedup(docs: DataFrame, args: Arguments) -> None:
    remove_repeated_substrings(docs, args.min_bytes).write.parquet(args.output)


def _run_sequence_packing(docs: DataFrame, args: Arguments) -> None:
    chunks_df = pack_documents(docs, args.tokenizer, args.end_id, args.length)
    assemble_sequences(chunks_df, args.pad_id, args.length).write.parquet(args.output)


def _run_token_export(docs: DataFrame, args: Arguments) -> None:
    write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablekeep.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "input", help="table of doc_id and text; for urls, of page_id and url"
        )
        subparser.add_argument("output", help="new folder for the result")
        return subparser

    languages_parser = add_command(
        "languages", _run_language_id, "identify each document's language"
    )
    languages_parser.add_argument(
        "--examples", help="table of doc_id, text and lang; else the input"
    )

    urls_parser = add_command(
        "urls", _run_url_filter, "allow or block each page by its URL"
    )
    urls_parser.add_argument(
        "--rules", required=True, help="table of host, path and verdict"
    )
    urls_parser.add_argument(
        "--default", choices=(ALLOW, BLOCK), default=ALLOW, help="if no rule fits"
    )

    toxicity_parser = add_command(
        "toxicity",
        _run_toxicity_scoring,
        "score each document and locate its toxic passages",
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="table of doc_id and toxic"
    )

    contamination_parser = add_command(
        "contamination", _run_contamination_check, "flag documents with benchmark items"
    )
    contamination_parser.add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )

    jaccard_parser = add_command(
        "near-duplicates", _run_jaccard_join, "group documents by Jaccard similarity"
    )
    jaccard_parser.add_argument("--shingle-words", type=int, default=5)
    jaccard_parser.add_argument(
        "--percent", type=int, default=80, help="least similarity of a link"
    )

    fingerprints_parser = add_command(
        "fingerprints",
        _run_fingerprint_matching,
        "fingerprint documents and count their neighbours",
    )
    fingerprints_parser.add_argument(
        "--radius", type=int, default=3, help="most differing bits of neighbours"
    )
    fingerprints_parser.add_argument(
        "--blocks", type=int, default=6, help="must exceed the radius"
    )

    lines_parser = add_command(
        "lines", _run_line_dedup, "delete runs of lines that occurred before"
    )
    lines_parser.add_argument("--min-lines", type=int, default=1)
    lines_parser.add_argument("--min-chars", type=int, default=40)

    substrings_parser = add_command(
        "substrings",
        _run_substring_dedup,
        "remove long byte strings that occurred before",
    )
    substrings_parser.add_argument("--min-bytes", type=int, default=100)

    sequences_parser = add_command(
        "sequences",
        _run_sequence_packing,
        "pack similar documents into training sequences",
    )
    sequences_parser.add_argument("--length", type=int, default=2048)
    sequences_parser.add_argument("--pad-id", type=int, default=0)
    for subparser in (
        sequences_parser,
        add_command("token-files", _run_token_export, "write token ids as ORC files"),
    ):
        subparser.add_argument(
            "--tokenizer", required=True, help="file, or its name in $TOKENIZER_DIR"
        )
        subparser.add_argument(
            "--end-id", type=int, required=True, help="appended to each document"
        )
    return parser
