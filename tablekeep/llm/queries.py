"""Queries that run each operator with production settings on the full tables in a directory.

The directory contains the `documents`, `pages`, `benchmark` and `labels` Parquet tables. Large
outputs, such as token ids or cleaned texts, are reported as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.corpus import assign_fold
from tablekeep.llm.decontamination import flag_contamination
from tablekeep.llm.jaccard import jaccard_join
from tablekeep.llm.language import identify_languages, train_language_model
from tablekeep.llm.lines import deduplicate_lines
from tablekeep.llm.packing import pack_documents
from tablekeep.llm.substrings import remove_repeated_substrings
from tablekeep.llm.token_files import (
    as_uint32_bytes,
    read_token_files,
    write_token_files,
)
from tablekeep.llm.toxicity import score_toxicity, train_toxicity_model
from tablekeep.llm.urls import ALLOW, BLOCK, classify_urls, create_url_rules
from tablekeep.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (`held_out`) from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under `URL_RULES`, with the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE, end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, along with the removed runs."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).drop("original")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as ORC token files, then read back their token counts and checksums."""
    path = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"), path, TOKENIZER_FILE, end_id=0
    )
    checksum = F.crc32(as_uint32_bytes(spark, "ids")).alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding one of three folds (`held_out`) from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def removed_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing previously seen 100-byte substrings."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
