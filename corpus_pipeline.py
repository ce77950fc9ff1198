"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents and benchmark> <new output folder>

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of column names.
Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and empty input
produces empty output. Texts are never truncated.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.corpus import deduplicate_by_id
from tablekeep.llm.decontamination import flag_contamination
from tablekeep.llm.jaccard import jaccard_join
from tablekeep.llm.language import LETTER_PATTERN, train_language_model
from tablekeep.llm.lines import deduplicate_lines
from tablekeep.llm.packing import pack_documents
from tablekeep.llm.queries import TOKENIZER_FILE, read_table
from tablekeep.session import session_builder
from tablekeep.sources.scratch import CheckpointScope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on documents with a `lang` label and fills in the missing labels. If no
    document is labeled, the ambiguity filter is skipped and every text with a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return deduplicate_by_id(docs).where(F.col("text").rlike(LETTER_PATTERN))
    prediction = model.identify(spark, "text")
    predictions_df = deduplicate_by_id(docs).select(
        F.struct("*").alias("doc"), F.inline(F.array(prediction))
    )
    labeled_doc = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return (
        predictions_df.where("NOT is_ambiguous")
        .select(labeled_doc.alias("doc"))
        .select("doc.*")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents that lose every line.

    `n_chars` is recomputed from the cleaned text. Null and empty texts pass through unchanged.
    """
    deduped_df = deduplicate_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    doc = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster. Texts with no words are all kept."""
    return _exclude_documents(docs, jaccard_join(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a `benchmark` item. Null and empty texts are kept."""
    flags_df = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, flags_df.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents as segments of 2,048-token sequences; see `pack_documents`."""
    return pack_documents(docs, TOKENIZER_FILE, end_id=1)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = ()
    with CheckpointScope() as checkpoints:
        for _, stage in STAGES:
            docs = checkpoints.write(stage(spark, docs, sf_dir))
            checkpoints.release(*previous_outputs)
            previous_outputs = (docs,)
        return checkpoints.result(docs)


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_id(docs).alias("kept")
    excluded_ids_df = excluded_df.select("doc_id").hint("shuffle_hash").alias("dropped")
    return deduped_df.join(
        excluded_ids_df, F.col("kept.doc_id") == F.col("dropped.doc_id"), "left_anti"
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(session_builder("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(
        sys.argv[2]
    )
