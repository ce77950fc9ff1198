"""Store a tokenized corpus as ORC files that support parallel reads and lookups by document id.

The files contain one row per document in ascending id order. Token ids are an integer array, which
ORC stores with run-length encoding. Each stripe can be read by a separate task. Filters on `doc_id`
skip stripes using their statistics, and row groups using the row index and a Bloom filter. The
`_shards` directory records each file's starting token offset and is written last.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.batches import to_binary_array, to_list_array, iter_text_batches
from tablekeep.llm.corpus import documents
from tablekeep.llm.tokenizing import ENCODING_BATCH_BYTES, Vocabulary
from tablekeep.llm.workers import Batches, map_batches, ship_package

_ROW_SCHEMA = "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long, first_doc_id long, last_doc_id long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings for stripes (parallel reads) and row groups (lookups, >= 1,000 rows)."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1000
    bloom_error_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            # Format 0.12 enables RLE v2: repeat encoding, delta encoding and bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
            # Rows are whole documents, so the writer must check memory usage far more often.
            "orc.row.batch.size": 128,
            "orc.rows.between.memory.checks": 128,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full text, append `end_id`, and write the ids to a new directory at `path`.

    Null and empty texts produce only `end_id`, and long texts stay in one row. An empty corpus
    writes a directory that reads back empty. Fails rather than overwriting an existing directory.
    See `corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(spark, tokenizer_path, end_id)

    def tokenize_partition(batches: Batches) -> Batches:
        shard_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch, texts in iter_text_batches(batches, ENCODING_BATCH_BYTES):
            ids, bounds = vocabulary.encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(texts), shard_id, np.int32),
                    "shard_offset": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_list_array(ids.astype(np.int32), bounds),
                }
            )
            token_offset += len(ids)

    sorted_docs = (
        documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_batches(sorted_docs, tokenize_partition, _ROW_SCHEMA).write.options(
        **layout.options()
    ).orc(path)
    _compute_shard_starts(spark.read.schema(_ROW_SCHEMA).orc(path)).write.orc(
        f"{path}/_shards/starts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC scan, and `ids` is only decoded if selected.
    """
    shard_starts = F.broadcast(
        spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/_shards/starts")
    )
    tokenized_docs = (
        spark.read.schema(_ROW_SCHEMA).orc(path).join(shard_starts, "shard")
    )
    start = F.col("shard_start") + F.col("shard_offset")
    return tokenized_docs.select("doc_id", start.alias("start"), "n_tokens", "ids")


def as_uint32_bytes(spark: SparkSession, ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian uint32, the format training jobs read."""
    ship_package(spark)

    @F.arrow_udf("binary")
    def to_bytes(column: pa.Array) -> pa.Array:
        return to_binary_array(
            column.values.to_numpy().astype("<u4"), column.offsets.to_numpy()
        )

    return to_bytes(ids)


def _compute_shard_starts(tokenized_docs: DataFrame) -> DataFrame:
    shards = tokenized_docs.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return shards.select(
        "shard", start.alias("shard_start"), "first_doc_id", "last_doc_id"
    )
