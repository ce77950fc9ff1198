"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.hashing import to_comparable
from tablekeep.session import broadcast_limit, shuffle_partitions
from tablekeep.sources.scratch import materialize, observed

_CHUNKS_PER_PARTITION = 4
_MIN_CHUNK_ROWS = 1000
_BYTES_PER_BITMAP_WORD = 32
_RIGHT_PREFIX = "_right_"


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join on shared column names."""
    renamed = right.withColumnsRenamed({name: _RIGHT_PREFIX + name for name in on})
    joined = left.join(
        renamed,
        [F.col(name).eqNullSafe(F.col(_RIGHT_PREFIX + name)) for name in on],
        how,
    )
    return joined.drop(*[_RIGHT_PREFIX + name for name in on])


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `left` to `right` using a null-safe broadcast or salted join.

    `right` is broadcast if it is within the session's broadcast threshold. Otherwise both sides
    are shuffled, and the hot keys of `left` are salted to spread each across tasks. If given,
    `keys_like` is used to find the hot keys: a DataFrame with the same keys that is cheaper to read.
    """
    if fits_broadcast(right):
        return join_on(left, F.broadcast(right), on, how)
    hot_keys = F.broadcast(find_hot_keys(left if keys_like is None else keys_like, on))
    n_salts = F.coalesce("_n_salts", F.lit(1))
    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    salt = F.pmod(F.spark_partition_id(), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = (
        join_on(left, hot_keys, on, "left").withColumn("_salt", salt).drop("_n_salts")
    )
    replicated = (
        join_on(right, hot_keys, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_n_salts")
    )
    return join_on(salted, replicated, [*on, "_salt"], how).drop("_salt")


def prefilter_by_key_bitmap(
    table: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large `table` to rows whose join key may be in `keys`, without shuffling it.

    Each key sets one bit in a bitmap sized to the session's broadcast threshold. As in a Bloom
    filter, more keys cause more false positives but never false negatives. The key columns must
    have the same types on both sides.
    """
    n_words = broadcast_limit(table.sparkSession) // _BYTES_PER_BITMAP_WORD
    if n_words <= 0 or fits_broadcast(table):
        return table
    key_hash = F.xxhash64(*[to_comparable(table, col) for col in on])
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return table.join(F.broadcast(bitmap), is_set, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for `df` is within the broadcast threshold."""
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return n_bytes <= broadcast_limit(df.sparkSession)


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with more than one chunk of rows, with the chunk count as `_n_salts`.

    A chunk is a quarter of an average shuffle partition. There are therefore fewer than four hot
    keys per partition regardless of table size, so the result can always be broadcast. `df` is
    scanned once.
    """
    counts = df.groupBy(*on).agg(F.count("*").alias("_n_rows"))
    counts, observation = observed(counts, n_rows=F.sum("_n_rows"))
    counts = materialize(counts.where(F.col("_n_rows") > _MIN_CHUNK_ROWS))
    n_chunks = _CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    chunk_size = max((observation.get["n_rows"] or 0) / n_chunks, _MIN_CHUNK_ROWS)
    n_salts = F.ceil(F.col("_n_rows") / chunk_size).cast("int")
    return counts.select(*on, n_salts.alias("_n_salts")).where(F.col("_n_salts") > 1)
