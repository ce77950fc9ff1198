"""Tests for tokenization, ORC token files and sequence packing in Hilbert curve order."""

import os
import random
import zlib
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tablekeep.llm import queries, tokenizing
from tablekeep.llm.batches import TextBuffer
from tablekeep.llm.hilbert import compute_hilbert_keys
from tablekeep.llm.packing import assemble_sequences, pack_documents
from tablekeep.llm.queries import TOKENIZER_FILE
from tablekeep.llm.token_files import OrcLayout, read_token_files, write_token_files
from tablekeep.llm.tokenizing import Vocabulary
from tablekeep.llm.words import Words
from tests.llm.samples import (
    SYLLABLES,
    make_corpus_df,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import assert_rows_equal, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1aZéß語🙂\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def make_reference_encoder(name: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    vocabulary = Vocabulary.from_file(spark, name, end_id=7)
    encode = make_reference_encoder(name)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = vocabulary.encode(TextBuffer.of(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            [*encode(t), 7] for t in texts
        ]

    assert_matches_reference()


def make_small_cache_encoder(monkeypatch, cache_size: int):
    """Return an encoder that caches only `cache_size` words, and a function to encode one text."""
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", cache_size)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    encoder = tokenizing._get_encoder.__wrapped__(tokenizer_json, np.dtype("<u2"))
    return (
        encoder,
        lambda text: encoder.encode(TextBuffer.of(pa.array([text])))[0].tolist(),
    )


def test_encoder_caches_new_words_when_cache_is_full(monkeypatch):
    encoder, encode = make_small_cache_encoder(monkeypatch, 200)
    encode("".join(f" early{n}" for n in range(500)))
    new_text = "".join(f" late{n}" for n in range(50))
    encode(new_text)
    monkeypatch.setattr(
        encoder, "ids_of", lambda text: pytest.fail(f"encoded again: {text}")
    )
    assert encode(new_text) == make_reference_encoder()(new_text)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_token_ids_are_independent_of_cache_state(monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            Words, "hashes", lambda words: words.lengths.astype(np.uint64) % 3
        )
    (_, encode), reference_encode, rng = (
        make_small_cache_encoder(monkeypatch, 16),
        make_reference_encoder(),
        random.Random(5),
    )
    for _ in range(500):
        text = "".join(
            rng.choices([*TEXT_FRAGMENTS, *" \n" * 4, "long" * 9], k=rng.randrange(150))
        )
        assert encode(text) == reference_encode(text)


def test_token_files_round_trip_in_doc_id_order(spark, frame, tmp_path, many_ranges):
    rng = random.Random(1)
    encode = make_reference_encoder()
    path = str(tmp_path / "tokens")
    rows = [*((i, generate_text(rng, 30)) for i in range(100)), *edge_case_rows()]
    write_token_files(make_corpus_df(frame, rows), path, TOKENIZER_FILE, end_id=70_000)
    ids = {
        doc_id: [*encode(text), 70_000]
        for doc_id, text in texts_by_doc_id(rows).items()
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [(i, offset, len(ids[i]), ids[i]) for i, offset in zip(ids, offsets)]
    assert_rows_equal(read_token_files(spark, path), expected)
    files = sorted(Path(path).glob("*.orc"))
    assert len(files) > 1
    assert [
        i for file in files for i in orc.read_table(file)["doc_id"].to_pylist()
    ] == list(ids)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_corpus_df(frame, rows), path, TOKENIZER_FILE, end_id=0)


def write_even_ids(frame, path: str, layout: OrcLayout) -> list[orc.ORCFile]:
    rng = random.Random(2)
    docs_df = frame(
        "doc_id long, text string",
        [(2 * i, generate_text(rng, 15)) for i in range(4000)],
    )
    write_token_files(docs_df, path, TOKENIZER_FILE, 0, layout)
    return [orc.ORCFile(file) for file in Path(path).glob("*.orc")]


def test_point_lookup_scans_one_row_group_on_hit_and_none_on_miss(
    spark, frame, tmp_path, set_conf
):
    path = str(tmp_path / "tokens")
    [file] = write_even_ids(frame, path, OrcLayout())

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = read_token_files(spark, path).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    set_conf("spark.sql.adaptive.enabled", "false")
    assert (file.file_version, file.nstripes) == ("0.12", 1)
    assert (count_scanned_rows(3010), count_scanned_rows(3011)) == (1000, 0)


def test_stripes_of_one_file_are_split_across_tasks(spark, frame, tmp_path, set_conf):
    path = str(tmp_path / "tokens")
    [file] = write_even_ids(frame, path, OrcLayout(stripe_bytes=1 << 14))
    set_conf("spark.sql.files.maxPartitionBytes", "16k")
    n_tasks = (
        read_token_files(spark, path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert 1 < n_tasks <= file.nstripes


def test_empty_corpus_has_no_tokens_or_packed_chunks(spark, frame, tmp_path):
    write_token_files(
        make_corpus_df(frame, []), str(tmp_path / "tokens"), TOKENIZER_FILE, end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    assert pack_documents(make_corpus_df(frame, []), TOKENIZER_FILE, end_id=1).isEmpty()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_contain_every_token_once_in_hilbert_order(frame, many_ranges):
    rng = random.Random(3)
    encode = make_reference_encoder()
    rows = [
        *((i, generate_text(rng, rng.randint(1, 90))) for i in range(60)),
        *edge_case_rows(),
    ]
    packed_df = pack_documents(
        make_corpus_df(frame, rows), TOKENIZER_FILE, end_id=1, sequence_length=100
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    sort_keys = [(chunk.curve_key, chunk.doc_id, chunk.start) for chunk in chunks]
    assert sort_keys == sorted(sort_keys)
    offsets = accumulate((chunk.length for chunk in chunks), initial=0)
    assert all(
        (c.sequence_id, c.offset) == divmod(offset, 100)
        for c, offset in zip(chunks, offsets)
    )
    texts = texts_by_doc_id(rows)
    ordered_doc_ids = dict.fromkeys(chunk.doc_id for chunk in chunks)
    assert ordered_doc_ids.keys() == texts.keys()
    expected = [
        token for doc_id in ordered_doc_ids for token in (*encode(texts[doc_id]), 1)
    ]
    sequences = (
        assemble_sequences(packed_df, pad_id=9, sequence_length=100)
        .sort("sequence_id")
        .collect()
    )
    assert [
        token for s in sequences for token in unpack_token_ids(s.ids)[: s.n_tokens]
    ] == expected
    assert {s.n_tokens for s in sequences[:-1]} == {100}


@pytest.mark.parametrize(("n_tokens", "n_pads"), [(3, 5), (4, 0), (8, 0)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    frame, n_tokens, n_pads
):
    ddl = "sequence_id long, offset long, doc_id long, length long, ids binary"
    chunks_df = frame(ddl, [(0, 0, 5, n_tokens, np.full(n_tokens, 2, "<u4").tobytes())])
    sequence = assemble_sequences(chunks_df, pad_id=300, sequence_length=8).first()
    assert unpack_token_ids(sequence.ids) == [2] * n_tokens + [300] * n_pads


def test_hilbert_order_clusters_documents_by_language(frame):
    rng, languages = random.Random(4), list(SYLLABLES)
    docs_df = make_corpus_df(
        frame, [(i, generate_text(rng, 200, languages[i % 4])) for i in range(200)]
    )
    first_chunks_df = (
        pack_documents(docs_df, TOKENIZER_FILE, end_id=1)
        .where("start = 0")
        .sort("sequence_id", "offset")
    )
    same_language = [
        a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(first_chunks_df.collect())
    ]
    assert np.mean(same_language) > 0.6


def test_query_checksums_match_reference_encoding(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    encode = make_reference_encoder()
    ids = {
        i: encode(text)
        for i, text in texts_by_doc_id(
            collect_sorted_rows(docs_df, "doc_id", "text")
        ).items()
    }
    offsets = accumulate((len(tokens) + 1 for tokens in ids.values()), initial=0)
    expected = [
        (i, offset, len(ids[i]) + 1, checksum([*ids[i], 0]))
        for i, offset in zip(ids, offsets)
    ]
    assert_rows_equal(queries.token_file_contents(spark, sample_dir), expected)
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(tokens) + 1 for tokens in ids.values()
    )
    for c in chunks:
        assert c.ids_crc32 == checksum(
            [*ids[c.doc_id], 1][c.start : c.start + c.length]
        )
        assert c.offset + c.length <= 2048
