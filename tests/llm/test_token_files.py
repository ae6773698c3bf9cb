"""Length-limited Huffman codes are optimal, and token files round-trip the tokenizer's IDs."""

from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sirenlake.llm import queries
from sirenlake.llm.arrays import lengths_to_offsets
from sirenlake.llm.huffman import HuffmanCode, code_lengths
from sirenlake.llm.token_files import TokenFiles
from sirenlake.llm.vocabularies import tokenizer_file
from sirenlake.llm.word_cache import CachingTokenizer
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    make_documents_from_texts,
    generate_text,
    make_record,
    read_shared_table,
    with_extra_columns,
)
from tests.support import data_dir, create_isolated_session


def encode_texts(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_bit_limit(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).tolist()
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(2**-length for length in candidate) <= 1
    )
    assert (
        max(lengths) <= max_bits
        and sum(2**-length for length in lengths) == 1
        and np.dot(counts, lengths) == min_cost
    )


def test_rejects_too_many_ids_for_bit_limit():
    with pytest.raises(ValueError, match="limit of 2 bits"):
        code_lengths(np.ones(5, np.int64), 2)


def test_codewords_are_canonical():
    encoded, offsets, checkpoints = HuffmanCode([3, 1, 3, 2], 2).encode(
        np.array([1, 3, 0, 2]), np.array([0, 4])
    )
    assert encoded[: offsets[-1]].tolist() == [
        0b0_10_110_11,
        0b1_0000000,
    ] and checkpoints.tolist() == [0, 3]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 29), min_size=1, max_size=60), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_encode_decode_round_trip(sequences, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), 17), block_size)
    ids = np.concatenate(sequences)
    lengths = np.array([len(sequence) for sequence in sequences])
    assert (
        code.decode(*code.encode(ids, lengths_to_offsets(lengths)), lengths).tolist()
        == ids.tolist()
    )


@pytest.fixture(scope="module")
def tokenizers():
    path = tokenizer_file(queries.WORD_TOKENIZER_FILE)
    return CachingTokenizer(path.read_text(), end_id=1), Tokenizer.from_file(str(path))


def assert_encodings_match(tokenizers, text):
    cached, reference = tokenizers
    ids = np.frombuffer(
        cached.tokenize(pa.array([text.encode()]))[0].as_py(), cached.id_type
    )
    assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 1]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text()
    | st.lists(st.sampled_from([*"asİΣéJ\u030c\u0338'.=!7 ", "<|endoftext|>"])).map(
        "".join
    )
)
def test_per_word_encoding_matches_reference(tokenizers, text):
    assert_encodings_match(tokenizers, text)


def test_unicode_letter_encoding_matches_reference(tokenizers):
    assert_encodings_match(
        tokenizers, " ".join(f"a{c}." for c in map(chr, range(0x40000)) if c.isalpha())
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, name):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        with_extra_columns(
            make_documents_df(spark, make_edge_case_records()), "ids", "shard"
        ),
        tokenizer_file(name),
        end_id=1,
    )
    rows = files.read().orderBy("start").collect()
    assert [row.start for row in rows] == lengths_to_offsets(
        [len(row.ids) for row in rows]
    )[:-1].tolist()
    expected = list(
        zip(
            (doc["doc_id"] for doc in make_edge_case_records()),
            encode_texts(name, (doc["text"] for doc in make_edge_case_records())),
        )
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in expected), key=lambda i: (i is None, i)
    )
    assert sorted(((row.doc_id, row.ids) for row in rows), key=repr) == sorted(
        expected, key=repr
    )


def test_shards_are_sorted_compressed_and_support_range_reads(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    texts = [generate_text(seed, 400) for seed in range(60)]
    files = TokenFiles(session, str(tmp_path))
    files.write(
        make_documents_from_texts(session, texts).repartition(4),
        tokenizer_file(queries.WORD_TOKENIZER_FILE),
        end_id=1,
    )
    stream = [
        token
        for ids in encode_texts(queries.WORD_TOKENIZER_FILE, texts)
        for token in ids
    ]

    shards = sorted(tmp_path.glob("shards/*.parquet"))
    assert len(shards) == 3 and sum(
        shard.stat().st_size for shard in shards
    ) < 1.5 * len(stream)
    assert [
        doc_id
        for shard in shards
        for doc_id in pq.read_table(shard)["doc_id"].to_pylist()
    ] == list(range(60))
    for start, stop in [
        (0, 1),
        (255, 257),
        (256, 512),
        (300, 300),
        (5000, 30_000),
        (len(stream) - 3, 10**12),
    ]:
        rows = files.read(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == stream[start:stop]
        assert all(
            stream[row.start : row.start + len(row.ids)] == row.ids for row in rows
        )


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    files = TokenFiles(session, str(tmp_path))
    files.write(
        make_documents_df(session, [make_record(None, None)] * 300),
        tokenizer_file(queries.WORD_TOKENIZER_FILE),
        end_id=1,
    )
    assert (
        max(
            pq.read_metadata(shard).num_rows
            for shard in tmp_path.glob("shards/*.parquet")
        )
        < 150
    )
    assert sorted(row.start for row in files.read().collect()) == list(range(300))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_only_end_tokens(spark, tmp_path, texts):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        make_documents_from_texts(spark, texts),
        tokenizer_file(queries.WORD_TOKENIZER_FILE),
        end_id=1,
    )
    assert sorted(map(tuple, files.read().collect())) == [
        (doc_id, doc_id, [1]) for doc_id in range(len(texts))
    ]


def test_report_has_expected_offsets_and_checksums(spark):
    report = collect_by_id(queries.token_file_round_trip(spark, data_dir("sf0.001")))
    start = 0
    docs = sorted(read_shared_table(scale="sf0.001"), key=lambda doc: doc["doc_id"])
    for doc, ids in zip(
        docs, encode_texts(queries.WORD_TOKENIZER_FILE, (doc["text"] for doc in docs))
    ):
        assert tuple(report[doc["doc_id"]])[1:] == (
            start,
            len(ids),
            crc32(np.array(ids, "<u4")),
        )
        start += len(ids)
