"""Tests that byte-level BPE matches tiktoken's token ids and decodes back to the original bytes."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sirenlake.llm import bpe, queries
from sirenlake.llm.vocabularies import read_ranks, tokenizer_file
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    read_shared_table,
    utf8,
    with_extra_columns,
)
from tests.support import data_dir

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode(encoder, text):
    return encoder.encode(pa.array([utf8(text)])).to_pylist()[0]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.BacktrackingEncoder(ranks), make_reference_encoder(ranks)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("aeinrst '\n01"))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, text):
    encoder, reference_encode = encoders
    assert encode(encoder, text) == reference_encode(text)


def test_pretokenization_matches_tiktoken_across_code_points(encoders):
    encoder, reference_encode = encoders
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encode(encoder, text) == reference_encode(text)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=40),
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert encode(bpe.BacktrackingEncoder(ranks), text) == make_reference_encoder(
        ranks
    )(text)


def test_encodes_500_kb_pretoken_without_truncation(encoders):
    encoder, reference_encode = encoders
    assert encode(encoder, "ab" * 250_000) == reference_encode("ab" * 1000) * 250


def test_round_trip_preserves_edge_case_documents(spark, ranks, encoders):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_records()), "ids", "Decoded"
    )
    rows = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(make_edge_case_records())
    assert_extra_columns_preserved(rows)
    assert all(
        row.ids == encoders[1](row.text or "") and row.decoded == utf8(row.text)
        for row in rows
    )


def test_round_trip_preserves_invalid_utf8(spark, ranks):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs = spark.sql("SELECT CAST(X'61FF20C3' AS string) AS text")
    assert (
        bpe.decode_ids(bpe.encode_texts(docs, ranks, keep=[]), ranks).first().decoded
        == b"a\xff \xc3"
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        bpe.decode_ids(
            bpe.encode_texts(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode_texts(make_documents_df(spark, []), {b"a": 0})


def test_report_contains_token_counts_and_digests(spark, encoders):
    report = collect_by_id(queries.byte_pair_round_trip(spark, data_dir("sf0.01")))
    for doc in read_shared_table():
        ids = encoders[1](doc["text"])
        digests = (
            sha256(content).hexdigest()
            for content in (",".join(map(str, ids)).encode(), utf8(doc["text"]))
        )
        assert tuple(report[doc["doc_id"]])[1:] == (len(ids), *digests)
