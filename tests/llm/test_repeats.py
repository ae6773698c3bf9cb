"""Repeated spans match a brute-force reference that counts every sliding window of bytes."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sirenlake.llm import bwt, queries, repeats
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    make_documents_from_texts,
    generate_text,
    read_shared_table,
    utf8,
    with_extra_columns,
)
from tests.support import data_dir


def find_reference_spans(
    texts: list[str | None], length: int = 200
) -> list[list[tuple[int, int]]]:
    contents = [utf8(text) for text in texts]
    counts = Counter(
        content[start : start + length]
        for content in contents
        for start in range(len(content) - length + 1)
    )
    spans = []
    for content in contents:
        mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def assert_spans_match_reference(spans_df, length: int = 200) -> list:
    rows = spans_df.collect()
    assert [
        [tuple(span) for span in row.spans] for row in rows
    ] == find_reference_spans([row.text for row in rows], length)
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 256]), max_size=80), st.integers(1, 12)
)
def test_suffix_and_bounded_lcp_arrays_match_reference(symbols, threshold):
    symbols = [*symbols, bwt.SEPARATOR]
    text = np.array(symbols, np.uint16)
    suffix_array = bwt.suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    suffixes = [
        symbols[start : symbols.index(bwt.SEPARATOR, start)] for start in suffix_array
    ]
    expected = [
        0,
        *(
            min(threshold, len(os.path.commonprefix(pair)))
            for pair in pairwise(suffixes)
        ),
    ]
    assert bwt.bounded_lcp_array(text[suffix_array - 1], threshold).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes", [(1, 50), (2, 10**6), (11, 10**6), (13, 60)]
)
def test_spans_match_reference_for_random_texts(spark, length, shard_bytes):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(90))) + chr(48 + i) for i in range(60)
    ]
    assert_spans_match_reference(
        repeats.find_repeated_spans(
            make_documents_from_texts(spark, texts), length, shard_bytes
        ),
        length,
    )


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    first, second, third, fourth = (generate_text(seed)[:200] for seed in range(4))
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second[1:]}>",
        f"[{second[1:]}]",
        third[:100],
        third[100:],
        third,
    ]
    texts += [fourth + first, f"{fourth}+{first}"]
    spans_by_id = {
        row.doc_id: row.spans
        for row in assert_spans_match_reference(
            repeats.find_repeated_spans(make_documents_from_texts(spark, texts))
        )
    }
    assert [len(spans_by_id[doc_id]) for doc_id in range(9)] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
        2,
    ]


def test_finds_self_overlapping_repeats_of_any_period(spark):
    texts = [
        f"<{(generate_text(period)[:period] * 300)[: 200 + period]}>"
        for period in range(1, 260, 3)
    ]
    rows = assert_spans_match_reference(
        repeats.find_repeated_spans(make_documents_from_texts(spark, texts))
    )
    assert all(row.spans for row in rows)


def test_handles_high_frequency_repeats_across_shards(session):
    line = generate_text(1000)[:150]
    passage = generate_text(1001, 70)
    texts = [
        f"{generate_text(seed, 40)} {passage if seed % 2 else line} {generate_text(-seed - 500, 40)}"
        for seed in range(120)
    ]
    assert_spans_match_reference(
        repeats.find_repeated_spans(
            make_documents_from_texts(session, texts + [generate_text(7)] * 50),
            max_shard_bytes=3000,
        )
    )


def test_spans_match_reference_for_edge_case_documents(spark):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_records()),
        "spans",
        "doc",
        "edges",
        "start",
        "content",
        "open",
    )
    rows = assert_spans_match_reference(repeats.find_repeated_spans(docs))
    assert len(rows) == len(make_edge_case_records())
    assert_extra_columns_preserved(rows)


def test_removal_preserves_utf8_boundaries_and_unrepeated_text(spark):
    passage = generate_text(1, 60)
    texts = [
        f"one é{passage}🙂 two",
        f"three ĩ{passage}🙃 four",
        "short",
        None,
        "",
        passage,
    ]
    rows = collect_by_id(
        repeats.remove_repeated_spans(make_documents_from_texts(spark, texts))
    )
    assert [rows[doc_id].text for doc_id in range(6)] == [
        "one  two",
        "three  four",
        "short",
        None,
        "",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference(spark):
    report = collect_by_id(queries.repeated_passages(spark, data_dir("sf0.001")))
    docs = read_shared_table(scale="sf0.001")
    for doc, spans in zip(docs, find_reference_spans([doc["text"] for doc in docs])):
        content = utf8(doc["text"])
        remaining_bytes = b"".join(
            content[start:stop]
            for (_, start), (stop, _) in pairwise([(0, 0), *spans, (None, None)])
        )
        expected = (
            len(content),
            len(content) - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        assert tuple(report[doc["doc_id"]])[1:] == expected
