"""Tests for text metrics, quantile sketch merging, and adaptive thresholds per language and source."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sirenlake.llm import quality_rules, quantiles, queries
from sirenlake.llm.text_measures import measure_texts
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    generate_text,
    make_record,
    read_shared_table,
    utf8,
    with_extra_columns,
)
from tests.support import data_dir, rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = ["a ", "a a a ", "a\n", "é#\t", "\r\n", "\u00a0"]


def compute_reference_metrics(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_metrics_match_reference(texts):
    metrics = measure_texts(pa.array(map(utf8, texts), pa.binary()))._asdict()
    for i, text in enumerate(texts):
        assert all(
            metrics[name][i] == value
            for name, value in compute_reference_metrics(text).items()
        )


def test_merged_sketches_match_global_sketch_and_are_accurate(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 2) for _ in range(2700)]
    df = spark.createDataFrame(
        [(i % 5, value) for i, value in enumerate([*values, None])],
        "part int, value double",
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["part"], col("value")), []
    )
    assert rows(merged_df) == rows(quantiles.build_sketches(df, [], col("value")))
    count, *estimates = quantiles.estimate_quantiles(
        merged_df, [], {"low": 0.05, "median": 0.5, "high": 0.99}
    ).first()
    assert count == 3000 and estimates == pytest.approx(
        np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf"), 0.01
    )


def test_thresholds_adapt_per_group_with_fallback_for_small_groups(session):
    def make_hashtag_text(seed):
        return generate_text(seed).replace(" ", " #", 30)

    records = [make_record(i, generate_text(i)) for i in range(200)] + [
        make_record(i, make_hashtag_text(i), source="tags") for i in range(200, 240)
    ]
    records += [
        make_record(i, make_hashtag_text(i), lang="xx", source=f"s{i}")
        for i in range(240, 260)
    ]
    records += [
        make_record(900, make_hashtag_text(900)),
        make_record(901, make_hashtag_text(901), source="rare"),
        make_record(902, make_hashtag_text(902), lang=None),
    ]
    evaluated_df = quality_rules.evaluate_documents(
        make_documents_df(session, records), min_group_documents=20
    )
    assert rows(evaluated_df.filter("NOT kept"), "doc_id", "failed_rules") == [
        (i, ["symbols"]) for i in (900, 901, 902)
    ]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text_with_repeat(n_words):
        return " ".join(
            ["a b c d e", *generate_text(1, n_words - 10).split(), "a b c d e"]
        )

    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        make_text_with_repeat(49),
        make_text_with_repeat(50),
    ]
    evaluated_df = quality_rules.evaluate_documents(
        make_documents_df(spark, [make_record(i, text) for i, text in enumerate(texts)])
    )
    assert [row[1:] for row in rows(evaluated_df, "doc_id", "base_failed", "kept")] == [
        (True, False),
        (False, True),
    ] * 2


def test_evaluates_edge_case_documents(spark):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_records()),
        "kept",
        "N_WORDS",
        "limits",
        "rule",
        "lang_key",
        "signals",
    )
    results = quality_rules.evaluate_documents(docs).collect()
    assert len(results) == len(make_edge_case_records())
    assert_extra_columns_preserved(results)
    assert all(
        compute_reference_metrics(row.text).items() <= row.asDict().items()
        for row in results
    )
    assert all(row.kept == (row.n_words in (80, 60_000)) for row in results)


def test_filter_returns_passing_rows_unchanged(spark):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_records()), "kept", "n_words"
    )
    expected = [
        row for row in docs.collect() if len(utf8(row.text).split()) in (80, 60_000)
    ]
    assert Counter(quality_rules.filter_documents(docs).collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_rules.evaluate_documents(make_documents_df(spark, [])).collect() == []
    )


def test_report_keeps_high_quality_and_rejects_low_quality_documents(spark):
    report = collect_by_id(queries.quality_rule_results(spark, data_dir("sf0.01")))
    assert all(
        compute_reference_metrics(doc["text"]).items()
        <= report[doc["doc_id"]].asDict().items()
        for doc in read_shared_table()
    )
    labeled_rows = [
        (label["quality"], report[label["doc_id"]])
        for label in read_shared_table("labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labeled_rows
                if quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for quality, row in labeled_rows if not quality]) < 0.05
