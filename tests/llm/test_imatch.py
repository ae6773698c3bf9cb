"""Tests that I-Match fingerprints ignore terms outside the IDF range and measure text similarity."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, xxhash64
from xxhash import xxh64_intdigest

from sirenlake.llm import imatch
from sirenlake.llm.corpus import text_or_empty
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    make_documents_from_texts,
    make_record,
    with_extra_columns,
)
from tests.support import recorded_stages

IDF_RANGE = (math.log(10), math.log(70))


def words(seed: int) -> list[str]:
    return [f"w{number}" for number in random.Random(seed).sample(range(5000), 200)]


CORPUS = [f"The {' '.join(words(seed))}, of only{seed}" for seed in range(100)]


def get_terms_in_idf_range() -> set[str]:
    doc_freqs = Counter(
        term for text in CORPUS for term in set(re.findall(r"\w+", text.lower()))
    )
    return {
        term
        for term, count in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(len(CORPUS) / count) <= IDF_RANGE[1]
    }


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(make_documents_from_texts(spark, CORPUS), IDF_RANGE)


def test_first_signature_hashes_sorted_terms_in_idf_range(session):
    docs = make_documents_from_texts(session, CORPUS)
    lexicon_terms = get_terms_in_idf_range()
    for row in imatch.with_fingerprints(
        docs, imatch.build_lexicon(docs, IDF_RANGE)
    ).collect():
        terms, expected = (
            lexicon_terms.intersection(re.findall(r"\w+", row.text.lower())),
            42,
        )
        for term_hash in sorted(
            to_signed_int64(xxh64_intdigest(term.encode(), 42)) for term in terms
        ):
            expected = xxh64_intdigest(
                term_hash.to_bytes(8, "little", signed=True), expected
            )
        assert (
            row.fingerprint.broad[0] == to_signed_int64(expected)
            and len(set(row.fingerprint.broad)) == 7
        )


def test_fingerprint_ignores_order_case_repetition_and_terms_outside_idf_range(
    spark, lexicon
):
    texts = [
        CORPUS[0],
        " ".join([*reversed(words(0)), *words(0), "only7", "unheard"]).upper(),
    ]
    rows_by_id = collect_by_id(
        imatch.with_fingerprints(make_documents_from_texts(spark, texts), lexicon)
    )
    assert rows_by_id[0].fingerprint == rows_by_id[1].fingerprint


def test_similarity_decreases_with_edit_size(spark, lexicon):
    edit_sizes = [0, 1, 20, 100, 200]
    texts = [
        " ".join(words(seed)[size:] + words(seed + 50)[:size])
        for seed in range(50)
        for size in edit_sizes
    ]
    fingerprinted = imatch.with_fingerprints(
        make_documents_from_texts(spark, texts), lexicon
    ).withColumn("edit", col("doc_id") % len(edit_sizes))
    originals = fingerprinted.select(
        col("doc_id").alias("origin"), col("fingerprint").alias("original")
    )
    pair = col("fingerprint"), col("original")
    by_edit_size = fingerprinted.join(
        originals, col("origin") == col("doc_id") - col("edit")
    ).groupBy("edit")
    averages = by_edit_size.agg(
        avg(imatch.fingerprint_similarity(*pair)),
        avg(imatch.is_near_duplicate(*pair).cast("int")),
    )
    _, similarity, duplicate_rates = zip(*sorted(averages.collect()))
    assert (
        similarity[0] == 1
        and list(similarity) == sorted(similarity, reverse=True)
        and similarity[3] > 5 * similarity[4]
    )
    # Replacing a word changes two terms. At least one of six subsets excludes both with probability 1 - (8/9)^6.
    assert duplicate_rates[1] > 0.5 and duplicate_rates[3:] == (0, 0)


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    actual = imatch.build_lexicon(
        make_documents_from_texts(spark, CORPUS + CORPUS[:1] * 50), IDF_RANGE
    )
    assert sorted(actual.table.collect()) == sorted(lexicon.table.collect())


def test_build_lexicon_shuffles_only_duplicate_texts(spark, monkeypatch):
    docs = make_documents_from_texts(spark, CORPUS + CORPUS[:2])
    shuffled_texts = []

    def drop_duplicates_spy(df, subset, drop_duplicates=type(docs).dropDuplicates):
        shuffled_texts.extend(row.text for row in df.collect())
        return drop_duplicates(df, subset)

    monkeypatch.setattr(type(docs), "dropDuplicates", drop_duplicates_spy)
    imatch.build_lexicon(docs, IDF_RANGE)
    assert sorted(shuffled_texts) == sorted(CORPUS[:2] * 2)


@pytest.mark.parametrize("bits", [1, 4])
def test_digest_prefix_collisions_do_not_change_lexicon(
    spark, lexicon, monkeypatch, bits
):
    monkeypatch.setattr(imatch, "_PREFIX_BITS", bits)
    actual = imatch.build_lexicon(
        make_documents_from_texts(spark, CORPUS + CORPUS[:8]), IDF_RANGE
    )
    assert sorted(actual.table.collect()) == sorted(lexicon.table.collect())


def test_rare_word_pairs_are_not_shuffled(spark):
    # Use a small vocabulary in many orders, so only word pairs could cause a large shuffle.
    texts = [
        " ".join(f"w{number}" for number in random.Random(seed).sample(range(1000), 20))
        for seed in range(20_000)
    ]
    with recorded_stages(spark) as stages:
        imatch.build_lexicon(make_documents_from_texts(spark, texts))
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 64 * len(texts)


def test_term_counts_outside_clusters_are_shuffled_once(spark):
    texts = [
        " ".join(
            f"w{number}" for number in random.Random(seed).sample(range(50_000), 5000)
        )
        for seed in range(60)
    ]
    with recorded_stages(spark) as stages:
        imatch.build_lexicon(make_documents_from_texts(spark, texts))
    count_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    assert count_stage.shuffleWriteBytes() < 13 * count_stage.shuffleWriteRecords()


@pytest.mark.parametrize("buckets", [1, 300, 2**14])
def test_clusters_near_duplicates_but_not_identical_or_empty_texts_for_any_bucket_count(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(imatch, "_PAIR_BUCKETS", buckets)
    cluster, undersized_cluster = (
        [text + "!" * n for n in range(size)]
        for text, size in ((CORPUS[0], 11), (CORPUS[1], 10))
    )
    docs = make_documents_from_texts(
        spark, cluster + undersized_cluster * 2 + CORPUS + [CORPUS[2], None, ""] * 30
    )
    texts = docs.select(xxhash64(text_or_empty()).alias("digest"), "text")
    rows = (
        imatch._find_similar_text_clusters(imatch._build_minhash_sketches(texts), 10)
        .join(texts.distinct(), "digest")
        .collect()
    )
    assert (
        sorted(row.text for row in rows) == cluster
        and len({row.crowd for row in rows}) == 1
    )


def test_null_and_empty_texts_count_as_one_text_regardless_of_id(spark):
    records = [
        make_record(doc_id, text)
        for doc_id in (None, 7, 7)
        for text in (None, "", "one two", "two three")
    ]
    # Only terms that appear in exactly one of three texts fall within this IDF range.
    rows = imatch.build_lexicon(
        make_documents_df(spark, records), (math.log(2.9), math.log(3.1))
    ).table.collect()
    assert {row.term for row in rows} == {
        to_signed_int64(xxh64_intdigest(term, 42)) for term in (b"one", b"three")
    }


@pytest.mark.parametrize("copies", [50, 900])
def test_near_duplicate_cluster_does_not_change_original_fingerprint(session, copies):
    cluster = [
        " ".join(word for word in CORPUS[0].split() if word != words(0)[n % 200])
        + "!" * n
        for n in range(copies)
    ]
    baseline, with_cluster = (
        imatch.with_fingerprints(
            make_documents_from_texts(session, CORPUS[:1]),
            imatch.build_lexicon(make_documents_from_texts(session, texts)),
        ).first()
        for texts in (CORPUS, CORPUS + cluster)
    )
    assert (
        baseline.fingerprint.narrow and with_cluster.fingerprint == baseline.fingerprint
    )


def test_falls_back_to_all_terms_when_corpus_is_too_small_for_idf_range(session):
    docs = make_documents_from_texts(
        session,
        [CORPUS[0], CORPUS[0].upper().replace(",", ""), f"{CORPUS[0]} more", CORPUS[1]],
    )
    fingerprinted = imatch.with_fingerprints(docs, imatch.build_lexicon(docs))
    reference = fingerprinted.filter("doc_id = 0").select(
        col("fingerprint").alias("first")
    )
    similarity = imatch.fingerprint_similarity(col("fingerprint"), col("first")).alias(
        "near"
    )
    scores = collect_by_id(
        fingerprinted.crossJoin(reference).select("doc_id", similarity)
    )
    assert scores[1].near == 1 and 0.7 < scores[2].near < 1 and scores[3].near < 0.1


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_records()),
        "fingerprint",
        "term",
        "doc",
        "broad",
    )
    fingerprinted = imatch.with_fingerprints(docs, imatch.build_lexicon(docs))
    rows = fingerprinted.withColumn(
        "fingerprint", imatch.fingerprint_to_hex(col("fingerprint"))
    ).collect()
    assert len(rows) == len(make_edge_case_records())
    assert_extra_columns_preserved(rows)
    assert all(
        re.fullmatch("([0-9a-f]{16})+:([0-9a-f]{8})*", row.fingerprint) for row in rows
    )
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_dropping_text_column_preserves_fingerprints_of_edge_case_and_duplicate_rows(
    session,
):
    lexicon = imatch.build_lexicon(
        make_documents_from_texts(session, CORPUS), IDF_RANGE
    )
    records = (
        make_edge_case_records()
        + [make_record(None, CORPUS[0]), make_record(7, None)] * 40
    )
    baseline = imatch.with_fingerprints(
        make_documents_from_texts(session, list({row["text"] for row in records})),
        lexicon,
    )
    expected = {row.text: row.fingerprint for row in baseline.collect()}
    rows = imatch.with_fingerprints(
        make_documents_df(session, records), lexicon, keep=["doc_id"]
    ).collect()
    assert Counter(str(tuple(row)) for row in rows) == Counter(
        str((row["doc_id"], expected[row["text"]])) for row in records
    )


def test_fingerprint_size_is_bounded_for_text_with_500k_terms(spark):
    docs = make_documents_from_texts(
        spark, [" ".join(f"term{number}" for number in range(500_000)), "other"]
    )
    rows_by_id = collect_by_id(
        imatch.with_fingerprints(docs, imatch.build_lexicon(docs, (0.5, 1))).drop(
            "text"
        )
    )
    assert 100 < len(rows_by_id[0].fingerprint.narrow) < 250


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert imatch.with_fingerprints(docs, imatch.build_lexicon(docs)).collect() == []
