"""The ranker trains on pairwise comparisons only and is accurate on holdout documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from sirenlake.llm import quality_ranking, queries
from tests.llm.support import (
    make_arrow_documents,
    assert_extra_columns_preserved,
    collect_by_id,
    make_edge_case_records,
    make_documents_from_texts,
    generate_text,
    read_shared_table,
    with_extra_columns,
)
from tests.support import data_dir, rows

LABELS = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)


def is_holdout_doc(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def compute_quality_scores(spark, input_dir, docs: list[dict], labels: list[dict]):
    pq.write_table(make_arrow_documents(docs), input_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels, LABELS), input_dir / "labels.parquet")
    return queries.quality_scores(spark, str(input_dir))


@pytest.fixture(scope="module")
def report(spark):
    return collect_by_id(queries.quality_scores(spark, data_dir("sf0.01")))


def test_holdout_recall_is_high_for_both_classes(report):
    assert all(row.held_out == is_holdout_doc(row.doc_id) for row in report.values())
    assert all(row.predicted == (row.score >= 0.7) for row in report.values())
    holdout_labels = [
        label
        for label in read_shared_table("labels")
        if is_holdout_doc(label["doc_id"])
    ]
    for quality in (0, 1):
        predicted = [
            report[label["doc_id"]].predicted
            for label in holdout_labels
            if label["quality"] == quality
        ]
        assert predicted.count(quality) > 0.9 * len(predicted)


def test_scores_are_independent_of_holdout_labels_and_metadata(spark, tmp_path, report):
    labels = [
        label | {"quality": label["quality"] ^ is_holdout_doc(label["doc_id"])}
        for label in read_shared_table("labels")
    ]
    docs = [
        doc | {"lang": None, "source": "other"} for doc in reversed(read_shared_table())
    ]
    assert (
        collect_by_id(compute_quality_scores(spark, tmp_path, docs, labels)) == report
    )


def test_ranker_learns_full_order_from_adjacent_grade_comparisons(spark):
    docs = make_documents_from_texts(
        spark, [generate_text(i).replace(" ", " $$ ", 12 * (i % 5)) for i in range(100)]
    )
    comparisons = [(i, i + 1) for i in range(50) if i % 5 < 4] + [(None, 1), (7777, 1)]
    ranker = quality_ranking.fit_ranker(
        docs, spark.createDataFrame(comparisons, "winner bigint, loser bigint")
    )
    holdout_by_grade = (
        quality_ranking.with_strengths(docs, ranker)
        .filter("doc_id >= 50")
        .groupBy(col("doc_id") % 5)
    )
    strengths = [strength for _, strength in rows(holdout_by_grade.avg("strength"))]
    assert strengths == sorted(strengths, reverse=True)


def test_cutoff_rejects_requested_fraction(spark):
    strengths_df = spark.range(1000).select((col("id") / 50 - 3).alias("strength"))
    for fraction in (0.0, 0.3, 1.0):
        cutoff = quality_ranking.compute_strength_cutoff(
            strengths_df, quality_ranking.Ranker(np.zeros(1)), fraction
        )
        assert (
            strengths_df.filter(
                quality_ranking.quality_score(cutoff)
                < quality_ranking.QUALITY_THRESHOLD
            ).count()
            == 1000 * fraction
        )


def test_label_sample_size_is_bounded(spark):
    labels = spark.range(1000).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("quality")
    )
    pairs = quality_ranking.preferences_from_labels(
        labels, max_examples=40, rivals=3
    ).collect()
    assert (
        len(pairs) == 120 and len({doc_id for pair in pairs for doc_id in pair}) == 40
    )
    assert all(winner % 2 == 1 and loser % 2 == 0 for winner, loser in pairs)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(50, 1)],
        [
            (50, 1),
            (50, 1),
            (51, 1),
            (52, 1),
            (9, 0),
            (1, 0),
            (3, None),
            (4, 0),
            (4, 1),
            (None, 0),
        ],
    ],
)
def test_scoring_handles_edge_case_documents_and_labels(spark, tmp_path, labels):
    labels = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    results = compute_quality_scores(
        spark, tmp_path, make_edge_case_records(), labels
    ).collect()
    assert len(results) == len(make_edge_case_records()) and all(
        0 <= row.score <= 1 and row.held_out is not None for row in results
    )


def test_preserves_extra_columns(spark):
    ranker = quality_ranking.Ranker(np.ones(quality_ranking.N_FEATURES))
    docs = with_extra_columns(make_documents_from_texts(spark, [None, ""]), "strength")
    results = quality_ranking.with_strengths(docs, ranker).collect()
    assert_extra_columns_preserved(results)
    assert results[0].strength == results[1].strength


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert compute_quality_scores(spark, tmp_path, [], []).collect() == []
