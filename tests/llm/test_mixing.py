"""Source mixes meet their targets, are nested across budgets, and match a hash-ordered selection."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from sirenlake.llm import mixing, queries
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    make_record,
    read_shared_table,
    utf8,
    with_extra_columns,
)
from tests.support import data_dir, rows


def group_by_source(records) -> dict:
    groups = defaultdict(list)
    for row in records:
        groups[row.source].append(row)
    return groups


def test_targets_are_capped_and_excess_is_redistributed(session):
    sizes = {"B": 10, "a": 90, "é": 500, None: 400, "": 0}
    docs = make_documents_df(
        session,
        [
            make_record(i, "w " * size, source=source)
            for i, (source, size) in enumerate(sizes.items())
        ],
    )
    plan_rows = mixing.plan_mixes(docs, mixing.cyclic_weights([5, 2, 10])).collect()
    # The weights are 5, 2, 10, 5 and 2 for "", "B", "a", "é" and null. The first three hit the repeat cap.
    expected = {"": 0, "B": 30, "a": 270, "é": 500, None: 200}
    assert {row.source: row.targets[0] for row in plan_rows} == pytest.approx(expected)
    assert {row.source: row.copies[0] for row in plan_rows} == {
        "": 0,
        "B": 3,
        "a": 3,
        "é": 1,
        None: 1,
    }


def test_budgets_select_nested_hash_ordered_prefixes_closest_to_target(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"),
        lit("").alias("text"),
        when(col("id") % 4 > 0, "hot").alias("source"),
    )
    weights = mixing.fixed_weights({"hot": 1, None: 1})
    size = col("doc_id") % 97 + 1
    plan_df = mixing.plan_mixes(docs, weights, budgets=[0.01, 0.4, 1.2], size=size)
    sorted_rows = plan_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    ).collect()
    assert all(row.copies == sorted(row.copies) for row in sorted_rows)
    for group in group_by_source(sorted_rows).values():
        for budget_idx, target in enumerate(group[0].targets):
            copies = [row.copies[budget_idx] for row in group]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] == 1
            )
            assert (
                abs(sum(row.size * row.copies[budget_idx] for row in group) - target)
                <= 97 / 2
            )


def test_mix_is_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [make_record(i, "w " * (i % 7), source=f"s{i % 3}") for i in range(300)]
    )
    baseline_df, repartitioned_df = (
        mixing.mix_sources(df, mixing.cyclic_weights([5, 2, 1]))
        for df in (docs, docs.repartition(7))
    )
    assert (
        rows(baseline_df) == rows(repartitioned_df)
        and baseline_df.columns == docs.columns
    )


def test_mixes_edge_case_documents(spark):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_records()),
        "size",
        "copies",
        "hash",
        "weight",
    )
    mixed = mixing.mix_sources(
        docs, mixing.fixed_weights({"web": 1}), budget=9, max_repeats=2
    ).collect()
    assert_extra_columns_preserved(mixed)
    assert {row.size for row in mixed} == {"size"}
    expected = Counter(
        doc["doc_id"] for doc in make_edge_case_records() * 2 if doc["source"] == "web"
    )
    assert Counter(row.doc_id for row in mixed) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_zero_copies(spark, texts):
    docs = make_documents_df(spark, [make_record(1, text) for text in texts])
    assert rows(
        mixing.plan_mixes(docs, mixing.cyclic_weights([1])), "size", "copies"
    ) == [(0, [0])] * len(texts)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.plan_mixes(
            make_documents_df(spark, [make_record(1, "w")]),
            mixing.fixed_weights({"web": -1}),
        )


def test_report_meets_targets_within_tolerance(spark):
    report = collect_by_id(queries.source_mix(spark, data_dir("sf0.01")))
    groups = defaultdict(list)
    for doc in read_shared_table():
        row = report[doc["doc_id"]]
        assert row.size == len(utf8(doc["text"]).split()) and row.taken in range(
            0, 3 * row.size + 1, row.size or 1
        )
        groups[doc["source"]].append(row)
    assert sum(group[0].target for group in groups.values()) == pytest.approx(
        sum(row.size for row in report.values())
    )
    for group in groups.values():
        assert group[0].source_size == sum(row.size for row in group)
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
