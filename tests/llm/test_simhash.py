"""SimHash clusters match a brute-force, all-pairs comparison of fingerprints."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from sirenlake.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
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
from tests.support import data_dir


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return set(components.values())


def find_near_duplicate_clusters(fingerprints, distance: int = 4) -> set[frozenset]:
    distinct = set(fingerprints)
    edges = (
        (a, b)
        for a in distinct
        for b in distinct
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    )
    return find_connected_components(distinct, edges)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "Two Words", "A b c d e"],
    ids=lambda text: ascii(text)[:20],
)
def test_fingerprints_match_reference(text):
    assert simhash.simhash(utf8(text)) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_edges_connect_fingerprints_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(200):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_fingerprint_edges(df, distance).collect()
    assert all(((src ^ dst) % 2**64).bit_count() <= distance for src, dst in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_clusters(fingerprints, distance)


def make_near_duplicate_records() -> list[dict]:
    near_duplicates = [
        make_record(100 + i, f"{generate_text(9, 900)} note {i} {i}") for i in range(60)
    ]
    return [
        *make_edge_case_records(),
        *near_duplicates,
        *(make_record(200 + i, generate_text(10)) for i in range(40)),
    ]


def test_component_id_is_minimum_doc_id(session):
    rows = simhash.group_near_duplicates(
        with_extra_columns(
            make_documents_df(session, make_near_duplicate_records()), "fingerprint"
        )
    ).collect()
    assert len(rows) == len(make_near_duplicate_records())
    for cluster in find_near_duplicate_clusters(row.fingerprint for row in rows):
        members = [row for row in rows if row.fingerprint in cluster]
        min_doc_id = min(
            (row.doc_id for row in members if row.doc_id is not None), default=None
        )
        assert {row.component_id for row in members} == {min_doc_id}
    assert sum(row.component_id == 100 for row in rows) == 60


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    rows = simhash.drop_near_duplicates(
        with_extra_columns(
            make_documents_df(spark, make_near_duplicate_records()), "doc"
        )
    ).collect()
    assert_extra_columns_preserved(rows)
    assert len(rows) == len(
        find_near_duplicate_clusters(
            simhash.simhash(utf8(doc["text"])) for doc in make_near_duplicate_records()
        )
    )
    ids = [row.doc_id for row in rows]
    assert [
        ids.count(doc_id) for doc_id in (0, 1, 50, 51, 100, 101, 200, 201, None)
    ] == [1, 0, 1, 2, 1, 0, 1, 0, 2]


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_all_pairs_reference(spark):
    report = collect_by_id(queries.near_duplicate_groups(spark, data_dir("sf0.001")))
    expected = {
        doc["doc_id"]: compute_reference_simhash(doc["text"])
        for doc in read_shared_table(scale="sf0.001")
    }
    for cluster in find_near_duplicate_clusters(expected.values()):
        ids = [
            doc_id for doc_id, fingerprint in expected.items() if fingerprint in cluster
        ]
        assert all(
            tuple(report[doc_id]) == (doc_id, f"{expected[doc_id]:016x}", min(ids))
            for doc_id in ids
        )
