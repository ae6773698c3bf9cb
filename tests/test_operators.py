"""Compare skew-resistant operators with brute-force results on the default and large-group code paths."""

import math
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, lit, nvl, sort_array

from sirenlake import settings
from sirenlake.operators.components import connected_components
from sirenlake.operators.keyed import get_latest_records
from sirenlake.operators.keywords import WordList
from sirenlake.operators.nearest import POINT, find_nearest_sites
from sirenlake.operators.ordered import (
    OrderedGroups,
    lead,
    row_number,
    lag,
    running_max,
)
from sirenlake.operators.proximity import (
    NEIGHBOUR_COLUMNS,
    SITE_COLUMNS,
    ProximitySearch,
)
from sirenlake.operators.skew import (
    LookupTable,
    build_hot_key_filter,
    join_large_lookup,
    with_group_total,
)
from sirenlake.operators.timeline import with_rolling_sum
from tests.support import LOW_LIMIT_SETTINGS, rows, create_isolated_session

SKEWED_ROWS = [("hot", number) for number in range(100)] + [
    (f"k{number % 40}", number) for number in range(100)
]


def make_skewed_df(spark):
    return spark.createDataFrame(SKEWED_ROWS, "key string, n int")


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    versions_df = spark.createDataFrame(
        [("a", 1, "old", 5), ("a", 2, None, 1), ("b", 1, "x", 1)],
        ["id", "at", "v", "n"],
    )
    assert rows(get_latest_records(versions_df, ["id"], ["at"], totals=["n"])) == [
        ("a", 2, None, 6),
        ("b", 1, "x", 1),
    ]


def test_hot_key_filter_matches_only_keys_above_threshold(spark, cramped):
    assert build_hot_key_filter(make_skewed_df(spark), ["key"]) is None
    df = make_skewed_df(cramped)
    assert rows(
        df.filter(build_hot_key_filter(df, ["key"])).select("key").distinct()
    ) == [("hot",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_bytes", [0, 100], ids=["hot keys salted", "hot keys broadcast"]
)
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, how, broadcast_bytes):
    session = create_isolated_session(
        spark, LOW_LIMIT_SETTINGS | {settings.MAX_BROADCAST_BYTES: broadcast_bytes}
    )
    lookup_df = session.createDataFrame(
        [("hot", 1), ("hot", 2), ("k3", 3), ("x" * 99, 4), (None, 5)],
        "key string, v int",
    )
    assert rows(
        LookupTable(lookup_df, ["key"]).join(make_skewed_df(session), how)
    ) == rows(make_skewed_df(session).join(lookup_df, "key", how))


def test_hot_key_type_mismatch_raises_type_error(cramped):
    int_key_df = cramped.range(100).select(lit(1).alias("id"))
    with pytest.raises(TypeError, match="same types"):
        join_large_lookup(int_key_df, cramped.range(5), ["id"])


def test_group_totals(session):
    totals = {
        key: sum(n for row_key, n in SKEWED_ROWS if row_key == key)
        for key, _ in SKEWED_ROWS
    }
    result = with_group_total(make_skewed_df(session), ["key"], "n", "total")
    assert rows(result) == sorted((key, n, totals[key]) for key, n in SKEWED_ROWS)


def test_ordered_scans_are_exact_across_slices(session):
    rng = Random(1)
    records = sorted(
        (key, n, rng.choice([None, rng.randint(0, 999)])) for key, n in SKEWED_ROWS
    )
    df = session.createDataFrame(records, "key string, n int, v int")
    value = col("v")
    result = OrderedGroups(df, ["key"], ["n"]).scan(
        df,
        before=lag(value),
        after=lead(value),
        top=running_max(nvl(value, lit(0))),
        at=row_number(),
    )

    expected = []
    for key in sorted({key for key, _ in SKEWED_ROWS}):
        numbers, values = zip(*((n, v) for row_key, n, v in records if row_key == key))
        columns = (
            numbers,
            (None, *values),
            (*values[1:], None),
            accumulate((v or 0 for v in values), max),
        )
        expected += [(key, *row, row_no) for row_no, row in enumerate(zip(*columns), 1)]
    assert rows(result, "key", "n", "before", "after", "top", "at") == expected


def test_rolling_sum_matches_brute_force(spark):
    rng = Random(2)
    counts = [
        (key, second, rng.randint(1, 5))
        for key in "ab"
        for second in rng.sample(range(-60, 60), 50)
    ]
    df = spark.createDataFrame(counts, ["key", "second", "n"])
    expected = [
        (key, t, n, sum(w for k, s, w in counts if k == key and t - 10 < s <= t))
        for key, t, n in counts
    ]
    assert rows(
        with_rolling_sum(df, ["key"], col("second"), col("n"), 10, "total")
    ) == sorted(expected)


def test_connected_components_of_long_chain_star_and_pairs(session):
    nodes = Random(3).sample(range(-1000, 1000), 180)
    chain = nodes[:100]
    star = nodes[100:160]
    pairs = list(zip(nodes[160::2], nodes[161::2]))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        (5000, 5000),
    ]
    result = connected_components(session.createDataFrame(edges, ["src", "dst"]))
    components_df = result.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows(components_df, "nodes") == sorted(
        (sorted(component),) for component in (chain, star, *pairs)
    )


def metres(a, b):
    def to_unit_vector(lat, lon):
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        to_unit_vector(*map(math.radians, a[:2])),
        to_unit_vector(*map(math.radians, b[:2])),
    )
    return 2 * 6_371_000 * math.asin(chord / 2)


@pytest.mark.parametrize("capacities", [(1000, 1000), (6, 1000), (6, 6)])
def test_proximity_search_counts_match_brute_force(spark, capacities):
    rng = Random(4)
    random_sites = {
        (35 + rng.gauss(0, 0.001), -40 + rng.gauss(0, 0.001), 60 * (n % 30))
        for n in range(300)
    }
    sites = sorted(random_sites | {(35.0, -40.0, 20 * n) for n in range(100)})
    sites_df = spark.createDataFrame(sites, list(SITE_COLUMNS)).withColumn("n", lit(1))
    result = (
        ProximitySearch(150, 600, *capacities)
        .search(sites_df, sites_df, ["n"])
        .groupBy(*SITE_COLUMNS)
        .sum("n")
    )
    neighbour_counts = Counter(
        a
        for a in sites
        for b in sites
        if 0 <= b[2] - a[2] <= 600 and metres(a, b) <= 150
    )
    assert rows(result) == [(*site, neighbour_counts[site]) for site in sites]


def test_witness_pairs_link_same_cliques_as_brute_force(spark):
    rng = Random(5)
    search = ProximitySearch(150, 600, 6, 30)
    sites = [
        (35 + rng.gauss(0, 0.001), -40 + rng.gauss(0, 0.001), 60 * (n % 30))
        for n in range(300)
    ]
    pairs = [
        (*a, *b)
        for a in sites
        for b in sites
        if 0 <= b[2] - a[2] <= 600 and metres(a, b) <= 150
    ]

    def collect_clique_edges(pairs_df):
        site_clique, neighbour_clique = (
            search.clique(*map(col, columns))
            for columns in (SITE_COLUMNS, NEIGHBOUR_COLUMNS)
        )
        return set(
            pairs_df.filter(site_clique != neighbour_clique)
            .select(site_clique, neighbour_clique)
            .collect()
        )

    result = search.witnesses(spark.createDataFrame(sites, list(SITE_COLUMNS)))
    assert collect_clique_edges(result) == collect_clique_edges(
        spark.createDataFrame(pairs, [*SITE_COLUMNS, *NEIGHBOUR_COLUMNS])
    )


@pytest.mark.parametrize("capacity", [1, 1000])
def test_nearest_sites_match_brute_force(spark, capacity):
    rng = Random(6)
    sites = [
        (35 + rng.gauss(0, stddev), -40 + rng.gauss(0, stddev))
        for stddev in (1, 0.001) * 100
    ]
    sites += [(31.0, -31.5), (31.0, -30.5)]
    query_points = [(rng.uniform(30, 40), rng.uniform(-50, -30)) for _ in range(50)] + [
        (35.0, -40.0),
        (31.0, -31.0),
    ]
    input_dfs = (
        spark.createDataFrame(points, list(POINT))
        for points in (query_points + sites[:5], sites)
    )
    min_distances = {
        point: min(metres(point, site) for site in sites)
        for point in query_points + sites[:5]
    }
    expected = sorted(
        (*point, site)
        for point in min_distances
        for site in sites
        if metres(point, site) <= min_distances[point] + 0.001
    )
    actual = rows(find_nearest_sites(*input_dfs, tolerance=0.001, capacity=capacity))
    assert [row[:3] for row in actual] == expected and len(actual) == len(
        min_distances
    ) + 1
    assert [row[3] for row in actual] == pytest.approx(
        [min_distances[row[:2]] for row in actual]
    )


def test_word_list_matches_phrases_and_symbols_only_as_whole_words(spark):
    words_df = spark.createDataFrame(
        [(word,) for word in ("Gas", "gas", "gas leak", "+", "10+", "", None)], ["word"]
    )
    texts_df = spark.createDataFrame(
        [(text,) for text in ("GAS LEAK gas", "gasket", "a + b", "10+", None)], ["text"]
    )
    expected = [
        ("10+", "10+"),
        ("GAS LEAK gas", "gas"),
        ("GAS LEAK gas", "gas leak"),
        ("a + b", "+"),
    ]
    assert rows(WordList(words_df).find_in(texts_df, "text")) == expected
