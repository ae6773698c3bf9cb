"""Compare models with simple baselines on held-out calls and check clustering invariants."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from sirenlake import sql_rules
from sirenlake.functions.times import start_of_day, parse_call_time
from sirenlake.models import areas, fire_risk, forecast
from sirenlake.sources.inputs import read_input
from tests.support import make_call, data_dir, make_dataframe, rows, run_sql

JULY, SEPTEMBER, OCTOBER = (date(2022, month, 1) for month in (7, 9, 10))


@pytest.fixture(scope="module")
def calls(spark):
    return read_input(spark, data_dir("sf0.01"), "calls")


@pytest.fixture(scope="module")
def typed():
    """Return the same calls as a pandas DataFrame, with types parsed independently of Spark."""
    query = f"""WITH {sql_rules.TYPED_CTE}
        SELECT typed.*, floor(exact_lat * 100)::INT AS cell_y, floor(exact_lon * 100)::INT AS cell_x,
               coalesce(calls.calltype <> '', false) AS is_labelled
        FROM typed JOIN calls USING (id)"""
    columns, records = run_sql(data_dir("sf0.01"), query)
    return pd.DataFrame(records, columns=columns)


def replace_future_values(calls, cutoff_date, column, value):
    return calls.withColumn(
        column,
        when(parse_call_time() >= start_of_day(cutoff_date), value).otherwise(
            col(column)
        ),
    )


def assert_approx_equal(left_df, right_df, key_column, value_column):
    assert dict(rows(left_df, key_column, value_column)) == pytest.approx(
        dict(rows(right_df, key_column, value_column))
    )


def compute_within_group_sum_of_squares(values, groups):
    return ((values - values.groupby(groups).transform("mean")) ** 2).to_numpy().sum()


def compute_squared_distances(points, centroids):
    return ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_weekly_mean_baseline_without_data_leakage(calls, typed):
    result = forecast.forecast_hours(calls, SEPTEMBER)
    hours, actual, predicted = zip(*rows(result))
    hourly_index = pd.date_range("2022-07-07", periods=12 * 168, freq="h")
    counts_by_week = (
        typed.called_at.dt.floor("h")
        .value_counts()
        .reindex(hourly_index, fill_value=0)
        .to_numpy()
        .reshape(12, 168)
    )
    assert list(hours) == list(hourly_index[8 * 168 :]) and list(actual) == list(
        counts_by_week[8:].flat
    )
    assert min(predicted) >= 0
    assert np.mean(np.subtract(actual, predicted) ** 2) < np.mean(
        (counts_by_week[8:] - counts_by_week[:8].mean(axis=0)) ** 2
    )

    altered_df = replace_future_values(
        calls, SEPTEMBER, "calltime", "09/02/2022 01:00:00 AM"
    )
    assert_approx_equal(
        result, forecast.forecast_hours(altered_df, SEPTEMBER), "hour_start", "forecast"
    )


def test_fire_prediction_beats_per_place_fire_rate_without_label_leakage(calls, typed):
    result = fire_risk.predict_fire(calls, JULY)
    scored_calls = typed[typed.called_at >= str(JULY)].merge(
        result.drop("is_fire").toPandas(), on="id", how="outer"
    )
    assert (
        scored_calls.p_fire.between(0, 1).all() and scored_calls.called_at.notna().all()
    )

    training = typed[typed.is_labelled & (typed.called_at < str(JULY))]
    held_out = scored_calls[scored_calls.is_labelled]
    global_rate = training.is_fire.mean()
    labels_by_place = training.groupby("place").is_fire
    baseline = held_out.place.map(
        (labels_by_place.sum() + 5 * global_rate) / (labels_by_place.size() + 5)
    ).fillna(global_rate)
    assert ((held_out.p_fire - held_out.is_fire) ** 2).mean() < (
        (baseline - held_out.is_fire) ** 2
    ).mean()

    altered_df = replace_future_values(calls, JULY, "calltype", "Fire")
    assert_approx_equal(
        result, fire_risk.predict_fire(altered_df, JULY), "id", "p_fire"
    )


def test_fire_prediction_scores_every_call_without_training_data(spark):
    calls_df = make_dataframe(
        spark,
        "calls",
        [make_call("A"), make_call("B", calltype="", address=None, latitude=None)],
    )
    assert rows(fire_risk.predict_fire(calls_df, JULY)) == [
        ("A", True, 0.0),
        ("B", None, 0.0),
    ]


def test_place_risk_auc_beats_past_fire_count_without_data_leakage(calls, typed):
    result = fire_risk.predict_place_risk(calls, JULY, OCTOBER)
    places = result.toPandas().set_index("place")
    held_out_fires = typed[
        typed.is_fire
        & typed.called_at.between(str(JULY), str(OCTOBER), inclusive="left")
    ]
    assert dict(places.past_fire_calls) == dict(
        typed[typed.called_at < str(JULY)].groupby("place").is_fire.sum()
    )
    assert (
        places.had_fire == places.index.isin(held_out_fires.place)
    ).all() and places.risk.between(0, 1).all()
    assert compute_roc_auc(places.risk, places.had_fire) > compute_roc_auc(
        places.past_fire_calls, places.had_fire
    )

    altered_df = replace_future_values(calls, JULY, "calltype", "Fire")
    assert_approx_equal(
        result, fire_risk.predict_place_risk(altered_df, JULY, OCTOBER), "place", "risk"
    )


def test_standby_posts_converge_and_beat_grid_baseline(calls, typed):
    posts = areas.locate_standby_posts(calls).toPandas().sort_values(["lat", "lon"])
    points = typed[["lat", "lon"]].dropna()
    distances = compute_squared_distances(points, posts[["lat", "lon"]])
    nearest = distances.argmin(axis=1)
    cost = distances.min(axis=1)
    assert list(posts.post) == list(range(1, 13)) and list(posts.n_calls) == list(
        np.bincount(nearest)
    )
    assert list(posts.cost) == pytest.approx(np.bincount(nearest, cost))
    grid = [pd.cut(points[axis], 3, labels=False) for axis in points]
    assert 0.99 * cost.sum() <= compute_within_group_sum_of_squares(
        points, nearest
    ) and cost.sum() <= compute_within_group_sum_of_squares(points, grid)


def test_each_distinct_point_gets_a_post_when_fewer_points_than_posts(spark):
    latitudes = ["31.1", "31.10", "31.1", "31.100001", "39", "north"]
    calls = make_dataframe(
        spark,
        "calls",
        [make_call(str(n), latitude=latitude) for n, latitude in enumerate(latitudes)],
    )
    expected = [(1, 31.1, 3, 0.0), (2, 31.100001, 1, 0.0), (3, 39.0, 1, 0.0)]
    assert (
        rows(areas.locate_standby_posts(calls), "post", "lat", "n_calls", "cost")
        == expected
    )


def test_identical_cells_share_a_cluster_when_fewer_profiles_than_clusters(spark):
    calls = [
        make_call(
            str(n),
            latitude=f"31.{n % 4}",
            calltype="Aid" if n % 2 else f"Fire {n % 40}",
        )
        for n in range(160)
    ]
    clusters = [
        cluster
        for _, cluster in rows(
            areas.area_profiles(make_dataframe(spark, "calls", calls)),
            "cell_y",
            "cluster",
        )
    ]
    assert clusters[1] == clusters[3] not in (clusters[0], clusters[2])


def test_area_clusters_converge_and_beat_top_type_split_baseline(calls, typed):
    cells = (
        areas.area_profiles(calls)
        .toPandas()
        .set_index(["cell_y", "cell_x"])
        .sort_index()
    )
    counts = pd.crosstab([typed.cell_y, typed.cell_x], typed.calltype)
    top_types = counts.sum().sort_values(ascending=False, kind="stable").index[:10]
    counts = counts[counts.sum(axis=1) >= 20]
    assert dict(cells.n_calls) == dict(counts.sum(axis=1)) and set(cells.cluster) == {
        1,
        2,
        3,
        4,
    }

    profiles = counts[top_types].div(counts.sum(axis=1), axis=0)
    cluster = cells.cluster.to_numpy()
    nearest = (
        compute_squared_distances(profiles, profiles.groupby(cluster).mean()).argmin(
            axis=1
        )
        + 1
    )
    top_share = profiles[top_types[0]]
    assert (nearest == cluster).mean() >= 0.95
    assert compute_within_group_sum_of_squares(
        profiles, cluster
    ) <= compute_within_group_sum_of_squares(profiles, top_share > top_share.mean())
