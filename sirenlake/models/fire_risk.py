"""Fire probability models for a single call of unknown type and for an address over the coming months."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count_if,
    date_diff,
    exp,
    get,
    hour,
    lit,
    log,
    pmod,
    rint,
    sin,
    try_divide,
    when,
    xxhash64,
)

from sirenlake.functions.points import has_point, grid_cell
from sirenlake.functions.text import is_fire, place
from sirenlake.functions.times import start_of_day
from sirenlake.operators.selection import filter_with_place, filter_with_valid_time
from sirenlake.operators.skew import LookupTable
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize, materialize_with_metrics

_FOLDS = 10
# Number of training calls at which the regression and a place's own Fire rate are weighted equally.
_SMOOTHING_CALLS = 1000


def _fire_counts_by_fold(train_df: DataFrame, key: str) -> LookupTable:
    """Count training calls and Fire calls per key, as arrays indexed by fold with the total as the last element."""

    def count_per_fold(condition: Column) -> Column:
        fold_counts = (
            count_if(condition & (col("fold") == fold)) for fold in range(_FOLDS)
        )
        return array(*fold_counts, count_if(condition))

    counts = count_per_fold(lit(True)).alias(f"{key}_calls"), count_per_fold(
        col("is_fire")
    ).alias(f"{key}_fires")
    return LookupTable(
        train_df.filter(col(key).isNotNull()).groupBy(key).agg(*counts), [key]
    )


def _smoothed_fire_rate(key: str, global_rate: float, prior_strength: int) -> Column:
    """Target-encode a key as its Fire rate, smoothed towards the global rate. Training calls use out-of-fold counts."""

    def out_of_fold_count(suffix: str) -> Column:
        counts = col(f"{key}_{suffix}")
        return coalesce(counts[_FOLDS], lit(0)) - coalesce(
            get(counts, col("fold")), lit(0)
        )

    return (out_of_fold_count("fires") + prior_strength * global_rate) / (
        out_of_fold_count("calls") + prior_strength
    )


def _build_features(global_rate: float) -> list[Column]:
    """Build Fire log odds per place (weakly and strongly smoothed) and cell, a junction flag and cyclical hour features."""
    fire_rates = (
        _smoothed_fire_rate("place", global_rate, 5),
        _smoothed_fire_rate("place", global_rate, 50),
        _smoothed_fire_rate("cell", global_rate, 50),
    )
    hour_angle = hour("called_at") * (math.pi / 12)
    is_junction = when(col("place").contains("/"), 1.0).otherwise(0.0)
    return [
        *(log(rate / (1 - rate)) for rate in fire_rates),
        is_junction,
        sin(hour_angle),
        cos(hour_angle),
    ]


def _fit_logistic_regression(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression for ``is_fire`` and return the predicted probability as a column expression.

    Features are rounded to one decimal and identical rows are aggregated into weighted examples, so the cost of
    the solver's many passes does not grow with the number of calls.
    """
    rounded_features = array(*(rint(feature * 10) / 10 for feature in features))
    examples = train_df.groupBy(
        rounded_features.alias("features"), col("is_fire").cast("double").alias("label")
    ).count()
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-5
    )
    model = regression.fit(
        materialize(examples).withColumn("features", array_to_vector("features"))
    )
    logit = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-logit))


def predict_fire(calls: DataFrame, start_date: date) -> DataFrame:
    """Predict ``p_fire`` for each call on or after ``start_date`` from its address, position and time.

    The model is trained on earlier calls. ``is_fire`` is the ground-truth label, and is null for calls without a type.
    """
    is_past = col("called_at") < start_of_day(start_date)
    is_training = is_past & col("is_fire").isNotNull()
    prepared_calls = filter_with_valid_time(calls).select(
        "id",
        "called_at",
        place().alias("place"),
        when(has_point(), xxhash64(*grid_cell(100))).alias("cell"),
        when(col("calltype") != "", is_fire()).alias("is_fire"),
    )
    prepared_calls, metrics = materialize_with_metrics(
        prepared_calls.withColumn(
            "fold", when(is_training, pmod(F.hash("id"), lit(_FOLDS)))
        ),
        calls=count_if(is_training),
        fires=count_if(is_training & col("is_fire")),
    )
    train_df = prepared_calls.filter(is_training)
    test_df = prepared_calls.filter(~is_past)
    if metrics["fires"] in (0, metrics["calls"]):
        return test_df.select(
            "id", "is_fire", lit(float(metrics["fires"] > 0)).alias("p_fire")
        )

    global_rate = metrics["fires"] / metrics["calls"]
    place_counts = _fire_counts_by_fold(train_df, "place")
    cell_counts = _fire_counts_by_fold(train_df, "cell")
    model_probability = _fit_logistic_regression(
        cell_counts.join(place_counts.join(train_df)), _build_features(global_rate)
    )
    model_weight = metrics["calls"] / (metrics["calls"] + _SMOOTHING_CALLS)
    p_fire = model_weight * model_probability + (
        1 - model_weight
    ) * _smoothed_fire_rate("place", global_rate, 5)
    return cell_counts.join(place_counts.join(test_df)).select(
        "id", "is_fire", p_fire.alias("p_fire")
    )


def _estimate_prior_strength(mean: float, mean_square: float) -> float:
    """Estimate the Beta prior's pseudo-count by the method of moments. Less variance across places gives a stronger prior."""
    variance = mean_square - mean**2
    return (
        min(max(mean * (1 - mean) / variance - 1, 0.1), 100.0)
        if variance > 0
        else 100.0
    )


def predict_place_risk(calls: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Predict the ``risk`` of a Fire call in ``[start_date, end_date)`` for each place with earlier calls.

    Calls at a place are modelled as a Poisson process with an uncertain rate, of which a share are Fire calls.
    The place's observed share is shrunk towards the global mean, with a prior strength estimated from the
    variance across places. ``had_fire`` is the observed outcome.
    """
    is_past = col("called_at") < start_of_day(start_date)
    counts = (
        filter_with_place(filter_with_valid_time(calls))
        .filter(col("called_at") < start_of_day(end_date))
        .withColumn("is_fire", is_fire())
        .groupBy("place")
        .agg(
            count_if(is_past).cast("double").alias("past_calls"),
            count_if(is_past & col("is_fire")).alias("past_fire_calls"),
            bool_or(~is_past & col("is_fire")).alias("had_fire"),
            F.min(col("called_at").cast("date")).alias("first_seen"),
        )
    )
    n_calls = col("past_calls")
    n_fires = col("past_fire_calls")
    places, metrics = materialize_with_metrics(
        counts.filter(n_calls > 0),
        days=date_diff(lit(start_date), F.min("first_seen")),
        mean=coalesce(
            avg(when(n_calls > 1, n_fires / n_calls)), avg(n_fires / n_calls), lit(0.0)
        ),
        mean_square=coalesce(
            avg(try_divide(n_fires * (n_fires - 1.0), n_calls * (n_calls - 1))),
            lit(0.0),
        ),
    )
    prior_strength = _estimate_prior_strength(metrics["mean"], metrics["mean_square"])
    fire_rate = (n_fires + prior_strength * metrics["mean"]) / (
        n_calls + prior_strength
    )
    risk = 1 - F.pow(
        1 + fire_rate * (end_date - start_date).days / metrics["days"], -n_calls
    )
    return places.select("place", "past_fire_calls", "had_fire", risk.alias("risk"))


def predict_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the Fire probability of each call from July 2022 onwards, using only its address, position and time."""
    return predict_fire(read_input(spark, data_dir, "calls"), date(2022, 7, 1))


def address_fire_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known address's risk of a Fire call in the third quarter of 2022, to prioritise inspections."""
    return predict_place_risk(
        read_input(spark, data_dir, "calls"), date(2022, 7, 1), date(2022, 10, 1)
    )
