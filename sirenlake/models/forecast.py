"""Hourly call volume forecasting.

The hour-of-week mean over the last eight weeks tracks the current level but is noisy.
The product of weekday and hour-of-day factors fitted on the full history is smooth but can miss a real pattern.
The forecast shrinks the former towards the latter to the extent that Poisson noise explains their difference.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from sirenlake.functions.times import (
    HOUR,
    from_seconds,
    time_bucket,
    start_of_day,
    to_seconds,
)
from sirenlake.operators.selection import filter_with_valid_time
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize_with_metrics

_HOURS_PER_WEEK = 7 * 24
_RECENT_WEEKS = 8
# The smooth profile caps outlier days, such as storms, at this multiple of the median daily volume.
_MAX_DAY_WEIGHT = 2


def _weekly_forecast(history: DataFrame, days: int) -> DataFrame:
    """Compute a ``forecast`` per ``week_hour`` from the hourly call counts of the ``days`` days before hour 0.

    The windows are small: they contain one row per day or per hour of the week.
    """
    hourly_counts = history.withColumn("day", time_bucket(col("hour"), 24))
    daily_counts = hourly_counts.groupBy("day").agg(F.sum("n_calls").alias("day_calls"))
    daily_cap = _MAX_DAY_WEIGHT * daily_counts.agg(median("day_calls")).scalar()
    damping = daily_counts.select(
        "day", least(lit(1.0), daily_cap / col("day_calls")).alias("damping")
    )

    n_calls = col("n_calls")
    damped_calls = col("n_calls") * col("damping")
    is_recent = col("hour") >= -_RECENT_WEEKS * _HOURS_PER_WEEK
    week_hour_stats = (
        hourly_counts.join(damping, "day")
        .groupBy(pmod("hour", lit(_HOURS_PER_WEEK)).alias("week_hour"))
        .agg(
            F.sum(damped_calls).alias("overall"),
            (F.sum(when(is_recent, damped_calls)) / _RECENT_WEEKS).alias("level"),
            (F.sum(when(is_recent, n_calls)) / _RECENT_WEEKS).alias("recent"),
        )
    )
    full_week = (
        history.sparkSession.range(_HOURS_PER_WEEK)
        .toDF("week_hour")
        .join(week_hour_stats, "week_hour", "left")
        .fillna(0.0)
    )

    def mean_over(value: Column, *partition_cols: Column) -> Column:
        return avg(value).over(Window.partitionBy(*partition_cols))

    weekday = time_bucket(col("week_hour"), 24)
    hour_of_day = col("week_hour") % 24
    rate = col("overall") / greatest(time_bucket(weekday + days, 7), lit(1))
    seasonal_factor = try_divide(
        mean_over(rate, weekday) * mean_over(rate, hour_of_day), mean_over(rate) ** 2
    )
    recent, smooth = col("recent"), col("smooth")
    shrinkage = least(
        lit(1.0),
        try_divide(
            mean_over(recent) / _RECENT_WEEKS, mean_over((smooth - recent) ** 2)
        ),
    )
    smoothed = full_week.coalesce(1).withColumn(
        "smooth", coalesce(seasonal_factor, lit(0.0)) * mean_over(col("level"))
    )
    return smoothed.select(
        "week_hour", (shrinkage * smooth + (1 - shrinkage) * recent).alias("forecast")
    )


def forecast_hours(
    calls: DataFrame, start_date: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return ``hour_start``, ``actual`` and ``forecast`` for each hour from ``start_date``, trained on earlier calls."""
    origin = to_seconds(start_of_day(start_date))
    hourly = filter_with_valid_time(calls).groupBy(
        time_bucket(col("second") - origin, HOUR).alias("hour")
    )
    hourly, metrics = materialize_with_metrics(
        hourly.agg(count("*").alias("n_calls")), first=least(F.min("hour"), lit(0))
    )
    weekly_profile = _weekly_forecast(
        hourly.filter(col("hour") < 0), days=-(metrics["first"] // 24)
    )

    hour_offsets = sequence(
        "week_hour", lit(horizon_weeks * _HOURS_PER_WEEK - 1), lit(_HOURS_PER_WEEK)
    )
    forecasts = weekly_profile.withColumn("hour", explode(hour_offsets))
    return forecasts.join(hourly, "hour", "left").select(
        from_seconds(origin + col("hour") * HOUR).alias("hour_start"),
        coalesce("n_calls", lit(0)).alias("actual"),
        "forecast",
    )


def forecast_hourly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly call counts for the four weeks from 1 September 2022."""
    return forecast_hours(read_input(spark, data_dir, "calls"), date(2022, 9, 1))
