"""Call volume over time.

Valid timestamps span one century, so after the first aggregation a time series has at most 36,525 days or
1,200 months. This bounds the size of the time series windows in this module.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    hour,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    try_divide,
    unix_date,
    weekday,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.text import clean_type, is_fire, null_to_empty, place
from sirenlake.functions.times import (
    HOUR,
    UNDATED,
    from_seconds,
    year_month,
    year_month_or_undated,
    parse_call_time,
)
from sirenlake.operators.selection import filter_with_valid_time
from sirenlake.operators.timeline import with_rolling_sum
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize_with_metrics


def _call_day() -> Column:
    return col("called_at").cast("date").alias("day")


def compute_daily_volume(calls: DataFrame) -> DataFrame:
    """Count calls and Fire calls per day, zero-filling gaps, and add the Fire share and a 7-day moving average."""
    count_cols = ("n_calls", "fire_calls")
    daily_counts = (
        filter_with_valid_time(calls)
        .groupBy(_call_day())
        .agg(count("*").alias("n_calls"), count_if(is_fire()).alias("fire_calls"))
    )
    day_window = Window.orderBy("day")
    gap_end = coalesce(date_sub(lead("day").over(day_window), 1), col("day"))
    return (
        daily_counts.withColumn("days", sequence("day", gap_end))
        .select(posexplode("days").alias("later", "day"), *count_cols)
        .select(
            "day",
            *(
                when(col("later") == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
        .withColumn("fire_share", try_divide("fire_calls", "n_calls"))
        .withColumn("avg_7d", avg("n_calls").over(day_window.rowsBetween(-6, 0)))
    )


def compute_weekly_profile(calls: DataFrame) -> DataFrame:
    """Count calls per cleansed type, weekday (Monday is 1) and hour, with their share of the type's total."""
    counts = (
        filter_with_valid_time(calls)
        .groupBy(
            clean_type().alias("calltype"),
            (weekday(_call_day()) + 1).alias("weekday"),
            hour("called_at").alias("hour"),
        )
        .agg(count("*").alias("n_calls"))
    )
    return counts.withColumn(
        "share", col("n_calls") / F.sum("n_calls").over(Window.partitionBy("calltype"))
    )


def rollup_types(calls: DataFrame) -> DataFrame:
    """Roll up calls, Fire calls and exact distinct places per month, year and overall, by type and in total.

    Within each period, a place is counted only in the first month it appears. This makes distinct counts
    additive, so only the monthly totals, not the per-place rows, are exploded into years and ``all``.
    """
    month = col("month")
    prev_month = col("last_month")
    place_month_counts = (
        calls.withColumns(
            {
                "month": year_month_or_undated(parse_call_time()),
                "place": place(),
                "is_fire": is_fire(),
            }
        )
        .withColumn("calltype", explode(array(clean_type(), lit(None))))
        .groupBy("calltype", "place", "month")
        .agg(count("*").alias("n_calls"), count_if("is_fire").alias("fire_calls"))
        .withColumn(
            "last_month",
            lag(month).over(Window.partitionBy("calltype", "place").orderBy(month)),
        )
    )

    def build_period_struct(label: Column, is_first_occurrence: Column) -> Column:
        return struct(
            label.alias("period"),
            count(when(is_first_occurrence, col("place"))).alias("n_places"),
        )

    year = substring(month, 1, 4)
    periods = array(
        build_period_struct(month, lit(True)),
        build_period_struct(
            when(month != UNDATED, year),
            prev_month.isNull() | ~prev_month.startswith(year),
        ),
        build_period_struct(lit("all"), prev_month.isNull()),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_calls", "fire_calls")]
    scope = when(col("calltype").isNull(), "total").otherwise("type")
    return (
        place_month_counts.groupBy("calltype", "month")
        .agg(*sum_exprs, periods.alias("periods"))
        .select("*", inline("periods"))
        .filter(col("period").isNotNull())
        .groupBy(
            "period", scope.alias("scope"), null_to_empty("calltype").alias("calltype")
        )
        .agg(*sum_exprs, F.sum("n_places").alias("n_places"))
    )


def find_top_types_by_month(calls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` most frequent types, with their counts one month and one year earlier.

    A prior count is null if the earlier month has no calls of any type.
    """
    month_offsets = {"prior_month_calls": 1, "prior_year_calls": 12}

    def get_prior_count(offset: int, *keys: str) -> Column:
        return F.sum("n_calls").over(
            Window.partitionBy(*keys).orderBy("serial").rangeBetween(-offset, -offset)
        )

    counts = (
        filter_with_valid_time(calls)
        .groupBy(
            year_month(col("called_at")).alias("month"), clean_type().alias("calltype")
        )
        .agg(count("*").alias("n_calls"))
        .withColumn(
            "serial",
            substring("month", 1, 4).cast("int") * 12
            + substring("month", 6, 2).cast("int"),
        )
    )
    monthly_totals = counts.groupBy("serial").agg(F.sum("n_calls").alias("n_calls"))
    totals_struct = struct(
        "n_calls",
        *(
            get_prior_count(offset).alias(name)
            for name, offset in month_offsets.items()
        ),
    )

    # Spark applies the row_number limit in each task before the shuffle, which avoids sorting an entire month.
    rank_window = Window.partitionBy("month").orderBy(desc("n_calls"), "calltype")
    top_types = (
        counts.withColumns(
            {
                name: get_prior_count(offset, "calltype")
                for name, offset in month_offsets.items()
            }
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    total = col("total")
    return top_types.join(
        monthly_totals.select("serial", totals_struct.alias("total")), "serial"
    ).select(
        "month",
        "position",
        "calltype",
        "n_calls",
        (col("n_calls") / total["n_calls"]).alias("share"),
        *(
            when(total[name].isNotNull(), coalesce(name, lit(0))).alias(name)
            for name in month_offsets
        ),
    )


def find_surge_days(
    calls: DataFrame, baseline_days: int = 28, factor: int = 3, min_calls: int = 5
) -> DataFrame:
    """Find days when a type's count reaches both ``min_calls`` and ``factor`` times its trailing daily average."""
    counts = (
        filter_with_valid_time(calls)
        .groupBy(clean_type().alias("calltype"), _call_day())
        .agg(count("*").alias("n_calls"))
    )
    epoch_day = unix_date("day")
    counts, metrics = materialize_with_metrics(counts, first_day=F.min(epoch_day))
    baseline_window = (
        Window.partitionBy("calltype")
        .orderBy(epoch_day)
        .rangeBetween(-baseline_days, -1)
    )
    n_calls = col("n_calls")
    baseline_total = col("recent")
    return (
        counts.withColumn(
            "recent", coalesce(F.sum(n_calls).over(baseline_window), lit(0))
        )
        .filter(epoch_day - baseline_days >= metrics["first_day"])
        .filter(
            (n_calls >= min_calls)
            & (n_calls * baseline_days >= baseline_total * factor)
        )
        .select(
            "calltype",
            "day",
            "n_calls",
            (baseline_total / baseline_days).alias("baseline"),
        )
    )


def compute_peak_load(calls: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Return, per day, the start time and call count of the busiest sliding window, plus the daily total."""
    per_second = (
        filter_with_valid_time(calls).groupBy("second").agg(count("*").alias("n_calls"))
    )
    # Negating the timestamp turns the trailing window into a forward-looking one that starts at each call.
    rolling_counts = with_rolling_sum(
        per_second, [], -col("second"), col("n_calls"), window_seconds, "load"
    )
    return rolling_counts.groupBy(
        from_seconds(col("second")).cast("date").alias("day")
    ).agg(
        from_seconds(max_by("second", struct("load", -col("second")))).alias(
            "peak_start"
        ),
        F.max("load").alias("peak_calls"),
        F.sum("n_calls").alias("n_calls"),
    )


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of all calls and Fire calls in date order, with a 7-day moving average."""
    return compute_daily_volume(read_input(spark, data_dir, "calls"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each call type's distribution by weekday and hour, for shift planning."""
    return compute_weekly_profile(read_input(spark, data_dir, "calls"))


def call_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call type frequencies by month and year, with subtotals, Fire calls and distinct addresses."""
    return rollup_types(read_input(spark, data_dir, "calls"))


def monthly_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten call types per month, with prior-month and prior-year counts for comparison."""
    return find_top_types_by_month(read_input(spark, data_dir, "calls"))


def call_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a call type spiked above its recent baseline, such as during storms or fire weather."""
    return find_surge_days(read_input(spark, data_dir, "calls"))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's busiest 60-minute sliding window, for dispatch capacity planning."""
    return compute_peak_load(read_input(spark, data_dir, "calls"))


_TIMED_CTES = f"{sql.TYPED_CTE}, timed AS (SELECT *, called_at::DATE AS day FROM typed WHERE called_at IS NOT NULL)"

DAILY_VOLUME_SQL = f"""WITH {_TIMED_CTES},
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM timed),
counts AS (
    SELECT day, count(id) AS n_calls, count(*) FILTER (is_fire) AS fire_calls
    FROM calendar LEFT JOIN timed USING (day) GROUP BY day)
SELECT *, fire_calls / nullif(n_calls, 0) AS fire_share, avg(n_calls) OVER (ORDER BY day ROWS 6 PRECEDING) AS avg_7d
FROM counts"""

WEEKLY_PROFILE_SQL = f"""WITH {_TIMED_CTES}
SELECT calltype, isodow(called_at)::INT AS weekday, hour(called_at)::INT AS hour, count(*) AS n_calls,
       count(*) / sum(count(*)) OVER (PARTITION BY calltype) AS share
FROM timed GROUP BY 1, 2, 3"""

TYPE_ROLLUP_SQL = f"""WITH {sql.TYPED_CTE},
periods AS (
    SELECT *, unnest(if(called_at IS NULL, ['undated', 'all'],
                        [strftime(called_at, '%Y-%m'), strftime(called_at, '%Y'), 'all'])) AS period
    FROM typed)
SELECT period, if(grouping(calltype) = 1, 'total', 'type') AS scope, coalesce(calltype, '') AS calltype,
       count(*) AS n_calls, count(*) FILTER (is_fire) AS fire_calls, count(DISTINCT place) AS n_places
FROM periods GROUP BY period, ROLLUP (periods.calltype)"""

MONTHLY_TOP_TYPES_SQL = f"""WITH {_TIMED_CTES},
counts AS (SELECT date_trunc('month', day) AS m, calltype, count(*) AS n FROM timed GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS month, (row_number() OVER (PARTITION BY m ORDER BY n DESC, calltype))::INT AS position,
       calltype, n AS n_calls, n / sum(n) OVER (PARTITION BY m) AS share,
       (SELECT sum(if(e.calltype = c.calltype, e.n, 0)) FROM counts e WHERE e.m = c.m - INTERVAL 1 MONTH)::BIGINT
           AS prior_month_calls,
       (SELECT sum(if(e.calltype = c.calltype, e.n, 0)) FROM counts e WHERE e.m = c.m - INTERVAL 1 YEAR)::BIGINT
           AS prior_year_calls
FROM counts c QUALIFY position <= 10"""

SURGE_DAYS_SQL = f"""WITH {_TIMED_CTES},
counts AS (SELECT calltype, day, count(*) AS n_calls FROM timed GROUP BY 1, 2)
SELECT c.calltype, c.day, c.n_calls, coalesce(sum(e.n_calls), 0) / 28 AS baseline
FROM counts c LEFT JOIN counts e ON e.calltype = c.calltype AND e.day BETWEEN c.day - 28 AND c.day - 1
WHERE c.n_calls >= 5 AND c.day >= (SELECT min(day) + 28 FROM counts)
GROUP BY 1, 2, 3 HAVING 28 * c.n_calls >= 3 * coalesce(sum(e.n_calls), 0)"""

PEAK_LOAD_SQL = f"""WITH {_TIMED_CTES},
loads AS (
    SELECT day, called_at,
           count(*) OVER (ORDER BY called_at RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS n
    FROM timed)
SELECT day, first(called_at ORDER BY n DESC, called_at) AS peak_start, max(n) AS peak_calls, count(*) AS n_calls
FROM loads GROUP BY day"""
