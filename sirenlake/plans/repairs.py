"""Impute missing coordinates and timestamps so that calls are not dropped from maps and time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, unix_date, when

from sirenlake import sql_rules as sql
from sirenlake.functions.ids import is_serial_id, offset_id
from sirenlake.functions.points import call_point, has_point, parse_location_point
from sirenlake.functions.text import place
from sirenlake.functions.times import (
    DAY,
    from_seconds,
    time_bucket,
    parse_call_time,
    parse_second_of_day,
    parse_date_lenient,
)
from sirenlake.operators.selection import filter_with_valid_time
from sirenlake.operators.skew import join_lookup
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize


def repair_points(calls: DataFrame) -> DataFrame:
    """Resolve each call's coordinates and record their ``source``.

    In order of precedence: the call's own coordinates (``own``), its location text (``location``), the most frequent
    coordinates for its place (``place``), or ``none``.
    """
    point = when(col("own"), call_point()).otherwise(parse_location_point())
    parsed_points = calls.withColumn("own", has_point()).select(
        "id", place().alias("place"), "own", point.alias("point")
    )
    parsed_points = materialize(parsed_points.select("id", "place", "own", "point.*"))
    calls_to_impute = parsed_points.filter(col("lat").isNull()).select("id", "place")

    candidate_points = join_lookup(
        parsed_points.filter("own"),
        calls_to_impute.select("place").distinct(),
        ["place"],
        "left_semi",
    )
    most_frequent_points = (
        candidate_points.groupBy("place", "lat", "lon")
        .count()
        .groupBy("place")
        .agg(F.min(struct(-col("count"), "lat", "lon")).alias("best"))
        .select("place", "best.lat", "best.lon")
    )
    has_coordinates = col("lat").isNotNull()
    geolocated = parsed_points.filter(has_coordinates).withColumn(
        "source", when(col("own"), "own").otherwise("location")
    )
    imputed = join_lookup(calls_to_impute, most_frequent_points, ["place"]).withColumn(
        "source", when(has_coordinates, "place").otherwise("none")
    )
    return (
        geolocated.drop("own").unionByName(imputed).select("id", "lat", "lon", "source")
    )


def repair_times(calls: DataFrame) -> DataFrame:
    """Impute ``called_at`` for each call without a valid time, using the first ``source`` that yields a value.

    - ``text``: the timestamp parsed from an alternative format.
    - ``sequence``: the midpoint of the times of the incidents numbered just before and after, unless it conflicts
      with the call's own date.
    - ``date``: midnight on the call's date.
    - ``none``: no timestamp could be derived.
    """
    epoch_day = col("day")
    second_of_day = col("clock")
    interpolated = col("between")
    invalid_calls = calls.filter(parse_call_time().isNull()).select("id", "calltime")
    invalid_calls = materialize(
        invalid_calls.withColumns(
            {"day": unix_date(parse_date_lenient()), "clock": parse_second_of_day()}
        )
    )

    id_offsets = invalid_calls.filter(
        is_serial_id() & (epoch_day + second_of_day).isNull()
    ).withColumn("step", explode(lit([-1, 1])))
    neighbours = id_offsets.select(
        col("id").alias("asking"), offset_id(col("step")).alias("id")
    ).join(calls, "id")
    midpoint = time_bucket(F.min("second") + F.max("second"), 2)
    estimates = (
        filter_with_valid_time(neighbours)
        .groupBy(col("asking").alias("id"))
        .agg(midpoint.alias("between"))
    )

    midnight = epoch_day.cast("bigint") * DAY
    seconds_by_source = {
        "text": midnight + second_of_day,
        "sequence": when(
            epoch_day.isNull() | (time_bucket(interpolated, DAY) == epoch_day),
            interpolated,
        ),
        "date": midnight,
    }
    source = coalesce(
        *(
            when(seconds.isNotNull(), name)
            for name, seconds in seconds_by_source.items()
        ),
        lit("none"),
    )
    return invalid_calls.join(estimates, "id", "left").select(
        "id",
        "calltime",
        from_seconds(coalesce(*seconds_by_source.values())).alias("called_at"),
        source.alias("source"),
    )


def repair_call_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from each call's location text or address."""
    return repair_points(read_input(spark, data_dir, "calls"))


def repair_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid call times from alternative formats or incidents with adjacent numbers."""
    return repair_times(read_input(spark, data_dir, "calls"))


REPAIRED_POINTS_SQL = rf"""WITH {sql.TYPED_CTE},
usual AS (
    SELECT place, lat AS usual_lat, lon AS usual_lon FROM typed WHERE lat IS NOT NULL GROUP BY place, lat, lon
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, lat, lon) = 1),
texts AS (
    SELECT id, try_cast(a AS DOUBLE) AS text_lat, try_cast(b AS DOUBLE) AS text_lon
    FROM (SELECT id, regexp_extract(location, '^\((.*), (.*)\)$', 1) AS a,
                 regexp_extract(location, '^\((.*), (.*)\)$', 2) AS b FROM calls)
    WHERE {sql.is_point("a", "b")})
SELECT id, coalesce(typed.lat, text_lat, usual_lat) AS lat, coalesce(typed.lon, text_lon, usual_lon) AS lon,
       CASE WHEN typed.lat IS NOT NULL THEN 'own' WHEN text_lat IS NOT NULL THEN 'location'
            WHEN usual_lat IS NOT NULL THEN 'place' ELSE 'none' END AS source
FROM typed LEFT JOIN texts USING (id) LEFT JOIN usual USING (place)"""
