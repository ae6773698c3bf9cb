"""Address standardization: map all spellings of an address to one canonical form.

Rules normalize case, whitespace, abbreviations, units, notes and street order in intersections. Typo
correction needs supporting evidence, because similar addresses are often distinct. A form is corrected to
another that is one edit away only if

* both have the same digits and are in the same area, and the other's street is much more frequent, or
* both have identical coordinates and the other has at least twice as many calls.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
    xxhash64,
)

from sirenlake.functions.addresses import (
    clean_address,
    fuzzy_match_keys,
    standardize_address,
)
from sirenlake.functions.points import call_point, has_point, parse_location_point
from sirenlake.operators.components import connected_components
from sirenlake.operators.skew import join_lookup, get_task_count, with_group_total
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize

STREET_RATIO = 3
POINT_RATIO = 2
_AREAS_PER_DEGREE = 10


def _aggregate_address_forms(address_counts: DataFrame) -> DataFrame:
    """Return each standardized form's ``node`` ID, call count, most frequent point and street-level call count."""
    weighted_point = when(col("point").isNotNull(), struct("n_calls", "point"))
    forms = (
        address_counts.filter(col("form") != "")
        .groupBy("form", "point")
        .agg(F.sum("n_calls").alias("n_calls"))
        .groupBy("form")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.max(weighted_point)["point"].alias("point"),
        )
        .withColumn("street", trim(regexp_replace("form", "[0-9]", "")))
    )
    forms = with_group_total(forms, ["street"], "n_calls", "street_calls")
    return materialize(forms.withColumn("node", monotonically_increasing_id()))


def _filter_correctable_groups(candidates: DataFrame, group_col: str) -> DataFrame:
    """Keep candidates in groups where at least one form is frequent enough to correct another."""
    groups = candidates.groupBy(group_col).agg(
        (F.max("strength") >= F.min("yields_to")).alias("is_contested")
    )
    return join_lookup(
        candidates,
        groups.filter("is_contested").select(group_col),
        [group_col],
        "left_semi",
    )


def _build_correction_edges(spellings: DataFrame) -> DataFrame:
    """Build an edge from each misspelled form to its best-supported correction.

    Similar spellings share a blocking key. Only the top-scoring form in a block can correct the others, so
    an aggregation finds it without generating candidate pairs.
    """

    def build_context(
        context_key: Column, score_col: str, min_ratio: int, is_correctable: Column
    ) -> Column:
        return struct(
            context_key.alias("context"),
            col(score_col).alias("strength"),
            when(is_correctable, col(score_col) * min_ratio).alias("yields_to"),
        )

    point = col("point")
    digits = regexp_replace("bare", "[^0-9]", "")
    area = (floor(point[axis] * _AREAS_PER_DEGREE) for axis in ("lat", "lon"))
    # A form without coordinates has no area, so it is compared with forms from all areas.
    global_context = build_context(
        xxhash64(digits), "street_calls", STREET_RATIO, point.isNull()
    )
    area_context = build_context(
        xxhash64(digits, *area), "street_calls", STREET_RATIO, lit(True)
    )
    point_context = build_context(xxhash64(point), "n_calls", POINT_RATIO, lit(True))
    contexts = when(point.isNull(), array(global_context)).otherwise(
        array(global_context, area_context, point_context)
    )
    text = replace("bare", lit(" ")).alias("text")
    candidates = _filter_correctable_groups(
        spellings.select("node", "n_calls", "form", text, inline(contexts)), "context"
    )
    # The explode below produces a row per character, so even a few candidates are worth repartitioning.
    candidates = materialize(
        candidates.repartition(get_task_count(spellings), "node").withColumn(
            "keys", fuzzy_match_keys("text")
        )
    )

    exploded = candidates.withColumn("key", explode("keys"))
    block_members = _filter_correctable_groups(
        exploded.withColumn("block", xxhash64("key", "context")), "block"
    )
    rank_key = struct("strength", "n_calls", "form", "node").alias("leader")
    scored_members = materialize(
        block_members.select("block", "node", "yields_to", rank_key)
    )
    best_per_block = scored_members.groupBy("block").agg(
        F.max("leader").alias("leader")
    )
    return (
        join_lookup(scored_members.drop("leader"), best_per_block, ["block"])
        .filter(col("leader.strength") >= col("yields_to"))
        .groupBy(col("node").alias("src"))
        .agg(
            max_by("leader.node", struct("leader.n_calls", "leader.form")).alias("dst")
        )
    )


def standardize(calls: DataFrame) -> DataFrame:
    """Return each raw address with its ``standard_address``, call count and ``is_corrected`` typo flag.

    The standard address is null if normalization produces an empty string.
    """
    point = coalesce(parse_location_point(), when(has_point(), call_point()))
    address_counts = materialize(
        calls.filter(col("address").isNotNull())
        .groupBy("address", point.alias("point"))
        .agg(count("*").alias("n_calls"))
        .withColumn("bare", clean_address("address"))
        .withColumn("form", standardize_address("bare"))
    )
    forms = _aggregate_address_forms(address_counts)
    spellings = join_lookup(
        address_counts.select("bare", "form").distinct(), forms, ["form"], "inner"
    )

    # Each form has at most one correction, so a shared typo never merges two established addresses.
    clustered_forms = materialize(
        forms.join(connected_components(_build_correction_edges(spellings)), "node")
    )
    canonical_forms = clustered_forms.groupBy("component").agg(
        F.max(struct("street_calls", "n_calls", "form")).alias("best")
    )
    corrections = join_lookup(clustered_forms, canonical_forms, ["component"]).select(
        "form", col("best.form").alias("standard")
    )

    standard_address = coalesce("standard", "form")
    address_totals = address_counts.groupBy("address", "form").agg(
        F.sum("n_calls").alias("n_calls")
    )
    return join_lookup(address_totals, corrections, ["form"]).select(
        "address",
        nullif(standard_address, lit("")).alias("standard_address"),
        "n_calls",
        (standard_address != col("form")).alias("is_corrected"),
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every distinct address in the call table."""
    return standardize(read_input(spark, data_dir, "calls"))
