"""Recover calls from CSV lines rejected during loading.

Splitting on commas fails for these lines, so they are parsed by pattern instead. Matching the call time
also identifies the separator. Address and type precede the time; coordinates, location and id follow it.
Accepted lines serve as reference data: they provide the known call types and are used to infer
missing ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    greatest,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    replace,
    right,
    size,
    split,
    struct,
    substr,
    when,
)

from sirenlake.functions.ids import has_id, offset_id
from sirenlake.functions.lines import decode_field, split_fields, encode_field
from sirenlake.functions.points import has_point
from sirenlake.functions.text import has_odd_quotes
from sirenlake.operators.skew import LookupTable, join_lookup
from sirenlake.plans.parsing import (
    LINE_ORDER,
    get_accepted_lines,
    parse_stored_lines,
    get_rejected_lines,
)
from sirenlake.schema import CALL_FIELDS
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize

_TIME_PATTERN = (
    r" ?(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}|[0-9]{4}-[0-9]{2}-[0-9]{2})[^,;|\t]*"
)
# Detect an empty time by what follows it: two coordinates, or three more empty fields and the id.
_MISSING_TIME_PATTERN = r"(?=\2-?[0-9]+[.][0-9]+\2-?[0-9]|\2{4}[^,;|\t])"
_SPLIT_AT_TIME_PATTERN = (
    rf'(?s)\A(.*?)([,;|\t])"?({_TIME_PATTERN}|{_MISSING_TIME_PATTERN})(?:\2(.*))?\z'
)
_TRAILING_FIELDS_PATTERN = (
    r'(?s)\A([^,]*)(?:,([^,]*)(?:,"?(\([^)]*\)?|[^,"]*)"?(?:(,)([^,]*)(.*))?)?)?'
)

_CALL_MATCH_KEYS = ["address", "calltype", "calltime"]


def _extract_groups(text: Column, pattern: str, *names: str) -> dict[str, Column]:
    return {
        name: regexp_extract(text, pattern, group)
        for group, name in enumerate(names, 1)
    }


def _parse_by_pattern(rejected: DataFrame) -> DataFrame:
    """Split each line into ``head`` (the text before the call time), the call time and the fields after it."""
    split_lines = rejected.withColumns(
        _extract_groups(
            col("line"), _SPLIT_AT_TIME_PATTERN, "head", "separator", "calltime", "tail"
        )
    )
    tail = replace("tail", "separator", lit(","))
    return split_lines.withColumn(
        "calltime", replace("calltime", lit('"'))
    ).withColumns(
        _extract_groups(
            tail,
            _TRAILING_FIELDS_PATTERN,
            "latitude",
            "longitude",
            "location",
            "id_comma",
            "id",
            "extras",
        )
    )


def _find_splits_by_known_type(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return, per line, the length of the longest ``head`` suffix that follows a separator and is a known type.

    The search is bounded by the length of the longest known type.
    """
    types = (
        accepted.select("calltype")
        .distinct()
        .select(decode_field("calltype").alias("type"))
        .distinct()
    )
    type_lookup = LookupTable(types, ["type"], longest=F.max(length("type")))
    # Allow for CSV quoting: a type may be enclosed in quotes, with each embedded quote doubled.
    head_suffix = right("head", lit(2 * (type_lookup.measured["longest"] or 0) + 3))
    n_separators = length(head_suffix) - length(replace(head_suffix, "separator"))
    candidates = (
        lines.select(
            *LINE_ORDER,
            "separator",
            head_suffix.alias("end"),
            posexplode(array_repeat(lit(0), n_separators)),
        )
        .select(
            *LINE_ORDER,
            expr("substring_index(end, separator, -1 - pos)").alias("ending"),
        )
        .select(
            *LINE_ORDER,
            decode_field("ending").alias("type"),
            length("ending").alias("length"),
        )
    )
    return (
        type_lookup.join(candidates, "left_semi")
        .groupBy(*LINE_ORDER)
        .agg(F.max("length").alias("known_length"))
    )


def _score_separators() -> Column:
    """Score each separator in ``head`` as a possible boundary between address and type.

    Returns a struct with the best score (``grade``), the number of separators with that score (``ties``) and
    the offset of the last of them (``cut``). Separators outside quotes score highest. Next, a separator with
    no space after it is preferred, since a space suggests punctuation, as in ``Mill St, Rear``.
    """

    def make_state(**fields: Column | int) -> Column:
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def update_state(state: Column, token: Column) -> Column:
        raw_score = 2 * (1 - state["in_quotes"]) + (~token.startswith(" ")).cast("int")
        score = when(state["end"] < 0, -2).otherwise(raw_score)
        return make_state(
            end=state["end"] + length(token) + 1,
            in_quotes=(state["in_quotes"] + has_odd_quotes(token).cast("int")) % 2,
            grade=greatest(score, state["grade"]),
            ties=when(score > state["grade"], 1).otherwise(
                state["ties"] + (score == state["grade"]).cast("int")
            ),
            cut=when(score >= state["grade"], state["end"]).otherwise(state["cut"]),
        )

    tokens = split("head", format_string("[%s]", "separator"))
    return aggregate(
        tokens,
        make_state(end=-1, in_quotes=0, grade=-1, ties=0, cut=length("head")),
        update_state,
    )


def _split_address_and_type(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Split ``head`` into address and type at a known type, falling back to the highest-scoring separator.

    On a tie, use the last of the tied separators and flag the line as ``undecided``.
    """
    split_offset = coalesce(length("head") - col("known_length") - 1, "shape.cut")
    with_known_length = lines.join(
        _find_splits_by_known_type(lines, accepted), list(LINE_ORDER), "left"
    )
    return with_known_length.withColumn(
        "shape", when(isnull("known_length"), _score_separators())
    ).withColumns(
        {
            "address": encode_field("address", left("head", split_offset)),
            "calltype": encode_field("calltype", substr("head", split_offset + 2)),
            "undecided": col("shape.ties") > 1,
        }
    )


def _build_repaired_calls(lines: DataFrame) -> DataFrame:
    """Return the repaired calls in storage format, with each line's defects listed in ``faults``."""

    def has_unquoted_comma(name: str) -> Column:
        return (col("separator") == ",") & (size(split_fields(col(name))) > 1)

    fault_checks = {
        "other_separator": col("separator") != ",",
        "stray_comma": has_unquoted_comma("address") | has_unquoted_comma("calltype"),
        "lone_quote": has_odd_quotes("line") & (col("id_comma") != ""),
        "extra_fields": col("extras").rlike("[^,]"),
        "cut_end": col("id_comma") == "",
        "empty_id": (col("id_comma") != "") & ~has_id(),
    }
    location = col("location")
    location_from_coords = when(
        has_point(), format_string("(%s, %s)", "latitude", "longitude")
    ).otherwise("")
    repaired_location = when(
        fault_checks["cut_end"] & ~location.endswith(")"), location_from_coords
    ).otherwise(location)
    return lines.withColumn("location", repaired_location).select(
        *LINE_ORDER,
        "reason",
        "undecided",
        concat_ws(
            ",", *(when(condition, name) for name, condition in fault_checks.items())
        ).alias("faults"),
        *(encode_field(name, col(name)) for name in CALL_FIELDS),
    )


def _infer_ids_from_duplicates(
    calls_without_id: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Look up ids in accepted lines with the same address, type and time; ``copy_id`` is null if they conflict."""
    lookup_keys = (
        calls_without_id.filter(col("calltime") != "")
        .select(*_CALL_MATCH_KEYS)
        .distinct()
    )
    return (
        join_lookup(accepted, lookup_keys, _CALL_MATCH_KEYS, "left_semi")
        .groupBy(*_CALL_MATCH_KEYS)
        .agg(when(F.min("id") == F.max("id"), F.min("id")).alias("copy_id"))
    )


def _infer_ids_from_sequence(
    calls_without_id: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Infer each id from the sequence gap between the two adjacent lines, unless an accepted line already uses it."""
    step = col("step")
    neighbours = (
        calls_without_id.select(*LINE_ORDER, explode(lit([-1, 1])).alias("step"))
        .withColumn("beside", col("line_no") - step)
        .join(
            accepted.select("file_id", col("line_no").alias("beside"), "id"),
            ["file_id", "beside"],
        )
    )
    candidate_counts = neighbours.groupBy(
        *LINE_ORDER, offset_id(step).alias("id")
    ).count()
    candidate_ids = materialize(
        candidate_counts.filter(has_id() & (col("count") == 2)).drop("count")
    )
    existing_ids = join_lookup(
        accepted.select("id"),
        candidate_ids.select("id").distinct(),
        ["id"],
        "left_semi",
    ).distinct()
    return candidate_ids.join(existing_ids, "id", "left_anti").withColumnRenamed(
        "id", "sequence_id"
    )


def recover_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected line, with its call in storage format and the ``faults`` detected.

    ``status`` is ``recovered`` if the call can be upserted, ``ambiguous`` if the boundary between address and type
    is unclear, ``no_id`` if the incident id is unknown, and ``unreadable`` if no call could be parsed.
    ``id_source`` records where the id came from: the ``line`` itself, an accepted ``copy`` of the call, or the id
    ``sequence`` of the adjacent lines.
    """
    accepted = materialize(
        get_accepted_lines(parsed).select(*LINE_ORDER, "id", *_CALL_MATCH_KEYS)
    )
    rejected = materialize(get_rejected_lines(parsed))
    is_parseable = col("line").rlike(_SPLIT_AT_TIME_PATTERN)
    calls = materialize(
        _build_repaired_calls(
            _split_address_and_type(
                materialize(_parse_by_pattern(rejected.filter(is_parseable))), accepted
            )
        )
    )

    calls_without_id = calls.filter(~has_id())
    id_source = when(col("copy_id").isNotNull(), "copy").when(
        col("sequence_id").isNotNull(), "sequence"
    )
    with_inferred_ids = (
        join_lookup(
            calls_without_id,
            _infer_ids_from_duplicates(calls_without_id, accepted),
            _CALL_MATCH_KEYS,
        )
        .join(
            _infer_ids_from_sequence(calls_without_id, accepted),
            list(LINE_ORDER),
            "left",
        )
        .withColumns({"id": coalesce("copy_id", "sequence_id"), "id_source": id_source})
    )
    combined = (
        calls.filter(has_id())
        .withColumn("id_source", lit("line"))
        .unionByName(with_inferred_ids, allowMissingColumns=True)
        .unionByName(rejected.filter(~is_parseable), allowMissingColumns=True)
    )
    status = (
        when(isnull("faults"), "unreadable")
        .when(col("undecided"), "ambiguous")
        .when(has_id(), "recovered")
        .otherwise("no_id")
    )
    return combined.select(
        *LINE_ORDER,
        "reason",
        status.alias("status"),
        "faults",
        "id_source",
        *CALL_FIELDS,
    )


def salvage_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover calls from lines rejected for unquoted commas, unbalanced quotes, other separators or truncation."""
    return recover_rejected_lines(
        parse_stored_lines(read_input(spark, data_dir, "call_lines"))
    )
