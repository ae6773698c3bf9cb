"""Quality rules whose limits adapt to each language and source.

Typical word lengths and symbol counts differ between German and Chinese, and between a forum and a manual. Each
signal therefore gets a quantile sketch per language and source, and a document fails a rule if it is an outlier
within its group. Limits are interquartile range (IQR) fences rather than raw quantiles, which would reject a fixed
fraction of even the cleanest source. Groups with too few documents fall back to the merged sketch for their
language, and then to the sketch for the whole corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    struct,
    when,
)

from sirenlake.llm import quantiles
from sirenlake.llm.corpus import null_safe_key, unpack_columns, pack_columns
from sirenlake.llm.text_measures import with_text_metrics
from sirenlake.operators.skew import LookupTable, join_lookup
from sirenlake.sources.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP_DOCUMENTS = 100

_GROUP_KEYS = ["lang_key", "source_key"]
_QUARTILES = {"lower": 0.25, "upper": 0.75}


class Rule(NamedTuple):
    """A quality signal, defined as a SQL expression over text metrics, and which of its limits to enforce.

    The limits lie ``reach`` times the IQR beyond the quartiles. The IQR is floored at ``min_spread``, since a
    signal may barely vary in clean prose.
    """

    name: str
    signal: str
    min_spread: float
    too_low: bool = False
    too_high: bool = True
    reach: float = 3.0


# Smoothing constants in the denominators keep a short text from failing on a single symbol, capital or duplicate line.
RULES = (
    Rule("word_length", "word_chars / n_words", min_spread=1.25, too_low=True),
    Rule("symbols", "n_symbols / (n_words + 20)", min_spread=0.03),
    Rule(
        "non_letters", "(word_chars - n_letters) / (word_chars + 200)", min_spread=0.05
    ),
    Rule("capitals", "n_capitals / (n_letters + 200)", min_spread=0.06),
    Rule("duplicate_lines", "n_dup_lines / (n_lines + 5)", min_spread=0.1),
)


def fails_base_checks() -> Column:
    """Return whether a text's metrics show it is too short or too repetitive, regardless of its group."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _group_and_signals(rules: Sequence[Rule]) -> dict[str, Column]:
    signals = create_map(
        *(
            part
            for rule in rules
            for part in (lit(rule.name), expr(rule.signal).cast("double"))
        )
    )
    return {
        "lang_key": null_safe_key("lang"),
        "source_key": null_safe_key("source"),
        "signals": when(~fails_base_checks(), signals),
    }


def sketch_signals(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build one quantile sketch per language, source and ``rule`` from documents that pass the base checks."""
    signals_df = metrics_df.select(
        *(column.alias(name) for name, column in _group_and_signals(rules).items())
    )
    values = signals_df.select(*_GROUP_KEYS, explode("signals").alias("rule", "value"))
    return quantiles.build_sketches(values, [*_GROUP_KEYS, "rule"], col("value"))


def fit_limits(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``limits`` per language and source: a map from rule to ``low`` and ``high`` (null if unbounded).

    ``sketches`` may be a union of sketches from several runs.
    """

    def estimate_quartiles(keys: list[str], name: str, min_count: int) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, _QUARTILES
        )
        return estimates.select(
            *keys, when(col("n") >= min_count, struct(*_QUARTILES)).alias(name)
        )

    quartiles_df = estimate_quartiles(
        [*_GROUP_KEYS, "rule"], "own", min_group_documents
    )
    for keys, name, min_count in (
        (["lang_key", "rule"], "language", min_group_documents),
        (["rule"], "corpus", 0),
    ):
        quartiles_df = join_lookup(
            quartiles_df, estimate_quartiles(keys, name, min_count), keys
        )

    def compute_limits(rule: Rule) -> Column:
        lower, upper = (
            coalesce("own", "language", "corpus")[name] for name in _QUARTILES
        )
        margin = rule.reach * greatest(upper - lower, lit(rule.min_spread))
        low = when(lit(rule.too_low), lower - margin)
        high = when(lit(rule.too_high), upper + margin)
        return when(
            col("rule") == rule.name, struct(low.alias("low"), high.alias("high"))
        )

    entry = struct("rule", coalesce(*map(compute_limits, rules)))
    return quartiles_df.groupBy(*_GROUP_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def apply_limits(
    metrics_df: DataFrame, limits: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``base_failed``, ``failed_rules`` and ``kept`` columns.

    ``failed_rules`` is empty for documents that fail the base checks or whose group has no limits.
    """
    joined = LookupTable(limits, _GROUP_KEYS).join(
        pack_columns(
            metrics_df, base_failed=fails_base_checks(), **_group_and_signals(rules)
        )
    )

    def is_outlier(rule: Column, value: Column) -> Column:
        return (value < col("limits")[rule]["low"]) | (
            value > col("limits")[rule]["high"]
        )

    failed_rules = coalesce(
        map_keys(map_filter("signals", is_outlier)), array().cast("array<string>")
    )
    base_failed = col("base_failed")
    return unpack_columns(
        joined,
        base_failed=base_failed,
        failed_rules=failed_rules,
        kept=~base_failed & (size(failed_rules) == 0),
    )


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute text metrics, then fit and apply limits, passing through ``lang``, ``source`` and the ``keep`` columns.

    Null and empty texts fail the base checks. A null language or source forms its own group.
    """
    metrics_df = materialize(
        with_text_metrics(docs, None if keep is None else [*keep, "lang", "source"])
    )
    limits = fit_limits(
        materialize(sketch_signals(metrics_df, rules)), rules, min_group_documents
    )
    return apply_limits(metrics_df, limits, rules)


def filter_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, unchanged.

    Metrics are computed twice to avoid materializing a copy of the texts.
    """
    sketches = materialize(
        sketch_signals(with_text_metrics(docs, ["lang", "source"]), rules)
    )
    packed_docs = pack_columns(
        docs, **{name: col(name) for name in ("text", "lang", "source")}
    )
    metrics_df = with_text_metrics(packed_docs, ["row", "lang", "source"])
    return unpack_columns(
        apply_limits(
            metrics_df, fit_limits(sketches, rules, min_group_documents), rules
        ).filter("kept")
    )
