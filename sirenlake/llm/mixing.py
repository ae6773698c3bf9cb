"""Resample sources to target weights, using hash thresholds instead of a sort.

If a source's target is 2.4 times its size, every document is included twice, and a third time if its hash is below
a threshold covering 40% of the source's tokens. The threshold comes from a histogram of token counts bucketed by
hash prefix. Only the bucket containing the target is refined, using the next hash bits, until it holds a single
document. Documents are never shuffled, and the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sirenlake.llm.corpus import null_safe_key, unpack_columns, pack_columns, word_count
from sirenlake.operators.ordered import OrderedGroups, row_number
from sirenlake.operators.skew import LookupTable
from sirenlake.sources.workspace import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 12


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"list": lit(0), "name": null_safe_key("source")})
        numbered = OrderedGroups(keyed, ["list"], ["name"]).scan(
            keyed, number=row_number()
        )
        weight = lit([float(value) for value in weights])[
            ((col("number") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _allocate_budget(
    sources: DataFrame, budget: float, total_weight: float, max_repeats: float
) -> Column:
    """Allocate the budget by weight, capping each source and redistributing the excess to the others."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    scale = budget / total_weight if total_weight else 0.0
    prev_n_capped = 0
    while True:
        is_capped = weight * scale > cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return least(weight * scale, cap)
        scale = (budget - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _refine_boundary_buckets(
    boundary_buckets: LookupTable, doc_sizes: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary bucket (``prefix``) to the sub-bucket where cumulative tokens reach ``missing``."""
    keys = ["key", "budget"]
    boundary_docs = boundary_buckets.join(
        doc_sizes.withColumn("prefix", shiftright("hash", shift + _BUCKET_BITS)),
        "inner",
    )
    histogram = boundary_docs.groupBy(
        *keys, "missing", shiftright("hash", shift).alias("prefix")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*keys).orderBy("prefix")
    ) - col("tokens")
    missing = col("missing")
    tokens = col("tokens")
    # Include the boundary document unless excluding it gets closer to the target.
    threshold = when(
        col("lowest") == col("highest"),
        col("lowest") + (2 * missing >= tokens).cast("bigint"),
    )
    return (
        histogram.withColumn("missing", missing - preceding_tokens)
        .filter((missing > 0) & (missing <= tokens))
        .select(*keys, "prefix", "missing", threshold.alias("threshold"))
    )


def _find_sampling_thresholds(quotas: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """For each source and budget, find the hash ``threshold`` whose sample size is closest to ``missing`` tokens."""
    pending = quotas.filter(col("missing") > 0).withColumn(
        "prefix", lit(0).cast("bigint")
    )
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary_buckets = LookupTable(
            pending.select("key", "budget", "prefix", "missing"), ["key", "prefix"]
        )
        refined, metrics = materialize_with_metrics(
            _refine_boundary_buckets(boundary_buckets, doc_sizes, shift),
            open=count_if(isnull("threshold")),
        )
        resolved.append(
            refined.filter(isnotnull("threshold")).select("key", "budget", "threshold")
        )
        pending = refined.filter(isnull("threshold"))
        if not metrics["open"]:
            break
    return reduce(DataFrame.unionByName, resolved)


def plan_mixes(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, and per-budget arrays of source ``targets`` and document ``copies``.

    Each budget is a multiple of the total corpus size. Sizes default to word counts; pass ``size`` to use another
    measure, such as token counts. Null sizes count as 0. Every source ends up within half a document of its target,
    and the result is deterministic across clusters. Rows with the same ID and text are sampled as one document.
    """
    helper_columns = {
        "key": null_safe_key("source"),
        "hash": shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
        ),
        "size": word_count() if size is None else coalesce(size.cast("bigint"), lit(0)),
    }
    doc_sizes = materialize(
        docs.select(
            "source", *(column.alias(name) for name, column in helper_columns.items())
        )
    )
    sources = weighting(
        materialize(
            doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
        )
    )
    sources, metrics = materialize_with_metrics(
        sources,
        size=F.sum("source_size"),
        weight=F.sum("weight"),
        least=F.min("weight"),
    )
    if min(metrics["least"] or 0, max_repeats, *budgets) < 0:
        raise ValueError("weights, budgets and repeats must not be negative")

    targets = [
        _allocate_budget(
            sources, budget * (metrics["size"] or 0), metrics["weight"], max_repeats
        )
        for budget in budgets
    ]
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = sources.select(
        "key", "source_size", posexplode(array(*targets)).alias("budget", "target")
    )
    quotas = quotas.withColumns(
        {
            "rounds": full_epochs,
            "missing": col("target") - full_epochs * col("source_size"),
        }
    )
    sampling_plans = (
        quotas.join(
            _find_sampling_thresholds(quotas, doc_sizes), ["key", "budget"], "left"
        )
        .fillna({"threshold": 0})
        .groupBy("key", "source_size")
        .agg(
            sort_array(
                collect_list(struct("budget", "target", "rounds", "threshold"))
            ).alias("mixes")
        )
    )

    planned = LookupTable(sampling_plans, ["key"]).join(
        pack_columns(docs, **helper_columns)
    )
    copies = transform(
        "mixes",
        lambda mix: mix["rounds"] + (col("hash") < mix["threshold"]).cast("bigint"),
    )
    size_columns = {name: col(name) for name in ("size", "source_size")}
    return unpack_columns(
        planned, **size_columns, targets=col("mixes.target"), copies=copies
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Emit each input row as many times as :func:`plan_mixes` specifies, keeping only the input columns."""
    required_columns = {name: col(name) for name in ("doc_id", "text", "source")} | (
        {} if size is None else {"given": size}
    )
    custom_size = None if size is None else col("given")
    planned = plan_mixes(
        pack_columns(docs, **required_columns),
        weighting,
        [budget],
        max_repeats,
        custom_size,
        seed,
    )
    return unpack_columns(
        planned.select(
            "row", explode(array_repeat(lit(0), col("copies")[0].cast("int")))
        )
    )
