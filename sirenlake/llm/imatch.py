"""I-Match document fingerprints with randomized lexicons, using only built-in DataFrame functions.

Very common terms are uninformative and very rare ones are mostly typos, so only the terms within a band of inverse
document frequency (IDF), the *lexicon*, are used. A *signature* is the hash of a document's sorted, distinct
terms in some subset of the lexicon, and is unaffected by edits to terms outside that subset (Chowdhury et al.,
2002; Kolcz, Chowdhury and Alspector, 2004). A fingerprint has signatures for two kinds of subsets:

- ``broad``: the full lexicon and random two-thirds samples of it. One matching signature indicates a near duplicate.
- ``narrow``: a random partition of the lexicon into subsets of decreasing size. At any text length, some subsets
  contain only a few of its terms, so the fraction of matching signatures still separates related and unrelated texts.

Duplicates do not make a term common: identical texts count once, and so does each large *cluster* of near
duplicates (identified by the ``crowd`` column).

A term is a lowercased run of letters and digits, represented by its 64-bit hash.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    lpad,
    nullif,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sirenlake.llm.corpus import unpack_columns, pack_columns, text_or_empty
from sirenlake.operators.skew import LookupTable, join_large_lookup
from sirenlake.sources.workspace import materialize, materialize_with_metrics

# Keep terms with a document frequency between 1 in 20 and 1 in 20,000.
IDF_BAND = (math.log(20), math.log(20_000))
BROAD_SUBSETS = 6
# Minimum number of lexicon terms needed to distinguish texts.
MIN_TERMS = 5

# Size of each narrow subset relative to the previous one.
_NARROW_SUBSET_RATIO = 15 / 16
# Word bigrams per MinHash sketch, and the cluster size threshold as a fraction of the band's maximum frequency.
_SKETCH_PAIRS, _CROWD_PART = 16, 1 / 5
# Digest prefix length used to find duplicate candidates. Caps the lookup at about a million keys for any corpus.
_PREFIX_BITS = 20
# Hash buckets for pre-counting bigrams. A typical bucket gets a bigram from about one text in a thousand.
_PAIR_BUCKETS = 1024 * _SKETCH_PAIRS


def _words() -> Column:
    return split(lower(text_or_empty()), r"[^\p{L}\p{N}]+")


def distinct_terms() -> Column:
    """Return the distinct terms in the text, which may include an empty string."""
    return array_distinct(_words())


def _explode_term_hashes(docs: DataFrame, *keys: Column) -> DataFrame:
    # Select the keys before exploding, or they would be recomputed for every term.
    words = (
        docs.select(*keys, "text")
        .withColumn("term", explode(distinct_terms()))
        .drop("text")
    )
    return words.filter(col("term") != "").withColumn("term", xxhash64("term"))


def _build_minhash_sketches(texts: DataFrame) -> DataFrame:
    """Return each text's ``digest`` and ``sketch``: its smallest bigram hashes, which near duplicates mostly share."""
    words = col("words")
    bigrams = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
    sketch = F.slice(sort_array(array_distinct(bigrams)), 1, _SKETCH_PAIRS)
    return texts.withColumn("words", array_remove(_words(), "")).select(
        "digest", sketch.alias("sketch")
    )


def _find_frequent_pair_candidates(sketches: DataFrame, size: float) -> DataFrame:
    """Return per ``digest`` the sketch size (``sketched``) and the ``candidates`` that may be in over ``size`` sketches.

    A bucket's count is an upper bound for its bigrams, so bigrams in infrequent buckets are pruned before the shuffle.
    """
    bigrams = sketches.select(
        "digest", F.size("sketch").alias("sketched"), explode("sketch").alias("pair")
    )
    bigrams = bigrams.withColumn("bucket", pmod("pair", lit(_PAIR_BUCKETS)))
    hot_buckets = LookupTable(
        bigrams.groupBy("bucket").count().filter(col("count") > size).select("bucket"),
        ["bucket"],
    )
    return (
        hot_buckets.join(bigrams, "left_semi")
        .groupBy("digest", "sketched")
        .agg(collect_set("pair").alias("candidates"))
    )


def _find_similar_text_clusters(sketches: DataFrame, size: float) -> DataFrame:
    """Return ``digest`` and cluster id ``crowd`` for texts whose sketch bigrams are mostly in over ``size`` sketches."""
    bigrams = materialize(_find_frequent_pair_candidates(sketches, size)).withColumn(
        "pair", explode("candidates")
    )
    frequent = LookupTable(
        bigrams.groupBy("pair").count().filter(col("count") > size).select("pair"),
        ["pair"],
    )
    shared = frequent.join(
        bigrams.filter(2 * F.size("candidates") > col("sketched")), "left_semi"
    )
    shared = shared.groupBy("digest", "sketched").agg(
        collect_list("pair").alias("pairs")
    )
    members = shared.filter(2 * F.size("pairs") > col("sketched"))
    members = members.select(
        "digest", array_min("pairs").alias("least"), explode("pairs").alias("pair")
    )
    # A cluster's id is its smallest bigram hash. Members without that bigram get the id through their other bigrams.
    cluster_ids = LookupTable(
        members.groupBy("pair").agg(F.min("least").alias("crowd")), ["pair"]
    )
    return (
        cluster_ids.join(members).groupBy("digest").agg(F.min("crowd").alias("crowd"))
    )


def _count_document_frequencies(
    texts: DataFrame, duplicates: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Count the distinct ``texts`` containing each ``term``; ``unrelated`` is the same with each cluster counted once.

    Only texts whose digest prefix appears in ``duplicates`` or ``clusters`` are shuffled for deduplication.
    All other texts are guaranteed to be unique and are counted map-side.
    """
    prefix = shiftright("digest", 64 - _PREFIX_BITS).alias("prefix")
    cluster_id = col("crowd")
    duplicate_prefixes = LookupTable(
        duplicates.select(prefix).union(clusters.select(prefix)).distinct(), ["prefix"]
    )
    candidates, unique = (
        duplicate_prefixes.join(texts.select("*", prefix), how)
        for how in ("left_semi", "left_anti")
    )

    terms = _explode_term_hashes(
        candidates.dropDuplicates(["digest"]).join(clusters, "digest", "left"),
        cluster_id,
    )
    # The surplus is zero outside clusters, so it adds almost no shuffle overhead.
    surplus = when(cluster_id.isNull(), 0).otherwise(col("count") - 1)
    counts = (
        terms.groupBy("term", "crowd")
        .count()
        .select("term", "count", surplus.alias("surplus"))
    )
    counts = counts.unionByName(
        _explode_term_hashes(unique).withColumns({"count": lit(1), "surplus": lit(0)})
    )
    totals = counts.groupBy("term").agg(
        F.sum("count").alias("texts"), F.sum("surplus").alias("surplus")
    )
    return totals.select(
        "term", "texts", (col("texts") - col("surplus")).alias("unrelated")
    )


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> LookupTable:
    """Return the terms whose IDF, ``ln(texts / texts with the term)`` over distinct texts, is within ``idf_band``.

    For the lower bound each cluster counts as one text; otherwise its size alone would exclude all its shared terms.
    A finite upper bound also limits the lexicon size, since each term must occur in a fixed fraction of distinct texts.
    """
    min_idf, max_idf = idf_band
    texts = docs.select(xxhash64(text_or_empty()).alias("digest"), "text")
    sketches = materialize(_build_minhash_sketches(texts))
    digest_counts, metrics = materialize_with_metrics(
        sketches.groupBy("digest").count(), texts=F.count("*")
    )
    clusters = materialize(
        _find_similar_text_clusters(
            sketches, max(1, _CROWD_PART * math.exp(-min_idf) * metrics["texts"])
        )
    )
    (surplus,) = clusters.select(F.count("*") - count_distinct("crowd")).first()

    counts = _count_document_frequencies(
        texts, digest_counts.filter(col("count") > 1), clusters
    )
    is_common = log((metrics["texts"] - surplus) / col("unrelated")) < min_idf
    is_rare = log(metrics["texts"] / col("texts")) > max_idf
    return LookupTable(counts.filter(~is_common & ~is_rare).select("term"), ["term"])


def _broad_signatures(terms: Column, count: int) -> Column:
    """Return signatures for the full lexicon and ``count`` subsets. Empty subsets fall back to the full signature."""

    def subset_signature(subset_index: int) -> Column:
        subset_terms = F.filter(
            terms, lambda term: pmod(xxhash64(term, lit(subset_index)), lit(3)) > 0
        )
        return coalesce(
            nullif(xxhash64(subset_terms), xxhash64(array())), xxhash64(terms)
        )

    return array(xxhash64(terms), *map(subset_signature, range(count)))


def _narrow_subset(term: Column) -> Column:
    """Return a term's narrow subset index. It is non-increasing over sorted terms, so each subset is contiguous."""
    return floor(
        log(greatest(term / 2.0**64 + 0.5, lit(2.0**-64)))
        / math.log(_NARROW_SUBSET_RATIO)
    )


def _compute_signatures(term_sets: DataFrame, broad_subsets: int) -> DataFrame:
    terms = col("terms")
    subsets = col("subsets")
    starts = col("starts")
    boundaries = transform(
        subsets, lambda subset, i: when(~subset.eqNullSafe(get(subsets, i - 1)), i)
    )

    def narrow_signature(start: Column, i: Column) -> Column:
        return F.hash(
            F.slice(
                terms, start + 1, coalesce(get(starts, i + 1), F.size(terms)) - start
            )
        )

    return (
        term_sets.withColumn("subsets", transform(terms, _narrow_subset))
        .withColumn("starts", array_compact(boundaries))
        .withColumn("broad", _broad_signatures(terms, broad_subsets))
        .withColumn("narrow", transform(starts, narrow_signature))
        .drop("terms", "subsets", "starts")
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: LookupTable,
    broad_subsets: int = BROAD_SUBSETS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``fingerprint``, a struct of the ``broad`` and ``narrow`` signatures for the given lexicon.

    Identical texts get identical fingerprints. A text with fewer than ``MIN_TERMS`` lexicon terms falls back to all of
    its terms. A text with no terms at all, such as a null or empty one, uses the text hash as its only signature.

    The ``keep`` columns (all by default) are materialized with the fingerprints, so omit the text unless you need it.
    """
    join_keys = {"doc": xxhash64("doc_id"), "digest": xxhash64(text_or_empty())}
    key_cols = [value.alias(name) for name, value in join_keys.items()]

    def build_signatures(terms: DataFrame, min_terms: int) -> DataFrame:
        term_sets = terms.groupBy(*join_keys).agg(
            sort_array(collect_set("term")).alias("terms")
        )
        return _compute_signatures(
            term_sets.filter(F.size("terms") >= min_terms), broad_subsets
        )

    packed = pack_columns(docs, **join_keys)
    has_signature = col("broad").isNotNull()
    if keep is not None:
        packed = packed.withColumn(
            "row", struct(*(col("row")[name].alias(name) for name in keep))
        )
    # The join reuses the partitioning of the term aggregation, so the signatures need no extra shuffle.
    signatures = build_signatures(
        lexicon.join(_explode_term_hashes(docs, *key_cols), "left_semi"), MIN_TERMS
    )
    packed = materialize(join_large_lookup(packed, signatures, list(join_keys)))

    unmatched = packed.filter(~has_signature).select("row", *join_keys)
    unmatched_keys = LookupTable(
        unmatched.select(*join_keys).distinct(), list(join_keys)
    )
    fallback = build_signatures(
        _explode_term_hashes(
            unmatched_keys.join(docs.select(*key_cols, "text"), "left_semi"),
            *map(col, join_keys),
        ),
        1,
    )
    combined = packed.filter(has_signature).unionByName(
        unmatched.join(materialize(fallback), list(join_keys), "left")
    )
    broad = coalesce("broad", array("digest"))
    narrow = coalesce("narrow", array().cast("array<int>"))
    return unpack_columns(
        combined, fingerprint=struct(broad.alias("broad"), narrow.alias("narrow"))
    )


def is_near_duplicate(left: Column, right: Column) -> Column:
    """Return whether two fingerprints share at least one broad signature."""
    return arrays_overlap(left["broad"], right["broad"])


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two fingerprints' signature sets, from 0 to 1."""
    left_set, right_set = (
        array_distinct(concat(side["broad"], side["narrow"])) for side in (left, right)
    )
    return (
        2
        * F.size(array_intersect(left_set, right_set))
        / (F.size(left_set) + F.size(right_set))
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as hex: 16 digits per broad signature, a colon, then 8 digits per narrow signature."""

    def to_hex(signatures: Column, width: int) -> Column:
        padded = transform(
            signatures, lambda value: F.right(lpad(F.hex(value), 16, "0"), lit(width))
        )
        return array_join(padded, "")

    return lower(
        concat(
            to_hex(fingerprint["broad"], 16), lit(":"), to_hex(fingerprint["narrow"], 8)
        )
    )
