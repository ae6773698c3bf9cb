"""A quality classifier trained on pairwise preferences: Bradley-Terry ranking with a corpus quantile cutoff.

A document's *strength* is a linear function of its text features. The probability that one document is preferred
to another is the sigmoid of their difference in strength, so the weights are fitted with logistic loss on feature
differences. Pairwise comparisons only determine strengths up to a constant; the quantile sets the reference point.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from sirenlake.llm.arrays import flatten_bytes, flatten_lists, list_rows, row_histograms
from sirenlake.llm.corpus import hash_sample
from sirenlake.llm.optimize import minimize, sigmoid
from sirenlake.llm.tasks import map_texts, split_words
from sirenlake.llm.text_measures import measure_texts

MAX_EXAMPLES = 10_000
MAX_PAIRS = 200_000
QUALITY_THRESHOLD = 0.7

_WORD_BUCKETS = 256
_SHAPE_FEATURES = 12
N_FEATURES = _SHAPE_FEATURES + 256 + _WORD_BUCKETS

# Histogram bucket width and range for strengths (log-odds). Out-of-range values are clamped to the outermost buckets.
_STRENGTH_STEP, _STRENGTH_RANGE = 1 / 256, 128.0


def _sqrt_frequencies(
    symbols: np.ndarray, offsets: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return the square root of each symbol's relative frequency per row, so non-empty rows have unit L2 norm."""
    return np.sqrt(
        row_histograms(symbols, offsets, n_symbols)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )


def extract_text_features(texts: pa.BinaryArray) -> np.ndarray:
    """Return one feature vector per text: length and repetition statistics, plus byte and hashed word frequencies."""
    words = split_words(texts)
    counts = measure_texts(texts, words)
    n_words, n_chars, n_lines = (
        np.maximum(n, 1) for n in (counts.n_words, counts.word_chars, counts.n_lines)
    )
    repeat_word_ratio = counts.n_repeat_words / n_words
    dup_line_ratio = counts.n_dup_lines / n_lines
    shape_features = [
        np.log(n_words) / 5,
        2 / np.sqrt(n_words),
        np.log(n_chars / n_words),
        np.log(n_words / n_lines) / 3,
        np.sqrt(counts.n_symbols / n_chars) * 2,
        counts.n_letters / n_chars * 2,
        counts.n_capitals / n_chars,
        repeat_word_ratio,
        repeat_word_ratio**2,
        dup_line_ratio,
        dup_line_ratio**2,
        np.sqrt(repeat_word_ratio * dup_line_ratio),
    ]
    buckets = np.fromiter(map(crc32, words.distinct), np.int64) % _WORD_BUCKETS
    frequency_features = [
        _sqrt_frequencies(*flatten_bytes(texts), 256),
        _sqrt_frequencies(buckets[words.codes], words.offsets, _WORD_BUCKETS),
    ]
    return np.column_stack([*shape_features, *frequency_features])


class Ranker(NamedTuple):
    """Feature weights, plus Platt scaling parameters that map a strength to the log-odds of being preferred."""

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def chance_preferred(self, strengths: np.ndarray) -> np.ndarray:
        """Return the probability that a document of each given strength wins most of its comparisons."""
        return sigmoid(self.slope * strengths + self.intercept)


def preferences_from_labels(
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    rivals: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Build (``winner``, ``loser``) pairs by matching each sampled document with ``rivals`` of the opposite label.

    The sample is the ``max_examples`` labelled IDs with the smallest hashes. Null IDs, null labels and IDs with
    conflicting labels are ignored.
    """
    is_positive = (col(label_col) > 0).cast("int")
    mean_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg(is_positive).alias("good"))
    )
    consistent_labels = mean_labels.filter(col("good").isin(0, 1))
    sample = hash_sample(
        consistent_labels, xxhash64(lit(seed), "doc_id"), max_examples
    ).collect()
    positive_ids, negative_ids = (
        np.array([row.doc_id for row in sample if row.good == value], np.int64)
        for value in (1, 0)
    )
    winners = losers = positive_ids[:0]
    if len(positive_ids) and len(negative_ids):
        rng = np.random.default_rng(seed)
        winners = np.concatenate(
            [
                np.repeat(positive_ids, rivals),
                rng.choice(positive_ids, rivals * len(negative_ids)),
            ]
        )
        losers = np.concatenate(
            [
                rng.choice(negative_ids, rivals * len(positive_ids)),
                np.repeat(negative_ids, rivals),
            ]
        )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted subset of ``ids`` found in ``docs``, and one feature vector for each."""

    def compute_features(texts: pa.BinaryArray) -> list[pa.ListArray]:
        return [
            list_rows(
                extract_text_features(texts).astype(np.float32).ravel(),
                np.arange(len(texts) + 1) * N_FEATURES,
            )
        ]

    ids_df = broadcast(docs.sparkSession.createDataFrame(pa.table({"doc_id": ids})))
    matched_docs = docs.select("doc_id", "text").join(ids_df, "doc_id", "left_semi")
    features_df = map_texts(
        matched_docs, compute_features, "features array<float>", ["doc_id"]
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), flatten_lists(
        table["features"].combine_chunks()
    )[0].reshape(-1, N_FEATURES)


def _fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features @ weights
        margins = strengths[winners] - strengths[losers]
        errors = sigmoid(-margins) / len(margins)
        strength_gradient = np.bincount(losers, errors, len(features)) - np.bincount(
            winners, errors, len(features)
        )
        return (
            np.logaddexp(0, -margins).mean() + l2_penalty / 2 * weights @ weights,
            strength_gradient @ features + l2_penalty * weights,
        )

    return minimize(loss, np.zeros(features.shape[1]))


def _fit_platt_scaling(strengths: np.ndarray, is_preferred: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep the slope finite for separable classes."""
    targets = np.where(
        is_preferred, 1 - 1 / (is_preferred.sum() + 2), 1 / ((~is_preferred).sum() + 2)
    )
    inputs = np.column_stack([strengths - strengths.mean(), np.ones(len(strengths))])

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ coefficients
        return (np.logaddexp(0, logits) - targets * logits).mean(), (
            sigmoid(logits) - targets
        ) @ inputs / len(logits)

    slope, intercept = minimize(loss, np.zeros(2))
    return np.array([slope, intercept - slope * strengths.mean()])


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker on (``winner``, ``loser``) pairs of document IDs.

    Training uses a hash sample of at most ``max_pairs`` pairs covering at most ``max_examples`` documents. Pairs
    that reference a missing document are ignored. If none remain, the ranker gives every text the same strength.
    """
    pairs = preferences.select(
        col("winner").cast("bigint"), col("loser").cast("bigint")
    ).dropna()
    sample = hash_sample(pairs, xxhash64("winner", "loser"), max_pairs).toArrow()
    pairs = np.column_stack([column.to_numpy() for column in sample.columns])
    unique_ids, first_seen = np.unique(pairs, return_index=True)
    ids, features = _collect_features(
        docs, unique_ids[np.argsort(first_seen)[:max_examples]]
    )
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(winners):
        return Ranker(np.zeros(N_FEATURES))

    features = features.astype(float)
    weights = _fit_weights(features, winners, losers, l2_penalty)
    net_wins = np.bincount(winners, minlength=len(ids)) - np.bincount(
        losers, minlength=len(ids)
    )
    compared_indices = np.union1d(winners, losers)
    return Ranker(
        weights,
        *_fit_platt_scaling(
            features[compared_indices] @ weights, net_wins[compared_indices] >= 0
        ).tolist(),
    )


def with_strengths(
    docs: DataFrame, ranker: Ranker, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns plus ``strength``, which depends only on the text. Null text is treated as empty."""
    weights = ranker.weights
    return map_texts(
        docs,
        lambda texts: [(extract_text_features(texts) * weights).sum(axis=1)],
        "strength double",
        keep,
    )


def compute_strength_cutoff(
    scored_docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> float:
    """Estimate the ``reject_fraction`` quantile of ``strength`` over all rows, using a bounded-size histogram.

    The fraction defaults to the proportion of documents the ranker expects not to be preferred. The cutoff lies
    midway between two non-empty buckets, so documents of equal strength fall on the same side.
    """
    clamped = greatest(least("strength", lit(_STRENGTH_RANGE)), lit(-_STRENGTH_RANGE))
    histogram = sorted(
        scored_docs.groupBy(F.round(clamped / _STRENGTH_STEP) * _STRENGTH_STEP)
        .count()
        .collect()
    )
    if not histogram:
        return 0.0
    strengths, counts = np.array(histogram).T
    if reject_fraction is None:
        reject_fraction = 1 - np.average(
            ranker.chance_preferred(strengths), weights=counts
        )
    n_rejected_buckets = np.abs(
        np.cumsum([0, *counts]) - reject_fraction * counts.sum()
    ).argmin()
    padded_strengths = np.concatenate(
        [[strengths[0] - 1], strengths, [strengths[-1] + 1]]
    )
    return float(padded_strengths[n_rejected_buckets : n_rejected_buckets + 2].mean())


def quality_score(cutoff: float, score_threshold: float = QUALITY_THRESHOLD) -> Column:
    """Convert ``strength`` to a win probability against a baseline chosen so ``cutoff`` maps to ``score_threshold``."""
    return 1 / (
        1
        + exp(
            cutoff - math.log(score_threshold / (1 - score_threshold)) - col("strength")
        )
    )
