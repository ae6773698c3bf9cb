"""License detection: classify each paragraph, then verify the prediction against the license family's templates.

The classifier is a multinomial logistic regression on binary word n-gram features. Its classes are the license
families, ordinary prose, and ``unknown`` for notices of any other license. Held-out examples are used to calibrate
its probabilities and set a confidence threshold. Notices below that threshold, or with low similarity to every
template of the predicted family, are also reported as ``unknown``. Each notice is then reclassified clause by
clause, because it may name several licenses.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    length,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from sirenlake.llm.arrays import binary_rows, flatten_bytes, run_starts
from sirenlake.llm.corpus import hash_sample, text_or_empty
from sirenlake.llm.license_clauses import ClauseSplitter
from sirenlake.llm.license_notices import (
    UNKNOWN,
    standard_templates,
    generate_training_examples,
)
from sirenlake.llm.optimize import minimize
from sirenlake.llm.tasks import map_texts, split_words

MAX_PROSE_EXAMPLES = 2000
MIN_SIMILARITY = 0.7

# A paragraph ends at a blank line or a line that ends a sentence, so that a hard-wrapped notice stays together.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?][\r ]\n)|[ \t\r]*\n)\s*")
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(b"[^a-z0-9]", b" ", bytes(range(256)).lower()), np.uint8
)
_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_CLASS = 240
_PARAGRAPHS_PER_BATCH = 20_000
_DOUBTED_SHARE, _BEYOND_DOUBT = 0.01, 0.95
_NOTICE_SCHEMA = "struct<start: int, stop: int, family: string, predicted: string, probability: double, similarity: double>"


class _SparseBinaryMatrix(NamedTuple):
    """A binary paragraph-by-n-gram matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Sum the n-gram weights for each class and paragraph."""
        return np.array(
            [
                np.bincount(self.rows, class_weights[self.columns], self.n_rows)
                for class_weights in weights
            ]
        )

    def of_row(self, row: int) -> np.ndarray:
        return self.columns[slice(*np.searchsorted(self.rows, [row, row + 1]))]


class _NgramVocabulary:
    """A vocabulary of word n-grams built from notices. A word is a lowercased run of ASCII letters and digits."""

    def __init__(self, texts: pa.BinaryArray):
        content, offsets = flatten_bytes(texts)
        words = split_words(
            binary_rows(_BYTE_NORMALIZATION_TABLE[content], offsets)
        ).distinct
        self._numbers = {word: word_id for word_id, word in enumerate(words, 1)}
        self._base = len(words) + 1
        # Map the British spelling to the same word ID.
        self._numbers |= {
            w.replace(b"licens", b"licenc"): self._numbers[w]
            for w in words
            if b"licens" in w
        }
        self._keys = np.unique(self._occurring(texts)[1])

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, paragraphs: pa.BinaryArray) -> _SparseBinaryMatrix:
        rows, keys = self._occurring(paragraphs)
        columns = np.minimum(np.searchsorted(self._keys, keys), len(self) - 1)
        flat_indices = np.sort(
            (rows * len(self) + columns)[self._keys[columns] == keys]
        )
        return _SparseBinaryMatrix(
            len(paragraphs),
            *np.divmod(flat_indices[run_starts(flat_indices)], len(self)),
        )

    def _occurring(self, paragraphs: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and key of each n-gram of known words. Keys encode word IDs as digits."""
        content, offsets = flatten_bytes(paragraphs)
        words = split_words(binary_rows(_BYTE_NORMALIZATION_TABLE[content], offsets))
        word_ids = np.array(
            [self._numbers.get(word, 0) for word in words.distinct], np.int64
        )[words.codes]
        word_ids = np.insert(word_ids, words.offsets[1:], 0)
        starts = np.flatnonzero(word_ids)
        rows = [
            np.searchsorted(
                words.offsets + np.arange(len(offsets)), starts, side="right"
            )
            - 1
        ]
        keys = [word_ids[starts]]
        for shift in range(1, _MAX_NGRAM_SIZE):
            extendable = np.flatnonzero(word_ids[starts + shift])
            starts = starts[extendable]
            rows.append(rows[-1][extendable])
            keys.append(keys[-1][extendable] * self._base + word_ids[starts + shift])
        return np.concatenate(rows), np.concatenate(keys)


def _to_binary_array(texts: Iterable[str]) -> pa.BinaryArray:
    return pa.array([text.encode() for text in texts], pa.binary())


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _fit_softmax_regression(
    features: _SparseBinaryMatrix,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float,
) -> np.ndarray:
    """Fit the model and return one row of weights per class, with the bias in the last column."""
    indices = np.arange(len(labels))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(features.times(weights) + weights[:, -1:])
        errors = np.exp(log_probs)
        errors[labels, indices] -= 1
        gradient = np.array(
            [
                np.bincount(features.columns, class_errors[features.rows], shape[1])
                for class_errors in errors
            ]
        )
        gradient[:, -1] = errors.sum(axis=1)
        return (
            l2_penalty / 2 * (weights**2).sum() - log_probs[labels, indices].mean(),
            gradient / len(labels) + l2_penalty * weights,
        )

    return minimize(loss, np.zeros(shape), max_steps=50)


def _resolve_predictions(
    paragraph_prediction: dict, clause_predictions: Iterable[dict]
) -> list[dict]:
    """Return the paragraph-level prediction, or one prediction per family if the clauses reveal multiple licenses."""
    predictions = (
        [*clause_predictions, paragraph_prediction]
        if paragraph_prediction["family"] != UNKNOWN
        else [*clause_predictions]
    )
    confirmed_families = {prediction["family"] for prediction in predictions} - {
        UNKNOWN
    }
    by_family = {}
    for prediction in predictions:
        # A confirmed license is often mentioned again, e.g. in a link. Don't report that as an unknown license.
        if (
            prediction["family"] != UNKNOWN
            or prediction["predicted"] not in confirmed_families
        ):
            by_family.setdefault(prediction["family"], prediction)
    return list(by_family.values()) if len(by_family) > 1 else [paragraph_prediction]


class LicenseClassifier:
    """A classifier trained on variations of each family's ``templates``, with ``prose`` as negative examples."""

    def __init__(
        self,
        prose: Sequence[str] = (),
        templates: Mapping[str, Sequence[str]] | None = None,
        min_similarity: float = MIN_SIMILARITY,
        l2_penalty: float = 1e-4,
    ):
        templates = templates or standard_templates()
        self._classes = [None, UNKNOWN, *templates]
        self._min_similarity = min_similarity
        self._ngrams = _NgramVocabulary(
            _to_binary_array(
                text
                for text, _ in generate_training_examples(
                    templates, [], _EXAMPLES_PER_CLASS, 0
                )
            )
        )
        self._templates = {
            family: self._ngrams.find(_to_binary_array(texts))
            for family, texts in templates.items()
        }
        self._clauses = ClauseSplitter(templates)
        # For template similarity, down-weight n-grams that are shared by several families.
        family_counts = Counter(
            column
            for features in self._templates.values()
            for column in set(features.columns.tolist())
        )
        self._rarity = 1 / np.sqrt(
            [family_counts[column] or 1 for column in range(len(self._ngrams))]
        )

        # Prose sampled from a corpus can contain notices, so filter them out of the negative examples.
        features = self._ngrams.find(_to_binary_array(prose))
        similarities = (
            max(self._similarity(features.of_row(row), family) for family in templates)
            for row in range(len(prose))
        )
        prose = [
            text
            for text, similarity in zip(prose, similarities)
            if similarity < min_similarity
        ]

        shape = len(self._classes), len(self._ngrams) + 1
        self._weights = _fit_softmax_regression(
            *self._examples(templates, prose[::2], seed=1), shape, l2_penalty
        )
        self._calibrate(*self._examples(templates, prose[1::2], seed=2))

    def scan(self, texts: pa.BinaryArray) -> list[list[dict]]:
        """Return the license notices in each text, with the byte range of the containing paragraph."""
        content, offsets = flatten_bytes(texts)
        raw_bytes = content.tobytes()
        text_ranges = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        breaks = (
            match.end()
            for start, stop in text_ranges
            for match in _PARAGRAPH_BREAK.finditer(raw_bytes, start, stop)
        )
        paragraph_offsets = np.sort(
            np.concatenate([offsets, np.fromiter(breaks, np.int64)])
        )
        notices = [[] for _ in range(len(texts))]
        for row, prediction in self._notices_among(
            binary_rows(content, paragraph_offsets)
        ):
            text_index = (
                np.searchsorted(offsets, paragraph_offsets[row], side="right") - 1
            )
            start, stop = (
                paragraph_offsets[row : row + 2] - offsets[text_index]
            ).tolist()
            notices[text_index].append({"start": start, "stop": stop} | prediction)
        return notices

    def _notices_among(self, paragraphs: pa.BinaryArray) -> Iterator[tuple[int, dict]]:
        """Yield each notice's paragraph index and prediction. Batched, as a text may have millions of paragraphs."""
        for batch_start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
            batch = paragraphs.slice(batch_start, _PARAGRAPHS_PER_BATCH)
            paragraph_predictions = dict(self._classify(batch))
            clause_predictions = {row: {} for row in paragraph_predictions}
            clauses = (
                (row, *clause)
                for row in paragraph_predictions
                for clause in self._clauses.of(batch[row].as_py())
            )
            for clause_batch in batched(clauses, _PARAGRAPHS_PER_BATCH):
                rows, texts, is_named = zip(*clause_batch)
                for i, prediction in self._classify(_to_binary_array(texts)):
                    if is_named[i] or prediction["family"] != UNKNOWN:
                        clause_predictions[rows[i]].setdefault(
                            (prediction["family"], prediction["predicted"]), prediction
                        )
            for row, paragraph_prediction in paragraph_predictions.items():
                yield from (
                    (batch_start + row, prediction)
                    for prediction in _resolve_predictions(
                        paragraph_prediction, clause_predictions[row].values()
                    )
                )

    def _classify(self, texts: pa.BinaryArray) -> Iterator[tuple[int, dict]]:
        """Yield the index and top prediction of each text that is more likely a notice than prose."""
        features = self._ngrams.find(texts)
        probabilities = np.exp(self._log_chances(features))
        for row in np.flatnonzero(probabilities[0] < 0.5):
            yield row, self._verdict(features.of_row(row), probabilities[:, row])

    def _examples(
        self, templates: Mapping, prose: Sequence[str], seed: int
    ) -> tuple[_SparseBinaryMatrix, np.ndarray]:
        empty_examples = [("", None)] * _EXAMPLES_PER_CLASS
        prose_examples = [(text, None) for text in prose]
        examples = [
            *generate_training_examples(templates, prose, _EXAMPLES_PER_CLASS, seed),
            *empty_examples,
            *prose_examples,
        ]
        texts, labels = zip(*examples)
        return self._ngrams.find(_to_binary_array(texts)), np.array(
            [self._classes.index(label) for label in labels]
        )

    def _log_chances(self, features: _SparseBinaryMatrix) -> np.ndarray:
        return _log_softmax(features.times(self._weights) + self._weights[:, -1:])

    def _calibrate(
        self, holdout_features: _SparseBinaryMatrix, labels: np.ndarray
    ) -> None:
        """Apply maximum-likelihood temperature scaling and set a threshold that nearly all true notices meet."""
        log_probs = self._log_chances(holdout_features)
        indices = np.arange(len(labels))
        scale = max(
            np.geomspace(0.5, 2, 15),
            key=lambda scale: _log_softmax(scale * log_probs)[labels, indices].mean(),
        )
        self._weights *= scale
        true_class_probs = np.exp(self._log_chances(holdout_features)[labels, indices])
        threshold = np.quantile(
            true_class_probs[labels > self._classes.index(UNKNOWN)], _DOUBTED_SHARE
        )
        self._min_probability = min(threshold, _BEYOND_DOUBT)

    def _similarity(self, ngrams: np.ndarray, family: str) -> float:
        """Return the highest rarity-weighted fraction of any of the family's templates covered by ``ngrams``."""
        if family not in self._templates:
            return 0.0
        _, rows, columns = self._templates[family]
        ngram_weights = np.zeros(len(self._ngrams))
        ngram_weights[ngrams] = self._rarity[ngrams]
        return float(
            (
                np.bincount(rows, ngram_weights[columns])
                / np.bincount(rows, self._rarity[columns])
            ).max()
        )

    def _verdict(self, ngrams: np.ndarray, probabilities: np.ndarray) -> dict:
        best_index = 1 + probabilities[1:].argmax()
        predicted = self._classes[best_index]
        probability = float(probabilities[best_index])
        similarity = self._similarity(ngrams, predicted)
        is_confirmed = (
            probability >= self._min_probability and similarity >= self._min_similarity
        )
        family = predicted if is_confirmed else UNKNOWN
        return {
            "family": family,
            "predicted": predicted,
            "probability": probability,
            "similarity": similarity,
        }


def sample_prose(
    docs: DataFrame, max_examples: int = MAX_PROSE_EXAMPLES, max_chars: int = 2000
) -> list[str]:
    """Sample up to ``max_examples`` lines from the corpus by hash, dropping any longer than ``max_chars``."""
    lines = split(make_valid_utf8(text_or_empty()), "\n")
    text_hash = xxhash64("text")
    line = lines[pmod(text_hash, size(lines)).cast("int")]
    candidates = docs.select(
        when(length(line) <= max_chars, line).alias("line"), text_hash.alias("digest")
    )
    return [
        row.line
        for row in hash_sample(candidates, col("digest"), max_examples).collect()
        if row.line
    ]


def scan_licenses(
    docs: DataFrame, classifier: LicenseClassifier, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns plus the detected ``notices`` and their distinct families as ``licenses``.

    Each notice holds its paragraph's byte range (``start``, ``stop``), the ``predicted`` class with its
    ``probability`` and template ``similarity``, and the final ``family``. A paragraph produces one notice per family
    it names. Null or empty texts produce none. This does not trigger a shuffle.
    """
    scanned = map_texts(
        docs,
        lambda texts: [classifier.scan(texts)],
        f"notices array<{_NOTICE_SCHEMA}>",
        keep,
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("notices.family")))
