"""Grade documents with an ordinal cumulative-link model on hashed text features.

One weight vector gives each text a score, and ordered thresholds turn that score into
`P(grade >= g) = sigmoid(score - threshold[g])` (McCullagh, 1980). The model is fitted on a bounded sample
of rated documents and applied to all documents in one pass without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import HASH_MULTIPLIER, make_row_udf, sigmoid, hash_words
from starforge.llm.columns import utf8
from starforge.llm.samples import sample_labelled_documents

HASH_BITS = 31
# Feature value of a word shape shared by every word in a text. Word presence features have the value 1.
SHAPE_SCALE = 20.0

_PUNCTUATION = punctuation.encode()
# Maps each byte to its character class: uppercase, other letter, digit, whitespace, or the symbol itself.
_CHAR_CLASS_TABLE = bytes.maketrans(
    f"{ascii_uppercase}{ascii_lowercase}{digits}\t\n\x0b\x0c\r".encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b" " * 5 + b"a" * 128,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam with an L1 `penalty`, on at most `sample_rows` rated documents."""

    sample_rows: int = 10_000
    steps: int = 600
    batch_rows: int = 128
    learning_rate: float = 0.2
    penalty: float = 2e-4
    min_documents: int = 3


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """A fitted model: the `grades` seen in training, ascending, with a threshold for each but the first.

    Only `buckets` with nonzero weights are stored, in ascending order.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def tails(self, text: bytes) -> np.ndarray:
        """Return `P(grade >= g)` for each grade `g`. A text without words gets the lowest grade."""
        features = text_features(text)
        indices, values = _select_known_features(*features, self.buckets)
        score = self.weights[indices] @ values if len(features[0]) else -np.inf
        return np.append(1.0, sigmoid(score - self.thresholds))

    def rate(self, text: Column, min_grade: float) -> Column:
        """Return a struct of `expected_grade` and `tail_probability`, which is `P(grade >= min_grade)`.

        A model trained without ratings accepts every text, with a null grade and a tail probability of 1.
        """
        increments = np.diff(self.grades, prepend=0)
        min_level = np.searchsorted(self.grades, min_grade)

        def predict(text: bytes) -> tuple[float | None, float]:
            if not len(self.grades):
                return None, 1.0
            tail_probs = self.tails(text)
            return float(tail_probs @ increments), (
                float(tail_probs[min_level]) if min_level < len(tail_probs) else 0.0
            )

        return make_row_udf(
            predict, "struct<expected_grade:double,tail_probability:double>"
        )(utf8(text))


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and values for unigram and bigram presence and relative word shape frequencies.

    Binary presence keeps a few informative words from being diluted in a long text. A shape encodes the
    character classes of a word's first, middle and last byte and whether it repeats the previous word,
    which generalizes across vocabularies.
    """
    unigrams = hash_words(text.lower().translate(None, _PUNCTUATION))
    ngrams = np.sort(
        _hash_to_bucket(
            np.concatenate([unigrams, unigrams[:-1] * HASH_MULTIPLIER + unigrams[1:]])
        )
    )
    ngrams = np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
    shapes = _extract_word_shapes(text)
    unique_shapes, counts = np.unique(shapes, return_counts=True)
    shape_values = counts * SHAPE_SCALE / max(len(shapes), 1)
    return np.append(ngrams, _hash_to_bucket(unique_shapes)), np.concatenate(
        [np.ones(len(ngrams)), shape_values], dtype=np.float32
    )


def fit_ordinal_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit a model on the documents that have a numeric `grade` in `ratings`; higher is better.

    Null grades and ids are ignored. If a document has several ratings, the lowest is used.
    """
    sample = sample_labelled_documents(
        docs, ratings.selectExpr("doc_id", "double(grade) AS label"), config.sample_rows
    )
    features = make_row_udf(
        text_features, "struct<buckets:array<int>,values:array<float>>"
    )(utf8("text"))
    examples = sample.select("position", "label", features.alias("features")).select(
        "position", "label", "features.*"
    )
    examples = examples.toArrow().sort_by("position")
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades, thresholds=np.zeros(0), buckets=np.zeros(0), weights=np.zeros(0)
        )
    return OrdinalModel(
        grades,
        *_fit(
            examples["buckets"].to_numpy(),
            examples["values"].to_numpy(),
            levels,
            config,
        ),
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` of at least `min_grade`, and `kept` per input row.

    Texts are not truncated. Null, empty and blank texts get the lowest grade. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    rated = docs.select(
        "doc_id", model.rate(F.col("text"), min_grade).alias("rating")
    ).select("doc_id", "rating.*")
    return rated.withColumn("kept", F.col("tail_probability") >= min_probability)


def filter_by_grade(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` keeps, with all their columns."""
    return docs.filter(
        model.rate(F.col("text"), min_grade)["tail_probability"] >= min_probability
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> (64 - HASH_BITS)).astype(np.int32)


def _extract_word_shapes(text: bytes) -> np.ndarray:
    words = text.split()
    char_classes = np.frombuffer(
        b" " + text.translate(_CHAR_CLASS_TABLE) + b" ", np.uint8
    )
    boundaries = np.flatnonzero(np.diff(char_classes == ord(" ")))
    first = boundaries[::2] + 1
    last = boundaries[1::2]
    shapes = np.fromiter(
        map(operator.eq, words, [b"", *words]), bool, len(words)
    ).astype(np.uint64)
    for position in (first, (first + last) // 2, last):
        shapes = shapes << 8 | char_classes[position]
    return shapes


def _select_known_features(
    buckets: np.ndarray, values: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into the sorted `vocabulary` and values for the features whose bucket it contains."""
    indices = np.searchsorted(vocabulary, buckets)
    is_known = (
        vocabulary.take(indices, mode="clip") == buckets
        if len(vocabulary)
        else indices < 0
    )
    return indices[is_known].astype(np.int32), values[is_known]


def _find_frequent_buckets(buckets: np.ndarray, min_count: int) -> np.ndarray:
    """Return the buckets that occur at least `min_count` times. Sorts `buckets` in place to save memory."""
    buckets.sort()
    shifted = buckets[min_count - 1 :]
    return np.unique(shifted[shifted == buckets[: len(shifted)]])


def _fit(
    buckets: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    levels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return thresholds, buckets and weights that maximize the penalized likelihood of the zero-based `levels`."""
    vocabulary = _find_frequent_buckets(np.concatenate(buckets), config.min_documents)
    examples = [
        _select_known_features(*features, vocabulary)
        for features in zip(buckets, values, strict=True)
    ]
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(len(vocabulary))
    threshold_optimizer = _Adam()
    weight_optimizer = _Adam()
    rng = np.random.default_rng(0)
    for step in range(config.steps):
        batch = rng.integers(len(levels), size=config.batch_rows)
        indices, batch_values = zip(*(examples[row] for row in batch), strict=True)
        rows = np.repeat(np.arange(len(batch)), list(map(len, indices)))
        indices = np.concatenate(indices)
        batch_values = np.concatenate(batch_values)
        scores = np.bincount(rows, weights[indices] * batch_values, len(batch))
        score_grad, threshold_grad = _compute_gradients(
            scores, levels[batch], thresholds
        )

        learning_rate = config.learning_rate * (1 - step / config.steps)
        direction, scale = threshold_optimizer.update(threshold_grad)
        thresholds = np.sort(thresholds - learning_rate * scale * direction)
        direction, scale = weight_optimizer.update(
            np.bincount(indices, score_grad[rows] * batch_values, len(weights))
        )
        updated = weights - learning_rate * scale * direction
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - learning_rate * scale * config.penalty, 0
        )
    return thresholds, vocabulary[weights != 0], weights[weights != 0]


def _compute_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[levels], bounds[levels + 1]
    p_at_least = sigmoid(scores - lower)
    p_above = sigmoid(scores - upper)
    # The likelihood is p_at_least * (1 - p_above) * (1 - exp(lower - upper)); the last factor keeps thresholds apart.
    gap_grad = 1 / np.expm1(np.clip(upper - lower, 1e-6, 700))
    bound_grad = np.bincount(levels, 1 - p_at_least + gap_grad, len(bounds))
    bound_grad -= np.bincount(levels + 1, p_above + gap_grad, len(bounds))
    return (p_at_least + p_above - 1) / len(levels), bound_grad[1:-1] / len(levels)


class _Adam:
    """Running gradient moment estimates for the Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def update(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the moments, and return the bias-corrected mean gradient and per-coordinate step size."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps))
        return self._mean / (1 - 0.9**self._steps), 1 / (rms + 1e-8)
