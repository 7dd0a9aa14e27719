"""Identify languages with sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., 2013).
Probabilities are then calibrated by temperature scaling on a holdout split of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import decode_lowercase, make_row_udf, slices
from starforge.llm.columns import utf8
from starforge.llm.samples import sample_labelled_documents

UNDETERMINED = "und"
HASH_BITS = 18
MAX_NGRAM_SIZE = 3
# Augment each sampled text with an excerpt of up to this many words, since short texts are harder to classify.
EXCERPT_WORDS = 12

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# An extra slot after the last hash bucket stores the total document count.
_DOC_COUNT_BUCKET = 1 << HASH_BITS

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. `sample_rows` caps the class-balanced sample; `held_back` is its calibration fraction."""

    sample_rows: int = 6000
    held_back: float = 0.2
    epochs: int = 3
    learning_rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. `row_of` maps buckets to `weights` rows; unused buckets share a final zero row."""

    languages: list[str]
    rarity: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: bytes) -> tuple[str, float]:
        lower_text = decode_lowercase(text)
        if not self.languages or not _has_letter(lower_text):
            return UNDETERMINED, 0.0
        buckets, values = tf_idf(lower_text, self.rarity)
        probabilities = _softmax(
            values @ self.weights.take(self.row_of[buckets], axis=0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def count_ngrams(lower_text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a text's character n-grams and their counts."""
    code_points = np.frombuffer(
        f" {lower_text} ".replace("\n", " ").encode("utf-32-le"), np.uint32
    )
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_SIZE):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    return np.unique(
        np.concatenate(ngram_hashes) >> (32 - HASH_BITS), return_counts=True
    )


def tf_idf(lower_text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and values of an L2-normalised TF-IDF vector with sublinear term frequencies."""
    buckets, counts = count_ngrams(lower_text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets.view(np.int32), values / np.sqrt(values @ values)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the `text` of documents with a non-null `lang`. Texts without letters produce no examples."""
    docs = docs.filter("lang IS NOT NULL")
    idf = _compute_idf(docs)

    def vectorize(text: bytes, position: float) -> list[tuple[np.ndarray, np.ndarray]]:
        lower_text = decode_lowercase(text)
        words = lower_text.split()
        seed = int(position * 2**40)
        excerpt = " ".join(
            words[seed % max(len(words), 1) :][: 1 + seed % EXCERPT_WORDS]
        )
        return [
            tf_idf(variant, idf)
            for variant in (lower_text, excerpt)
            if _has_letter(variant)
        ]

    sample = sample_labelled_documents(
        docs,
        docs.selectExpr("doc_id", "lang AS label"),
        config.sample_rows,
        balanced=True,
    )
    vectors = make_row_udf(
        vectorize, "array<struct<buckets:array<int>,values:array<float>>>"
    )(utf8("text"), "position")
    rows = sample.select("position", "label", vectors.alias("views")).select(
        "position", "label", F.inline("views")
    )
    rows = rows.toArrow().sort_by("position")
    languages, labels = np.unique(rows["label"].to_numpy(), return_inverse=True)
    examples = list(
        zip(rows["buckets"].to_numpy(), rows["values"].to_numpy(), labels, strict=True)
    )

    holdout_mask = _select_holdout(
        rows["position"].to_numpy(), labels, config.held_back
    )
    train_examples = [
        example
        for example, held_out in zip(examples, holdout_mask, strict=True)
        if not held_out
    ]
    bucket_to_row, weights = _fit_ftrl(train_examples, len(languages), config)
    logits = [
        values @ weights[bucket_to_row[buckets]]
        for (buckets, values, _), held_out in zip(examples, holdout_mask)
        if held_out
    ]
    return LanguageModel(
        languages.tolist(),
        idf,
        bucket_to_row,
        weights,
        _fit_temperature(logits, labels[holdout_mask]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its calibrated probability `score` for each row, using only its full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties resolve to the language that sorts first. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    prediction = make_row_udf(model.predict, "struct<lang_pred:string,score:double>")(
        utf8("text")
    )
    return docs.select("doc_id", prediction.alias("predicted")).select(
        "doc_id", "predicted.*"
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed inverse document frequency. Each task emits one partial count per bucket."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_DOC_COUNT_BUCKET + 1, np.int64)
        for batch in batches:
            doc_freqs[_DOC_COUNT_BUCKET] += len(batch)
            for (texts,) in slices(batch.columns):
                for text in texts:
                    doc_freqs[count_ngrams(decode_lowercase(text))[0]] += 1
        seen_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": seen_buckets, "holders": doc_freqs[seen_buckets]}
        )

    counts = docs.select(utf8("text").alias("text")).mapInArrow(
        count_doc_freqs, "bucket bigint, holders bigint"
    )
    counts = counts.groupBy("bucket").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.bincount(
        counts["bucket"].to_numpy(), counts["holders"].to_numpy(), _DOC_COUNT_BUCKET + 1
    )
    return (
        1
        + np.log(
            (1 + doc_freqs[_DOC_COUNT_BUCKET]) / (1 + doc_freqs[:_DOC_COUNT_BUCKET])
        )
    ).astype(np.float32)


def _select_holdout(
    positions: np.ndarray, labels: np.ndarray, fraction: float
) -> np.ndarray:
    """Return the holdout mask. Each language's first document is excluded so every language has training data."""
    _, first_indices = np.unique(labels, return_index=True)
    return (positions >= 1 - fraction) & (positions > positions[first_indices][labels])


def _fit_ftrl(
    examples: Sequence[Example], class_count: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal over each example once per epoch, and return the bucket-to-row index and the weights."""
    seen = np.zeros(1 << HASH_BITS, bool)
    for buckets, _, _ in examples:
        seen[buckets] = True
    bucket_to_slot = np.cumsum(seen) - 1
    linear_acc, squared_grad_acc = np.zeros((2, seen.sum(), class_count), np.float32)

    def solve_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        denominator = (config.damping + sqrt_n) / config.learning_rate + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    for _ in range(config.epochs):
        for buckets, values, label in examples:
            slots = bucket_to_slot[buckets]
            z, n = linear_acc.take(slots, axis=0), squared_grad_acc.take(slots, axis=0)
            sqrt_n = np.sqrt(n)
            weights = solve_weights(z, sqrt_n)
            errors = _softmax(values @ weights).astype(np.float32)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n += gradient**2
            linear_acc[slots] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / config.learning_rate * weights
            )
            squared_grad_acc[slots] = n

    weights = solve_weights(linear_acc, np.sqrt(squared_grad_acc))
    is_nonzero = weights.any(axis=1)
    bucket_to_row = np.full(len(seen), is_nonzero.sum(), np.int32)
    bucket_to_row[np.flatnonzero(seen)[is_nonzero]] = np.arange(is_nonzero.sum())
    return bucket_to_row, np.vstack(
        [weights[is_nonzero], np.zeros((1, class_count), np.float32)]
    )


def _fit_temperature(logits: Sequence[np.ndarray], labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Platt's label smoothing bounds it at perfect accuracy."""
    if not len(labels):
        return 1.0
    logits = np.array(logits, np.float64)
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))
