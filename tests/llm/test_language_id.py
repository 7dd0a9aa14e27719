"""Tests for language identification. The small test cases use synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.jobs import predicted_languages, read_table
from starforge.llm.language_id import (
    TrainingConfig,
    _fit_temperature,
    fit_language_model,
    count_ngrams,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": ("ta", "ren", "mo", "lin"),
    "bb": ("at", "ner", "om", "nil"),
    "cc": ("да", "нет", "мы"),
}


def sample(doc_id, num_words):
    lang = "cc" if doc_id % 100 == 0 else "aa" if doc_id % 2 else "bb"
    return doc_id, generate_text(doc_id, num_words, SYLLABLES[lang]), lang


@pytest.fixture(scope="module")
def training_docs(frame):
    edge_cases = [
        (900, None, "aa"),
        (901, "123", "dd"),
        (902, "unlabelled", None),
        (None, "taren", "aa"),
    ]
    return frame(
        LABELLED_SCHEMA, *(sample(doc_id, 40) for doc_id in range(300)), *edge_cases
    )


@pytest.fixture(scope="module")
def model(training_docs):
    return fit_language_model(
        with_conflicting_columns(training_docs), TrainingConfig(sample_rows=100)
    )


def test_identifies_rare_languages_and_languages_sharing_an_alphabet(frame, model):
    rows = [sample(doc_id, 6) for doc_id in range(1000, 1200)]
    predictions = identify_languages(frame(LABELLED_SCHEMA, *rows), model)
    assert to_multiset(predictions, "doc_id", "lang_pred") == to_multiset(
        [(doc_id, lang) for doc_id, _, lang in rows]
    )


def test_idf_uses_all_labelled_documents_not_just_the_sample(model):
    (bucket,) = set(count_ngrams("д")[0]) & set(count_ngrams("xдx")[0]) - set(
        count_ngrams("x")[0]
    )
    assert model.rarity[bucket] == pytest.approx(1 + np.log((1 + 303) / (1 + 3)))


def test_stronger_l1_penalty_produces_sparser_weights(training_docs, model):
    sparse_model = fit_language_model(
        training_docs, TrainingConfig(sample_rows=100, l1=1.0)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert _fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_returns_prediction_for_every_edge_case_row(frame, model):
    rows = [*edge_case_rows(), (10, "42 + 1 = ½ …")]
    predictions = identify_languages(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows)), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [row for row in predictions if row.lang_pred not in SYLLABLES]
    assert to_multiset(undetermined) == to_multiset(
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, None, 10)]
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "taren", "aa")], ("aa", 1.0))]
)
def test_handles_empty_or_single_language_training_data(frame, rows, expected):
    model = fit_language_model(frame(LABELLED_SCHEMA, *rows))
    assert identify_languages(
        frame(DOCUMENT_SCHEMA, (5, "any text")), model
    ).first() == (5, *expected)
    assert identify_languages(frame(DOCUMENT_SCHEMA), model).count() == 0


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = read_table(spark, medium_tables, "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = predicted_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

    corrupted_labels = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_labels).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(predicted_languages(spark, str(tmp_path))) == to_multiset(
        predictions
    )
