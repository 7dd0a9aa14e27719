"""Quality classifier tests. The low-quality and toxic texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.arrays import sigmoid
from starforge.llm.jobs import CLEAN, JUNK, TOXIC, read_table
from starforge.llm.quality_classifier import (
    TrainingConfig,
    _compute_gradients,
    fit_ordinal_model,
    grade_documents,
    filter_by_grade,
)
from starforge.llm.samples import sample_labelled_documents
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

RATING_SCHEMA = "doc_id bigint, grade int"
GRADES = (1, 3, 4, 5)


def make_graded_document(doc_id):
    text = generate_text(doc_id, 40 + doc_id % 90)
    grade = GRADES[doc_id % 4]
    return {
        1: text.replace(" ", "$$ "),
        3: f"{text} blockhead",
        4: text,
        5: f"{text} therefore",
    }[grade], grade


@pytest.fixture(scope="module")
def model(frame):
    docs = frame(
        DOCUMENT_SCHEMA,
        *((doc_id, make_graded_document(doc_id)[0]) for doc_id in range(100, 700)),
    )
    ratings = frame(
        RATING_SCHEMA,
        *((doc_id, make_graded_document(doc_id)[1]) for doc_id in range(100, 700)),
        (None, 1),
        (100, None),
    )
    return fit_ordinal_model(docs, ratings)


def test_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 2.0, 0.1])
    levels = np.array([0, 1, 2, 3])
    thresholds = np.array([-0.5, 0.4, 1.5])

    def loss(values):
        bounds = np.concatenate([[-np.inf], values[4:], [np.inf]])
        return -np.log(
            sigmoid(values[:4] - bounds[levels])
            - sigmoid(values[:4] - bounds[levels + 1])
        ).mean()

    params = np.append(scores, thresholds)
    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(7) * 1e-6
    ]
    assert np.append(*_compute_gradients(scores, levels, thresholds)) == pytest.approx(
        numerical_gradients, abs=1e-6
    )


def test_predicts_grades_for_held_out_documents(frame, model):
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    docs = frame(
        DOCUMENT_SCHEMA,
        *((doc_id, make_graded_document(doc_id)[0]) for doc_id in range(1000, 1200)),
    )
    rows = grade_documents(docs, model, min_grade=4).collect()
    assert (
        np.mean(
            [
                abs(row.expected_grade - make_graded_document(row.doc_id)[1])
                for row in rows
            ]
        )
        < 0.1
    )
    assert all(
        row.kept == (make_graded_document(row.doc_id)[1] >= 4)
        and 0 <= row.tail_probability <= 1
        for row in rows
    )


def test_handles_edge_cases_and_assigns_lowest_grade_to_blank_text(frame, model):
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *edge_case_rows()))
    rows = grade_documents(docs, model, min_grade=4).collect()
    assert len(rows) == len(edge_case_rows())
    assert [row[1:] for row in rows if row.doc_id in (1, 2, 3)] == [
        (1.0, 0.0, False)
    ] * 3
    filtered_docs = filter_by_grade(docs, model, min_grade=4)
    assert filtered_docs.dtypes == docs.dtypes
    assert to_multiset(filtered_docs, "doc_id") == to_multiset(
        [(row.doc_id,) for row in rows if row.kept]
    )
    assert filter_by_grade(docs.limit(0), model, min_grade=4).count() == 0


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, 1.0)), ([(4, 2)], (2.0, 1.0)), ([(4, 0)], (0.0, 0.0))],
)
def test_fits_constant_model_with_fewer_than_two_grades(frame, ratings, expected):
    docs = frame(DOCUMENT_SCHEMA, *edge_case_rows())
    predictions = grade_documents(
        docs, fit_ordinal_model(docs, frame(RATING_SCHEMA, *ratings)), min_grade=2
    )
    assert set(to_multiset(predictions, "expected_grade", "tail_probability")) == {
        expected
    }


def test_balanced_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 4, 'rare', 'usual') AS label"
    )
    sample = to_multiset(
        sample_labelled_documents(docs.union(docs), docs, 50, balanced=True)
    )
    assert sample == to_multiset(
        sample_labelled_documents(docs.repartition(7), docs, 50, balanced=True)
    )
    assert (
        sorted(label for label, _, _ in sample.elements())
        == ["rare"] * 4 + ["usual"] * 46
    )


def test_accuracy_on_held_out_labels(spark, large_tables):
    docs, labels = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .otherwise(CLEAN)
    )
    ratings = labels.select("doc_id", grade.alias("grade"))
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    model = fit_ordinal_model(docs, ratings.filter(~is_held_out), TrainingConfig())
    predictions = grade_documents(docs, model, CLEAN).join(
        ratings.filter(is_held_out), "doc_id"
    )
    retention_rates = dict(
        predictions.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        retention_rates[CLEAN] > 0.99
        and retention_rates[JUNK] < 0.03
        and retention_rates[TOXIC] < 0.3
    )
