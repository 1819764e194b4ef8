"""Tests for naive Bayes features, the hinge-loss solver and held-out accuracy. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from soletra.llm import corpus, linear, quality_classifier, queries
from tests.helpers import collect_by_key, collect_rows, collect_sorted_values
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    create_labels_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)


def stuttered(text):
    return " ".join(word for word in split_words(text)[:12] for _ in range(9))


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=80)
    features = rng.normal(labels[:, None], 0.8, (80, 2))
    costs = rng.uniform(0.2, 1, 80)
    weights, bias = linear.fit_linear_svm(
        [(slice(None), row) for row in features], labels, costs, 2, 1e-6, 100_000
    )

    def objective(params):
        return params @ params / 2 + costs @ np.maximum(
            0, 1 - (2 * labels - 1) * (features @ params[:2] + params[2])
        )

    fitted_params = np.append(weights, bias)
    assert all(
        objective(fitted_params) <= objective(fitted_params + noise) + 1e-6
        for noise in rng.normal(0, 0.01, (500, 3))
    )


def test_calibration_recovers_a_logistic_curve(spark):
    margins_df = spark.range(20_000).selectExpr(
        "id % 41 / 10 - 2 AS margin", "pmod(xxhash64(id), 1000) / 1000 AS draw"
    )
    curve = linear.calibrate(
        margins_df.selectExpr(
            "*", "int(draw < 1 / (1 + exp(1 - 2 * margin))) AS label"
        ),
        ["margin"],
    )
    assert (curve.intercept, curve.slopes["margin"]) == pytest.approx((-1, 2), abs=0.1)


def test_log_count_ratios_count_each_feature_once_per_document(spark):
    rows = [(1, "good good good"), (1, "good"), (0, "bad good"), (0, "")]
    ratios = quality_classifier.compute_log_count_ratios(
        create_documents_df(spark, rows).selectExpr("doc_id AS label", "text")
    )
    counts = np.zeros((2, len(ratios)))
    for label, text in rows:
        counts[
            label, quality_classifier.extract_ngram_features(pa.array([text]))[1]
        ] += 1
    assert counts.sum(axis=1).tolist() == [5, 9]
    assert np.allclose(
        ratios, np.log((counts[1] / 9 + 1 / 7) / (counts[0] / 5 + 1 / 7))
    )


def test_balanced_sample_respects_limits_and_deduplicates(spark):
    rows = (
        [(i % 2, f"text {i:03}") for i in range(100)]
        + [(0, "text 000")] * 50
        + [(1, "x" * 1000)]
    )
    labelled_df = create_documents_df(spark, rows).selectExpr(
        "int(doc_id) AS label", "text"
    )
    for limits, rows_per_label in (((1000, 1000), 50), ((1000, 160), 10)):
        sample_df = corpus.sample_balanced(labelled_df, *limits)
        assert collect_sorted_values(sample_df.groupBy("label").count(), "*") == [
            (0, rows_per_label),
            (1, rows_per_label),
        ]
    assert corpus.sample_balanced(labelled_df, 6, 10**6).count() == 6


def test_detects_unseen_low_quality_text_and_scores_edge_cases(
    spark, odd_documents, no_documents
):
    transforms = [
        stuttered,
        lambda text: text.upper().replace(" ", "!! "),
        str,
        str,
        str,
    ]
    documents_df = create_documents_df(
        spark, [(i, transforms[i % 5](generate_text(100, i))) for i in range(200)]
    )
    labels_df = create_labels_df(
        spark,
        "quality",
        [(i, int(i % 5 > 1)) for i in range(100)] + [(9000, 1), (9001, 0)],
    )
    model = quality_classifier.fit_quality_classifier(
        odd_documents.unionByName(documents_df, True), labels_df
    )
    scores = collect_sorted_values(
        quality_classifier.score_quality(documents_df, model), "doc_id", "score"
    )
    assert [score >= 0.7 for _, score in scores] == [i % 5 > 1 for i in range(200)]

    scored_edge_cases = collect_rows(
        quality_classifier.score_quality(odd_documents, model)
    )
    assert sort_rows([row["doc_id"]] for row in scored_edge_cases) == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 < row["score"] < 1 for row in scored_edge_cases)
    assert {
        row["margin"]
        for row in scored_edge_cases
        if row["doc_id"] in (9000, 9001, 9002)
    } == {model.bias}
    assert quality_classifier.score_quality(no_documents, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(9010, 1), (9009, None)], 0.51, 1)]
)
def test_handles_fewer_than_two_classes(spark, odd_documents, labels, low, high):
    model = quality_classifier.fit_quality_classifier(
        odd_documents, create_labels_df(spark, "quality", labels)
    )
    assert all(
        low <= row["score"] <= high
        for row in collect_rows(quality_classifier.score_quality(odd_documents, model))
    )


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    rows_by_id = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert len(rows_by_id) == len(read_stored_rows(data_dir, "documents", "doc_id"))
    for doc_id, row in rows_by_id.items():
        assert (row["held_out"], row["predicted"]) == (
            zlib.crc32(b"%d" % doc_id) % 4 == 2,
            row["score"] >= 0.7,
        )
    labelled_rows = [
        (rows_by_id[doc_id], label)
        for doc_id, label in read_stored_rows(data_dir, "labels", "doc_id", "quality")
    ]
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == class_label
                    for row, label in labelled_rows
                    if row["held_out"] and label == class_label
                ]
            )
            > 0.9
        )
