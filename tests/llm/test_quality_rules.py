"""Tests for rule metrics against a reference and for isolation forest filtering. Low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from soletra.llm import quality_rules, queries
from soletra.llm.corpus import read_table
from soletra.llm.isolation_forest import IsolationForest
from tests.helpers import collect_by_key, explain_plan, collect_sorted_values
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    create_labels_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_only_base_rules_apply_to_edge_cases_without_usable_labels(
    spark, odd_documents, no_documents
):
    labels_df = create_labels_df(
        spark, "quality", [(None, 0), (9010, None), (9009, 0), (9009, 1)]
    )
    actual = collect_sorted_values(
        quality_rules.evaluate_quality_rules(odd_documents, labels_df),
        "doc_id",
        *BASE_METRIC_COLUMNS,
        "kept",
    )
    expected_metrics = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in edge_case_rows()
    ]
    assert actual == sort_rows((*row, not row[-1]) for row in expected_metrics)

    filtered_df = quality_rules.drop_rejected(odd_documents, labels_df)
    assert filtered_df.columns == odd_documents.columns
    assert collect_sorted_values(filtered_df, "doc_id", "text") == sort_rows(
        row for row in edge_case_rows() if not reference_quality_metrics(row[1])[-1]
    )
    assert quality_rules.drop_rejected(no_documents, labels_df).collect() == []


@pytest.mark.parametrize("mixer", [quality_rules._MIXER, 1, 0])
def test_repeated_word_counts_are_exact_despite_hash_collisions(monkeypatch, mixer):
    monkeypatch.setattr(quality_rules, "_MIXER", mixer)
    texts = [generate_text(seed % 60, seed, ["a", "b"]) for seed in range(300)]
    counts = dict(
        zip(quality_rules.COUNT_COLUMNS, quality_rules._compute_counts(pa.array(texts)))
    )
    assert counts["n_repeat_words"].tolist() == [
        reference_quality_metrics(text)[4] for text in texts
    ]


def test_base_rules_at_boundary_values(spark):
    words = [f"w{i}" for i in range(50)]
    word_lists = [words[:49], words, words[:45] + words[:15], words[:44] + words[:15]]
    documents_df = create_documents_df(spark, enumerate(map(" ".join, word_lists)))
    results_df = quality_rules.evaluate_quality_rules(
        documents_df, create_labels_df(spark, "quality", [])
    )
    assert collect_sorted_values(results_df, "doc_id", "base_failed") == list(
        enumerate([True, False, False, True])
    )


def test_rejects_unlabelled_low_quality_text_and_keeps_mild_outliers(spark):
    texts = [
        generate_text(150, seed).replace(" ", " | " if seed % 10 == 0 else " ")
        for seed in range(200)
    ]
    labels_df = create_labels_df(
        spark, "quality", [(seed, int(seed % 10 > 0)) for seed in range(100)]
    )
    texts += [
        generate_text(150, 1) + " R&D #1",
        generate_text(9000, 2),
        generate_text(150, 3).upper().replace(" ", "$$ "),
    ]
    rejected_df = quality_rules.evaluate_quality_rules(
        create_documents_df(spark, enumerate(texts)), labels_df
    ).filter("NOT kept")
    assert collect_sorted_values(rejected_df, "doc_id", "base_failed") == [
        (doc_id, False) for doc_id in (*range(0, 200, 10), 202)
    ]


def test_anomaly_score_increases_with_distance_along_constant_feature():
    inliers = np.random.default_rng(0).normal(0.5, 0.01, (500, 3)) * [1, 1, 0]
    forest = IsolationForest(
        inliers, trees=100, points_per_tree=128, max_depth=12, seed=0
    )
    scores = forest.anomaly(
        np.array([[0.5, 0.5, offset] for offset in (0, 0.1, 0.4, 1)])
    )
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < 1


def test_threshold_minimizes_errors_at_midpoint_between_scores(spark):
    scored_df = spark.sql(
        "VALUES (1, 0.1D), (0, 0.15D), (1, 0.2D), (1, 0.2D), (0, 0.6D), (0, 0.7D) AS t(label, anomaly)"
    )
    assert quality_rules.calibrate_threshold(scored_df) == 0.4


def test_rule_results_match_reference_and_labels_on_stored_documents(spark, data_dir):
    rows_by_id = collect_by_key(queries.rule_verdicts(spark, data_dir), "doc_id")
    expected = {
        doc_id: reference_quality_metrics(text)
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_METRIC_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
    labelled_rows = [
        (rows_by_id[doc_id], label)
        for doc_id, label in read_stored_rows(data_dir, "labels", "doc_id", "quality")
    ]
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labelled_rows
                if not row["base_failed"] and label is not None
            ]
        )
        > 0.99
    )


def test_filtering_matches_rule_results_without_shuffle(spark, data_dir):
    documents_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    filtered_df = quality_rules.drop_rejected(documents_df, labels_df)
    results_df = quality_rules.evaluate_quality_rules(documents_df, labels_df)
    assert "Exchange" not in explain_plan(filtered_df)
    assert collect_sorted_values(filtered_df, "doc_id") == collect_sorted_values(
        results_df.filter("kept"), "doc_id"
    )
