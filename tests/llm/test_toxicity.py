"""Test the subsequence kernel and the toxicity classifier. The toxic examples are synthetic."""

import random
import string
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from soletra.llm import queries, subsequence_kernel, toxicity
from soletra.llm.subsequence_kernel import SubsequenceKernel
from soletra.llm.toxicity import ToxicitySettings
from tests.helpers import collect_by_key, collect_rows, collect_sorted_values
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    create_labels_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)

INSULTS = ["nitwit", "dunderhead", "blockhead", "buffoon", "idiot"]
WORDS = pa.array(["cat", "cart", "", "a", "banana", "bandana", "çà😀va", "unrelated"])


def reference_subsequence_weights(word, kernel):
    padded_word, weights, sum_of_squares = f" {word} ", Counter(), 0.0
    for length in kernel.lengths:
        for indices in combinations(range(len(padded_word)), length):
            if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                weights["".join(padded_word[i] for i in indices)] += kernel.decay**gaps
                sum_of_squares += kernel.decay ** (2 * gaps)
    return Counter(
        {
            subsequence: weight / sum_of_squares**0.5
            for subsequence, weight in weights.items()
        }
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on single sentences, a third of which contain an insult."""
    sentences = [
        generate_text(9, i).replace(".", "").split() + [INSULTS[i % 5]] * (i % 3 == 0)
        for i in range(300)
    ]
    for i, words in enumerate(sentences):
        random.Random(i).shuffle(words)
    labels_df = create_labels_df(
        spark, "toxic", [(i, int(i % 3 == 0)) for i in range(300)]
    )
    return toxicity.fit_toxicity(
        create_documents_df(spark, enumerate(map(" ".join, sentences))), labels_df
    )


def get_flagged_texts(spark, model, texts):
    scores = collect_sorted_values(
        toxicity.score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    return [
        text for text, (_, score) in zip(texts, scores, strict=True) if score >= 0.5
    ]


def test_kernel_matches_reference_in_gram_folded_and_whitened_forms():
    kernel = SubsequenceKernel()
    vectors = [
        reference_subsequence_weights(word, kernel) for word in WORDS.to_pylist()
    ]
    expected = np.array(
        [
            [
                sum(weight * b[subsequence] for subsequence, weight in a.items())
                for b in vectors
            ]
            for a in vectors
        ]
    )
    assert np.allclose(kernel.gram(WORDS, WORDS), expected) and expected[
        0, 0
    ] == pytest.approx(1)
    coefficients = np.linspace(-1, 2, len(WORDS))
    assert np.allclose(
        kernel.evaluate(WORDS, kernel.fold(WORDS, coefficients)),
        expected @ coefficients,
        atol=1e-6,
    )
    features = kernel.gram(WORDS, WORDS[:5]) @ kernel.whitening(WORDS[:5])
    assert np.allclose(features @ features[:5].T, expected[:, :5])


@pytest.mark.parametrize(
    "words",
    [
        ["ê" * 400, "ha" * 150],
        [f"thesamelongbeginningofaword{i}" for i in range(100)],
        ["".join(random.Random(0).choices(string.ascii_letters, k=50_000))],
    ],
    ids=["repetitive", "alike", "long"],
)
def test_kernel_memory_is_bounded_on_pathological_input(words):
    # The garbled words are synthetic test data.
    kernel = SubsequenceKernel()
    tracemalloc.start()
    try:
        gram = kernel.gram(pa.array(words), pa.array(words))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100e6
    folded_weights = kernel.fold(pa.array(words), np.ones(len(words)))
    assert np.allclose(
        kernel.evaluate(pa.array(words), folded_weights), gram.sum(axis=1)
    )


@pytest.mark.parametrize("characters", [1, 7, 100])
def test_subsequences_are_counted_once_across_windows(monkeypatch, characters):
    monkeypatch.setattr(subsequence_kernel, "_WINDOW_CHARACTERS", characters)
    monkeypatch.setattr(subsequence_kernel, "_MATCHES_AT_ONCE", 3)
    kernel = SubsequenceKernel()
    words = [*WORDS.to_pylist(), "na" * 10]
    vectors = [reference_subsequence_weights(word, kernel) for word in words]
    expected = [
        [
            sum(weight * b[subsequence] for subsequence, weight in a.items())
            for b in vectors
        ]
        for a in vectors
    ]
    assert np.allclose(kernel.gram(pa.array(words), pa.array(words)), expected)


def test_detects_obfuscated_insults(spark, model):
    spellings = ["NITWIT!", "n.i.t.w.i.t", "i d i o t", "dundrhead", "bl*ckhead"]
    spellings += ["idiiot", "id1iot", "bufxfoon", "nitwwit"]
    toxic_texts = [
        f"{generate_text(7, seed)} {spelling} {generate_text(2, seed)}"
        for seed, spelling in enumerate(spellings, 1000)
    ]
    assert (
        get_flagged_texts(
            spark,
            model,
            toxic_texts + [generate_text(10, seed) for seed in range(1000, 1100)],
        )
        == toxic_texts
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    text = generate_text(40_000, 5)
    assert get_flagged_texts(spark, model, [text, f"{text} buffoon"]) == [
        f"{text} buffoon"
    ]


def test_scores_edge_case_rows(model, odd_documents, no_documents):
    actual = collect_rows(toxicity.score_toxicity(odd_documents, model))
    assert sort_rows([row["doc_id"]] for row in actual) == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 < row["score"] < 0.5 and row["witness"] is None for row in actual)
    assert {row["margin"] for row in actual if row["doc_id"] in (9000, 9001, 9002)} == {
        -1
    }
    assert (
        toxicity.score_toxicity(odd_documents.filter("text IS NULL"), model).count()
        == 2
    )
    assert toxicity.score_toxicity(no_documents, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(9010, 0), (9000, 0), (9009, None)], 0, 0.49)],
)
def test_fit_handles_empty_or_single_class_labels(
    spark, odd_documents, labels, low, high
):
    model = toxicity.fit_toxicity(
        odd_documents,
        create_labels_df(spark, "toxic", labels),
        settings=ToxicitySettings(fits=2),
    )
    assert all(
        low <= row["score"] <= high
        for row in collect_rows(toxicity.score_toxicity(odd_documents, model))
    )


def test_held_out_recall_per_class_on_stored_documents(spark, data_dir):
    predictions = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert len(predictions) == len(read_stored_rows(data_dir, "documents", "doc_id"))
    for doc_id, row in predictions.items():
        assert (row["held_out"], row["predicted"]) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            row["score"] >= 0.5,
        )
    labeled_rows = [
        (predictions[doc_id], label)
        for doc_id, label in read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    ]
    for class_label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    row["predicted"] == class_label
                    for row, label in labeled_rows
                    if row["held_out"] and label == class_label
                ]
            )
            > min_recall
        )
