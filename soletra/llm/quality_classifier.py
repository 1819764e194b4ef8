"""NB-SVM quality classifier: a support vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Each document is represented as a set of hashed word and word-shape n-grams. Each feature is scaled by its
log-count ratio between high- and low-quality documents, and the vector is L2-normalized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.llm.batches import (
    rebatch_by_bytes,
    distinct,
    dictionary_encode,
    split_words,
    xxh64,
)
from soletra.llm.corpus import sample_balanced, select_texts, with_labels
from soletra.llm.linear import Calibration, calibrate, fit_linear_svm

FEATURE_BITS = 18
WORD_ORDERS = 2
SHAPE_ORDERS = 3
_NUM_FEATURES = 1 << FEATURE_BITS
# Reserve a range of the feature space for word shapes to avoid hash collisions with the many rare words.
_NUM_SHAPE_FEATURES = _NUM_FEATURES // 16
# A word shape collapses each run of uppercase letters, other letters or digits to one symbol and keeps the rest.
_SHAPE_CLASSES = ((r"[^\PL\p{Lu}]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
_MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """Fitted NB-SVM model: per-feature log-count ratios and weights, the bias, and the margin calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration


def extract_ngram_features(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature index) pairs as parallel arrays, in ascending order."""
    words, doc_idx = split_words(documents)
    word_ids, vocabulary = dictionary_encode(words)
    shapes = vocabulary
    for pattern, replacement in _SHAPE_CLASSES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    # A word that repeats the previous word gets a different shape hash.
    is_repeat = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(doc_idx, prepend=-1) == 0
    )
    feature_groups = (
        (xxh64(shapes, 0)[word_ids] + is_repeat, SHAPE_ORDERS, 0, _NUM_SHAPE_FEATURES),
        (
            xxh64(vocabulary, 0)[word_ids],
            WORD_ORDERS,
            _NUM_SHAPE_FEATURES,
            _NUM_FEATURES - _NUM_SHAPE_FEATURES,
        ),
    )
    pairs = []
    for token_hashes, max_order, feature_offset, num_features in feature_groups:
        ngram_hashes = np.zeros(len(token_hashes) + 1, np.uint64)
        for shift in range(max_order):
            ngram_hashes = (ngram_hashes[:-1] + token_hashes[shift:]) * _MIXER
            feature_idx = feature_offset + (
                (ngram_hashes >> 32) * num_features >> 32
            ).view(np.int64)
            pairs.append(
                (doc_idx[shift:] << FEATURE_BITS | feature_idx)[
                    doc_idx[shift:] == doc_idx[: len(ngram_hashes)]
                ]
            )
    unique_pairs = distinct(np.concatenate(pairs))
    return unique_pairs >> FEATURE_BITS, unique_pairs & (_NUM_FEATURES - 1)


def _vectors(
    documents: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scaled, L2-normalized sparse vectors as (document index, feature index, value) arrays."""
    doc_idx, feature_idx = extract_ngram_features(documents)
    scaled = ratios[feature_idx]
    norms = np.sqrt(np.bincount(doc_idx, scaled * scaled))
    return doc_idx, feature_idx, scaled / np.maximum(norms, 1e-9)[doc_idx]


def compute_log_count_ratios(
    labelled_df: DataFrame, smoothing: float = 1.0
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in label 1 documents to that in label 0 documents.

    Pseudo-counts are proportional to class size, so an unseen feature has a log ratio of 0.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_FEATURES, np.int64)
        for batch in rebatch_by_bytes(batches):
            doc_idx, feature_idx = extract_ngram_features(batch["text"])
            counts += np.bincount(
                batch["label"].to_numpy()[doc_idx] * _NUM_FEATURES + feature_idx,
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = labelled_df.select("label", "text").mapInArrow(
        count_features, "cell long, texts long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["texts"].to_numpy(), 2 * _NUM_FEATURES
    ).reshape(2, -1)
    frequencies = counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + 2 * smoothing / max(counts.sum(), 1)
    return np.log(frequencies[1] / frequencies[0])


def _compute_margins(
    df: DataFrame, ratios: np.ndarray, weights: np.ndarray, bias: float
) -> DataFrame:
    """Replace the `text` column with the SVM `margin`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            doc_idx, feature_idx, values = _vectors(batch["text"], ratios)
            margins = np.bincount(
                doc_idx, values * weights[feature_idx], len(batch)
            ) + float(bias)
            yield batch.drop_columns("text").append_column("margin", pa.array(margins))

    return df.mapInArrow(score_batches, df.drop("text").schema.add("margin", "double"))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 10.0,
    max_rows: int = 6000,
    max_bytes: int = 24_000_000,
) -> QualityModel:
    """Train a classifier on the text of `documents` to predict the 0/1 `label_col` of `labels` (doc_id, label_col).

    Feature counts and calibration use all labelled documents. The hinge-loss fit uses a class-balanced sample of at
    most `max_rows` untruncated documents and `max_bytes` bytes. Null and conflicting labels are ignored. With only
    one class the model always favors that class, and with no labels every score is 0.5.
    """
    labelled_df = with_labels(select_texts(documents), labels, label_col)
    ratios = compute_log_count_ratios(labelled_df)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            doc_idx, feature_idx, values = _vectors(batch["text"], ratios)
            offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
            output = batch.drop_columns("text")
            output = output.append_column(
                "features",
                pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
            )
            yield output.append_column(
                "values", pa.ListArray.from_arrays(offsets, values.astype(np.float32))
            )

    schema = "label int, text_hash long, features array<int>, values array<float>"
    sample = (
        sample_balanced(labelled_df, max_rows, max_bytes)
        .mapInArrow(vectorize, schema)
        .toArrow()
    )
    order = np.lexsort([sample["label"].to_numpy(), sample["text_hash"].to_numpy()])
    examples = [
        (sample["features"][i].values.to_numpy(), sample["values"][i].values.to_numpy())
        for i in order
    ]
    weights, bias = fit_linear_svm(
        examples,
        sample["label"].to_numpy()[order],
        np.full(len(order), cost),
        _NUM_FEATURES,
    )
    return QualityModel(
        ratios,
        weights,
        bias,
        calibrate(_compute_margins(labelled_df, ratios, weights, bias), ["margin"]),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `margin` and `score` (the probability of label 1) for each row, based only on its full text.

    Null or empty text has no features, so its margin equals the bias. Duplicate rows and rows with null ids are
    preserved, empty input returns no rows, and other columns are ignored. No shuffle is required.
    """
    margins = _compute_margins(
        select_texts(documents), model.ratios, model.weights, model.bias
    )
    return margins.withColumn("score", model.calibration.probability())
