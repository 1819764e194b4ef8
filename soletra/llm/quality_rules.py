"""Quality filtering with two fixed rules on text statistics and an isolation forest on ratios of those statistics."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.llm.batches import (
    rebatch_by_bytes,
    distinct,
    slice_by_bytes,
    dictionary_encode,
    split_lines,
    split_words,
)
from soletra.llm.corpus import text_hash, select_texts, to_non_null_text, with_labels
from soletra.llm.isolation_forest import IsolationForest
from soletra.storage import stage_to_parquet, staging

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)
_THRESHOLD_STEPS = 1000
_MIXER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class RuleSettings:
    """Base rule thresholds and forest settings. The forest is fit on at most `trees * rows_per_tree` labelled rows."""

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    max_depth: int = 16
    seed: int = 42

    def base_failed[Values: (Column, np.ndarray)](
        self, n_words: Values, n_repeat_words: Values
    ) -> Values:
        """Return whether documents with these counts fail either base rule."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def _find_candidate_trigrams(word: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return the start indices of trigrams that share a hash with another. This includes every repeated trigram."""
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    index_bits = len(word).bit_length()
    hashes = doc_idx[starts] * _MIXER
    for offset in range(3):
        hashes = (hashes + word[starts + offset]) * _MIXER
    sorted_keys = np.sort(hashes >> index_bits << index_bits | starts)
    collisions = np.flatnonzero(np.diff(sorted_keys >> index_bits) == 0)
    return sorted_keys[distinct(np.append(collisions, collisions + 1))] & (
        (1 << index_bits) - 1
    )


def _repeated_trigram_mask(
    word: np.ndarray, doc_idx: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within a document. Candidates are verified word by word."""
    starts = _find_candidate_trigrams(word, doc_idx)
    trigram_ids = doc_idx[starts]
    for offset in range(3):
        trigram_ids, _ = dictionary_encode(
            trigram_ids * vocab_size + word[starts + offset]
        )
    mask = np.zeros(len(word), bool)
    mask[starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)] = True
    return mask


def _compute_counts(documents: pa.Array) -> list[np.ndarray]:
    lines, line_doc_idx = split_lines(documents)
    words, word_line_idx = split_words(lines)
    (word_ids, vocabulary), doc_idx = (
        dictionary_encode(words),
        line_doc_idx[word_line_idx],
    )

    def count_per_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(documents)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_doc(
            doc_idx, vocab_values.to_numpy(zero_copy_only=False)[word_ids]
        )

    nonblank_idx = distinct(word_line_idx)
    unique_line_doc_idx = distinct(
        line_doc_idx[nonblank_idx] * len(lines)
        + dictionary_encode(lines)[0][nonblank_idx]
    ) // len(lines)
    return [
        count_per_doc(doc_idx),
        sum_over_words(pc.utf8_length(vocabulary)),
        sum_over_words(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        count_per_doc(line_doc_idx[nonblank_idx]) - count_per_doc(unique_line_doc_idx),
        count_per_doc(
            doc_idx[_repeated_trigram_mask(word_ids, doc_idx, len(vocabulary))]
        ),
        count_per_doc(line_doc_idx[nonblank_idx]),
        sum_over_words(pc.utf8_is_upper(vocabulary)),
        sum_over_words(pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))),
    ]


def rule_statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """Return `doc_id`, `text_hash`, the `keep` columns and the `COUNT_COLUMNS` for each row's full text.

    Counts are 0 for null or empty text. Words are split on ASCII whitespace, and blank lines are ignored.
    `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words in a trigram that occurs
    more than once, including its first occurrence.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *_compute_counts(batch["text"])],
                [*passthrough.column_names, *COUNT_COLUMNS],
            )

    texts = select_texts(documents, text_hash(), *map(F.col, keep))
    return texts.mapInArrow(
        compute_statistics,
        texts.drop("text")
        .withColumns(dict.fromkeys(COUNT_COLUMNS, F.lit(0).cast("long")))
        .schema,
    )


def _compute_ratios(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Build forest features from `COUNT_COLUMNS`. All are ratios, so length alone never makes a document an outlier."""
    (
        words,
        word_chars,
        symbols,
        dup_lines,
        repeat_words,
        lines,
        upper_words,
        letterless_words,
    ) = counts
    fractions = (
        (word_chars, word_chars + 5 * words),
        (symbols, symbols + words),
        (symbols, word_chars),
        (dup_lines, dup_lines + lines),
        (repeat_words, repeat_words + words),
        (upper_words, words),
        (letterless_words, words),
    )
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in fractions]
    )


def _fit_isolation_forest(
    positive_df: DataFrame, settings: RuleSettings
) -> IsolationForest:
    """Fit an isolation forest on a bounded sample of the high-quality rows."""
    ordered_df = (
        positive_df.select("text_hash", *COUNT_COLUMNS).distinct().orderBy("text_hash")
    )
    counts = np.array(
        ordered_df.limit(settings.trees * settings.rows_per_tree)
        .drop("text_hash")
        .collect(),
        np.int64,
    )
    features = _compute_ratios(counts.reshape(-1, len(COUNT_COLUMNS)).T)
    return IsolationForest(
        features,
        settings.trees,
        settings.rows_per_tree,
        settings.max_depth,
        settings.seed,
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    """Return the forest's anomaly score as a column expression over `rule_statistics` rows."""

    @F.arrow_udf("double")
    def anomaly_udf(counts: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(
                _compute_ratios(
                    counts.flatten().to_numpy().reshape(-1, len(COUNT_COLUMNS)).T
                )
            )
        )

    return anomaly_udf(F.array(*COUNT_COLUMNS))


def calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the `anomaly` rejection threshold that misclassifies the fewest rows, taking the middle one on ties.

    All rows are evaluated on a fixed grid. Unless both classes are present, the threshold is 1, which rejects nothing.
    """
    counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bucket, num_rows in (
        labelled_df.groupBy("label", F.ceil(F.col("anomaly") * _THRESHOLD_STEPS))
        .count()
        .collect()
    ):
        counts[label, bucket] = num_rows
    if not counts.any(axis=1).all():
        return 1.0
    false_positives, true_positives = counts.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_buckets = np.flatnonzero(errors == errors.min())
    return float(best_buckets[len(best_buckets) // 2] / _THRESHOLD_STEPS)


@dataclass(frozen=True)
class FittedRules:
    """The base rules, fitted isolation forest and anomaly threshold needed to evaluate a document independently."""

    settings: RuleSettings
    forest: IsolationForest
    threshold: float

    def keeps(self, column: str = "text") -> Column:
        """Return whether the text in `column` passes the rules (false for null). Requires no join or shuffle."""

        @F.arrow_udf("boolean")
        def passes_rules_udf(documents: pa.Array) -> pa.Array:
            keep_mask = np.zeros(len(documents), bool)
            for chunk in slice_by_bytes(documents):
                counts = dict(
                    zip(COUNT_COLUMNS, _compute_counts(documents[chunk]), strict=True)
                )
                is_inlier = (
                    self.forest.anomaly(_compute_ratios(list(counts.values())))
                    <= self.threshold
                )
                keep_mask[chunk] = is_inlier & ~self.settings.base_failed(
                    counts["n_words"], counts["n_repeat_words"]
                )
            return pa.array(keep_mask)

        return passes_rules_udf(to_non_null_text(column))


def _fit_from_statistics(labelled_df: DataFrame, settings: RuleSettings) -> FittedRules:
    """Fit the forest and its threshold on `rule_statistics` rows that have a `label`."""
    passing_df = labelled_df.filter(
        ~settings.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    )
    forest = _fit_isolation_forest(passing_df.filter("label = 1"), settings)
    return FittedRules(
        settings,
        forest,
        calibrate_threshold(passing_df.withColumn("anomaly", _anomaly_score(forest))),
    )


def fit_rules(
    documents: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> FittedRules:
    """Fit the rules that `evaluate_quality_rules` applies, computing statistics only for labelled documents."""
    labelled_df = with_labels(select_texts(documents), labels, "quality")
    with staging(
        rule_statistics(labelled_df, "label"), "labelled-statistics"
    ) as stats_df:
        return _fit_from_statistics(stats_df, settings)


def evaluate_quality_rules(
    documents: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return `rule_statistics` plus `base_failed`, the `anomaly` score and `kept` for each row of `documents`.

    A document fails the base rules if it has too few words (as null and empty text does) or too many words in
    repeated trigrams. Of the rest, those marked 1 in `labels` (doc_id, quality) train the forest, and all labelled
    ones calibrate its threshold. A score equal to the threshold is kept. Unless both classes are present, only the
    base rules apply. Duplicate rows and rows with null ids are preserved, empty input returns no rows, and other
    columns are ignored.
    """
    stats_df = stage_to_parquet(rule_statistics(documents), "rule-statistics")
    rules = _fit_from_statistics(with_labels(stats_df, labels, "quality"), settings)
    base_failed = settings.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    scored_df = stats_df.withColumns(
        {"base_failed": base_failed, "anomaly": _anomaly_score(rules.forest)}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= rules.threshold)
    )


def drop_rejected(
    documents: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that `evaluate_quality_rules` keeps, with all their columns. Filtering needs no shuffle."""
    return documents.filter(fit_rules(documents, labels, settings).keeps())
