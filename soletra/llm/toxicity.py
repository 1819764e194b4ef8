"""Toxicity classification using an SVM with a subsequence string kernel on Nystroem landmarks.

The SVM is trained on labelled sentences. A sentence is scored by its most toxic word, called the witness in
multiple-instance learning, and the kernel compares sentences by their witnesses (Andrews et al., NIPS 2002).
Since the kernel allows gaps, an insult is still recognized when letters are inserted or deleted.

Labels may apply to single sentences or to longer texts. All sentences in a clean text are clean. The sentences
responsible for a toxic label are estimated first from word stems specific to toxic texts, and then by the SVM
itself, which is refitted on those sentences and on hard negatives from the clean texts.
"""

import math
from collections.abc import Callable, Iterator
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
    split_lines,
    split_words,
)
from soletra.llm.corpus import sample_balanced, select_texts, with_labels
from soletra.llm.linear import Calibration, calibrate, fit_linear_svm
from soletra.llm.subsequence_kernel import SubsequenceKernel
from soletra.storage import staging

STEM_LENGTHS = (3, 4, 5, 6, 8)
_MAX_STEMS = 5000
_SENTENCES_PER_TEXT = 3
# The kernel is evaluated once per distinct word in a batch, so larger batches are faster.
_BATCH_BYTES = 1 << 22

WordScorer = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The SVM is trained on a class-balanced sample of at most `max_rows` full texts and
    `max_bytes` bytes. Each of the `fits` iterations adds at most `max_witnesses` distinct witnesses per label.
    """

    max_rows: int = 12_000
    max_bytes: int = 48_000_000
    max_witnesses: int = 1500
    landmarks: int = 768
    fits: int = 4
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM. A word's margin is the bias plus the weighted sum of its similarities to the landmarks."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def scorer(self) -> WordScorer:
        """Return a function mapping words to margins. It holds a 16 MB lookup table, so each task builds its own."""
        slot_weights = self.kernel.fold(self.landmarks, self.coefficients)
        return lambda words: self.kernel.evaluate(words, slot_weights) + self.bias


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the calibration that maps its margins to a document-level probability."""

    machine: KernelMachine
    calibration: Calibration


class _Sentences:
    """Texts split into sentences of lowercased words, with non-alphanumeric characters removed.

    A sentence ends at a line break or after `.`, `!` or `?`. Three or more consecutive single letters form one word.
    """

    def __init__(self, texts: pa.Array):
        lines, line_to_doc = split_lines(texts)
        tokens, line_idx = split_words(lines)
        token_ids, distinct_tokens = dictionary_encode(tokens)
        ends_sentence = pc.match_substring_regex(distinct_tokens, "[.!?]$").to_numpy(
            zero_copy_only=False
        )[token_ids]
        starts_sentence = (np.diff(line_idx, prepend=-1) != 0) | np.roll(
            ends_sentence, 1
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(distinct_tokens), r"[^\pL\pN\pM]+", ""
        ).cast(pa.string())

        letter_idx = np.flatnonzero(
            (pc.utf8_length(normalized).to_numpy() == 1)[token_ids]
        )
        run_starts = np.flatnonzero(
            (np.diff(letter_idx, prepend=-2) != 1)
            | (np.diff(line_idx[letter_idx], prepend=-1) != 0)
        )
        letter_runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(letter_idx)),
            normalized.take(token_ids[letter_idx]),
        )
        is_spaced_word = pc.list_value_length(letter_runs).to_numpy() >= 3
        token_ids[letter_idx[run_starts[is_spaced_word]]] = len(normalized) + np.arange(
            is_spaced_word.sum()
        )

        vocab_idx, self.vocabulary = dictionary_encode(
            pa.concat_arrays(
                [normalized, pc.binary_join(letter_runs.filter(is_spaced_word), "")]
            )
        )
        self.word = vocab_idx[token_ids]
        self.word_owner = line_to_doc[line_idx]
        self.firsts = np.flatnonzero(starts_sentence)
        self.owner = self.word_owner[self.firsts]

    def witnesses(self, scorer: WordScorer) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and margin of the highest-scoring word in each sentence."""
        margins = scorer(self.vocabulary)
        sort_keys = [("margin", "ascending"), ("word", "ascending")]
        order = pc.sort_indices(
            pa.table({"margin": margins, "word": self.vocabulary}), sort_keys
        ).to_numpy()
        witness_idx = order[
            np.maximum.reduceat(np.argsort(order)[self.word], self.firsts)
        ]
        return witness_idx, margins[witness_idx]


def _fit_stem_scorer(sample_df: DataFrame) -> Callable[[], WordScorer]:
    """Fit the initial scorer: the log odds that one of a word's stems is specific to toxic texts beyond chance."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sentences = _Sentences(batch["text"])
            vocab_size = len(sentences.vocabulary)
            doc_idx, word_idx = np.divmod(
                distinct(sentences.word_owner * vocab_size + sentences.word),
                max(vocab_size, 1),
            )
            labels = batch["label"].to_numpy()[doc_idx]
            clean_counts, toxic_counts = (
                np.bincount(word_idx[labels == label], minlength=vocab_size)
                for label in (0, 1)
            )
            yield pa.record_batch(
                {
                    "word": sentences.vocabulary,
                    "clean": clean_counts,
                    "toxic": toxic_counts,
                }
            )

    sum_exprs = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    with staging(
        sample_df.mapInArrow(count_words, "word string, clean long, toxic long"),
        "word-counts",
    ) as word_counts:
        clean_total, toxic_total = (
            (total or 0) + 1 for total in word_counts.agg(*sum_exprs).first()
        )
        # Assume that insults are 50 times as frequent in toxic texts, and that one stem in 1000 is an insult.
        norm_factor = (clean_total + toxic_total) / (clean_total + 50 * toxic_total)
        log_odds_expr = f"toxic * {math.log(50 * norm_factor)!r}D + clean * {math.log(norm_factor)!r}D - ln(1000) AS odds"
        stems = F.explode(
            F.array(*(F.rpad("word", length, " ") for length in STEM_LENGTHS))
        ).alias("stem")
        stem_scores = (
            word_counts.select(stems, "clean", "toxic")
            .groupBy("stem")
            .agg(*sum_exprs)
            .selectExpr("stem", log_odds_expr)
        )
        top_stems = (
            stem_scores.orderBy(F.desc("odds"), "stem")
            .limit(_MAX_STEMS)
            .toArrow()
            .combine_chunks()
        )

    def score_words(words: pa.Array) -> np.ndarray:
        padded = pc.utf8_rpad(words, max(STEM_LENGTHS))
        stem_indices = (
            pc.index_in(pc.utf8_slice_codeunits(padded, 0, length), top_stems["stem"])
            for length in STEM_LENGTHS
        )
        return np.max(
            [
                top_stems["odds"].take(idx).fill_null(-math.inf).to_numpy()
                for idx in stem_indices
            ],
            axis=0,
        )

    return lambda: score_words


def _select_training_sentences(
    sample_df: DataFrame, make_scorer: Callable[[], WordScorer]
) -> DataFrame:
    """Select the highest-margin sentences of each text for training, as (label, witness, margin).

    A toxic text contributes its top sentence, plus additional ones only if they are predicted to be toxic.
    """

    def select_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = make_scorer()
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sentences = _Sentences(batch["text"])
            witness_idx, margins = sentences.witnesses(scorer)
            order = np.lexsort([-margins, sentences.owner])
            ranks = np.arange(len(order)) - np.searchsorted(
                sentences.owner, sentences.owner
            )
            labels = batch["label"].to_numpy()[sentences.owner]
            selected_idx = order[
                (ranks < _SENTENCES_PER_TEXT)
                & ((labels == 0) | (ranks == 0) | (margins[order] > 0))
            ]
            witness_words = sentences.vocabulary.take(witness_idx[selected_idx])
            yield pa.record_batch(
                {
                    "label": labels[selected_idx],
                    "witness": witness_words,
                    "margin": margins[selected_idx],
                }
            )

    return sample_df.mapInArrow(
        select_sentences, "label int, witness string, margin double"
    )


def _fit_machine(
    toxic_counts: dict[str, int],
    clean_counts: dict[str, int],
    settings: ToxicitySettings,
) -> KernelMachine:
    """Fit the SVM on witnesses and their sentence counts, using the first witnesses of each label as landmarks."""
    landmarks_per_label = settings.landmarks // 2
    kernel = settings.kernel
    landmarks = pa.array(
        list(
            dict.fromkeys(
                [
                    *list(toxic_counts)[:landmarks_per_label],
                    *list(clean_counts)[:landmarks_per_label],
                ]
            )
        ),
        pa.string(),
    )
    whitening = kernel.whitening(landmarks)
    features = (
        kernel.gram(pa.array([*toxic_counts, *clean_counts], pa.string()), landmarks)
        @ whitening
    )
    labels = np.repeat([1, 0], [len(toxic_counts), len(clean_counts)])
    costs = settings.cost * np.sqrt([*toxic_counts.values(), *clean_counts.values()])
    weights, bias = fit_linear_svm(
        [(slice(None), row) for row in features], labels, costs, features.shape[1]
    )
    return KernelMachine(kernel, landmarks, whitening @ weights, bias)


def _extract_evidence(df: DataFrame, svm: KernelMachine) -> DataFrame:
    """Replace `text` with the `margin` and `witness` of its most toxic sentence, and its toxicity `density`.

    Density is the square root of toxic sentences per 100 words. Sentences inside the SVM margin count fractionally.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = svm.scorer()
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sentences = _Sentences(batch["text"])
            witness_idx, margins = sentences.witnesses(scorer)
            doc_idx, offsets = np.unique(sentences.owner, return_index=True)
            top_idx = np.lexsort([-margins, sentences.owner])[offsets]
            doc_margins = np.full(len(batch), -1.0)
            doc_witness_idx = np.full(len(batch), -1)
            doc_margins[doc_idx], doc_witness_idx[doc_idx] = (
                np.clip(margins[top_idx], -1, 1),
                witness_idx[top_idx],
            )
            toxic_counts = np.bincount(
                sentences.owner, np.clip(margins + 0.5, 0, 1), len(batch)
            )
            density = np.sqrt(
                100
                * toxic_counts
                / np.maximum(
                    np.bincount(sentences.word_owner, minlength=len(batch)), 100
                )
            )
            witness_words = sentences.vocabulary.take(
                pa.array(doc_witness_idx, mask=doc_margins <= 0)
            )
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, doc_margins, density, witness_words],
                schema.names,
            )

    schema = (
        df.drop("text")
        .schema.add("margin", "double")
        .add("density", "double")
        .add("witness", "string")
    )
    return df.mapInArrow(score_batches, schema)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on `documents` (sentences or longer texts) to predict the 0/1 `column` of `labels` (doc_id, column).

    The SVM is fitted within the limits in `settings` and calibrated on all labelled documents. Null and conflicting
    labels are ignored. With only one class the model is biased towards it, and with no labels it scores 0.5.
    """
    labelled_df = with_labels(select_texts(documents), labels, column)
    with staging(
        sample_balanced(labelled_df, settings.max_rows, settings.max_bytes),
        "toxicity-sample",
    ) as sample_df:
        make_scorer, clean_counts = _fit_stem_scorer(sample_df), {}
        for _ in range(settings.fits):
            witness_groups = _select_training_sentences(sample_df, make_scorer).groupBy(
                "label", "witness"
            )
            with staging(
                witness_groups.agg(
                    F.count("*").alias("n"), F.max("margin").alias("margin")
                ),
                "witnesses",
            ) as witness_stats:
                frequent_positives = witness_stats.filter("label = 1").orderBy(
                    F.desc("n"), F.xxhash64("witness")
                )
                hard_negatives = witness_stats.filter("label = 0").orderBy(
                    F.desc("margin"), F.xxhash64("witness")
                )
                toxic_counts, hard_negative_counts = (
                    {
                        row.witness: row.n
                        for row in ranked_df.limit(settings.max_witnesses).collect()
                    }
                    for ranked_df in (frequent_positives, hard_negatives)
                )
            clean_counts = hard_negative_counts | clean_counts
            svm = _fit_machine(toxic_counts, clean_counts, settings)
            make_scorer = svm.scorer
    return ToxicityModel(
        svm, calibrate(_extract_evidence(labelled_df, svm), ["margin", "density"])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `margin`, `density`, the toxic `witness` (if any) and `score` (probability of label 1) per row.

    Every sentence is scored, and the result depends only on the text. Null or empty text gets the minimum margin
    of -1. Duplicate rows and rows with null ids are preserved, empty input returns no rows, and other columns are
    ignored. No shuffle is required.
    """
    return _extract_evidence(select_texts(documents), model.machine).withColumn(
        "score", model.calibration.probability()
    )
