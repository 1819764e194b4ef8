"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) and its Nystroem approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLOT_BITS = 22
# A single word can span an entire text, so bound memory by limiting the characters and matches processed at a time.
_WINDOW_CHARACTERS = 1 << 14
_MATCHES_AT_ONCE = 1 << 19

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pad_and_join_words(words: pa.Array) -> tuple[str, np.ndarray]:
    """Pad each word with a space on both sides, and return the concatenated string and the padded lengths."""
    padded_text = "".join(
        pc.binary_join_element_wise(" ", words, " ", "").to_numpy(zero_copy_only=False)
    )
    return padded_text, pc.utf8_length(words).to_numpy() + 2


def _iter_slot_matches(
    slots: np.ndarray, sorted_slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs at which the two arrays have the same slot, in chunks of about `_MATCHES_AT_ONCE`."""
    low, high = (
        np.searchsorted(sorted_slots, slots, side) for side in ("left", "right")
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(high - low) // _MATCHES_AT_ONCE)) + 1
    )
    for start, stop in pairwise([0, *split_points, len(slots)]):
        counts = high[start:stop] - low[start:stop]
        left_idx = np.repeat(np.arange(start, stop), counts)
        yield left_idx, np.arange(len(left_idx)) + np.repeat(
            high[start:stop] - np.cumsum(counts), counts
        )


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that compares words by shared subsequences of the given `lengths`, including word boundaries.

    An occurrence may skip up to `max_gaps` characters, and each skipped character multiplies its weight by `decay`.
    Vectors are normalized by word length, so a word without repeated subsequences has a self-similarity of 1.
    Each subsequence is identified by its slot, a hash of `SLOT_BITS` bits.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.7

    def _occurrences(
        self, padded_text: str, char_to_word: np.ndarray, max_starts: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield the word indices, slots and weight of the subsequence occurrences for each gap pattern.

        `char_to_word` maps characters to word indices. Occurrences must start in the first `max_starts` characters.
        """
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        hash_state = code_points + 1
        hashes_by_position = []
        for _ in range(max(self.lengths)):
            hash_state = (hash_state ^ hash_state >> 15) * np.uint32(0x9E3779B1)
            hashes_by_position.append(hash_state >> (32 - SLOT_BITS))
        for span in range(min(self.lengths), max(self.lengths) + self.max_gaps + 1):
            num_starts = min(max(len(char_to_word) - span + 1, 0), max_starts)
            same_word = (
                char_to_word[:num_starts]
                == char_to_word[span - 1 : span - 1 + num_starts]
            )
            word_idx = char_to_word[:num_starts][same_word]
            for length in (
                length for length in self.lengths if 0 <= span - length <= self.max_gaps
            ):
                for inner_offsets in combinations(range(1, span - 1), length - 2):
                    slots = np.zeros(num_starts, np.uint32)
                    for hashes, offset in zip(
                        hashes_by_position, (0, *inner_offsets, span - 1)
                    ):
                        slots ^= hashes[offset : offset + num_starts]
                    yield word_idx, slots[same_word], self.decay ** (span - length)

    def _scales(self, words: pa.Array) -> np.ndarray:
        padded_lengths = pc.utf8_length(words).to_numpy() + 2
        squared_norms = np.zeros(len(words))
        for length in self.lengths:
            for gaps in range(self.max_gaps + 1):
                num_patterns = len(list(combinations(range(length + gaps - 2), gaps)))
                squared_norms += (
                    num_patterns
                    * self.decay ** (2 * gaps)
                    * np.maximum(padded_lengths - length - gaps + 1, 0)
                )
        return 1 / np.sqrt(np.maximum(squared_norms, 1))

    def _entries(self, words: pa.Array) -> Iterator[Entries]:
        """Yield (word index, slot, value) entries in chunks that sum to the words' sparse feature vectors.

        Each chunk is sorted by slot, with repeated subsequences aggregated into one entry per word and slot.
        """
        padded_text, padded_lengths = _pad_and_join_words(words)
        word_ends = np.cumsum(padded_lengths)
        scales = self._scales(words)
        for start in range(0, len(padded_text), _WINDOW_CHARACTERS):
            window = padded_text[
                start : start + _WINDOW_CHARACTERS + max(self.lengths) + self.max_gaps
            ]
            char_to_word = np.searchsorted(
                word_ends, start + np.arange(len(window)), "right"
            )
            occurrences = [
                (
                    slots.astype(np.int64) * len(words) + word_idx,
                    np.full(len(word_idx), weight),
                )
                for word_idx, slots, weight in self._occurrences(
                    window, char_to_word, _WINDOW_CHARACTERS
                )
            ]
            keys, weights = map(np.concatenate, zip(*occurrences))
            keys, inverse_idx = np.unique(keys, return_inverse=True)
            slots, word_idx = np.divmod(keys, len(words))
            yield word_idx, slots, np.bincount(inverse_idx, weights) * scales[word_idx]

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between `words` and `landmarks`."""
        flat_gram = np.zeros(len(words) * len(landmarks))
        for landmark_idx, landmark_slots, landmark_values in self._entries(landmarks):
            for word_idx, word_slots, word_values in self._entries(words):
                for left, right in _iter_slot_matches(word_slots, landmark_slots):
                    np.add.at(
                        flat_gram,
                        word_idx[left] * len(landmarks) + landmark_idx[right],
                        word_values[left] * landmark_values[right],
                    )
        return flat_gram.reshape(len(words), len(landmarks))

    def whitening(self, landmarks: pa.Array) -> np.ndarray:
        """Return the inverse square root of the landmark Gram matrix, which maps similarities to Nystroem features."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.gram(landmarks, landmarks))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Precompute slot weights such that `evaluate` equals `gram(words, landmarks) @ coefficients`."""
        slot_weights = np.zeros(1 << SLOT_BITS)
        for landmark_idx, slots, values in self._entries(landmarks):
            np.add.at(slot_weights, slots, values * coefficients[landmark_idx])
        return slot_weights.astype(np.float32)

    def evaluate(self, words: pa.Array, slot_weights: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of landmark similarities. The cost is independent of the landmark count."""
        padded_text, padded_lengths = _pad_and_join_words(words)
        sums = np.zeros(len(words))
        char_to_word = np.repeat(np.arange(len(words)), padded_lengths)
        for word_idx, slots, weight in self._occurrences(
            padded_text, char_to_word, len(padded_text)
        ):
            sums += weight * np.bincount(word_idx, slot_weights.take(slots), len(words))
        return sums * self._scales(words)
