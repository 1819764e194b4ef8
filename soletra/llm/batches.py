"""Vectorized helpers for the Arrow text batches passed to Python tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bounds per-task memory, since intermediate arrays take about 20x the size of the input text.
TARGET_BATCH_BYTES = 1 << 21


def slice_by_bytes(texts: pa.Array, size: int = TARGET_BATCH_BYTES) -> list[slice]:
    """Return consecutive slices of about `size` bytes each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into batches with about `size` bytes of `text` each."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], size):
            yield batch[row_slice]


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of `size` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= size:
            combined, buffered_rows = pa.concat_batches(buffer), buffered_rows % size
            yield from (
                combined.slice(offset, size)
                for offset in range(0, len(combined) - buffered_rows, size)
            )
            buffer = [combined.slice(len(combined) - buffered_rows)]
    if buffered_rows:
        yield pa.concat_batches(buffer)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the start offset of each text. The final offset is the total length."""
    binary_texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on newlines and return the flattened lines with the index of each line's source text."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words in order, with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values in first-seen order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=sorted_values[:1] - 1) != 0]


def xxh64(texts: pa.Array, seed: int) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each text's UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )
