"""Token ids and spans for full texts, using a byte-level BPE file from the `tokenizers` library.

The ids match that library's exactly, at about a tenth of the cost. Tokens never cross the start of a word, so each
distinct word in a batch is encoded once. Simple words are encoded with `tiktoken`, which does not track alignments,
provided that the file's merges guarantee identical results from both libraries.
"""

import json
import os
import re
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from soletra import storage
from soletra.errors import InvalidRequestError
from soletra.llm.batches import to_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 1 << 23
_ENCODE_BATCH_WORDS = 512
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space and a short Latin, Greek or Cyrillic word. These character classes are stable across recent Unicode versions.
_SIMPLE_WORD_PATTERN = r"^ [\x{0}-\x{4FF}]{0,63}[!-~\x{A1}-\x{4FF}]$"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Fields: `tokenizer`, `twin` (faster tiktoken equivalent, or None), `added` (added-token regex), `sizes` (bytes per token).
Vocabulary = SimpleNamespace


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert to tiktoken if ids follow merge order and each merged token encodes to itself; otherwise return None."""
    model = json.loads(tokenizer.to_str())["model"]
    token_to_id = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model.get("merges", ())]
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
    )
    tokens = [*map(chr, [*printable_bytes, *unicode_to_byte]), *merged_tokens]
    in_merge_order = (
        merged_tokens
        and all(token in token_to_id for token in tokens)
        and all(token_to_id[a] < token_to_id[b] for a, b in pairwise(merged_tokens))
    )
    if not in_merge_order or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_to_id[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "twin", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a tokenizer file, by default `DEFAULT_TOKENIZER` in $TOKENIZER_DIR, and broadcast it to the executors."""
    if path is None:
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
    else:
        tokenizer = Tokenizer.from_str(storage.read_text(spark, path))
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_lossless = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        tokenizer.normalizer
        or not is_lossless
        or any(" " in token.content or token.rstrip for token in added_tokens.values())
    ):
        raise InvalidRequestError(
            "the tokenizer must be byte-level, split at words and keep every byte of a text"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_to_id = tokenizer.get_vocab()
    token_sizes = np.zeros(max(token_to_id.values()) + 1, np.int32)
    for token, token_id in token_to_id.items():
        token_sizes[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )
    added_pattern = (
        "|".join(re.escape(token.content) for token in added_tokens.values()) or "^$"
    )
    vocabulary = Vocabulary(
        tokenizer=tokenizer,
        twin=_to_tiktoken_encoding(tokenizer),
        added=added_pattern,
        sizes=token_sizes,
    )
    return spark.sparkContext.broadcast(vocabulary)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces after a visible character, where the tokenizer always splits."""
    space_offsets = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[space_offsets - 1]
    after_space = (prev_bytes <= 0x20) | (
        (prev_bytes >= 0x80) & np.isin(data[space_offsets - 2], _WIDE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~after_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.LargeListArray:
    """Return the token ids of each word. Words are encoded in bulk, then separated using token byte lengths."""
    is_simple, has_added_token = (
        pc.match_substring_regex(words, pattern)
        for pattern in (_SIMPLE_WORD_PATTERN, vocabulary.added)
    )
    use_tiktoken = pc.and_not(is_simple, has_added_token).to_numpy(
        zero_copy_only=False
    ) & (vocabulary.twin is not None)
    order = np.argsort(~use_tiktoken, kind="stable")
    tiktoken_words, fallback_words = np.split(
        words.take(order).to_numpy(zero_copy_only=False), [use_tiktoken.sum()]
    )
    id_chunks = [np.empty(0, np.uint32)]
    if len(tiktoken_words):
        id_chunks.append(
            vocabulary.twin.encode_to_numpy(
                "".join(tiktoken_words), disallowed_special=()
            )
        )
    for start in range(0, len(fallback_words), _ENCODE_BATCH_WORDS):
        batch = fallback_words[start : start + _ENCODE_BATCH_WORDS].tolist()
        (encoding,) = vocabulary.tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.uint32))
    token_ids = np.concatenate(id_chunks)
    byte_ends = np.cumsum(vocabulary.sizes[token_ids], dtype=np.int64)
    offsets = np.searchsorted(
        byte_ends, to_bytes_and_offsets(words.take(order))[1], side="right"
    )
    return pa.LargeListArray.from_arrays(offsets, token_ids).take(
        np.argsort(order, kind="stable")
    )


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.LargeListArray:
    """Return the token ids of each text, identical to those of `tokenizer.encode(text, add_special_tokens=False)`."""
    data, text_offsets = to_bytes_and_offsets(texts)
    word_offsets = _find_word_boundaries(data, text_offsets)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    dict_encoded = words.dictionary_encode()
    ids_by_word = _encode_words(vocabulary, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pa.LargeListArray.from_arrays(
        ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
        ids_by_word.values,
    )


def compute_token_spans(
    vocabulary: Vocabulary, texts: pa.Array, token_ids: pa.LargeListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each token, as code point offsets into the concatenated texts.

    A token that contains only some bytes of a character spans that whole character.
    """
    token_sizes = vocabulary.sizes[token_ids.flatten().to_numpy()]
    byte_ends = np.cumsum(token_sizes, dtype=np.int64)
    cumulative_chars = np.cumsum(to_bytes_and_offsets(texts)[0] & 0xC0 != 0x80)
    return (
        cumulative_chars[byte_ends - token_sizes] - 1,
        cumulative_chars[byte_ends - 1],
    )
