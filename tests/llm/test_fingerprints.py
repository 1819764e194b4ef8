"""Tests that closed syncmers match a reference implementation and detect shared passages at any offset."""

import random
import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from soletra.llm import fingerprints
from soletra.llm.fingerprints import Syncmers
from tests.helpers import explain_plan, collect_rows, collect_sorted_values
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def signed_hash(text):
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode("utf-32-be"), 42), signed=True
    )


def reference_anchors(text, k, s):
    smer_hashes = [signed_hash(text[pos : pos + s]) for pos in range(len(text) - s + 1)]
    windows = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(text) - k + 1))
    syncmer_positions = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    return [(pos, signed_hash(text[pos : pos + k])) for pos in syncmer_positions] or [
        (0, signed_hash(text))
    ]


def create_pairs_df(spark, *pairs):
    return create_documents_df(
        spark, [(i, *pair) for i, pair in enumerate(pairs)]
    ).toDF("pair_id", "left", "right")


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(12, 2), Syncmers(3, 1)], ids=str
)
def test_anchors_match_reference_on_edge_cases(odd_documents, syncmers):
    rows = collect_rows(fingerprints.fingerprint_documents(odd_documents, syncmers))
    actual = [
        (row["doc_id"], [tuple(anchor.values()) for anchor in row["anchors"]])
        for row in rows
    ]
    expected = [
        (doc_id, reference_anchors(text or "", syncmers.k, syncmers.s))
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    for row, (_, anchors) in zip(rows, actual):
        delta_encoded = [
            (pos - prev_pos, kmer_hash)
            for (prev_pos, _), (pos, kmer_hash) in pairwise([(0, 0), *anchors])
        ]
        assert row["fingerprint"] == "".join(
            f"{delta:02x}{kmer_hash % 2**64 >> 32:08x}"
            for delta, kmer_hash in delta_encoded
        )
        assert max(delta_encoded)[0] <= syncmers.k - syncmers.s


def test_incremental_anchor_update_matches_full_recompute(spark):
    rng, syncmers = random.Random(0), Syncmers(9, 2)
    fragments = [
        "",
        "😀",
        "ab",
        generate_text(2, 1),
        generate_text(4, 2),
        generate_text(30, 3),
        generate_text(900, 4),
    ]
    versions = [
        (prefix + rng.choice(fragments), prefix + rng.choice(fragments))
        for prefix in fragments
        for _ in range(12)
    ]
    pairs_df = create_pairs_df(spark, *versions, (None, "x"), ("x", None)).withColumn(
        "known", syncmers.anchors(F.col("left"))
    )
    revised_anchors = syncmers.revised_anchors(
        F.col("right"), F.col("left"), F.col("known")
    )
    assert set(
        collect_sorted_values(
            pairs_df, revised_anchors == syncmers.anchors(F.col("right"))
        )
    ) == {(True,)}


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(800, 1)[:4000]
    other_text = generate_text(800, 2)[:4000]
    cases = {
        (text, text): 1,
        (text, "moved " + text): 1,
        (text, text[:3000] + other_text[:1000]): 0.6,
        (text, other_text): 0,
        ("", None): 1,
        ("a", "b"): 0,
    }
    fingerprint_columns = (
        fingerprints.encode_fingerprint(Syncmers().anchors(F.col(side)))
        for side in ("left", "right")
    )
    actual = collect_sorted_values(
        create_pairs_df(spark, *cases),
        "pair_id",
        fingerprints.fingerprint_similarity(*fingerprint_columns),
    )
    assert [value for _, value in actual] == pytest.approx(
        list(cases.values()), abs=0.05
    )


def test_short_texts_stay_similar_after_edits_at_every_length(spark):
    originals = [generate_text(100, length)[:length] for length in range(5, 300)]
    versions = [
        (
            text,
            text[: -(len(text) // 4)].ljust(len(text), "#"),
            text + "#",
            text.upper(),
        )
        for text in originals
    ]
    documents_df = create_documents_df(
        spark, enumerate(text for group in versions for text in group)
    )
    encoded_fingerprints = [
        value
        for _, value in collect_sorted_values(
            fingerprints.fingerprint_documents(documents_df), "doc_id", "fingerprint"
        )
    ]
    pairs_df = create_pairs_df(
        spark,
        *(
            (encoded_fingerprints[i - i % 4], value)
            for i, value in enumerate(encoded_fingerprints)
        ),
    )
    similarities = [
        value
        for _, value in collect_sorted_values(
            pairs_df,
            "pair_id",
            fingerprints.fingerprint_similarity(F.col("left"), F.col("right")),
        )
    ]
    edited = similarities[1::4]
    extended = similarities[2::4]
    unrelated = similarities[3::4]
    assert min(edited) > 0.1 and min(extended[20:]) > 0.7 and max(unrelated) == 0


def test_locates_moved_passages(spark):
    first = generate_text(100, 1)
    second = generate_text(60, 2)
    left, right = (
        f"{first}😀{second}",
        f"{generate_text(30, 3)}{second}#{generate_text(20, 4)}{first}",
    )
    matches = collect_sorted_values(
        fingerprints.find_shared_passages(
            create_pairs_df(spark, (left, right), (first, second), (None, ""))
        ),
        "*",
    )
    assert [pair_id for pair_id, *_ in matches] == [0, 0]
    for (_, left_start, right_start, length), passage in zip(matches, (first, second)):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
            and length > len(passage) - 2 * 33
        )


def test_fingerprinting_avoids_shuffle_and_handles_empty_input(
    odd_documents, no_documents
):
    assert not re.search(
        "Exchange|Python|Arrow",
        explain_plan(fingerprints.fingerprint_documents(odd_documents)),
    )
    assert fingerprints.fingerprint_documents(no_documents).collect() == []
