"""Test SimHash fingerprints, the Gray-order index and duplicate groups against brute-force references."""

import random
import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from soletra.llm import queries, simhash
from soletra.llm.batches import rebatch_by_rows
from soletra.llm.components import connected_components
from soletra.llm.corpus import read_table, repeat_rows
from soletra.llm.gray_index import GrayIndex, with_gray_rank
from soletra.schema import LONG, table_schema
from soletra.session import SLICE_ROWS_SETTING, overridden, small_frame
from tests.helpers import explain_plan, collect_sorted_values
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)


def fingerprint_by_hand(text, size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + size] for i in range(len(words) - size + 1)] or [
        words
    ] * bool(words)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_pairs(codes, distance):
    codes = np.array(codes, np.uint64)
    return np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= distance).tolist()


def reference_connected_components(codes, distance=2):
    """Return the smallest index in each code's connected component."""
    roots = list(range(len(codes)))
    pairs = find_near_pairs(codes, distance)
    while unmerged_pairs := [(a, b) for a, b in pairs if roots[a] < roots[b]]:
        for a, b in unmerged_pairs:
            roots[b] = min(roots[a], roots[b])
    return roots


def generate_clustered_codes():
    """Generate boundary values, random walks of 1-3 bit flips per step, and a dense cluster (a third of the codes)."""
    rng, codes = random.Random(0), [0, 1, 1 << 63, (1 << 64) - 1]
    for _ in range(100):
        codes.append(rng.getrandbits(64))
        for _ in range(rng.randrange(16)):
            codes.append(
                codes[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    variable_bits = rng.sample(range(64), 12)
    codes += [
        codes[-1] ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
        for _ in range(len(codes) // 2)
    ]
    return np.array(sorted(set(codes)), np.uint64)


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    ranked_df = with_gray_rank(
        spark.range(256).selectExpr("shiftleft(id, 56) AS code"), "code"
    )
    codes = np.array(
        [code for _, code in collect_sorted_values(ranked_df, "gray_rank", "code")]
    ).view(np.uint64)
    assert set(np.bitwise_count(codes ^ np.roll(codes, 1))) == {1}


@pytest.mark.parametrize("size", [1, 4, 5, 2000])
@pytest.mark.parametrize("distance", [0, 2, 5])
def test_gray_index_search_matches_brute_force(size, distance):
    codes = generate_clustered_codes()[:size]
    assert np.hstack(
        list(GrayIndex(codes).search(codes, distance))
    ).T.tolist() == find_near_pairs(codes, distance)


@pytest.mark.parametrize(("distance", "block_size"), [(2, 50), (3, 10**6)])
def test_fingerprint_edges_preserve_connectivity_across_blocks(
    spark, distance, block_size
):
    codes = generate_clustered_codes()
    signed_codes = codes.view(np.int64).tolist()
    fingerprints_df = small_frame(
        spark,
        [{"fingerprint": code} for code in signed_codes],
        table_schema(fingerprint=LONG),
    )
    component_by_code = dict(
        connected_components(
            simhash.build_fingerprint_edges(fingerprints_df, distance, block_size)
        ).collect()
    )
    component_ids = [component_by_code.get(code, code) for code in signed_codes]
    assert [
        component_ids.index(component_id) for component_id in component_ids
    ] == reference_connected_components(codes, distance)


@pytest.mark.parametrize("slice_rows", ["40", "1000"])
def test_chain_and_star_graphs_each_form_one_component(spark, slice_rows):
    edges_df = spark.range(600).selectExpr("id AS a", "IF(id < 300, id - 1, 1000) AS b")
    edges_df = edges_df.union(
        spark.sql("VALUES (5, NULL), (NULL, 1000), (2000, 2000), (7, 6)")
    ).repartition(5, "a")
    with overridden(spark, {SLICE_ROWS_SETTING: slice_rows}):
        components_df = connected_components(edges_df)
    assert collect_sorted_values(
        components_df.groupBy("component").count(), "count"
    ) == [(301,), (301,)]


@pytest.mark.parametrize("sizes", [[], [0], [3], [4, 4], [1, 0, 2, 14, 1, 5]])
def test_rebatch_preserves_rows_and_limits_batch_size(sizes):
    batches = [
        pa.record_batch({"n": np.arange(size) + sum(sizes[:i])})
        for i, size in enumerate(sizes)
    ]
    assert [
        tuple(batch["n"].to_pylist()) for batch in rebatch_by_rows(batches, 4)
    ] == list(batched(range(sum(sizes)), 4))


def test_groups_and_deduplicates_edge_case_rows(odd_documents):
    rows = sorted(edge_case_rows(), key=lambda row: (row[0] is None, row[0]))
    codes = [fingerprint_by_hand(text) for _, text in rows]
    expected = [
        (row[0], code, rows[root][0])
        for row, code, root in zip(rows, codes, reference_connected_components(codes))
    ]
    actual = collect_sorted_values(
        simhash.find_near_duplicate_groups(odd_documents),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_rows(
        (doc_id, code % 2**64, component_id) for doc_id, code, component_id in actual
    ) == sort_rows(expected)

    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == sort_rows(
        rows[root] for root in set(reference_connected_components(codes))
    )


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprints_with_custom_shingle_size(spark, size):
    texts = [
        generate_text(word_count, word_count) for word_count in (0, 1, 2, 4, 5, 6, 40)
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    actual = collect_sorted_values(
        simhash.compute_simhash_fingerprints(documents_df, size),
        "doc_id",
        "fingerprint",
    )
    assert [code % 2**64 for _, code in actual] == [
        fingerprint_by_hand(text, size) for text in texts
    ]


def test_deduplication_shuffles_text_column_once(spark, data_dir):
    documents_df = read_table(spark, data_dir, "documents")
    copy_counts_df = documents_df.selectExpr(
        "doc_id", "n_chars AS text_hash", "1 AS copies"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(
            repeat_rows(documents_df, copy_counts_df, merge_repeats=True)
        )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1


def test_deduplication_handles_empty_input(no_documents):
    assert simhash.drop_near_duplicates(no_documents).collect() == []


def test_near_duplicates_match_reference_on_stored_documents(spark, data_dir):
    ids, texts = zip(*sorted(read_stored_rows(data_dir, "documents", "doc_id", "text")))
    codes = list(map(fingerprint_by_hand, texts))
    expected = [
        (doc_id, f"{code:016x}", ids[root])
        for doc_id, code, root in zip(ids, codes, reference_connected_components(codes))
    ]
    assert (
        collect_sorted_values(queries.near_duplicates(spark, data_dir), "*") == expected
    )
