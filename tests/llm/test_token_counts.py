"""Test token IDs, spans and section attribution against the tokenizer's own encoding of each full text."""

import json
import os
import random
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError
from soletra.llm import queries, token_counts, tokenization
from tests.helpers import explain_plan, collect_rows, collect_sorted_values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)

CHAR_OFFSET_BY_RULE = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}


def reference_token_counts(offsets, start, end, rule="middle"):
    token_count = sum(
        start <= CHAR_OFFSET_BY_RULE[rule](*span) < end for span in offsets
    )
    return (
        token_count,
        sum(0 < min(b, end) - max(a, start) < b - a for a, b in offsets),
        len(offsets),
    )


def test_ids_and_spans_match_tokenizer_on_edge_case_texts(spark, tokenizer):
    rng = random.Random(0)
    fragments = [*" \n\t'sa1.é漢😀\x85\xa0\u1680\u2003\u2028\u205f\u3000\x1c\x7f"]
    fragments += [*[" "] * 6, "'ll", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    vocabulary = tokenization.broadcast_vocabulary(spark).value
    text_array = pa.array(["skipped", *texts])[1:]
    expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    ids = tokenization.encode(vocabulary, text_array)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    text_offsets = accumulate(map(len, texts), initial=0)
    spans = [
        (offset + start, offset + end)
        for offset, encoding in zip(text_offsets, expected)
        for start, end in encoding.offsets
    ]
    assert (
        list(zip(*tokenization.compute_token_spans(vocabulary, text_array, ids)))
        == spans
    )
    assert tokenization.encode(vocabulary, pa.array(["", ""])).to_pylist() == [[], []]


def test_encoding_matches_tokenizer_for_common_code_points(spark, tokenizer):
    texts = [
        f"x a{char}b 1{char}2 .{char}{char}'s {char}" for char in map(chr, range(1400))
    ]
    vocabulary = tokenization.broadcast_vocabulary(spark).value
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        vocabulary.twin
        and tokenization.encode(vocabulary, pa.array(texts)).to_pylist() == expected
    )


def test_out_of_order_merges_fall_back_to_tokenizer(spark, tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    config["model"]["merges"][:300] = config["model"]["merges"][299::-1]
    (tmp_path / "shuffled.json").write_text(json.dumps(config))
    vocabulary = tokenization.broadcast_vocabulary(
        spark, str(tmp_path / "shuffled.json")
    ).value
    text = generate_text(500, 0)
    expected = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        tokenization.encode(vocabulary, pa.array([text])).to_pylist()
        == [expected]
        != [tokenizer.encode(text).ids]
    )


@pytest.mark.parametrize("rule", CHAR_OFFSET_BY_RULE)
def test_overlapping_unbounded_and_empty_sections_on_edge_case_rows(
    odd_documents, tokenizer, rule
):
    bounds = [(None, 5), (5, 23), (23, None), (2, 3), (7, 7), (9, 4), (-4, 10**7)]
    sections = F.array(
        *(
            F.struct(*(F.lit(value).cast("long") for value in (0, *pair)))
            for pair in bounds
        )
    )
    expected = []
    for doc_id, text in edge_case_rows():
        text_length = len(text or "")
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        for section_index, (start, end) in enumerate(bounds):
            start = min(max(start or 0, 0), text_length)
            end = min(max(text_length if end is None else end, start), text_length)
            expected.append(
                (
                    doc_id,
                    section_index,
                    start,
                    end,
                    *reference_token_counts(offsets, start, end, rule),
                )
            )
    counts_df = token_counts.count_section_tokens(odd_documents, sections, rule)
    assert collect_sorted_values(counts_df.drop("name"), "*") == sort_rows(expected)


def test_record_tokens_are_attributed_to_fields(spark):
    records_df = spark.sql(
        "SELECT 1 AS doc_id, 'Hello' AS title, string(NULL) AS note, 'world again' AS body"
    )
    for rule, expected in (("first", [1, 2]), ("last", [2, 1])):
        counts_df = token_counts.count_field_tokens(
            records_df, ["title", "body"], rule=rule
        )
        assert collect_sorted_values(counts_df, "name", "n_tokens") == list(
            zip(["body", "title"], expected)
        )
    assert collect_sorted_values(
        token_counts.count_field_tokens(records_df, ["note"]), "name", "n_tokens"
    ) == [("note", 0)]


def test_null_sections_default_to_whole_document(odd_documents, no_documents):
    actual = collect_rows(token_counts.count_section_tokens(odd_documents, F.lit(None)))
    assert len(actual) == len(edge_case_rows()) and all(
        row["n_tokens"] == row["doc_tokens"] for row in actual
    )
    assert token_counts.count_section_tokens(no_documents, F.lit(None)).collect() == []


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(InvalidRequestError):
        tokenization.broadcast_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_section_token_counts_match_reference_on_stored_documents(
    spark, data_dir, tokenizer
):
    counts_df = queries.section_token_counts(spark, data_dir)
    sections_by_doc = defaultdict(list)
    assert "Exchange" not in explain_plan(counts_df)
    for doc_id, _, *section in collect_sorted_values(counts_df.drop("name"), "*"):
        sections_by_doc[doc_id].append(section)
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        previous_end = 0
        for start, end, *actual in sections_by_doc[doc_id]:
            assert start == previous_end and tuple(actual) == reference_token_counts(
                offsets, start, end
            )
            previous_end = end
        assert sections_by_doc[doc_id] and previous_end == len(text or "")
