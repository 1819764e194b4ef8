"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from soletra.llm import pii, queries
from tests.helpers import (
    collect_by_key,
    explain_plan,
    collect_rows,
    collect_sorted_values,
)
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts):
    rows_by_id = collect_by_key(
        pii.detect_pii(create_documents_df(spark, enumerate(texts))), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "4111 1111 1111 1111",
        "378282246310005",
        "a.b@c.de",
        "10.0.0.255",
        "+1 (202) 555-0143",
        "256",
        "0000007",
    ]
    fragments += [*"@.-+_ ()\n1x", " ", " ", "😀", "é", "\ufeff", "9" * 12]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    for text, row in zip(texts, scan_texts(spark, texts)):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["base"]
        ] == reference_base_spans(text)
        redacted_positions = {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        }
        remaining_text = "".join(
            character
            for pos, character in enumerate(text)
            if pos not in redacted_positions
        )
        assert re.sub(r"\[[A-Z]+\]", "", row["redacted_text"]) == remaining_text


def test_extended_pii_types_depend_on_validators_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "CPF: 529.982.247-25.": "CPF: [CPF].",
        "CPF: 529.982.247-26 or 111.111.111-11": None,
        "lot 52998224725": None,
        "my SSN is 123-45-6789": "my SSN is [SSN]",
        "my SSN is 666-45-6789, part 123-45-0000": None,
        "Call (202) 555-0143": "Call [LOCALTEL]",
        "sizes 202 555 0143": None,
        "call +1 (202) 555-0143": "call [PHONE]",
        "+1 (202) 555-0143 4111111111111111": "[TEL] [PAN]",
        "card 4111 1111 1111 1112": None,
    }
    actual = [row["redacted_text"] for row in scan_texts(spark, cases)]
    assert actual == [redacted or text for text, redacted in cases.items()]


def test_detects_ibans_and_cards_regardless_of_trailing_text(spark):
    cases = {
        "ES91 2100 0418 4502 0005 1332 BIC ABCDESBB": "[IBAN] BIC ABCDESBB",
        "BE68539007547034 250 EUR": "[IBAN] 250 EUR",
        "BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32": "[IBAN] [IBAN]",
        "BE69 5390 0754 7034 BIC ABCDBEBB": None,
        "3782 822463 10005 12/27": "[PAN] 12/27",
        "3782 822463 10007 12/27": None,
    }
    for (text, redacted), row in zip(cases.items(), scan_texts(spark, cases)):
        assert (row["redacted_text"], len(row["spans"])) == (
            redacted or text,
            (redacted or "").count("["),
        )


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    rows = scan_texts(spark, ["Server 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4"])
    assert [span["score"] for row in rows for span in row["spans"]] == pytest.approx(
        [0.95, 0.6, 0.25]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1 " * 100_000,
        "7" * 300_000,
        "x@y" + ".z" * 100_000,
        "é x@y.z " * 20_000,
    ]
    rows = scan_texts(spark, texts)
    assert [len(row["spans"]) for row in rows] == [1, 0, 0, 1, 20_000]
    assert rows[-1]["redacted_text"] == "é [EMAIL] " * 20_000


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    actual = collect_sorted_values(
        pii.detect_pii(odd_documents), "doc_id", "redacted_text"
    )
    assert actual == sort_rows(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    assert collect_sorted_values(
        pii.redact_documents(odd_documents), "*"
    ) == collect_sorted_values(odd_documents, "*")
    assert pii.detect_pii(no_documents).collect() == []


def test_redaction_updates_lengths_without_shuffle_or_python_udfs(spark):
    documents_df = create_documents_df(
        spark, [(1, "to x@y.z"), (2, "clean"), (3, None)]
    ).selectExpr("*", "99L AS n_chars")
    redacted_df = pii.redact_documents(documents_df)
    assert collect_sorted_values(redacted_df, "doc_id", "text", "n_chars") == [
        (1, "to [EMAIL]", 10),
        (2, "clean", 99),
        (3, None, 99),
    ]
    assert not re.search("Exchange|Python|Arrow", explain_plan(redacted_df))


def test_detection_matches_reference_on_stored_documents(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_base_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
