"""Token counts per field or section, computed by encoding each full document once.

Tokens can cross section boundaries, so encoding sections separately gives totals that differ from the model's input.
This module instead joins the character spans of a document's tokens to the spans of its sections.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError
from soletra.llm.batches import rebatch_by_bytes, slice_by_bytes
from soletra.llm.corpus import select_texts, to_non_null_text
from soletra.llm.expressions import let, prefix_scan
from soletra.llm.tokenization import (
    ENCODE_BYTES,
    Vocabulary,
    broadcast_vocabulary,
    encode,
    compute_token_spans,
)

# Relative position within a token of the anchor character, which determines the token's section.
BOUNDARY_RULES = {"first": 0.0, "middle": 0.5, "last": 1.0}
_SECTIONS_TYPE = "array<struct<name:string,start:bigint,end:bigint>>"
_COUNTS_SCHEMA = "doc_id long, section long, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"


def build_consecutive_sections(parts: Column, names: Column) -> Column:
    """Build section spans for the concatenation of `parts`. The last name is reused for any extra parts."""

    def build_sections(lengths: Column) -> Column:
        def build_section(end: Column, idx: Column) -> Column:
            return F.struct(
                names[F.least(idx, F.size(names) - 1)], end - lengths[idx], end
            )

        return F.transform(prefix_scan(lengths), build_section).cast(_SECTIONS_TYPE)

    return let(F.transform(parts, lambda part: F.length(part)), build_sections)


def split_lead_and_paragraphs(text: Column) -> Column:
    """Split prose into a `lead` section (the first sentence) and a `paragraph` per remaining full or partial line."""

    def build_parts(lead_and_body: Column) -> Column:
        paragraphs = F.regexp_extract_all(
            F.coalesce(F.get(lead_and_body, 1), F.lit("")),
            F.lit(r"[^\n]*+\n++|[^\n]++"),
            0,
        )
        return F.array_prepend(paragraphs, lead_and_body[0])

    lead_and_body = F.split(text, r"(?<=[.!?] |\n)", 2)
    return build_consecutive_sections(
        let(lead_and_body, build_parts), F.lit(["lead", "paragraph"])
    )


def _assign_tokens_to_sections(
    batch: pa.RecordBatch,
    token_ids: pa.LargeListArray,
    vocabulary: Vocabulary,
    anchor_fraction: float,
) -> pa.RecordBatch:
    """Join sections to their tokens using binary search over the sorted token spans."""
    token_starts, token_ends = compute_token_spans(vocabulary, batch["text"], token_ids)
    anchors = token_starts + np.ceil(
        (token_ends - token_starts - 1) * anchor_fraction
    ).astype(np.int64)

    sections = batch["sections"].flatten()
    section_counts = pc.list_value_length(batch["sections"]).to_numpy()
    doc_idx = np.repeat(np.arange(len(batch)), section_counts)
    lengths = pc.utf8_length(batch["text"]).to_numpy().astype(np.int64)
    start = np.clip(
        pc.struct_field(sections, "start").fill_null(0).to_numpy(), 0, lengths[doc_idx]
    )
    end = np.clip(
        pc.struct_field(sections, "end").fill_null(lengths.max()).to_numpy(),
        start,
        lengths[doc_idx],
    )
    low, high = (
        (np.cumsum(lengths) - lengths)[doc_idx] + offset for offset in (start, end)
    )

    num_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
        token_ends, low, side="right"
    )
    num_contained = np.searchsorted(token_ends, high, side="right") - np.searchsorted(
        token_starts, low
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": np.arange(len(doc_idx))
            - (np.cumsum(section_counts) - section_counts)[doc_idx],
            "name": pc.struct_field(sections, "name"),
            "start": start,
            "end": end,
            "n_tokens": np.searchsorted(anchors, high) - np.searchsorted(anchors, low),
            "n_crossing": np.where(
                high > low, num_overlapping - np.maximum(num_contained, 0), 0
            ),
            "doc_tokens": pc.list_value_length(token_ids).take(doc_idx),
        }
    )


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per document section, with its token count `n_tokens` and the document total `doc_tokens`.

    `sections` is an array column of (name, start, end) in code points. Each token is assigned to the section that
    contains its first, middle or last character, depending on `rule`; the later of two middle characters is used.
    Counts therefore sum to `doc_tokens` when sections cover a text without gaps or overlaps. `n_crossing` is the
    number of tokens that lie only partly in the section. No shuffle is required.

    Null text is treated as empty. Bounds are clipped to the text, and null bounds default to its start and end.
    A row without sections gets one unnamed section covering the whole text. Duplicate rows and rows with null ids
    are counted independently, empty input returns no rows, and other columns are ignored.
    """
    if rule not in BOUNDARY_RULES:
        raise InvalidRequestError(
            f"the rule must be one of {', '.join(BOUNDARY_RULES)}"
        )
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    anchor_fraction = BOUNDARY_RULES[rule]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODE_BYTES):
            token_ids = encode(vocabulary.value, batch["text"])
            for row_slice in slice_by_bytes(batch["text"]):
                yield _assign_tokens_to_sections(
                    batch[row_slice],
                    token_ids[row_slice],
                    vocabulary.value,
                    anchor_fraction,
                )

    default_sections = F.array(F.lit(None)).cast(_SECTIONS_TYPE)
    resolved_sections = let(
        sections.cast(_SECTIONS_TYPE),
        lambda spans: F.when(F.size(spans) > 0, spans).otherwise(default_sections),
    )
    return select_texts(documents, resolved_sections.alias("sections")).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def count_field_tokens(
    records: DataFrame,
    fields: list[str],
    separator: str = " ",
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply `count_section_tokens` to the concatenated `fields`. Each separator belongs to the preceding field."""
    parts = F.array(
        *(F.concat(to_non_null_text(field), F.lit(separator)) for field in fields[:-1]),
        to_non_null_text(fields[-1]),
    )
    sections = build_consecutive_sections(parts, F.lit(fields))
    documents = records.select(
        "doc_id", F.array_join(parts, "").alias("text"), sections.alias("sections")
    )
    return count_section_tokens(documents, F.col("sections"), rule, tokenizer_path)
