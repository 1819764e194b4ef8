"""Synthetic documents for testing the corpus operators."""

import random
import re

import pyarrow.parquet as pq

from soletra.schema import INT, LONG, TEXT, table_schema
from soletra.session import small_frame
from soletra.sources import dataset

DOCUMENT_SCHEMA = table_schema(doc_id=LONG, text=TEXT, source=TEXT)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "spans _spans sections fingerprint text_hash label score margin domain rate copies _copies _key _place word"
    " bucket piece start length ids offset anchors kept n_words anomaly component_id part log with.dot"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "no\xa0break\u2003space \xa0 ÄÖÜ ß 漢字 😀😀 e\u0301\x00\x1c end\n\n",
    "\ufeffsame line\nsame line\r\nsame line\n \n \nsame line",
    "a b c a b c a b d # * | <x> it's  'll\n\n\n <|endoftext|>  <|endoftext|>x",
    "x" * 20_000,
]
_SYLLABLES = "ba be ko ku la li ma mi na no pe po ra ru sa se ta ti va zo".split()


def generate_text(num_words, seed, syllables=_SYLLABLES):
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    ).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return small_frame(
        spark, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def create_labels_df(spark, label_column, pairs):
    schema = table_schema(doc_id=LONG, **{label_column: INT})
    return small_frame(
        spark, [dict(zip(schema.names, pair)) for pair in pairs], schema
    ).coalesce(1)


def edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(30_000, 1), generate_text(200, 2)], 9000
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(90, 3)),
        (None, generate_text(80, 4)),
        (None, None),
    ]


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_stored_rows(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            dataset.path(data_dir, name), columns=[*columns]
        ).to_pylist()
    ]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
