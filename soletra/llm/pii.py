"""PII detection and redaction: regexes find candidate spans, validators check them, and context words adjust scores.

Everything is a column expression, so a corpus is scanned or redacted without a shuffle or a Python UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.llm.corpus import unique_column_name, select_texts, to_non_null_text
from soletra.llm.expressions import to_code_points, let, prefix_scan, slice_code_points

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
# Words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = "version|order|invoice|serial|isbn|sku|tracking"
_SPANS_TYPE = (
    "array<struct<start:int,rank:int,end:int,kind:string,score:double,base:boolean>>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _sum_over_digits(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn(digit, position)` over the digits, where the rightmost digit has position 0."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, position: term_fn(digit.cast("int"), position),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def passes_luhn(value: Column) -> Column:
    """Check that the value has the 14 to 19 digits of a card number and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return F.when((position % 2 == 0) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(14, 19)
        & (_sum_over_digits(digits, luhn_term) % 10 == 0),
    )


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN checksum: with its first four characters moved to the end, it must equal 1 modulo 97."""
    iban = F.replace(value, F.lit(" "))
    rotated = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")
    numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.length(iban).between(15, 34) & (remainder == 1)


def passes_mod11(value: Column) -> Column:
    """Check that a CPF (Brazilian taxpayer number) has two valid check digits and is not a single repeated digit."""

    def check_digit_matches(digits: Column, prefix_len: int) -> Column:
        total = _sum_over_digits(
            F.left(digits, F.lit(prefix_len)),
            lambda digit, position: digit * (position + 2),
        )
        return total * 10 % 11 % 10 == F.substring(digits, prefix_len + 1, 1).cast(
            "int"
        )

    return let(
        _extract_digits(value),
        lambda digits: check_digit_matches(digits, 9)
        & check_digit_matches(digits, 10)
        & ~digits.rlike(r"^(.)\1*$"),
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Every match of the pattern must contain a digit or an at sign.

    A validated match starts at `score`. A `base` kind is reported regardless of its final score; other kinds are
    reported only if they meet the threshold and are not contained in an earlier span.
    """

    kind: str
    pattern: str
    score: float
    context_words: str
    confirms: Callable[[Column], Column] = F.isnotnull
    base: bool = False


# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_NATIONAL_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_ACCOUNT_WORDS = "iban|account|bank|konto|compte|cuenta|conta"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|cartão|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|mobile|cell|call|fax|telefone|telefon|téléphone|teléfono"
# Lookbehinds and possessive quantifiers do not change what the base kinds match. They keep matching linear and
# avoid stack overflows on very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "e-?mail|mail|mailto|contact|write",
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        "ip|address|host|server|client",
        _has_valid_octets,
        True,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_WORDS, passes_luhn, True),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, _PHONE_WORDS, _has_phone_length, True
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.9,
        _ACCOUNT_WORDS,
        passes_mod97,
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}(\.?)[0-9]{3}\1[0-9]{3}-?[0-9]{2}\b",
        0.4,
        "cpf|taxpayer",
        passes_mod11,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.3,
        "ssn|social security",
        _is_valid_ssn,
    ),
    # Standard formats for IBANs, cards and phone numbers. The greedy patterns above also consume an adjacent
    # number or uppercase word, which makes the whole match fail validation.
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_NATIONAL_IBAN_PATTERN})\b",
        0.9,
        _ACCOUNT_WORDS,
        passes_mod97,
    ),
    Recognizer(
        "pan",
        r"\b3[0-9]{3}([ -]?)[0-9]{6}\1[0-9]{4,5}\b",
        0.6,
        _CARD_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "pan",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        0.6,
        _CARD_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "tel", r"\+[0-9]{1,3} \([0-9]{2,4}\) [0-9]{3,5}-[0-9]{4}\b", 0.6, _PHONE_WORDS
    ),
    Recognizer(
        "localtel",
        r"(?:\([0-9]{2,3}\) ?|\b[0-9]{3}[ .-])[0-9]{3,5}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )
    has_positive_context, has_negative_context = (
        context.rlike(rf"(?iU)\b(?:{words})\b")
        for words in (recognizer.context_words, NEGATIVE_CONTEXT_WORDS)
    )
    boosted = min(1.0, recognizer.score + CONTEXT_WEIGHT)
    penalized = max(0.0, recognizer.score - CONTEXT_WEIGHT)
    return (
        F.when(has_positive_context, round(boosted, 6))
        .when(has_negative_context, round(penalized, 6))
        .otherwise(recognizer.score)
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans. Offsets are derived from the lengths of matches and their gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_with_context(recognizer, gaps[i], gaps[i + 1])
            fields = (
                end - F.length(matches[i]),
                rank,
                end,
                recognizer.kind,
                score,
                recognizer.base,
            )
            return F.when(
                recognizer.confirms(matches[i]), F.struct(*map(F.lit, fields))
            )

        end_offsets = prefix_scan(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return F.filter(F.transform(end_offsets, build_span), F.isnotnull).cast(
            _SPANS_TYPE
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each sorted span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def find_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans (start, end, kind, score, base) in a text, sorted by start and then recognizer order.

    Offsets are zero-based code point positions, and ends are exclusive. Matches of one kind are leftmost and
    non-overlapping; a match that fails validation is dropped without retrying its substrings. The context window
    extends `CONTEXT_CHARS` to each side, but not past another match of the same kind.
    """

    def drop_contained_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(spans, lambda span, i: span.base | (span.end > max_ends[i]))

        return let(_running_max_end(spans), filter_spans)

    def apply_recognizers(value: Column) -> Column:
        candidates = F.concat(
            *(
                _find_validated_spans(value, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )
        accepted = F.sort_array(
            F.filter(candidates, lambda span: span.base | (span.score >= min_score))
        )
        return F.when(
            value.rlike("[0-9@]"), let(accepted, drop_contained_spans)
        ).otherwise(F.array().cast(_SPANS_TYPE))

    return F.transform(
        let(text, apply_recognizers), lambda span: span.dropFields("rank")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as [EMAIL]. Overlapping spans share the first span's placeholder."""

    def build_redacted_text(code_points: Column, max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(
                    slice_code_points(code_points, max_ends[i], span.start), placeholder
                ),
            )

        suffix = slice_code_points(
            code_points, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    redacted = let(
        to_code_points(text),
        lambda code_points: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(code_points, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def detect_pii(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id`, the PII `spans` and the `redacted_text` for each row of `documents`.

    Null text is treated as empty and has no spans. Duplicate rows and rows with null ids are preserved, empty
    input returns no rows, and other columns are ignored.
    """
    spans_df = select_texts(documents).withColumn(
        "spans", find_pii_spans(F.col("text"), min_score)
    )
    return spans_df.select(
        "doc_id",
        "spans",
        redact_spans(F.col("text"), F.col("spans")).alias("redacted_text"),
    )


def redact_documents(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Redact PII in `text` and update `n_chars`, if present, preserving all rows and columns.

    Rows without PII, including those with null text, are left unchanged.
    """
    spans_col = unique_column_name(documents, "_spans")
    spans_df = documents.withColumn(
        spans_col, find_pii_spans(to_non_null_text(), min_score)
    )
    has_pii = F.size(spans_col) > 0
    redacted_df = spans_df.withColumn(
        "text",
        F.when(has_pii, redact_spans(to_non_null_text(), F.col(spans_col))).otherwise(
            F.col("text")
        ),
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars", F.when(has_pii, length).otherwise(F.col("n_chars"))
        )
    return redacted_df.drop(spans_col)
