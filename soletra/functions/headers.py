"""CSV header normalization. Runs on plain Python strings, once per file."""

import re
import unicodedata


def normalize_header(raw_name: str) -> str:
    """A lower-case ASCII name, so that `Taxa Alfabetização (%)` becomes `taxa_alfabetizacao`."""
    ascii_name = "".join(filter(str.isascii, unicodedata.normalize("NFKD", raw_name)))
    return "_".join(re.findall("[a-z0-9]+", ascii_name.lower())) or "column"
