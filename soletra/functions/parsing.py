"""SQL expressions for parsing raw values. Unparseable values become null instead of failing the job."""

from collections.abc import Iterable

ID_WIDTH = 7
# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Missing-value markers that spreadsheets and statistics tools write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
# Fast path: nearly every value matches this pattern, and a match needs no trimming and cannot overflow.
_PLAIN_DECIMAL_PATTERN = r"^\d{1,15}+\.\d*+\z"
_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def identifier(name: str) -> str:
    """Quote an arbitrary column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def padded_id(text: str) -> str:
    """Left-pad a municipality id with zeros. Longer ids are not truncated, as they could collide with another id."""
    return f"lpad({trim_whitespace(text)}, greatest({ID_WIDTH}, length({trim_whitespace(text)})), '0')"


def upper_code(text: str) -> str:
    """Trim and uppercase a state code."""
    return f"upper({trim_whitespace(text)})"


def number(text: str) -> str:
    """Parse a decimal string as a finite double. A plain cast would also accept `1.5d`, `inf` and `nan`."""
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN try_cast({text} AS DOUBLE)
        WHEN {trim_whitespace(text)} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('inf') THEN {value}
    END"""


def whole_number(text: str) -> str:
    """Parse a whole number as a 32-bit integer, e.g. `2023.0` becomes 2023 and `2023.5` becomes null."""
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    return f"CASE WHEN {trim_whitespace(text)} RLIKE r'{_DECIMAL_PATTERN}' AND {value} % 1 = 0 THEN try_cast({value} AS INT) END"


def instant(text: str) -> str:
    """Parse an ISO-8601 timestamp. Values without an offset are read as UTC, regardless of the session time zone."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'{_DATETIME_PATTERN}\z' THEN concat({text}, 'Z')
    END AS TIMESTAMP_LTZ)"""


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def flag(text: str) -> str:
    """Parse a boolean string as exported by SQL engines or Python."""
    return f"CASE WHEN {text} IN ('true', 'True') THEN true WHEN {text} IN ('false', 'False') THEN false END"


def null_if_marker(text: str) -> str:
    """Replace a CSV value with null if it exactly matches a missing-value marker."""
    return f"IF({text} IN ({to_sql_literals(MISSING_MARKERS)}), NULL, {text})"


def null_if_nan(value: str) -> str:
    """Replace NaN with null. Spark otherwise sorts NaN above every number and propagates it through averages."""
    return f"nanvl({value}, NULL)"
