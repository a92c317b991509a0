"""Expressions that split CSV text into records and fields and parse fields as typed values.

Fields are comma-delimited and records end in LF or CRLF. Empty and space-only lines are skipped. A field that
starts with a quote may contain commas and line breaks, and escapes quotes by doubling them. All other quotes, and
all backslashes, are literal. Nothing is trimmed.

The functions take and return SQL strings. The patterns use possessive quantifiers, so they never backtrack and can
handle fields of any length.
"""

from collections.abc import Iterable

# Common missing-value tokens in CSV exports, in addition to the empty field.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Inferred value types are bit flags, so ``bit_or`` can aggregate them per column.
INTEGER, FRACTION, BOOLEAN, TEXT = 1, 2, 4, 8

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_RECORD_PATTERN = rf'(?! *+(?:\r?\n|\z))(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}(?:"|\z)|"|\r(?!\n))++'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:infinity|inf)) *+\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
# Possible first characters of a number or boolean. Checking these lets most text values skip regex matching.
_NON_TEXT_START_CHARS = "0123456789+-. iItTfF"


def records(text: str) -> str:
    """Split CSV text into an array of records, without line terminators."""
    return f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0)"


def first_record(text: str) -> str:
    """Extract the first record from CSV text, or null if there is none."""
    return f"regexp_substr({text}, r'{_RECORD_PATTERN}')"


def has_unclosed_quote(record: str) -> str:
    """Check for an unclosed quote by testing whether an appended line is parsed as part of the same record."""
    with_extra_line = rf"concat({record}, ',\nx')"
    return f"coalesce(size({records(with_extra_line)}) = 1, false)"


def fields(record: str) -> str:
    """Split a record into an array of fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), r'{_FIELD_PATTERN}', 1)"
    content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""if(ascii(field) = ascii('"'), concat(replace({content}, '""', '"'), {suffix}), field)"""
    return f"""if(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ',', -1))"""


def is_gap(text: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """Check whether a field is null, empty or an exact match for a missing-value token."""
    token_literals = ", ".join(
        f"string(X'{token.encode().hex()}')" for token in ("", *tokens)
    )
    return f"coalesce({text} IN ({token_literals}), true)"


def infer_value_type(text: str) -> str:
    """Infer a value's narrowest type: ``INTEGER`` (within 64 bits), ``FRACTION``, ``BOOLEAN`` or ``TEXT``.

    Uses regexes because casts are too permissive: they accept 'Y' as a boolean and '5D' as a number.
    """
    return f"""CASE
        WHEN NOT contains('{_NON_TEXT_START_CHARS}', left({text}, 1)) THEN {TEXT}
        WHEN {text} RLIKE r'{_INTEGER_PATTERN}' AND (octet_length({text}) < 19 OR try_cast({text} AS bigint) IS NOT NULL)
            THEN {INTEGER}
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {FRACTION}
        WHEN {text} RLIKE r'{_BOOLEAN_PATTERN}' THEN {BOOLEAN}
        ELSE {TEXT} END"""


def infer_column_type(type_flags: int) -> str:
    """Return the first of bigint, double, boolean and string that fits all observed types, or double if none."""
    if type_flags == INTEGER:
        return "bigint"
    if type_flags <= INTEGER | FRACTION:
        return "double"
    return "boolean" if type_flags == BOOLEAN else "string"


def cast_value(text: str, data_type: str) -> str:
    """Cast a value to bigint, double, boolean or string, with null for invalid values."""
    patterns = {
        "bigint": _INTEGER_PATTERN,
        "double": _NUMBER_PATTERN,
        "boolean": _BOOLEAN_PATTERN,
    }
    if data_type == "string":
        return text
    if data_type not in patterns:
        raise ValueError(
            f"A CSV column is bigint, double, boolean or string, not {data_type!r}"
        )
    return f"if({text} RLIKE r'{patterns[data_type]}', try_cast({text} AS {data_type}), NULL)"
