"""Regex-based Spark SQL expressions for parsing CSV records and casting their fields.

Spark's CSV parser silently repairs bad quoting and supports only one null token. These expressions
detect malformed records, so that they can be quarantined without corrupting adjacent records.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from prepspark.functions.sql import double, text

# Tokens that pandas and common spreadsheets use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Only these tokens are parsed as booleans.
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_RECORD = rf"\A(?:(?:{_FIELD}),)*+\z"
_OPEN_RECORD = rf'\A(?:(?:{_FIELD}),)*+"[^"]*+(?:""[^"]*+)*+\z'
_NEXT_FIELD = rf"\G({_FIELD}),"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
# Arrow's regex engine never backtracks and doesn't support possessive quantifiers.
ARROW_NUMBER = _NUMBER.replace("*+", "*").replace("?+", "?").replace("++", "+")
_NEEDS_QUOTES = r'[",\r\n]'


def is_empty(line: str) -> str:
    return f"trim({line}) = ''"


def fields(line: str) -> str:
    """Split a record into unquoted fields. Null if a quoted field is unclosed or has text after its closing quote."""
    terminated = f"concat({line}, ',')"
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {terminated} RLIKE {text(_RECORD)}
            THEN transform(regexp_extract_all({terminated}, {text(_NEXT_FIELD)}, 1), f -> {unquoted})
    END"""


def has_unclosed_quote(line: str) -> str:
    """Check whether a record's first line ends inside a quoted field."""
    return f"""(contains({line}, '"') AND {line} RLIKE {text(_OPEN_RECORD)})"""


def completes_open_record(line: str) -> str:
    """Check a line that starts inside a quoted field: true if it ends the record, false if malformed, else null."""
    reopened = f"""concat('"', {line})"""
    return f"""IF(
        contains({line}, '"') AND NOT {has_unclosed_quote(reopened)},
        concat(trim(TRAILING char(13) FROM {reopened}), ',') RLIKE {text(_RECORD)},
        NULL
    )"""


def padded(values: str, width: str) -> str:
    """Right-pad an array of fields with empty strings to `width`. Longer arrays are not truncated."""
    return f"IF(size({values}) < {width}, concat({values}, array_repeat('', {width} - size({values}))), {values})"


def value(field: str) -> str:
    """Return the field, or null if it is a missing-value token."""
    return f"IF({field} IN ({', '.join(map(text, MISSING_TOKENS))}), NULL, {field})"


def typed(field: str, data_type: DataType) -> str:
    """Cast the field to `data_type`, returning null for invalid values.

    The patterns reject values that Spark's casts would accept, such as `1d`, `inf` and `yes`.
    """
    cast = f"try_cast({field} AS {data_type.simpleString()})"
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, IntegralType):
        return f"IF({field} RLIKE {text(_INTEGER)}, {cast}, NULL)"
    if isinstance(data_type, NumericType):
        return f"IF({field} RLIKE {text(_NUMBER)} AND abs({cast}) < double('Infinity'), {cast}, NULL)"
    if isinstance(data_type, BooleanType):
        return f"IF({field} IN ({', '.join(map(text, BOOLEAN_TOKENS))}), {cast}, NULL)"
    return cast


def inferred_type(field: str, max_invalid_ratio: float = 0.0) -> str:
    """Build an aggregate that infers a column's type. Missing values must already be null.

    A numeric column may contain up to `max_invalid_ratio` unparseable values. As in pandas, integer columns
    with nulls become doubles and boolean columns with nulls become strings.
    """
    int_count, numeric_count = (
        f"count({typed(field, data_type)})" for data_type in (LongType(), DoubleType())
    )
    return f"""CASE
        WHEN count({field}) - {numeric_count} <= {double(max_invalid_ratio)} * count({field})
            THEN IF({int_count} = {numeric_count} AND count({field}) = count(*), 'bigint', 'double')
        WHEN count({typed(field, BooleanType())}) = count(*) THEN 'boolean'
        ELSE 'string'
    END"""


def escape_field(field: str) -> str:
    """Escape a field for CSV output, quoting it if needed. Null becomes an empty string."""
    quoted_field = f"""concat('"', replace({field}, '"', '""'), '"')"""
    return f"coalesce(IF({field} RLIKE {text(_NEEDS_QUOTES)}, {quoted_field}, {field}), '')"


def record(values: str) -> str:
    """Join an array of fields into a CSV record. Per-field escaping is skipped unless a field needs quotes."""
    needs_quotes = f"array_join({values}, '') RLIKE {text(_NEEDS_QUOTES)}"
    return f"array_join(IF({needs_quotes}, transform({values}, f -> {escape_field('f')}), {values}), ',', '')"
