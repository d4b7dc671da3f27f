"""Lenient parsing of raw strings: invalid values become null instead of failing the job.

Spark's casts are too permissive (``4F``, ``NaN``, ``y``, a bare year as a date), so each one is
guarded by a regex. Results are independent of the session time zone and ANSI mode. Functions take
a column name; those ending in ``_sql`` take and return SQL, for use inside larger expressions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from patronscope.functions.expressions import quote, text_literal

# CSV field values that are treated as null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_ZIP = r"\p{Nd}{5}"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_US_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_LOOSE_ISO_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?\z"
)
_LOOSE_US_DATE = r"\A(\d\d?)/(\d\d?)/(\d{4})\b"
_ZERO_FRACTION = r"\.0+ *\z"


def _matches_sql(text: str, pattern: str) -> str:
    return f"{text} RLIKE {text_literal(pattern)}"


def _cast_if_matches(pattern: str, type_name: str, text: str) -> str:
    return f"IF({_matches_sql(text, pattern)}, try_cast({text} AS {type_name}), NULL)"


def _parse_number_sql(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    # Fast path: skip the regex for single digits, which covers most seats, levels and flags.
    return f"""
        CASE WHEN octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'
             THEN double(try_cast({text} AS INT))
             WHEN {_matches_sql(text, _NUMBER)} AND abs({number}) < double('inf') THEN {number} END"""


def _parse_timestamp_sql(
    text: str, iso_pattern: str = _ISO_TIMESTAMP, us_pattern: str = _US_DATE
) -> str:
    iso_text = f"regexp_replace({text}, {text_literal(us_pattern)}, '$3-$1-$2')"
    return _cast_if_matches(iso_pattern, "timestamp_ntz", iso_text)


def _parse_string_sql(text: str) -> str:
    return (
        f"IF({text} IN ({', '.join(map(text_literal, MISSING_TOKENS))}), NULL, {text})"
    )


_PARSERS: dict[str, Callable[[str], str]] = {
    "string": _parse_string_sql,
    "int": partial(_cast_if_matches, _INTEGER, "int"),
    "bigint": partial(_cast_if_matches, _INTEGER, "bigint"),
    "double": _parse_number_sql,
    "boolean": partial(_cast_if_matches, _BOOLEAN, "boolean"),
    "timestamp_ntz": _parse_timestamp_sql,
}


def parse_sql(text: str, type_name: str) -> str:
    """Return SQL that parses a string as the given Spark type, or null if missing or invalid.

    Numbers must be finite and ASCII, with an optional sign and surrounding spaces; integers have
    no decimal point or exponent. Booleans are ``true`` or ``false``, ignoring case. Timestamps
    have no time zone and use ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy``.
    """
    if type_name not in _PARSERS:
        raise ValueError(
            f"cannot parse text as {type_name}; choose from {', '.join(_PARSERS)}"
        )
    return _PARSERS[type_name](text)


def parse_lenient_sql(text: str, type_name: str) -> str:
    """Like :func:`parse_sql`, but also accept formats exported by spreadsheets and DataFrames.

    These are ``7.0`` for integers, and ``3/1/2005 9:30`` or ``2005-03-01T09:30:00.5`` for
    timestamps.
    """
    if type_name == "timestamp_ntz":
        return _parse_timestamp_sql(text, _LOOSE_ISO_TIMESTAMP, _LOOSE_US_DATE)
    if type_name in ("int", "bigint"):
        text = f"regexp_replace({text}, {text_literal(_ZERO_FRACTION)}, '')"
    return parse_sql(text, type_name)


def parse_as(column: str, type_name: str) -> Column:
    """Parse a string column as the given type using :func:`parse_sql`."""
    return expr(parse_sql(quote(column), type_name))


def to_number(column: str) -> Column:
    """Parse a string column as a finite double."""
    return parse_as(column, "double")


def clean_zip(column: str) -> Column:
    """Extract the first five consecutive Unicode digits found anywhere in the value."""
    return expr(f"regexp_substr(CAST({quote(column)} AS STRING), {text_literal(_ZIP)})")


def season_start_year(column: str) -> Column:
    """Parse the first four characters of a season label such as ``2013-2014`` as an integer."""
    prefix = f"substring({quote(column)}, 1, 4)"
    year = f"try_cast({prefix} AS INT)"
    # Fast path: skip the regex for labels that start with four digits, as nearly all do.
    is_four_digits = f"{prefix} >= '1000' AND {prefix} <= '9999' AND {year} >= 1000"
    return expr(
        f"IF({is_four_digits} OR {_matches_sql(prefix, _INTEGER)}, {year}, NULL)"
    )


# Bit flag for each inferable type, ordered narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "string": 8}


def infer_type(column: str) -> Column:
    """Return an aggregate that names the narrowest type fitting every value of a string column.

    Defaults to ``double`` if all values are missing.
    """
    when_clauses = " ".join(
        f"WHEN {parse_sql(quote(column), name)} IS NOT NULL THEN {bit}"
        for name, bit in _TYPE_BITS.items()
    )
    # Fast path: most strings start with a letter and are too long for a boolean or missing token.
    is_string = f"{quote(column)} >= 'A' AND octet_length({quote(column)}) > 5"
    type_bit = f"CASE WHEN {is_string} THEN {_TYPE_BITS['string']} {when_clauses} END"
    type_mask = expr(f"coalesce(bit_or({type_bit}), {_TYPE_BITS['double']})")
    return (
        when(type_mask == _TYPE_BITS["bigint"], "bigint")
        .when(type_mask <= _TYPE_BITS["bigint"] + _TYPE_BITS["double"], "double")
        .when(type_mask == _TYPE_BITS["boolean"], "boolean")
        .otherwise("string")
    )
