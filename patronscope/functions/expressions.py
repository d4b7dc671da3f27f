"""Helpers for building expressions.

Operators that touch dozens of columns build their expressions as SQL strings. A string needs one
JVM call, whereas the equivalent ``Column`` tree needs dozens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def hash_sql(name: str) -> str:
    """Return SQL for a null-preserving 64-bit hash of a column."""
    return f"IF({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))"


def as_column(column: ColumnOrName) -> Column:
    """Convert an exact column name to a ``Column``, or return a ``Column`` unchanged."""
    return expr(quote(column)) if isinstance(column, str) else column


def round_to_bits(column: ColumnOrName, bits: int) -> Column:
    """Round a double to ``bits`` significant bits, preserving order (Dekker, 1971)."""
    value = as_column(column)
    scaled = value * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - value)
