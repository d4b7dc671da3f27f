"""Non-null flag and ratio expressions for use as model features."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, try_divide, when

from patronscope.functions.expressions import ColumnOrName, as_column

_YES_CASE_VARIANTS = ["".join(letters) for letters in product("yY", "eE", "sS")]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def presence_flag(column: ColumnOrName) -> Column:
    """Return 1 for any non-null value, including blank strings and 0."""
    return isnotnull(as_column(column)).cast("int")


def yes_flag(column: ColumnOrName) -> Column:
    """Return 1 for ``yes``, ignoring case. Padded and abbreviated values do not match."""
    return flag(as_column(column).isin(_YES_CASE_VARIANTS))


def match_flag(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 1 if both values are non-null and equal."""
    return flag(as_column(left) == as_column(right))


def threshold_flag(column: ColumnOrName, threshold: float = 0) -> Column:
    """Return 1 if the value exceeds ``threshold``."""
    return flag(as_column(column) > threshold)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if either operand is null or the denominator is 0."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def first_non_null(*columns: ColumnOrName) -> Column:
    """Return the first non-null value, in argument order."""
    return coalesce(*map(as_column, columns))
