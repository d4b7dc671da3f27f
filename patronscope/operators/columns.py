"""Column selection, renaming and ordering. Names are treated literally, including dots."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from patronscope.functions.expressions import quote

TEXT = (StringType,)
NUMERIC = (NumericType,)
FLOATING = (FloatType, DoubleType)
BOOLEAN = (BooleanType,)
TEMPORAL = (TimestampType, TimestampNTZType, DateType)


def find_columns(
    df: DataFrame,
    *,
    names: Collection[str] | None = None,
    prefix: str | tuple[str, ...] = "",
    types: tuple[type[DataType], ...] = (DataType,),
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns that match all given filters, in schema order.

    Entries in ``names`` that are not in the schema are ignored.
    """
    return [
        field.name
        for field in df.schema
        if (names is None or field.name in names)
        and field.name.startswith(prefix)
        and isinstance(field.dataType, types)
        and field.name not in exclude
    ]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quote, names))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    if not expressions:
        return df
    projection = {name: quote(name) for name in df.columns}
    projection |= {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    return df.selectExpr(*projection.values())


def normalized_names(
    headers: Sequence[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Lowercase headers, replace ``.`` with ``_``, then apply ``renames``. Raise on duplicates."""
    normalized = (header.lower().replace(".", "_") for header in headers)
    names = [(renames or {}).get(name, name) for name in normalized]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several headers get the same name: {', '.join(duplicates)}")
    return names


def normalize_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename all columns using :func:`normalized_names`."""
    return df.toDF(*normalized_names(df.columns, renames))


def prefix_columns(df: DataFrame, prefix: str, keys: Mapping[str, str]) -> DataFrame:
    """Rename key columns using the ``keys`` mapping and prefix all other columns."""
    return df.toDF(*(keys.get(name, prefix + name) for name in df.columns))


def booleans_to_int(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Convert boolean columns to 1 for true and 0 for false or null."""
    columns = find_columns(df, types=BOOLEAN, exclude=exclude)
    return with_expressions(df, {name: f"IF({quote(name)}, 1, 0)" for name in columns})


def select_model_columns(
    df: DataFrame, key: str, label: str = "label", training: bool = True
) -> DataFrame:
    """Order the columns as key, label, features. The label is included only for training."""
    leading_columns = [key, label] if training and label in df.columns else [key]
    return select_columns(df, leading_columns + find_columns(df, exclude=(key, label)))
