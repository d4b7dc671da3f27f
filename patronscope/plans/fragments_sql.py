"""DuckDB SQL fragments shared by the reference queries."""


def year(column: str = "season") -> str:
    """Return an expression that parses the start year from a season label."""
    prefix = f"substr({column}, 1, 4)"
    return f"CASE WHEN regexp_full_match({prefix}, ' *[+-]?[0-9]+ *') THEN trim({prefix})::INT END"


def zip_code(column: str) -> str:
    """Return an expression that extracts the first five consecutive digits."""
    return rf"nullif(regexp_extract({column}, '\p{{Nd}}{{5}}'), '')"


def number(column: str) -> str:
    """Return an expression that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({column}) AS DOUBLE)"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def flag(condition: str) -> str:
    """Return an expression that is 1 if the condition is true and 0 otherwise."""
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a division expression that yields 0 for a zero denominator or a null operand."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def history_subquery(table: str) -> str:
    """Return a subquery that adds the season year ``y`` and keeps null or pre-2014 years."""
    return f"(SELECT * FROM (SELECT *, {year()} AS y FROM {table}) WHERE y IS NULL OR y < 2014)"


def account_years_subquery(table: str) -> str:
    """Return a subquery of distinct pairs of non-null account ID and non-null season year ``y``."""
    return f"""(SELECT DISTINCT * FROM (SELECT account_id, {year()} AS y FROM {table})
                WHERE account_id IS NOT NULL AND y IS NOT NULL)"""


def null_safe_equals(
    left: str, right: str, columns=("season", "set_no", "location")
) -> str:
    """Return a null-safe equality join condition on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def value_counts_sql(
    table: str, columns, value: str = "coalesce({}, 'unknown')"
) -> str:
    """Return a query counting values in ``columns`` as ``column_name, value, n_rows, frequency``."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {value.format(name)} AS value, count(*) AS n_rows,
                   count(*) / (SELECT count(*) FROM {table}) AS frequency
            FROM {table} GROUP BY 2"""
        for name in columns
    )


def frequency_encode_sql(
    table: str, select_exprs, categorical_columns, fitted_on: str | None = None
) -> str:
    """Return a query that selects ``select_exprs`` and frequency-encodes ``categorical_columns``."""
    frequency_exprs = [
        f"coalesce(m_{name}.frequency, 0) AS {name}_freq"
        for name in categorical_columns
    ]
    joins = " ".join(
        f"LEFT JOIN ({value_counts_sql(fitted_on or table, [name])}) m_{name} ON m_{name}.value = t.{name}"
        for name in categorical_columns
    )
    return (
        f"SELECT {', '.join([*select_exprs, *frequency_exprs])} FROM {table} t {joins}"
    )


def coalesce_to_zero(columns) -> list[str]:
    """Return one expression per column that replaces null with 0."""
    return [f"coalesce({name}, 0) AS {name}" for name in columns]


DONATION_DATE = "coalesce(strftime(first_donated, '%Y-%m-%d %H:%M:%S'), '0')"
PRIMARY_ZIP = (
    f"coalesce({zip_code('shipping_zip_code')}, {zip_code('billing_zip_code')})"
)
