"""Parse CSV files delivered as table rows: ``file_id, feed, exported_at, body``.

Files are decoded, split and cast using column expressions, so parsing happens in the scan stage
and file contents are never shuffled or passed to Python.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nullif, sha2

from patronscope.functions.csv_text import decoded_sql, fields_sql, records_sql
from patronscope.functions.expressions import text_literal
from patronscope.functions.parsing import infer_type, parse_sql
from patronscope.operators.joins import lookup_join
from patronscope.sources.records import (
    MISSING_ID,
    REJECTED_RECORD,
    REJECTION_REASON,
    TOO_MANY_FIELDS,
    UNEXPECTED_HEADER,
)
from patronscope.sources.schemas import (
    ACCOUNT_ID,
    DEFAULT_ENCODING,
    ENCODINGS,
    FEED_SCHEMAS,
    HEADER_RENAMES,
    SOURCE_ORDER,
)
from patronscope.workspace import materialize

# Deduplication key: files that match on these columns are copies of the same export.
EXPORT_KEY = ("feed", "exported_at", "digest")

_ID_FIELD_SQL = "get(fields, id_place)"
_HAS_TOO_MANY_FIELDS_SQL = "size(fields) > width"
_REJECTION_REASON_SQL = (
    f"CASE WHEN NOT header_ok THEN '{UNEXPECTED_HEADER}' "
    f"WHEN {_HAS_TOO_MANY_FIELDS_SQL} THEN '{TOO_MANY_FIELDS}' END"
)


def filter_by_feed(files: DataFrame, feed: str) -> DataFrame:
    """Return the files that belong to the given feed."""
    return files.filter(f"feed = {text_literal(feed)}")


def with_digest(files: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of each file body, used to detect duplicate deliveries."""
    return files.withColumn("digest", sha2("body", 256))


def deduplicate_exports(files: DataFrame) -> DataFrame:
    """Return each distinct export key with its lowest ``file_id``. Requires a ``digest`` column."""
    return files.groupBy(*EXPORT_KEY).agg(F.min("file_id").alias("file_id"))


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with ``position``, ``record`` and ``fields``.

    Each row includes its file and header metadata. A file with no records produces one row with
    a null ``record``.
    """
    decode_cases = " ".join(
        f"WHEN {text_literal(feed)} THEN {decoded_sql('body', encoding)}"
        for feed, encoding in ENCODINGS.items()
    )
    text_sql = (
        f"CASE feed {decode_cases} ELSE {decoded_sql('body', DEFAULT_ENCODING)} END"
    )
    lines = files.selectExpr("* EXCEPT (body)", f"{records_sql(text_sql)} AS lines")
    records = _with_header(lines).selectExpr(
        "* EXCEPT (lines)",
        "posexplode_outer(slice(lines, 2, size(lines))) AS (position, record)",
    )
    return records.selectExpr("*", f"{fields_sql('record')} AS fields")


def _with_header(files: DataFrame) -> DataFrame:
    """Parse the header from the first of ``lines``, once per file rather than once per record.

    ``header`` holds the normalised column names and ``width`` their count. ``header_ok`` is true
    if they match the feed schema in any order. ``places`` holds the header index of each feed
    column and ``id_place`` the index of the account ID, with -1 for a missing column.
    """
    header_sql = f"translate(coalesce(get(lines, 0), ''), '{ascii_uppercase}.', '{ascii_lowercase}_')"
    rename_cases = " ".join(
        f"WHEN '{header}' THEN '{name}'" for header, name in HEADER_RENAMES.items()
    )
    schema_cases = " ".join(
        f"WHEN '{feed}' THEN array({', '.join(map(text_literal, FEED_SCHEMAS[feed]))})"
        for feed in FEED_SCHEMAS
    )
    return files.selectExpr(
        "*",
        f"transform({fields_sql(header_sql)}, name -> CASE name {rename_cases} ELSE name END) AS header",
        "size(header) AS width",
        f"transform(CASE feed {schema_cases} END, name -> int(array_position(header, name)) - 1) places",
        f"int(array_position(header, '{ACCOUNT_ID}')) - 1 AS id_place",
        "coalesce(size(places) = width AND array_min(places) >= 0, false) AS header_ok",
    )


def _feed_field_exprs(feed: str) -> dict[str, str]:
    """Map each feed column to the SQL expression that extracts its raw value from a record."""
    return {
        name: f"get(fields, get(places, {index}))"
        for index, name in enumerate(FEED_SCHEMAS[feed])
    }


def _is_missing_sql(field_expr: str) -> str:
    return f"{parse_sql(field_expr, 'string')} IS NULL"


def read_feed(files: DataFrame, feed: str, require_id: bool = False) -> DataFrame:
    """Parse one feed into typed records with ``file_id`` and ``exported_at``.

    Columns are resolved by header name. A record is rejected if it has too many fields, if its
    file's header does not match the feed schema or, with ``require_id``, if it has no account ID.
    Short records are padded with nulls, and values that cannot be cast become null. See
    :mod:`patronscope.sources.records` for the output schema.
    """
    return _select_feed_records(_parse_typed_records(files, [feed], require_id), feed)


def read_feeds(
    files: DataFrame, feeds: Sequence[str], require_id: bool = False
) -> dict[str, DataFrame]:
    """Like :func:`read_feed`, but parse several feeds into a scratch table in a single pass."""
    parsed = materialize(
        _parse_typed_records(files, feeds, require_id), "records", partition_by=["feed"]
    )
    return {
        feed: _select_feed_records(filter_by_feed(parsed, feed), feed) for feed in feeds
    }


def _parse_typed_records(
    files: DataFrame, feeds: Sequence[str], require_id: bool
) -> DataFrame:
    """Parse records into ``<type>_<n>`` columns, shared by feeds with the same type at index n."""
    rejection_sql = _REJECTION_REASON_SQL
    if require_id:
        missing_id_sql = f"IF({_is_missing_sql(_ID_FIELD_SQL)}, '{MISSING_ID}', NULL)"
        rejection_sql = f"coalesce({rejection_sql}, {missing_id_sql})"
    raw_exprs, feeds_by_column = {}, defaultdict(list)
    for feed in feeds:
        for index, (name, field_expr) in enumerate(_feed_field_exprs(feed).items()):
            raw_exprs[index] = f"{field_expr} AS text_{index}"
            feeds_by_column[FEED_SCHEMAS[feed][name], index].append(text_literal(feed))
    typed_exprs = (
        f"IF(feed IN ({', '.join(feed_literals)}), {parse_sql(f'text_{n}', dtype)}, NULL) AS {dtype}_{n}"
        for (dtype, n), feed_literals in feeds_by_column.items()
    )
    return (
        split_records(files.filter(col("feed").isin(*feeds)))
        .filter("record IS NOT NULL")
        .selectExpr("*", f"{rejection_sql} AS {REJECTION_REASON}", *raw_exprs.values())
        .selectExpr(
            "file_id",
            "exported_at",
            *typed_exprs,
            f"struct(file_id, position) AS {SOURCE_ORDER}",
            REJECTION_REASON,
            f"IF({REJECTION_REASON} IS NULL, NULL, record) AS {REJECTED_RECORD}",
            "feed",
        )
    )


def _select_feed_records(parsed: DataFrame, feed: str) -> DataFrame:
    alias_exprs = (
        f"{dtype}_{index} AS {name}"
        for index, (name, dtype) in enumerate(FEED_SCHEMAS[feed].items())
    )
    return parsed.selectExpr(
        "file_id",
        "exported_at",
        *alias_exprs,
        SOURCE_ORDER,
        REJECTION_REASON,
        REJECTED_RECORD,
    )


def get_rejected_records(files: DataFrame) -> DataFrame:
    """Return the rejected records across all feeds, each with its rejection ``reason``."""
    records = split_records(files).withColumn("reason", expr(_REJECTION_REASON_SQL))
    return records.select("file_id", "feed", "position", "reason", "record").dropna(
        subset="reason"
    )


def count_defects(files: DataFrame) -> DataFrame:
    """Return one row per file with its export key, ``header_ok``, and record and defect counts."""
    is_accepted = f"record IS NOT NULL AND NOT {_HAS_TOO_MANY_FIELDS_SQL}"
    # With count_if, codegen would put all conditions in a single method too large to compile.
    invalid_counts = (
        f"sum(IF({condition}, 1, 0))" for condition in _invalid_value_conditions()
    )
    counts = {
        "n_records": "count(record)",
        "n_rejected": f"count_if({_HAS_TOO_MANY_FIELDS_SQL})",
        "n_short": "count_if(record IS NOT NULL AND size(fields) < width)",
        "n_unfit_values": " + ".join(invalid_counts),
        "n_missing_ids": f"count_if({is_accepted} AND {_is_missing_sql(_ID_FIELD_SQL)})",
    }
    per_file = split_records(with_digest(files)).groupBy(
        "file_id", *EXPORT_KEY, "header_ok"
    )
    return per_file.agg(*(expr(f"{sql} AS {name}") for name, sql in counts.items()))


def _invalid_value_conditions() -> Iterator[str]:
    """Yield a predicate per non-string feed column that detects failed casts in accepted records."""
    for feed, schema in FEED_SCHEMAS.items():
        for name, field_expr in _feed_field_exprs(feed).items():
            if schema[name] != "string":
                is_invalid = f"{parse_sql(field_expr, schema[name])} IS NULL AND NOT {_is_missing_sql(field_expr)}"
                yield f"CASE WHEN feed = '{feed}' AND NOT {_HAS_TOO_MANY_FIELDS_SQL} THEN {is_invalid} END"


def mark_resent(files: DataFrame) -> DataFrame:
    """Add ``resent_of``: the original file's ID for duplicates, else null. Requires ``digest``."""
    originals = deduplicate_exports(files).withColumnRenamed("file_id", "resent_of")
    joined = lookup_join(files, originals, EXPORT_KEY)
    return joined.withColumn("resent_of", nullif("resent_of", "file_id"))


def infer_feed_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count present and missing values per feed and header field.

    Fails if a file has duplicate column names after normalisation.
    """
    validated_header_sql = """
        IF(position > 0 OR size(array_distinct(header)) = width, header, raise_error(concat(
            'several headers of file ', file_id, ' get the same name: ', array_join(header, ','))))
    """
    field_values = (
        split_records(files)
        .selectExpr(
            "feed",
            f"IF({_HAS_TOO_MANY_FIELDS_SQL}, NULL, fields) AS fields",
            f"posexplode({validated_header_sql}) AS (index, column_name)",
        )
        .selectExpr("*", "index + 1 AS position", "get(fields, index) AS value")
    )
    return field_values.groupBy("feed", "position", "column_name").agg(
        infer_type("value").alias("inferred_type"),
        expr(f"count({parse_sql('value', 'string')}) AS n_present"),
        expr("count(fields) - n_present AS n_missing"),
    )
