"""Helpers for building small document DataFrames in tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "document version key row range draw content digest ids edge leads kept score spans whole"
    " match span node bucket block count n_tokens n_docs budget domain_of first_slot _salt a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts`` with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def prose(seed: int, n_words: int = 60) -> str:
    """Generate reproducible random text from common English words."""
    words = (
        "the river people morning garden would little between water country music history small"
        " evening window because children travel and of to in with a story winter market letter"
        " open follow bright under mountain question answer village teacher paper night was were"
    ).split()
    return " ".join(random.Random(seed).choices(words, k=n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty, blank and very long texts, and duplicate rows and ids.
    """
    return [
        (1, prose(1), "en", "src0"),
        (1, prose(1), "en", "src0"),
        (2, prose(2), None, None),
        (2, prose(3), "de", "src12"),
        (3, None, "en", "src0"),
        (4, "", "fr", "src1"),
        (5, " \n\t ", None, "src1"),
        (6, prose(6, 150_000), "en", "src0"),
        (None, prose(7), "en", None),
        (None, None, None, None),
        (-(2**63), "x" * 100_000, "es", "elsewhere"),
        (2**63 - 1, "\x00 😀 é", "en", "src0"),
    ]


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
