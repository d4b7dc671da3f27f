import hypothesis
import pyarrow.parquet as pq
import pytest

from tests.llm.documents import make_edge_case_rows, table, with_conflicting_columns

# Disable timing checks: these property tests verify results and must not depend on machine load.
hypothesis.settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def corpus(medium_dir):
    """Return the documents of the medium dataset, keyed by ``doc_id``."""
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
