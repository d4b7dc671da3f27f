import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from patronscope.llm.batches import WordCache, iter_text_slices
from patronscope.llm.frames import hash_sample, join_group_summary


@given(st.lists(st.text(max_size=30)), st.integers(1, 50))
def test_slices_preserve_texts_and_respect_max_bytes(texts, max_bytes):
    parts = [
        part.to_pylist()
        for part in iter_text_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(parts, []) == texts
    assert all(
        len(part) == 1 or len("".join(part).encode()) <= max_bytes for part in parts
    )


def test_word_cache_computes_each_word_once_until_full():
    def to_upper(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    for max_bytes, expected in ((1000, "abcd"), (1, "abbcadca")):
        cache_misses, cache = [], WordCache(to_upper, max_bytes)
        for words in ("ab", "bca", "dc", "a"):
            assert cache(pa.array([*words])).to_pylist() == [*words.upper()]
        assert "".join(cache_misses) == expected


def test_join_spreads_hot_key_across_partitions(spark, as_if_huge, settings):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS team")
    with settings({"spark.sql.adaptive.enabled": "false"}):
        joined = join_group_summary(df, df.groupBy("team").count(), ["team"], "count")
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("count"))
            .collect()
        )
    assert sum(total for *_, total in partition_stats) == 20_000**2 + 40_000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 15_000


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_sample(n_partitions: int) -> list:
        return sorted(
            hash_sample(spark.range(0, 50_000, 1, n_partitions), "id", 100).collect()
        )

    expected = spark.range(50_000).orderBy(xxhash64("id")).take(100)
    assert collect_sample(1) == collect_sample(7) == sorted(expected)
