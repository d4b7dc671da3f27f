import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from patronscope.llm.queries import shard_assignments
from patronscope.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    compute_shard_id,
    write_shards,
)
from tests.comparing import physical_plan
from tests.llm.documents import collect_by_id

N_DOCS = 40_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(N_DOCS).toDF("doc_id")


def count_shard_moves(ids_df, old_layout, new_layout) -> dict[tuple[int, int], int]:
    assignments_df = ids_df.select(
        compute_shard_id(old_layout).alias("old"),
        compute_shard_id(new_layout).alias("new"),
    )
    moves_df = assignments_df.filter("old <> new").groupBy("old", "new").count()
    return {(old, new): n for old, new, n in moves_df.collect()}


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(ids):
    layout = [
        Shard(0, "north", "a", 1),
        Shard(1, "north", "a", 4),
        Shard(2, "north", "b", 2),
        Shard(7, "south", "a", 3),
        Shard(9, "south", "b", 0),
    ]
    sizes = dict(ids.groupBy(compute_shard_id(layout).alias("shard")).count().collect())
    assert sizes == pytest.approx({0: 4000, 1: 16000, 2: 8000, 7: 12000}, rel=0.05)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(ids):
    move_counts = count_shard_moves(
        ids, build_uniform_layout(8), build_uniform_layout(9)
    )
    assert {new for _, new in move_counts} == {8}
    assert sum(move_counts.values()) == pytest.approx(N_DOCS / 9, rel=0.05)


def test_rebalancing_is_limited_to_reweighted_subtrees(ids):
    layout = build_uniform_layout(8)
    reweighted_layout = [
        replace(layout[0], weight=1.5),
        replace(layout[1], weight=0.5),
        *layout[2:],
    ]
    assert count_shard_moves(ids, layout, reweighted_layout).keys() == {(1, 0)}
    for old, new in count_shard_moves(
        ids, layout, [replace(layout[0], weight=3), *layout[1:]]
    ):
        assert new == 0 or new < 2 <= old or new < 4 <= old


def test_slots_are_contiguous_and_independent_of_partitioning(ids, settings):
    assignments_df = assign_shards(ids, build_uniform_layout(8))
    rows = sorted(assignments_df.collect())
    assert_contiguous_slots(rows)
    assert "SinglePartition" not in physical_plan(assignments_df)
    with settings({"spark.sql.shuffle.partitions": 3}):
        assert (
            sorted(
                assign_shards(
                    ids.repartition(5), build_uniform_layout(8)[::-1]
                ).collect()
            )
            == rows
        )


def test_assigns_slot_to_every_edge_case_row(odd_docs, no_docs):
    assignments_df = assign_shards(
        odd_docs.withColumnRenamed("row", "Slot"), build_uniform_layout(3)
    )
    rows = assignments_df.drop("text").collect()
    assert_contiguous_slots(rows)
    assert len(rows) == odd_docs.count() and {row.key for row in rows} == {"mine"}
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert assign_shards(no_docs, build_uniform_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "a", 0)], build_uniform_layout(1) * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        compute_shard_id(layout)


def test_output_is_partitioned_by_shard(spark, ids, tmp_path):
    write_shards(ids, build_uniform_layout(3), str(tmp_path / "out"))
    assert len([*tmp_path.glob("out/shard=*")]) == 3
    assert spark.read.parquet(str(tmp_path / "out")).count() == N_DOCS


def test_corpus_shard_assignments(spark, medium_dir, corpus):
    assignments = collect_by_id(shard_assignments(spark, medium_dir))
    assert_contiguous_slots(assignments.values())
    assert Counter(row.shard for row in assignments.values()).keys() == set(range(8))
    for doc_id, doc in corpus.items():
        content, row = doc["text"].encode(), assignments[doc_id]
        assert row[:4] == (doc_id, len(content) + 1, zlib.crc32(content), "key")
        assert row.grown_shard in (row.shard, 8)
