import zlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberlake.llm.queries import shard_assignments
from emberlake.llm.sharding import (
    ShardMap,
    ShardMapStore,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import sort_rows, get_physical_plan, read_rows, rows_of


def compute_shard_sizes(shard_map: ShardMap, slot_bytes: list[int]) -> list[int]:
    sizes = [0] * shard_map.shards
    for shard, size in zip(shard_map.owners, slot_bytes):
        sizes[shard] += size
    return sizes


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, i) for shard in sorted(counts) for i in range(counts[shard])
    ]


def test_sample_shards_are_balanced_and_contiguous_without_python_udfs(
    spark, sample_dir
):
    result = shard_assignments(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(24)]
    assert max(sizes) < 1.001 * min(sizes)


@given(
    st.lists(st.integers(0, 1000), min_size=8, max_size=60),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_rebalanced_shard_sizes_differ_by_at_most_one_slot(
    slot_bytes, initial_shards, target_shards
):
    rebalanced = ShardMap.initial(initial_shards, len(slot_bytes)).rebalanced(
        slot_bytes, target_shards, tolerance=0
    )
    sizes = compute_shard_sizes(rebalanced, slot_bytes)
    assert len(sizes) == target_shards and max(sizes) - min(sizes) <= max(slot_bytes)
    assert rebalanced.rebalanced(slot_bytes, tolerance=0) is rebalanced


def test_adding_shard_causes_near_minimal_data_movement():
    rng = Random(1)
    slot_bytes = [rng.randint(500, 1500) for _ in range(4096)]
    balanced = ShardMap.initial(24).rebalanced(slot_bytes)
    expanded = balanced.rebalanced(slot_bytes, 25, tolerance=0.01)
    assert (
        sum(slot_bytes[slot] for slot in expanded.moved_slots(balanced))
        < 1.2 * sum(slot_bytes) / 25
    )


def test_resharding_preserves_map_versions_and_virtual_slots(spark, tmp_path):
    rng = Random(2)
    store = ShardMapStore(spark, str(tmp_path / "map"))
    docs = table(spark, [(n, random_text(rng, rng.randint(1, 80))) for n in range(300)])
    initial_rows = {
        row.doc_id: row for row in shard_documents(docs, store, 4, slots=64).collect()
    }
    resharded_df = shard_documents(docs, store, 5)
    assert store.versions() == [1, 2, 3]
    moved_slots = store.load(3).moved_slots(store.load(2))
    for row in resharded_df.collect():
        assert row.virtual_slot == initial_rows[row.doc_id].virtual_slot
        assert (row.shard != initial_rows[row.doc_id].shard) == (
            row.virtual_slot in moved_slots
        )
    with pytest.raises(FileExistsError):
        store.save(store.load(3))

    write_shards(resharded_df, str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard", "position")
    assert rows_of(spark.read.parquet(str(tmp_path / "shards")), *columns) == rows_of(
        resharded_df, *columns
    )


@pytest.mark.parametrize(
    "given_rows", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_assigns_shard_and_position_to_every_row(spark, tmp_path, given_rows):
    docs = with_clashing_columns(table(spark, given_rows))
    rows = shard_documents(docs, ShardMapStore(spark, str(tmp_path)), 3).collect()
    assert sort_rows((row.doc_id, row.size, row["row"]) for row in rows) == sort_rows(
        (doc_id, len((text or "").encode()) + 8, "mine")
        for doc_id, text, *_ in given_rows
    )
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_null_ids_do_not_skew_shards(spark, tmp_path):
    rng = Random(3)
    docs = table(
        spark, [(n if n % 2 else None, random_text(rng, 20)) for n in range(600)]
    )
    rows = shard_documents(docs, ShardMapStore(spark, str(tmp_path)), 6).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(6)]
    assert max(sizes) < 1.01 * min(sizes)
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
