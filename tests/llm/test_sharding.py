"""Test row distribution, rebalancing and slot assignment for the weighted hash tree."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from coverbook.llm.corpus import Corpus
from coverbook.llm.jobs import shard_placement
from coverbook.llm.sharding import (
    Shard,
    assign_shards,
    assign_slots,
    build_uniform_layout,
    write_shards,
)
from tests.comparison import get_final_plan, list_parquet_files
from tests.llm.samples import assert_extra_columns_unchanged, frame

NUM_ROWS = 30_000


def get_shard_assignments(spark, layout):
    return (
        assign_shards(spark.range(NUM_ROWS), layout, "id")
        .toArrow()["shard"]
        .to_pylist()
    )


def assert_shares_follow_weights(assignments, layout):
    weights = {shard.shard: shard.weight for shard in layout if shard.in_service}
    counts = Counter(assignments)
    assert counts.keys() == weights.keys()
    for shard, weight in weights.items():
        expected_count = NUM_ROWS * weight / sum(weights.values())
        assert abs(counts[shard] - expected_count) < 4.5 * expected_count**0.5


def assert_slots_have_no_gaps(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "count", [1, 24, 25, 28], ids=["first", "region", "shard", "rack"]
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, count):
    before, after = (
        get_shard_assignments(spark, build_uniform_layout(n))
        for n in (count, count + 1)
    )
    assert {new for old, new in zip(before, after, strict=True) if old != new} == {
        count
    }
    assert_shares_follow_weights(after, build_uniform_layout(count + 1))


def test_increasing_weight_moves_rows_only_to_reweighted_subtrees(spark):
    layout = build_uniform_layout(36)
    reweighted = [
        replace(shard, weight=3.0) if shard.shard == 17 else shard for shard in layout
    ]
    before = get_shard_assignments(spark, layout)
    after = get_shard_assignments(spark, reweighted)
    for old, new in set(zip(before, after, strict=True)):
        if changed_subtree_sizes := [
            size for size in (12, 4, 1) if old // size != new // size
        ]:
            assert new // changed_subtree_sizes[0] == 17 // changed_subtree_sizes[0]
    assert_shares_follow_weights(after, reweighted)
    assert get_shard_assignments(spark, layout[::-1]) == before


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard("a", "b", 0)] * 2,
        [Shard("a", "b", 0, weight=0)],
        [Shard("a", "b", 0, 1, False)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), layout, "id")


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = [(n, "x" * n) for n in range(90)] + [
        (7, None),
        (None, ""),
        (None, "y" * 10**6),
    ] * 4
    docs_df = frame(spark, rows)
    assigned_df = assign_slots(
        assign_shards(docs_df, build_uniform_layout(3)), 3, ["doc_id"]
    )
    result = assigned_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in result}) == 91
    assert_slots_have_no_gaps(result)
    assert_extra_columns_unchanged(result)
    repartitioned_df = assign_slots(
        assign_shards(docs_df.repartition(5), build_uniform_layout(3)), 3, ["doc_id"]
    )
    assert set(repartitioned_df.select("doc_id", "slot").collect()) == {
        (r.doc_id, r.slot) for r in result
    }

    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=10)
    file_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in list_parquet_files(str(tmp_path))
    ]
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) and slots[0] % 10 == 0
        for slots in file_slots
    )
    assert sum(map(len, file_slots)) == len(rows)


def test_job_assigns_every_document_to_a_shard(spark, medium_dir):
    result_df = shard_placement(spark, medium_dir)
    rows = result_df.collect()
    docs = Corpus(spark, medium_dir).documents().collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc.doc_id, len(doc.text.encode()) + 8, crc32(doc.text.encode()))
        for doc in docs
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_slots_have_no_gaps(rows)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_final_plan(result_df)
    )
