"""Tests for best-fit packing into variable-length sequences."""

from collections import defaultdict
from itertools import accumulate
from random import Random

from coverbook.llm.corpus import Corpus
from coverbook.llm.jobs import SEQUENCE_COSTS, packed_sequences
from coverbook.llm.packing import pack_best_fit, pack_sequences
from tests.llm.samples import frame

# The middle sequence length has the lowest cost per token.
COSTS = {4: 6.0, 10: 10.0, 20: 25.0}


def reference_best_fit(sizes, costs):
    capacities, loads, sequence_ids = [], [], []
    for size in sizes:
        candidates = [n for n, load in enumerate(loads) if load + size <= capacities[n]]
        if not candidates:
            capacities.append(
                min((c for c in costs if c >= size), key=lambda c: costs[c] / c)
            )
            candidates = [len(loads)]
            loads.append(0)
        sequence_ids.append(min(candidates, key=lambda n: capacities[n] - loads[n]))
        loads[sequence_ids[-1]] += size
    return sequence_ids


def assert_valid_plan(rows, token_counts, costs):
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.sequence_offset):
        by_doc[row.doc_id].append((row.doc_offset, row.n_tokens))
        by_sequence[row.sequence_id].append(row)
    max_length = max(costs)
    assert {doc_id: sorted(chunks) for doc_id, chunks in by_doc.items()} == {
        doc_id: [
            (offset, min(max_length, size - offset))
            for offset in range(0, size, max_length)
        ]
        for doc_id, size in token_counts.items()
    }
    for chunks in by_sequence.values():
        *offsets, load = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert [chunk.sequence_offset for chunk in chunks] == offsets
        cheapest_length = min(
            (length for length in costs if length >= load), key=costs.get
        )
        assert {chunk.sequence_length for chunk in chunks} == {cheapest_length}
    return sum(token_counts.values()) / sum(
        chunks[0].sequence_length for chunks in by_sequence.values()
    )


def test_best_fit_matches_hand_computed_example():
    assert pack_best_fit([12, 9, 7, 6, 5, 5, 4, 3, 1], COSTS) == (
        [0, 1, 0, 2, 3, 3, 2, 4, 0],
        [0, 0, 12, 0, 0, 5, 6, 0, 19],
        [20, 10, 10, 10, 4],
    )


def test_best_fit_matches_reference_implementation():
    sizes = sorted(Random(3).choices(range(1, 21), k=400), reverse=True)
    assert pack_best_fit(sizes, COSTS)[0] == reference_best_fit(sizes, COSTS)


def test_packing_handles_edge_case_rows_across_pools(spark):
    rng = Random(4)
    token_counts = {n: rng.choice([1, 3, 3, 7, 20, 21]) for n in range(300)} | {
        None: 5,
        -1: 10_001,
    }
    rows = [*token_counts.items(), (None, 5), (400, None), (401, 0), (402, -3)]
    docs = frame(spark, rows, "doc_id bigint, n_tokens int")
    plan = pack_sequences(docs, COSTS, pool_pieces=100).collect()
    unassigned = {row for row in plan if row.sequence_id is None}
    assert unassigned == {
        (doc_id, 0, 0, None, None, None) for doc_id in (400, 401, 402)
    }
    assert (
        assert_valid_plan(
            [row for row in plan if row not in unassigned], token_counts, COSTS
        )
        > 0.98
    )
    assert set(
        pack_sequences(docs.repartition(3), COSTS, pool_pieces=100).collect()
    ) == set(plan)


def test_job_packs_all_tokens_with_minimal_padding(spark, medium_dir):
    docs = Corpus(spark, medium_dir).documents().collect()
    token_counts = {doc.doc_id: len(doc.text.encode().split()) + 1 for doc in docs}
    plan = packed_sequences(spark, medium_dir).collect()
    assert assert_valid_plan(plan, token_counts, SEQUENCE_COSTS) > 0.99
