"""Test SimHash clustering against a brute-force reference."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from coverbook.llm.corpus import Corpus
from coverbook.llm.jobs import simhash_duplicates
from coverbook.llm.simhash import (
    find_hamming_edges,
    covering_masks,
    drop_near_duplicates,
    group_by_simhash,
)
from tests.llm.samples import (
    assert_extra_columns_unchanged,
    frame,
    reference_component_ids,
    random_prose,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle, 42) for shingle in shingles)
    votes = [
        sum(count for h, count in hash_counts.items() if h >> bit & 1)
        for bit in range(64)
    ]
    return sum(2**bit for bit in range(64) if 2 * votes[bit] > len(shingles))


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_clusters(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_component_ids(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows]


def make_near_duplicate_texts():
    rng = Random(8)
    words, texts = random_prose(rng, 600).split(), []
    for _ in range(40):
        words[rng.randrange(600)] = random_prose(rng, 1)
        texts.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "One",
        "ONE\n",
        "a  B",
        "É b c",
        "é b c",
        "a\xa0b",
        "a b c d",
    ]
    return [
        *texts,
        *edge_cases,
        "long text " * 50_000,
        "long text " * 50_000 + "with an end",
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, *covering_masks(0, 2)[:2]):
        masks = covering_masks(fixed_bits, radius)
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        free_bits = [2**bit for bit in range(64) if not fixed_bits >> bit & 1]
        for differing_bits in map(sum, combinations(free_bits, radius)):
            assert any(not mask & differing_bits for mask in masks)


@pytest.mark.parametrize("bucket_rows", [8, 1_024], ids=["split", "whole"])
def test_skewed_buckets_preserve_connected_components(spark, bucket_rows):
    rng = Random(2)
    varying_bits = [0, 7, 14, 21, 28, 35, 42, 49, 56, 1, 8, 15, 22, 29, 36, 43]
    dense_cluster = {
        sum(2**bit for bit in varying_bits if rng.random() < 0.5) - 2**63
        for _ in range(500)
    }
    fingerprints = sorted(dense_cluster | {0, 3, 15, -1, 2**63 - 1, 2**62 + 7 * 2**20})
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node bigint"
    )
    edges = find_hamming_edges(nodes_df, 2, bucket_rows).collect()
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= 2
    ]
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, expected_edges
    )


def test_clusters_edge_case_rows(spark, as_if_large):
    rows = [
        *enumerate(make_near_duplicate_texts()),
        *((100 + n, "hot copy") for n in range(40)),
    ]
    rows += rows[:3]
    actual = group_by_simhash(
        frame(spark, [*rows, (None, "hot copy"), (None, "alone")])
    ).collect()
    null_id_rows = [
        (None, reference_fingerprint("hot copy"), 100),
        (None, reference_fingerprint("alone"), None),
    ]
    expected = brute_force_clusters(rows)
    assert Counter((a, b % 2**64, c) for a, b, c in actual) == Counter(
        expected + null_id_rows
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = list(enumerate(make_near_duplicate_texts()))
    docs_df = frame(spark, rows + rows[:5] + [(None, "alone")] * 2)
    result_df = drop_near_duplicates(docs_df)
    deduplicated_rows = result_df.collect()
    assert result_df.columns == docs_df.columns
    representative_ids = {
        component_id for _, _, component_id in brute_force_clusters(rows)
    }
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [None, *representative_ids]
    )
    assert_extra_columns_unchanged(deduplicated_rows)


def test_job_matches_brute_force(spark, small_dir):
    rows = Corpus(spark, small_dir).documents().select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_clusters(rows)
    ]
    assert sorted(simhash_duplicates(spark, small_dir).collect()) == sorted(expected)
