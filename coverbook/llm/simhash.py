"""Detect near-duplicate texts with SimHash and covering locality-sensitive hashing (LSH).

For a Hamming radius r, each fingerprint bit is assigned a non-zero vector of r + 1 bits. Every
non-zero vector v defines a hash table whose mask selects the bits that have an odd inner product
with v. For any r bits, some v is orthogonal to all their vectors, so fingerprints that differ only
in those bits collide in its table (Pagh, "Locality-sensitive hashing without false negatives",
SODA 2016).

Members of an oversized bucket differ only in the bits its mask excludes. Such buckets are split
recursively by covering those bits until all are within the size limit, with no false negatives.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import batched, compress, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coverbook.llm.batches import slice_by_size
from coverbook.llm.columns import text_bytes
from coverbook.llm.groups import merge_components, with_component_id
from coverbook.llm.sieve import prefilter_by_id
from coverbook.operators.skew import lookup_join
from coverbook.sources.scratch import materialize

HASH_SEED = 42
# A radius of r requires 2^(r+1) - 1 hash tables.
MAX_RADIUS = 6
BUCKET_ROWS = 1024

_SHINGLE_BATCH_SIZE = 2**15
_MEMBER_BATCH_SIZE = 2**15


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming ``radius``.

    Returns each row's ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` (the
    minimum id in its group). Texts are read once and never shuffled, and fingerprints are
    deduplicated before matching. ``bucket_rows`` caps the bucket size without affecting results.

    Null, empty and blank texts have fingerprint 0 and share a group. Long texts are not truncated.
    Duplicate rows get the same result. ``component_id`` is null only if all ids in the group are.
    Empty input gives empty output. Other columns are ignored, so their names cannot conflict.
    """
    if shingle_words < 1 or bucket_rows < 2 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"need a word per shingle, two rows per bucket, a radius to {MAX_RADIUS}"
        )
    node = fingerprint(text, shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), node), "fingerprints"
    )
    node_stats = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    nodes = materialize(node_stats, "distinct")
    components = with_component_id(
        nodes, find_hamming_edges(nodes.select("node"), radius, bucket_rows)
    )
    duplicates = components.where(
        (F.col("rows") > 1) | ~F.col("first_id").eqNullSafe(F.col("component_id"))
    )
    duplicates = materialize(duplicates.select("node", "component_id"), "groups")
    return lookup_join(fingerprints, duplicates, ["node"], "left").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum integer id in each :func:`group_by_simhash` group.

    Rows with the same id and text are deduplicated. Otherwise, filtering is by id: a row is
    dropped if its id is not the minimum of any group, and rows with null ids are kept.
    """
    groups = group_by_simhash(docs, shingle_words, radius, doc_id, text)
    id_stats = groups.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicates = materialize(
        id_stats.where(~F.col("stays") | (F.col("rows") > 1)), "copies"
    )
    row_id = F.coalesce(docs[doc_id].cast("bigint"), F.lit(0))
    candidate_docs, other_docs = prefilter_by_id(
        docs, row_id, duplicates.select(F.coalesce("id", F.lit(0)))
    )
    ids_to_drop = duplicates.where(~F.col("stays"))
    retained_docs = candidate_docs.join(
        ids_to_drop, candidate_docs[doc_id] == ids_to_drop["id"], "left_anti"
    )
    return other_docs.union(retained_docs.dropDuplicates([doc_id, text]))


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(raw.as_py(), shingle_words) for raw in texts], pa.int64()
        )

    return simhash(text_bytes(text))


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return a covering family of signed masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes them all.
    """
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Put unit vectors first so every mask gains a bit when more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    masks = set()
    for table_vector in vectors:
        parities = [(vector & table_vector).bit_count() % 2 for vector in vectors]
        selected_bits = compress(free_bits, cycle(parities))
        masks.add(
            base_mask | sum(-(2**63) if bit == 63 else 2**bit for bit in selected_bits)
        )
    return sorted(masks)


def find_hamming_edges(
    nodes: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as linking all pairs within Hamming ``radius``.
    """
    # A bucket of more than 2^radius members has more than ``radius`` free bits, so it will split.
    bucket_rows = max(bucket_rows, 2**radius)
    members = nodes.withColumn("mask", F.lit(0).cast("bigint"))
    oversized_masks = [0]
    edges = None
    while oversized_masks:
        entries = _explode_bucket_keys(members, oversized_masks, radius)
        sizes = entries.groupBy("mask", "key").count().where(F.col("count") > 1)
        sizes = materialize(sizes, "buckets")
        bucketed = materialize(lookup_join(entries, sizes, ["mask", "key"]), "members")
        is_oversized = F.col("count") > bucket_rows
        buckets = bucketed.where(~is_oversized).groupBy("mask", "key")
        buckets = buckets.agg(F.collect_list("node").alias("nodes"))
        new_edges = buckets.mapInArrow(
            partial(_link_buckets, radius), "a bigint, b bigint"
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        members = bucketed.where(is_oversized)
        oversized_masks = (
            sizes.where(is_oversized).agg(F.collect_set("mask")).first()[0]
        )
    return edges


def _explode_bucket_keys(
    members: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Explode each member into one bucket ``key`` per covering mask that extends its ``mask``."""
    families = json.dumps({mask: covering_masks(mask, radius) for mask in masks})
    child_masks = F.from_json(F.lit(families), "map<string,array<bigint>>")[
        F.col("mask").cast("string")
    ]
    exploded = members.select("node", F.explode(child_masks).alias("mask"))
    return exploded.withColumn("key", F.col("node").bitwiseAND(F.col("mask")))


def _simhash(raw: bytes, shingle_words: int) -> int:
    words = raw.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["nodes"]
        sizes = buckets.value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, _MEMBER_BATCH_SIZE):
            members = buckets[chunk].flatten().to_numpy()
            bucket_end = np.repeat(np.cumsum(sizes[chunk]), sizes[chunk])
            nodes, node_index = np.unique(members, return_inverse=True)
            root = np.arange(len(nodes))
            left = np.arange(len(members))
            for offset in range(1, sizes[chunk].max()):
                left = left[left + offset < bucket_end[left]]
                diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
                matches = left[np.bitwise_count(diff_bits) <= radius]
                root = merge_components(
                    root, node_index[matches], node_index[matches + offset]
                )
            non_root = nodes[root] != nodes
            yield pa.record_batch(
                [nodes[non_root], nodes[root[non_root]]], names=["a", "b"]
            )
