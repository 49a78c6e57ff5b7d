"""Placing rows in shards by a tree of weighted hash draws, in built-in functions only.

A row descends from regions over racks to shards. At each level every child draws an exponential
time from the hash of the row's key and its own name, at the rate of its weight, and the earliest
wins (the straw buckets of Weil et al., "CRUSH", SC 2006). A draw depends on no other child, so
a change of weights moves rows only into or out of the subtrees whose weights changed.

Shards that are planned but not in service keep their weight in the tree. A subtree that has some
adds to its draw the wait from its first arrival to the first at a shard in service. Shares then
follow the weights in service exactly, and a shard that enters service takes rows only into itself.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm.columns import unique_column_name

# Rows are numbered in this many hash ranges in all, which also bounds the table of their offsets.
SLOT_RANGES = 2**18

_NODE_FIELDS = "name:string,weight:double,has_gaps:boolean"
_SHARDS_TYPE = f"array<struct<{_NODE_FIELDS},label:int>>"
_RACKS_TYPE = f"array<struct<{_NODE_FIELDS},label:string,children:{_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"array<struct<{_NODE_FIELDS},label:string,children:{_RACKS_TYPE}>>"
_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A shard's place in the tree and its weight, such as the capacity of its disk."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    count: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Equal shards 0 to ``count - 1``, rack by rack; the rest of the last region is planned."""
    per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            f"region-{n // per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            in_service=n < count,
        )
        for n in range(ceil(count / per_region) * per_region)
    ]


def assign_shards(
    frame: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``, which only ``key`` and ``layout`` decide.

    Nothing is shuffled. Rows with equal keys go to the same shard, and so do all null keys.
    An empty table stays empty. Columns with the added names are replaced; all others pass.
    """
    if len({shard.shard for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    if not any(shard.in_service for shard in layout):
        raise ValueError("at least one shard must be in service")
    if not all(0 < shard.weight < inf for shard in layout):
        raise ValueError("weights must be positive and finite")
    seed = unique_column_name(frame, "seed")
    picks = [unique_column_name(frame, level) for level in _LEVELS]
    frame = frame.withColumn(seed, F.xxhash64(F.col(key).cast("string")))
    choices = F.from_json(
        F.lit(json.dumps(_build_subtrees(layout, _LEVELS, ""))), _REGIONS_TYPE
    )
    labels = {}
    for depth, (level, pick) in enumerate(zip(_LEVELS, picks, strict=True), start=1):
        turns = _first_arrival_times(F.col(seed), choices, len(_LEVELS) - depth)
        numbered = F.transform(turns, lambda turn, at: F.struct(turn, at.alias("at")))
        frame = frame.withColumn(pick, F.array_min(numbered)["at"])
        labels[level] = choices[F.col(pick)]["label"]
        if depth < len(_LEVELS):
            choices = choices[F.col(pick)]["children"]
    return frame.withColumns(labels).drop(seed, *picks)


def assign_slots(
    frame: DataFrame, shard_count: int, identity: Sequence[str]
) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    The order is that of a hash of the ``identity`` columns: a shuffle that comes out the same in
    every run. No task sorts a whole shard. Each numbers some ranges of the hash, and the ranges'
    counts, taken from ``identity`` and ``shard`` alone, give the offsets. Rows that agree in
    ``identity``, where null is a value, get neighbouring slots.
    """
    part = unique_column_name(frame, "part")
    before = unique_column_name(frame, "before")
    order = F.xxhash64(F.lit("slot"), *identity)
    range_bits = max(1, (SLOT_RANGES // shard_count).bit_length() - 1)
    hash_range = F.shiftright(order, 64 - range_bits).alias("range")
    ranged = frame.withColumn(part, F.struct("shard", hash_range))
    earlier = Window.partitionBy(f"{part}.shard").orderBy(f"{part}.range")
    counts = ranged.groupBy(part).count()
    offsets = counts.select(
        part, (F.sum("count").over(earlier) - F.col("count")).alias(before)
    )
    place = F.row_number().over(Window.partitionBy(part).orderBy(order, *identity))
    # The window needs the rows shuffled by range anyway, so this join costs no shuffle of its own.
    numbered = ranged.join(offsets, part).withColumn("slot", F.col(before) + place - 1)
    return numbered.drop(part, before)


def write_shards(frame: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write numbered rows to a new ``path``: a folder per shard, a file per run of slots."""
    run = F.floor(F.col("slot") / rows_per_file)
    ordered = frame.repartition("shard", run).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent: str
) -> list[dict]:
    if not levels:
        return []
    members = {}
    for shard in shards:
        members.setdefault(getattr(shard, levels[0]), []).append(shard)
    return [
        {
            "name": f"{parent}/{label}",
            "label": label,
            "weight": sum(shard.weight for shard in below),
            "has_gaps": not all(shard.in_service for shard in below),
            "children": _build_subtrees(below, levels[1:], f"{parent}/{label}"),
        }
        for label, below in sorted(members.items())
    ]


def _first_arrival_times(seed: Column, nodes: Column, levels_below: int) -> Column:
    """For each node, the time of the first arrival at a shard of it that is in service."""

    def draw(node: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(seed, node["name"]), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / node["weight"]

    def wait(node: Column) -> Column:
        if not levels_below:
            return F.lit(inf)
        in_service = F.array_min(
            _first_arrival_times(seed, node["children"], levels_below - 1)
        )
        return in_service - F.array_min(F.transform(node["children"], draw))

    return F.transform(
        nodes,
        lambda node: draw(node) + F.when(node["has_gaps"], wait(node)).otherwise(0.0),
    )
