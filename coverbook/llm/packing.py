"""Pack documents into training sequences of several allowed lengths.

Only documents longer than the maximum length are split (Ding et al., "Fewer truncations improve
language modeling", 2024). The pieces are packed best-fit decreasing into sequences of all lengths
at once. A piece that fits no open sequence starts a new one, using the sufficient length with the
lowest cost per token. Finally, each sequence shrinks to the cheapest length that fits its contents
(Crainic et al., "Efficient lower bounds and heuristics for the variable cost and size bin packing
problem").
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.sources.scratch import materialize

# Pieces are hash-partitioned into pools of about this size, and a task packs one pool at a time.
# Each pool is a sample of all piece lengths, so larger pools barely improve packing efficiency.
PIECES_PER_POOL = 4096


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: int = 65_536
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    The cost is the sum of a fixed ``overhead``, the token count, and a quadratic attention term
    that equals the token count at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float],
    id_col: str = "doc_id",
    token_count_col: str = "n_tokens",
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign every token to a sequence; ``costs`` maps each allowed length to its cost.

    Returns a row per piece: ``doc_id``, its ``doc_offset`` and ``n_tokens``, then ``sequence_id``,
    ``sequence_length`` and the piece's ``sequence_offset``. Sequence ids are unique but not
    consecutive. The result does not depend on the order or partitioning of ``docs``.

    A document with a null, zero or negative token count yields one row with zero tokens and no
    sequence. Rows are deduplicated by id and count; null is treated as an ordinary id. Ties
    between pieces of equal size are broken by ascending id.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("lengths and their costs must be positive")
    costs, max_length = dict(costs), max(costs)
    size = F.greatest(F.col(token_count_col).cast("bigint"), F.lit(0)).alias("size")
    doc_sizes = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), size
    ).distinct()
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length)
    )
    exploded = doc_sizes.withColumn("doc_offset", F.explode(starts))
    piece_size = F.least(F.col("size") - F.col("doc_offset"), F.lit(max_length)).alias(
        "n_tokens"
    )
    pieces = materialize(exploded.select("doc_id", "doc_offset", piece_size), "pieces")

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("doc_offset", "ascending"),
        ]
        pool = pool.drop_columns("pool").sort_by(sort_keys)
        bin_ids, offsets, lengths = pack_best_fit(pool["n_tokens"].to_pylist(), costs)
        sequence_columns = {
            "sequence_id": np.array(bin_ids) + (key[0].as_py() << 32),
            "sequence_length": np.array(lengths)[bin_ids],
            "sequence_offset": np.array(offsets),
        }
        return pa.table(
            {name: pool[name] for name in pool.column_names} | sequence_columns
        )

    n_pools = max(1, ceil(pieces.count() / pool_pieces))
    pooled = pieces.where(F.col("n_tokens") > 0).withColumn(
        "pool", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_pools))
    )
    output_cols = [*pieces.columns, "sequence_id", "sequence_length", "sequence_offset"]
    packed = pooled.groupBy("pool").applyInArrow(
        pack_pool, ", ".join(f"{n} bigint" for n in output_cols)
    )
    return packed.unionByName(
        pieces.where(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in order; return their sequence indices and offsets, and the sequence lengths."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins = []
    loads = []
    bin_ids = []
    offsets = []
    for size in sizes:
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    lengths = [next(length for length in by_cost if length >= load) for load in loads]
    return bin_ids, offsets, lengths
