"""Bitmap prefilter that avoids shuffling most rows in a selective join.

Join keys are hashed into a fixed-size bitmap, and only that bitmap is broadcast. Rows whose bit is
unset cannot match and skip the shuffle. The rest go through the actual join, so the result is
exact regardless of the false positive rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^28 bits. Only non-zero words are broadcast: at most 64 MiB, including their indices.
FILTER_WORDS = 2**22


def id_block(row_id: Column) -> Column:
    """Return the index of the 64-id block containing a bigint id."""
    return F.shiftright(row_id, 6)


def id_bit(row_id: Column) -> Column:
    """Return the single-bit mask for a bigint id within its 64-id block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), row_id.bitwiseAND(63).cast("int")
    )


def prefilter_by_id(
    df: DataFrame, row_id: Column, target_ids: DataFrame, num_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id may be in ``target_ids`` and rows that cannot match.

    ``target_ids`` must have a single bigint column.
    """

    def hash_to_word(value: Column) -> Column:
        return F.pmod(F.xxhash64(id_block(value)), F.lit(num_words))

    grouped = target_ids.toDF("id").groupBy(hash_to_word(F.col("id")).alias("word"))
    bitmap = F.broadcast(grouped.agg(F.bit_or(id_bit(F.col("id"))).alias("bits")))
    may_match = (hash_to_word(row_id) == bitmap["word"]) & (
        bitmap["bits"].bitwiseAND(id_bit(row_id)) != 0
    )
    return df.join(bitmap, may_match, "left_semi"), df.join(
        bitmap, may_match, "left_anti"
    )
