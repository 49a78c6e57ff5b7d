"""Hash bucketing of record keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_COLUMN = "hash_partition"
BUCKET_COUNT = 200


def hash_bucket(key: Column | str, buckets: int = BUCKET_COUNT) -> Column:
    """Return the absolute value of the key's 32-bit Murmur3 hash, modulo ``buckets``.

    Stored datasets depend on this formula, which differs from the ``pmod`` used by Spark's native
    bucketing. The hash is cast to bigint first because ``abs`` overflows on the minimum int.
    """
    return (F.abs(F.hash(key).cast("bigint")) % buckets).cast("int")
