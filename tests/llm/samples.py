"""Synthetic test corpora and brute-force reference helpers."""

from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.sources.literals import from_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    *(
        "id",
        "_id",
        "node",
        "word",
        "bits",
        "key",
        "count",
        "rows",
        "block",
        "cell",
        "vector",
    ),
    *(
        "_meets",
        "_secrets",
        "_score",
        "_seed",
        "_shard",
        "_part",
        "_before",
        "pool",
        "dotted.name",
    ),
)


def frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding a sentinel column for each colliding name."""
    df = from_rows(spark, rows, StructType.fromDDL(schema))
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def assert_extra_columns_unchanged(rows: Sequence) -> None:
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def random_prose(rng: Random, word_count: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "tür",
        "sa",
        "vo",
        "ré",
        "pu",
        "di",
        "go",
        "fe",
    ]
    syllable_counts = (rng.randint(1, 3) for _ in range(word_count))
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
