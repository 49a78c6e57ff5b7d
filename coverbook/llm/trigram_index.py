"""An inverted index from trigrams to the documents that hold them, in built-in functions only.

A trigram is three consecutive bytes of the lower-cased text. Its posting list is stored in rows
of ``trigram``, ``block`` and ``docs``, where ``docs`` has one bit for each of the 64 ids of the
block. So the list of a frequent trigram is spread over as many rows as it needs, and lists are
intersected block by block, 64 documents to an instruction.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import text_or_empty
from coverbook.llm.sieve import id_bit, id_block
from coverbook.llm.trigram_query import AllOf, Query, trigrams_of

# Stretches of 1024 characters with the two after them, so that no step holds a long text's
# trigrams all at once.
_CHUNK_PATTERN = r"(?s)(?=(.{1,1026})).{1,1024}"


def posting_id(doc_id: Column) -> Column:
    """The id under which a document is indexed. Documents that share it share their postings."""
    return F.coalesce(doc_id.try_cast("bigint"), F.lit(0))


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The postings of the given ``trigrams``, or of all for an index to store and use again."""
    stretches = docs.select(
        posting_id(F.col(doc_id)).alias("id"),
        F.explode(
            F.regexp_extract_all(text_or_empty(text), F.lit(_CHUNK_PATTERN))
        ).alias("stretch"),
    )
    folded = stretches.select("id", F.lower("stretch").cast("binary").alias("bytes"))
    places = folded.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("bytes"))))
    found = places.where(F.col("at") + 2 <= F.length("bytes")).select(
        "id", F.substring("bytes", F.col("at"), 3).alias("trigram")
    )
    if trigrams is not None:
        found = found.where(_trigram_in(trigrams))
    postings = found.groupBy("trigram", id_block(F.col("id")).alias("block"))
    return postings.agg(F.bit_or(id_bit(F.col("id"))).alias("docs"))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """The ``id`` of each document that meets some query, and ``meets``, a boolean per query."""
    needed = index.where(_trigram_in(set().union(*map(trigrams_of, queries))))
    entry = F.struct(F.col("trigram").cast("string"), "docs")
    blocks = needed.groupBy("block").agg(
        F.map_from_entries(F.collect_list(entry)).alias("lists")
    )
    answers = blocks.select(
        "block", F.array(*map(_query_match_mask, queries)).alias("masks")
    )
    members = answers.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    verdicts = members.select(
        (F.shiftleft("block", 6) + F.col("bit")).alias("id"),
        F.transform("masks", lambda mask: F.getbit(mask, "bit") == 1).alias("meets"),
    )
    return verdicts.where(F.array_contains("meets", True))


def _trigram_in(trigrams: Collection[str]) -> Column:
    # Strings are looked up in a hash set, binary values in a much slower tree.
    return F.col("trigram").cast("string").isin(sorted(trigrams))


def _query_match_mask(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("lists", F.lit(query)), F.lit(0))
    combine = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    masks = map(_query_match_mask, query.parts)
    return reduce(lambda left, right: getattr(left, combine)(right), masks)
