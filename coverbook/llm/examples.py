"""Spark helpers for the text classifiers: collect labelled examples and score a text column."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm.batches import to_list_array
from coverbook.llm.columns import text_bytes
from coverbook.llm.sampling import bounded_sample
from coverbook.llm.terms import Extractor, TermCounts, count_terms
from coverbook.sources.scratch import staged


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of training ``examples`` and their total number of ``terms``.

    Examples are whole texts, taken in order of a hash of their ids until either limit is reached.
    """

    examples: int = 10_000
    terms: int = 4_000_000


def collect_labelled_terms(
    docs: DataFrame,
    labels: DataFrame,
    extractor: Extractor,
    limits: SampleLimits,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[TermCounts, np.ndarray]:
    """Collect term counts and labels for a bounded sample of the labelled documents.

    ``labels`` has two columns, an id and an integer label. Rows with a null in either are ignored,
    as are texts without terms. Duplicate rows count once, and each distinct label of a document is
    a separate example. Terms are extracted on the executors; no text is shuffled or collected.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for term_counts in count_terms(batch["text"], extractor):
                sizes = np.bincount(term_counts.row, minlength=term_counts.rows)
                rows = batch.drop_columns("text").slice(offset, term_counts.rows)
                rows = rows.append_column(
                    "terms", to_list_array(term_counts.term, sizes)
                )
                yield rows.append_column(
                    "counts", to_list_array(term_counts.count.astype(np.int32), sizes)
                )
                offset += term_counts.rows

    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    valid_labels = labels.toDF("id", "label").dropna().distinct()
    sampled_labels = bounded_sample(valid_labels, ["id", "label"], limits.examples)
    examples = texts.join(F.broadcast(sampled_labels), "id").select(
        F.xxhash64("draw", "text").alias("key"), F.col("label").cast("int"), "text"
    )
    schema = "key bigint, label int, terms array<bigint>, counts array<int>"
    with staged(
        examples.mapInArrow(featurize, schema).where(F.size("terms") > 0)
    ) as features:
        sizes = features.select("key", F.size("terms")).distinct().orderBy("key")
        keys, sizes = (
            column.to_numpy() for column in sizes.limit(limits.examples).toArrow()
        )
        keys = keys[np.cumsum(sizes) <= limits.terms]
        within_limits = F.col("key") <= int(keys[-1]) if len(keys) else F.lit(False)
        sample = _sort_examples_by_key(
            features.where(within_limits).dropDuplicates(["key"]).toArrow()
        )
    # Arrow's memory pool would otherwise retain the table's memory, which fitting needs.
    pa.default_memory_pool().release_unused()
    return sample


def score_texts(
    spark: SparkSession,
    text_col: str,
    extractor: Extractor,
    score_fn: Callable[[TermCounts], np.ndarray],
) -> Column:
    """Score the terms of ``text_col`` with ``score_fn``. The broadcast model has a fixed size."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(score_fn))

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = cloudpickle.loads(broadcast_model.value)
        for texts in batches:
            yield pa.array(
                np.concatenate([[], *map(model, count_terms(texts, extractor))])
            )

    return score_batches(text_bytes(text_col))


def _sort_examples_by_key(table: pa.Table) -> tuple[TermCounts, np.ndarray]:
    """Sort examples by key so their order is independent of partitioning, copying only once."""
    order = np.argsort(table["key"].to_numpy())
    terms = [table["terms"][i].values.to_numpy() for i in order]
    counts = [table["counts"][i].values.to_numpy() for i in order]
    term_counts = TermCounts(
        len(table),
        np.repeat(
            np.arange(len(table), dtype=np.int32),
            [len(row_terms) for row_terms in terms],
        ),
        np.concatenate([np.zeros(0, np.int64), *terms]),
        np.concatenate([np.zeros(0, np.int32), *counts]),
    )
    return term_counts, table["label"].to_numpy()[order]
