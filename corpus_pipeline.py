"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the output of the previous one. The two classifiers are trained on the labelled
documents in the corpus directory, so their predictions do not depend on upstream stages.
Every stage reads the full text and returns an empty DataFrame for empty input. All but the last
pass extra columns through unchanged, regardless of their names or any nulls they contain.
"""

from pyspark.sql import DataFrame, SparkSession

from coverbook.llm import jobs
from coverbook.llm.corpus import Corpus
from coverbook.llm.quality import fit_quality, select_documents
from coverbook.llm.secret_scan import mask_secrets
from coverbook.llm.simhash import drop_near_duplicates
from coverbook.llm.toxicity import drop_toxic, fit_toxicity
from coverbook.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are predicted to be below the minimum quality grade.

    Documents with a probability of exactly 0.5 are kept. Duplicate rows get the same result.
    """
    corpus = Corpus(spark, sf_dir)
    model = fit_quality(corpus.documents(), corpus.labels())
    return select_documents(docs, model, jobs.MIN_QUALITY_GRADE)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null and empty texts score as non-toxic. Duplicate rows get the same result.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.documents(), corpus.labels()), jobs.TOXICITY_THRESHOLD
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near-duplicates.

    Null and empty texts form one group. Duplicate rows are kept once, as are rows without an id.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.BIT_RADIUS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each secret with a placeholder and update ``n_chars`` for the modified texts.

    No rows are dropped. Null and empty texts are unchanged, and duplicates are masked identically.
    """
    return mask_secrets(docs, length="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences.

    Null and empty texts count as one token; texts over the maximum sequence length are split.
    Duplicate rows are packed once. Documents of equal length are packed in ascending id order.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_originals),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
