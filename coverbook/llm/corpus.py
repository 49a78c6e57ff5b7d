"""Readers for corpus tables, each stored as a file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Lazy reader for the Parquet tables in ``folder``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._scan("documents")

    def labels(self) -> DataFrame:
        """Read labels for a subset of documents: ``doc_id``, ``quality`` grade, ``toxic`` flag."""
        return self._scan("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id``, ``embedding`` and class ``label``."""
        return self._scan("embeddings")

    def pages(self) -> DataFrame:
        """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
        return self._scan("pages")

    def _scan(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
