"""Fixture for a corpus directory with empty tables."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, small_dir) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)
