"""Tests for the end-to-end pipeline, each job on empty input, and the CLI."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coverbook.llm.__main__ import discover_jobs, run
from coverbook.llm.corpus import Corpus
from coverbook.sources.scratch import materialize
from tests.llm.samples import assert_extra_columns_unchanged, frame


def test_each_stage_removes_or_masks_injected_text(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    docs = corpus.documents()
    clean = docs.join(
        corpus.labels().where("quality = 1 AND toxic = 0"), "doc_id", "left_semi"
    )
    clean = sorted(clean.collect())
    long_texts = [doc.text for doc in clean if doc.n_chars > 3_000]
    # The low-quality text, insults and credential are all synthetic.
    injected = {
        "quality": "!! ".join(long_texts[0].upper().split()),
        "toxicity": f"{long_texts[1]} You stupid idiot, you worthless clown.",
        "near_duplicates": long_texts[2].replace(" ", "  ", 5),
    }
    text_with_secret = (
        f"{long_texts[3][:900]} password = madeup123 {long_texts[4][:900]}"
    )
    rows = [
        (10_000 + n, text, "en", "test", len(text))
        for n, text in enumerate(injected.values())
    ]
    rows += [
        (20_000, text_with_secret, None, None, None),
        (20_001, None, None, None, None),
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    texts = {doc.text for doc in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_texts, docs = texts, materialize(stage(spark, docs, medium_dir), name)
        texts = {doc.text for doc in docs.collect()}
        assert docs.dtypes == corpus.documents().dtypes
        assert injected.get(name, text_with_secret) in input_texts - texts
        if name == "toxicity":
            assert sum(doc.text in texts for doc in clean) > 0.99 * len(clean)
    assert text_with_secret.replace("password = madeup123", "<SECRET>") in texts
    assert len(texts) == docs.where(F.length("text") == F.col("n_chars")).count()

    expected_ids = {doc.doc_id for doc in docs.collect()} - {20_000}
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, medium_dir).collect()
    } == expected_ids


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, small_dir):
    corpus = Corpus(spark, small_dir)
    clean = corpus.documents().join(
        corpus.labels().where("quality = 1 AND toxic = 0"), "doc_id"
    )
    text = (
        clean.where("n_chars > 1000 AND NOT text RLIKE '[0-9=:]'")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [
        (1, text, None),
        (1, text, None),
        (2, None, 5),
        (3, "", None),
        (None, text, -1),
    ]
    docs = frame(spark, rows, "doc_id bigint, text string, n_chars bigint")
    kept_indices = {"quality": [0, 1, 4], "near_duplicates": [0, 2, 4]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, small_dir)
        actual, expected = result_df.collect(), [
            rows[i] for i in kept_indices.get(name, range(5))
        ]
        assert result_df.dtypes == docs.dtypes
        assert Counter(row[:3] for row in actual) == Counter(expected)
        assert_extra_columns_unchanged(actual)
    plan = (
        corpus_pipeline.pack(spark, docs, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    token_count = len(text.split()) + 1
    assert Counter(plan) == Counter(
        [(1, token_count), (2, 1), (3, 1), (None, token_count)]
    )


@pytest.mark.parametrize("job", [*discover_jobs().values(), corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "out")
    run(["packed_sequences", small_dir, output_path], lambda: spark)
    assert (
        spark.read.parquet(output_path).count()
        == Corpus(spark, small_dir).documents().count()
    )
