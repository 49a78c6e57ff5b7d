"""Held-out accuracy tests for the quality and toxicity models. Toxic texts are synthetic."""

from collections import Counter
from random import Random
from shutil import copy
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverbook.llm.corpus import Corpus
from coverbook.llm.examples import SampleLimits, collect_labelled_terms
from coverbook.llm.fitting import minimize
from coverbook.llm.jobs import quality_grades, toxicity_scores
from coverbook.llm.quality import (
    fit_quality,
    grade_documents,
    ordinal_loss,
    select_documents,
)
from coverbook.llm.terms import count_terms, style_terms, word_terms
from coverbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import assert_extra_columns_unchanged, frame, random_prose

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
BLANK_DOCUMENTS = [(-1, None), (None, ""), (-3, "  "), (-3, "  ")]


def count_features(texts, extractor):
    term_counts = []
    for chunk in count_terms(pa.array([text.encode() for text in texts]), extractor):
        for row in range(chunk.rows):
            mask = chunk.row == row
            term_counts.append(
                dict(zip(chunk.term[mask], chunk.count[mask], strict=True))
            )
    return term_counts


def test_term_counts_ignore_case_punctuation_and_adjacent_rows_and_handle_long_texts():
    texts = ["Éa, “BC”—éa", "", "éa bc éa", "éa bc éa " * 100_000 + "z", "bc éa éa"]
    punctuated, empty, plain, long, reordered = count_features(texts, word_terms)
    assert punctuated == plain == reordered and not empty
    assert sorted(long.values()) == [1, 100_000, 200_000] and plain.keys() < long.keys()
    assert count_features(texts, style_terms) == [
        count_features([text], style_terms)[0] for text in texts
    ]
    stem_terms, derived_terms = count_features(["idiot", "idiotic"], word_terms)
    assert stem_terms.keys() < derived_terms.keys()


def test_sampling_respects_limits_and_skips_blank_unlabelled_and_duplicate_rows(spark):
    rows = [(n, "a b c d") for n in range(60)]
    docs = frame(spark, rows + rows + BLANK_DOCUMENTS)
    ratings = [(n, 1) for n in range(-3, 59)] * 2 + [(None, 1), (59, None)]
    labels = spark.createDataFrame(ratings, "id bigint, label int")
    for limits, expected_count in [(SampleLimits(), 59), (SampleLimits(terms=41), 10)]:
        assert (
            collect_labelled_terms(docs, labels, word_terms, limits)[0].rows
            == expected_count
        )
    assert (
        17
        <= collect_labelled_terms(docs, labels, word_terms, SampleLimits(examples=20))[
            0
        ].rows
        <= 20
    )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(rosenbrock, np.array([0.0, 2.0]), 500) == pytest.approx(
        [1, 1], abs=0.01
    )


def test_ordinal_loss_gradients_match_finite_differences():
    point = np.random.default_rng(0).normal(size=11)
    levels = np.arange(8) % 4

    def loss(params):
        return ordinal_loss(params[:8], levels, params[8:])

    numerical_grad = [
        (loss(point + d)[0] - loss(point - d)[0]) / 2e-6 for d in np.eye(11) * 1e-6
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(numerical_grad, abs=1e-5)


def test_quality_model_learns_four_ordinal_grades(spark):
    rng = Random(1)
    noise_rates = {0: 0.9, 1: 0.5, 3: 0.2, 4: 0.0}
    grades = rng.choices(list(noise_rates), k=600)

    def make_noisy_text(grade):
        words = random_prose(rng, 150).split()
        return " ".join(
            f"{w.upper()}!!" if rng.random() < noise_rates[grade] else w for w in words
        )

    docs = frame(spark, [*enumerate(map(make_noisy_text, grades)), *BLANK_DOCUMENTS])
    model = fit_quality(
        docs, frame(spark, [(n, grades[n], 0) for n in range(400)], LABEL_SCHEMA)
    )
    assert model.grades == [0, 1, 3, 4] and model.thresholds == sorted(model.thresholds)
    rows = grade_documents(docs, model, least_grade=2).collect()
    held_out = rows[400:600]
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in held_out])
        < 0.15
    )
    assert (
        np.mean([row.selected == (grades[row.doc_id] >= 2) for row in held_out]) > 0.97
    )
    assert {row[-3:] for row in rows[600:]} == {(0.0, 0.0, False)}
    assert_extra_columns_unchanged(rows)
    assert select_documents(docs, model, 2).collect() == [
        row[:-3] for row in rows if row.selected
    ]


@pytest.mark.parametrize(
    ("ratings", "verdict", "toxicity"),
    [([], (None, None, True), 0.0), ([(1, 1, 1)], (1.0, 1.0, True), 1.0)],
    ids=["no_labels", "one_class"],
)
def test_models_handle_empty_or_single_class_labels(spark, ratings, verdict, toxicity):
    docs = frame(spark, [(1, "some text")])
    labels = frame(spark, ratings, LABEL_SCHEMA)
    assert grade_documents(docs, fit_quality(docs, labels), 1).first()[-3:] == verdict
    assert score_toxicity(docs, fit_toxicity(docs, labels)).first().toxicity == toxicity


def test_quality_job_is_accurate_on_held_out_documents(spark, medium_dir, tmp_path):
    labels = Corpus(spark, medium_dir).labels()
    copy(f"{medium_dir}/documents.parquet", tmp_path)
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    graded_df = quality_grades(spark, str(tmp_path)).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    confusion = Counter(graded_df.select("quality", "selected").collect())
    assert confusion[1, False] <= 0.02 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]


def test_toxicity_model_learns_xor_feature_interactions(spark):
    rng = Random(2)
    pairs = [
        (rng.choice(["rats", "pigs"]), rng.choice(["elf", "orc"])) for _ in range(1_000)
    ]
    toxic = [int(pair in {("rats", "elf"), ("pigs", "orc")}) for pair in pairs]
    texts = [f"{insult} {random_prose(rng, 20)} {group}" for insult, group in pairs]
    docs = frame(spark, list(enumerate(texts)))
    model = fit_toxicity(
        docs, frame(spark, [(n, 1, toxic[n]) for n in range(800)], LABEL_SCHEMA)
    )
    rows = score_toxicity(docs, model).collect()[800:]
    assert np.mean([(row.toxicity > 0.5) == toxic[row.doc_id] for row in rows]) > 0.97


def test_toxicity_model_detects_insult_at_end_of_long_text(spark):
    rng = Random(3)
    rows = [(n, random_prose(rng, 40) + " nitwit" * (n % 8 == 0)) for n in range(300)]
    labels = frame(
        spark, [(n, None, int(n % 8 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model = fit_toxicity(frame(spark, rows), labels)
    benign_text = random_prose(rng, 120_000)
    docs = frame(
        spark, [(1, benign_text + " “Nitwits”!"), (2, benign_text), *BLANK_DOCUMENTS]
    )
    scored = score_toxicity(docs, model).collect()
    assert scored[0].toxicity > 0.9 and all(
        0 < row.toxicity < 0.1 for row in scored[1:]
    )
    assert_extra_columns_unchanged(scored)
    assert drop_toxic(docs, model, 0.3).collect() == docs.collect()[1:]


def test_toxicity_model_distinguishes_repeated_term_from_single_mention(spark):
    rng = Random(4)
    mentions = rng.choices([0, 1, 4], weights=[6, 2, 1], k=600)
    rows = [
        (n, random_prose(rng, 40) + " vermin" * count)
        for n, count in enumerate(mentions)
    ]
    labels = frame(
        spark, [(n, None, int(mentions[n] > 1)) for n in range(400)], LABEL_SCHEMA
    )
    docs = frame(spark, rows)
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()[400:]
    assert all((row.toxicity >= 0.3) == (mentions[row.doc_id] > 1) for row in scored)


def test_toxicity_job_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    labels = Corpus(spark, medium_dir).labels()
    rows = sorted(toxicity_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    true_labels = dict(labels.select("doc_id", "toxic").collect())
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[0, 1] <= 0.02 * confusion[0, 0]
        and confusion[1, 1] > 1.5 * confusion[1, 0]
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == rows
