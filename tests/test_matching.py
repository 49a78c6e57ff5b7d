"""Tests for record linkage of forms without an insurance number. All person data is synthetic."""

from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from coverbook.plans.persons import matching
from coverbook.schemas import (
    AGE,
    FORM_SCHEMA,
    NAME,
    INSURANCE_NUMBER,
    PERSON_SCHEMA,
    PROVINCE,
    SEX,
)
from coverbook.sources.inputs import InputTables
from tests.odd_tables import frame


def brute_force_match(form, persons):
    def compute_match_weight(person):
        total = 0
        for attribute, column in (("sex", SEX), ("province", PROVINCE), ("age", AGE)):
            form_value = form[column]
            person_value = person[column]
            if form_value is None:
                continue
            if form_value == person_value:
                total += matching.AGREEMENT_WEIGHTS[attribute]
            elif attribute == "age" and person_value in (
                form_value - 1,
                form_value + 1,
            ):
                total += matching.ADJACENT_AGE_WEIGHT
            else:
                total += matching.DISAGREEMENT_WEIGHTS[attribute]
        return total

    candidates = [
        person for person in persons if form[NAME] and person[NAME] == form[NAME]
    ]
    if not candidates:
        return "no_candidate", None, None
    best_weight = max(map(compute_match_weight, candidates))
    best_numbers = {
        person[INSURANCE_NUMBER]
        for person in candidates
        if compute_match_weight(person) == best_weight
    }
    score = round(
        best_weight - log2(len({person[INSURANCE_NUMBER] for person in candidates})), 2
    )
    if score < matching.MATCH_THRESHOLD:
        return "weak", None, score
    return (
        ("matched", *best_numbers, score)
        if len(best_numbers) == 1
        else ("ambiguous", None, score)
    )


def test_match_forms_agrees_with_brute_force(spark, as_if_large):
    rng = Random(4)

    def make_random_person():
        return {
            NAME: rng.choice([None, "", *["common"] * 12, *"abcdefghijklmnopqrstuv"]),
            SEX: rng.choice([None, "M", "F", "F"]),
            PROVINCE: rng.choice([None, "01", "01", "02"]),
            AGE: rng.choice([None, 30, 31, 32, 50]),
        }

    persons = [
        make_random_person() | {INSURANCE_NUMBER: f"XH{rng.randrange(90):010}"}
        for _ in range(100)
    ]
    forms = [
        make_random_person() | {"intake_id": intake_id} for intake_id in range(200)
    ]
    result_df = matching.match_forms(
        frame(spark, FORM_SCHEMA, forms), frame(spark, PERSON_SCHEMA, persons)
    )
    actual = {
        row.intake_id: (row.status, row.matched_number, row.score)
        for row in result_df.collect()
    }
    assert actual == {
        form["intake_id"]: brute_force_match(form, persons) for form in forms
    }
    assert len({status for status, _, _ in actual.values()}) == 4


def test_matching_meets_precision_and_recall_thresholds_on_masked_numbers(
    spark, medium_dir
):
    inputs = InputTables(spark, medium_dir)
    forms_df = inputs.forms().where(F.col(INSURANCE_NUMBER).rlike("^XH[0-9]+$"))
    ground_truth = dict(forms_df.select("intake_id", INSURANCE_NUMBER).collect())
    known_numbers = {row[INSURANCE_NUMBER] for row in inputs.persons().collect()}
    result_df = matching.match_forms(
        forms_df.withColumn(INSURANCE_NUMBER, F.lit("N/A")), inputs.persons()
    )
    matches = result_df.where(F.col("status") == "matched").collect()
    true_positives = sum(
        row.matched_number == ground_truth[row.intake_id] for row in matches
    )
    assert true_positives >= 0.9 * len(matches)
    assert true_positives >= 0.6 * sum(
        number in known_numbers for number in ground_truth.values()
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_returns_one_result_per_form_without_valid_number(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forms = InputTables(spark, data_dir).forms().collect()
    expected = [
        row.intake_id
        for row in forms
        if not (row[INSURANCE_NUMBER] or "").startswith("XH0000")
    ]
    results = matching.match_unnumbered_persons(spark, data_dir).collect()
    assert sorted(row.intake_id for row in results) == sorted(expected)
