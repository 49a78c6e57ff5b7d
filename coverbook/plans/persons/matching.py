"""Record linkage for persons whose insurance number is mistyped or missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import fold_name, is_full_match, numeric_code, upper_code
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.near_match import find_one_edit_pairs
from coverbook.operators.skew import lookup_join
from coverbook.schemas import (
    AGE,
    NAME,
    INSURANCE_NUMBER,
    VALID_AGE_RANGE,
    PROVINCE,
    PROVISIONAL_NUMBER,
    SEX,
)
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize

# Match weights, in bits, for a non-null form field that agrees or disagrees with a candidate.
AGREEMENT_WEIGHTS = {"sex": 1, "province": 4, "age": 5}
DISAGREEMENT_WEIGHTS = {"sex": -3, "province": -3, "age": -4}
ADJACENT_AGE_WEIGHT = 2
MATCH_THRESHOLD = 4

_MATCH_FIELDS = tuple(AGREEMENT_WEIGHTS)


def find_mistyped_numbers(persons: DataFrame) -> DataFrame:
    """Return pairs of insurance numbers that are one edit apart and share a normalized name."""
    normalized = persons.select(
        fold_name(NAME).alias("folded_name"),
        F.trim(INSURANCE_NUMBER).alias(INSURANCE_NUMBER),
    )
    pairs = find_one_edit_pairs(
        normalized.where(F.col("folded_name") != ""), "folded_name", INSURANCE_NUMBER
    )
    return pairs.toDF("folded_name", "number_a", "number_b")


def match_forms(forms: DataFrame, persons: DataFrame) -> DataFrame:
    """Find the best matching person for each form without a valid insurance number.

    Candidates are blocked on normalized name. A candidate's ``score`` is the sum of the match
    weights for sex, province and age, minus log2 of the candidate count. ``status`` is
    ``matched``, ``ambiguous`` (several numbers tie for the best score), ``weak`` (below the
    threshold) or ``no_candidate``; ``matched_number`` is set only for ``matched``.

    To avoid joining each form to all its candidates, persons are aggregated by every combination
    of match fields. Each form probes only its own few combinations, giving the same best score.
    """
    normalized_forms = forms.select("intake_id", *_normalized_person_columns()).where(
        F.isnull("number")
    )
    unnumbered_forms = materialize(normalized_forms, "unnumbered-forms")
    names = unnumbered_forms.where(F.col("name") != "").select("name").distinct()
    normalized_persons = materialize(
        drop_null_rows(persons.select(_normalized_person_columns()), ["number"]),
        "described-persons",
    )
    candidates = lookup_join(normalized_persons, names, ["name"], "left_semi")
    join_keys = ["name", *_MATCH_FIELDS]
    joined = lookup_join(
        _probes(unnumbered_forms),
        _index_by_match_fields(candidates),
        join_keys,
        "left",
        match_nulls=True,
    )
    has_match = F.isnotnull("numbers")
    best_matches = joined.groupBy("intake_id").agg(
        F.max(F.when(has_match, F.struct("bits", "last"))).alias("best"),
        F.min_by("first", F.when(has_match, F.struct(-F.col("bits"), "first"))).alias(
            "first"
        ),
        F.zeroifnull(F.max("numbers")).alias("namesakes"),
    )
    scored = best_matches.withColumn(
        "score", F.round(F.col("best.bits") - F.log2("namesakes"), 2)
    )
    status = (
        F.when(F.isnull("best"), "no_candidate")
        .when(F.col("score") < MATCH_THRESHOLD, "weak")
        .when(F.col("first") != F.col("best.last"), "ambiguous")
        .otherwise("matched")
    )
    matched_number = F.when(status == "matched", F.col("first")).alias("matched_number")
    return scored.select(
        "intake_id", status.alias("status"), matched_number, "score", "namesakes"
    )


def probable_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate persons: same name, with insurance numbers one edit apart."""
    return find_mistyped_numbers(InputTables(spark, data_dir).persons())


def match_unnumbered_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link registration forms without a valid insurance number to insured persons."""
    inputs = InputTables(spark, data_dir)
    return match_forms(inputs.forms(), inputs.persons())


def _normalized_person_columns() -> list[Column]:
    """Return the normalized number, name and match field columns; invalid values become null."""
    number = upper_code(F.regexp_replace(INSURANCE_NUMBER, r"\h", ""))
    is_valid_number = is_full_match(number, "XH[0-9]{10,11}") & (
        number != PROVISIONAL_NUMBER
    )
    sex = F.when(F.col(SEX).isin("M", "m", "Nam"), "M").when(
        F.col(SEX).isin("F", "f", "Nữ"), "F"
    )
    return [
        F.when(is_valid_number, number).alias("number"),
        fold_name(NAME).alias("name"),
        sex.alias("sex"),
        numeric_code(PROVINCE).alias("province"),
        F.when(
            F.col(AGE).between(*VALID_AGE_RANGE) & (F.col(AGE) > 0), F.col(AGE)
        ).alias("age"),
    ]


def _index_by_match_fields(persons: DataFrame) -> DataFrame:
    """Aggregate numbers by name and each combination of match fields, with null as a wildcard."""
    for field in _MATCH_FIELDS:
        persons = persons.withColumn(field, F.explode(F.array(field, F.lit(None))))
    return persons.groupBy("name", *_MATCH_FIELDS).agg(
        F.count_distinct("number").alias("numbers"),
        F.min("number").alias("first"),
        F.max("number").alias("last"),
    )


def _probes(forms: DataFrame) -> DataFrame:
    """Explode each form into one probe per agreement pattern, with its total weight in ``bits``."""
    probes = forms.withColumn("bits", F.lit(0))
    for field in _MATCH_FIELDS:
        value = F.col(field)
        variants = [
            (value, AGREEMENT_WEIGHTS[field]),
            (F.lit(None), DISAGREEMENT_WEIGHTS[field]),
        ]
        if field == "age":
            variants += [
                (value - 1, ADJACENT_AGE_WEIGHT),
                (value + 1, ADJACENT_AGE_WEIGHT),
            ]
        variant_structs = [
            F.struct(variant.alias("value"), F.lit(weight).alias("bits"))
            for variant, weight in variants
        ]
        field_weight = F.when(value.isNull(), 0).otherwise(F.col("way.bits"))
        probes = probes.withColumn("way", F.explode(F.array(*variant_structs)))
        probes = probes.withColumns(
            {field: F.col("way.value"), "bits": F.col("bits") + field_weight}
        )
    return probes.select("intake_id", "name", *_MATCH_FIELDS, "bits")
