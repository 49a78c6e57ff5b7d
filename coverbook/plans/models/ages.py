"""Estimate a person's age from the length of their insurance history."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import month_index, total_months
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.skew import lookup_join
from coverbook.plans.models.linear import feature_vector, linear_score
from coverbook.schemas import AGE, INSURANCE_NUMBER
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize

YOUNGEST, OLDEST = 15, 100
_CAREER_FEATURES = ("span_years", "social_years", "health_years")


def estimate_ages(persons: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate ages for rows with a missing or invalid age and for all rows in the latest batch.

    The regression is trained on the remaining rows, so the latest batch serves as a holdout set.
    Rows whose insurance number has no usable history fall back to the mean age.
    """
    latest_batch = persons.agg(F.max("batch_no")).first()[0]
    is_training = F.col(AGE).between(YOUNGEST, OLDEST) & (
        F.col("batch_no") != F.lit(latest_batch)
    )
    examples = persons.select(
        INSURANCE_NUMBER,
        AGE,
        "batch_no",
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    examples = materialize(
        lookup_join(
            examples, _build_career_features(records), [INSURANCE_NUMBER], "left"
        ),
        "careers",
    )
    prediction = _fit_age_expression(examples.where("trains"))
    return examples.where(~F.col("trains")).select(
        INSURANCE_NUMBER,
        AGE,
        "batch_no",
        F.isnotnull("has_record").alias("has_record"),
        F.least(F.greatest(prediction, F.lit(YOUNGEST)), F.lit(OLDEST)).alias(
            "estimated_age"
        ),
    )


def estimate_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the insured persons' missing or invalid ages from the archive."""
    inputs = InputTables(spark, data_dir)
    return estimate_ages(inputs.persons(), inputs.records())


def _build_career_features(records: DataFrame) -> DataFrame:
    """Build three years-worked features per insurance number, filling nulls from one another."""
    span = month_index("thang_kt") - month_index("thang_bd")
    durations = dict(
        zip(_CAREER_FEATURES, (span, total_months("tg_bhxh"), total_months("tg_bhyt")))
    )
    with_durations = drop_null_rows(records, [INSURANCE_NUMBER]).withColumns(durations)
    max_months = 12 * (OLDEST - YOUNGEST)
    avg_years = {
        name: F.avg(F.when(F.col(name).between(0, max_months), F.col(name))) / 12
        for name in _CAREER_FEATURES
    }
    features = [
        F.coalesce(avg_years[name], *avg_years.values()).alias(name)
        for name in _CAREER_FEATURES
    ]
    return with_durations.groupBy(INSURANCE_NUMBER).agg(
        *features, F.lit(True).alias("has_record")
    )


def _fit_age_expression(train_df: DataFrame) -> Column:
    mean_age, example_count = train_df.agg(
        F.avg(AGE), F.count(_CAREER_FEATURES[0])
    ).first()
    fallback = F.lit((YOUNGEST + OLDEST) / 2 if mean_age is None else mean_age)
    if example_count <= len(_CAREER_FEATURES):
        return fallback
    # The normal equation solver needs one pass; light regularization handles collinear features.
    regression = LinearRegression(labelCol=AGE, solver="normal", regParam=0.01)
    model = regression.fit(
        drop_null_rows(train_df, _CAREER_FEATURES).select(
            AGE, feature_vector(_CAREER_FEATURES)
        )
    )
    score = linear_score(
        model.intercept, model.coefficients.toArray(), _CAREER_FEATURES
    )
    return F.coalesce(score, fallback)
