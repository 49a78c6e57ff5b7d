"""Predict the source system's error flag so that suspect records can be reviewed early."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import utc_midnight
from coverbook.plans.models.linear import feature_vector, linear_score
from coverbook.plans.records.quality import record_rules
from coverbook.plans.records.replies import parse_response_periods
from coverbook.schemas import ARREARS_RATIOS, EMPLOYER
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize


def score_records(records: DataFrame, train_before: date) -> DataFrame:
    """Fit a logistic regression on labelled records before ``train_before`` and score the rest.

    Returns ``id``, ``is_errors`` and ``error_probability`` for each distinct scored record.
    """
    features = _build_features()
    is_training = F.col("is_errors").isin(0, 1) & (
        F.col("created_at") < utc_midnight(train_before)
    )
    examples = records.withColumns(
        features | {"trains": F.coalesce(is_training, F.lit(False))}
    )
    examples = examples.select("id", "is_errors", "trains", *features).distinct()
    examples = materialize(examples, "error-signals")
    probability = _fit_probability_expression(examples.where("trains"), list(features))
    scoring_df = examples.where(~F.col("trains"))
    return scoring_df.select("id", "is_errors", probability.alias("error_probability"))


def predict_error_flag(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict error probabilities for archive records that are unlabelled or past the cutoff."""
    return score_records(InputTables(spark, data_dir).records(), train_before)


def _build_features() -> dict[str, Column]:
    """Build 0/1 flags (rule violations, missing employer, failed response) and an arrears ratio."""
    flags = record_rules() | {
        "no_employer": F.isnull(EMPLOYER),
        "failed_reply": F.isnotnull("raw_response")
        & parse_response_periods("raw_response").isNull(),
        "back_payment": F.col("truy_dong") == 1,
    }
    ratios = [
        F.when(F.col(name).between(0, 1), F.col(name))
        for name in ARREARS_RATIOS.values()
    ]
    features = flags | {"arrears": F.round(F.greatest(*ratios), 2)}
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _fit_probability_expression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    # The features have low cardinality, so train on weighted distinct rows instead of all records.
    weighted_examples = materialize(
        train_df.groupBy("is_errors", *feature_cols).count(), "error-cases"
    )
    label_counts = dict(weighted_examples.groupBy("is_errors").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    regression = LogisticRegression(
        labelCol="is_errors", weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = regression.fit(
        weighted_examples.select("is_errors", "count", feature_vector(feature_cols))
    )
    return 1 / (
        1
        + F.exp(
            -linear_score(model.intercept, model.coefficients.toArray(), feature_cols)
        )
    )
