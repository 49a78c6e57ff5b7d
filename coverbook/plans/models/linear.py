"""Feature assembly and scoring helpers for Spark ML linear models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble columns into the ``features`` vector for estimators. Values must be non-null."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def linear_score(
    intercept: float, coefficients: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    """Return a model's linear predictor as a column expression, so scoring needs no vectors."""
    terms = zip(coefficients, feature_cols, strict=True)
    return sum(
        (float(weight) * F.col(name) for weight, name in terms), F.lit(float(intercept))
    )
