"""Grade document quality with ordinal regression on hashed terms.

In the cumulative-link model (McCullagh, "Regression models for ordinal data", 1980) all grades
share one linear score of the text. Ordered thresholds separate the grades: the log odds of reaching
a grade are the score minus that grade's threshold.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import logistic, unique_column_name
from coverbook.llm.examples import SampleLimits, collect_labelled_terms, score_texts
from coverbook.llm.fitting import minimize, sigmoid
from coverbook.llm.terms import TermCounts, style_terms

WEIGHT_COUNT = 2**18


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, a threshold for each but the first, and a weight per hash bucket."""

    grades: list[int]
    thresholds: list[float]
    weights: np.ndarray

    def score(self, term_counts: TermCounts) -> np.ndarray:
        """Return the linear score of each text, or ``-inf`` if it has no terms."""
        buckets, values = _hash_features(term_counts)
        scores = np.bincount(
            term_counts.row, self.weights[buckets] * values, term_counts.rows
        )
        return np.where(
            np.bincount(term_counts.row, minlength=term_counts.rows) > 0,
            scores,
            -np.inf,
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: SampleLimits = SampleLimits(),
    l2_penalty: float = 0.02,
) -> QualityModel:
    """Fit the model on a sample of integer ratings, bounded by ``limits``.

    The model uses the grades present in the sample, and ``l2_penalty`` sets the regularisation
    strength. See :func:`collect_labelled_terms` for null and duplicate handling. With fewer than
    two grades there is nothing to fit, and the model has no thresholds.
    """
    labels = ratings.select(id_col, grade_col)
    term_counts, targets = collect_labelled_terms(
        docs, labels, style_terms, limits, id_col, text_col
    )
    grades, levels = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], np.zeros(WEIGHT_COUNT))
    # Process in chunks to keep each iteration's temporary arrays small.
    chunks = [
        (rows, np.bincount(chunk.row), *_hash_features(chunk))
        for rows, chunk in term_counts.parts(2**18)
    ]
    n_thresholds = len(grades) - 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params = params[:n_thresholds]
        weights = params[n_thresholds:]
        scores = np.zeros(len(levels))
        grad_weights = np.zeros(WEIGHT_COUNT)
        for rows, sizes, buckets, values in chunks:
            scores[rows] = np.add.reduceat(
                weights[buckets] * values, np.cumsum(sizes) - sizes
            )
        loss, grad_scores, grad_threshold_params = ordinal_loss(
            scores, levels, threshold_params
        )
        for rows, sizes, buckets, values in chunks:
            np.add.at(
                grad_weights, buckets, np.repeat(grad_scores[rows], sizes) * values
            )
        return (
            loss + l2_penalty / 2 * weights @ weights,
            np.r_[grad_threshold_params, grad_weights + l2_penalty * weights],
        )

    solution = minimize(objective, np.zeros(n_thresholds + WEIGHT_COUNT))
    return QualityModel(
        grades.tolist(),
        _thresholds(solution[:n_thresholds]).tolist(),
        solution[n_thresholds:],
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of reaching ``least_grade``) and ``selected``.

    A document is selected if that probability is at least ``min_probability``. Each row is graded
    independently on its full text, without a shuffle, so duplicates get the same result. Texts
    that are null, empty or all spaces get the lowest grade. A model fitted on no ratings returns
    nulls and selects every row.
    Empty input returns no rows. Columns with the output names are replaced; others pass through.
    """
    score_col = unique_column_name(docs, "score")
    scored = docs.withColumn(
        score_col, score_texts(docs.sparkSession, text_col, style_terms, model.score)
    )
    predictions = _prediction_columns(
        F.col(score_col), model, least_grade, min_probability
    )
    return scored.withColumns(predictions).drop(score_col)


def select_documents(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that :func:`grade_documents` selects, leaving the columns unchanged."""
    score = score_texts(docs.sparkSession, text_col, style_terms, model.score)
    return docs.where(
        _prediction_columns(score, model, least_grade, min_probability)["selected"]
    )


def ordinal_loss(
    scores: np.ndarray, levels: np.ndarray, threshold_params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for ``scores`` and ``threshold_params``.

    ``threshold_params`` holds the first threshold, then the log gaps, so thresholds stay ordered.
    """
    edges = np.r_[-np.inf, _thresholds(threshold_params), np.inf]
    upper = edges[levels + 1] - scores
    lower = edges[levels] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_upper = -sigmoid(-upper) - (1 - gap_factor) / gap_factor
    grad_lower = sigmoid(lower) + (1 - gap_factor) / gap_factor
    grad_edges = np.bincount(
        np.r_[levels + 1, levels], np.r_[grad_upper, grad_lower], len(edges)
    )
    grad_threshold_params = (
        np.cumsum(grad_edges[-2:0:-1])[::-1] * np.r_[1, np.exp(threshold_params[1:])]
    )
    return loss.sum(), -(grad_upper + grad_lower), grad_threshold_params


def _prediction_columns(
    score: Column, model: QualityModel, least_grade: int, min_probability: float
) -> dict[str, Column]:
    expected_grade = tail_probability = F.lit(None).cast("double")
    if model.grades:
        expected_grade = F.lit(float(model.grades[0]))
        tail_probability = F.lit(float(least_grade <= model.grades[0]))
    for (lower, upper), threshold in zip(
        pairwise(model.grades), model.thresholds, strict=True
    ):
        prob_at_least_upper = logistic(score - threshold)
        expected_grade += (upper - lower) * prob_at_least_upper
        if lower < least_grade <= upper:
            tail_probability = prob_at_least_upper
    selected = F.coalesce(tail_probability >= min_probability, F.lit(True))
    return {
        "expected_grade": expected_grade,
        "tail_probability": tail_probability,
        "selected": selected,
    }


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[threshold_params[0], np.exp(threshold_params[1:])])


def _hash_features(term_counts: TermCounts) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's hash bucket and the square root of its length-normalised frequency."""
    totals = np.bincount(term_counts.row, term_counts.count, term_counts.rows).astype(
        np.float32
    )
    frequencies = term_counts.count.astype(np.float32) / totals[term_counts.row]
    return (term_counts.term % WEIGHT_COUNT).astype(np.int32), np.sqrt(frequencies)
