"""URL classification using the likelihood ratio of two character-level language models.

Each is a variable-order Markov model: a context is used only if it reaches a minimum count, and is
interpolated with the next shorter one by Witten-Bell smoothing. A URL's score is its mean
log-likelihood ratio per character, which Platt scaling converts to a probability.

Characters are mapped to a small alphabet. This bounds the number of distinct n-grams, so they can
be counted exactly over all examples and scoring needs only a fixed-size lookup table.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm.batches import decode_text_chunks
from coverbook.llm.columns import logistic, text_bytes
from coverbook.llm.fitting import minimize, sigmoid

# Symbols, in order: URL boundary, unknown character, any digit, letters, and URL punctuation.
ALPHABET = "$*0" + string.ascii_lowercase + ".-/:?=&#_%"
MAX_CONTEXT_LENGTH = 3

_END, _OTHER = 0, 1
_NGRAM_COUNT = len(ALPHABET) ** (MAX_CONTEXT_LENGTH + 1)
_HOLDOUT_MODULUS = 5
_SCORE_DIGITS = 3


@dataclass(frozen=True)
class UrlModel:
    """N-gram log-likelihood ratios, and the linear map from a score to acceptance log odds."""

    log_ratios: np.ndarray
    slope: float
    intercept: float


def fit_url_model(
    examples: DataFrame,
    label_col: str = "accepted",
    url_col: str = "url",
    min_context_count: int = 3,
) -> UrlModel:
    """Fit both language models on all rows whose boolean ``label_col`` is not null.

    To calibrate the score, a fifth of the URLs is first held out and scored by models trained on
    the rest. The split is by hash, so duplicates stay together. Null URLs are treated as empty,
    and rows are not deduplicated. With no examples, every URL gets a probability of 0.5.
    """
    df = examples.select(
        F.col(label_col).alias("accepted"), text_bytes(url_col).alias("url")
    ).dropna()
    df = df.withColumn("held_out", F.xxhash64("url") % _HOLDOUT_MODULUS == 0)
    partial_counts = df.mapInArrow(_count_ngrams, "cell bigint, count bigint")
    indices, totals = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros(4 * _NGRAM_COUNT)
    counts[indices.to_numpy()] = totals.to_numpy()
    train_counts, holdout_counts = counts.reshape(2, 2, _NGRAM_COUNT)

    score = _score(
        examples.sparkSession,
        _log_ratios(train_counts, min_context_count),
        F.col("url"),
    )
    histogram = (
        df.where("held_out").groupBy(F.round(score, _SCORE_DIGITS), "accepted").count()
    )
    class_sizes = (train_counts + holdout_counts)[:, _END :: len(ALPHABET)].sum(axis=1)
    slope, intercept = _calibrate(
        np.array(sorted(histogram.collect())).reshape(-1, 3), class_sizes
    )
    return UrlModel(
        _log_ratios(train_counts + holdout_counts, min_context_count), slope, intercept
    )


def score_urls(df: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``log_ratio``, the score of the full URL, and its ``accept_probability``."""
    score = _score(df.sparkSession, model.log_ratios, text_bytes(url_col))
    log_odds = model.slope * F.col("log_ratio") + model.intercept
    return df.withColumn("log_ratio", score).withColumn(
        "accept_probability", logistic(log_odds)
    )


def smoothed_probabilities(counts: np.ndarray, min_context_count: int) -> np.ndarray:
    """Return the smoothed probability of each n-gram's last symbol given its context."""
    alphabet_size = len(ALPHABET)
    counts = counts.reshape([alphabet_size] * (MAX_CONTEXT_LENGTH + 1))
    probs = np.full(alphabet_size, 1 / alphabet_size)
    for num_dropped in range(MAX_CONTEXT_LENGTH, -1, -1):
        observed = counts.sum(axis=tuple(range(num_dropped)))
        observed *= observed.sum(axis=-1, keepdims=True) >= min_context_count
        num_distinct = np.maximum(1, np.count_nonzero(observed, axis=-1, keepdims=True))
        probs = (observed + num_distinct * probs) / (
            observed.sum(-1, keepdims=True) + num_distinct
        )
    return probs.ravel()


def _log_ratios(counts_by_class: np.ndarray, min_context_count: int) -> np.ndarray:
    rejected, accepted = (
        smoothed_probabilities(c, min_context_count) for c in counts_by_class
    )
    return np.log(accepted / rejected).astype(np.float32)


def _calibrate(histogram: np.ndarray, class_sizes: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to (score, label, count) rows, or use the prior if a class is missing."""
    score, accepted, count = histogram.T
    prior = np.array([0.0, np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))])
    # Platt's smoothed targets keep the slope finite when the classes are perfectly separable.
    num_positive = count @ accepted
    num_negative = count @ (1 - accepted)
    if not num_positive or not num_negative:
        return tuple(prior.tolist())
    target = np.where(
        accepted > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[0] * score + params[1]
        error = count * (sigmoid(log_odds) - target)
        loss = count @ (np.logaddexp(0, log_odds) - target * log_odds)
        return loss, np.array([error @ score, error.sum()])

    return tuple(minimize(objective, prior).tolist())


def _extract_ngrams(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and id of the n-gram ending at each character and at each URL's end."""
    normalized = (
        "0" if chr(code).isdigit() else chr(code).lower() for code in range(128)
    )
    symbol_lookup = np.array(
        [max(_OTHER, ALPHABET.find(character)) for character in normalized]
    )
    lengths = np.array([len(url) for url in urls])
    char_row_idx = np.repeat(np.arange(len(urls)), lengths)
    symbols = np.full(lengths.sum() + MAX_CONTEXT_LENGTH * len(urls) + 1, _END)
    code_points = np.frombuffer("".join(urls).encode("utf-32-le"), "<u4")
    positions = np.arange(len(char_row_idx)) + MAX_CONTEXT_LENGTH * (char_row_idx + 1)
    symbols[positions] = symbol_lookup.take(code_points, mode="clip")
    row_idx = np.repeat(np.arange(len(urls)), lengths + 1)
    starts = np.arange(len(row_idx)) + (MAX_CONTEXT_LENGTH - 1) * row_idx
    ngram_ids = np.zeros(len(row_idx), np.int64)
    for offset in range(MAX_CONTEXT_LENGTH + 1):
        ngram_ids = ngram_ids * len(ALPHABET) + symbols[starts + offset]
    return row_idx, ngram_ids


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(4 * _NGRAM_COUNT, np.int64)
    for batch in batches:
        table_idx = 2 * np.asarray(batch["held_out"]) + np.asarray(batch["accepted"])
        for rows, urls in decode_text_chunks(batch["url"]):
            row_idx, ngram_ids = _extract_ngrams(urls)
            np.add.at(counts, table_idx[rows][row_idx] * _NGRAM_COUNT + ngram_ids, 1)
    indices = np.flatnonzero(counts)
    yield pa.record_batch([indices, counts[indices]], names=["cell", "count"])


def _score(spark: SparkSession, log_ratios: np.ndarray, url_bytes: Column) -> Column:
    ratios_bc = spark.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("double")
    def mean_log_ratio(batch: pa.Array) -> pa.Array:
        scores = np.zeros(len(batch))
        for rows, urls in decode_text_chunks(batch):
            row_idx, ngram_ids = _extract_ngrams(urls)
            scores[rows] = np.bincount(
                row_idx, ratios_bc.value[ngram_ids]
            ) / np.bincount(row_idx)
        return pa.array(scores)

    return mean_log_ratio(url_bytes)
