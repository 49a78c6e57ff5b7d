"""Toxicity scoring with a factorization machine over hashed words and stems.

Each term has a linear weight and a short latent factor vector. Every pair of terms in a text adds
the inner product of their factors to the log odds (Rendle, "Factorization machines", 2010), so the
model can learn that a word is an insult only when it co-occurs with the mention of a group.
Pairwise interactions use binary presence. Individually predictive terms weigh more when repeated,
which separates abuse from an incidental match. Other terms ignore frequency, and length is not a
feature, so a long harmless text neither inflates nor dilutes the score.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from coverbook.llm.columns import logistic
from coverbook.llm.examples import SampleLimits, collect_labelled_terms, score_texts
from coverbook.llm.fitting import minimize, sigmoid
from coverbook.llm.terms import TermCounts, word_terms

# Prior variances of a relevant term's weight, an irrelevant term's weight, and a latent factor.
_RELEVANT_VARIANCE = 50.0
_IDLE_VARIANCE = 0.001
_FACTOR_VARIANCE = 0.05
# With n terms, the prior odds that a term is relevant are n ** -_EVIDENCE_DISCOUNT.
_EVIDENCE_DISCOUNT = 0.7
# Upper bound on a repeated term's contribution, relative to a single occurrence.
_TF_SATURATION = 4

_TERM_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted hashes, ``terms``, with a weight and a factor vector for each.

    A term's ``relevance``, from 0 to 1, scales the contribution of its repeated occurrences.
    """

    bias: float
    terms: np.ndarray
    relevance: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, term_counts: TermCounts) -> np.ndarray:
        """Compute the log odds that each text is toxic, in time linear in its number of terms."""
        row_idx, term_idx, tf = _sparse_term_features(
            term_counts, self.terms, self.relevance
        )
        logits = self.bias + np.bincount(
            row_idx, self.weights[term_idx] * tf, term_counts.rows
        )
        for factor in self.factors.T:
            values = factor[term_idx]
            logits += np.bincount(row_idx, values, term_counts.rows) ** 2 / 2
            logits -= np.bincount(row_idx, values**2, term_counts.rows) / 2
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: SampleLimits = SampleLimits(),
    vocab_size: int = 1024,
    rank: int = 4,
) -> ToxicityModel:
    """Fit the model on a labelled sample capped by ``limits``. A positive label means toxic.

    The model has at most ``vocab_size`` terms, with ``rank`` factors each. See
    :func:`collect_labelled_terms` for null and duplicate handling. Unless both classes are
    present, every text gets the same score: 1 if all examples were toxic, otherwise 0.
    """
    label_df = labels.select(id_col, label_col)
    term_counts, y = collect_labelled_terms(
        docs, label_df, word_terms, limits, id_col, text_col
    )
    return _fit_factorization_machine(term_counts, y > 0, vocab_size, rank)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability column.

    Each row is scored independently on its full text, without a shuffle, so duplicates get the
    same score. Null and empty texts score the same as any text with no vocabulary terms.
    Empty input gives empty output. An existing ``toxicity`` is replaced; other columns are kept.
    """
    return docs.withColumn("toxicity", _toxicity_probability(docs, model, text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.where(_toxicity_probability(docs, model, text_col) < threshold)


def _toxicity_probability(
    docs: DataFrame, model: ToxicityModel, text_col: str
) -> Column:
    return logistic(
        score_texts(docs.sparkSession, text_col, word_terms, model.log_odds)
    )


def _fit_factorization_machine(
    term_counts: TermCounts, toxic: np.ndarray, vocab_size: int, rank: int
) -> ToxicityModel:
    """Minimise the log loss with an L2 penalty that is weaker for more relevant terms."""
    if toxic.all() or not toxic.any():
        bias = np.inf if toxic.any() else -np.inf
        empty = np.zeros(0)
        return ToxicityModel(
            bias, empty.astype(np.int64), empty, empty, np.zeros((0, rank))
        )
    terms, relevance = _select_vocabulary(term_counts, toxic, vocab_size)
    features = np.zeros((term_counts.rows, len(terms)), np.float32)
    for row_slice, batch in term_counts.parts(_TERM_BATCH_SIZE):
        row_idx, term_idx, tf = _sparse_term_features(batch, terms, relevance)
        features[row_slice.start + row_idx, term_idx] = tf
    presence = np.sign(features)
    variances = _IDLE_VARIANCE + _RELEVANT_VARIANCE * relevance
    prior_std = np.sqrt(
        np.column_stack([variances, np.full((len(terms), rank), _FACTOR_VARIANCE)])
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[1:].reshape(prior_std.shape) * prior_std
        weights = coefs[:, 0].astype(np.float32)
        factors = coefs[:, 1:]
        sq_norms = (factors**2).sum(axis=1)
        sums = (
            presence @ np.column_stack([sq_norms, factors]).astype(np.float32)
        ).astype(float)
        interactions = ((sums[:, 1:] ** 2).sum(axis=1) - sums[:, 0]) / 2
        log_odds = params[0] + interactions + features @ weights
        error = sigmoid(log_odds) - toxic
        sums[:, 0] = 1
        gradient = ((sums.T * error).astype(np.float32) @ presence).T.astype(float)
        gradient[:, 1:] -= gradient[:, :1] * factors
        gradient[:, 0] = error.astype(np.float32) @ features
        loss = np.logaddexp(0, np.where(toxic, -log_odds, log_odds)).sum()
        param_gradient = np.r_[error.sum(), (gradient * prior_std).ravel() + params[1:]]
        return loss + params[1:] @ params[1:] / 2, param_gradient

    # All-zero factors have zero gradient, so initialise them with small seeded random values.
    initial = np.random.default_rng(0).normal(0, 0.1, prior_std.shape)
    initial[:, 0] = 0
    optimum = minimize(
        objective, np.r_[np.log(toxic.mean() / (1 - toxic.mean())), initial.ravel()]
    )
    coefs = optimum[1:].reshape(prior_std.shape) * prior_std
    return ToxicityModel(float(optimum[0]), terms, relevance, coefs[:, 0], coefs[:, 1:])


def _select_vocabulary(
    term_counts: TermCounts, toxic: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms to model and the probability that each is individually predictive.

    Half are the terms whose saturated frequency differs most between classes, by a G-test. The
    others are the most frequent remaining terms, which may be predictive only in interactions.
    """
    terms, _ = np.unique(term_counts.term, return_counts=True)
    observed = np.zeros((2, len(terms)))
    for row_slice, batch in term_counts.parts(_TERM_BATCH_SIZE):
        indices = toxic[row_slice][batch.row].astype(np.intp), np.searchsorted(
            terms, batch.term
        )
        np.add.at(observed, indices, _saturate_counts(batch.count))
    priority = observed.sum(axis=0)
    expected = np.outer(observed.sum(axis=1) / observed.sum(), priority)
    evidence = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    priority[np.argsort(-evidence, kind="stable")[: vocab_size // 2]] = np.inf
    selected = np.sort(np.argsort(-priority, kind="stable")[:vocab_size])
    return terms[selected], sigmoid(
        evidence[selected] - _EVIDENCE_DISCOUNT * np.log(len(terms))
    )


def _sparse_term_features(
    term_counts: TermCounts, terms: np.ndarray, relevance: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features for ``terms`` in COO format: row indices, term indices and values."""
    term_idx = np.searchsorted(terms, term_counts.term)
    in_vocab = np.append(terms, -1)[term_idx] == term_counts.term
    tf_boost = (_saturate_counts(term_counts.count[in_vocab]) - 1) * relevance[
        term_idx[in_vocab]
    ]
    return term_counts.row[in_vocab], term_idx[in_vocab], 1 + tf_boost


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Apply term frequency saturation: 1 for one occurrence, with diminishing gains after that."""
    return counts / (counts + _TF_SATURATION - 1) * _TF_SATURATION
