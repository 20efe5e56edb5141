"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is linear in its features, and one document is preferred to another with
probability ``sigmoid(difference of strengths)``. Preferences do not determine an intercept, so the
classification threshold is set at a quantile of the strengths across the corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import Carried, apply_text_udf, sanitize_text
from tallyflow.llm.labelled import LabelledSample, Preference
from tallyflow.llm.words import tokenize_whitespace

_COMMON_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\r",
    "\n",
    ".,;:'\"()-",
    "!?",
)
# Strengths are clipped to this range and quantized to this precision to bound the histogram size.
_MAX_LOGIT = 50
_BINS_PER_LOGIT = 100


def _build_byte_classes() -> np.ndarray:
    """Build a 256-entry mask for each common character class, then for other ASCII and for non-ASCII bytes."""
    codes = np.arange(256)
    common_masks = [
        np.isin(codes, list(chars.encode())) for chars in _COMMON_CHAR_CLASSES
    ]
    return np.array(
        [*common_masks, (codes < 128) & ~np.any(common_masks, axis=0), codes >= 128],
        float,
    )


_BYTE_CLASSES = _build_byte_classes()


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return a feature vector of character, word length and repetition statistics for each full text."""
    words = tokenize_whitespace(texts, lower=True)
    all_hashes, rows = words.hashes(), []
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        hashes = all_hashes[start:end]
        lengths = words.lengths[start:end]
        n_words = max(end - start, 1)
        byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
            len(text), 1
        )
        lines = [line for line in text.split(b"\n") if line] or [b""]
        word_counts = (
            np.count_nonzero(lengths == 1),
            np.count_nonzero(lengths <= 3),
            np.count_nonzero(lengths > 20),
            _count_adjacent_duplicates(hashes),
            _count_adjacent_duplicates(np.sort(hashes)),
            _count_adjacent_duplicates(np.sort(hashes[1:] + 3 * hashes[:-1])),
        )
        ratios = np.array(
            [
                *_BYTE_CLASSES @ byte_freqs,
                *np.divide(word_counts, n_words),
                1 - len(set(lines)) / len(lines),
            ]
        )
        entropy = -byte_freqs @ np.log(byte_freqs + 1e-12)
        log_lengths = np.log1p([n_words, lengths.sum() / n_words, n_words / len(lines)])
        rows.append(np.concatenate([ratios, np.sqrt(ratios), log_lengths, [entropy]]))
    return np.array(rows)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weighted ridge logistic regression by Newton's method, treating every row as a positive example."""
    coefficients = np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, -features @ candidate)
            + ridge * candidate @ candidate / 2
        )

    for _ in range(100):
        error = _sigmoid(-features @ coefficients)
        hessian = (
            features.T * (weights * error * (1 - error))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (weights * error) - ridge * coefficients
        )
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        coefficients = coefficients + step
        if np.abs(step).max() < 1e-7:
            break
    return coefficients


def fit_preferences(
    winners: np.ndarray,
    losers: np.ndarray,
    votes: np.ndarray | None = None,
    ridge: float = 1e-3,
) -> np.ndarray:
    """Fit Bradley-Terry weights by minimizing logistic loss on pairwise feature differences."""
    votes = np.ones(len(winners)) if votes is None else votes
    scale = np.concatenate([winners, losers]).std(axis=0) + 0.01
    return _fit_logistic((winners - losers) / scale, votes / votes.sum(), ridge) / scale


@dataclass(frozen=True)
class QualityModel:
    """Linear model calibrated so that a text's strength is its log-odds of being high quality."""

    weights: np.ndarray
    offset: float

    def steps(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's strength quantized to an integer bin. Blank texts get the lowest bin."""
        strengths = np.clip(
            extract_text_features(texts) @ self.weights + self.offset,
            -_MAX_LOGIT,
            _MAX_LOGIT,
        )
        has_words = [bool(text.strip()) for text in texts]
        return np.rint(
            np.where(has_words, strengths, -_MAX_LOGIT) * _BINS_PER_LOGIT
        ).astype(np.int64)


def _build_fallback_model() -> QualityModel:
    return QualityModel(np.zeros(extract_text_features([b""]).shape[1]), _MAX_LOGIT)


def _build_feature_matrix(texts: Sequence[bytes]) -> np.ndarray:
    """Extract features one text at a time to keep the intermediate word arrays small."""
    return np.vstack([extract_text_features([text]) for text in texts])


def train_on_preferences(preferences: Sequence[Preference]) -> QualityModel:
    """Train a model on pairwise preferences. If there are none, all non-blank texts score the same.

    Preferences give no absolute quality threshold, so strengths are centred on the mean of the training
    texts. Pass an explicit ``reject_share`` to :func:`score_quality`.
    """
    if not preferences:
        return _build_fallback_model()
    winners = _build_feature_matrix([preference.winner for preference in preferences])
    losers = _build_feature_matrix([preference.loser for preference in preferences])
    weights = fit_preferences(
        winners, losers, np.array([preference.votes for preference in preferences])
    )
    return QualityModel(weights, -float(np.mean((winners + losers) @ weights) / 2))


def train_quality(
    sample: LabelledSample, *, pairs_per_text: int = 8, seed: int = 0
) -> QualityModel:
    """Train a model on seeded random pairs in which a text with label 1 is preferred to one with label 0.

    If either class is missing from the sample, all non-blank texts score the same.
    """
    if not sample.positives or not sample.negatives:
        return _build_fallback_model()
    pos = _build_feature_matrix(sample.positives)
    neg = _build_feature_matrix(sample.negatives)
    n_pairs = pairs_per_text * max(len(pos), len(neg))
    rng = np.random.default_rng(seed)
    weights = fit_preferences(
        *(features[rng.permutation(n_pairs) % len(features)] for features in (pos, neg))
    )

    strengths = np.concatenate([pos, neg]) @ weights
    labels = np.repeat([1, -1], [len(pos), len(neg)])
    sample_weights = np.where(
        labels > 0,
        sample.positive_share / len(pos),
        (1 - sample.positive_share) / len(neg),
    )
    signed_features = np.column_stack([labels * (strengths - strengths.mean()), labels])
    slope, intercept = _fit_logistic(signed_features, sample_weights, 0.1 / len(labels))
    return QualityModel(weights * slope, intercept - slope * strengths.mean())


def _find_quantile_threshold(
    histogram: np.ndarray, reject_share: float | None
) -> float:
    """Return the cut point between non-empty bins whose rejection rate is closest to ``reject_share``."""
    bins, counts = histogram.reshape(-1, 2).T
    if not len(bins):
        return 0.0
    target_count = (
        counts @ _sigmoid(-bins / _BINS_PER_LOGIT)
        if reject_share is None
        else reject_share * counts.sum()
    )
    thresholds = np.concatenate(
        [[bins[0] - 0.5], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 0.5]]
    )
    return float(
        thresholds[
            np.abs(
                np.cumulative_sum(counts, include_initial=True) - target_count
            ).argmin()
        ]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    reject_share: float | None = None,
    cutoff: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Score every document and mark those below a corpus-wide strength quantile as rejected.

    The quantile is ``reject_share``, which defaults to the model's expected fraction of low-quality
    documents. It is computed from a histogram of at most 10,001 rows, so texts are scanned twice and never
    shuffled. Adds ``strength``, a ``score`` from 0 to 1 that increases with strength and equals ``cutoff``
    at the quantile, and ``predicted`` (1 if ``score >= cutoff``). Null and blank texts get the lowest score.
    Ties and duplicate rows get the same prediction.
    """
    passthrough = Carried(
        docs, step=apply_text_udf(model.steps, "bigint", sanitize_text(text_column))
    )
    threshold = _find_quantile_threshold(
        np.array(sorted(passthrough.rows.groupBy("step").count().collect())),
        reject_share,
    )
    log_odds = (F.col("step") - threshold) / _BINS_PER_LOGIT + math.log(
        cutoff / (1 - cutoff)
    )
    score = 1 / (1 + F.exp(-log_odds))
    strength = F.col("step") / _BINS_PER_LOGIT
    return passthrough.restore(
        passthrough.rows,
        strength=strength,
        score=score,
        predicted=(score >= cutoff).cast("int"),
    )
