"""Toxicity classification by compression distance.

One zstandard dictionary is trained on non-toxic text and another on toxic text. Each window of a
document is compressed with and without the toxic dictionary. The raw score is the maximum bytes saved
over any contiguous span of windows, which detects both concentrated and sparse toxic content.

Two steps help detect a few toxic words in a long document. First, each word is encoded as fixed-width
hashed features, two for its prefixes and one for the full word, so that only whole features match and
short and long words carry equal weight. Second, since most of a toxic document is non-toxic text, the
toxic dictionary is trained only on the features that discriminate between the two classes.
"""

from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tallyflow.llm.frames import (
    Columns,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from tallyflow.llm.labelled import LabelledSample
from tallyflow.llm.words import lengths_to_offsets, mix64, tokenize_alphanumeric

# Prefix length in bytes for each of a word's features; None means the full word.
_PREFIX_LENGTHS = (5, 7, None)
_WINDOW_WORDS = 32
_WINDOW_BYTES = _WINDOW_WORDS * len(_PREFIX_LENGTHS) * 8
# Bytes subtracted from each window's savings, so that spurious matches don't accumulate in long texts.
_WINDOW_PENALTY = 1
_DICTIONARY_BYTES = 16 * 1024
# Windows sampled for the non-toxic dictionary; the trainer needs about 100x the dictionary size.
_TRAINING_WINDOWS = 5000
# zstandard stores a window raw unless compression saves a few bytes; this padding guarantees the saving.
_PADDING_PREFIX = bytes(64)
_NUM_FOLDS = 4
# Feature selection thresholds: toxic to non-toxic frequency ratio, and log-likelihood ratio.
_MIN_TOXIC_RATIO = 10
_MIN_EVIDENCE = 9.0
_MAX_DISCRIMINATIVE_FEATURES = 1000
# A document casts one vote per feature occurrence up to this cap, and its weight decays by this factor.
_MAX_VOTES = 3
_VOTE_DECAY = 0.9


def _encode_features(texts: list[bytes]) -> list[np.ndarray]:
    words = tokenize_alphanumeric(texts)
    features = np.column_stack(
        [
            mix64(words.hashes(prefix_length) + i)
            for i, prefix_length in enumerate(_PREFIX_LENGTHS)
        ]
    )
    return np.split(features.ravel(), len(_PREFIX_LENGTHS) * words.bounds[1:])[:-1]


def _split_windows(features: np.ndarray) -> list[bytes]:
    data = features.tobytes()
    return [
        data[start : start + _WINDOW_BYTES]
        for start in range(0, len(data), _WINDOW_BYTES)
    ]


def _count_feature_votes(
    documents: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, feature and votes (capped count) for each document's distinct features."""
    features, counts = zip(*(np.unique(doc, return_counts=True) for doc in documents))
    doc_indices = np.repeat(
        np.arange(len(documents), dtype=np.int32), list(map(len, features))
    )
    return (
        doc_indices,
        np.concatenate(features),
        np.minimum(np.concatenate(counts), _MAX_VOTES).astype(np.int8),
    )


def _count_occurrences(sorted_values: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(features, "right") - sorted_values.searchsorted(
        features
    )


def _find_toxic_features(
    toxic_docs: list[np.ndarray], non_toxic_docs: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return features overrepresented in toxic text, their non-toxic votes, and the toxic share of all votes."""
    non_toxic_features = np.sort(np.repeat(*_count_feature_votes(non_toxic_docs)[1:]))
    _, doc_features, votes = _count_feature_votes(toxic_docs)
    features, doc_freqs = np.unique(doc_features, return_counts=True)
    features = features[doc_freqs > 1]
    base_rate = (votes.sum() + 1) / (votes.sum() + len(non_toxic_features) + 2)
    toxic_votes = _count_occurrences(np.sort(np.repeat(doc_features, votes)), features)
    non_toxic_votes = _count_occurrences(non_toxic_features, features)
    is_overrepresented = (
        toxic_votes / base_rate > _MIN_TOXIC_RATIO * non_toxic_votes / (1 - base_rate)
    )
    return features[is_overrepresented], non_toxic_votes[is_overrepresented], base_rate


def _select_discriminative_features(
    toxic_docs: list[np.ndarray], non_toxic_docs: list[np.ndarray]
) -> np.ndarray:
    """Greedily select features common in toxic documents and rare elsewhere, and return them sorted.

    A document's weight decays with each selected feature it contains, so the rare but harmless words
    of a heavily duplicated toxic document are not learned along with its toxic ones.
    """
    # Count one prefix length at a time to keep the arrays small.
    prefix_slices = (
        slice(i, None, len(_PREFIX_LENGTHS)) for i in range(len(_PREFIX_LENGTHS))
    )
    prefix_stats = [
        _find_toxic_features(
            [doc[s] for doc in toxic_docs], [doc[s] for doc in non_toxic_docs]
        )
        for s in prefix_slices
    ]
    features, non_toxic_votes, base_rates = (
        np.hstack(part) for part in zip(*prefix_stats)
    )
    features, non_toxic_votes, base_rate = (
        np.sort(features),
        non_toxic_votes[features.argsort()],
        base_rates.mean(),
    )

    doc_indices, doc_features, votes = _count_feature_votes(
        [doc[_count_occurrences(features, doc) > 0] for doc in toxic_docs]
    )
    feature_indices = features.searchsorted(doc_features)
    doc_weights = np.ones(len(toxic_docs))
    selected = []
    while len(selected) < min(len(features), _MAX_DISCRIMINATIVE_FEATURES):
        toxic_votes = np.bincount(feature_indices, doc_weights[doc_indices] * votes)
        toxic_rate = np.clip(
            toxic_votes / (toxic_votes + non_toxic_votes), 1e-12, 1 - 1e-12
        )
        log_likelihood_ratio = toxic_votes * np.log(
            toxic_rate / base_rate
        ) + non_toxic_votes * np.log((1 - toxic_rate) / (1 - base_rate))
        log_likelihood_ratio[toxic_rate < base_rate] = log_likelihood_ratio[
            selected
        ] = 0
        if log_likelihood_ratio.max() < _MIN_EVIDENCE:
            break
        selected.append(log_likelihood_ratio.argmax())
        doc_weights[doc_indices[feature_indices == selected[-1]]] *= _VOTE_DECAY
    return features[sorted(selected)]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, or concatenate the samples if they already fit in one."""
    if sum(map(len, samples)) <= _DICTIONARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
    ).as_bytes()


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the toxic and non-toxic (``ordinary``) compression dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""

    @classmethod
    def train(
        cls, toxic_docs: list[np.ndarray], non_toxic_docs: list[np.ndarray]
    ) -> "Dictionaries":
        """Train on encoded documents. Return empty dictionaries if either class is missing."""
        if not toxic_docs or not non_toxic_docs:
            return cls()
        selected_features = _select_discriminative_features(toxic_docs, non_toxic_docs)
        stride = (
            sum(doc.nbytes for doc in non_toxic_docs)
            // (_TRAINING_WINDOWS * _WINDOW_BYTES)
            + 1
        )
        windows = (window for doc in non_toxic_docs for window in _split_windows(doc))
        return cls(
            _train_dictionary(
                [
                    feature.tobytes()
                    for doc in toxic_docs
                    for feature in doc[_count_occurrences(selected_features, doc) > 0]
                ]
            ),
            _train_dictionary(list(islice(windows, 0, None, stride))),
        )

    def savings(self, documents: list[np.ndarray]) -> list[list[int]]:
        """Return the bytes saved by the toxic dictionary for each window of each document.

        It is prepended to the non-toxic dictionary, so non-toxic words cost the same in both passes.
        """
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=17,
            hash_log=16,
            chain_log=15,
            search_log=4,
            min_match=6,
        )
        compressors = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(
                content + _PADDING_PREFIX, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        compress_baseline, compress_toxic = (
            compressor.compress for compressor in compressors
        )
        return [
            [
                len(compress_baseline(_PADDING_PREFIX + window))
                - len(compress_toxic(_PADDING_PREFIX + window))
                for window in _split_windows(doc)
            ]
            for doc in documents
        ]


def _find_max_savings_span(savings: list[int]) -> tuple[int, int, int]:
    """Return the total, start and exclusive end of the window span with the highest penalized savings."""
    prefix_sums = lengths_to_offsets(np.array(savings, np.int64) - _WINDOW_PENALTY)
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    start = int(prefix_sums[: end + 1].argmin())
    return int(prefix_sums[end] - prefix_sums[start]), start, end


def _calibrate(
    savings: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the label on the savings, reweighting the classes to match the prior."""
    toxic_rate = is_toxic.mean()
    weights = np.where(is_toxic, prior / toxic_rate, (1 - prior) / (1 - toxic_rate))
    blocks = []
    for saving in np.unique(savings):
        mask = savings == saving
        block = np.array([saving, weights[mask & is_toxic].sum(), weights[mask].sum()])
        while blocks and (blocks[-1][1] + prior) / (blocks[-1][2] + 1) >= (
            block[1] + prior
        ) / (block[2] + 1):
            block = blocks.pop() + block * [0, 1, 1]
        blocks.append(block)
    thresholds, toxic_weights, total_weights = np.transpose(blocks)
    return thresholds, (toxic_weights + prior) / (total_weights + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, plus raw score thresholds and their calibrated toxicity probabilities."""

    dictionaries: Dictionaries
    thresholds: np.ndarray
    chances: np.ndarray

    def assess(self, texts: list[bytes], cutoff: float) -> Columns:
        """Compute the output columns of :func:`score_toxicity` for a batch of texts."""
        max_savings, starts, ends = np.transpose(
            [
                _find_max_savings_span(doc_savings)
                for doc_savings in self.dictionaries.savings(_encode_features(texts))
            ]
        )
        scores = self.chances[self.thresholds[1:].searchsorted(max_savings, "right")]
        return {
            "score": scores,
            "predicted": (scores >= cutoff).astype(np.int32),
            "worst_start": starts * _WINDOW_WORDS,
            "worst_end": ends * _WINDOW_WORDS,
        }


def train_toxicity(sample: LabelledSample) -> ToxicityModel:
    """Fit a model on a sample where label 1 is toxic. If either class is missing, every text scores 0.

    The thresholds are calibrated on out-of-fold savings to avoid leakage.
    """
    if not sample.positives or not sample.negatives:
        return ToxicityModel(Dictionaries(), np.zeros(1), np.zeros(1))
    docs_by_class = [
        [doc for batch in batched(texts, 50) for doc in _encode_features(list(batch))]
        for texts in (sample.positives, sample.negatives)
    ]
    savings, is_toxic = [], []
    for fold in range(_NUM_FOLDS):
        train_docs = (
            [doc for i, doc in enumerate(class_docs) if i % _NUM_FOLDS != fold]
            for class_docs in docs_by_class
        )
        dictionaries = Dictionaries.train(*train_docs)
        for class_docs, label in zip(docs_by_class, (True, False)):
            max_savings = [
                _find_max_savings_span(doc_savings)[0]
                for doc_savings in dictionaries.savings(class_docs[fold::_NUM_FOLDS])
            ]
            savings += max_savings
            is_toxic += [label] * len(max_savings)
    calibration = _calibrate(
        np.array(savings), np.array(is_toxic), sample.positive_share
    )
    return ToxicityModel(Dictionaries.train(*docs_by_class), *calibration)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    cutoff: float = 0.7,
    text_column: str = "text"
) -> DataFrame:
    """Score each document by its most toxic span, in one pass without a shuffle.

    Adds ``score`` from 0 to 1, ``predicted`` (1 at or above the cutoff), and the span's ``worst_start``
    and ``worst_end`` word offsets, aligned to 32-word windows. Null texts and texts with no words get
    the lowest score. Identical texts get identical scores.
    """
    schema = "score double, predicted int, worst_start bigint, worst_end bigint"
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: model.assess(texts, cutoff),
            schema,
            sanitize_text(text_column),
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    cutoff: float = 0.7,
    text_column: str = "text"
) -> DataFrame:
    """Keep the rows that score below the cutoff, without adding any columns."""
    predicted = apply_text_udf(
        lambda texts: model.assess(texts, cutoff)["predicted"],
        "int",
        sanitize_text(text_column),
    )
    return docs.filter(predicted == 0)
