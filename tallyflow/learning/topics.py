"""Unsupervised topic modelling by non-negative matrix factorization (NMF) of per-file word counts.

Each iteration fits the file-topic mixtures to the current topics, then fits the word-topic weights
to those mixtures. Both factors are tables, so every word gets its own weights.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.learning.count_matrix import CountMatrix, Fit, gram_matrix
from tallyflow.operators.ranking import top_k_per_group
from tallyflow.operators.relational import union_tagged
from tallyflow.plans.workspace import materialize
from tallyflow.words.per_file import count_lowercase_words_per_file

_SMOOTHING = 20
# Keep weights positive so that every file has a mixture and an unused topic can recover.
_MIN_WEIGHT = 1e-12


def _build_nnls_solver(gram: np.ndarray) -> Fit:
    """Build a non-negative least squares (NNLS) solver for a basis with the given Gram matrix.

    The unconstrained solution is clipped at zero and then refined by coordinate descent.
    """
    inverse = np.linalg.pinv(gram)

    def fit(products: np.ndarray) -> np.ndarray:
        weights = np.maximum(np.einsum("ri,ij->rj", products, inverse, order="F"), 0)
        for topic in [*range(len(gram))] * 3:
            residual = products[:, topic] - np.einsum("ri,i->r", weights, gram[topic])
            step = residual / max(gram[topic, topic], _MIN_WEIGHT)
            weights[:, topic] = np.maximum(weights[:, topic] + step, _MIN_WEIGHT)
        return weights

    return fit


def _scale_factors(factors: DataFrame, scales: np.ndarray) -> DataFrame:
    """Return each key as ``item``, with its scaled ``vector`` and the vector's sum as ``total``."""
    vector = F.zip_with(
        "vector", F.lit(scales.tolist()), lambda value, scale: value * scale
    )
    scaled = factors.select(F.col("key").alias("item"), vector.alias("vector"))
    return scaled.withColumn(
        "total", F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)
    )


def _get_top_words(word_factors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words per topic, favouring high weight in that topic and low weight in the others."""
    by_topic = word_factors.select(
        "item", "total", F.posexplode("vector").alias("topic", "value")
    )
    scored = by_topic.select(
        "topic", "item", (F.col("value") ** 2 / F.col("total")).alias("weight")
    )
    return top_k_per_group(scored, "topic", [F.desc("weight"), "item"], k)


def _get_file_topic_mixtures(file_factors: DataFrame) -> DataFrame:
    def to_topic_share(value: Column, topic: Column) -> Column:
        return F.struct((value / F.col("total")).alias("weight"), topic.alias("topic"))

    ranked = file_factors.select(
        "item", F.posexplode(F.sort_array(F.transform("vector", to_topic_share), False))
    )
    return ranked.select(
        "col.topic", "item", "col.weight", (F.col("pos") + 1).alias("rank")
    )


def file_topics(
    lines: DataFrame,
    topics: int = 12,
    leading_words: int = 10,
    *,
    passes: int = 10,
    seed: int = 1
) -> DataFrame:
    """Return each topic's top words and the topic mixture of each file that contains words.

    Rows with ``kind`` set to ``word`` hold a word's ``weight`` and ``rank`` within a ``topic``; rows with
    ``file`` hold a topic's share and rank within a file. ``item`` is the word or the file path.
    """
    matrix = CountMatrix(
        count_lowercase_words_per_file(lines), "file_path", "word", _SMOOTHING, topics
    )
    weights = matrix.random_columns(seed)
    for _ in range(passes - 1):
        weights = matrix.next_columns(weights, _build_nnls_solver, _build_nnls_solver)
    # The final iteration keeps both the file and word factors.
    weights = materialize(weights, "weights")
    file_factors = matrix.row_factors(weights, _build_nnls_solver)
    word_factors = matrix.column_factors(
        weights, _build_nnls_solver, _build_nnls_solver
    )
    # Normalize each topic's word vector to unit L2 norm so that shares are comparable across topics.
    norms = np.sqrt(gram_matrix(word_factors, topics).diagonal()).clip(_MIN_WEIGHT)
    top_words = _get_top_words(_scale_factors(word_factors, 1 / norms), leading_words)
    return union_tagged(
        {
            "word": top_words,
            "file": _get_file_topic_mixtures(_scale_factors(file_factors, norms)),
        },
        "kind",
    )
