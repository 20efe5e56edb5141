"""Test the toxicity and quality classifiers on held-out labels and synthetic cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import queries, tables
from tallyflow.llm.labelled import (
    LabelledSample,
    Preference,
    sample_labelled,
    sample_preferences,
)
from tallyflow.llm.quality import (
    fit_preferences,
    score_quality,
    train_on_preferences,
    train_quality,
)
from tallyflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparing import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    generate_random_words,
    write_corpus,
)

# Made-up placeholders for toxic words.
INSULTS = ("grob", "snarfle", "blargwort")
JUDGEMENT_SCHEMA = "winner_id bigint, loser_id bigint"
DEGENERATE_SAMPLES = [
    LabelledSample([], [], 0),
    LabelledSample([], [b"a"], 1),
    LabelledSample([b""], [b""], 0.5),
]


def text(rng, *extra_words):
    words = generate_random_words(rng, 80, 300) + list(extra_words)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(1)
    toxic_texts = [
        text(rng, *rng.choices(INSULTS, k=rng.randrange(1, 4))).encode()
        for _ in range(400)
    ]
    return train_toxicity(
        LabelledSample([text(rng).encode() for _ in range(400)], toxic_texts, 0.1)
    )


@pytest.fixture(scope="module")
def quality_model():
    rng = random.Random(2)
    noisy_texts = [
        text(rng).replace(" ", rng.choice([" | ", "### "])).encode() for _ in range(50)
    ]
    return train_quality(
        LabelledSample(noisy_texts, [text(rng).encode() for _ in range(50)], 0.8)
    )


@pytest.mark.parametrize(
    ("query", "label", "cutoff", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.7, 0.93),
        (queries.quality_scores, "quality", 0.3, 0.97),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, medium_lake, tmp_path, query, label, cutoff, least
):
    docs, labels = (
        tables.load(spark, medium_lake, name) for name in ("documents", "labels")
    )
    rows = query(spark, medium_lake).collect()
    true_labels = dict(labels.select("doc_id", label).collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= cutoff) for row in rows
    )
    assert (
        np.mean(
            [
                r.predicted == true_labels[r.doc_id]
                for r in rows
                if r.held_out and r.doc_id in true_labels
            ]
        )
        >= least
    )

    flipped_df = labels.withColumn(
        label, F.when(tables.held_out(label), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_dir = write_corpus(
        spark, tmp_path, documents=docs.collect()[::-1], labels=flipped_df.collect()
    )
    assert to_multiset(query(spark, flipped_dir)) == to_multiset(rows)


def test_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs = documents(
        spark, [*((n, f"text {n}") for n in range(10, 60)), *EDGE_CASE_DOCS]
    )
    label_rows = [
        *((n, 0) for n in range(10, 60)),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (4, None),
        (None, 1),
        (2**63 - 1, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    sample = sample_labelled(
        docs, labels, "toxic", rows_per_label=7, bytes_per_label=1000
    )
    assert len(sample.negatives) == 7 and sample.positive_share == pytest.approx(2 / 52)
    assert sorted(sample.positives) == [
        b"one two three four five six",
        b"the same id with another text",
    ]


def test_detects_toxicity_at_end_of_long_text(spark, toxicity_model):
    docs = documents(spark, [*EDGE_CASE_DOCS, (9, f"{LONG_TEXT} GROB, snarfle!")])
    scored_df = score_toxicity(docs, toxicity_model)
    assert to_multiset(
        scored_df.filter("predicted = 1").select("doc_id", "worst_start")
    ) == to_multiset([(9, 120_000)])
    assert to_multiset(
        drop_toxic(docs, toxicity_model).select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_DOCS)
    assert_preserves_extra_columns(scored_df)


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(3)
    first = rng.normal(size=(20_000, 3))
    second = rng.normal(size=(20_000, 3))
    true_weights = [1.0, -0.5, 0.0]
    first_wins = (rng.logistic(size=20_000) < (first - second) @ true_weights)[:, None]
    fitted_weights = fit_preferences(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


def test_preference_model_ranks_unseen_documents(spark):
    rng = random.Random(5)
    docs = documents(spark, [(n, text(rng, *["###"] * (n // 2))) for n in range(200)])
    pairs = (rng.sample(range(0, 200, 2), 2) for _ in range(1000))
    # Prefer the text with fewer noise tokens, but flip 10% of judgements to simulate label noise.
    judgement_rows = [tuple(sorted(pair, reverse=rng.random() < 0.1)) for pair in pairs]
    model = train_on_preferences(
        sample_preferences(
            docs, spark.createDataFrame(judgement_rows, JUDGEMENT_SCHEMA)
        )
    )
    rows = score_quality(
        docs.filter("doc_id % 2 = 1"), model, reject_share=0.3
    ).collect()
    assert (
        np.corrcoef([(row.doc_id, row.strength) for row in rows], rowvar=False)[0, 1]
        < -0.9
    )
    assert sum(row.predicted for row in rows) == pytest.approx(70, abs=1)


def test_sample_preferences_aggregates_valid_judgements_within_limits(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    judgement_rows = [
        (5, 1),
        (5, 1),
        (1, 5),
        (5, 5),
        (5, None),
        (None, 5),
        (5, 99),
        (2**63 - 1, 5),
    ]
    judgements = spark.createDataFrame(judgement_rows, JUDGEMENT_SCHEMA)
    min_text = b"one two three four five six"
    expected = [Preference(b"", min_text, 1), Preference(min_text, b"", 2)]
    assert sample_preferences(docs, judgements, most_bytes=1000) == expected
    assert (
        sample_preferences(
            docs,
            spark.createDataFrame(judgement_rows[:3], JUDGEMENT_SCHEMA),
            most_pairs=1,
        )
        == expected[:1]
    )
    assert sample_preferences(documents(spark, []), judgements) == []


def test_ranking_follows_majority_vote_and_ties_without_votes():
    texts = [b"plain words in a row", b"### ### ###"]
    for first_votes, second_votes in ((5, 1), (1, 5), (2, 2)):
        steps = train_on_preferences(
            [Preference(*texts, first_votes), Preference(*texts[::-1], second_votes)]
        ).steps(texts)
        assert np.sign(steps[0] - steps[1]) == np.sign(first_votes - second_votes)
    assert len(set(train_on_preferences([]).steps(texts))) == 1


def test_quality_threshold_matches_requested_quantile(spark, quality_model):
    rng = random.Random(4)
    docs = documents(spark, [(n, text(rng, *["###"] * (n // 2))) for n in range(200)])
    rows = sorted(
        score_quality(docs, quality_model, reject_share=0.25).collect(),
        key=lambda row: row.strength,
    )
    predictions = [row.predicted for row in rows]
    assert predictions == sorted(predictions) and predictions.count(0) == pytest.approx(
        50, abs=2
    )
    assert min(row.doc_id for row in rows[:20]) > 100


def test_blank_texts_get_lowest_quality_score(spark, quality_model):
    scored_df = score_quality(documents(spark, EDGE_CASE_DOCS), quality_model)
    rows = scored_df.collect()
    min_score = min(row.score for row in rows)
    assert len(rows) == len(EDGE_CASE_DOCS) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.score, row.predicted) == (min_score, 0)
        for row in rows
        if not (row.text or "").strip()
    )
    assert_preserves_extra_columns(scored_df)


@pytest.mark.parametrize("sample", DEGENERATE_SAMPLES)
def test_models_handle_degenerate_training_samples(spark, sample):
    docs = documents(spark, EDGE_CASE_DOCS[:6])
    assert [
        row.predicted for row in score_toxicity(docs, train_toxicity(sample)).collect()
    ] == [0] * 6
    assert all(
        0 <= row.score <= 1
        for row in score_quality(docs, train_quality(sample)).collect()
    )


def test_handles_empty_input(spark, toxicity_model, quality_model):
    docs = documents(spark, [])
    assert (
        score_toxicity(docs, toxicity_model).collect()
        == score_quality(docs, quality_model).collect()
        == []
    )
