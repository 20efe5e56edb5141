"""Tests for the machine learning jobs, using held-out labels and synthetic text with known structure."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyflow import sql_fragments as sql
from tallyflow.learning import genres, queries
from tallyflow.learning.classifier import train_naive_bayes
from tallyflow.learning.professions import impute_professions
from tallyflow.learning.topics import file_topics
from tallyflow.plans.workspace import materialize
from tallyflow.sources.lake import SCHEMAS, load
from tests.comparing import to_multiset, records, run_sql
from tests.lakes import EDGE_CASE_LINES


def text_lines(spark, lines_by_path):
    rows = [
        (path, n, line)
        for path, lines in lines_by_path.items()
        for n, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["text_lines"])


def test_genre_classifier_accuracy_on_files_after_training_cutoff(spark, medium_lake):
    held_out_sql = f"""
        SELECT file_path, count(word), genre FROM text_files LEFT JOIN {sql.WORDS} USING (file_path)
        WHERE created_at >= '2022-03-09' GROUP BY ALL"""
    expected = sorted(records(run_sql(medium_lake, held_out_sql)))
    rows = sorted(queries.file_genre_classifier(spark, medium_lake).collect())
    assert [row[:2] for row in rows] == [file[:2] for file in expected]
    scored = [
        (row, genre)
        for row, (_, word_count, genre) in zip(rows, expected)
        if genre and word_count >= 100
    ]
    assert np.mean([row.predicted_genre == genre for row, genre in scored]) >= 0.7


def test_saved_model_labels_files_without_known_words(spark, tmp_path):
    lines = text_lines(
        spark,
        {
            "a": ["sea ship sail"],
            "b": ["love rose"],
            "new": ["ROSE"],
            "odd": EDGE_CASE_LINES,
        },
    )
    train_df = spark.createDataFrame(
        [("a", "tale"), ("b", "verse")], "file_path string, genre string"
    )
    test_df = spark.createDataFrame(
        [("new", "tale"), ("odd", None), ("no lines", None)], train_df.schema
    )
    genres.run_genre_training(lines, train_df, str(tmp_path))
    predictions = genres.predict_genres(lines, test_df, str(tmp_path)).drop("words")
    assert dict(predictions.collect()) == {
        "new": "verse",
        "odd": "tale",
        "no lines": "tale",
    }


@pytest.mark.parametrize("genre", ["tale", None])
def test_training_on_file_without_words(spark, tmp_path, table, genre):
    lines = text_lines(spark, {"a": ["..."]})
    files = spark.createDataFrame([("a", genre)], "file_path string, genre string")
    genres.run_genre_training(lines, files, str(tmp_path))
    genres.run_genre_labelling(lines, files, str(tmp_path), table)
    assert to_multiset(spark.table(table)) == to_multiset([("a", 0, genre)])


def test_only_mislabelled_file_is_flagged_as_suspect(spark):
    rng = random.Random(6)
    labels = {f"{genre}/{n}": genre for genre in ("tale", "verse") for n in range(15)}
    texts = {
        path: [f"{genre}{rng.randrange(20)} and" for _ in range(30)]
        for path, genre in labels.items()
    }
    labels |= {"tale/0": "verse", "tale/1": None, "no lines": "tale"}
    files = spark.createDataFrame(
        list(labels.items()), "file_path string, genre string"
    )
    suspect_labels = genres.find_suspect_genre_labels(
        text_lines(spark, {**texts, "unlisted": EDGE_CASE_LINES}), files
    )
    assert to_multiset(suspect_labels) == to_multiset([("tale/0", 60, "verse", "tale")])


def test_profession_imputation_accuracy_on_held_out_users(spark, medium_lake):
    professions = defaultdict(set)
    for user in load(spark, medium_lake, "users").filter("id IS NOT NULL").collect():
        professions[user.id].update(filter(None, [user.profession]))
    roles = {
        user_id: "unlabelled"
        for user_id, labels in professions.items()
        if len(labels) != 1
    }
    roles |= {
        user_id: "held_out"
        for user_id in professions
        if user_id not in roles and user_id % 5 == 0
    }
    rows = queries.profession_imputation(spark, medium_lake).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(list(roles.items()))
    assert (
        np.mean(
            [
                prediction in professions[user_id]
                for user_id, role, prediction in rows
                if role == "held_out"
            ]
        )
        >= 0.22
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(spark, odd_lake):
    users = load(spark, odd_lake, "users")
    cities = load(spark, odd_lake, "cities")
    is_held_out = (F.col("id") % 5 == 0) & (F.col("profession") != "")
    altered_label = F.when(
        is_held_out, F.concat(F.lit("not "), "profession")
    ).otherwise(F.col("profession"))
    predictions = impute_professions(
        users.withColumn("profession", altered_label).repartition(3),
        cities.repartition(5),
    )
    assert to_multiset(predictions) == to_multiset(impute_professions(users, cities))
    assert predictions.filter("predicted_profession IS NULL").isEmpty()


def test_feature_with_many_tied_labels_outweighs_class_prior(spark):
    rows = [(f"rare{n:03}", "town") for n in range(150)] * 3 + [
        ("common", "city")
    ] * 200
    train_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "id int, label string, feature string",
    )
    test_df = spark.createDataFrame(
        [(-1, "town"), (-2, "town"), (-3, "moon")], "id int, feature string"
    )
    predictions = train_naive_bayes(train_df, train_df, "id", smoothing=1).predict(
        test_df.select("id"), test_df, "id"
    )
    assert dict(predictions.collect()) == {-1: "rare000", -2: "rare000", -3: "common"}


@pytest.mark.parametrize(("size", "rare_words"), [(20, 0), (1000, 70_000)])
def test_topic_model_recovers_synthetic_topics(spark, size, rare_words):
    rng = random.Random(2)

    def generate_line(theme):
        return " ".join(
            f"{rng.choice([theme] * 3 + ['any'])}{rng.randrange(25)}" for _ in range(20)
        )

    files = {
        f"{theme}/{n}": [generate_line(theme) for _ in range(4)]
        for theme in ("sea", "law")
        for n in range(size)
    }
    for file_index, file_lines in enumerate(files.values()):
        file_lines.append(
            " ".join(f"rare{n}" for n in range(file_index, rare_words, len(files)))
        )
    lines = text_lines(
        spark, {**files, "odd": EDGE_CASE_LINES[:2], "wordless": ["..."]}
    )
    rows = file_topics(lines, topics=2, leading_words=10).collect()

    themes_by_topic = defaultdict(set)
    total_weight_by_file = Counter()
    for row in rows:
        if row.kind == "file":
            total_weight_by_file[row.item] += row.weight
        if row.item != "odd" and (row.kind == "word" or row.rank == 1):
            themes_by_topic[row.topic].add(row.item[:3])
    assert sorted(map(sorted, themes_by_topic.values())) == [["law"], ["sea"]]
    assert total_weight_by_file == pytest.approx(dict.fromkeys([*files, "odd"], 1))


def test_unsupervised_topics_align_with_genre_labels(spark, medium_lake):
    dominant_topics = queries.file_topics(spark, medium_lake).filter(
        "kind = 'file' AND rank = 1"
    )
    labelled_files = load(spark, medium_lake, "text_files").filter("genre IS NOT NULL")
    genre_counts_by_topic = defaultdict(Counter)
    for row in dominant_topics.join(
        labelled_files, F.col("item") == F.col("file_path")
    ).collect():
        genre_counts_by_topic[row.topic][row.genre] += 1
    majority_count = sum(
        max(counts.values()) for counts in genre_counts_by_topic.values()
    )
    assert majority_count >= 0.75 * sum(
        counts.total() for counts in genre_counts_by_topic.values()
    )
