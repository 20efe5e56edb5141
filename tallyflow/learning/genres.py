"""Train a genre classifier on labelled files and apply the saved model to new files.

Features are binary (word presence, not frequency), so a word carries the same weight in a large
file as in a small one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.learning.classifier import Classifier, train_balanced_votes
from tallyflow.operators.aggregates import sum_by_key
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.relational import union_all
from tallyflow.plans.workspace import materialize
from tallyflow.sinks.tables import sink_table_overwrite
from tallyflow.words.occurrences import lower_counts
from tallyflow.words.per_file import aggregate_per_file


def _extract_features(
    lines: DataFrame, files: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the materialized ``count`` of each ``feature`` per file, with ``extra_columns`` from ``files``."""
    file_lines = join_lookup(
        lines.select("file_path", "body"),
        files.select("file_path", *extra_columns),
        "file_path",
    )
    counts = aggregate_per_file(
        materialize(file_lines, "lines"),
        lambda df, *keys: lower_counts(df, *keys, *extra_columns),
        count=F.sum,
    )
    return counts.withColumnRenamed("word", "feature")


def _get_labelled_examples(files: DataFrame) -> DataFrame:
    return files.filter("genre IS NOT NULL").select(
        "file_path", F.col("genre").alias("label")
    )


def _build_training_features(
    lines: DataFrame, examples: DataFrame
) -> tuple[DataFrame, str | None]:
    """Return the training features and the join key for their labels, or ``None`` if no join is needed.

    The features already include their labels unless a file appears more than once in ``examples``.
    """
    if examples.groupBy("file_path").count().filter("count > 1").isEmpty():
        return _extract_features(lines, examples, "label"), None
    return _extract_features(lines, examples), "file_path"


def run_genre_training(lines: DataFrame, files: DataFrame, model_dir: str) -> None:
    """Train a genre classifier on the labelled files and save it."""
    examples = _get_labelled_examples(files)
    train_balanced_votes(examples, *_build_training_features(lines, examples)).save(
        model_dir
    )


def predict_genres(lines: DataFrame, files: DataFrame, model_dir: str) -> DataFrame:
    """Return each input file with its word count (``words``) and ``predicted_genre``."""
    features = _extract_features(lines, files)
    word_counts = sum_by_key(features, "file_path", "count", "words")
    items = files.select("file_path").join(word_counts, "file_path", "left").fillna(0)
    model = Classifier.load(lines.sparkSession, model_dir)
    return model.predict(items, features, "file_path").withColumnRenamed(
        "label", "predicted_genre"
    )


def run_genre_labelling(
    lines: DataFrame, files: DataFrame, model_dir: str, table: str
) -> None:
    """Predict genres with a saved model and overwrite ``table`` with the results."""
    sink_table_overwrite(predict_genres(lines, files, model_dir), table)


def find_suspect_genre_labels(
    lines: DataFrame, files: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return labelled files whose genre differs from the out-of-fold prediction, skipping files with no words.

    Uses k-fold cross-validation: each fold is scored by a model trained on the other folds. The more
    ``words`` a returned file has, the more likely it is mislabelled.
    """
    examples = _get_labelled_examples(files)
    features, label_key = _build_training_features(lines, examples)
    word_counts = sum_by_key(features, "file_path", "count", "words")
    items = word_counts.join(files.select("file_path", "genre"), "file_path")
    fold = F.pmod(F.hash("file_path"), F.lit(num_folds))

    def predict_fold(fold_id: int) -> DataFrame:
        model = train_balanced_votes(
            examples.filter(fold != fold_id),
            features.filter(fold != fold_id),
            label_key,
        )
        return model.predict(
            items.filter(fold == fold_id), features.filter(fold == fold_id), "file_path"
        )

    predictions = union_all(*map(predict_fold, range(num_folds)))
    return predictions.filter("label != genre").withColumnRenamed(
        "label", "predicted_genre"
    )
