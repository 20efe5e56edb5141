"""Machine learning queries over the data lake tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.learning import genres, professions, topics
from tallyflow.plans.workspace import scratch_folder
from tallyflow.sources.lake import load, load_text

TRAINING_CUTOFF = datetime(2022, 3, 9, tzinfo=timezone.utc)


def file_genre_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on files created before the cutoff and predict genres for those created at or after it."""
    lines = load_text(spark, data_dir)
    files = load(spark, data_dir, "text_files")
    model_dir = scratch_folder(spark, "genre_model")
    before_cutoff = F.col("created_at") < cutoff
    genres.run_genre_training(lines, files.filter(before_cutoff), model_dir)
    return genres.predict_genres(lines, files.filter(~before_cutoff), model_dir)


def doubtful_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually assigned genres that disagree with cross-validated predictions, for review."""
    return genres.find_suspect_genre_labels(
        load_text(spark, data_dir), load(spark, data_dir, "text_files")
    )


def profession_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict professions for unlabelled users and for a 20% holdout of labelled users."""
    users = load(spark, data_dir, "users")
    cities = load(spark, data_dir, "cities")
    return professions.impute_professions(users, cities)


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve topics and return their top words and each file's topic mixture."""
    return topics.file_topics(load_text(spark, data_dir))
