"""Load the corpus tables, stored as ``NAME.parquet`` in one directory, and train models on their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.labelled import sample_labelled
from tallyflow.llm.quality import QualityModel, train_quality
from tallyflow.llm.toxicity import ToxicityModel, train_toxicity
from tallyflow.plans.sizing import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Training mix configuration: source weights (assigned cyclically) and shard weights.
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
SHARD_WEIGHTS = (1,) * 8

# Per label: (number of folds the ids are hashed into, fold held out from training).
_HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    )


def held_out(label: str) -> Column:
    """Return whether a row is in the label's held-out evaluation fold. False for null ids."""
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label]
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(held_out_fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on labelled documents, excluding the held-out fold."""
    labels = load(docs.sparkSession, data_dir, "labels").filter(~held_out("toxic"))
    return train_toxicity(sample_labelled(docs, labels, "toxic"))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on labelled documents, excluding the held-out fold."""
    labels = load(docs.sparkSession, data_dir, "labels").filter(~held_out("quality"))
    return train_quality(sample_labelled(docs, labels, "quality"))
