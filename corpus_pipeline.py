"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the input table directory. All stages
use the full document text, accept nulls in any column, preserve extra columns and return empty output
for empty input. Duplicate rows get the same score, and the near-duplicate stage keeps one of them.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm import tables
from tallyflow.llm.decontamination import drop_contaminated
from tallyflow.llm.jaccard_join import drop_near_duplicates
from tallyflow.llm.mixing import assign_cyclic_weights, resample_documents
from tallyflow.llm.sharding import assign_shards, write_shards
from tallyflow.llm.toxicity import drop_toxic
from tallyflow.plans.workspace import materialize, release_workspace
from tallyflow.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep null and empty texts, and all rows if there are no labels."""
    return drop_toxic(
        docs,
        tables.train_toxicity_model(tables.load(spark, sf_dir, "documents"), sf_dir),
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts without words never match."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the source weights. Null counts as a source."""
    return resample_documents(
        docs, assign_cyclic_weights(docs, tables.SOURCE_WEIGHT_CYCLE)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document get the same shard but different slots."""
    return assign_shards(docs, tables.SHARD_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    try:
        write_shards(run(spark, args.tables), args.output)
    finally:
        release_workspace(spark)


if __name__ == "__main__":
    main()
