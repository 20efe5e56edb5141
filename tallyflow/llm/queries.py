"""Queries that apply the corpus operators to the documents table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import tables
from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.exact_dedup import find_exact_duplicates
from tallyflow.llm.jaccard_join import find_near_duplicates
from tallyflow.llm.license_scan import scan_licenses
from tallyflow.llm.line_dedup import dedup_lines
from tallyflow.llm.mixing import assign_cyclic_weights, mix_sources
from tallyflow.llm.quality import score_quality
from tallyflow.llm.secret_scan import PATTERNS, scan_secrets
from tallyflow.llm.sharding import assign_shards, rendezvous_shard
from tallyflow.llm.toxicity import score_toxicity


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "documents")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, capped at three epochs."""
    docs = _load_documents(spark, data_dir)
    mixed = mix_sources(docs, assign_cyclic_weights(docs, tables.SOURCE_WEIGHT_CYCLE))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labels."""
    docs = _load_documents(spark, data_dir)
    scored = score_toxicity(docs, tables.train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", tables.held_out("toxic").alias("held_out"), "score", "predicted"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards, and its shard if a ninth were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = _load_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    scaled_out_shard = rendezvous_shard(F.col("doc_id"), (*tables.SHARD_WEIGHTS, 1))
    return assign_shards(docs, tables.SHARD_WEIGHTS).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the spans that overlap benchmark items."""
    flagged = find_contamination(
        _load_documents(spark, data_dir), tables.load(spark, data_dir, "benchmark")
    )
    spans = F.transform(
        "overlap_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "overlap_words",
        F.array_join(spans, ",").alias("overlap_spans"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    flagged = find_exact_duplicates(_load_documents(spark, data_dir))
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256({_LOWERED_TEXT}) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY {_LOWERED_TEXT})
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word edit of an earlier line in the corpus."""
    cleaned = dedup_lines(_load_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        F.col("clean_text").alias("text"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match positions for the four most common phrases."""
    starts = F.col("base_matches.start")
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("base_matches").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base_matches.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(_load_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = _load_documents(spark, data_dir)
    scored = score_quality(docs, tables.train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", tables.held_out("quality").alias("held_out"), "score", "predicted"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicates(_load_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
