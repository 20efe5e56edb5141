"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries and each chunk is identified by its digest. The distinct
chunks are shuffled once to check, byte for byte, for hash collisions. Documents are then compared by
signature (the ``recipe`` column), the list of their chunk ids, so the text is not shuffled again.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import (
    Carried,
    Columns,
    Expansion,
    document_key,
    deduplicate_and_exclude,
    flat_map_texts,
    apply_text_udf,
    stored_result,
    sanitize_text,
)
from tallyflow.llm.words import enumerate_runs
from tallyflow.operators.joins import join_lookup
from tallyflow.plans.workspace import materialize

_WINDOW_BYTES = 16
_SCAN_BYTES = 1 << 20
# Odd multipliers for hashing the two 8-byte halves of a window.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits after 16-byte windows whose hash is below a threshold.

    Chunk sizes range from ``mean_bytes / 4`` to ``8 * mean_bytes``.
    """

    mean_bytes: int = 2048
    digest_bits: int = 63
    ignore_case: bool = True

    def _cut_marks(self, text: bytes) -> list[int]:
        candidates = []
        for offset in range(0, len(text) - _WINDOW_BYTES, _SCAN_BYTES):
            block = text[offset : offset + _SCAN_BYTES + _WINDOW_BYTES - 1]
            halves = np.ndarray(len(block) - 7, "<u8", block, strides=1).copy()
            hashes = (
                halves[:-8] * _HASH_MULTIPLIERS[0] + halves[8:]
            ) * _HASH_MULTIPLIERS[1]
            candidates += (
                np.flatnonzero(hashes < 2**64 // self.mean_bytes)
                + offset
                + _WINDOW_BYTES
            ).tolist()
        return candidates

    def chunks(self, text: bytes) -> list[bytes]:
        """Split the normalized text into chunks. Only the last chunk can be below the minimum size."""
        text = text.lower() if self.ignore_case else text
        min_size = max(self.mean_bytes // 4, 1)
        max_size = 8 * self.mean_bytes
        boundaries = [0]
        for candidate in [*self._cut_marks(text), len(text)]:
            boundaries += range(boundaries[-1] + max_size, candidate, max_size)
            if candidate - boundaries[-1] >= min_size or boundaries[
                -1
            ] < candidate == len(text):
                boundaries.append(candidate)
        return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]

    def digest(self, chunk: bytes) -> int:
        """Return the chunk's hash, which identifies it unless there is a collision."""
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.digest_bits)

    def recipes(self, texts: list[bytes]) -> Columns:
        """Return each text's ordered chunk ``digests`` and its ``text_sha256``."""
        chunked = [self.chunks(text) for text in texts]
        return {
            "digests": [list(map(self.digest, chunks)) for chunks in chunked],
            "text_sha256": [
                hashlib.sha256(b"".join(chunks)).hexdigest() for chunks in chunked
            ],
        }

    def chunk_rows(self, texts: list[bytes]) -> Expansion:
        """Return one row per chunk, with its ``position`` in the text."""
        chunked = [self.chunks(text) for text in texts]
        text_indices, positions = enumerate_runs(
            np.fromiter(map(len, chunked), np.int64)
        )
        chunks = [chunk for text_chunks in chunked for chunk in text_chunks]
        return text_indices, {
            "position": positions,
            "digest": list(map(self.digest, chunks)),
            "chunk": chunks,
        }


def _build_chunk_signatures(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each row's ``document``, ``text_sha256`` and chunk signature (``recipe``).

    Signatures are equal if and only if the normalized texts are. To resolve hash collisions, distinct
    chunks with the same digest get a variant number, which is included in the signature.
    """
    hashes = apply_text_udf(
        chunker.recipes, "digests array<bigint>, text_sha256 string", F.col("text")
    )
    signatures = texts.select("document", hashes.alias("described")).select(
        "document", "described.*"
    )
    schema = "position int, digest bigint, chunk binary"
    chunks = (
        flat_map_texts(texts.select("text"), chunker.chunk_rows, schema)
        .drop("position")
        .distinct()
    )
    collisions = materialize(
        chunks.groupBy("digest").count().filter("count > 1").drop("count"), "ambiguous"
    )
    if collisions.isEmpty():
        return signatures.withColumnRenamed("digests", "recipe")

    colliding_chunks = materialize(
        join_lookup(
            flat_map_texts(texts, chunker.chunk_rows, schema), collisions, "digest"
        )
    )
    variant_number = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        colliding_chunks.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    doc_variants = (
        join_lookup(colliding_chunks, variants, ["digest", "chunk"])
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "variant"))).alias(
                "variants"
            )
        )
    )
    with_variants = join_lookup(signatures, doc_variants, "document", "left")
    return with_variants.select(
        "document", "text_sha256", F.struct("digests", "variants").alias("recipe")
    )


@stored_result
def _copy_groups(
    docs: DataFrame, chunker: Chunker, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct ``document`` with its group's canonical document (``keeper``) and ``group_size``."""
    key = document_key(id_column, text_column)
    signatures = _build_chunk_signatures(
        docs.select(key.alias("document"), sanitize_text(text_column).alias("text")),
        chunker,
    )
    signatures = materialize(
        signatures.groupBy("document", "text_sha256", "recipe").count(), "recipes"
    )
    groups = signatures.groupBy("recipe").agg(
        F.max_by("document", F.struct("document.id", "document.content")).alias(
            "keeper"
        ),
        F.sum("count").alias("group_size"),
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "groups")
    return join_lookup(
        signatures, duplicate_groups, "recipe", "left", row_count="group_size"
    ).select(
        "document",
        "text_sha256",
        F.coalesce("keeper", "document").alias("keeper"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Group identical texts, ignoring ASCII case by default, and mark the largest id in each group as kept.

    Adds ``keep_id``, ``group_size`` (a row count), ``kept``, and the normalized text's ``text_sha256``. Null
    and empty texts form one group. A null id is kept only if its group has no non-null id. Duplicate rows
    all count toward the group size and get the same result.
    """
    passthrough = Carried(docs, document=document_key(id_column, text_column))
    return passthrough.lookup(
        _copy_groups(docs, chunker, id_column, text_column),
        "document",
        keep_id="keeper.id",
        group_size="group_size",
        kept=F.col("keeper") == F.col("document"),
        text_sha256="text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, even if the kept row is itself duplicated."""
    duplicates = _copy_groups(docs, chunker, id_column, text_column).filter(
        "keeper != document"
    )
    return deduplicate_and_exclude(
        docs, document_key(id_column, text_column), duplicates
    )
