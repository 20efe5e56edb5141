"""An exact Jaccard self-join on word shingles, and the groups of near copies that it links.

:mod:`segments` finds the index lists in which sets that may link meet. A list is never expanded into
pairs. Sets that meet are gathered into *families*, families are cut into blocks of bounded size, and
a task verifies one *tile* of one or two blocks exactly, by a matrix product. A text thus travels once
for each tile and not once for each pair.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import (
    Carried,
    document_key,
    drop_documents,
    stored_result,
    text_of,
)
from tallyflow.llm.segments import band_places, candidate_lists, unsettled_places
from tallyflow.llm.shingles import Similarity
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.joins import join_inner, join_lookup
from tallyflow.plans.workspace import materialize

# A block holds about this many shingles, and at most about this many sets.
_BLOCK_SHINGLES = 250_000
_BLOCK_SETS = 500


def _index_sets(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's set; the distinct sets; and as ``node``s with a text, those that may have partners.

    A set goes by its ``first`` document, so any number of copies costs no more than one.
    """
    places = band_places(texts, similarity)
    places = materialize(places.groupBy(places.columns).count(), "places")
    sets = places.groupBy(places.drop("document", "count").columns).agg(
        F.min("document").alias("first"), F.sum("count").alias("copies")
    )
    sets = materialize(sets, "sets")
    unsettled = unsettled_places(texts, sets, similarity).groupBy("first", "size")
    unsettled = materialize(
        unsettled.agg(F.collect_list("band").alias("bands")), "unsettled"
    )
    with_texts = join_lookup(
        texts.withColumnRenamed("document", "first"),
        unsettled,
        "first",
        strategy="shuffle_hash",
    )
    nodes = with_texts.dropDuplicates(["first"]).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return places.filter("at_home"), sets.filter("at_home"), materialize(nodes, "nodes")


def _meetings(nodes: DataFrame, similarity: Similarity) -> tuple[DataFrame, DataFrame]:
    """The probed lists with their members, and every member's ``weight`` and ``family``.

    Near copies meet in many lists, so lists with the same members are kept once. A set's family is the
    least node that it meets.
    """
    mentions = candidate_lists(nodes, similarity)
    lists = mentions.groupBy("list").agg(
        F.min("node").alias("least"),
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node", "probes")).alias("membership"),
        F.bool_or("probes").alias("is_probed"),
    )
    distinct = (
        lists.filter("is_probed")
        .groupBy("least", "members", "membership")
        .agg(F.min("list").alias("list"))
    )
    distinct = materialize(distinct.select("list", "least"), "distinct_lists")
    mentions = materialize(join_lookup(mentions, distinct, "list"), "meetings")
    weights = nodes.select(
        "node",
        F.greatest("size", F.lit(_BLOCK_SHINGLES // _BLOCK_SETS)).alias("weight"),
    )
    members = (
        mentions.groupBy("node")
        .agg(F.min("least").alias("family"))
        .join(weights, "node")
    )
    return mentions.select("list", "node", "probes"), materialize(members, "families")


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` that a member's family is cut into."""
    blocks = F.ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("blocks")
    families = materialize(
        members.groupBy("family").agg(blocks, F.count("*").alias("members")), "blocks"
    )
    return join_lookup(members, families, "family", row_count="members").drop("members")


def _block(deal: Column) -> Column:
    return F.pmod(F.xxhash64("node", deal), "blocks")


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Each block as a tile. A family of several is dealt out twice, so that its blocks overlap."""
    deals = F.explode(F.when(F.col("blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0])))
    tile = F.xxhash64("family", "deal", _block(F.col("deal")))
    return members.withColumn("deal", deals).select("node", tile.alias("tile"))


def _tiles_between_blocks(mentions: DataFrame, members: DataFrame) -> DataFrame:
    """Tiles for all candidates but those within a ``closed`` family.

    Families are paired first and sets after them, so a set joins only the tiles in which it has a
    candidate, and a closed family costs nothing however large it is.
    """
    mentions = join_lookup(
        mentions, members.select("node", "family", "blocks", "closed"), "node"
    )
    mentions = materialize(mentions, "family_meetings")
    present = materialize(mentions.drop("node").distinct(), "present")
    opposite = present.selectExpr(
        "list", "NOT probes AS probes", "family AS other", "blocks AS other_blocks"
    )
    partners = join_inner(present, opposite, ["list", "probes"]).filter(
        "family != other OR NOT closed"
    )
    partners = materialize(partners.drop("blocks", "closed"), "partners")
    visits = join_inner(mentions, partners, ["list", "probes", "family"])
    visits = visits.select(
        "node", "family", "blocks", "other", "other_blocks"
    ).distinct()

    own = F.struct("family", _block(F.lit(0)).alias("block"))
    other = F.struct(
        F.col("other").alias("family"), F.col("other_block").alias("block")
    )
    tile = F.xxhash64(F.least(own, other), F.greatest(own, other))
    other_blocks = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    return visits.withColumn("other_block", other_blocks).select(
        "node", tile.alias("tile")
    )


def _spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links, one pair from each set to the first set that it is connected with."""
    roots = np.arange(len(linked))
    while ((lower := np.where(linked, roots, len(linked)).min(axis=1)) < roots).any():
        roots = lower[lower]
    leaves = np.flatnonzero(roots != np.arange(len(linked)))
    return leaves, roots[leaves]


def _verify(
    tiles: DataFrame, nodes: DataFrame, similarity: Similarity, *, all_links: bool
) -> DataFrame:
    """The links within each tile: all of them, or only enough to connect the same sets.

    Most tiles are a single pair. They are streamed in sorted order, because a grouped Arrow function
    would hold on to a set of buffers for each of them until its task ends.
    """

    def links_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, members in groupby(rows, itemgetter(0)):
            texts = {node: text for _, node, text in members}
            ids, (linked, jaccard) = np.array(list(texts)), similarity.compare(
                list(texts.values())
            )
            ends = (
                np.nonzero(linked & (ids[:, None] < ids))
                if all_links
                else _spanning_links(linked)
            )
            if len(ends[0]):
                yield pa.record_batch(
                    {
                        "node": ids[ends[0]],
                        "other": ids[ends[1]],
                        "jaccard": jaccard[ends],
                    }
                )

    texts = nodes.select("node", F.col("text").cast("binary"))
    filled = join_lookup(materialize(tiles, "tiles"), texts, "node", strategy="merge")
    ordered = (
        filled.select("tile", "node", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    links = ordered.mapInArrow(links_in, "node bigint, other bigint, jaccard double")
    return materialize(links if all_links else links.drop("jaccard"), "links")


def _components(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """The ``component`` of every node that has a candidate.

    Blocks are verified on their own first, which connects most of a large group of near copies in
    linear time. It then becomes a closed family, since a link inside it could change nothing. All
    other candidates are verified after that.
    """
    mentions, members = _meetings(nodes, similarity)
    members = materialize(_with_blocks(members), "members")

    def connect(links: DataFrame) -> DataFrame:
        joined = members.join(connected_components(links), "node", "left")
        return materialize(
            joined.withColumn("component", F.coalesce("component", "node")),
            "components",
        )

    links = _verify(_tiles_within_blocks(members), nodes, similarity, all_links=False)
    connected = connect(links)

    sizes = connected.groupBy("component").agg(
        F.count("*").alias("members"), F.sum("weight").alias("total")
    )
    large = materialize(sizes.filter(F.col("total") > _BLOCK_SHINGLES / 4), "large")
    is_large = F.isnotnull("total")
    regrouped = join_lookup(
        connected, large, "component", "left", row_count="members"
    ).select(
        "node",
        "weight",
        F.when(is_large, -1 - F.col("component"))
        .otherwise(F.col("family"))
        .alias("family"),
        (is_large | (F.col("blocks") == 1)).alias("closed"),
    )
    tiles = _tiles_between_blocks(mentions, _with_blocks(regrouped))
    return connect(links.union(_verify(tiles, nodes, similarity, all_links=False)))


@stored_result
def _groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Every distinct ``document`` that has words, with its set's ``size`` and its group's ``keeper``."""
    documents, sets, nodes = _index_sets(texts, similarity)
    linked = materialize(
        _components(nodes, similarity).join(nodes, "node").select("first", "component"),
        "linked",
    )
    keepers = linked.groupBy("component").agg(
        F.min("first").alias("keeper"), F.count("*").alias("members")
    )
    linked = join_lookup(
        linked, materialize(keepers, "keepers"), "component", row_count="members"
    )
    sets = sets.join(linked, "first", "left").select(
        "digest", "copies", F.coalesce("keeper", "first").alias("keeper")
    )
    grouped = join_lookup(
        documents, materialize(sets, "set_keepers"), "digest", row_count="copies"
    )
    return grouped.select("document", "size", "keeper")


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        document_key(id_column, text_column).alias("document"),
        text_of(text_column).alias("text"),
    )


def find_near_copies(
    docs: DataFrame,
    *,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group the documents that chains of links connect.

    Adds ``n_shingles``, the group's smallest id as ``component_id``, and ``kept`` for the document that
    has it. Null and wordless texts are groups of their own. A null id names a group only if it has no
    other. Repeated rows get the same answer.
    """
    carried = Carried(docs, document=document_key(id_column, text_column))
    keeper = F.coalesce("keeper", "document")
    return carried.lookup(
        _groups(_keyed(docs, id_column, text_column), similarity),
        "document",
        n_shingles=F.coalesce("size", F.lit(0)),
        component_id=keeper["id"],
        kept=keeper == F.col("document"),
    )


def drop_near_copies(
    docs: DataFrame,
    *,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Exactly one row of each group of :func:`find_near_copies`, even if that row is repeated."""
    groups = _groups(_keyed(docs, id_column, text_column), similarity)
    return drop_documents(
        docs, document_key(id_column, text_column), groups.filter("keeper != document")
    )


def jaccard_links(
    docs: DataFrame,
    *,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The join itself, as links between distinct sets and the documents' membership in those sets.

    A set goes by the smallest id that has it. Each link is listed once, as ``set_id``, ``other_set_id``
    and ``jaccard``; the membership has ``doc_id`` and ``set_id`` for every document with words. The
    links of a group of near copies grow with its square, which :func:`find_near_copies` avoids.
    """
    documents, sets, nodes = _index_sets(
        _keyed(docs, id_column, text_column), similarity
    )
    mentions, members = _meetings(nodes, similarity)
    tiles = _tiles_between_blocks(
        mentions, _with_blocks(members).withColumn("closed", F.lit(False))
    )
    links = _verify(tiles, nodes, similarity, all_links=True).distinct()
    for end in ("node", "other"):
        links = join_lookup(
            links,
            nodes.select(F.col("node").alias(end), F.col("first").alias(f"{end}_key")),
            end,
        )
    ends = "node_key", "other_key"
    links = links.select(
        F.least(*ends)["id"].alias("set_id"),
        F.greatest(*ends)["id"].alias("other_set_id"),
        "jaccard",
    )
    membership = join_lookup(
        documents,
        sets.select("digest", "first", "copies"),
        "digest",
        row_count="copies",
    )
    return links, membership.select(
        F.col("document.id").alias("doc_id"), F.col("first.id").alias("set_id")
    )
