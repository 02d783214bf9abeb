"""Near-duplicate document clustering using LSH over banded DartMinHash signatures.

Exact duplicates are first merged into one node. Nodes that match in a band share a bucket, and are
connected if their exact similarity meets the threshold. Candidate pairs are never materialized:
texts are compared in tiles of bounded size, and each tile emits only a spanning forest.

1. Group nodes by leader, the minimum node across their buckets. Split each group into blocks and
   replicate a few anchors to every block. This takes linear time and connects large groups of
   near duplicates.
2. Resolve buckets that still span multiple clusters exactly: compare every member outside the
   largest cluster with all other members, one pair of blocks at a time.

The resulting clusters match those of an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from brickwatch.llm import batches, corpus, dart_minhash
from brickwatch.llm.components import connected_components, local_connected_components
from brickwatch.llm.corpus import materialize
from brickwatch.llm.shingle_sets import Shingler
from brickwatch.operators.relational import lookup

_NUM_ANCHORS = 6
_FLOAT_TOLERANCE = 1e-9
_CONTENT_KEY_COLUMNS = ["version", "checksum"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two texts to be connected.
        bands, rows: LSH banding layout. Texts with similarity ``s`` share no bucket with
            probability ``(1 - s**rows) ** bands``, which by default is 3 in a million at 0.8.
        block_texts, block_bytes: Limits on the average number of texts and bytes per block. They
            bound task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    block_texts: int = 256
    block_bytes: int = 2**20


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster ``docs`` and return ``(doc_id, class_id, keep)`` for every row.

    A cluster is a connected component of the similarity graph. ``class_id`` is its minimum
    ``doc_id``, and that document is flagged ``keep``. Ties between versions of an id are broken by
    hash, and null ids sort last. A text shorter than a shingle forms a single shingle. A text with
    no words matches only exact duplicates, and null text is treated as empty. Duplicate rows get
    the same result.
    """
    rows = _with_canonical_doc(docs, settings)
    keep = (col("doc") == col("keeper")).alias("keep")
    return rows.select("doc.doc_id", col("keeper.doc_id").alias("class_id"), keep)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row of ``docs`` per cluster, preserving all columns."""
    canonical = (
        _with_canonical_doc(docs, settings)
        .filter("doc = keeper")
        .select("doc")
        .distinct()
    )
    return corpus.deduplicate_keyed_rows(docs).join(canonical, "doc").select("row.*")


def _with_canonical_doc(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return ``(doc, keeper)`` per row, where ``keeper`` is the cluster's canonical document."""
    # A second hash widens the content key to 128 bits, making collisions negligible.
    checksum = xxhash64(lit(1), "text").alias("checksum")
    rows = corpus.select_keyed_texts(docs).select("doc.*", checksum, "text")
    builder = _SimilarityGraphBuilder(docs, settings)
    nodes = materialize(builder.nodes(rows))
    clustered = _with_component(nodes.drop("buckets"), builder.components(nodes))

    doc = struct("doc_id", "version")
    canonical_doc = min_by(doc, struct(isnull("doc_id"), doc)).alias("keeper")
    mapping = lookup(
        clustered, clustered.groupBy("component").agg(canonical_doc), ["component"]
    )
    joined = lookup(
        rows.drop("text"),
        mapping.select(*_CONTENT_KEY_COLUMNS, "keeper"),
        _CONTENT_KEY_COLUMNS,
    )
    return joined.select(doc.alias("doc"), "keeper")


class _SimilarityGraphBuilder:
    """Builds the similarity graph. A node's ``load`` is the fraction of a block it occupies."""

    def __init__(self, docs: DataFrame, settings: NearDuplicateSettings):
        self._docs = docs
        self._settings = settings
        self._shingler = batches.broadcast_resource(
            docs.sparkSession, Shingler, settings.shingle_words
        )

    def nodes(self, rows: DataFrame) -> DataFrame:
        """Return one ``node`` per distinct text, with its minimum id and LSH ``buckets``."""
        shingler = self._shingler
        settings = self._settings

        def assign_buckets(batch: pa.RecordBatch) -> dict:
            sets = shingler().weighted_sets(batch["text"].to_pylist())
            has_words = sets.totals() > 0
            signatures = dart_minhash.compute_signatures(
                sets, settings.bands * settings.rows
            )
            keys = dart_minhash.compute_band_keys(signatures[has_words], settings.bands)
            offsets = batches.lengths_to_offsets(has_words * settings.bands).astype(
                np.int32
            )
            passthrough = {
                name: batch[name] for name in ("doc_id", *_CONTENT_KEY_COLUMNS, "load")
            }
            return {
                **passthrough,
                "buckets": pa.ListArray.from_arrays(offsets, keys.ravel()),
            }

        byte_ratio = octet_length("text") / settings.block_bytes
        block_fraction = greatest(
            least(byte_ratio, lit(1)), lit(1 / settings.block_texts)
        )
        # Multiples of 2**-16 sum exactly in any order, so task retries produce the same blocks.
        load = ceil(block_fraction * 2**16) / 2**16
        schema = (
            "doc_id long, version long, checksum long, load double, buckets array<long>"
        )
        bucketed = batches.map_text_batches(
            rows.withColumn("load", load), assign_buckets, schema
        )
        first_aggs = (first(name).alias(name) for name in ("load", "buckets"))
        distinct = bucketed.groupBy(*_CONTENT_KEY_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"), *first_aggs
        )
        return distinct.withColumn("node", monotonically_increasing_id())

    def components(self, nodes: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for nodes connected to a node with a smaller id."""
        entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
        leader = when(count("*") > 1, F.min("node")).alias("leader")
        buckets = entries.groupBy("bucket").agg(leader).dropna()
        members = materialize(lookup(entries, buckets, ["bucket"], "inner"))

        leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
        keys = nodes.select("node", "load", struct("doc_id", "version").alias("doc"))
        candidates = materialize(
            corpus.join_texts(materialize(keys.join(leaders, "node")), self._docs)
        )

        initial_edges = self._link(_build_leader_tiles(candidates), candidates)
        initial_components = initial_edges.groupBy("node").agg(
            F.min("other").alias("component")
        )
        members = _filter_unresolved_buckets(
            _with_component(members, initial_components)
        )
        remaining_edges = self._link(
            _build_non_core_tiles(self._without_loners(members, candidates)), candidates
        )
        return connected_components(initial_edges.union(remaining_edges))

    def _link(self, assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare texts exactly per ``tile`` and link each node to the first in its component.

        Anchors sort first so that all blocks of a group emit the same ``other``.
        """
        shingler = self._shingler
        threshold = self._settings.threshold - _FLOAT_TOLERANCE

        def compute_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("is_anchor", "descending"), ("node", "ascending")])
            nodes = tile["node"].to_numpy()
            adjacency = shingler().similarities(tile["text"].to_pylist()) >= threshold
            roots = nodes[local_connected_components(len(nodes), *adjacency.nonzero())]
            return pa.table(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )

        tiles = assignments.join(candidates.select("node", "text"), "node").groupBy(
            "tile"
        )
        return materialize(tiles.applyInArrow(compute_edges, "node long, other long"))

    def _without_loners(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Prune unmatchable nodes from buckets with multiple non-core blocks, preserving all edges.

        Such buckets arise when many unrelated texts share a passage. A text can be safely pruned if
        too much of its weight is on shingles unique to it to meet the threshold with another text.
        """
        is_oversized = col("stray_blocks") > 1
        oversized_buckets = members.filter(is_oversized)
        if oversized_buckets.isEmpty():
            return members
        shingler = self._shingler

        def explode_shingles(batch: pa.RecordBatch) -> dict:
            sets = shingler().weighted_sets(batch["text"].to_pylist())
            return {
                "node": batch["node"].take(sets.owners),
                "shingle": sets.elements.view(np.int64),
                "share": sets.weights / sets.totals()[sets.owners],
            }

        texts = candidates.join(oversized_buckets, "node", "left_semi").select(
            "node", "text"
        )
        prune_flags = (
            batches.map_text_batches(
                texts, explode_shingles, "node long, shingle long, share double"
            )
            .groupBy("shingle")
            .agg(
                count("*").alias("n"),
                *(F.min(name).alias(name) for name in ("node", "share"))
            )
            .filter("n = 1")
            .groupBy("node")
            .agg(
                (
                    F.sum("share") > 1 - self._settings.threshold + _FLOAT_TOLERANCE
                ).alias("is_loner")
            )
        )
        remaining = members.join(prune_flags, "node", "left").filter(
            ~(is_oversized & expr("is_loner <=> true"))
        )
        return _filter_unresolved_buckets(remaining)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _build_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Return ``(tile, node, is_anchor)``, with a tile per block of followers plus their anchors.

    The anchors are the group's leader, which may be an outlier, and a hash-based follower sample.
    """
    followers = candidates.filter("node != leader").select("leader", "node", "load")
    samples = (
        min_by("node", xxhash64("node", lit(seed))) for seed in range(_NUM_ANCHORS)
    )
    groups = materialize(
        followers.groupBy("leader").agg(
            ceil(F.sum("load")).alias("blocks"),
            array_distinct(array("leader", *samples)).alias("anchors"),
        )
    )
    anchors = groups.select(
        "leader", "blocks", explode("anchors").alias("node")
    ).select(
        "leader", explode(sequence(lit(0), col("blocks") - 1)).alias("block"), "node"
    )
    non_anchors = followers.join(groups, "leader").filter(
        ~array_contains("anchors", col("node"))
    )
    non_anchors = non_anchors.select(
        "leader", _block_id(col("blocks")), "node", lit(False)
    )
    assignments = anchors.withColumn("is_anchor", lit(True)).union(non_anchors)
    return assignments.select(
        xxhash64("leader", "block").alias("tile"), "node", "is_anchor"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets spanning multiple components, with per-bucket block counts.

    The largest component is the ``core``, and ``stray_blocks`` counts the blocks of non-core
    members. Buckets with identical members are deduplicated.
    """
    members = materialize(members.select("bucket", "node", "load", "component"))
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("node")).alias("members")
    )
    buckets = component_stats.groupBy("bucket").agg(
        count("*").alias("components"),
        bit_xor("members").alias("members"),
        max_by("component", struct("load", "component")).alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    bucket_aggs = (
        F.min(c).alias(c) for c in ("bucket", "core", "core_blocks", "stray_blocks")
    )
    unresolved = buckets.filter("components > 1").groupBy("members").agg(*bucket_aggs)
    return materialize(members.join(unresolved.drop("members"), "bucket"))


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Return ``(tile, node, is_anchor)``, pairing each non-core block with its bucket's others."""
    non_core_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    in_core = col("component") == col("core")
    block = when(in_core, non_core_blocks + _block_id(core_blocks)).otherwise(
        _block_id(non_core_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    tile = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    return (
        members.select(
            "bucket",
            "node",
            block.alias("own"),
            explode(paired_blocks).alias("partner"),
        )
        .filter("own != partner")
        .select(tile.alias("tile"), "node", lit(False).alias("is_anchor"))
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)
