"""Cluster texts whose TF-IDF shingle vectors have a high weighted Jaccard similarity.

1. Exact duplicates collapse into one node. A node whose fraction of weight shared with the rest of the
   corpus is below the threshold cannot match anything, and is pruned.
2. The remaining nodes get weighted MinHash signatures, and share an LSH bucket if a whole band matches.
3. Each bucket member is verified against the bucket's pivot, its most representative member.
4. If a bucket still spans several groups, all members outside its largest group are verified against
   the whole bucket, in tiles of bounded size. This preserves connectivity without materializing pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import make_row_udf
from starforge.llm.columns import utf8
from starforge.llm.groups import (
    document_key,
    mark_group_survivors,
    filter_kept_documents,
    releasing_shuffles,
    get_shuffle_partitions,
    with_group_aggregates,
)
from starforge.llm.links import find_connected_components
from starforge.llm.shingles import build_candidate_vectors
from starforge.llm.weighted_sampling import (
    compute_lsh_band_keys,
    compute_weighted_minhash,
)
from starforge.runtime import checkpoint, checkpoint_with_metrics, measure
from starforge.storage.scratch import Materializer, ScratchFolder

TILES_PER_TASK = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Shingles in up to `rare_share` of all texts get the same IDF, and more common ones a lower IDF. With 0
    (standard TF-IDF), each additional version of a text downweights the shared content relative to the edits.

    With the defaults, a pair at the threshold has a 1 in 20,000 chance of not colliding in any band. Each
    side of a tile holds up to about `tile_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    tile_shingles: int = 1 << 15
    rare_share: float = 0.01

    def reached(self, overlap, total, other_total):
        """Return whether two vectors meet the threshold, given their weighted intersection and total weights."""
        return overlap >= self.threshold * (total + other_total - overlap)

    def buckets(
        self, node: int, shingles: np.ndarray, weights: np.ndarray, unshared_weight: int
    ) -> np.ndarray:
        """Return LSH bucket keys. Unshared shingles never match, so one element carries their total weight."""
        if unshared_weight:
            shingles = np.append(shingles, node)
            weights = np.append(weights, unshared_weight)
        return compute_lsh_band_keys(
            compute_weighted_minhash(shingles, weights, self.bands * self.band_samples),
            self.bands,
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each probe with the whole tile, and return a minimal set of edges to merge matching groups."""
        shingles = tile["shingles"].combine_chunks()
        offsets = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
        vocabulary, indices = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        weights = tile["weights"].combine_chunks().flatten().to_numpy()
        totals = tile["total"].to_numpy()
        groups = tile["group"].to_numpy().copy()
        probe = np.zeros(len(vocabulary), np.int64)
        edges = []
        for row in np.flatnonzero(tile["is_probe"].to_numpy()):
            row_slice = slice(offsets[row], offsets[row + 1])
            probe[indices[row_slice]] = weights[row_slice]
            overlaps = np.add.reduceat(
                np.minimum(probe[indices], weights), offsets[:-1]
            )
            probe[indices[row_slice]] = 0
            root, *others = np.unique(
                np.append(
                    groups[self.reached(overlaps, totals, totals[row])], groups[row]
                )
            )
            for other in others:
                edges.append((root, other))
                groups[groups == other] = root
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `kept` and `key` for each input row.

    A class is a connected component of near duplicates, identified by its smallest id (nulls last). Only
    that one row is kept, even among duplicate rows. Case and whitespace are ignored. A text shorter than
    a shingle matches only texts with the same words, so null, empty and blank texts form one class. Long
    texts are not truncated, and empty input returns no rows.
    """
    texts = docs.select(document_key("text"), utf8("text").alias("text")).withColumn(
        "node", F.xxhash64("text")
    )
    with releasing_shuffles(docs.sparkSession), ScratchFolder(
        docs.sparkSession
    ) as scratch:
        doc_nodes = texts.select("key", "node", F.length("text").alias("bytes"))
        doc_nodes = scratch.keep(
            doc_nodes.withColumn("row_no", F.monotonically_increasing_id())
        )
        stats = measure(doc_nodes, rows=F.count("*"), bytes=F.sum("bytes"))
        vectors = build_candidate_vectors(
            texts,
            row_count=stats["rows"],
            byte_count=stats["bytes"] or 0,
            size=config.shingle_words,
            min_shared=config.threshold,
            rare_share=config.rare_share,
            keep=scratch.keep,
        )
        members = _assign_lsh_buckets(vectors, config, scratch.keep)
        groups = scratch.keep(
            find_connected_components(_find_pivot_edges(members, vectors, config))
        )
        non_pivots = _with_group(members.filter("node <> pivot"), groups)
        tile_edges = checkpoint(_find_tile_edges(non_pivots, vectors, config))
        if not tile_edges.isEmpty():
            groups = scratch.keep(find_connected_components(groups.union(tile_edges)))
        doc_nodes = checkpoint(_with_group(doc_nodes, groups))
    return mark_group_survivors(doc_nodes, "group").selectExpr(
        "key.doc_id", "keep_id AS class_id", "group_size AS class_size", "kept", "key"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _assign_lsh_buckets(
    vectors: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return a row per `node` and candidate `bucket`, with its shingle count (`load`) and the bucket's `pivot`."""
    shared, total = F.col("shared"), F.col("total")
    buckets = make_row_udf(config.buckets, "array<bigint>")(
        "node", "shingles", "weights", total - shared
    )
    hashed = materialize(
        vectors.select(
            "node",
            shared,
            total,
            "rarity",
            F.size("shingles").alias("load"),
            buckets.alias("bucket"),
        )
    )
    members = with_group_aggregates(
        hashed.withColumn("bucket", F.explode("bucket")),
        ["bucket"],
        "node",
        members=F.count("*"),
        pivot=F.min(F.struct("rarity", "node"))["node"],
        lightest=F.min(total),
    )
    # Upper bound: the best possible match has the bucket's minimum total weight and all the node's shared weight.
    can_match = config.reached(shared, total, F.greatest("lightest", shared))
    return materialize(
        members.filter((F.col("members") > 1) & can_match).select(
            "bucket", "node", "load", "pivot"
        )
    )


def _weighted_intersection(
    shingles: np.ndarray,
    weights: np.ndarray,
    others: np.ndarray,
    other_weights: np.ndarray,
) -> int:
    _, indices, other_indices = np.intersect1d(
        shingles, others, assume_unique=True, return_indices=True
    )
    return int(np.minimum(weights[indices], other_weights[other_indices]).sum())


def _find_pivot_edges(
    members: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    vector = F.struct("shingles", "weights", "total")
    pairs = (
        members.filter("node <> pivot")
        .select("node", "pivot")
        .distinct()
        .join(vectors.select("node", vector.alias("a")), "node")
        .join(vectors.select(F.col("node").alias("pivot"), vector.alias("b")), "pivot")
    )
    overlap = make_row_udf(_weighted_intersection, "bigint")(
        "a.shingles", "a.weights", "b.shingles", "b.weights"
    )
    is_match = config.reached(F.col("overlap"), F.col("a.total"), F.col("b.total"))
    return pairs.withColumn("overlap", overlap).filter(is_match).select("node", "pivot")


def _find_tile_edges(
    members: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between groups in a bucket. Tile rows partition the probes; tile columns partition all members."""
    aggregates = [F.sum("load").alias("load"), F.bit_xor("node").alias("node")]
    group_stats = members.groupBy("bucket", "group").agg(*aggregates)
    bucket_stats = group_stats.groupBy("bucket").agg(
        *aggregates, F.max(F.struct("load", "group")).alias("largest")
    )
    # Deduplicate buckets, since several bands often produce the same set of nodes.
    mixed_buckets = bucket_stats.filter("load > largest.load").groupBy(
        "node", "load", "largest"
    )
    load = F.col("load")
    probe_load = F.col("load") - F.col("largest.load")
    mixed_buckets, metrics = checkpoint_with_metrics(
        mixed_buckets.agg(F.min("bucket").alias("bucket")),
        area=F.sum(load.cast("double") * probe_load),
    )
    # Larger tiles reduce vector replication, but every task should still get a few tiles.
    balanced_size = math.sqrt(
        (metrics["area"] or 0)
        / (TILES_PER_TASK * get_shuffle_partitions(members.sparkSession))
    )
    tile_size = min(max(balanced_size, config.tile_shingles / 8), config.tile_shingles)
    mixed_buckets = mixed_buckets.select(
        "bucket",
        F.col("largest.group").alias("largest"),
        F.ceil(probe_load / tile_size).alias("rows"),
        F.ceil(load / tile_size).alias("columns"),
    )

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("is_probe")
        )

    def index_range(axis: str) -> Column:
        return F.sequence(F.lit(0), F.col(axis) - 1)

    member_tiles = F.transform(
        index_range("rows"),
        lambda row: make_tile(row, F.pmod("node", "columns"), False),
    )
    probe_tiles = F.transform(
        index_range("columns"),
        lambda column: make_tile(F.pmod("node", "rows"), column, True),
    )
    tiles = F.when(F.col("group") == F.col("largest"), member_tiles).otherwise(
        F.concat(member_tiles, probe_tiles)
    )
    tiled = members.join(mixed_buckets, "bucket").join(vectors, "node")
    tiled = tiled.select(
        "bucket", "group", "shingles", "weights", "total", F.inline(tiles)
    )
    by_tile = tiled.groupBy("bucket", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: config.link_tile(tile), "a bigint, b bigint"
    )
