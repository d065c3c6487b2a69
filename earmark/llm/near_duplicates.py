"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that match on a band form a
bucket. Two passes avoid materializing all pairs in a bucket:

1. Compare every node with its bucket's pivot. This connects a cluster of duplicates of any size
   in linear time.
2. Revisit only the buckets that still span multiple connected components, comparing only
   cross-component pairs. These are pruned within tasks, in tiles of bounded size.

Every candidate pair that passes pruning is verified against the full shingle sets before it becomes an edge.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.columns import row_key
from earmark.llm.minhash import MinHash
from earmark.llm.tiles import MEMBER_COLUMNS, compare_tiles
from earmark.llm.workers import annotate, as_list, text_bytes
from earmark.operators.graphs import connected_components
from earmark.operators.joins import broadcast_if, lookup_join, unique_column_name
from earmark.sources.scratch import materialize, materialize_with_cleanup

TILE_NODES = 256
# Buckets up to this size have few enough pairs to emit all that pass pruning. Larger ones get extra filtering.
SMALL_BUCKET_SIZE = 12
# Maximum number of row keys to broadcast when selecting the texts to compare.
MAX_BROADCAST_KEYS = 500_000

_PAIRS_SCHEMA = "a long, b long"
_BUCKET_STAT_COLUMNS = ("largest", "inside", "outside", "n_members")
_SHINGLES_PER_NODE = 2048
_HASH_BYTES = 4


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether ``component_id`` is its own id).

    A text shorter than a shingle counts as one shingle. Null texts and texts without words match nothing.
    Rows are matched on text alone, even when ids are duplicated. ``component_id`` is null only if every
    id in the component is null. All other columns are dropped.
    """
    return _with_representatives(docs, minhash, tile_nodes).selectExpr(
        "row.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Keep exactly one row per component, with the smallest id, even if that id or the whole row is duplicated."""
    key_col = unique_column_name(docs, "_row")
    representatives = (
        _with_representatives(docs, minhash, tile_nodes)
        .filter("row = keeper")
        .select(F.col("row").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(representatives.hint("merge"), key_col, "left_semi").drop(
        key_col
    )


def _with_representatives(
    docs: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Return each document's ``row`` key, ``n_shingles`` and ``keeper``, the smallest row key in its component."""
    return materialize_with_cleanup(
        docs.sparkSession,
        partial(_find_representatives, docs, minhash, tile_nodes),
        "keepers",
    )


def _find_representatives(
    docs: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize(
        annotate(texts, partial(map, minhash.sketch), schema).drop("text"), "sketches"
    )
    distinct_sketches = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("row").alias("row"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(distinct_sketches, "nodes")

    clustered = _with_component(
        nodes.select("node", "digest", "row"),
        _cluster_nodes(nodes, texts, minhash, tile_nodes),
    )
    representatives = lookup_join(
        clustered.drop("row"),
        clustered.groupBy("component").agg(F.min("row").alias("keeper")),
        "component",
    )
    joined = lookup_join(
        sketches.drop("signature"), representatives.select("digest", "keeper"), "digest"
    )
    return joined.select(
        "row", "n_shingles", F.coalesce("keeper", "row").alias("keeper")
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Return ``(node, component)`` for every node that shares a bucket with another node."""
    members = materialize(_bucket_members(nodes, minhash), "buckets")
    candidates = materialize(
        nodes.drop("digest").join(members.select("node").distinct(), "node"), "involved"
    )
    row_keys = broadcast_if(
        candidates.count() <= MAX_BROADCAST_KEYS, candidates.select("row", "node")
    )
    node_texts = materialize(
        lookup_join(texts, row_keys, "row", "inner")
        .drop("row")
        .dropDuplicates(["node"]),
        "texts",
    )
    signatures = candidates.select("node", "n_shingles", "signature")

    pivot_pairs = (
        members.filter("node != pivot").selectExpr("pivot AS a", "node AS b").distinct()
    )
    edges = _verify_candidate_pairs(
        _prune_candidate_pairs(pivot_pairs, signatures, minhash), node_texts, minhash
    )
    components = materialize(
        _with_component(
            candidates.select("node", "n_shingles"), connected_components(edges)
        ),
        "groups",
    )

    mixed_members = materialize(
        _filter_mixed_buckets(
            lookup_join(members.drop("pivot"), components, "node", "inner")
        ),
        "mixed",
    )
    tiles = _build_tiles(
        _prune_large_buckets(mixed_members, node_texts, minhash), signatures, tile_nodes
    )
    edges = _verify_candidate_pairs(
        tiles.mapInArrow(partial(compare_tiles, minhash), _PAIRS_SCHEMA),
        node_texts,
        minhash,
    )
    merged = connected_components(
        _join_pair_endpoints(edges, components).selectExpr(
            "a_component AS a", "b_component AS b"
        )
    )
    relabelled = lookup_join(
        components, merged.toDF("component", "merged"), "component"
    )
    return materialize(
        relabelled.select("node", F.coalesce("merged", "component").alias("component")),
        "groups",
    )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-node buckets. Each pivot is random, so it is likely in the largest cluster."""
    banded = nodes.select(
        "node",
        F.posexplode(_slice_signature(minhash.band_size, minhash.bands)).alias(
            "band", "hashes"
        ),
    )
    banded = banded.select("node", "band", F.xxhash64("band", "hashes").alias("bucket"))
    pivots = banded.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node")).alias("pivot"), F.count("*").alias("n")
    )
    return lookup_join(banded, pivots.filter("n > 1").drop("n"), "bucket", "inner")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components, and add ``_BUCKET_STAT_COLUMNS``.

    ``inside`` is the weight of the ``largest`` component and ``outside`` is the weight of the rest.
    A long text is weighted as several nodes.
    """
    weight = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE)).alias("weight")
    component_stats = members.groupBy("bucket", "component").agg(
        weight, F.count("*").alias("n_members")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"],
        F.max("weight"),
        F.sum("weight") - F.max("weight"),
        F.sum("n_members"),
    )
    return lookup_join(
        members,
        bucket_stats.toDF("bucket", *_BUCKET_STAT_COLUMNS).filter("outside > 0"),
        "bucket",
        "inner",
    )


def _prune_large_buckets(
    members: DataFrame, node_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add ``shingles`` to the members of large buckets and drop those that cannot match, in linear time.

    A node's overlap with another component is limited to shingles that occur in multiple components. This
    bound rules out most unrelated documents that share a bucket because of boilerplate.
    """
    is_large = F.col("n_members") > SMALL_BUCKET_SIZE
    small_buckets = members.filter(~is_large)
    large_buckets = members.filter(is_large).drop(*_BUCKET_STAT_COLUMNS)
    if large_buckets.isEmpty():
        return small_buckets.withColumn("shingles", F.lit(None).cast("array<long>"))

    def hash_shingles(texts: list[bytes]) -> Iterator[tuple]:
        return ((minhash.shingle_hashes(text),) for text in texts)

    nodes = (
        large_buckets.select("node", "component", "n_shingles")
        .distinct()
        .join(node_texts.hint("merge"), "node")
    )
    nodes = materialize(
        annotate(nodes, hash_shingles, "shingles array<long>").drop("text"), "crowd"
    )
    node_shingles = nodes.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    shared_counts = (
        lookup_join(
            node_shingles, shingle_flags.filter("is_common"), "shingle", "left_semi"
        )
        .groupBy("node", "n_shingles")
        .count()
    )
    candidates = shared_counts.filter(
        minhash.sizes_allow(F.col("count"), F.col("n_shingles"))
    )
    pruned = _filter_mixed_buckets(
        materialize(
            lookup_join(large_buckets, candidates, "node", "left_semi"), "thinned"
        )
    )
    with_shingles = lookup_join(
        pruned, nodes.select("node", "shingles").hint("merge"), "node", "inner"
    )
    return small_buckets.unionByName(with_shingles, allowMissingColumns=True)


def _build_tiles(
    members: DataFrame, signatures: DataFrame, tile_nodes: int
) -> DataFrame:
    """Split each bucket into chunks of about ``tile_nodes`` and pair them, except within its largest component."""
    n_outside, n_inside = (
        F.ceil(F.col(weight_col) / tile_nodes) for weight_col in ("outside", "inside")
    )
    in_largest = F.col("component") == F.col("largest")
    member_hash = F.xxhash64("bucket", "node")
    chunked = lookup_join(
        members, signatures.drop("n_shingles"), "node", "inner"
    ).withColumns(
        {
            "part": F.when(
                in_largest, n_outside + F.pmod(member_hash, n_inside)
            ).otherwise(F.pmod(member_hash, n_outside)),
            "other": F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, n_outside).otherwise(n_outside + n_inside) - 1,
                )
            ),
        }
    )
    tile_keys = ["bucket", "band", "low", "high"]
    keyed = chunked.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    return (
        keyed.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members"))
    )


def _prune_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    def prune_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature_matrix = minhash.unpack(
                as_list(batch["a_signature"]) + as_list(batch["b_signature"])
            )
            indices = np.arange(len(batch))
            yield batch.select(["a", "b"]).take(
                minhash.survivors(signature_matrix, indices, indices + len(batch))
            )

    size_filter = minhash.sizes_allow(F.col("a_n_shingles"), F.col("b_n_shingles"))
    return (
        _join_pair_endpoints(pairs, signatures)
        .filter(size_filter)
        .mapInArrow(prune_batches, _PAIRS_SCHEMA)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, node_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sort-merge join leaves each node's pairs adjacent, so a small cache is enough.
        get_shingles = lru_cache(maxsize=2)(minhash.shingles)
        for batch in batches:
            text_pairs = zip(as_list(batch["a_text"]), as_list(batch["b_text"]))
            is_match = [
                minhash.is_link(get_shingles(left), get_shingles(right))
                for left, right in text_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    return _join_pair_endpoints(pairs, node_texts.hint("merge")).mapInArrow(
        verify_batches, _PAIRS_SCHEMA
    )


def _join_pair_endpoints(pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join a table keyed by ``node`` to both endpoints, prefixing its columns with ``a_`` and ``b_``."""
    for endpoint in ("b", "a"):
        column_names = (
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in node_attrs.columns
        )
        pairs = lookup_join(pairs, node_attrs.toDF(*column_names), endpoint, "inner")
    return pairs


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, defaulting to the node's own id for isolated nodes."""
    return lookup_join(nodes, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _slice_signature(band_size: int, n_bands: int) -> Column:
    """Split the signature into ``n_bands`` slices of ``band_size`` hashes each."""
    width = band_size * _HASH_BYTES
    return F.expr(
        f"transform(sequence(0, {n_bands - 1}), i -> substring(signature, i * {width} + 1, {width}))"
    )
