"""Near-duplicate detection using MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets collapse into one node. The index finds candidate nodes, and
edges are verified against the full sets in two stages, neither of which materializes a pair table:

1. Nodes are assigned to bounded blocks by the smallest node they share a bucket with. Comparing
   within each block resolves nearly every cluster and connects most of a very large one.
2. Pairs that share a bucket but are still in different components are compared by signature, and
   the close ones are verified in candidate groups of two blocks.

Nodes in the same component are never compared again, so the cost of a very large cluster is its
size times the number of documents that are close to it without belonging to it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.bloom import BloomFilter
from epochlab.llm.components import find_roots
from epochlab.llm.corpus import pack_row, text_bytes, unpack_row
from epochlab.llm.hamming import (
    GUARANTEED_DISTANCE,
    build_candidate_groups,
    find_unresolved_buckets,
    compute_unresolved_distances,
    find_candidate_buckets,
)
from epochlab.llm.minhash import max_hamming_distance, extract_shingles, compute_sketch
from epochlab.llm.tasks import map_groups
from epochlab.operators.groups import (
    first_per_group,
    skew_safe_join,
    with_group_aggregates,
)
from epochlab.storage import materialize

# Target number of documents per block. Every 64 kB of a document counts as one extra document.
_BLOCK_DOCUMENTS = 128
_DOCUMENT_BYTES = 1 << 16

# One in this many documents is replicated to its parent block to connect large clusters.
_REPRESENTATIVE_RATIO = 8

_LABEL_TYPE = "struct<doc_id: bigint, node: bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their shingles' Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 80 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the index is laid out for 80% or more"
            )

    def max_distance(self) -> int:
        return max(max_hamming_distance(self.percent / 100), GUARANTEED_DISTANCE)

    def holds(self, left: int, right: int) -> bool:
        """Return whether two bitsets meet the Jaccard similarity threshold."""
        return (
            100 * (left & right).bit_count()
            >= self.percent * (left | right).bit_count()
        )


def _to_bitset(items: set[bytes], bit_positions: dict[bytes, int]) -> int:
    """Encode a set as a bitset, adding any unseen items to ``bit_positions`` in place."""
    indices = [bit_positions.setdefault(item, len(bit_positions)) for item in items]
    return int.from_bytes(
        np.packbits(np.bincount(indices), bitorder="little"), "little"
    )


def _verify_candidates(
    similarity: SimilarityConfig, max_distance: int, met: pa.RecordBatch
) -> Iterator[tuple]:
    """Verify a group's candidate pairs, nearest first, and map merged labels to the smallest."""
    distances = compute_unresolved_distances(met, met)
    pairs = np.argwhere(np.triu(distances <= max_distance, 1))
    labels = [(label["doc_id"], label["node"]) for label in met["label"].to_pylist()]
    parents = {label: label for label in labels}
    bit_positions = {}

    @cache
    def get_bitset(index: int) -> int:
        return _to_bitset(
            extract_shingles(met["text"][index].as_py(), similarity.shingle_words),
            bit_positions,
        )

    def find_root(label: tuple) -> tuple:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    for left, right in pairs[np.argsort(distances[tuple(pairs.T)])].tolist():
        min_root, max_root = sorted((find_root(labels[left]), find_root(labels[right])))
        if min_root != max_root and similarity.holds(
            get_bitset(left), get_bitset(right)
        ):
            parents[max_root] = min_root
    return ((label, find_root(label)) for label in parents if parents[label] != label)


def _build_edges(met: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    met = met.select("meeting", "label", "component", "checked_in", "signature", "text")
    verify = partial(_verify_candidates, similarity, similarity.max_distance())
    return map_groups(met, "meeting", verify, f"node {_LABEL_TYPE}, root {_LABEL_TYPE}")


def _propagate_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each node's ``label`` (its smallest known connected document) with its root."""
    joined = nodes.join(roots.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _assign_blocks(nodes: DataFrame, blocking_key: Column) -> DataFrame:
    """Add the blocking key ``area`` and a salt, ``slice``, that splits it into bounded blocks."""
    load = F.sum(1 + F.floor(F.col("n_bytes") / _DOCUMENT_BYTES))
    nodes_with_load = with_group_aggregates(
        nodes.withColumn("area", blocking_key), ["area"], load=load
    )
    n_slices = F.ceil(F.col("load") / _BLOCK_DOCUMENTS)
    return nodes_with_load.withColumn(
        "slice", F.pmod(F.xxhash64("node"), n_slices)
    ).drop("load")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _select_candidates(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return nodes that share a bucket, with their blocks and texts. No other text is shuffled."""
    blocking_keys = members.groupBy("node").agg(F.min("first").alias("home"))
    candidates = materialize(nodes.drop("digest").join(blocking_keys, "node"))
    texts = docs.select(_document_key().alias("origin"), text_bytes().alias("text"))
    texts = BloomFilter.of(candidates, "origin").keep(texts, "origin")
    texts = first_per_group(texts, ["origin"], [F.lit(0)])
    return materialize(_assign_blocks(candidates, F.col("home")).join(texts, "origin"))


def _link_within_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    slice_id = F.col("slice")
    is_representative = (slice_id > 0) & (
        F.pmod(F.xxhash64("origin"), _REPRESENTATIVE_RATIO) == 0
    )
    target_slices = F.when(
        is_representative, F.array(slice_id, F.shiftright(slice_id, 3))
    ).otherwise(F.array(slice_id))
    groups = (
        candidates.withColumn("slice", F.explode(target_slices))
        .withColumn("meeting", F.struct("area", "slice"))
        .withColumns({"component": F.col("node"), "checked_in": F.col("node")})
    )
    labelled = _propagate_labels(
        candidates, find_roots(_build_edges(groups, similarity))
    )
    return materialize(
        labelled.select(
            *("node", "signature", "n_bytes", "home", "label"),
            F.col("label.node").alias("component"),
            F.xxhash64("area", "slice").alias("checked_in"),
        )
    )


def _link_across_blocks(
    candidates: DataFrame,
    members: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    buckets = materialize(find_unresolved_buckets(members, nodes))
    if buckets.isEmpty():
        return nodes
    # Give large components dedicated blocks, so the nodes they are compared with span few blocks.
    is_large = F.col("component_size") > _BLOCK_DOCUMENTS
    blocking_key = F.when(is_large, F.bitwise_not("component")).otherwise(F.col("home"))
    nodes = _assign_blocks(
        with_group_aggregates(nodes, ["component"], component_size=F.count("*")),
        blocking_key,
    )
    nodes = materialize(nodes.withColumn("block", F.xxhash64("area", "slice")))
    groups = build_candidate_groups(members, buckets, nodes, similarity.max_distance())
    groups = groups.join(nodes, "node").join(candidates.select("node", "text"), "node")
    return _propagate_labels(nodes, find_roots(_build_edges(groups, similarity)))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = docs.select(
        _document_key().alias("origin"),
        F.octet_length("text").alias("n_bytes"),
        compute_sketch(text_bytes(), similarity.shingle_words).alias("sketch"),
    )
    sketches = materialize(
        sketches.select("origin", "origin.doc_id", "n_bytes", "sketch.*")
    )
    doc_id = F.col("doc_id")
    eligible = sketches.filter((F.col("n_shingles") > 0) & doc_id.isNotNull())
    nodes = materialize(
        first_per_group(eligible, ["digest"], ["origin"])
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("label", F.struct(doc_id.cast("long").alias("doc_id"), "node"))
    )
    members = find_candidate_buckets(nodes)
    candidates = _select_candidates(docs, nodes, members)
    linked = _link_within_blocks(candidates, similarity)
    linked = _link_across_blocks(candidates, members, linked, similarity)
    components = nodes.join(
        linked.select("node", F.col("label").alias("root")), "node", "left"
    )
    components = components.select(
        "digest", F.coalesce("root.doc_id", "doc_id").alias("component_id")
    )
    component_id = F.when(doc_id.isNotNull(), F.coalesce("component_id", "doc_id"))
    return skew_safe_join(sketches, components, ["digest"], "left").select(
        *("origin", "doc_id", "n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and the document with that id
    is kept. Texts that are null or have no words never match. Rows with a null id never match
    either, and are kept with a null component. Rows that share an id are each evaluated on their
    own text, so duplicate rows get the same result. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_components(docs, similarity).drop("origin")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all columns."""
    duplicate_keys = (
        _assign_components(docs, similarity)
        .filter(~F.col("kept"))
        .select("origin")
        .distinct()
    )
    duplicate_keys = materialize(duplicate_keys)
    candidates, retained = BloomFilter.of(duplicate_keys, "origin").split(
        docs, _document_key()
    )
    return retained.union(
        unpack_row(
            pack_row(candidates, origin=_document_key()).join(
                duplicate_keys, "origin", "left_anti"
            )
        )
    )
