"""Multi-index Hamming join on signatures of 128 one-byte symbols (Norouzi et al., 2012).

Each signature is split into 16 chunks of 8 symbols. If two signatures differ in at most 31 symbols,
then by the pigeonhole principle some chunk differs in at most one. Each chunk is indexed under
8 keys, one per possible mismatch position, so all such pairs share a bucket.

More distant pairs usually share a bucket too. Sets with similarity 0.8 differ in 26 symbols on
average and have a false negative rate of 1 in 70,000 pairs; at 0.85 it is 1 in 20 million.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.bloom import BloomFilter
from epochlab.llm.minhash import SIGNATURE_LENGTH
from epochlab.llm.tasks import map_groups
from epochlab.operators.groups import repartition_for_parallelism
from epochlab.storage import materialize

CHUNK_SYMBOLS = 8
GUARANTEED_DISTANCE = 2 * (SIGNATURE_LENGTH // CHUNK_SYMBOLS) - 1

# Buckets larger than this are partitioned so that their comparisons spread across tasks.
_SIGNATURES_PER_PART = 2048


def _build_index_entries(signatures: DataFrame) -> DataFrame:
    masks = [255 << 8 * position for position in range(CHUNK_SYMBOLS - 1)] + [-1 << 56]
    key = F.xxhash64("chunk", "error", F.col("symbols").bitwiseOR(F.col("error")))
    return (
        repartition_for_parallelism(signatures.select("node", "signature"), "node")
        .select("node", F.posexplode("signature").alias("chunk", "symbols"))
        .withColumn("error", F.explode(F.lit(masks)))
        .select(key.alias("key"), "node")
    )


def find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Index ``(node, signature)`` rows and find the buckets with more than one member.

    Returns one row per member with ``key``, ``node`` and ``first`` (the bucket's smallest node).
    """
    entries = _build_index_entries(signatures)
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    collisions = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    return materialize(
        BloomFilter.of(collisions, "key").keep(entries, "key").join(collisions, "key")
    )


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["signature"]
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(-1, SIGNATURE_LENGTH)
    )


def compute_unresolved_distances(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Compute pairwise Hamming distances, using a sentinel above the maximum for resolved pairs.

    A pair is resolved if both nodes have the same ``component`` or the same ``checked_in`` block.
    """
    right_signatures = _signature_matrix(right)
    mismatches = (
        (right_signatures != row).view(np.uint64) for row in _signature_matrix(left)
    )
    distances = np.array(
        [np.bitwise_count(flags).sum(1, np.uint8) for flags in mismatches]
    )
    for name in ("component", "checked_in"):
        distances[left[name].to_numpy()[:, None] == right[name].to_numpy()] = (
            SIGNATURE_LENGTH + 1
        )
    return distances


def find_unresolved_buckets(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the buckets that have unresolved pairs, each with its largest component (``main``)."""
    min_block = F.min("lowest").alias("lowest")
    max_block = F.max("highest").alias("highest")
    block_bounds = {"lowest": F.col("checked_in"), "highest": F.col("checked_in")}
    return (
        members.join(nodes.select("node", "component", "checked_in"), "node")
        .withColumns(block_bounds)
        .groupBy("key", "component")
        .agg(F.count("*").alias("size"), min_block, max_block)
        .groupBy("key")
        .agg(
            F.max(F.struct("size", "component")).alias("main"),
            F.sum("size").alias("size"),
            min_block,
            max_block,
        )
        .filter(
            (F.col("size") > F.col("main.size")) & (F.col("lowest") != F.col("highest"))
        )
        .select("key", "size", "main")
    )


def _find_candidates_in_partition(
    max_distance: int, part: pa.RecordBatch
) -> Iterator[tuple]:
    queries = part.filter(part["asks"])
    targets = part.filter(pc.invert(part["asks"]))
    target_nodes = targets["node"].to_numpy()
    target_blocks = targets["block"].to_numpy()
    for block in queries["block"].unique().to_pylist():
        batch = queries.filter(pc.equal(queries["block"], block))
        within_distance = compute_unresolved_distances(batch, targets) <= max_distance
        for target_block in np.unique(
            target_blocks[within_distance.any(axis=0)]
        ).tolist():
            pairs = within_distance & (target_blocks == target_block)
            nodes = (
                batch["node"].to_numpy()[pairs.any(axis=1)],
                target_nodes[pairs.any(axis=0)],
            )
            yield min(block, target_block), max(block, target_block), np.concatenate(
                nodes
            )


def _assign_bucket_partitions() -> Column:
    """Assign bucket members to a grid of query and target partitions.

    Every member is a target. Members outside the main component also query every target partition.
    """
    n_target_parts = F.ceil(F.col("size") / _SIGNATURES_PER_PART)
    n_query_parts = F.ceil((F.col("size") - F.col("main.size")) / _SIGNATURES_PER_PART)
    salt = F.xxhash64("node")

    def assign(is_query: bool, row: Column, column: Column) -> Column:
        partition_key = F.struct("key", row.alias("row"), column.alias("column"))
        return F.struct(partition_key.alias("part"), F.lit(is_query).alias("asks"))

    target_assignments = F.transform(
        F.sequence(F.lit(0), n_query_parts - 1),
        lambda row: assign(False, row, F.pmod(salt, n_target_parts)),
    )
    query_assignments = F.transform(
        F.sequence(F.lit(0), n_target_parts - 1),
        lambda column: assign(True, F.pmod(salt, n_query_parts), column),
    )
    in_main = F.col("component") == F.col("main.component")
    return F.when(in_main, target_assignments).otherwise(
        F.concat(target_assignments, query_assignments)
    )


def build_candidate_groups(
    members: DataFrame, buckets: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(meeting, node)`` rows that group every unresolved pair within ``max_distance``.

    ``nodes`` provides each node's ``signature``, ``component``, ``checked_in`` and ``block``. Node
    pairs are never emitted: ``meeting`` identifies a pair of blocks, and its group contains only
    the nodes of those blocks that belong to a candidate pair.
    """
    partitioned_df = members.join(buckets, "key").join(nodes, "node")
    partitioned_df = partitioned_df.select(
        "node",
        "signature",
        "component",
        "checked_in",
        "block",
        F.inline(_assign_bucket_partitions()),
    )
    find_candidates = partial(_find_candidates_in_partition, max_distance)
    return (
        map_groups(
            partitioned_df,
            "part",
            find_candidates,
            "low bigint, high bigint, nodes array<bigint>",
        )
        .groupBy(F.struct("low", "high").alias("meeting"))
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select("meeting", F.explode("nodes").alias("node"))
    )
