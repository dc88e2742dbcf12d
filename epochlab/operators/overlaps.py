"""Detect and resolve overlapping epochs within a trip.

The input must be unique on ``(trip_label_share, start_frame)``. Trips are processed in blocks of
frames, which bounds the number of epochs a task holds, and no pairwise self-join is needed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlab.operators.groups import (
    BLOCK_BITS,
    get_block_index,
    with_running_sum,
    with_group_aggregates,
)
from epochlab.study import EPOCH_FRAMES

_TRIP_KEY = "trip_label_share"


def describe_overlaps(epochs: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """Return each epoch's overlap count and its stretch (merged interval of chained overlaps)."""
    start = F.col("start_frame")
    max_offset = length - 1
    block_window = Window.partitionBy(_TRIP_KEY, "block").orderBy(start)

    def count_starts_up_to(offset: int) -> Column:
        return F.count("*").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    # Replicate epochs near a boundary to the adjacent block, but emit them only from their own.
    block_range = F.sequence(
        get_block_index(start - max_offset), get_block_index(start + max_offset)
    )
    overlap_counts = (
        epochs.withColumn("block", F.explode(block_range))
        .withColumns(
            {
                "n_overlaps": count_starts_up_to(max_offset)
                - count_starts_up_to(-length)
                - 1,
                "opens": (
                    count_starts_up_to(0) - count_starts_up_to(-length) == 1
                ).cast("bigint"),
            }
        )
        .filter(F.col("block") == get_block_index(start))
    )
    with_stretch_ids = with_running_sum(
        overlap_counts, "stretch", F.col("opens"), [_TRIP_KEY], "block", start
    )
    stretch_aggs = {
        "stretch_start": F.min(start),
        "stretch_end": F.max(start) + max_offset,
        "stretch_epochs": F.count("*"),
    }
    return with_group_aggregates(
        with_stretch_ids, [_TRIP_KEY, "stretch"], **stretch_aggs
    ).select(_TRIP_KEY, start, "n_overlaps", *stretch_aggs)


def _find_last_kept_before_block(outcomes: DataFrame, length: int) -> DataFrame:
    """Scan each trip's blocks in order to find the start of the last epoch kept before each."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_trip = last_kept = None
        for batch in batches:
            previous_starts = []
            for block in batch.to_pylist():
                if block[_TRIP_KEY] != current_trip:
                    current_trip, last_kept = block[_TRIP_KEY], None
                previous_starts.append(last_kept)
                for outcome in block["outcomes"]:
                    if last_kept is None or outcome["first"] >= last_kept + length:
                        last_kept = outcome["last"]
                        break
            block_keys = batch.select([_TRIP_KEY, "block"])
            yield block_keys.append_column(
                "carried", pa.array(previous_starts, "int64")
            )

    sorted_outcomes = outcomes.repartition(_TRIP_KEY).sortWithinPartitions(
        _TRIP_KEY, "block"
    )
    return sorted_outcomes.mapInArrow(
        scan_blocks, f"{_TRIP_KEY} string, block bigint, carried bigint"
    )


def drop_overlapping_epochs(epochs: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """Greedily select each trip's non-overlapping epochs in start order, flagging them ``kept``.

    This maximizes the number of epochs kept. The selection is sequential, but a block has at most
    ``length`` candidates for its first kept epoch. Blocks compute each candidate's outcome in
    parallel, and a sequential pass over only those outcomes determines which one applies.
    """

    def update_last_kept(last_kept: Column, start: Column) -> Column:
        return F.when(start >= last_kept + length, start).otherwise(last_kept)

    def compute_outcome(first: Column) -> Column:
        return F.struct(
            first.alias("first"),
            F.aggregate("starts", first, update_last_kept).alias("last"),
        )

    def append_if_disjoint(kept_starts: Column, start: Column) -> Column:
        is_disjoint = start >= F.element_at(kept_starts, -1) + length
        return F.when(is_disjoint, F.array_append(kept_starts, start)).otherwise(
            kept_starts
        )

    start = F.col("start_frame")
    blocks = epochs.groupBy(_TRIP_KEY, get_block_index(start).alias("block")).agg(
        F.sort_array(F.collect_list(start)).alias("starts")
    )
    boundary_starts = F.filter(
        "starts", lambda x: x < F.shiftleft("block", BLOCK_BITS) + (length - 1)
    )
    candidates = F.slice("starts", 1, F.array_size(boundary_starts) + 1)
    # A block with no epoch near either boundary neither affects nor depends on adjacent blocks.
    crosses_boundary = get_block_index(F.array_max("starts") + (length - 1)) > F.col(
        "block"
    )
    dependent_blocks = blocks.filter(
        (F.array_size(boundary_starts) > 0) | crosses_boundary
    )
    outcomes = dependent_blocks.select(
        _TRIP_KEY, "block", F.transform(candidates, compute_outcome).alias("outcomes")
    )
    initial_starts = F.array(F.coalesce("carried", F.col("starts")[0]))
    kept_start = F.array_max(F.filter("kept_starts", lambda x: x <= start))
    return (
        blocks.join(
            _find_last_kept_before_block(outcomes, length).dropna(),
            [_TRIP_KEY, "block"],
            "left",
        )
        .withColumn(
            "kept_starts", F.aggregate("starts", initial_starts, append_if_disjoint)
        )
        .withColumn("start_frame", F.explode("starts"))
        .withColumn("kept_start", kept_start)
        .select(
            _TRIP_KEY, start, (F.col("kept_start") == start).alias("kept"), "kept_start"
        )
    )
