"""Encode sets of frames as bitmasks to reduce the shuffle size of per-frame data.

A ``cell`` is 64 consecutive frames starting at a multiple of 64; a ``mask`` has one bit per frame.
Labels change rarely, so when a file's rows are contiguous, map-side aggregation by cell and label
shrinks a table about 30x. Any other row order gives the same masks with a larger shuffle. The
encoding also deduplicates rows and splits even the longest file into many small groups.

For example, ``road`` on frames 64, 65 and 67 is the single row ``(cell 1, road, mask 0b1011)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 6
CELL_FRAMES = 1 << CELL_BITS
_COUNTERS = 16

# SQL expressions for a frame's bit position within its cell, and for all bit positions.
_BIT_POSITION_SQL = f"int(frame & {CELL_FRAMES - 1})"
ALL_BIT_POSITIONS_SQL = f"sequence(0, {CELL_FRAMES - 1})"


def get_cell_index(frame: Column | str) -> Column:
    return F.shiftright(frame, CELL_BITS)


def span_mask() -> Column:
    """Return the mask for ``first_frame`` through ``last_frame``, which must share a cell."""
    set_bits_sql = f"-1L >>> int({CELL_FRAMES - 1} - (last_frame - first_frame))"
    return F.expr(f"({set_bits_sql}) << int(first_frame & {CELL_FRAMES - 1})")


def build_frame_masks(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate frames by key, cell and label into ``mask``, ``earliest`` frame and ``rows`` count.

    Rows with a null frame are dropped.
    """
    return (
        frames.groupBy(*keys, get_cell_index("frame").alias("cell"), "label")
        .agg(
            F.expr(f"bit_or(1L << {_BIT_POSITION_SQL}) AS mask"),
            F.expr("min(frame) AS earliest"),
            F.expr("count(*) AS rows"),
        )
        .filter("mask IS NOT NULL")
    )


def build_counted_masks(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build masks that preserve duplicate counts: each frame of a ``mask`` has ``copies`` rows.

    Null frames are counted at bit 0 of a null cell. Frames are counted in groups of 16, which is
    few enough counters that randomly ordered input costs no more than grouping by frame.
    """
    counters_sql = ", ".join(
        f"count(if(slot = {slot}, 1, NULL))" for slot in range(_COUNTERS)
    )
    return (
        frames.withColumn("slot", F.expr(f"coalesce(int(frame & {_COUNTERS - 1}), 0)"))
        .groupBy(*keys, F.expr("frame - slot AS origin"), "label")
        .agg(F.expr(f"array({counters_sql}) AS counts"))
        .selectExpr("*", "posexplode_outer(counts) AS (slot, copies)")
        .filter("copies > 0")
        .selectExpr("*", "origin + slot AS frame")
        .groupBy(*keys, get_cell_index("frame").alias("cell"), "label", "copies")
        .agg(F.expr(f"bit_or(1L << coalesce({_BIT_POSITION_SQL}, 0)) AS mask"))
    )


def build_unique_frame_masks(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``build_counted_masks`` at half the cost, assuming only null-frame rows repeat."""
    return frames.groupBy(*keys, get_cell_index("frame").alias("cell"), "label").agg(
        F.expr(f"bit_or(1L << coalesce({_BIT_POSITION_SQL}, 0)) AS mask"),
        F.expr("greatest(count_if(frame IS NULL), 1) AS copies"),
    )


def deduplicate_by_min_label(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the smallest label (nulls last) per key and frame, leaving at most 64 masks per cell."""
    preceding_labels = (
        Window.partitionBy(*keys, "cell")
        .orderBy(F.asc_nulls_last("label"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        masks.withColumn("_taken", F.bit_or("mask").over(preceding_labels))
        .withColumn("mask", F.expr("mask & ~coalesce(_taken, 0)"))
        .filter("mask != 0")
        .drop("_taken")
    )


def expand_masks(masks: DataFrame) -> DataFrame:
    """Explode each mask into one row per ``frame``."""
    return (
        masks.selectExpr("*", f"explode({ALL_BIT_POSITIONS_SQL}) AS _place")
        .filter("getbit(mask, _place) = 1")
        .selectExpr("*", f"(cell << {CELL_BITS}) + _place AS frame")
        .drop("cell", "mask", "_place")
    )
