"""Run-length encoding of per-frame values.

Labels and automation levels change rarely from one frame to the next, so most jobs work on spans:
rows with inclusive ``first_frame`` and ``last_frame`` bounds. A packed span lies within one
``cell`` of 64 frames, which turns a range join into an equi-join with bounded fan-out and
partitions even the longest file evenly. ``merge_runs`` merges packed spans into maximal runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.operators import masks
from epochlab.operators.groups import (
    BLOCK_BITS,
    get_block_index,
    prevent_broadcast,
    repartition_for_parallelism,
    union_tables_with_source,
    get_target_parallelism,
)
from epochlab.operators.masks import CELL_BITS, CELL_FRAMES

# Cells with more masks than this are not collected into a single row.
_DENSE_CELL_MASK_THRESHOLD = 256


def span_length() -> Column:
    return F.expr("last_frame - first_frame + 1")


def span_row_count() -> Column:
    """Return the number of rows that ``explode_to_frames`` produces for the span."""
    return F.coalesce(span_length(), F.lit(1))


def count_overlapping_frames(first_sql: str, last_sql: str) -> Column:
    """Count the span's frames between two inclusive SQL bounds; return 0 if any bound is null."""
    overlap_sql = (
        f"least(last_frame, {last_sql}) - greatest(first_frame, {first_sql}) + 1"
    )
    return F.expr(
        f"if(first_frame <= {last_sql} AND last_frame >= {first_sql}, {overlap_sql}, 0)"
    )


def explode_cells(rows: DataFrame, first_sql: str, last_sql: str) -> DataFrame:
    """Explode each row into one per ``cell`` of a short frame range given by SQL bounds."""
    cells_sql = f"sequence(({first_sql}) >> {CELL_BITS}, ({last_sql}) >> {CELL_BITS})"
    return rows.withColumn("cell", F.explode(F.expr(cells_sql)))


def _split_at_boundaries(spans: DataFrame, bits: int, index_col: str) -> DataFrame:
    indices_sql = f"sequence(first_frame >> {bits}, last_frame >> {bits})"
    return spans.withColumn(
        index_col, F.explode_outer(F.expr(indices_sql))
    ).withColumns(
        {
            "first_frame": F.expr(f"greatest(first_frame, {index_col} << {bits})"),
            "last_frame": F.expr(
                f"least(last_frame, ({index_col} << {bits}) + {(1 << bits) - 1})"
            ),
        }
    )


def _repartition_by_block(spans: DataFrame) -> DataFrame:
    """Split spans at block boundaries and repartition, so that long spans do not cause skew."""
    return repartition_for_parallelism(
        _split_at_boundaries(spans, BLOCK_BITS, "_block").drop("_block")
    )


def split_spans_by_cell(spans: DataFrame) -> DataFrame:
    """Split spans of any length at cell boundaries, adding ``cell``."""
    return _split_at_boundaries(_repartition_by_block(spans), CELL_BITS, "cell")


def explode_short_spans(spans: DataFrame) -> DataFrame:
    """Explode spans into frames without a shuffle. Use only for spans known to be short."""
    frames = spans.selectExpr(
        "*", "explode_outer(sequence(first_frame, last_frame)) AS frame"
    )
    return frames.drop("first_frame", "last_frame", "cell")


def explode_to_frames(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``frame``. Null bounds produce a single null frame.

    Per-frame input is returned unchanged.
    """
    if "first_frame" not in spans.columns:
        return spans
    return explode_short_spans(
        spans if "cell" in spans.columns else _repartition_by_block(spans)
    )


def as_spans(rows: DataFrame) -> DataFrame:
    """Convert per-frame rows to single-frame spans. Span input is returned unchanged."""
    if "frame" not in rows.columns:
        return rows
    return rows.withColumn("last_frame", F.col("frame")).withColumnRenamed(
        "frame", "first_frame"
    )


def split_at_mask_boundaries(
    entries: DataFrame,
    keys: Sequence[str],
    payload_cols: Sequence[str],
    keep_gaps: bool = False,
) -> DataFrame:
    """Split each key's cells wherever a run of set bits in a mask of ``entries`` starts or ends.

    Returns packed spans, with the ``payload_cols`` of all masks that cover them in the array
    ``covering``. Spans that no mask covers are dropped unless ``keep_gaps`` is set.
    """
    # `changes` has a bit set at position 0 and wherever any mask differs from its previous bit.
    cells = entries.groupBy(*keys, "cell").agg(
        F.collect_list(F.struct(*payload_cols, "mask")).alias("entries"),
        F.expr("-1L" if keep_gaps else "bit_or(mask)").alias("wanted"),
        F.expr("bit_or(mask ^ (mask << 1)) | 1 AS changes"),
    )
    cell_start = f"(cell << {CELL_BITS})"
    return (
        cells.selectExpr(
            "*",
            f"filter({masks.ALL_BIT_POSITIONS_SQL}, p -> getbit(changes, p) = 1) AS starts",
        )
        .selectExpr("*", "posexplode_outer(starts) AS (index, start)")
        .filter("getbit(wanted, start) = 1")
        .selectExpr(
            *keys,
            "cell",
            f"{cell_start} + start AS first_frame",
            f"{cell_start} + (coalesce(get(starts, index + 1), {CELL_FRAMES}) - 1) AS last_frame",
            "filter(entries, entry -> getbit(entry.mask, start) = 1) AS covering",
        )
    )


def filter_covering_by_source(source: str) -> Column:
    """Filter the ``covering`` array to entries whose ``_source`` equals ``source``."""
    return F.expr(f"filter(covering, entry -> entry._source = '{source}')")


def _combine_within_cells(
    entries: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    combined = split_at_mask_boundaries(entries, keys, ["_source", *payload_cols])
    for name in sources:
        combined = combined.withColumn(
            name, F.explode_outer(filter_covering_by_source(name))
        )
    payload_structs = {
        name: F.col(name).dropFields("_source", "mask") for name in sources
    }
    return combined.withColumns(payload_structs).drop("covering")


def _combine_by_joins(
    entries: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Join sources per frame, salting and repartitioning before each join to spread its fan-out."""
    frames = masks.expand_masks(entries).withColumn("_place", F.struct(*keys, "frame"))
    combined = frames.select("_place").distinct()
    num_tasks = get_target_parallelism(frames)
    for name in sources:
        salted = combined.withColumn(
            "_hand", F.pmod(F.xxhash64(*combined.columns), 16 * num_tasks)
        )
        salted = storage.materialize(salted)
        join_keys = ["_place", "_hand"]
        source_frames = frames.filter(F.col("_source") == name).select(
            "_place", F.struct(*payload_cols).alias(name)
        )
        replicated = source_frames.join(salted.select(join_keys).distinct(), "_place")
        combined = (
            repartition_for_parallelism(salted, *join_keys)
            .join(replicated, join_keys, "left")
            .drop("_hand")
        )
    combined_frames = combined.select("_place.*", *sources)
    return as_spans(combined_frames.withColumn("cell", masks.get_cell_index("frame")))


def combine_sources(
    entries: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Return packed spans with every combination of the source masks that cover them.

    Each source becomes a struct of its ``payload_cols``, or null where it has no mask. ``entries``
    is read several times. Each cell is combined in one task unless it exceeds the mask threshold.
    """
    cell_key = F.struct(*keys, "cell")
    mask_counts = entries.groupBy(cell_key.alias("_cell")).count()
    dense_cells = mask_counts.filter(F.col("count") > _DENSE_CELL_MASK_THRESHOLD)
    if dense_cells.isEmpty():
        return _combine_within_cells(entries, keys, sources, payload_cols)
    sparse, dense = (
        entries.join(dense_cells, cell_key == F.col("_cell"), how)
        for how in ("anti", "semi")
    )
    return _combine_within_cells(sparse, keys, sources, payload_cols).unionByName(
        _combine_by_joins(storage.materialize(dense), keys, sources, payload_cols)
    )


def as_masks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Normalize labelled frames, spans or masks to the mask schema."""
    if "frame" in rows.columns:
        rows = masks.build_frame_masks(rows, keys)
    elif "mask" not in rows.columns:
        packed_spans = split_spans_by_cell(
            rows.filter(F.col("first_frame").isNotNull())
        )
        rows = packed_spans.groupBy(*keys, "cell", "label").agg(
            F.bit_or(masks.span_mask()).alias("mask")
        )
    return rows.select(*keys, "cell", "label", "mask")


def pack_label_sources(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Align label sources as packed spans within which every source's label is constant.

    Each source holds frames, spans or masks with the ``keys`` and a ``label``. The result has one
    column per source and covers each frame found in any source exactly once. A source's column
    holds its smallest label for the frame, or null if it has none.
    """
    entries = union_tables_with_source(
        "_source", {name: as_masks(df, keys) for name, df in sources.items()}
    )
    deduplicated = masks.deduplicate_by_min_label(
        entries.repartition(*keys, "cell"), [*keys, "_source"]
    )
    label_cols = {
        name: F.get(filter_covering_by_source(name), 0)["label"] for name in sources
    }
    return (
        split_at_mask_boundaries(deduplicated, keys, ["_source", "label"])
        .withColumns(label_cols)
        .drop("covering")
    )


def left_join_frame_labels(
    spans: DataFrame, frames: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Left-join packed spans to distinct per-frame rows without exploding the spans.

    Spans are split wherever ``label`` changes, and the label is added as ``output_col``. A frame
    with several matches is repeated for each. If ``spans`` is per-frame, so is the result.
    """
    if "frame" in spans.columns:
        frame_labels = frames.withColumnRenamed("label", output_col)
        return spans.join(prevent_broadcast(frame_labels), [*keys, "frame"], "left")
    label_spans = split_at_mask_boundaries(
        masks.build_frame_masks(frames, keys), keys, ["label"], keep_gaps=True
    ).select(
        *keys,
        "cell",
        F.col("first_frame").alias("_first"),
        F.col("last_frame").alias("_last"),
        F.explode_outer("covering.label").alias(output_col),
    )
    overlap_bounds = {
        "first_frame": F.greatest("first_frame", "_first"),
        "last_frame": F.least("last_frame", "_last"),
    }
    return (
        spans.join(prevent_broadcast(label_spans), [*keys, "cell"], "left")
        .filter("_first IS NULL OR _first <= last_frame AND _last >= first_frame")
        .withColumns(overlap_bounds)
        .drop("_first", "_last")
    )


def find_transitions(
    spans: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each ``frame`` where the value changes, with the ``before`` and ``after`` values."""
    boundaries_sql = f"stack(2, first_frame, NULL, {value_col}, try_add(last_frame, 1), {value_col}, NULL)"
    return (
        spans.selectExpr(*keys, f"{boundaries_sql} AS (frame, before, after)")
        .groupBy(*keys, "frame")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("before != after")
    )


def _merge_within_zones(
    spans: DataFrame, keys: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    window_sql = f"OVER (PARTITION BY {', '.join(keys)}, _zone ORDER BY first_frame)"
    adjacent_to_previous = f"lag(last_frame) {window_sql} + 1 = first_frame"
    adjacent_to_next = f"lead(first_frame) {window_sql} - 1 = last_frame"
    adjacent_values = {
        "before": F.expr(
            f"if({adjacent_to_previous}, lag({value_col}) {window_sql}, before)"
        ),
        "after": F.expr(
            f"if({adjacent_to_next}, lead({value_col}) {window_sql}, after)"
        ),
    }
    return (
        spans.withColumns(adjacent_values)
        .selectExpr(
            "*", f"count_if(before IS DISTINCT FROM {value_col}) {window_sql} AS _run"
        )
        .groupBy(*keys, "_zone", "_run", value_col)
        .agg(
            F.expr("min(first_frame) AS first_frame"),
            F.expr("max(last_frame) AS last_frame"),
            F.expr("min_by(before, first_frame) AS before"),
            F.expr("max_by(after, first_frame) AS after"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_run")
    )


def merge_runs(
    spans: DataFrame, keys: Sequence[str], value_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge packed spans into maximal runs of consecutive frames with the same non-null value.

    ``before`` and ``after`` hold ``value_col`` for the frames adjacent to the run, or null if there
    is no such frame, and ``sum_cols`` are summed. Runs are first merged within each block. Only
    those at a block boundary, at most two per block, are then merged across a key's blocks.
    """
    null_value = F.lit(None).cast(spans.schema[value_col].dataType)
    block_spans = spans.withColumns(
        {
            "_zone": get_block_index("first_frame"),
            "before": null_value,
            "after": null_value,
        }
    )
    max_offset = (1 << BLOCK_BITS) - 1
    is_interior = F.expr(
        f"first_frame & {max_offset} != 0 AND last_frame & {max_offset} != {max_offset}"
    )
    block_runs = _merge_within_zones(block_spans, keys, value_col, sum_cols)
    regrouped_runs = block_runs.withColumn("_zone", F.when(is_interior, F.col("_zone")))
    return _merge_within_zones(regrouped_runs, keys, value_col, sum_cols).drop("_zone")
