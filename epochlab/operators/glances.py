"""Glance behaviour metrics: individual glances, off-road glances and their relation to automation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab import study
from epochlab.functions import names
from epochlab.functions.aggregates import sum_where
from epochlab.functions.numbers import floor_div
from epochlab.operators.catalog import attach_subjects
from epochlab.operators.groups import (
    get_block_index,
    with_running_sum,
    with_costly_column,
    with_group_aggregates,
)
from epochlab.operators.labels import build_label_masks
from epochlab.operators.masks import expand_masks, build_frame_masks
from epochlab.operators.spans import (
    find_transitions,
    count_overlapping_frames,
    merge_runs,
    pack_label_sources,
    span_length,
    explode_cells,
)

# Off-road glances longer than this threshold are the standard measure of distraction.
LONG_LOOK_SECONDS = 2

# 2**14 registers keep the standard error of a distinct count below 1 percent.
_SKETCH_BITS = 14


def number_glances(spans: DataFrame, fps: int = study.FPS) -> DataFrame:
    """Return one row per glance, numbered within its epoch.

    A glance is ``censored`` if it has no adjacent labelled frame on at least one side, so its true
    duration is unknown.
    """
    glances = merge_runs(spans, ["file"], "label").withColumn(
        "block", get_block_index("first_frame")
    )
    numbered = with_running_sum(
        glances, "glance_no", F.lit(1), ["file"], "block", "first_frame"
    )
    return numbered.select(
        "file",
        "glance_no",
        "label",
        "first_frame",
        "last_frame",
        (span_length() / fps).alias("duration_s"),
        (F.col("before").isNull() | F.col("after").isNull()).alias("censored"),
    )


def off_road_metrics(spans: DataFrame, fps: int = study.FPS) -> DataFrame:
    """Compute eyes-off-road time and off-road glance statistics per epoch.

    An off-road glance may cover several off-road labels. Any other label or a gap ends it.
    """
    label = F.col("label")
    gaze_category = (
        F.when(label == study.ROAD_LABEL, "road")
        .when(label.isin(*study.OFF_ROAD_LABELS), "away")
        .otherwise("unknown")
    )
    is_off_road = F.col("view") == "away"
    frames = span_length()
    road_frames = sum_where(F.col("view") == "road", frames)
    off_road_frames = sum_where(is_off_road, frames)
    return (
        merge_runs(spans.withColumn("view", gaze_category), ["file"], "view")
        .groupBy("file")
        .agg(
            road_frames.alias("road_frames"),
            off_road_frames.alias("off_road_frames"),
            F.try_divide(off_road_frames, road_frames + off_road_frames).alias(
                "off_road_share"
            ),
            F.count_if(is_off_road).alias("looks_away"),
            F.count_if(is_off_road & (frames > LONG_LOOK_SECONDS * fps)).alias(
                "long_looks"
            ),
            (F.max(F.when(is_off_road, frames).otherwise(0)) / fps).alias(
                "longest_look_s"
            ),
        )
    )


def count_transitions(
    labels: DataFrame, trips: DataFrame, step: int = study.CODING_STEP
) -> DataFrame:
    """Count label transitions between frames ``step`` apart, per subject.

    Frames that are ``step`` apart are reindexed as consecutive so they can be packed into spans.
    """
    keys = ["file", "phase"]
    frame = F.col("frame")
    reindexed = labels.withColumns(
        {"phase": F.pmod(frame, step), "frame": floor_div(frame, step)}
    )
    transitions = find_transitions(
        pack_label_sources(keys, label=build_label_masks(reindexed, "phase")),
        keys,
        "label",
    )
    counts = (
        attach_subjects(transitions, trips)
        .withColumnsRenamed({"before": "from_label", "after": "to_label"})
        .groupBy("subject_id", "from_label", "to_label")
        .agg(F.count("*").alias("transitions"))
    )
    return with_group_aggregates(
        counts, ["subject_id", "from_label"], leaving=F.sum("transitions")
    ).select(
        *counts.columns, (F.col("transitions") / F.col("leaving")).alias("probability")
    )


def _select_automation_labels(clips: DataFrame) -> DataFrame:
    return clips.select(
        "file", "frame", F.col("automation_level").alias("label")
    ).filter(F.col("label").isNotNull())


def compute_label_share_by_level(
    labels: DataFrame, clips: DataFrame, trips: DataFrame
) -> DataFrame:
    """Compute each label's share of frames per automation level, pooled and averaged over subjects."""
    level_col = "automation_level"
    spans = pack_label_sources(
        ["file"],
        label=build_label_masks(labels),
        automation_level=_select_automation_labels(clips),
    )
    epoch_counts = (
        spans.dropna()
        .groupBy("file", level_col, "label")
        .agg(F.sum(span_length()).alias("frames"))
    )
    subject_counts = (
        attach_subjects(epoch_counts, trips)
        .groupBy(level_col, "subject_id", "label")
        .agg(F.sum("frames").alias("frames"))
    )
    level_totals = (
        subject_counts.groupBy(level_col, "subject_id")
        .agg(F.sum("frames").alias("frames"))
        .groupBy(level_col)
        .agg(F.sum("frames").alias("level_frames"), F.count("*").alias("subjects"))
    )
    return (
        with_group_aggregates(
            subject_counts, [level_col, "subject_id"], subject_frames=F.sum("frames")
        )
        .groupBy(level_col, "label")
        .agg(
            F.sum("frames").alias("frames"),
            F.sum(F.col("frames") / F.col("subject_frames")).alias("subject_shares"),
        )
        .join(level_totals, level_col)
        .select(
            level_col,
            "label",
            "frames",
            (F.col("frames") / F.col("level_frames")).alias("pooled_share"),
            (F.col("subject_shares") / F.col("subjects")).alias("subject_mean_share"),
        )
    )


def compute_road_share_around_transitions(
    spans: DataFrame, clips: DataFrame, seconds: int = 5, fps: int = study.FPS
) -> DataFrame:
    """Compute the on-road frame share for each second before and after an automation transition."""
    level_spans = pack_label_sources(["file"], level=_select_automation_labels(clips))
    transitions = (
        find_transitions(level_spans, ["file"], "level")
        .withColumnsRenamed(
            {"frame": "change", "before": "from_level", "after": "to_level"}
        )
        .withColumn(
            "offset_s", F.explode(F.sequence(F.lit(-seconds), F.lit(seconds - 1)))
        )
    )
    window_start = f"change + offset_s * {fps}"
    window_end = f"{window_start} + {fps - 1}"
    frames = F.col("frames")
    road_frames = sum_where(F.col("label") == study.ROAD_LABEL, frames)
    return (
        explode_cells(transitions, window_start, window_end)
        .join(spans, ["file", "cell"])
        .withColumn("frames", count_overlapping_frames(window_start, window_end))
        .filter(frames > 0)
        .groupBy("from_level", "to_level", "offset_s")
        .agg(
            F.count_distinct("file", "change").alias("n_changes"),
            F.sum(frames).alias("frames"),
            (road_frames / F.sum(frames)).alias("road_share"),
        )
    )


def estimate_distinct_counts_by_label(labels: DataFrame) -> DataFrame:
    """Estimate distinct clips and trip frames per label, plus a grand total row with a null label.

    Per-label counts come from HyperLogLog sketches, and the totals from the union of those sketches.
    """
    cells = build_frame_masks(labels.filter(F.col("label").isNotNull()), ["file"])
    with_clip_id = with_costly_column(
        cells, "clip", names.coded_clip_id("file")
    ).dropna(subset="clip")
    with_trip_hash = with_clip_id.withColumn(
        "trip", F.xxhash64(F.substring_index("clip", "_", 1))
    )
    is_first_frame = F.col("frame") == F.col("earliest")
    sketches = (
        expand_masks(with_trip_hash)
        .groupBy("label")
        .agg(
            sum_where(is_first_frame, F.col("rows")).alias("n_rows"),
            F.hll_sketch_agg(F.when(is_first_frame, F.col("clip")), _SKETCH_BITS).alias(
                "clips"
            ),
            F.hll_sketch_agg(F.xxhash64("trip", "frame"), _SKETCH_BITS).alias("frames"),
        )
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
        merged = F.hll_union(F.hll_union_agg(sketch_col), F.hll_union_agg(sketch_col))
        return F.hll_sketch_estimate(merged).alias(f"{sketch_col}_estimate")

    return sketches.rollup("label").agg(
        F.sum("n_rows").alias("n_rows"),
        estimate_cardinality("clips"),
        estimate_cardinality("frames"),
    )
