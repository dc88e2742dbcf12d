"""Raw data quality checks: gaps, duplicates, invalid spans, spelling variants and clock errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlab import study
from epochlab.functions import names, signals
from epochlab.functions.aggregates import sum_where
from epochlab.operators.annotations import covers_frames
from epochlab.operators.groups import (
    get_block_index,
    union_tables,
    union_tables_with_source,
)
from epochlab.operators.labels import normalize_file_to_epoch, build_label_masks
from epochlab.operators.masks import (
    build_counted_masks,
    expand_masks,
    build_frame_masks,
)
from epochlab.operators.spans import pack_label_sources

# A timestamp delta of more than 1.5 frames per line indicates missing readings.
GAP_US_PER_LINE = 50_000

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_unmatched_files(listed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Find files per ``source`` that are listed but have no rows, or have rows but are unlisted."""
    keys = ["source", "file"]
    size_bytes = F.col("size_bytes")
    row_count = F.col("n_rows")
    return (
        listed.groupBy(keys)
        .agg(F.max(size_bytes).alias("size_bytes"))
        .join(loaded.groupBy(keys).agg(F.count("*").alias("n_rows")), keys, "full")
        .filter(size_bytes.isNull() | row_count.isNull())
        .select(
            *keys,
            F.when(size_bytes.isNull(), "not_listed")
            .otherwise("not_loaded")
            .alias("finding"),
            size_bytes,
            F.coalesce(row_count, F.lit(0)).alias("n_rows"),
        )
    )


def find_missing_ranges(
    clips: DataFrame, label_sets: dict[str, DataFrame], length: int = study.EPOCH_FRAMES
) -> DataFrame:
    """Find each source's missing ranges within the ``length`` frames implied by a clip's name.

    A frame is missing from telemetry if it has no timestamp, and from a label set if it has no
    label. Spans outside the epoch are dropped first, limiting each window to ``length`` spans.
    """
    start = names.trailing_number("file", max_digits=18)
    timestamped = clips.filter(signals.has_reading("ts_micro")).withColumn(
        "label", F.lit("timed")
    )
    sources = {"telemetry": build_frame_masks(timestamped, ["file"])} | {
        name: build_label_masks(labels) for name, labels in label_sets.items()
    }
    coverage_masks = union_tables_with_source("source", sources).withColumn(
        "label", F.lit(True)
    )
    spans = (
        pack_label_sources(["file", "source"], held=coverage_masks)
        .withColumn("start", start)
        .filter(
            (F.col("last_frame") >= start) & (F.col("first_frame") < start + length)
        )
    )
    # A sentinel span just past the epoch closes its trailing gap and marks it for reporting.
    sentinels = (
        clips.select("file")
        .distinct()
        .select(
            "file",
            start.alias("start"),
            F.explode(F.lit(list(sources))).alias("source"),
        )
        .withColumns({"first_frame": F.col("start") + length, "expected": F.lit(True)})
    )
    epoch_window = Window.partitionBy("file", "source")
    gap_start = F.coalesce(
        F.lag("last_frame").over(epoch_window.orderBy("first_frame")) + 1, "start"
    )
    return (
        union_tables([spans, sentinels])
        .select(
            "file",
            "source",
            gap_start.alias("first_frame"),
            (F.col("first_frame") - 1).alias("last_frame"),
            (F.col("first_frame") - gap_start).alias("frames"),
            F.bool_or("expected").over(epoch_window).alias("expected"),
        )
        .filter(F.col("expected") & (F.col("frames") > 0))
        .drop("expected")
    )


def find_duplicate_frames(label_sets: dict[str, DataFrame]) -> DataFrame:
    """Find frames labelled more than once within a label set, and flag conflicting labels.

    Duplicates are detected on the masks, so only duplicate frames are exploded into rows.
    """
    counted_masks = union_tables_with_source(
        "source",
        {
            name: build_counted_masks(labels, ["file"])
            for name, labels in label_sets.items()
        },
    )
    cell_window = Window.partitionBy("source", "file", "cell")
    mask = F.col("mask")
    seen_mask = F.bit_or(mask).over(
        cell_window.orderBy(mask).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        normalize_file_to_epoch(counted_masks.filter(F.col("cell").isNotNull()))
        .withColumn(
            "again",
            F.when(F.col("copies") > 1, mask).otherwise(mask.bitwiseAND(seen_mask)),
        )
        .withColumn("mask", mask.bitwiseAND(F.bit_or("again").over(cell_window)))
        .filter(mask != 0)
        .transform(expand_masks)
        .groupBy("source", "file", "frame")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count_distinct(F.struct("label")).alias("n_labels"),
        )
        .withColumn("conflicting", F.col("n_labels") > 1)
    )


def find_label_spelling_variants(labels: DataFrame) -> DataFrame:
    """Return each ``source``'s labels with the most frequent spelling among their variants.

    Labels are variants if they differ only in leading or trailing spaces and ASCII letter case.
    """
    counts = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("source", "label")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("file").alias("n_files"))
    )
    spellings = (
        counts.groupBy("label")
        .agg(
            F.sum("n_rows").alias("uses"),
            F.collect_list(F.struct("source", "n_rows", "n_files")).alias("sources"),
        )
        .withColumn(
            "alike", F.translate(F.trim("label"), _UPPER_CASE, _UPPER_CASE.lower())
        )
    )
    frequency_window = Window.partitionBy("alike").orderBy(F.desc("uses"), "label")
    return (
        spellings.withColumn("usual_spelling", F.first("label").over(frequency_window))
        .select("label", "usual_spelling", F.inline("sources"))
        .select(*counts.columns, "usual_spelling")
        .withColumn("is_variant", F.col("label") != F.col("usual_spelling"))
    )


def _compute_span_coverage(spans: Column, length: int) -> Column:
    """Compute coverage by sweeping sorted spans, tracking where single and double coverage end."""

    def interval_length(start: Column, end: Column) -> Column:
        return F.when(end > start, end - start).otherwise(0)

    def update_coverage(acc: Column, span: Column) -> Column:
        start, end = span["span_start"], span["span_end"]
        uncovered_start = F.greatest(start, acc["once"])
        overlap_end = F.least(end, uncovered_start)
        in_range_length = interval_length(
            F.greatest(uncovered_start, F.lit(0)), F.least(end, F.lit(length))
        )
        overlap_length = interval_length(F.greatest(start, acc["twice"]), overlap_end)
        return F.struct(
            F.greatest(acc["once"], end).alias("once"),
            F.greatest(acc["twice"], overlap_end).alias("twice"),
            (acc["covered"] + interval_length(uncovered_start, end)).alias("covered"),
            (acc["inside"] + in_range_length).alias("inside"),
            (acc["doubled"] + overlap_length).alias("doubled"),
        )

    initial_values = {
        "once": None,
        "twice": None,
        "covered": 0,
        "inside": 0,
        "doubled": 0,
    }
    initial_state = F.struct(
        *(
            F.lit(value).cast("bigint").alias(name)
            for name, value in initial_values.items()
        )
    )
    bounds = F.transform(spans, lambda span: span.dropFields("label"))
    return F.aggregate(F.sort_array(bounds), initial_state, update_coverage)


def audit_spans(exports: DataFrame, length: int = study.EPOCH_FRAMES) -> DataFrame:
    """Report how each export's spans deviate from covering all ``length`` frames exactly once.

    Runs without exploding spans or shuffling.
    """
    spans = F.coalesce("spans", F.array())
    valid_spans = F.filter(spans, covers_frames)
    max_error_count = F.greatest("broken_spans", "doubled", "outside", "uncovered")
    return (
        exports.select(
            "in_path",
            F.array_size(spans).cast("bigint").alias("n_spans"),
            F.array_size(valid_spans).alias("sound_spans"),
            F.inline_outer(F.array(_compute_span_coverage(valid_spans, length))),
        )
        .select(
            "in_path",
            "n_spans",
            (F.col("n_spans") - F.col("sound_spans")).alias("broken_spans"),
            "covered",
            "doubled",
            (F.col("covered") - F.col("inside")).alias("outside"),
            (length - F.col("inside")).alias("uncovered"),
        )
        .withColumn("clean", max_error_count == 0)
    )


def _merge_log_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive log segments per key, counting timestamp anomalies between them."""
    line_window = Window.partitionBy(*keys).orderBy("first_line")
    time_delta = F.col("step")
    line_delta = F.col("lines")
    return (
        segments.withColumns(
            {
                "step": F.col("first_ts") - F.lag("last_ts").over(line_window),
                "lines": F.col("first_line") - F.lag("last_line").over(line_window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.min_by("first_ts", "first_line").alias("first_ts"),
            F.max_by("last_ts", "last_line").alias("last_ts"),
            F.sum("n_lines").alias("n_lines"),
            (F.sum("repeats") + F.count_if(time_delta == 0)).alias("repeats"),
            (F.sum("backward") + F.count_if(time_delta < 0)).alias("backward"),
            (
                F.sum("gaps")
                + F.count_if(time_delta > line_delta * float(GAP_US_PER_LINE))
            ).alias("gaps"),
            F.max(F.greatest("longest_step_us", time_delta)).alias("longest_step_us"),
        )
    )


def audit_timestamps(telemetry: DataFrame) -> DataFrame:
    """Count repeated timestamps, backward steps and gaps between the lines of each trip log.

    Each line starts as its own segment. Segments are merged within blocks of lines, then across the
    blocks of a trip. Lines without a timestamp are counted but not otherwise checked.
    """
    timestamp = signals.finite_or_null("ts_micro")
    anomaly_cols = ("repeats", "backward", "gaps")
    segments = telemetry.select(
        "trip_label_share",
        timestamp.isNotNull().alias("timed"),
        get_block_index("line_no").alias("block"),
        *(F.col("line_no").alias(name) for name in ("first_line", "last_line")),
        *(timestamp.alias(name) for name in ("first_ts", "last_ts")),
        F.lit(1).alias("n_lines"),
        *(F.lit(0).alias(name) for name in anomaly_cols),
        F.lit(None).cast("double").alias("longest_step_us"),
    )
    keys = ["trip_label_share", "timed"]
    return (
        _merge_log_segments(
            _merge_log_segments(segments, [*keys, "block"]).repartition(keys[0]), keys
        )
        .groupBy("trip_label_share")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            sum_where(~F.col("timed"), F.col("n_lines")).alias("untimed"),
            *(F.sum(name).alias(name) for name in anomaly_cols),
            F.max("longest_step_us").alias("longest_step_us"),
        )
    )
