"""Vehicle telemetry: automation levels, epoch extraction from trip logs, and related aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.functions import names, signals
from epochlab.functions.numbers import floor_div, truncating_div
from epochlab.operators.catalog import attach_trips
from epochlab.operators.groups import with_costly_column
from epochlab.operators.spans import merge_runs, pack_label_sources, span_length

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Session gap in microseconds: a longer gap between log records starts a new drive.
DRIVE_PAUSE_US = 60_000_000

_SKETCH_SHARDS = 256
_SKETCH_POINTS = 2000

_DAY_US = 86_400_000_000
_FRAMES_PER_HOUR = 3600 * study.FPS


def number_trip_frames(telemetry: DataFrame) -> DataFrame:
    """Add a zero-based ``frame`` to trip logs, derived from line numbers rather than timestamps."""
    return telemetry.withColumn("frame", F.col("line_no") - 1)


def number_clip_frames(clips: DataFrame) -> DataFrame:
    """Add the trip-relative ``frame`` to clip rows; null if the file name has no start frame."""
    frame = F.try_add(F.col("line_no") - 1, names.trailing_number("file"))
    return with_costly_column(clips, "frame", frame)


def classify_automation(telemetry: DataFrame) -> DataFrame:
    """Add ``automation_level`` and ``code_missing``. Missing or unexpected codes default to L2."""
    return telemetry.withColumns(
        {
            "automation_level": signals.automation_level(),
            "code_missing": signals.is_state_code_missing(),
        }
    )


def number_and_classify_frames(telemetry: DataFrame) -> DataFrame:
    """Add frame numbers and automation levels to trip logs."""
    return classify_automation(number_trip_frames(telemetry))


def join_epoch_frames(
    frames: DataFrame,
    epochs: DataFrame,
    on: str = "trip_label_share",
    length: int = study.EPOCH_FRAMES,
) -> DataFrame:
    """Range-join each epoch to up to ``length`` frames of its trip, starting at ``start_frame``.

    Trips are split into bins of ``length`` frames, so an epoch overlaps at most two bins. Adding
    the bin to the join key avoids skew from long trips and compares each frame only with nearby
    epochs. ``frames`` may be a streaming DataFrame.

    The epochs are materialized eagerly so that Spark knows their actual size. If it is below the
    broadcast threshold, Spark broadcasts them and avoids shuffling the frames.
    """
    if length < 1:
        raise ValueError("An epoch needs at least one frame")
    first_frame = F.col("start_frame")
    last_frame = F.col("start_frame") + (length - 1)
    bins = F.explode(
        F.sequence(floor_div(first_frame, length), floor_div(last_frame, length))
    )
    return (
        frames.withColumn("_stretch", floor_div(F.col("frame"), length))
        .join(
            storage.materialize(epochs.withColumn("_stretch", bins)), [on, "_stretch"]
        )
        .filter(F.col("frame").between(first_frame, last_frame))
        .drop("_stretch")
    )


def extract_clips(
    telemetry: DataFrame, epochs: DataFrame, length: int = study.EPOCH_FRAMES
) -> DataFrame:
    """Extract ``file``, ``frame`` and the clip columns for each epoch from the trip logs."""
    epoch_frames = join_epoch_frames(
        number_and_classify_frames(telemetry), epochs, length=length
    )
    return epoch_frames.select("file", "frame", *study.CLIP_COLUMNS)


def frame_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count frames in total and per automation level."""
    by_level = {
        f"{level.lower()}_frames": F.count_if(F.col("automation_level") == level)
        for level in study.AUTOMATION_LEVELS
    }
    return {
        name: count.alias(name)
        for name, count in {"frames": F.count("*"), **by_level}.items()
    }


def profile_epochs(frames: DataFrame, epochs: DataFrame) -> DataFrame:
    """Aggregate automation levels, speed, steering and lateral acceleration per epoch.

    Epochs without frames are included with zero counts.
    """
    keys = ["trip_label_share", "start_frame"]
    count_aggs = frame_count_aggregates()
    steering = signals.finite_or_null("steering_wheel_position_deg")
    profiles = (
        join_epoch_frames(frames, epochs)
        .groupBy(*keys)
        .agg(
            *count_aggs.values(),
            F.avg(signals.plausible_speed()).alias("mean_speed_mph"),
            F.avg(F.abs(steering)).alias("mean_abs_steering_deg"),
            F.max(F.abs(signals.finite_or_null("lateral_acceleration"))).alias(
                "max_abs_lateral"
            ),
        )
    )
    return epochs.join(profiles, keys, "left").fillna(0, list(count_aggs))


def downsample_epochs(
    frames: DataFrame, epochs: DataFrame, step: int = study.CODING_STEP
) -> DataFrame:
    """Downsample each epoch to one row per ``tick`` of ``step`` frames.

    Each column takes its first reading within the tick.
    """

    def first_reading(name: str) -> Column:
        return F.min_by(name, F.when(signals.has_reading(name), F.col("frame"))).alias(
            name
        )

    tick = truncating_div(F.col("frame") - F.col("start_frame"), step).cast("int")
    downsampled = (
        join_epoch_frames(frames, epochs)
        .groupBy("trip_label_share", "start_frame", tick.alias("tick"))
        .agg(
            *(first_reading(name) for name in ("ts_micro", *study.SIGNALS)),
            *(
                F.min_by(code, "frame").alias(code)
                for code in ("acc_active", "lkas_mode")
            ),
        )
    )
    return classify_automation(downsampled).select(
        "trip_label_share", "start_frame", "tick", *study.CLIP_COLUMNS
    )


def compute_exposure_by_subject(frames: DataFrame, trips: DataFrame) -> DataFrame:
    """Sum time and distance per subject and automation level. Unknown subjects form one group."""
    by_trip = frames.groupBy("trip_label_share", "automation_level").agg(
        F.count("*").alias("frames"),
        F.sum(signals.plausible_speed()).alias("speed_sum"),
    )
    return (
        attach_trips(by_trip, trips, "trip_label_share")
        .groupBy("subject_id", "automation_level")
        .agg(
            F.sum("frames").alias("frames"),
            F.count("*").alias("n_trips"),
            (F.sum("frames") / _FRAMES_PER_HOUR).alias("driven_hours"),
            F.coalesce(F.sum("speed_sum") / _FRAMES_PER_HOUR, F.lit(0.0)).alias(
                "miles"
            ),
        )
    )


def find_automation_episodes(frames: DataFrame) -> DataFrame:
    """Find each trip's maximal runs of consecutive frames with the same automation level."""
    keys = ["trip_label_share"]
    known_level = F.when(~F.col("code_missing"), F.col("automation_level"))
    spans = pack_label_sources(
        keys, known_level=frames.withColumn("label", known_level)
    ).withColumns(
        {
            "automation_level": F.coalesce("known_level", F.lit(signals.DEFAULT_LEVEL)),
            "defaulted_frames": F.when(
                F.col("known_level").isNull(), span_length()
            ).otherwise(0),
        }
    )
    return merge_runs(spans, keys, "automation_level", ["defaulted_frames"]).select(
        *keys,
        "first_frame",
        "last_frame",
        span_length().alias("frames"),
        "automation_level",
        F.col("before").alias("previous_level"),
        "defaulted_frames",
    )


def estimate_signal_quantiles(
    frames: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate signal percentiles per automation level, within 0.1 percentage points in rank.

    Each input partition is sketched in its own task, and the sketches are merged into a fixed
    number of shards. Each shard is then summarized by evenly spaced quantiles, weighted by its
    row count, and the percentiles are computed from their cumulative weights.
    """
    probs = [i / _SKETCH_POINTS for i in range(1, _SKETCH_POINTS + 1)]
    probs_col = F.split(F.lit(",".join(map(str, probs))), ",").cast("array<double>")
    sketches = [
        F.struct(
            F.lit(name).alias("signal"),
            F.count(signals.finite_or_null(name)).alias("rows"),
            F.percentile_approx(
                signals.finite_or_null(name), probs_col, 5 * _SKETCH_POINTS
            ).alias("points"),
        )
        for name in study.SIGNALS
    ]
    keys = ["automation_level", "signal"]
    cum_weight = F.col("reached")
    total_weight = F.col("total")
    estimates = (
        F.min(F.when(100 * cum_weight >= pct * total_weight, F.col("point")))
        for pct in percentiles
    )
    return (
        frames.withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("automation_level", "shard")
        .agg(F.array(*sketches).alias("sketches"))
        .select("automation_level", F.inline("sketches"))
        .select(*keys, "rows", F.explode("points").alias("point"))
        .withColumn(
            "reached", F.sum("rows").over(Window.partitionBy(keys).orderBy("point"))
        )
        .withColumn("total", F.sum("rows").over(Window.partitionBy(keys)))
        .groupBy(*keys, truncating_div(total_weight, _SKETCH_POINTS).alias("n"))
        .agg(F.array(*estimates).alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "index"))
        .select(*keys, "pct", "n", "estimate")
    )


def _aggregate_drives(parts: DataFrame, *keys: Column | str) -> DataFrame:
    agg_funcs = {
        "first_ts_micro": F.min,
        "last_ts_micro": F.max,
        "first_frame": F.min,
        "last_frame": F.max,
        "n_rows": F.sum,
    }
    return (
        parts.groupBy("trip_label_share", *keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select("trip_label_share", *agg_funcs)
    )


def _sessionize_drives(
    parts: DataFrame, pause_us: int, *partition_cols: Column
) -> DataFrame:
    window = Window.partitionBy("trip_label_share", *partition_cols).orderBy(
        "first_ts_micro"
    )
    prev_max_ts = F.max("last_ts_micro").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = parts.withColumn(
        "_paused", F.col("first_ts_micro") - prev_max_ts > pause_us
    ).withColumn("_drive", F.count_if("_paused").over(window))
    return _aggregate_drives(sessionized, *partition_cols, "_drive")


def to_single_frame_drives(frames: DataFrame) -> DataFrame:
    """Convert each frame with a valid timestamp to a single-frame drive for ``merge_drives``."""
    return frames.filter(signals.has_valid_timestamp()).select(
        "trip_label_share",
        F.col("ts_micro").alias("first_ts_micro"),
        F.col("ts_micro").alias("last_ts_micro"),
        F.col("frame").alias("first_frame"),
        F.col("frame").alias("last_frame"),
        F.lit(1).cast("bigint").alias("n_rows"),
    )


def merge_drives(parts: DataFrame, pause_us: int = DRIVE_PAUSE_US) -> DataFrame:
    """Merge a trip's full or partial drives that are at most ``pause_us`` apart.

    Parts starting in the same ``pause_us / 2`` time bin always belong to the same drive, so they
    are pre-aggregated before the shuffle. They are then sessionized per day, so the final per-trip
    window only processes already merged drives.
    """
    start_ts = F.col("first_ts_micro")
    binned_parts = _aggregate_drives(parts, F.floor(start_ts / (pause_us / 2)))
    return _sessionize_drives(
        _sessionize_drives(binned_parts, pause_us, F.floor(start_ts / _DAY_US)),
        pause_us,
    )
