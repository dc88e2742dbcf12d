"""Live tables over streaming trip logs. Each public function starts a streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab import study
from epochlab.concurrency import run_together
from epochlab.functions import signals
from epochlab.functions.numbers import truncating_div
from epochlab.operators import telemetry
from epochlab.streaming.target import LiveTable, StreamTarget

WINDOW_SECONDS = 20

_TRIP_KEY = "trip_label_share"
_TRIP_SECOND_KEYS = [_TRIP_KEY, "second"]
_READINGS_SCHEMA = f"{_TRIP_KEY} string, second bigint, times array<double>, n_rows bigint, incomplete bigint"
_WINDOWS_SCHEMA = f"{_TRIP_KEY} string, window_start_s bigint, n_rows bigint, readings bigint, incomplete bigint"


def telemetry_clips(
    trip_logs: DataFrame,
    epochs: DataFrame,
    target: StreamTarget,
    length: int = study.EPOCH_FRAMES,
) -> LiveTable:
    """Append each epoch's frames to the ``frames`` table and report completeness per clip."""
    clips = telemetry.extract_clips(trip_logs, epochs, length)
    path = f"{target.out_dir}/frames"

    def read_completeness() -> DataFrame:
        frames = target.spark.read.schema(clips.schema).parquet(path)
        counts = frames.groupBy("file").agg(
            *telemetry.frame_count_aggregates().values()
        )
        return counts.withColumn("complete", F.col("frames") == length)

    query = target.start(clips.writeStream.format("parquet").option("path", path))
    return LiveTable(query, read_completeness)


def _aggregate_by_second(trip_logs: DataFrame) -> DataFrame:
    """Aggregate distinct timestamps and row counts per trip and second (about 30 readings each)."""
    is_complete = F.least(
        ~signals.is_state_code_missing(), *map(signals.has_reading, study.SIGNALS)
    )
    second = truncating_div(F.col("ts_micro").cast("bigint"), 1_000_000)
    return (
        trip_logs.filter(signals.has_valid_timestamp())
        .groupBy(_TRIP_KEY, second.alias("second"))
        .agg(
            F.collect_set(F.abs("ts_micro")).alias("times"),
            F.count("*").alias("n_rows"),
            F.count_if(~is_complete).alias("incomplete"),
        )
    )


def _merge_readings(seconds: DataFrame) -> DataFrame:
    timestamps = F.array_distinct(F.flatten(F.collect_list("times"))).alias("times")
    sums = (F.sum(name).alias(name) for name in ("n_rows", "incomplete"))
    return seconds.groupBy(_TRIP_SECOND_KEYS).agg(timestamps, *sums)


def _merge_window_counts(windows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_rows", "readings", "incomplete"))
    return windows.groupBy(_TRIP_KEY, "window_start_s").agg(*sums)


def telemetry_health(trip_logs: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain the ``windows`` table of row, reading and incomplete-row counts per 20 seconds.

    A late row may duplicate an earlier reading, so the ``readings`` table tracks the timestamps
    seen in each second. Each micro-batch is aggregated by second once. Its counts are merged into
    the affected windows first, and only then are its timestamps added to ``readings``. Rows without
    a valid timestamp are appended to ``untimed``.
    """
    readings = target.keyed_table("readings", _READINGS_SCHEMA, _merge_readings)
    windows = target.keyed_table("windows", _WINDOWS_SCHEMA, _merge_window_counts)
    quarantine = target.batch_table("untimed", trip_logs.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_windows(seconds: DataFrame) -> None:
            seen = readings.read(seconds.select(_TRIP_SECOND_KEYS)).selectExpr(
                *_TRIP_SECOND_KEYS, "times AS known"
            )
            new_timestamps = F.array_except("times", F.coalesce("known", F.array()))
            window_start = (
                truncating_div(F.col("second"), WINDOW_SECONDS) * WINDOW_SECONDS
            )
            counts = seconds.join(seen, _TRIP_SECOND_KEYS, "left").withColumns(
                {"window_start_s": window_start, "readings": F.size(new_timestamps)}
            )
            windows.merge(counts, batch_id)

        run_together(
            target.spark,
            lambda: quarantine.append(
                batch.filter(~signals.has_valid_timestamp()), batch_id
            ),
            lambda: readings.merge_after(
                update_windows, _aggregate_by_second(batch), batch_id
            ),
        )

    return LiveTable(
        target.start(trip_logs.writeStream.foreachBatch(process_batch)), windows.read
    )


def drive_sessions(trip_logs: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain the ``drives`` session table. A late row may merge two drives into one."""
    partial_drives = telemetry.to_single_frame_drives(
        telemetry.number_trip_frames(trip_logs)
    )
    drives = target.keyed_table("drives", partial_drives.schema, telemetry.merge_drives)
    return LiveTable(target.keep_merging(partial_drives, drives), drives.read)
