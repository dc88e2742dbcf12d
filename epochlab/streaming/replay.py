"""Jobs that replay a stored table through a streaming query, for backfills or testing.

Rows arrive in several micro-batches, whose order does not matter. Each job blocks until all are
processed and returns the final result. Rerunning with the same ``out_dir`` resumes from the
checkpoint.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from epochlab import storage
from epochlab.operators.catalog import roster_epochs
from epochlab.sources.tables import read_table_stream, read_table, table_path
from epochlab.streaming import labels, telemetry
from epochlab.streaming.target import StreamTarget
from epochlab.study import FOLDERS, Folders

DEFAULT_BATCHES = 3


def _read_as_stream(
    spark: SparkSession, data_dir: str, table: str, out_dir: str, batches: int
) -> DataFrame:
    """Read a table as a stream of roughly ``batches`` micro-batches.

    File streams read whole files, so a table with too few is first copied into smaller files. The
    chosen path is recorded in a journal, because a resumed stream must not change its source.
    """
    journal = storage.Journal(spark, f"{out_dir}/arrivals")
    if journal.get(table) is None:
        df = read_table(spark, data_dir, table)
        path = table_path(data_dir, table)
        if len(df.inputFiles()) < max(batches, 2):
            path = f"{out_dir}/arrivals/{storage.unique_name(table)}"
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        journal.put(table, {"path": path, "files": len(df.inputFiles())})
    source = journal.get(table)
    return read_table_stream(
        spark, source["path"], table, math.ceil(source["files"] / batches)
    )


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None, batches: int
) -> tuple[DataFrame, StreamTarget]:
    out_dir = storage.resolve_output_folder(spark, out_dir, f"live-{table}")
    return _read_as_stream(spark, data_dir, table, out_dir, batches), StreamTarget(
        spark, out_dir
    )


def stream_annotation_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the annotation summary for each dataset and clip as exports arrive."""
    docs, target = _prepare_replay(spark, data_dir, "annotation_docs", out_dir, batches)
    return labels.annotation_summary(docs, target).final()


def stream_telemetry_clips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Extract the delivered epochs from incoming telemetry and report which are complete."""
    trip_logs, target = _prepare_replay(spark, data_dir, "telemetry", out_dir, batches)
    epochs = roster_epochs(read_table(spark, data_dir, "file_listing"), folders)
    return telemetry.telemetry_clips(trip_logs, epochs, target).final()


def stream_pass_disputes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Emit a dispute as soon as the two annotation passes have labeled a frame differently."""
    old_labels, target = _prepare_replay(
        spark, data_dir, "labels_old", out_dir, batches
    )
    new_labels = _read_as_stream(spark, data_dir, "labels_new", target.out_dir, batches)
    return labels.pass_disputes(old_labels, new_labels, target).final()


def stream_final_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the final labels as the mediator's decisions arrive."""
    decisions, target = _prepare_replay(spark, data_dir, "decisions", out_dir, batches)
    return labels.final_labels(
        decisions, read_table(spark, data_dir, "labels_old"), target
    ).final()


def stream_epoch_readiness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Monitor the review folders and report which epochs have all four files for comparison."""
    listing, target = _prepare_replay(spark, data_dir, "file_listing", out_dir, batches)
    return labels.epoch_readiness(listing, target, folders).final()


def stream_telemetry_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor telemetry in 20-second windows for missing, duplicate and incomplete readings."""
    trip_logs, target = _prepare_replay(spark, data_dir, "telemetry", out_dir, batches)
    return telemetry.telemetry_health(trip_logs, target).final()


def stream_drive_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize incoming trip logs into drives, splitting on gaps longer than a minute."""
    trip_logs, target = _prepare_replay(spark, data_dir, "telemetry", out_dir, batches)
    return telemetry.drive_sessions(trip_logs, target).final()
