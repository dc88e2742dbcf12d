"""Audit a delivery and plan the work to complete it. Plans are DataFrames; no files are modified."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab import study
from epochlab.functions import names, paths
from epochlab.functions.numbers import truncated_seconds
from epochlab.operators.catalog import attach_subjects, attach_trips
from epochlab.operators.groups import (
    filter_by_keys,
    union_tables,
    with_group_aggregates,
)
from epochlab.study import FOLDERS, Folders


def enrich_roster(roster: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each roster file with its trip label, clip id (as ``sample_id``) and subject."""
    return attach_subjects(roster, trips).select(
        "in_path",
        "file",
        "trip_label_share",
        names.delivered_clip_id("file").alias("sample_id"),
        "subject_id",
    )


def roster_coverage(roster: DataFrame, trips: DataFrame) -> DataFrame:
    """Return ``enrich_roster`` plus ``n``, the file count per subject. Null subjects form one group."""
    return with_group_aggregates(
        enrich_roster(roster, trips), ["subject_id"], n=F.count("*")
    )


def find_orphans(catalog: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the files whose name, ignoring a trailing ``_word`` suffix, is not on the roster."""
    epochs = roster.select(F.col("file").alias("epoch"))
    return catalog.join(
        epochs, names.asset_epoch("file") == F.col("epoch"), "left_anti"
    )


def validate_delivery(
    delivered_files: DataFrame,
    roster: DataFrame,
    trips: DataFrame,
    quota: int = study.CLIPS_PER_SUBJECT,
) -> DataFrame:
    """Return one row per subject under or over quota and per orphaned file; empty if valid."""
    clip_count = F.col("clips")
    quota_violations = (
        attach_subjects(roster, trips)
        .groupBy("subject_id")
        .agg(F.count("*").alias("clips"))
        .filter(clip_count != quota)
        .withColumn(
            "finding", F.when(clip_count < quota, "under_quota").otherwise("over_quota")
        )
    )
    orphans = find_orphans(delivered_files, roster).select(
        "in_path", F.lit("orphan").alias("finding")
    )
    return union_tables([quota_violations, orphans]).select(
        "finding", "subject_id", "in_path", "clips"
    )


def find_missing_assets(
    epochs: DataFrame,
    catalog: DataFrame,
    folders: Folders = FOLDERS,
    assets: Sequence[str] = study.DELIVERY_ASSETS,
) -> DataFrame:
    """For each epoch, list the delivery subfolders that have no non-empty file for it."""
    folder_conditions = [
        paths.is_direct_child(f"{folders.delivery}/{asset}") for asset in assets
    ]
    existing_assets = (
        catalog.filter(
            paths.is_under_folder(folders.delivery) & (F.col("size_bytes") > 0)
        )
        .filter(F.array_contains(F.array(*folder_conditions), True))
        .groupBy(names.asset_epoch("file").alias("file"))
        .agg(
            F.array(*(F.bool_or(condition) for condition in folder_conditions)).alias(
                "held"
            ),
            F.sum("size_bytes").alias("asset_bytes"),
        )
    )
    missing_assets = F.filter(
        F.lit(list(assets)),
        lambda _, index: ~F.coalesce(F.get("held", index), F.lit(False)),
    )
    return epochs.join(existing_assets, "file", "left").select(
        "file",
        (len(assets) - F.array_size(missing_assets)).alias("present"),
        F.array_join(missing_assets, ",").alias("missing"),
        F.coalesce("asset_bytes", F.lit(0)).alias("asset_bytes"),
    )


def plan_missing_clips(
    roster: DataFrame,
    existing: DataFrame,
    src: str,
    dst: str,
    fps: int = study.FPS,
    seconds: int = study.EPOCH_FRAMES // study.FPS,
    decimals: int = 3,
) -> DataFrame:
    """Build the video cut list for roster epochs that have no file in ``existing``.

    Video frames are 1-based, so an epoch at frame 0 gets a negative ``start_time``.
    """
    return roster.join(existing.select("file"), "file", "left_anti").select(
        "file",
        paths.build_path(src, "trip_label_share", "mp4").alias("vid_path"),
        paths.build_path(dst, "file", "mp4").alias("out_path"),
        "start_frame",
        truncated_seconds(F.col("start_frame") - 1, fps, decimals).alias("start_time"),
        F.lit(seconds).alias("duration_s"),
    )


def plan_clip_export(
    epochs: DataFrame, catalog: DataFrame, folders: Folders = FOLDERS
) -> DataFrame:
    """Add the export ``action`` for each epoch's telemetry file.

    A non-empty file is ``skipped``, an empty one ``rewritten`` and a missing one ``written``.
    """
    folder = f"{folders.delivery}/{study.DELIVERED_CLIPS}"
    targets = catalog.filter(paths.is_under_folder(folder)).select(
        "in_path", "size_bytes"
    )
    size = F.col("size_bytes")
    action = (
        F.when(size > 0, "skipped")
        .when(size.isNotNull(), "rewritten")
        .otherwise("written")
    )
    return (
        epochs.withColumn("in_path", paths.build_path(folder, "file", "csv"))
        .join(targets, "in_path", "left")
        .select(*epochs.columns, action.alias("action"))
    )


def _manifest_entry(kind: str, source: Column, target: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        "clip_id",
        source.alias("in_path"),
        target.alias("out_path"),
    )


def delivery_manifest(
    sample: DataFrame, videos: DataFrame, trips: DataFrame, folders: Folders = FOLDERS
) -> DataFrame:
    """Return ``(kind, clip_id, in_path, out_path)`` for every file to deliver.

    ``sample`` lists coded files and ``videos`` lists source videos. A video from an unknown trip
    has a null ``out_path`` because its name cannot be built.
    """
    is_two_panel = F.col("in_path").contains("reclip")
    video_folder = F.when(is_two_panel, folders.delivered_videos(2)).otherwise(
        folders.delivered_videos(4)
    )
    video_name = names.epoch_name("trip_label_share", "clip_id")
    sampled_videos = filter_by_keys(videos, sample, ["clip_id"])
    videos_with_trips = attach_trips(
        sampled_videos.withColumn("trip_id", names.leading_number("clip_id")), trips
    )
    video_entry = _manifest_entry(
        "video", F.col("in_path"), paths.build_path(video_folder, video_name, "mp4")
    )

    label_folder = f"{folders.delivery}/{study.DELIVERED_CODED_LABELS}"
    label_entry = _manifest_entry(
        "labels", F.col("in_path"), paths.build_path(label_folder, "file", "csv")
    )

    can_folders = (
        folders.coded_telemetry,
        f"{folders.delivery}/{study.DELIVERED_CODED_TELEMETRY}",
    )
    can_name = names.replace_first("file", "glance", "can")
    can_entry = _manifest_entry(
        "can", *(paths.build_path(folder, can_name, "csv") for folder in can_folders)
    )
    coded_entries = sample.select(F.inline(F.array(label_entry, can_entry)))
    return (
        videos_with_trips.select(F.inline(F.array(video_entry)))
        .union(coded_entries)
        .distinct()
    )


def mark_listed(
    df: DataFrame, catalog: DataFrame, path_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the path in ``path_col`` is in the catalog."""
    catalog_paths = catalog.select(F.col("in_path").alias("listed_path"))
    return df.join(
        catalog_paths, F.col(path_col) == F.col("listed_path"), "left"
    ).select(*df.columns, F.col("listed_path").isNotNull().alias(flag_col))
