"""Screen coded epochs for eligibility and draw reproducible samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab import study
from epochlab.functions import names, paths
from epochlab.functions.aggregates import sum_where
from epochlab.operators.catalog import attach_trips, list_csv_files
from epochlab.operators.groups import skew_safe_join, top_n_per_group
from epochlab.study import FOLDERS, Folders


def select_coded_files(catalog: DataFrame, folders: Folders = FOLDERS) -> DataFrame:
    """Return ``(in_path, file, clip_id, trip_id)`` for each 10 Hz label file."""
    return (
        list_csv_files(catalog, folders.coded_labels)
        .select("in_path", "file", names.coded_clip_id("file").alias("clip_id"))
        .withColumn("trip_id", names.leading_number("clip_id"))
    )


def select_source_videos(
    videos: DataFrame,
    include: str = study.VIDEO_INCLUDE,
    exclude: str = study.VIDEO_EXCLUDE,
) -> DataFrame:
    """Return ``(clip_id, in_path)`` for MP4 files that pass both case-insensitive path filters."""
    path = F.col("in_path")
    is_source = (
        path.endswith("mp4")
        & path.rlike(f"(?i){include}")
        & ~path.rlike(f"(?i){exclude}")
    )
    return videos.filter(is_source).select(
        names.video_clip_id("file").alias("clip_id"), "in_path"
    )


def _with_video_counts(epochs: DataFrame, source_videos: DataFrame) -> DataFrame:
    counts = (
        source_videos.dropna().groupBy("clip_id").agg(F.count("*").alias("n_videos"))
    )
    return skew_safe_join(epochs, counts, ["clip_id"], "left").fillna({"n_videos": 0})


def require_media(
    epochs: DataFrame,
    videos: DataFrame,
    include: str = study.VIDEO_INCLUDE,
    exclude: str = study.VIDEO_EXCLUDE,
    n: int | None = study.VIDEOS_PER_CLIP,
) -> DataFrame:
    """Keep epochs whose clip has exactly ``n`` source videos, or at least one if ``n`` is None."""
    has_required_videos = F.col("n_videos") > 0 if n is None else F.col("n_videos") == n
    epochs_with_counts = _with_video_counts(
        epochs, select_source_videos(videos, include, exclude)
    )
    return epochs_with_counts.filter(has_required_videos).select(*epochs.columns)


def _find_flagged_files(labels: DataFrame, reject: Sequence[str]) -> DataFrame:
    return labels.filter(F.col("label").isin(*reject)).select("file").distinct()


def drop_flagged_epochs(
    epochs: DataFrame, labels: DataFrame, reject: Sequence[str] = study.REJECTING_LABELS
) -> DataFrame:
    """Drop epochs whose ``file`` has any label in ``reject``. Epochs without labels are kept."""
    return epochs.join(_find_flagged_files(labels, reject), "file", "left_anti").select(
        *epochs.columns
    )


def screen_epochs(
    catalog: DataFrame,
    labels: DataFrame,
    trips: DataFrame,
    folders: Folders = FOLDERS,
    reject: Sequence[str] = study.REJECTING_LABELS,
) -> DataFrame:
    """Return every coded file with its trip and the results of both eligibility checks.

    A file is ``eligible`` if it passes ``require_media`` and ``drop_flagged_epochs``.
    """
    coded_files = attach_trips(select_coded_files(catalog, folders), trips)
    videos = select_source_videos(catalog.filter(paths.is_under_folder(folders.clips)))
    flagged_files = _find_flagged_files(labels, reject).withColumn(
        "rejected", F.lit(True)
    )
    return (
        _with_video_counts(coded_files, videos)
        .join(flagged_files, "file", "left")
        .fillna({"rejected": False})
        .select(*coded_files.columns, "n_videos", "rejected")
        .withColumn(
            "eligible",
            (F.col("n_videos") == study.VIDEOS_PER_CLIP) & ~F.col("rejected"),
        )
    )


def _sample_per_group(
    rows: DataFrame, group: str, key: str, n: int, seed: int
) -> DataFrame:
    return top_n_per_group(
        rows, [group], [F.xxhash64(F.lit(seed), key), key], n, "draw"
    )


def sample_per_group(
    rows: DataFrame,
    group: str,
    key: str,
    n: int = study.CLIPS_PER_SUBJECT,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n`` rows from each group with at least ``n``, adding ``draw`` and ``pool_size``.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample is deterministic
    regardless of row order, partitioning or task retries. Null is treated as its own group.
    """
    pool_sizes = (
        rows.groupBy(group)
        .agg(F.count("*").alias("pool_size"))
        .filter(F.col("pool_size") >= n)
    )
    return skew_safe_join(
        _sample_per_group(rows, group, key, n, seed), pool_sizes, [group], "inner"
    )


def sample_replacement_clips(
    roster: DataFrame,
    eligible: DataFrame,
    quota: int = study.CLIPS_PER_SUBJECT,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Return one row per open quota slot of a known subject, with an undelivered clip if available.

    ``roster`` has a ``subject_id`` and a ``sample_id`` for each delivered file. ``eligible`` has a
    ``subject_id`` and a ``clip_id`` for each usable coded file.
    """
    subjects_below_quota = (
        roster.filter(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.count("*").alias("delivered"))
        .filter(F.col("delivered") < quota)
    )
    delivered_clips = roster.select(F.col("sample_id").alias("clip_id")).distinct()
    eligible_clips = eligible.select("subject_id", "clip_id").distinct()
    candidates = eligible_clips.join(delivered_clips, "clip_id", "left_anti")
    candidate_counts = candidates.groupBy("subject_id").agg(
        F.count("*").alias("candidates")
    )
    sampled_clips = _sample_per_group(candidates, "subject_id", "clip_id", quota, seed)
    open_slots = F.sequence(F.lit(1), (quota - F.col("delivered")).cast("int"))
    return (
        subjects_below_quota.join(candidate_counts, "subject_id", "left")
        .withColumn("draw", F.explode(open_slots))
        .join(sampled_clips, ["subject_id", "draw"], "left")
        .select(
            "subject_id",
            (F.col("delivered") + F.col("draw")).cast("int").alias("slot"),
            "delivered",
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
            F.col("clip_id").isNotNull().alias("filled"),
            "clip_id",
        )
    )


def count_selection_steps(
    screened: DataFrame,
    delivered_clips: DataFrame,
    quota: int = study.CLIPS_PER_SUBJECT,
) -> DataFrame:
    """Count, per subject, the coded files that pass each check and those that were delivered."""
    is_eligible = F.col("eligible")
    is_delivered = F.col("on_roster").isNotNull()
    roster = delivered_clips.withColumn("on_roster", F.lit(True))
    return (
        skew_safe_join(screened, roster, ["clip_id"], "left")
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("coded"),
            F.count_if(F.col("n_videos") == study.VIDEOS_PER_CLIP).alias("two_videos"),
            F.count_if(is_eligible).alias("eligible"),
            F.count_distinct(F.when(is_eligible, F.col("trip_id"))).alias("n_trips"),
            F.count_if(is_delivered).alias("delivered"),
            F.count_if(is_delivered & ~is_eligible).alias("delivered_ineligible"),
        )
        .withColumn("meets_quota", F.col("eligible") >= quota)
    )


def compare_label_distributions(labels: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare each label's share of all rows with its share of rows in the roster's epochs."""
    sampled_files = roster.select("file", F.lit(True).alias("sampled")).distinct()
    counts = (
        labels.groupBy("file", "label")
        .count()
        .withColumn("file", names.labelled_epoch())
        .join(sampled_files, "file", "left")
        .groupBy("label")
        .agg(
            F.sum("count").alias("pool_rows"),
            sum_where(F.col("sampled"), F.col("count")).alias("sample_rows"),
        )
    )
    totals = F.struct(
        F.sum("pool_rows").alias("pool"), F.sum("sample_rows").alias("sample")
    )
    return (
        counts.withColumn("total", counts.select(totals).scalar())
        .select(
            *counts.columns,
            F.try_divide("pool_rows", "total.pool").alias("pool_share"),
            F.try_divide("sample_rows", "total.sample").alias("sample_share"),
        )
        .withColumn("ratio", F.try_divide("sample_share", "pool_share"))
    )
