"""File catalog operators for parsing file names and matching related files.

A catalog is any table with an ``in_path`` and a ``file`` (the file name without its extension).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochlab.functions import names, paths
from epochlab.operators.groups import skew_safe_join
from epochlab.study import FOLDERS, LABEL_SUFFIX, Folders


def parse_epoch_ids(rows: DataFrame, name_col: str = "file") -> DataFrame:
    """Add ``trip_id``, ``start_frame`` and ``clip_id`` columns parsed from ``name_col``."""
    return rows.withColumns(
        {
            "trip_id": names.trip_id(name_col),
            "start_frame": names.start_frame(name_col),
            "clip_id": names.clip_id(name_col),
        }
    )


def attach_trips(rows: DataFrame, trips: DataFrame, on: str = "trip_id") -> DataFrame:
    """Left join trip attributes on ``trip_id`` or ``trip_label_share``; unknown trips get nulls.

    The join never duplicates rows: if two trips share a label, the one with the lower id is used.
    """
    if on == "trip_label_share":
        non_key_cols = [name for name in trips.columns if name != on]
        trips = trips.groupBy(on).agg(
            *(F.min_by(name, "trip_id").alias(name) for name in non_key_cols)
        )
    elif on != "trip_id":
        raise ValueError(f"Trips are found by trip_id or trip_label_share, not by {on}")
    attribute_cols = [name for name in trips.columns if name not in rows.columns]
    return skew_safe_join(rows, trips.select(on, *attribute_cols), [on], "left")


def attach_subjects(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the ``trip_label_share`` and the ``subject_id`` of the epoch named in ``file``."""
    with_trip_label = rows.withColumn("trip_label_share", names.trip_label("file"))
    return attach_trips(with_trip_label, trips, "trip_label_share").select(
        *with_trip_label.columns, "subject_id"
    )


def list_csv_files(catalog: DataFrame, folder: str) -> DataFrame:
    return catalog.filter(paths.is_direct_child(folder) & paths.has_extension("csv"))


def roster_files(catalog: DataFrame, folders: Folders = FOLDERS) -> DataFrame:
    """Return every file in the roster folder, including files without a valid epoch name."""
    return catalog.filter(paths.is_direct_child(folders.roster))


def _parse_epoch_names(files: DataFrame) -> DataFrame:
    return files.select(
        "file",
        names.trip_label("file").alias("trip_label_share"),
        names.epoch_start("file").alias("start_frame"),
    ).filter(F.col("start_frame").isNotNull())


def roster_epochs(catalog: DataFrame, folders: Folders = FOLDERS) -> DataFrame:
    """Return the distinct ``(file, trip_label_share, start_frame)`` of delivered epochs."""
    return _parse_epoch_names(roster_files(catalog, folders)).distinct()


def roster_clip_ids(catalog: DataFrame, folders: Folders = FOLDERS) -> DataFrame:
    """Return the distinct ``clip_id`` values of delivered clips."""
    ids = roster_files(catalog, folders).select(
        names.delivered_clip_id("file").alias("clip_id")
    )
    return ids.dropna().distinct()


def coded_epochs(catalog: DataFrame, folders: Folders = FOLDERS) -> DataFrame:
    """Return the distinct ``(trip_label_share, start_frame)`` of epochs coded at 10 Hz."""
    coded_files = list_csv_files(catalog, folders.coded_labels).filter(
        F.col("file").endswith(LABEL_SUFFIX)
    )
    epoch_name = F.left("file", F.length("file") - len(LABEL_SUFFIX))
    return (
        _parse_epoch_names(coded_files.select(epoch_name.alias("file")))
        .drop("file")
        .distinct()
    )


def match_sources(base_catalog: DataFrame, **label_catalogs: DataFrame) -> DataFrame:
    """Left join each label catalog to the base catalog, adding the label file path as ``<name>_path``.

    A catalog with no match yields a null path, and one with two matches yields two rows.
    """
    matched = base_catalog.select("file", "in_path")
    for name, catalog in label_catalogs.items():
        label_files = catalog.select(
            names.labelled_epoch().alias("file"), F.col("in_path").alias(f"{name}_path")
        )
        matched = matched.join(label_files, "file", "left")
    return matched


def plan_renames(catalog: DataFrame, suffix: str = LABEL_SUFFIX) -> DataFrame:
    """Plan renames that strip ``suffix`` from CSV file names, flagging target path collisions.

    Source paths are unique, so at most two can have the same target.
    """
    target_path = F.regexp_replace("in_path", rf"\Q{suffix}\E(?=\.csv\z)", "")
    return catalog.select("in_path", target_path.alias("out_path")).withColumns(
        {
            "changed": F.col("out_path") != F.col("in_path"),
            "collision": F.count("*").over(Window.partitionBy("out_path")) > 1,
        }
    )
