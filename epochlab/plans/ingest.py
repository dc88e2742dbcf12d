"""Batch jobs that ingest uploaded files, unpacking them to shared storage before reading.

Accepted records are written with all columns of the corresponding study table. If that table has a
timestamp column, it is set to the upload time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.functions import names, paths
from epochlab.operators import annotations
from epochlab.operators.decisions import names_a_frame
from epochlab.operators.groups import first_per_group, union_tables_with_source
from epochlab.operators.telemetry import number_clip_frames, number_trip_frames
from epochlab.plans.loading import (
    compare_loaded,
    load_tree,
    read_sheets,
    with_file_time,
)
from epochlab.sinks.tables import GroupedTable, KeyedTable, write_table, write_tables
from epochlab.sources import csv_files, exports
from epochlab.sources.inbox import unpack_uploads, unpack_and_list_files
from epochlab.sources.listing import scan_catalog
from epochlab.sources.tables import read_table, table_path
from epochlab.sources.text_files import read_texts
from epochlab.study import FOLDERS, Folders


def _read_uploads(
    spark: SparkSession, data_dir: str, folder: str, extension: str
) -> DataFrame:
    inbox = read_table(spark, data_dir, "inbox_files")
    return inbox.filter(paths.is_under_folder(folder) & paths.has_extension(extension))


def _scan_uploaded_csv(uploads: DataFrame) -> csv_files.CsvFiles:
    return csv_files.scan_csv(unpack_and_list_files(uploads))


def scan_file_catalog(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Build three inbox listings: top-level trip logs, all JSON exports, and all files."""
    logs_dir = f"{folders.inbox}/can"
    exports_dir = f"{folders.inbox}/exports"
    uploads = read_table(spark, data_dir, "inbox_files")
    inbox = unpack_uploads(uploads, logs_dir, exports_dir)
    listings = {
        "flat_csv": scan_catalog(spark, inbox.below(logs_dir), "csv"),
        "deep_json": scan_catalog(
            spark, inbox.below(exports_dir), r"json\z", recursive=True
        ),
        "everything": scan_catalog(spark, inbox.below(folders.inbox), recursive=True),
    }
    return union_tables_with_source("listing", listings).select(
        "listing", "in_path", "file", "size_bytes"
    )


def ingest_trip_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Load trip logs with varying headers, numbering their frames by row position.

    Writes the table ``telemetry`` and records files with missing columns in ``quarantine``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "trip-logs")
    uploads = _read_uploads(spark, data_dir, f"{folders.inbox}/can", "csv")
    files = _scan_uploaded_csv(uploads)
    schema = csv_files.TRIP_LOG
    lines = files.parse(schema, by_name=True).withColumnRenamed(
        "file", "trip_label_share"
    )
    telemetry, _ = write_tables(
        out_dir, telemetry=lines, quarantine=files.lacking(uploads, schema)
    )
    return number_trip_frames(telemetry).select(
        "in_path", "trip_label_share", "frame", *schema
    )


def ingest_clip_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Load per-epoch telemetry files by column position and derive each row's trip frame.

    Writes the table ``clips`` and records per-file parse error counts in ``unparsable_cells``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "clip-logs")
    uploads = _read_uploads(spark, data_dir, f"{folders.inbox}/clips", "csv")
    rows = number_clip_frames(_scan_uploaded_csv(uploads).parse(csv_files.CLIP_LOG))
    clips = write_table(rows, f"{out_dir}/clips")
    errors_by_file = clips.filter(F.col("unparsable") > 0).groupBy("in_path")
    write_table(
        errors_by_file.agg(F.sum("unparsable").alias("cells")),
        f"{out_dir}/unparsable_cells",
    )
    return clips.select("in_path", "line_no", "file", "frame", *csv_files.CLIP_LOG)


def ingest_label_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Load per-epoch label files, overwriting each epoch's rows with its latest upload.

    Upserts the latest upload per epoch into the keyed table ``uploads``. Also updates the grouped
    tables ``labels`` and ``frameless_lines``; the latter lists stored rows without a valid frame.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "label-files")
    epoch = names.labelled_epoch(paths.file_stem("in_path"))
    uploads = _read_uploads(
        spark, data_dir, f"{folders.inbox}/labels", "csv"
    ).withColumn("file", epoch)
    metadata = uploads.select("file", "in_path", "received_at")
    latest_first = [F.desc("received_at"), F.desc("in_path")]
    keep_latest = partial(first_per_group, keys=["file"], order=latest_first)
    uploads_table = KeyedTable(
        spark, f"{out_dir}/uploads", metadata.schema, keep_latest
    )
    uploads_table.merge(metadata)

    latest_uploads = uploads.join(
        uploads_table.read(metadata.select("file")), metadata.columns, "left_semi"
    )
    latest_uploads = storage.materialize(latest_uploads)
    lines = _scan_uploaded_csv(latest_uploads).parse(
        csv_files.LABEL_FILE, strip_suffix=study.LABEL_SUFFIX
    )
    rows = lines.select("file", "in_path", "line_no", "frame", "label")
    labels_table, frameless_table = (
        GroupedTable(spark, f"{out_dir}/{name}", rows.schema, ["file"])
        for name in ("labels", "frameless_lines")
    )
    labels_table.replace(latest_uploads, rows)
    frameless_table.replace(latest_uploads, rows.filter("frame IS NULL"))
    return labels_table.read().drop("line_no")


def ingest_review_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Load the mediator's edited sheets and classify lines as decided, undecided or invalid.

    Writes the tables ``decisions``, ``quarantined_lines`` and ``quarantined_sheets``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "review-sheets")
    uploads = _read_uploads(spark, data_dir, f"{folders.inbox}/review", "csv")
    lines, rejected_sheets = read_sheets(unpack_and_list_files(uploads))
    valid_lines, invalid_lines, _ = write_tables(
        out_dir,
        decisions=lines.filter(names_a_frame()),
        quarantined_lines=lines.filter(~names_a_frame()),
        quarantined_sheets=rejected_sheets,
    )
    return valid_lines.unionByName(invalid_lines).drop("saved_at")


def ingest_annotation_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Validate JSON exports against their schema and quarantine the invalid ones.

    Writes the table ``exports``, which includes the spans, and the table ``quarantine``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "exports")
    files = unpack_and_list_files(
        _read_uploads(spark, data_dir, f"{folders.inbox}/exports", "json")
    )
    docs = storage.materialize(exports.parse_exports(read_texts(files)))
    is_valid = F.col("status") == "ok"
    write_tables(
        out_dir,
        exports=with_file_time(
            docs.filter(is_valid).drop("status"), files, "exported_at"
        ),
        quarantine=docs.filter(~is_valid).select("in_path", "status"),
    )
    return docs.withColumns(
        {
            "n_spans": F.array_size("spans").cast("bigint"),
            "n_frames": annotations.count_span_frames("spans"),
        }
    ).drop("spans")


def ingest_native_tool_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Parse the annotation tool's native export formats into frames, including unlabelled ones.

    Reads exports from the inbox and from the ``tool_exports`` table, if it exists. Files that
    produce no frames are recorded in the table ``quarantine`` with their status.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "tool-exports")
    uploads = _read_uploads(spark, data_dir, f"{folders.inbox}/exports", "json")
    if storage.exists(spark, table_path(data_dir, "tool_exports")):
        uploads = uploads.union(read_table(spark, data_dir, "tool_exports"))
    docs = exports.read_tool_exports(spark, unpack_uploads(uploads), hidden=True)
    status = F.when(annotations.video_length() > 0, F.col("status")).otherwise(
        "no_frames"
    )
    docs = docs.withColumn("status", status)
    write_table(
        docs.filter("status != 'ok'").select("in_path", "status"),
        f"{out_dir}/quarantine",
    )
    return annotations.complete_frames(docs.filter("status = 'ok'"))


def compare_from_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    root: str = "",
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Load a folder tree into study tables and align each uploaded clip with both passes.

    If ``root`` is set, only ``trips`` is read from ``data_dir``; otherwise the uploads are unpacked
    first. Writes ``aligned``, ``queue`` and a ``tables`` folder that all other jobs can use as
    their ``data_dir``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "loaded-study")
    source_tree = root or unpack_uploads(read_table(spark, data_dir, "inbox_files"))
    load_tree(
        source_tree, read_table(spark, data_dir, "trips"), f"{out_dir}/tables", folders
    )
    return compare_loaded(spark, f"{out_dir}/tables", out_dir)
