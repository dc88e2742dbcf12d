"""Batch jobs that compare the annotation passes, queue disputes and apply mediator decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.concurrency import run_together
from epochlab.functions import paths
from epochlab.operators import catalog, decisions, labels, reconcile, telemetry
from epochlab.operators.groups import replicate_rows, split_into_batches
from epochlab.operators.spans import pack_label_sources, explode_to_frames
from epochlab.sinks.csv_files import write_csv_table, write_label_files
from epochlab.sinks.tables import KeyedTable, write_tables
from epochlab.sources.tables import SCHEMAS, read_label_sets, read_passes, read_table
from epochlab.study import FOLDERS, Folders


def match_source_files(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Match each telemetry file under review to its old, new and mediation label files."""
    listing = read_table(spark, data_dir, "file_listing")
    files_by_source = {
        source: catalog.list_csv_files(listing, folder)
        for source, folder in folders.review_sources.items()
    }
    can_files = files_by_source.pop("can")
    return catalog.match_sources(can_files, **files_by_source).withColumnRenamed(
        "in_path", "can_path"
    )


def plan_renames(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Plan renames that strip the label file suffix, flagging any that would overwrite a file."""
    is_label_file = paths.is_under_folder(
        folders.review_sources["mediation"]
    ) & paths.has_extension("csv")
    return catalog.plan_renames(
        read_table(spark, data_dir, "file_listing").filter(is_label_file)
    )


def _read_clip_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.number_clip_frames(read_table(spark, data_dir, "telemetry_clips"))


def _read_review_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _read_clip_frames(spark, data_dir),
        *read_label_sets(spark, data_dir).values(),
    ]


def _materialize_aligned_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(
        reconcile.align_spans(*_read_review_sources(spark, data_dir))
    )


def _build_mediated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    active_decisions = reconcile.decisions_in_force(
        read_table(spark, data_dir, "decisions")
    )
    return reconcile.apply_mediation(
        reconcile.align_spans(*_read_review_sources(spark, data_dir)), active_decisions
    )


def align_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align telemetry and the three label sets by frame, flagging gaps and disputes."""
    return replicate_rows(
        reconcile.align_frames(*_read_review_sources(spark, data_dir))
    )


def compare_annotation_passes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which epochs have gaps, or frames on which the two passes disagree.

    Writes the tables ``aligned`` and ``status``. A valid epoch has 600 rows and both flags false.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "comparison")
    spans = _materialize_aligned_spans(spark, data_dir)
    frames = replicate_rows(
        reconcile.with_readings(spans, _read_clip_frames(spark, data_dir))
    )
    _, status = write_tables(
        out_dir, aligned=frames, status=reconcile.alignment_status(spans)
    )
    return status


def export_disagreement_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the disputed frames and their video positions for the mediator.

    Writes the CSV table ``queue``. Fails if it already exists, to avoid overwriting manual edits.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "queue")
    queue = storage.materialize(
        reconcile.disagreement_queue(_materialize_aligned_spans(spark, data_dir))
    )
    write_csv_table(queue, f"{out_dir}/queue", order=["file", "media_frame"])
    return queue


def apply_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mediator's decisions to the aligned frames and flag which pass each matches."""
    frames = explode_to_frames(
        replicate_rows(storage.materialize(_build_mediated_spans(spark, data_dir)))
    )
    match_cols = ["old_label_match", "new_label_match"]
    return frames.select(
        "file", "frame", "bad_match", "mediated_label", *match_cols, "unresolved"
    )


def agreement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the passes disagree and how often each matches the mediated labels."""
    return reconcile.agreement_summary(_build_mediated_spans(spark, data_dir))


def mediate_final_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the final labels from the mediator's decisions, falling back to the first pass.

    Writes one file per epoch to ``csv``, and the CSV table ``agreement``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "final-labels")
    mediated_spans = storage.materialize(_build_mediated_spans(spark, data_dir))
    final_spans = replicate_rows(mediated_spans).withColumnRenamed(
        "mediated_label", "label"
    )
    run_together(
        spark,
        lambda: write_label_files(final_spans, f"{out_dir}/csv"),
        lambda: write_csv_table(
            reconcile.agreement_summary(mediated_spans), f"{out_dir}/agreement"
        ),
    )
    return explode_to_frames(final_spans).select("file", "frame", "label")


def _open_current_decisions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, SCHEMAS["decisions"], decisions.current_decisions)


def _open_distinct_decisions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, SCHEMAS["decisions"], lambda df: df.distinct())


def upsert_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert the current decision for each frame, handling late, duplicate and revised records.

    Merges each batch into the keyed table ``decisions``. Rows without a valid frame key are
    deduplicated and merged into the keyed table ``quarantine``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "decisions")
    decision_log = read_table(spark, data_dir, "decisions")
    invalid_rows = decision_log.filter(~decisions.names_a_frame())
    _open_distinct_decisions_table(spark, f"{out_dir}/quarantine").merge(invalid_rows)
    decisions_table = _open_current_decisions_table(spark, f"{out_dir}/decisions")
    for batch in split_into_batches(decision_log, batches):
        decisions_table.merge(batch)
    decisions_table.clear_superseded()
    return decisions_table.read()


def refresh_review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the queue after label changes, keeping valid decisions and reopening stale ones.

    Upserts saved decisions into the keyed table ``decisions``, then combines it with the current
    disputes to overwrite the keyed table ``queue``. The refresh is idempotent because it does not
    depend on the previous queue. Decisions cleared from reopened rows are first archived in the
    keyed table ``superseded``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "review-queue")
    decisions_table = _open_current_decisions_table(spark, f"{out_dir}/decisions")
    decisions_table.merge(read_table(spark, data_dir, "decisions"))
    refreshed_queue = storage.materialize(
        decisions.refresh_queue(
            decisions_table.read(), _read_disputed_spans(spark, data_dir)
        )
    )

    superseded = refreshed_queue.filter(F.col("action") == "reopened").select(
        "file", "frame", "superseded.*"
    )
    _open_distinct_decisions_table(spark, f"{out_dir}/superseded").merge(superseded)
    schema = f"{SCHEMAS['decisions']}, action string"
    queue_table = KeyedTable(
        spark, f"{out_dir}/queue", schema, decisions.current_decisions
    )
    queue_table.replace_all(refreshed_queue)
    return queue_table.read().select(
        "file", "frame", "action", "old_label", "new_label", "mediated_label"
    )


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved disputed frames per epoch, broken down by which pass was upheld."""
    decision_log = read_table(spark, data_dir, "decisions")
    return decisions.count_verdicts(_read_disputed_spans(spark, data_dir), decision_log)


def repeated_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames whose latest decision was saved more than once, and flag conflicts."""
    decision_log = read_table(spark, data_dir, "decisions")
    return decisions.simultaneous_saves(reconcile.decisions_in_force(decision_log))


def plan_republishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List epochs whose published labels differ from the first pass plus current decisions."""
    label_sets = read_label_sets(spark, data_dir)
    spans = pack_label_sources(
        ["file"],
        old_label=labels.build_label_masks(label_sets["old"]),
        published=labels.build_label_masks(label_sets["mediation"]),
        mediated_label=decisions.current_verdicts(
            read_table(spark, data_dir, "decisions")
        ),
    )
    return decisions.outdated_epochs(spans)


def _read_disputed_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.find_disputed_spans(*read_passes(spark, data_dir))
