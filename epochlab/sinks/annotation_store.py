"""A persistent table of annotated frames that always reflects each video's latest export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.concurrency import run_together
from epochlab.operators.annotations import export_frames, latest_exports
from epochlab.sinks.tables import GroupedTable, KeyedTable
from epochlab.sources.tables import SCHEMAS

_VIDEO_KEYS = ["dataset", "filename"]
_EXPORT_KEYS = [*_VIDEO_KEYS, "in_path", "exported_at"]


class AnnotationStore:
    """Maintain the ``exports`` history, the latest exports' ``frames`` and a ``quarantine`` table.

    Exports with a null dataset or filename are quarantined. Every load step is idempotent, so a
    failed batch can be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        video_schema = "dataset string, filename string, in_path string"
        export_schema = f"{video_schema}, exported_at timestamp"
        frame_schema = f"{video_schema}, frame bigint, label string"
        latest_by_path = partial(latest_exports, keys=["in_path"])
        self.exports = KeyedTable(
            spark, f"{folder}/exports", export_schema, lambda df: df.distinct()
        )
        self.frames = GroupedTable(spark, f"{folder}/frames", frame_schema, _VIDEO_KEYS)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["annotation_docs"], latest_by_path
        )

    def load(self, docs: DataFrame) -> None:
        """Ingest a batch of exports. Exports older than the stored one leave frames unchanged."""
        has_video_keys = F.col("dataset").isNotNull() & F.col("filename").isNotNull()
        run_together(
            docs.sparkSession,
            lambda: self._store(docs.filter(has_video_keys)),
            lambda: self.quarantine.merge(docs.filter(~has_video_keys)),
        )

    def _store(self, docs: DataFrame) -> None:
        self.exports.merge(docs.select(_EXPORT_KEYS))
        latest_keys = latest_exports(
            self.exports.read(docs.select(_VIDEO_KEYS)), _VIDEO_KEYS
        )
        latest_docs = latest_exports(
            docs.join(latest_keys, _EXPORT_KEYS, "left_semi"), _VIDEO_KEYS
        )
        latest_docs = storage.materialize(latest_docs)
        self.frames.replace(latest_docs, export_frames(latest_docs))

    def inventory(self) -> DataFrame:
        """Return the latest export path, version count and frame count per dataset and video."""
        frame_counts = self.frames.group_sizes("frames")
        return (
            self.exports.read()
            .groupBy(_VIDEO_KEYS)
            .agg(
                F.max(F.struct("exported_at", "in_path"))["in_path"].alias("in_path"),
                F.count("*").alias("versions"),
            )
            .join(frame_counts, _VIDEO_KEYS, "left")
            .fillna({"frames": 0})
        )
