"""Schemas and readers for the study tables, stored as ``<table>.parquet`` in one folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epochlab import storage, study

_LABELS_SCHEMA = "file string, frame bigint, label string"
_UPLOADS_SCHEMA = "in_path string, received_at timestamp, raw_text string"
SPANS_TYPE = "array<struct<label: string, span_start: bigint, span_end: bigint>>"

SCHEMAS = {
    "trips": "trip_id bigint, trip_label_share string, subject_id bigint",
    "file_listing": "in_path string, file string, size_bytes bigint, modified_at timestamp",
    "telemetry": (
        "trip_label_share string, line_no bigint, ts_micro double, vehicle_speed_mph double, "
        "steering_wheel_position_deg double, lateral_acceleration double, "
        "acc_active int, lkas_mode int"
    ),
    "telemetry_clips": (
        "file string, line_no bigint, ts_micro double, vehicle_speed_mph double, "
        "steering_wheel_position_deg double, automation_level string, lateral_acceleration double"
    ),
    "coded_labels": _LABELS_SCHEMA,
    "labels_old": _LABELS_SCHEMA,
    "labels_new": _LABELS_SCHEMA,
    "labels_mediation": _LABELS_SCHEMA,
    "annotation_docs": (
        "in_path string, dataset string, filename string, exported_at timestamp, "
        f"spans {SPANS_TYPE}"
    ),
    "decisions": (
        "file string, frame bigint, old_label string, new_label string, mediated_label string, "
        "saved_at timestamp"
    ),
    "inbox_files": _UPLOADS_SCHEMA,
    "tool_exports": _UPLOADS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when a table is missing, or a declared column is missing or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_passes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the label tables for the first and second annotation passes."""
    return read_table(spark, data_dir, "labels_old"), read_table(
        spark, data_dir, "labels_new"
    )


def read_label_sets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, f"labels_{name}") for name in study.LABEL_SETS
    }


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, using the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).load(
        folder,
        format="parquet",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )


def validate_table_schemas(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> None:
    """Validate stored tables against their schemas, raising ``SchemaMismatch`` with all errors."""
    errors = []
    for table in tables:
        path = table_path(data_dir, table)
        if not storage.exists(spark, path):
            errors.append(f"{table} is missing")
            continue
        stored_types = dict(spark.read.parquet(path).dtypes)
        for field in StructType.fromDDL(SCHEMAS[table]):
            expected = field.dataType.simpleString()
            actual = stored_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{table}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaMismatch("; ".join(errors))
