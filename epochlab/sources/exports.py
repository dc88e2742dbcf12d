"""Read and parse annotation exports, stored as one JSON object per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.functions import names, paths
from epochlab.operators.annotations import export_spans
from epochlab.operators.groups import filter_by_keys, with_costly_column
from epochlab.operators.spans import explode_to_frames
from epochlab.sources.listing import Roots, list_files
from epochlab.sources.tables import SPANS_TYPE
from epochlab.sources.text_files import read_texts

SPAN_EXPORT_SCHEMA = f"dataset string, filename string, spans {SPANS_TYPE}"

# The annotation tool's native formats. Version 1 stores video metadata under `image` and a label's
# frames as `segments`; version 2 uses `item` and `ranges`. Both use [start, end) intervals.
OLDER_EXPORT_SCHEMA = """
    dataset string,
    image struct<filename: string, frame_count: bigint>,
    annotations array<struct<name: string, segments: array<array<bigint>>>>
"""
NEWER_EXPORT_SCHEMA = """
    item struct<
        name: string,
        source_info: struct<dataset: struct<name: string>>,
        slots: array<struct<frame_count: bigint>>
    >,
    annotations array<struct<name: string, ranges: array<array<bigint>>>>
"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mistyped",
}


def _is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object.

    Spark stops parsing after the first value, so wrap it in an array to detect trailing content.
    """

    def count_json_values(*parts: Column) -> Column:
        return F.json_array_length(F.concat(F.lit("["), *parts, F.lit("]")))

    is_single_value = (count_json_values(text) == 1) & (
        count_json_values(text, F.lit(",0")) == 2
    )
    return text.rlike(r"^\s*\{") & is_single_value


def _parse_json(schema: str) -> Column:
    """Parse the ``text`` column with ``schema``. ``_mistyped`` is set on a type mismatch."""
    return F.from_json("text", f"{schema}, _mistyped string", _STRICT_JSON_OPTIONS)


def _with_status(exports: DataFrame, status: Column, *fields: str) -> DataFrame:
    is_valid = F.col("status") == "ok"
    values = (F.when(is_valid, F.col("export")[name]).alias(name) for name in fields)
    return with_costly_column(exports, "status", status).select(
        "in_path", "status", *values
    )


def _is_malformed() -> Column:
    return (
        ~_is_single_json_object(F.col("text")).eqNullSafe(True)
        | F.col("export._mistyped").isNotNull()
    )


def parse_exports(texts: DataFrame) -> DataFrame:
    """Parse JSON exports into ``(in_path, status, dataset, filename, spans)``.

    Invalid input never fails the job. ``status`` is ``malformed`` unless the text is a single JSON
    object matching the schema, ``incomplete`` if any of the three fields is missing or null, and
    ``ok`` otherwise.
    """
    fields = ("dataset", "filename", "spans")
    status = (
        F.when(_is_malformed() | F.exists("export.spans", F.isnull), "malformed")
        .when(
            F.greatest(*(F.isnull(f"export.{name}") for name in fields)), "incomplete"
        )
        .otherwise("ok")
    )
    return _with_status(
        with_costly_column(texts, "export", _parse_json(SPAN_EXPORT_SCHEMA)),
        status,
        *fields,
    )


def _detect_export_format() -> Column:
    """Detect the format from object and array fields, as unrelated fields may share their names."""

    def field_starts_with(field: str, bracket: str) -> Column:
        return (
            F.get_json_object("text", f"$.{field}").startswith(bracket).eqNullSafe(True)
        )

    has_annotations = field_starts_with("annotations", "[")
    has_spans = field_starts_with("spans", "[")
    return (
        F.when(has_spans & ~has_annotations, "spans")
        .when(field_starts_with("item", "{"), "newer")
        .when(field_starts_with("image", "{"), "older")
        .when(has_spans, "spans")
        .when(has_annotations, "older")
    )


def _extract_annotation_spans(annotations_col: str, ranges_field: str) -> Column:
    def to_spans(annotation: Column) -> Column:
        return F.transform(
            F.coalesce(annotation[ranges_field], F.array()),
            lambda bounds: F.struct(
                annotation["name"].alias("label"),
                F.get(bounds, 0).alias("span_start"),
                F.get(bounds, 1).alias("span_end"),
            ),
        )

    return F.coalesce(F.flatten(F.transform(annotations_col, to_spans)), F.array())


def parse_tool_exports(texts: DataFrame) -> DataFrame:
    """Parse all three formats like ``parse_exports``, with ``frame_count`` and looser validation.

    Only the fields of the detected format are read. An export is ``ok`` even if its dataset, video
    or annotations are missing. An export in an unrecognized format is ``incomplete``.
    """
    fields = ("dataset", "filename", "spans", "frame_count", "_mistyped")
    formats = {
        "spans": (
            SPAN_EXPORT_SCHEMA,
            "dataset",
            "filename",
            F.col("spans.spans"),
            F.lit(None),
        ),
        "older": (
            OLDER_EXPORT_SCHEMA,
            "dataset",
            "image.filename",
            _extract_annotation_spans("older.annotations", "segments"),
            F.col("older.image.frame_count"),
        ),
        "newer": (
            NEWER_EXPORT_SCHEMA,
            "item.source_info.dataset.name",
            "item.name",
            _extract_annotation_spans("newer.annotations", "ranges"),
            F.get("newer.item.slots.frame_count", 0),
        ),
    }
    parsed = with_costly_column(texts, "layout", _detect_export_format())
    export_structs = []
    for name, (schema, dataset, video, spans, frame_count) in formats.items():
        matches_format = F.col("layout") == name
        parsed = with_costly_column(
            parsed, name, F.when(matches_format, _parse_json(schema))
        )
        dataset, video, corrupt_record = (
            F.col(f"{name}.{field}") for field in (dataset, video, "_mistyped")
        )
        values = zip(fields, (dataset, video, spans, frame_count, corrupt_record))
        export_structs.append(
            F.when(
                matches_format, F.struct(*(value.alias(key) for key, value in values))
            )
        )
    is_unknown_format = F.col("layout").isNull()
    status = (
        F.when(_is_malformed(), "malformed")
        .when(is_unknown_format, "incomplete")
        .otherwise("ok")
    )
    return _with_status(
        parsed.withColumn("export", F.coalesce(*export_structs)), status, *fields[:-1]
    )


def read_tool_exports(
    spark: SparkSession,
    root: Roots,
    clip_ids: DataFrame | None = None,
    hidden: bool = False,
) -> DataFrame:
    """Parse the JSON files under ``root`` with ``parse_tool_exports`` and materialize the result.

    If ``clip_ids`` is given, only files whose names match one of its ``clip_id`` values are opened.
    """
    files = list_files(spark, root, hidden=hidden).filter(paths.has_extension("json"))
    if clip_ids is not None:
        with_clip_id = files.withColumn(
            "clip_id", names.clip_id(paths.file_stem("in_path"))
        )
        files = filter_by_keys(with_clip_id, clip_ids, ["clip_id"])
    return storage.materialize(parse_tool_exports(read_texts(files)))


def read_annotation_frames(
    spark: SparkSession,
    root: Roots,
    clip_ids: DataFrame | None = None,
    hidden: bool = False,
    as_spans: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled frames and the invalid files from ``read_tool_exports``.

    Frames have ``in_path``, ``dataset``, ``filename``, ``label`` and ``frame``; invalid files have
    ``in_path`` and ``status``. With ``as_spans``, return spans for ``explode_to_frames`` to expand.
    """
    docs = read_tool_exports(spark, root, clip_ids, hidden)
    invalid_files = docs.filter(F.col("status") != "ok").select("in_path", "status")
    spans = export_spans(docs.drop("status", "frame_count")).filter(
        F.col("label").isNotNull()
    )
    return spans if as_spans else explode_to_frames(spans), invalid_files
