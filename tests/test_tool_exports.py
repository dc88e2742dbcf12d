"""Tests for parsing annotation tool exports into frame labels. The inline exports are synthetic."""

import json
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from epochlab.plans.ingest import ingest_native_tool_exports
from tests.support import at, connect_duckdb, rows_of, write_study


def reference_parse_export(text: str) -> dict | None:
    """Return an export's dataset, video filename, length and labelled spans, or None if invalid."""
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    annotations = [ann for ann in doc.get("annotations") or [] if ann]
    if "item" in doc:
        item, ranges_key = doc["item"], "ranges"
        dataset = ((item.get("source_info") or {}).get("dataset") or {}).get("name")
        video = {"filename": item.get("name"), **(item["slots"] or [{}])[0]}
    else:
        dataset, video, ranges_key = (
            doc.get("dataset"),
            doc.get("image", doc),
            "segments",
        )
    spans = [
        (ann.get("name"), *bounds)
        for ann in annotations
        for bounds in ann.get(ranges_key) or []
        if bounds
    ]
    if video is doc:
        if "spans" not in doc:
            return None
        spans = [
            (span["label"], span["span_start"], span["span_end"])
            for span in doc["spans"]
        ]
    if not all(isinstance(bound, int | None) for span in spans for bound in span[1:]):
        return None
    spans = [span for span in spans if None not in span[1:] and span[1] < span[2]]
    frame_count = video.get("frame_count")
    return {
        "dataset": dataset,
        "filename": video.get("filename"),
        "length": max(
            [600 if frame_count is None else frame_count, *(span[2] for span in spans)]
        ),
        "spans": [
            dict(zip(("label", "span_start", "span_end"), span))
            for span in spans
            if span[0] is not None
        ],
    }


def read_expected_exports(
    data_dir: str, table: str, folder: str
) -> dict[str, dict | None]:
    return {
        row["in_path"]: reference_parse_export(row["raw_text"])
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        if row["in_path"].startswith(folder) and row["in_path"].endswith(".json")
    }


def test_every_export_is_fully_ingested_or_quarantined(spark, small_study, tmp_path):
    docs = read_expected_exports(small_study, "tool_exports", "/")
    docs |= read_expected_exports(small_study, "inbox_files", "/inbox/exports/")
    expected = Counter()
    for path, doc in ((path, doc) for path, doc in docs.items() if doc):
        start_match = re.search(r"\d_b?(\d+)(_[A-Za-z]+)?\.json$", path)
        labelled = [
            (offset, span["label"])
            for span in doc["spans"]
            for offset in range(span["span_start"], span["span_end"])
        ]
        gaps = [
            (offset, None)
            for offset in set(range(doc["length"])) - dict(labelled).keys()
        ]
        start, video = int(start_match[1]) if start_match else 0, (
            path,
            doc["dataset"],
            doc["filename"],
        )
        expected.update(
            (*video, start + offset, label, label is not None)
            for offset, label in labelled + gaps
        )
    actual = ingest_native_tool_exports(spark, small_study, str(tmp_path)).toArrow()
    assert Counter(zip(*actual.to_pydict().values())) == expected
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows_of(quarantine, "in_path") == {
        (path,): 1 for path in docs if not docs[path]
    }


def test_tolerates_extra_fields_and_missing_dataset_and_finds_gaps_past_default_length(
    spark, tmp_path
):
    spans = [{"label": "road", "span_start": n, "span_end": n + 700} for n in (0, 702)]
    docs = {
        "stray": {
            "dataset": "d",
            "filename": "f",
            "spans": spans,
            "image": "x.png",
            "annotations": 3,
        },
        "unnamed": {
            "item": {"slots": [{"frame_count": 1}]},
            "dataset": 7,
            "spans": "none",
        },
        "zero": {"image": {"frame_count": 0}},
    }
    files = [
        (f"/tool/{name}.json", at(0), json.dumps(doc)) for name, doc in docs.items()
    ]
    out_dir = tmp_path / "out"
    frames = ingest_native_tool_exports(
        spark, write_study(tmp_path, tool_exports=files), str(out_dir)
    )
    gaps = rows_of(frames.filter("NOT labelled"), "dataset", "frame")
    assert (
        gaps == Counter([("d", 700), ("d", 701), (None, 0)]) and frames.count() == 1403
    )
    quarantine = spark.read.parquet(str(out_dir / "quarantine"))
    assert rows_of(quarantine) == {("/tool/zero.json", "no_frames"): 1}
