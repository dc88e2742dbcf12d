"""Tests for the file readers. All file contents, including malformed ones, are synthetic."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq

from epochlab.operators.annotations import complete_frames
from epochlab.plans import ingest
from epochlab.sinks.tables import GroupedTable
from epochlab.sources import exports
from tests.support import LABELS_SCHEMA, at, rows_of, make_df, write_study


def write_test_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def write_inbox_study(folder, files, minute=0):
    uploads = [(f"/inbox/{name}", at(minute), text) for name, text in files.items()]
    return write_study(folder, inbox_files=uploads)


def test_all_export_layouts_produce_identical_frames(spark, tmp_path):
    spans = [
        {"label": "road", "span_start": start, "span_end": end}
        for start, end in ((0, 2), (3, 4))
    ]
    item = {
        "name": "v.mp4",
        "source_info": {"dataset": {"name": "d"}},
        "slots": [{"frame_count": 5}],
    }
    layouts = {
        "1_b10.json": {"dataset": "d", "filename": "v.mp4", "spans": spans},
        "2_10.json": {
            "dataset": "d",
            "image": {"filename": "v.mp4", "frame_count": 5},
            "annotations": [
                {"name": "road", "segments": [[0, 2], [3, 4]]},
                {"name": "unused"},
            ],
        },
        "3_10.json": {
            "item": item,
            "annotations": [{"name": "road", "ranges": [[0, 2], [3, 4]]}],
        },
    }
    root = write_test_files(
        tmp_path,
        {name: json.dumps(doc) for name, doc in layouts.items()} | {"4_10.json": "{"},
    )
    frames, unreadable = exports.read_annotation_frames(spark, root)
    assert rows_of(frames, "dataset", "filename", "frame", "label") == {
        ("d", "v.mp4", frame, "road"): 3 for frame in (10, 11, 13)
    }
    assert rows_of(unreadable) == {(f"{root}/4_10.json", "malformed"): 1}
    selected_clips = make_df("clip_id string", [("1_10",)])
    assert exports.read_annotation_frames(spark, root, selected_clips)[0].count() == 3

    exports_with_frame_count = exports.read_tool_exports(spark, root).dropna(
        subset="frame_count"
    )
    gaps = complete_frames(exports_with_frame_count).filter("NOT labelled")
    assert rows_of(gaps, "frame", "label") == {(12, None): 2, (14, None): 2}


def test_only_newer_upload_overwrites_entire_epoch(spark, tmp_path):
    uploads_by_minute = {
        5: {
            "labels/a_glance.csv": "f,l\n1,x\n2,x",
            "labels/b.csv": "f,l\n?,x",
            "labels/c.csv": "f,l\n1,x",
        },
        9: {"labels/a.csv": "f,l\n3,y", "labels/again/c.csv": "f,l"},
        7: {"labels/late/a.csv": "f,l\n4,z", "labels/late/c.csv": "f,l\n4,z"},
    }
    out_dir = tmp_path / "out"
    for minute, files in uploads_by_minute.items():
        labels = ingest.ingest_label_csv(
            spark,
            write_inbox_study(tmp_path / str(minute), files, minute),
            str(out_dir),
        )
    assert rows_of(labels, "file", "frame", "label") == Counter(
        [("a", 3, "y"), ("b", None, "x")]
    )
    report = GroupedTable(
        spark, str(out_dir / "frameless_lines"), LABELS_SCHEMA, ["file"]
    ).read()
    assert rows_of(report) == {("b", None, "x"): 1}
