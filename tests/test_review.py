import csv
from collections import Counter
from itertools import product

import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from epochlab.operators import spans
from epochlab.operators.groups import replicate_rows
from epochlab.operators.telemetry import number_clip_frames
from epochlab.plans import review
from epochlab.sinks.tables import KeyedTable
from epochlab.sources.tables import SCHEMAS, read_table
from tests.support import at, connect_duckdb, rows_of, make_df, write_study

# (epoch, frame, old label, new label, mediation label); None means the label set has no row.
FRAMES = [
    ("101_900", 900, "road", "road", "road"),
    ("101_900", 901, "road", "left", "road"),
    ("101_900", 902, "road", "left", "left"),
    ("101_900", 903, "road", "left", "down"),
    ("101_900", 904, "road", "left", "left"),
    ("102_30", 30, "road", "road", "road"),
    ("102_30", 31, "road", None, "road"),
    ("103_60", 60, "road", "road", "road"),
    ("103_60", 59, "left", "road", "left"),
    ("104_0", 0, "left", "road", "left"),
]
CLIP_LINES = {"101_900": 5, "102_30": 2, "103_60": 1}
VERDICTS = {901: "road", 902: "left", 903: "down", 904: None, 59: "road"}


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    label_sets = {
        f"labels_{name}": [
            (f"{row[0]}_glance", row[1], row[label_index])
            for row in FRAMES
            if row[label_index]
        ]
        for label_index, name in enumerate(("old", "new", "mediation"), start=2)
    }
    return write_study(
        tmp_path_factory.mktemp("example"),
        telemetry_clips=[
            (file, line + 1, 1.0)
            for file in CLIP_LINES
            for line in range(CLIP_LINES[file])
        ],
        decisions=[
            (*row[:4], VERDICTS[row[1]], at(1)) for row in FRAMES if row[1] in VERDICTS
        ],
        **label_sets,
    )


def read_csv_parts(directory):
    parts = sorted(directory.glob("*.csv"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_status_is_null_when_frame_cannot_be_compared(spark, worked_example, tmp_path):
    assert set(
        rows_of(review.compare_annotation_passes(spark, worked_example, str(tmp_path)))
    ) == {
        ("101_900", 5, False, True),
        ("102_30", 2, True, None),
        ("103_60", 2, True, True),
    }
    assert spark.read.parquet(str(tmp_path / "aligned")).count() == 9


def test_exported_queue_is_sorted_and_never_overwritten(
    spark, worked_example, tmp_path
):
    review.export_disagreement_queue(spark, worked_example, str(tmp_path))
    assert [
        (row["frame"], row["media_time"]) for row in read_csv_parts(tmp_path / "queue")
    ] == [
        ("901", "00:00:00.066"),
        ("902", "00:00:00.100"),
        ("903", "00:00:00.133"),
        ("904", "00:00:00.166"),
        ("59", "00:00:00.066"),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        review.export_disagreement_queue(spark, worked_example, str(tmp_path))


def test_writes_final_labels_and_agreement_statistics(spark, worked_example, tmp_path):
    review.mediate_final_labels(spark, worked_example, str(tmp_path))
    csv_text = (tmp_path / "csv" / "101_900_glance.csv").read_text()
    assert csv_text == "frame,label\n900,road\n901,road\n902,left\n903,down\n904,road\n"
    (statistics,) = read_csv_parts(tmp_path / "agreement")
    assert list(statistics.values()) == ["9", "NA", "NA", "6", "66.67", "7", "77.78"]


label_rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([63, 64, 65, None]), st.sampled_from(["road", "left", None])
    ),
    max_size=8,
)


def read_stored_decisions(spark, table_dir):
    return KeyedTable(
        spark, str(table_dir), SCHEMAS["decisions"], lambda df: df.distinct()
    ).read()


def test_late_arriving_older_decision_does_not_overwrite_newer_one(spark, tmp_path):
    withdrawn_row = ("e", 1, "a", "b", None, at(5))
    null_key_row = (None, 1, "a", "b", "a", at(0))
    first_dir = write_study(
        tmp_path / "first", decisions=[withdrawn_row, ("e", 2, "a", "b", "a", at(1))]
    )
    second_dir = write_study(
        tmp_path / "second",
        decisions=[
            ("e", 1, "a", "b", "a", at(4)),
            ("e", 2, "a", "b", "b", at(2)),
            null_key_row,
        ],
    )
    output_dir = tmp_path / "out"
    for data_dir in (first_dir, second_dir, second_dir, first_dir):
        current_decisions = review.upsert_decisions(
            spark, data_dir, str(output_dir), batches=1
        )
    assert rows_of(current_decisions, "frame", "mediated_label") == Counter(
        [(1, None), (2, "b")]
    )
    assert rows_of(
        read_stored_decisions(spark, output_dir / "quarantine"), "file", "frame"
    ) == {(None, 1): 1}


def test_decisions_for_reopened_rows_are_archived_in_superseded_table(spark, tmp_path):
    data_dir = write_study(
        tmp_path,
        labels_old=[("e", frame, "road") for frame in range(4)],
        labels_new=[
            ("e", 0, "left"),
            ("e", 1, "down"),
            ("e", 2, "road"),
            ("e", 3, "left"),
        ],
        decisions=[("e", frame, "road", "left", "left", at(0)) for frame in range(3)],
    )
    output_dir = tmp_path / "out"
    queue = review.refresh_review_queue(spark, data_dir, str(output_dir))
    assert set(rows_of(queue, "frame", "action", "new_label", "mediated_label")) == {
        (0, "kept", "left", "left"),
        (1, "reopened", "down", None),
        (2, "retired", "left", "left"),
        (3, "added", "left", None),
    }
    assert rows_of(
        review.refresh_review_queue(spark, data_dir, str(output_dir))
    ) == rows_of(queue)
    superseded = read_stored_decisions(spark, output_dir / "superseded")
    assert rows_of(superseded, "frame", "new_label", "mediated_label") == {
        (1, "left", "left"): 1
    }
