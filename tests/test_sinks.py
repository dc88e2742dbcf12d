import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epochlab import storage
from epochlab.operators.spans import explode_to_frames
from epochlab.sinks import text_files
from epochlab.sinks.frame_tables import write_frame_table
from epochlab.sinks.tables import AppendOnlyTable, GroupedTable, KeyedTable
from epochlab.sinks.text_files import write_sorted_lines
from tests.support import rows_of, count_parquet_rows, make_df

COUNTS_SCHEMA = "key bigint, n bigint"
SPANS_SCHEMA = "file string, first_frame bigint, last_frame bigint, label string"


def read_csv(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_failed_task_leaves_no_partial_file_and_can_be_retried(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    lines = spark.range(90_000, numPartitions=1).selectExpr(
        "id", "string(id div 30000) AS name", "concat(id, ';') AS text"
    )
    with pytest.raises(Exception, match="lost"):
        failing_lines = lines.filter("if(id = 80000, raise_error('lost'), true)")
        write_sorted_lines(failing_lines, str(tmp_path))

    def count_records_per_file():
        return {
            path.name: path.read_text().count(";") for path in tmp_path.glob("[0-9]")
        }

    assert count_records_per_file().items() <= {"0": 30_000, "1": 30_000}.items()
    write_sorted_lines(lines, str(tmp_path))
    assert count_records_per_file() == dict.fromkeys("012", 30_000)


def test_stale_part_from_failed_attempt_does_not_overwrite_merged_file(tmp_path):
    (tmp_path / "e.csv").write_text("header\nfirst\nsecond\n")
    (tmp_path / ".draft-2").write_text("header\nsecond\n")
    retry_batch = pa.record_batch({"name": ["e.csv"], "drafts": [["/.draft-2"]]})
    text_files._merge_staged_parts(tmp_path.as_uri(), b"header\n", False, [retry_batch])
    assert [path.read_text() for path in tmp_path.iterdir()] == [
        "header\nfirst\nsecond\n"
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, 0, 1, None)],
        [
            ("a", -70, 130, "mirrór →"),
            ("a", 5, 5, ""),
            ("a", 5, 5, ""),
            ("b", None, None, "x"),
        ],
        [("a", 2**63 - 3, 2**63 - 1, "x"), (None, -(2**63), 1 - 2**63, None)],
    ],
)
def test_frame_table_matches_exploded_spans(spark, tmp_path, rows):
    spans = make_df(SPANS_SCHEMA, rows)
    path = str(tmp_path / "all frames")
    write_frame_table(spans, path)
    actual = spark.read.parquet(path)
    expected = explode_to_frames(spans)
    assert actual.dtypes == expected.dtypes and rows_of(actual) == rows_of(expected)
    assert pq.read_table(path).schema.types == [pa.string(), pa.string(), pa.int64()]
    with pytest.raises(FileExistsError):
        write_frame_table(spans, path)


def test_large_span_is_written_in_parallel_with_bounded_row_groups(spark, tmp_path):
    write_frame_table(
        make_df(SPANS_SCHEMA, [("a", 1, 8_000_000, "x")]), str(tmp_path / "frames")
    )
    parts = [pq.read_metadata(path) for path in tmp_path.glob("frames/part-*")]
    row_group_sizes = [
        part.row_group(n).num_rows for part in parts for n in range(part.num_row_groups)
    ]
    assert sum(row_group_sizes) == 8_000_000 and max(row_group_sizes) <= 128_000
    assert (
        max(part.num_rows for part in parts)
        < 12e6 / spark.sparkContext.defaultParallelism
    )
    total = spark.read.parquet(str(tmp_path / "frames")).agg(F.sum("frame"))
    assert total.first()[0] == 4_000_000 * 8_000_001


def test_failed_frame_table_write_leaves_no_visible_part_files(spark, tmp_path):
    spans = spark.range(9).selectExpr("id AS first_frame", "id AS last_frame")
    failing_spans = spans.withColumn(
        "label", F.expr("if(first_frame = 8, raise_error('lost'), 'x')")
    )
    with pytest.raises(Exception, match="lost"):
        write_frame_table(failing_spans, str(tmp_path / "frames"))
    assert not list(tmp_path.glob("frames/[!.]*"))


def test_merge_after_commits_only_on_callback_success_and_compacts(spark, tmp_path):
    counts = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    snapshots = []
    changes = make_df(COUNTS_SCHEMA, [(None, 1)])

    def snapshot_and_fail(staged_changes):
        snapshots.append((rows_of(staged_changes), rows_of(counts.read())))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        counts.merge_after(snapshot_and_fail, changes, 0)
    for batch_id in range(8):
        counts.merge_after(lambda _: None, changes, batch_id)
    counts.merge_after(snapshot_and_fail, changes, 7)
    assert snapshots == [({(None, 1): 1}, {})]
    assert rows_of(counts.read()) == {(None, 8): 1}
    assert len({Path(name).parent for name in counts.read().inputFiles()}) == 1


def test_small_batches_are_merged_and_compacted_without_rewriting_base_files(
    spark, tmp_path
):
    initial_table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    initial_table.merge(
        spark.range(100_000).selectExpr("id AS key", "1L AS n"), batch_id=0
    )
    base_files = set(initial_table.read().inputFiles())

    counts = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    for batch_id in (1, *range(1, 11)):
        counts.merge(make_df(COUNTS_SCHEMA, [(7, 2), (7, 3)]), batch_id)
    assert count_parquet_rows(tmp_path) <= 100_000 + 2 * 10
    assert base_files <= set(counts.read().inputFiles())

    superseded = counts.superseded_folders()
    initial_table.clear_superseded()
    assert counts.superseded_folders() == superseded != []
    counts.clear_superseded()
    assert counts.superseded_folders() == [] and len(list(tmp_path.glob("data-*"))) < 8
    assert rows_of(initial_table.read(), "n") == {(1,): 99_999, (51,): 1}
    assert rows_of(counts.read(make_df("key bigint", [(7,), (7,), (-1,)]))) == {
        (7, 51): 1
    }


def test_replace_overwrites_entire_group_without_rewriting_other_groups(
    spark, tmp_path
):
    table = GroupedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    rows = spark.range(90_000).selectExpr("id % 3 AS key", "id AS n")
    table.replace(rows, rows)
    table.replace(make_df(COUNTS_SCHEMA, [(2,)]), make_df(COUNTS_SCHEMA, []))
    for n in range(9):
        table.replace(
            make_df(COUNTS_SCHEMA, [(1,)]), make_df(COUNTS_SCHEMA, [(1, n), (1, n)])
        )
    assert table.superseded_folders() and count_parquet_rows(tmp_path) < 90_000 + 50
    assert rows_of(table.read().filter("key > 0")) == {(1, 8): 2}
    assert table.read().count() == 30_002


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    counts = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    counts.merge(make_df(COUNTS_SCHEMA, [(1, 1)]), batch_id=0)

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.Journal, "put", fail_commit)
        counts.merge(make_df(COUNTS_SCHEMA, [(1, 1)]), batch_id=1)
    assert rows_of(counts.read()) == {(1, 1): 1}
    counts.merge(make_df(COUNTS_SCHEMA, [(1, 1)]), batch_id=1)
    assert rows_of(counts.read()) == {(1, 2): 1}


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(make_df(COUNTS_SCHEMA, [(batch_id, 1)]), batch_id)
    assert rows_of(table.read()) == {(0, 1): 1, (1, 1): 1}


def test_journal_record_cannot_be_overwritten(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path))
    journal.put("stage", {"rows": 1})
    with pytest.raises(FileExistsError):
        journal.put("stage", {"rows": 2})
    assert (journal.names(), journal.get("stage")) == (["stage"], {"rows": 1})


def test_default_output_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.resolve_output_folder(session, None, "job").startswith(
        "hdfs:///shared/epochlab/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.resolve_output_folder(make_cluster_session({}), None, "job")
