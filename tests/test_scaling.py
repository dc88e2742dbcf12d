"""Test query plan scalability, including data skew where one key holds a third of all rows."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from epochlab.jobs import JOBS
from epochlab.operators import groups, sampling, spans, telemetry
from epochlab.sinks.annotation_store import AnnotationStore
from tests.support import at, get_executed_plan, rows_of, make_df

NUM_ROWS = 1_800_000
NUM_PARTITIONS = 16


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts = (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    sizes = [row["count"] for row in partition_counts]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_frames(spark, configure) -> DataFrame:
    """Generate skewed frames, a third of them in one file, and disable auto broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", str(NUM_PARTITIONS))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        f"concat('t', if(id < {NUM_ROWS // 3}, 0, id div 600), '_0') AS file",
        f"if(id < {NUM_ROWS // 3}, id, id % 600) AS frame",
        "if(id % 100 < 70, 'road', 'left') AS label",
        "double(id) AS ts_micro",
    )


def test_replicate_rows_balances_high_fanout_across_partitions(spark):
    high_fanout = spark.range(400, numPartitions=1).withColumn("copies", F.lit(26**3))
    assert max_partition_share(
        groups.replicate_rows(high_fanout)
    ) < 1.5 / groups.get_target_parallelism(high_fanout)


def test_join_epoch_frames_balances_skewed_trip_across_partitions(hot_frames):
    epochs = hot_frames.filter("frame % 300 = 0").selectExpr(
        "file", "frame AS start_frame"
    )
    assert (
        max_partition_share(telemetry.join_epoch_frames(hot_frames, epochs, on="file"))
        < 1.5 / NUM_PARTITIONS
    )


def test_group_aggregate_join_splits_skewed_partition(hot_frames, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    with_counts = groups.with_group_aggregates(
        hot_frames, ["file"], n=F.count("*")
    ).filter("ts_micro + n > 0")
    assert max_partition_share(with_counts) < 1.5 / NUM_PARTITIONS


def test_sample_per_group_applies_limit_before_shuffle(hot_frames):
    sampled = sampling.sample_per_group(hot_frames, "file", "frame")
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(sampled))


def test_stored_frames_are_aggregated_before_shuffle_and_read_without_sort(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = AnnotationStore(spark, str(tmp_path))
    for minute, num_frames in enumerate([900, 600]):
        export = f"/exports/{minute}/1_0.json", "glance", "1_0.mp4", at(minute)
        store.load(make_df("annotation_docs", [(*export, [("road", 0, num_frames)])]))
    assert rows_of(store.inventory(), "versions", "frames") == {(2, 600): 1}
    stages = get_executed_plan(store.inventory()).split("Exchange")
    scan_stages = [stage for stage in stages if re.search(r"FileScan .*_marker", stage)]
    assert scan_stages and all("HashAggregate" in stage for stage in scan_stages)
    assert "Sort" not in get_executed_plan(store.frames.read())


@pytest.mark.parametrize(
    "job, expected",
    [
        ("plan_renames", "StringStartsWith(in_path,/review/annotation/)"),
        ("screen_coded_epochs", "PushedFilters: [In(label"),
        ("screen_coded_epochs", "ReadSchema: struct<file:string,label:string>"),
        (
            "telemetry_clock_audit",
            "struct<trip_label_share:string,line_no:bigint,ts_micro:double>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_study, configure, job, expected
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert expected in get_executed_plan(JOBS[job](spark, tiny_study))


@pytest.fixture
def written_plans(configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    original_init = DataFrameWriter.__init__

    def init_with_plan_capture(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_capture)
    return plans


@pytest.fixture
def plans_of(spark, tiny_study, written_plans):
    """Return a function that runs a job and concatenates the plans of its result and writes."""
    return lambda job: "\n".join(
        [get_executed_plan(JOBS[job](spark, tiny_study)), *written_plans]
    )


@pytest.mark.parametrize(
    "job, table",
    [
        ("approx_signal_quantiles", "telemetry"),
        ("agreement_summary", "telemetry_clips"),
    ],
)
def test_large_table_is_scanned_once_without_coalesce(plans_of, job, table):
    plans = plans_of(job)
    assert plans.count(f"/{table}.parquet") == 1 and "Coalesce " not in plans


def test_per_second_aggregation_runs_once_per_telemetry_batch(plans_of):
    assert plans_of("stream_telemetry_health").count("partial_collect_set") == 3


@pytest.mark.parametrize("job", ["parse_epoch_ids", "export_span_audit"])
def test_row_wise_jobs_do_not_shuffle(spark, tiny_study, job):
    assert "Exchange" not in get_executed_plan(JOBS[job](spark, tiny_study))
