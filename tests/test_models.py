"""Validate estimates and models using brute force, exact counts or held-out accuracy."""

import itertools
from collections import Counter

import numpy as np
import pytest

from epochlab import study
from epochlab.definitions import load_sql_definition
from epochlab.models import automation, bootstrap, clusters, disputes, off_road
from epochlab.operators.glances import estimate_distinct_counts_by_label
from epochlab.operators.labels import build_label_spans
from epochlab.operators.telemetry import number_clip_frames
from epochlab.plans import agreement, driving
from epochlab.sources.tables import read_table
from tests.support import LABELS_SCHEMA, connect_duckdb, rows_of, make_df


def query(data_dir, sql, *definition_names):
    return (
        connect_duckdb(data_dir)
        .sql(
            sql.format(*(f"({load_sql_definition(name)})" for name in definition_names))
        )
        .fetchall()
    )


def test_distinct_count_estimates_ignore_row_order_and_duplicates(spark, large_study):
    labels = read_table(spark, large_study, "coded_labels")
    baseline = estimate_distinct_counts_by_label(labels).drop("n_rows")
    assert rows_of(
        estimate_distinct_counts_by_label(labels.union(labels).repartition(7)).drop(
            "n_rows"
        )
    ) == rows_of(baseline)


def test_bootstrap_interval_matches_exhaustive_resampling():
    epochs = [(600, 590), (600, 590), (600, 300), (12, 0), (450, 440), (600, 555)]
    resamples = np.array(list(itertools.product(epochs, repeat=len(epochs)))).sum(
        axis=1
    )
    low, high = np.percentile(resamples[:, 1] / resamples[:, 0], [2.5, 97.5])
    df = make_df("frames bigint, agreeing bigint", epochs)
    (actual,) = bootstrap.bootstrap_agreement_interval(df).collect()
    assert actual[:3] == (6, 2862, 2475 / 2862)
    assert actual[3:] == pytest.approx((low, high), abs=0.05 * (high - low))
    assert bootstrap.bootstrap_agreement_interval(df.repartition(5)).collect() == [
        actual
    ]


def test_bootstrap_interval_has_zero_width_for_single_epoch():
    actual = bootstrap.bootstrap_agreement_interval(
        make_df("frames bigint, agreeing bigint", [(4, 3)])
    )
    assert set(rows_of(actual)) == {(1, 4, 0.75, 0.75, 0.75)}


def collect_clusters(points):
    profiles = make_df("profile array<double>", [(list(point),) for point in points])
    assignments, centroids = clusters.cluster_profiles(profiles)
    return assignments.collect(), centroids.collect()


def test_clustering_cost_is_near_optimal():
    points = np.random.default_rng(5).dirichlet(np.ones(6), 8)

    def compute_cost(cluster_ids):
        groups = (
            points[np.array(cluster_ids) == cluster_id]
            for cluster_id in set(cluster_ids)
        )
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    optimal_cost = min(
        compute_cost((0, *other_ids))
        for other_ids in itertools.product(range(4), repeat=7)
    )
    assignments, _ = collect_clusters(points)
    assert sum(row.distance**2 for row in assignments) <= 1.3 * optimal_cost


def test_finds_small_outlier_cluster_among_many_distinct_profiles():
    rng = np.random.default_rng(7)
    true_clusters = [
        rng.dirichlet(1 + 9000 * np.eye(6)[n], size)
        for n, size in enumerate([4000] * 3 + [1])
    ]
    optimal_cost = sum(
        ((points - points.mean(axis=0)) ** 2).sum() for points in true_clusters
    )
    assignments, centroids = collect_clusters(np.vstack(true_clusters))
    assert sum(row.distance**2 for row in assignments) <= 1.3 * optimal_cost
    centroid_vectors = np.array([row[2:] for row in centroids])
    nearest_ids = [
        np.linalg.norm(row.profile - centroid_vectors, axis=1).argmin()
        for row in assignments
    ]
    assert (
        np.mean(np.equal(nearest_ids, [row.cluster_id for row in assignments])) >= 0.98
    )


def test_identical_profiles_share_a_cluster():
    assignments, centroids = collect_clusters([np.eye(6)[0]] * 5 + [np.eye(6)[1]] * 2)
    assert sorted(Counter(row.cluster_id for row in assignments).values()) == [2, 5]
    assert {(row.epochs, row.road, row.left) for row in centroids} == {
        (5, 1.0, 0.0),
        (2, 0.0, 1.0),
    }


@pytest.mark.parametrize(
    "outcomes",
    [
        pytest.param({"L0": "RARA", "L1": "ARAR"}, id="a level is absent"),
        pytest.param(
            {"L0": "RARA", "L1": "ARAR", "L2": "RRRR"}, id="a level has one outcome"
        ),
        pytest.param(
            {"L0": "RRAA", "L1": "RAAA", "L2": "RRRA"},
            id="speed separates the outcomes",
        ),
    ],
)
def test_odds_ratios_are_null_without_finite_estimates(outcomes):
    labels, telemetry_rows = [], []
    for level, glances in outcomes.items():
        for frame, glance in enumerate(glances):
            labels.append((f"{level}_0", frame, "road" if glance == "R" else "left"))
            telemetry_rows.append(
                (f"{level}_0", frame + 1, 0.0, 10.0 * frame, 0.0, level)
            )
    spans = build_label_spans(label=make_df(LABELS_SCHEMA, labels))
    odds_ratios = off_road.fit_odds_ratios(
        spans, number_clip_frames(make_df("telemetry_clips", telemetry_rows))
    )
    assert set(rows_of(odds_ratios)) == {
        (term, None, len(telemetry_rows)) for term in off_road.TERMS
    }


def test_dispute_risk_ranks_held_out_frames(spark, large_study, tmp_path):
    scored = (
        agreement.predict_disputed_frames(spark, large_study, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    ((num_frames, num_disputed),) = query(
        large_study,
        "SELECT count(*), count_if(old_label <> new_label) FROM {}",
        "paired_frames",
    )
    assert (len(scored), scored.disputed.sum()) == (num_frames, num_disputed)
    assert (
        scored.groupby("file").fold.nunique().max() == 1 and scored.fold.nunique() == 2
    )
    auc = (scored.risk.rank()[scored.disputed].mean() - (num_disputed + 1) / 2) / (
        num_frames - num_disputed
    )
    assert auc >= 0.72
    assert set(rows_of(spark.read.parquet(str(tmp_path / "evaluation")), "frames")) == {
        (num_frames,)
    }
    assert spark.read.parquet(
        str(tmp_path / "evaluation")
    ).first().held_out_auc == pytest.approx(auc)

    unseen_labels = make_df(
        LABELS_SCHEMA,
        [("e", frame, "road" if frame < 200 else "down") for frame in range(240)],
    )
    risk_scores = disputes.score_dispute_risk(str(tmp_path / "model"), unseen_labels)
    risk_by_frame = dict(risk_scores.select("frame", "risk").collect())
    assert len(risk_by_frame) == 240 and risk_by_frame[200] > 2 * risk_by_frame[100]


def test_automation_level_accuracy_exceeds_majority_baseline(
    spark, large_study, tmp_path
):
    scored = driving.infer_automation_level(spark, large_study, str(tmp_path))
    counts = (
        scored.groupBy("trip_label_share", "fold", "coded_level", "predicted_level")
        .count()
        .toPandas()
    )
    assert counts["count"].sum() == read_table(spark, large_study, "telemetry").count()
    assert set(counts.predicted_level) == set(study.AUTOMATION_LEVELS)
    assert (
        counts.groupby("trip_label_share").fold.nunique().max() == 1
        and counts.fold.nunique() == 2
    )

    labelled = counts.dropna()
    num_frames = labelled["count"].sum()
    accuracy = (
        labelled["count"][labelled.coded_level == labelled.predicted_level].sum()
        / num_frames
    )
    majority_baseline = (
        labelled.groupby("coded_level")["count"].sum().max() / num_frames
    )
    assert accuracy >= majority_baseline + 0.2
    report = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert tuple(report) == pytest.approx((num_frames, accuracy, majority_baseline))

    unseen_telemetry = make_df(
        "telemetry",
        [("t", 1, None, 12.0, 40.0, 0.2), ("t", 2, None, 70.0, 0.1, 0.0), ("t", 3)],
    )
    predictions = (
        automation.score_levels(str(tmp_path / "model"), unseen_telemetry)
        .orderBy("frame")
        .collect()
    )
    assert [row.predicted_level for row in predictions[:2]] == ["L0", "L2"]
    assert predictions[2].predicted_level in study.AUTOMATION_LEVELS


def test_fit_levels_returns_predictions_for_single_trip():
    scored, _ = automation.fit_levels(
        make_df("telemetry", [("t", 1, 0.0, 50.0, 0.0, 0.0, 1, 0)])
    )
    (row,) = scored.collect()
    assert row.coded_level == "L1" and row.predicted_level in study.AUTOMATION_LEVELS
