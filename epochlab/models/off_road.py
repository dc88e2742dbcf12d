"""Logistic regression of off-road glances on automation level and speed.

Newton's method finds the exact maximum likelihood estimate. Each iteration runs one aggregation
over the frame counts per level and speed, and collects a few sums for each of the three levels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.functions.signals import level_number, plausible_speed
from epochlab.operators.masks import get_cell_index

TERMS = ("intercept", "level_l1", "level_l2", "speed_10mph")

# Design matrix rows for each level at zero speed, and the unit vector for the speed term.
_LEVEL_DESIGN_MATRIX = np.array([[1.0, 0, 0, 0], [1.0, 1, 0, 0], [1.0, 0, 1, 0]])
_SPEED_DESIGN_VECTOR = np.array([0.0, 0, 0, 1])

_MAX_STEPS = 100

# Newton's method converges quadratically: the remaining error is about the step size squared.
_STEP_TOLERANCE = 1e-6


def count_outcomes(spans: DataFrame, clips: DataFrame) -> DataFrame:
    """Return ``(level, speed, frames, off_road)``, with level 0-2 and speed in units of 10 mph."""
    readings = clips.select(
        "file",
        "frame",
        get_cell_index("frame").alias("cell"),
        level_number().alias("level"),
        (plausible_speed() / 10).alias("speed"),
    ).dropna()
    return (
        readings.join(
            spans.filter(F.col("label").isin(*study.GLANCE_LABELS)), ["file", "cell"]
        )
        .filter(F.col("frame").between(F.col("first_frame"), F.col("last_frame")))
        .groupBy("level", "speed")
        .agg(
            F.count("*").alias("frames"),
            F.count_if(F.col("label") != study.ROAD_LABEL).alias("off_road"),
        )
    )


def _speed_ranges(counts: DataFrame) -> list[Row]:
    """Return each level's frame count and flags for how its on- and off-road speeds overlap."""
    off_road_speed = F.when(F.col("off_road") > 0, F.col("speed"))
    on_road_speed = F.when(F.col("off_road") < F.col("frames"), F.col("speed"))
    return (
        counts.groupBy("level")
        .agg(
            F.sum("frames").alias("frames"),
            (F.max(on_road_speed) > F.min(off_road_speed)).alias("faster_ahead"),
            (F.max(off_road_speed) > F.min(on_road_speed)).alias("faster_away"),
        )
        .collect()
    )


def _has_unique_fit(level_stats: list[Row]) -> bool:
    """Check that the outcomes are not linearly separable (Albert and Anderson, 1984).

    The model has one intercept per level and a shared slope. Every level therefore needs both
    outcomes, and for each sign of the slope at least one level must rule out separation.
    """
    return (
        len(level_stats) == len(study.AUTOMATION_LEVELS)
        and all(level.faster_ahead is not None for level in level_stats)
        and any(level.faster_ahead for level in level_stats)
        and any(level.faster_away for level in level_stats)
    )


def _evaluate_log_likelihood(
    counts: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian at ``weights``."""
    speed, frames, off_road, logit = map(
        F.col, ("speed", "frames", "off_road", "logit")
    )
    # Array literals are not inlined by codegen, so all iterations reuse the same compiled code.
    coefficients = F.get(
        F.lit(
            [
                [float(design_row @ weights), float(weights[-1])]
                for design_row in _LEVEL_DESIGN_MATRIX
            ]
        ),
        "level",
    )
    probability = 1 / (1 + F.exp(-logit))
    residual = off_road - frames * probability
    variance = frames * probability * (1 - probability)
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    terms = [off_road * logit - frames * softplus, residual, residual * speed]
    terms += [variance, variance * speed, variance * speed * speed]
    scored = counts.withColumn("logit", coefficients[0] + coefficients[1] * speed)

    log_likelihood = 0.0
    gradient = np.zeros(len(TERMS))
    neg_hessian = np.zeros((len(TERMS), len(TERMS)))
    for level, level_log_likelihood, r0, r1, v0, v1, v2 in (
        scored.groupBy("level").agg(*map(F.sum, terms)).collect()
    ):
        design = np.stack([_LEVEL_DESIGN_MATRIX[level], _SPEED_DESIGN_VECTOR])
        log_likelihood += level_log_likelihood
        gradient += np.array([r0, r1]) @ design
        neg_hessian += design.T @ np.array([[v0, v1], [v1, v2]]) @ design
    return log_likelihood, gradient, neg_hessian


def _maximize_likelihood(counts: DataFrame) -> np.ndarray:
    weights = np.zeros(len(TERMS))
    step = np.zeros(len(TERMS))
    best_log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        log_likelihood, gradient, neg_hessian = _evaluate_log_likelihood(
            counts, weights + step
        )
        if log_likelihood < best_log_likelihood and not np.isclose(
            log_likelihood, best_log_likelihood, rtol=1e-12, atol=0
        ):
            step = step / 2
            continue
        weights = weights + step
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(f"The off-road model did not converge in {_MAX_STEPS} steps")


def fit_odds_ratios(spans: DataFrame, clips: DataFrame) -> DataFrame:
    """Return ``(term, odds_ratio, frames)``; all ratios are null if no unique finite fit exists."""
    counts = storage.materialize(count_outcomes(spans, clips))
    level_stats = _speed_ranges(counts)
    odds_ratios = (
        np.exp(_maximize_likelihood(counts))
        if _has_unique_fit(level_stats)
        else [None] * len(TERMS)
    )
    columns = {
        "term": TERMS,
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
        "frames": [sum(level.frames for level in level_stats)] * len(TERMS),
    }
    return counts.sparkSession.createDataFrame(pa.table(columns))
