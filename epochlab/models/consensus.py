"""Infer consensus labels from raters with unknown error rates (Dawid and Skene, 1979).

Frames with the same votes get the same label. Spark counts the frames per vote pattern (at most 342
patterns for three raters and six labels), and the EM iterations use only those counts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.operators.labels import build_label_spans
from epochlab.operators.spans import span_length, explode_to_frames

CLASSES = tuple(sorted(study.GLANCE_LABELS))

# Probabilities this close to the maximum count as ties, so summation order cannot affect the label.
_TIE_TOLERANCE = 1e-12


def _class_probabilities(
    votes: np.ndarray, frame_counts: np.ndarray, num_iterations: int
) -> np.ndarray:
    """Estimate class posteriors with smoothed EM; ``votes`` is one-hot per pattern and rater."""
    posterior = votes.sum(axis=1) / votes.sum(axis=(1, 2))[:, None]
    for _ in range(num_iterations):
        expected_counts = posterior * frame_counts[:, None]
        confusion_counts = np.einsum("pc,prv->rcv", expected_counts, votes)
        confusion_rates = (1 + confusion_counts) / (
            len(CLASSES) + confusion_counts.sum(axis=2, keepdims=True)
        )
        posterior = expected_counts.sum(axis=0) * np.exp(
            np.einsum("prv,rcv->pc", votes, np.log(confusion_rates))
        )
        posterior /= posterior.sum(axis=1, keepdims=True)
    return posterior


def _encode_vote_pattern(rater_cols: Sequence[str]) -> Column:
    """Encode the votes as an integer with one digit per rater, where 0 means no vote."""
    digits = [
        F.coalesce(F.array_position(F.lit(list(CLASSES)), F.col(name)), F.lit(0))
        for name in rater_cols
    ]
    return sum(
        digit * (len(CLASSES) + 1) ** index for index, digit in enumerate(digits)
    ).cast("int")


def infer_consensus_labels(
    label_sets: Sequence[DataFrame], num_iterations: int = 10
) -> DataFrame:
    """Return ``(file, frame, votes, label, confidence)`` for each frame with a glance label."""
    labels_by_rater = {
        f"rater_{index}": labels.filter(F.col("label").isin(*CLASSES))
        for index, labels in enumerate(label_sets)
    }
    spans = storage.materialize(
        build_label_spans(**labels_by_rater)
        .withColumn("pattern", _encode_vote_pattern(list(labels_by_rater)))
        .drop(*labels_by_rater)
    )
    pattern_counts = sorted(
        spans.groupBy("pattern").agg(F.sum(span_length())).collect()
    )
    patterns, frame_counts = np.array(pattern_counts, dtype=np.int64).reshape(-1, 2).T

    base = len(CLASSES) + 1
    digits = patterns[:, None] // base ** np.arange(len(labels_by_rater)) % base
    posterior = _class_probabilities(
        np.eye(base)[digits][:, :, 1:], frame_counts, num_iterations
    )
    best_class = (
        posterior >= posterior.max(axis=1, keepdims=True) - _TIE_TOLERANCE
    ).argmax(axis=1)
    columns = {
        "pattern": patterns.astype(np.int32),
        "votes": (digits > 0).sum(axis=1).astype(np.int32),
        "label": np.array(CLASSES)[best_class],
        "confidence": posterior[np.arange(len(best_class)), best_class],
    }
    consensus_lookup = spans.sparkSession.createDataFrame(pa.table(columns))
    return explode_to_frames(
        spans.join(F.broadcast(consensus_lookup), "pattern")
    ).select("file", "frame", "votes", "label", "confidence")
