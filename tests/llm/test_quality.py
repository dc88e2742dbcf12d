import random
import re
from collections import Counter

import pytest

from epochlab.llm import queries
from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.quality import fit_label_model, compute_text_metrics, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
    words,
)
from tests.support import get_executed_plan, rows_of, make_df

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_are_exact_and_predictions_match_held_out_labels(spark, small_study):
    scored = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, small_study).collect()
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_METRIC_COLUMNS)
        for doc_id, row in scored.items()
    } == {
        doc["doc_id"]: expected_base_metrics(doc["text"])
        for doc in read_stored_rows(small_study)
    }
    labelled = [
        (scored[row["doc_id"]], row["quality"])
        for row in read_stored_rows(small_study, "labels")
    ]
    for label in (0, 1):
        predictions = [
            row.kept
            for row, quality in labelled
            if quality == label and not row.base_failed
        ]
        assert sum(predictions) / len(predictions) == pytest.approx(label, abs=0.02)


def test_edge_case_metrics_are_computed_without_truncation():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        "a b c\n \n \na b c\r\na b c",
        generate_text(1, 100_000),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(2, 80)),
        (None, generate_text(2, 80)),
    ]
    scored = score_quality(with_colliding_columns(make_df(SCHEMAS["documents"], rows)))
    assert rows_of(scored, "doc_id", *BASE_METRIC_COLUMNS, "kept") == Counter(
        (doc_id, *expected_base_metrics(text), not expected_base_metrics(text)[-1])
        for doc_id, text in rows
    )


def test_document_failing_one_rule_can_pass_filter():
    """The spam and the all-caps text are synthetic."""
    spam = [generate_text(n, 90).upper().replace(" ", "$$$ | ") for n in range(20)]
    texts = [
        generate_text(0, 90).upper(),
        *spam,
        *(generate_text(n, 90) for n in range(100, 180)),
    ]
    scored = score_quality(documents(*texts)).orderBy("doc_id").collect()
    assert scored[0].votes.count(-1) == 1
    assert [row.kept for row in scored] == [True] + [False] * 20 + [True] * 80


def test_label_model_recovers_rule_accuracies():
    rng = random.Random(3)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.95), (0.85, 0.85), (0.6, 0.7)]
    pattern_counts = Counter()
    for _ in range(50_000):
        label = 1 if rng.random() < 0.7 else -1
        votes = (
            label if rng.random() < pair[label < 0] else -label for pair in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert sum(model.accuracies, ()) == pytest.approx(sum(accuracies, ()), abs=0.02)


def test_metrics_avoid_python_udfs_and_shuffles_and_scoring_handles_empty_input():
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(compute_text_metrics(documents("a")))
    )
    assert score_quality(documents()).isEmpty()
