import math
from collections import Counter, defaultdict

import pytest

from epochlab.llm import queries
from epochlab.llm.mixing import MixConfig, mix_sources, plan_mix, compute_source_targets
from tests.llm.support import (
    COLLIDING_COLUMNS,
    documents,
    read_stored_rows,
    with_colliding_columns,
    words,
)
from tests.support import rows_of, make_df

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_each_source_is_within_one_document_of_target(spark, small_study):
    plan = queries.source_mix(spark, small_study).collect()
    sizes = {
        doc["doc_id"]: len(words(doc["text"])) for doc in read_stored_rows(small_study)
    }
    assert {row.doc_id: row.size for row in plan} == sizes
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        sum(sizes.values())
    )
    for (_, size, target), rows in rows_by_source.items():
        assert size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(target / size),
            math.ceil(target / size),
        }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    """Z gets 200 of 900 words but is capped at 30, pushing "a" from 300 past its own cap of 330."""
    sizes = [("A", 400), ("Z", 10), ("a", 110), ("é", 200), (None, 180)]
    targets = compute_source_targets(make_df("source string, size bigint", sizes))
    assert set(rows_of(targets, "source", "weight", "target")) == {
        ("A", 1, 135),
        ("Z", 2, 30),
        ("a", 3, 330),
        ("é", 1, 135),
        (None, 2, 270),
    }


def test_explicit_weights_exclude_unlisted_sources():
    sizes = make_df(
        "source string, size bigint", [("a", 50), (None, 50), ("other", 100)]
    )
    targets = compute_source_targets(sizes, MixConfig({"a": 3, None: 1}, share=0.5))
    assert dict(rows_of(targets, "source", "target").keys()) == {
        "a": 75,
        None: 25,
        "other": 0,
    }


def test_mix_matches_plan_for_edge_cases_regardless_of_partitioning():
    rows = [(n, "w " * (n % 3 + 1), "hot") for n in range(300)]
    rows += [(None, "no id", None), (400, None, "void"), (401, " ", "hot")]
    rows += [(402, "same row", "b")] * 3 + [(403, "w " * 100_000, "long")]
    docs = with_colliding_columns(make_df(DOCS_SCHEMA, rows))
    plan = plan_mix(docs).collect()
    planned_copies = Counter()
    for row in plan:
        planned_copies[row.doc_id, *COLLIDING_COLUMNS] += row.copies
    assert len(plan) == len(rows) and max(row.copies for row in plan) == 3
    assert [planned_copies[n, *COLLIDING_COLUMNS] for n in (None, 400, 401, 402)] == [
        3,
        0,
        0,
        9,
    ]
    mixed = mix_sources(docs.repartition(7))
    assert mixed.columns == docs.columns
    assert rows_of(mixed, "doc_id", *COLLIDING_COLUMNS) == +planned_copies


def test_seed_breaks_ties_between_equal_size_documents(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_df(DOCS_SCHEMA, [(n, "one two", "s") for n in range(200)])
    baseline, same_seed, other_seed = (
        set(
            rows_of(
                plan_mix(df, MixConfig(share=0.25, seed=seed)).filter("copies = 1"),
                "doc_id",
            )
        )
        for df, seed in ((docs, 1), (docs.repartition(3), 1), (docs, 2))
    )
    assert (
        baseline == same_seed != other_seed and len(baseline) == len(other_seed) == 50
    )


def test_empty_input_returns_no_rows():
    assert mix_sources(documents()).isEmpty()
