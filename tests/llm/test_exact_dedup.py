import hashlib

import pytest
from pyspark.sql import functions as F

from epochlab.llm import bloom, queries
from epochlab.llm.bloom import BloomFilter
from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.definitions import EXACT_DUPLICATES_SQL
from epochlab.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    COLLIDING_COLUMNS,
    connect_duckdb,
    documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan, rows_of, make_df

LONG_TEXT = "x" * 2_000_000
ROWS = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (4, "A"), (None, "b")]
ROWS += [(5, LONG_TEXT), (6, LONG_TEXT), (7, LONG_TEXT + "y")]


def test_exact_duplicates_match_reference_sql(spark, small_study):
    actual = queries.exact_duplicates(spark, small_study).toArrow()
    assert_same_rows(connect_duckdb(small_study), actual, EXACT_DUPLICATES_SQL)


def test_handles_nulls_duplicate_rows_and_long_texts():
    actual = find_exact_duplicates(
        with_colliding_columns(make_df(SCHEMAS["documents"], ROWS))
    )
    assert set(rows_of(actual, "doc_id", "keep_id", "group_size", "kept")) == {
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, True),
        (3, 3, 3, False),
        (None, 3, 3, False),
        (4, 4, 1, True),
        (None, None, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
    }
    assert (
        actual.filter("doc_id = 1").first().text_sha256 == hashlib.sha256().hexdigest()
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns():
    docs = with_colliding_columns(make_df(SCHEMAS["documents"], ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert rows_of(deduped, "doc_id", *COLLIDING_COLUMNS) == {
        (n, *COLLIDING_COLUMNS): 1 for n in (2, 3, 4, None, 6, 7)
    }


def test_empty_input_returns_no_rows():
    assert find_exact_duplicates(documents()).isEmpty()
    assert drop_exact_duplicates(documents()).isEmpty()


@pytest.mark.parametrize(
    "max_words, most_flagged", [(bloom.MAX_WORDS, 400), (2, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_flagged
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    duplicates = spark.range(2, 300).select(
        F.explode(F.expr("array_repeat(-id, int(id))")).alias("id")
    )
    keys = spark.range(20_000).union(duplicates)
    bloom_filter = BloomFilter.of_repeats(keys, "id")
    candidates, unique = bloom_filter.split(keys, "id")
    assert bloom_filter.words.count() <= max_words
    assert unique.filter("id < 0").isEmpty()
    assert (
        20_000 - unique.count() == candidates.filter("id >= 0").count() <= most_flagged
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(unique)
