from collections import Counter

import pytest

import corpus_pipeline
from epochlab.llm.bpe import RANKS_FILE
from epochlab.llm.corpus import SCHEMAS, read_corpus
from epochlab.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    library_encoding,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
    words,
)
from tests.support import rows_of, make_df


def test_each_stage_consumes_previous_stage_output(spark, small_study, tmp_path):
    encoded = (
        corpus_pipeline.run(spark, small_study, str(tmp_path)).toArrow().to_pylist()
    )
    source = read_corpus(spark, small_study)
    tables = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == source.dtypes for table in tables)
    docs, non_toxic, exact_deduped, near_deduped, mixed = map(
        rows_of, [source, *tables]
    )
    assert (
        docs.keys()
        > non_toxic.keys()
        > exact_deduped.keys()
        > near_deduped.keys()
        > mixed.keys()
    )

    retained_ids = {row[0] for row in non_toxic}
    labels = read_stored_rows(small_study, "labels")
    outcomes = Counter((row["toxic"], row["doc_id"] in retained_ids) for row in labels)
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert sorted(row[1] for row in exact_deduped) == sorted(
        {row[1] for row in non_toxic}
    )
    words_before, words_after = (
        sum(len(words(row[1])) for row in rows.elements())
        for rows in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(words_before, rel=0.05)
        and 1 < max(mixed.values()) <= 3
    )

    assert (
        Counter(tuple(row[name] for name in source.columns) for row in encoded) == mixed
    )
    for row in encoded:
        assert row["lossless"] and row["n_tokens"] == len(row["ids"])
        assert row["ids"] == library_encoding(RANKS_FILE).encode_ordinary(row["text"])


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]], ids=["empty", "odd"]
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, tiny_study, texts):
    rows = [(doc_id or None, text) for doc_id, text in enumerate(texts[::-1])] * 2
    docs = with_colliding_columns(make_df(SCHEMAS["documents"], rows))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, tiny_study))
    assert rows_of(docs, "text", "lossless") == {
        (text, True): 1 for text in texts if words(text)
    }
