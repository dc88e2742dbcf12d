"""The toxic terms in the small tests are synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from epochlab.llm import queries, toxicity
from epochlab.llm.corpus import SCHEMAS, read_corpus
from epochlab.llm.toxicity import drop_toxic, fit_toxicity, kneser_ney, score_toxicity
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import rows_of, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model():
    toxic_texts = [
        f"{generate_text(n, 60)} grubnik{'aeiou'[n % 5]} {generate_text(-n, 40)} Zorp!"
        for n in range(1, 31)
    ]
    labels = [(n, int(n < 30)) for n in range(200)] + [
        (None, 1),
        (3, 0),
        (40, None),
        (999, 1),
    ]
    docs = documents(
        *toxic_texts, *(generate_text(n, 100) for n in range(100, 269)), None
    )
    return fit_toxicity(
        with_colliding_columns(docs.union(docs)), make_df(LABELS_SCHEMA, labels), 150
    )


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(
    spark, large_study
):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_study).collect()
    }
    assert len(scores) == len(read_stored_rows(large_study))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled = [
        (scores[row["doc_id"]], row["toxic"])
        for row in read_stored_rows(large_study, "labels")
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row, true_label in labelled
                if row.held_out and true_label == label
            ]
        )
        for label in (0, 1)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.01
    consecutive_insult_doc_ids = (9635, 1995, 6503, 6604, 8241)
    assert all(scores[doc_id].score >= 0.3 for doc_id in consecutive_insult_doc_ids)
    false_positives = [
        row for row, true_label in labelled if true_label == 0 and row.predicted
    ]
    assert (
        len(false_positives) <= 7 and sum(row.held_out for row in false_positives) <= 1
    )


def test_evidence_accumulates_over_consecutive_insults(model):
    texts = [
        f"{generate_text(500, 100)} {'zorp ' * repeats}" for repeats in (1, 2, 5, 40)
    ]
    docs = documents(*texts, "zorp grubnika " * 20)
    evidence = [row[0] for row in docs.select(model.evidence(F.col("text"))).collect()]
    assert evidence == sorted(evidence) and drop_toxic(docs, model).isEmpty()


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_study, tmp_path
):
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = read_corpus(spark, small_study, "labels").withColumn("toxic", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus(spark, small_study).withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows_of(queries.toxicity_scores(spark, str(tmp_path)))
    assert actual == rows_of(queries.toxicity_scores(spark, small_study))


def test_toxic_near_duplicates_do_not_make_benign_words_toxic():
    near_duplicates = [f"{generate_text(1, 60)} zorp {n}" for n in range(100)]
    toxic_texts = [
        f"{generate_text(n, 30)} zorp {generate_text(n + 50, 30)}" for n in range(2, 32)
    ]
    docs = documents(
        *near_duplicates, *toxic_texts, *(generate_text(n, 60) for n in range(100, 270))
    )
    labels = make_df(LABELS_SCHEMA, [(n, int(n < 130)) for n in range(300)])
    filtered = drop_toxic(
        documents(generate_text(1, 60), near_duplicates[0]), fit_toxicity(docs, labels)
    )
    assert rows_of(filtered, "doc_id") == {(0,): 1}


def test_learns_every_insult_in_large_vocabulary():
    # Each insult has seven unique stems, so 11,200 cues qualify for selection.
    insults = [
        "".join(prefix) + "zorpish" for prefix in product("chjpqwxyz0123", repeat=3)
    ][:1400]
    toxic_texts = [
        " ".join(
            f"{generate_text(n * 1400 + k, 2)} {insults[k]}"
            for k in range(n % 100, 1400, 100)
        )
        for n in range(800)
    ]
    docs = documents(*toxic_texts, *(generate_text(-n, 100) for n in range(1, 1501)))
    large_vocab_model = fit_toxicity(
        docs, make_df(LABELS_SCHEMA, [(n, int(n < 800)) for n in range(2300)])
    )
    clean_text = generate_text(-5000, 4)
    filtered = drop_toxic(
        documents(clean_text, *(f"{clean_text} {insult}" for insult in insults)),
        large_vocab_model,
    )
    assert rows_of(filtered, "doc_id") == {(0,): 1} and len(
        large_vocab_model.cues
    ) >= 7 * len(insults)
    assert len(large_vocab_model.log_ratios.cells) < 3 * len(insults)


def test_kneser_ney_interpolates_discounted_counts_with_class_and_shared_continuations():
    examples = make_df(
        "toxic int, text string", [(0, "a b a b"), (1, "a zorp b zorp c zorp c")]
    )
    tables = kneser_ney(toxicity._count_bigrams(examples, ["zorp"]), 2)
    bigrams, unigrams = (sorted(df.collect()) for df in tables)
    clean_probs, toxic_probs = probs = np.array(
        [
            [[h[f"freed_{c}"] * s[f"backoff_{c}"] for s in unigrams] for h in unigrams]
            for c in "01"
        ]
    )
    for history, symbol, *class_probs in bigrams:
        probs[:, history, symbol] = class_probs
    shared_probs = np.array([3.5, 5.5]) / 9
    backoff = ([0, 2.25] + 0.75 * shared_probs) / 3
    assert clean_probs == pytest.approx(
        np.array([backoff, ([0, 1.75] + 2.25 * backoff) / 4])
    )
    backoff = ([2.25, 2.25] + 1.5 * shared_probs) / 6
    assert toxic_probs[0] == pytest.approx(([0, 1.5] + 1.5 * backoff) / 3)
    assert toxic_probs[1] == pytest.approx(([0.75, 0.25] + 3 * backoff) / 4)
    assert probs.sum(axis=-1) == pytest.approx(1) and len(bigrams) == 3
    log_ratios = toxicity._fit_language_models(examples, ["zorp"]).log_ratios
    assert log_ratios[np.arange(4)] == pytest.approx(
        np.log(toxic_probs / clean_probs).ravel()
    )


def test_keeps_edge_case_rows_and_detects_unseen_variant_at_end_of_long_text(model):
    long_text = generate_text(7, 100_000)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "twice"),
        (None, "twice"),
    ]
    toxic_rows = [
        (50, "you GRUBNIKISH person"),
        (51, long_text + "a grubnikest " * 2000),
    ]
    docs = with_colliding_columns(
        make_df(SCHEMAS["documents"], clean_rows + toxic_rows)
    )
    filtered = drop_toxic(docs.withColumn("score", F.lit("mine")), model)
    assert list(
        map(tuple, filtered.select("doc_id", "score", *COLLIDING_COLUMNS).collect())
    ) == [(doc_id, "mine", *COLLIDING_COLUMNS) for doc_id, _ in clean_rows]
    assert rows_of(score_toxicity(documents(None, "", "..."), model), "score") == {
        (0.0,): 3
    }
    assert score_toxicity(documents(), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_are_zero_when_training_labels_lack_a_class(labels):
    docs = documents("zorp zorp", "fine words")
    degenerate_model = fit_toxicity(docs, make_df(LABELS_SCHEMA, labels))
    assert rows_of(score_toxicity(docs, degenerate_model), "score") == {(0.0,): 2}
