import random

from pyspark.sql import functions as F

from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.token_counts import EDITS_TYPE, RANKS_FILE, apply_edits, count_tokens
from epochlab.storage import materialize
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    library_encoding,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df

EDITED_TEXT_SCHEMA = f"text string, edits {EDITS_TYPE}"


def expected_token_count(text: str | None) -> int:
    return len(library_encoding(RANKS_FILE).encode_ordinary(text or ""))


def test_counts_edge_case_tokens_without_truncation():
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    counted = count_tokens(with_colliding_columns(make_df(SCHEMAS["documents"], rows)))
    assert list(
        map(tuple, counted.select("doc_id", "n_tokens", *COLLIDING_COLUMNS).collect())
    ) == [
        (doc_id, expected_token_count(text), *COLLIDING_COLUMNS)
        for doc_id, text in rows
    ]
    assert count_tokens(documents()).isEmpty()


def test_incremental_counts_remain_exact_after_random_edits():
    rng = random.Random(5)

    def generate_snippet(size: int) -> str:
        fragments = [
            " ",
            " ",
            "\n",
            "the",
            "'s",
            "'",
            "l",
            "é",
            " ",
            "12",
            ".",
            "\U0001f440",
        ]
        return "".join(rng.choices(fragments, k=size))

    def apply_random_edits(text: str) -> tuple[str, list]:
        edits = []
        for _ in range(rng.randrange(8)):
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 1, 3, 150])
            replacement = generate_snippet(rng.choice([0, 1, 1, 2, 400]))
            text = text[:start] + replacement + text[start + length :]
            edits.append((start, length, replacement))
        return text, edits

    texts = [generate_snippet(rng.choice([0, 3, 100, 1500])) for _ in range(400)]
    first_revision, first_edits = zip(*map(apply_random_edits, texts))
    second_revision, second_edits = zip(*map(apply_random_edits, first_revision))
    docs = make_df(
        f"{EDITED_TEXT_SCHEMA}, later {EDITS_TYPE}",
        zip(texts, first_edits, second_edits),
    )
    stored = materialize(apply_edits(count_tokens(docs))).withColumnRenamed(
        "later", "edits"
    )
    final_rows = apply_edits(stored).collect()
    assert sorted(row.text for row in final_rows) == sorted(second_revision)
    for row in final_rows:
        assert (row.n_tokens, row.tree.chars[1]) == (
            expected_token_count(row.text),
            len(row.text),
        )
        for sums in row.tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_editing_long_text_reencodes_only_nearby_characters():
    docs = make_df(
        EDITED_TEXT_SCHEMA, [(generate_text(2, 100_000), [(300_000, 4, "new words ")])]
    )
    edited = apply_edits(count_tokens(docs)).first()
    assert (
        edited.n_tokens == expected_token_count(edited.text)
        and 0 < edited.reencoded_chars < 400
    )


def test_handles_edge_case_edits_and_null_trees():
    cases = [
        ("a b", None, "a b"),
        ("a b", [None, (None, 1, "x")], "a b"),
        ("a b", [(-5, None, "<"), (99, 99, ">"), (1, 1, None), (1, -4, "c")], "<c b>"),
        ("a b", [(1, 0, "1"), (1, 0, "2")], "a21 b"),
        ("a b", [(0, 3, "")], ""),
        (None, [(0, 0, "new text")], "new text"),
    ]
    counted = count_tokens(make_df(f"{EDITED_TEXT_SCHEMA}, expected string", cases))
    with_null_tree = counted.withColumn(
        "tree", F.lit(None).cast(counted.schema["tree"].dataType)
    )
    for row in apply_edits(counted.union(with_null_tree)).collect():
        assert (row.text, row.n_tokens) == (
            row.expected,
            expected_token_count(row.expected),
        )
