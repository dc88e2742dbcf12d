import hashlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from epochlab.llm import queries
from epochlab.llm.bpe import (
    RANKS_FILE,
    TreeCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    library_encoding,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import rows_of, make_df

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r'stre1.é日 \u0085    　\x1c\U0001f440")


@cache
def codec() -> TreeCodec:
    return TreeCodec(read_ranks(RANKS_FILE))


def expected_ids(text: str | None) -> list[int]:
    return library_encoding(RANKS_FILE).encode_ordinary(text or "")


def test_round_trip_digests_match_tiktoken_ids_and_source_text(spark, small_study):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = Counter(
        build_expected_row(**doc) for doc in read_stored_rows(small_study)
    )
    assert rows_of(queries.bpe_round_trip(spark, small_study)) == expected


@settings(max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    actual = codec().round_trip(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [
        {"ids": expected_ids(text), "decoded": text.encode()} for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", min_size=20),
)
def test_merges_match_tiktoken_for_any_vocabulary(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert TreeCodec(ranks).encode(pa.array([text.encode()]))[
        0
    ].as_py() == reference.encode(text)


def test_boundary_window_expands_to_cover_cascading_merges():
    """Later pairs merge first here, so appending one letter changes every preceding pair."""
    letters = b"abcdefghijklmnopq"
    pairs = [letters[i : i + 2] for i in range(len(letters) - 1)]
    vocabulary = [bytes([byte]) for byte in range(256)] + pairs[::-1]
    cascading_codec = TreeCodec({token: rank for rank, token in enumerate(vocabulary)})
    encoded = cascading_codec.encode(pa.array([letters[:-1], letters])).to_pylist()
    assert [[vocabulary[n] for n in ids] for ids in encoded] == [
        pairs[::2],
        [b"a", *pairs[1::2]],
    ]


def test_edge_case_rows_round_trip_and_preserve_columns():
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_colliding_columns(
        make_df(SCHEMAS["documents"], rows)
    ).withColumnRenamed("lang", "ids")
    for result in (decode_ids(encode_texts(docs)), encode_and_decode(docs)):
        actual = (
            result.select("doc_id", "ids", "decoded", *COLLIDING_COLUMNS)
            .toArrow()
            .to_pylist()
        )
        assert [tuple(row.values()) for row in actual] == [
            (doc_id, expected_ids(text), (text or "").encode(), *COLLIDING_COLUMNS)
            for doc_id, text in rows
        ]


def test_rejects_unknown_token_ids_and_handles_empty_input():
    assert codec().decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec().decode(pa.array([[1, 60_000]]))
    assert encode_and_decode(documents()).isEmpty()
