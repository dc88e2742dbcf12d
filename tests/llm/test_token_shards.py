import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from epochlab.llm import queries
from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.token_shards import TOKENIZER_FILE, TokenShards, write_token_shards
from epochlab.llm.vocabulary import read_vocabulary
from epochlab.llm.wavelet import WaveletMatrix, write_wavelet_matrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import rows_of, make_df

END_TOKEN_ID = 2


@cache
def tokenizer() -> Tokenizer:
    reference = Tokenizer.from_str(read_vocabulary(TOKENIZER_FILE))
    reference.encode_special_tokens = True
    return reference


def expected_token_layout(rows: list[tuple]) -> list[tuple]:
    """Return (document ID, start offset, token IDs) for each row. Rows must already be sorted."""
    texts = [text or "" for _, text in rows]
    layout = []
    start = 0
    encodings = tokenizer().encode_batch(texts, add_special_tokens=False)
    for (doc_id, _), encoded in zip(rows, encodings):
        layout.append((doc_id, start, [*encoded.ids, END_TOKEN_ID]))
        start += len(encoded) + 1
    return layout


def test_stored_tokens_match_reference_tokenizer(spark, small_study):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in read_stored_rows(small_study))
    assert rows_of(queries.stored_tokens(spark, small_study)) == Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_token_layout(docs)
    )


@pytest.mark.parametrize(
    "length, alphabet",
    [(0, 5), (1, 1), (999, 2), (1 << 16, 256), (200_001, 300), (400_000, 90_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.integers(alphabet, size=length)
    sink = pa.BufferOutputStream()
    write_wavelet_matrix(sink, ids)
    matrix = WaveletMatrix(pa.BufferReader(sink.getvalue()))
    positions = rng.permutation(length)[:300]
    assert np.array_equal(matrix.read_all(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in [*ids[:2], *ids[-1:], alphabet + 7]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.count_nonzero(ids == token)
        start, end = length // 5, length // 2
        assert matrix.count(token, start, end) == np.count_nonzero(
            ids[start:end] == token
        )


def test_wavelet_matrix_stores_text_in_under_two_bytes_per_token():
    ids = np.array(tokenizer().encode(generate_text(1, 50_000)).ids)
    sink = pa.BufferOutputStream()
    write_wavelet_matrix(sink, ids)
    assert sink.tell() < 1.2 * len(ids)


def test_edge_case_rows_are_stored_in_order_and_searchable(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        *(generate_text(n, 30) for n in range(40)),
    ]
    rows = [(None, "no id"), (-4, "twice"), (-4, "twice"), *enumerate(texts)]
    docs = with_colliding_columns(make_df(SCHEMAS["documents"], rows[::-1]))
    write_token_shards(docs, str(tmp_path), END_TOKEN_ID, shard_tokens=50)
    # Simulate a partially written shard left by a failed task.
    (tmp_path / "shards" / "shard-000000-0000-lost.wavelet").write_bytes(b"WAVE")

    shards = TokenShards(spark, str(tmp_path))
    expected = expected_token_layout(rows)
    stored = shards.documents().orderBy("start").select("doc_id", "start", "ids")
    assert (
        list(map(tuple, stored.collect())) == expected and shards.manifest.count() > 8
    )
    tokens = [token for _, _, ids in expected for token in ids]
    (query_id,) = tokenizer().encode(" the").ids
    assert dict(shards.count([query_id, 50_256]).collect()) == {
        query_id: tokens.count(query_id),
        50_256: 0,
    }
    assert (
        sorted(shards.tokens_between(3, 5000).collect())
        == list(enumerate(tokens))[3:5000]
    )
    assert rows_of(shards.occurrences(query_id)) == Counter(
        (doc_id, offset, start + offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == query_id
    )


def test_handles_empty_input_and_rejects_overwrite_and_unsupported_tokenizer(tmp_path):
    assert (
        write_token_shards(documents(), str(tmp_path), END_TOKEN_ID)
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents("a"), str(tmp_path), END_TOKEN_ID)
    with pytest.raises(ValueError, match="byte-level"):
        write_token_shards(
            documents("a"), str(tmp_path), END_TOKEN_ID, "word_bpe_49k.json"
        )
