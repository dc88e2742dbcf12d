"""Divide-and-conquer byte-level BPE: encode each half, then combine the results associatively.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes, because the first merge across a boundary would also occur for that pair alone. Two
encodings can therefore be combined by re-encoding a window around the split point, doubling it
until its first and last tokens are unchanged. Every adjacent pair then comes from one of three
valid encodings (left, window or right), so no token outside the window can change.

Tokens never span pre-token boundaries, so those boundaries need no re-encoding.
The trees of all uncached pre-tokens in a batch are reduced together, one level at a time.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.corpus import text_bytes
from epochlab.llm.merges import INSIDE_TOKEN, BpeMerger, expand_ranges
from epochlab.llm.tasks import map_column, lengths_to_offsets, broadcast_cached
from epochlab.llm.vocabulary import (
    ID_TYPE,
    SPLIT_PATTERN,
    WordCache,
    split_ids,
    read_ranks,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_LEAF_BYTES = 8
_LEAF_IDS = 4096


class _TokenForest:
    """Encoding trees over disjoint byte ranges. ``tokens`` holds each id at its start offset."""

    def __init__(self, merger: BpeMerger, data: np.ndarray):
        self._merge = partial(merger.encode_ranges, data)
        self.tokens = np.full(len(data), INSIDE_TOKEN, ID_TYPE)

    def reduce(self, starts: np.ndarray, ends: np.ndarray) -> None:
        is_leaf = ends - starts <= _LEAF_BYTES
        self._merge(starts[is_leaf], ends[is_leaf], self.tokens)
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            midpoints = (starts + ends) // 2
            self.reduce(
                np.concatenate([starts, midpoints]), np.concatenate([midpoints, ends])
            )
            self._join(starts, midpoints, ends)

    def _join(
        self, starts: np.ndarray, midpoints: np.ndarray, ends: np.ndarray
    ) -> None:
        """Combine the encodings of each range's two halves. Window sizes are measured in tokens."""
        bounds = np.append(
            np.flatnonzero(self.tokens != INSIDE_TOKEN), len(self.tokens)
        )
        nodes = np.searchsorted(bounds, [starts, midpoints, ends])
        widths = np.ones_like(nodes[:2])
        reencoded = np.empty_like(self.tokens)
        while nodes.size:
            first = np.maximum(nodes[1] - widths[0], nodes[0])
            end = np.minimum(nodes[1] + widths[1], nodes[2])
            self._merge(bounds[first], bounds[end], reencoded)
            outermost = bounds[[first, end - 1]]
            changed = (reencoded[outermost] != self.tokens[outermost]) & (
                nodes[::2] != [first, end]
            )
            stable = ~changed.any(axis=0)
            stable_positions = expand_ranges(bounds[first[stable]], bounds[end[stable]])
            self.tokens[stable_positions] = reencoded[stable_positions]
            nodes = nodes[:, ~stable]
            widths = (widths << changed)[:, ~stable]


class TreeCodec:
    """BPE encoder and decoder for one vocabulary, which must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._merges = BpeMerger(ranks)
        self._tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self._words = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._words.encode(texts, self.encode_words)
        return pa.ListArray.from_arrays(encoded.text_offsets(), encoded.ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError("An id is null or not in the vocabulary")
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(map(self._concatenate, np.split(ids, ends[:-1])), pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Return each word's token ids as bytes. Pre-tokens found in the vocabulary skip merging."""
        pieces_by_word = [
            self._pre_tokens(word.decode(errors="replace")) for word in words
        ]
        pieces = list(map(str.encode, chain.from_iterable(pieces_by_word)))
        offsets = lengths_to_offsets(list(map(len, pieces)))
        ids = np.array(
            [self._ranks.get(piece, INSIDE_TOKEN) for piece in pieces], ID_TYPE
        )
        forest = _TokenForest(self._merges, np.frombuffer(b"".join(pieces), np.uint8))
        forest.tokens[offsets[:-1]] = ids
        forest.reduce(
            offsets[:-1][ids == INSIDE_TOKEN], offsets[1:][ids == INSIDE_TOKEN]
        )
        starts = np.flatnonzero(forest.tokens != INSIDE_TOKEN)
        word_offsets = offsets[lengths_to_offsets(list(map(len, pieces_by_word)))]
        return split_ids(forest.tokens[starts], np.searchsorted(starts, word_offsets))

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(self._tokens[ids].tolist())
        midpoint = len(ids) // 2
        return self._concatenate(ids[:midpoint]) + self._concatenate(ids[midpoint:])


def _apply_codec(
    df: DataFrame, ranks_file: str, method: Callable, values: Column, result_type: str
) -> Column:
    """Apply ``method(codec, values)`` on executors. Broadcast size scales with the vocabulary."""
    get_codec = broadcast_cached(df.sparkSession, TreeCodec, read_ranks(ranks_file))
    return map_column(values, lambda: partial(method, get_codec()), result_type)


def encode_texts(docs: DataFrame, ranks_file: str = RANKS_FILE) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, overwriting any existing one.

    Null and empty texts produce no ids, and special tokens are treated as ordinary text. Rows are
    encoded independently and without a shuffle, so duplicates are preserved, other columns pass
    through unchanged (including nulls), and empty input produces empty output.
    """
    ids = _apply_codec(docs, ranks_file, TreeCodec.encode, text_bytes(), "array<int>")
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, ranks_file: str = RANKS_FILE) -> DataFrame:
    """Decode ``ids`` into ``decoded`` bytes. Null arrays decode as empty; unknown ids raise."""
    decoded = _apply_codec(df, ranks_file, TreeCodec.decode, F.col("ids"), "binary")
    return df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, ranks_file: str = RANKS_FILE) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` then ``decode_ids`` in a single Python UDF call."""
    result_type = "struct<ids: array<int>, decoded: binary>"
    round_trip = _apply_codec(
        docs, ranks_file, TreeCodec.round_trip, text_bytes(), result_type
    )
    fields = {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    return docs.withColumn("ids", round_trip).withColumns(fields)
