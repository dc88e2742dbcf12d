"""Byte-level vocabulary loading and batch encoding that tokenizes each distinct word only once."""

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epochlab.llm.tasks import flatten_binary

# Pre-tokenization regex. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<i4")

# Maps each word to its token ids, packed as ID_TYPE bytes.
WordEncoder = Callable[[list[bytes]], Iterable[bytes]]

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def read_vocabulary(file: str) -> str:
    """Read a vocabulary file as text. A bare filename is resolved against ``TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(file) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, file).read_text(encoding="utf-8")


def read_ranks(file: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a file with one base64 token and its rank per line."""
    lines = (
        line.rpartition(" ") for line in read_vocabulary(file).splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed in UTF-8 bytes that is guaranteed to follow non-whitespace.

    ``SPLIT_PATTERN`` always starts a pre-token at these positions and matches each side
    independently, so texts can be split there and the parts encoded separately.
    """
    is_start = np.zeros(len(data), bool)
    is_start[1:] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    multibyte_indices = np.flatnonzero(is_start[2:] & (data[1:-1] >= 0x80))
    is_start[multibyte_indices + 2] = ~np.isin(
        data[multibyte_indices], _WIDE_SPACE_BYTES
    )
    return is_start


class EncodedWords(NamedTuple):
    """Concatenated texts and their token ids, split into words that include leading whitespace."""

    data: np.ndarray
    ids: np.ndarray
    word_offsets: np.ndarray
    id_offsets: np.ndarray
    first_words: np.ndarray

    def text_offsets(self) -> np.ndarray:
        """Return each text's start offset in ``ids``, followed by the last text's end offset."""
        return self.id_offsets[self.first_words]


def split_ids(ids: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
    """Yield the ids between consecutive offsets, packed as ``ID_TYPE`` bytes."""
    packed = ids.astype(ID_TYPE).tobytes()
    byte_offsets = (offsets * ID_TYPE.itemsize).tolist()
    return (packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:]))


class WordCache:
    """Encodes batches of texts using a size-bounded cache of each word's token ids."""

    def __init__(self, max_bytes: int = 24 << 20):
        self._most_bytes = max_bytes
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array, encode_words: WordEncoder) -> EncodedWords:
        data, text_offsets = flatten_binary(texts)
        is_start = np.append(mark_word_starts(data), True)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        ids_per_word = self._look_up(words.dictionary, encode_words)
        packed, byte_offsets = flatten_binary(ids_per_word.take(words.indices))
        first_words = np.searchsorted(word_offsets, text_offsets)
        ids = packed.view(ID_TYPE)
        id_offsets = byte_offsets // ID_TYPE.itemsize
        return EncodedWords(data, ids, word_offsets, id_offsets, first_words)

    def _look_up(self, distinct_words: pa.Array, encode_words: WordEncoder) -> pa.Array:
        """Return each word's token ids, encoding and caching any misses.

        The newest batches are evicted first, because the oldest hold the most common words.
        """
        while sum(batch.nbytes for batch in self._known) > self._most_bytes:
            del self._known[len(self._known) // 2 :]
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        hit_indices = pc.index_in(cache["word"], distinct_words)
        cached_ids = cache["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct_words)) == 0
        )
        new_words = distinct_words.take(miss_indices)
        new_ids = pa.array(
            encode_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        if len(new_words):
            self._known.append(
                pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA)
            )
        order = np.empty(len(distinct_words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)
