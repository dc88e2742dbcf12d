"""Incremental token counting that avoids re-encoding a whole document after an edit.

Each document has a segment tree. A leaf is a sequence of pre-tokens ending at a context-independent
split boundary, and each node stores the character and token counts of its subtree. An edit locates
the affected leaves by character offset, re-encodes only those, and updates their ancestors' sums.
"""

import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.bpe import TreeCodec
from epochlab.llm.corpus import text_bytes, text_or_empty
from epochlab.llm.tasks import map_column, lengths_to_offsets, broadcast_cached
from epochlab.llm.vocabulary import ID_TYPE, SPLIT_PATTERN, WordCache, read_ranks

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start: bigint, length: bigint, text: string>>"

_LEAF_WORDS = 16
_LONG_WORD_BYTES = 4096

# An edited leaf may grow to twice its size before it is split.
_WORD = r".+?(?:(?<=\S)(?=[ \n])|\Z)"
_RESPLIT_LEAF_PATTERN = re.compile(rf"(?:{_WORD}){{1,{2 * _LEAF_WORDS}}}", re.DOTALL)

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_EDIT_RESULT_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _TREE_ARROW_TYPE), ("reencoded_chars", pa.int64())]
)


def _build_segment_tree(leaves: Sequence[int]) -> list[int]:
    """Build an array-backed sum tree: the root is at 1, and node n has children 2n and 2n + 1."""
    level = [
        *leaves,
        *[0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)),
    ]
    nodes = level
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        nodes = level + nodes
    return [0, *nodes]


class TokenCountTree:
    """A text and its segment tree. ``count`` returns the number of tokens in a string."""

    def __init__(
        self, text: str, chars: list, tokens: list, count: Callable[[str], int]
    ):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self._count = count
        self.reencoded_chars = 0

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace a range and re-encode the leaves covering it and its two adjacent characters.

        The region's boundaries thus fall between unchanged characters and stay valid split points.
        """
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(min(end, max(len(self.text) - 1, 0)))
        region_end = last_leaf_start + self.chars[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.reencoded_chars += len(region)
        leaves = _RESPLIT_LEAF_PATTERN.findall(region)
        self.chars = self._with_leaves(
            self.chars, first_leaf, last_leaf, list(map(len, leaves))
        )
        self.tokens = self._with_leaves(
            self.tokens, first_leaf, last_leaf, list(map(self._count, leaves))
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing a character position."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    @staticmethod
    def _with_leaves(
        tree: list[int], first_leaf: int, last_leaf: int, values: list[int]
    ) -> list[int]:
        """Update a range of leaves in place, rebuilding the tree only if the values do not fit."""
        spare_slots = last_leaf + 1 - first_leaf - len(values)
        if spare_slots < 0:
            leaves = tree[len(tree) // 2 : first_leaf] + values + tree[last_leaf + 1 :]
            return _build_segment_tree([value for value in leaves if value])
        for node, value in enumerate(values + [0] * spare_slots, first_leaf):
            delta = value - tree[node]
            while node:
                tree[node] += delta
                node //= 2
        return tree


class _Encoder:
    """Encodes with tiktoken, except for very long words, which can overflow its regex stack."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks, self.words = ranks, WordCache()
        self._library = tiktoken.Encoding(
            "counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _codec(self) -> TreeCodec:
        return TreeCodec(self._ranks)

    def _encode(self, text: bytes) -> bytes:
        if len(text) > _LONG_WORD_BYTES:
            return next(self._codec.encode_words([text]))
        return array("i", self._library.encode_ordinary(text.decode())).tobytes()

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        return map(self._encode, words)

    def count(self, text: str) -> int:
        return len(self._encode(text.encode())) // ID_TYPE.itemsize


def _build_trees(encoder: _Encoder, texts: pa.Array) -> pa.Array:
    encoded = encoder.words.encode(texts, encoder.encode_words)
    is_char_start = (encoded.data & 0xC0) != 0x80
    char_offsets = lengths_to_offsets(is_char_start)[encoded.word_offsets]
    trees = []
    for start, end in zip(
        encoded.first_words.tolist(), encoded.first_words[1:].tolist()
    ):
        boundaries = [*range(start, end, _LEAF_WORDS), end]
        leaves = np.diff(
            [char_offsets[boundaries], encoded.id_offsets[boundaries]]
        ).tolist()
        trees.append(tuple(map(_build_segment_tree, leaves)))
    return pa.array(trees, _TREE_ARROW_TYPE)


def _apply_edits_to_batch(encoder: _Encoder, rows: pa.StructArray) -> pa.Array:
    results, count = [], encoder.count
    texts, chars, tokens, edit_lists = rows.flatten()
    trees = zip(
        chars.to_numpy(zero_copy_only=False), tokens.to_numpy(zero_copy_only=False)
    )
    for text, (chars, tokens), edits in zip(
        texts.to_pylist(), trees, edit_lists.to_pylist()
    ):
        if chars is None or chars[1] != len(text):
            document = TokenCountTree(
                "", _build_segment_tree([]), _build_segment_tree([]), count
            )
            document.replace(0, 0, text)
        else:
            document = TokenCountTree(text, chars.tolist(), tokens.tolist(), count)
        for edit in edits or ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(document.text))
                end = min(start + max(edit["length"] or 0, 0), len(document.text))
                document.replace(start, end, edit["text"] or "")
        results.append(
            (document.text, (document.chars, document.tokens), document.reencoded_chars)
        )
    return pa.array(results, _EDIT_RESULT_ARROW_TYPE)


def _apply_encoder(
    rows: DataFrame,
    ranks_file: str,
    batch_fn: Callable,
    values: Column,
    result_type: str,
) -> Column:
    get_encoder = broadcast_cached(rows.sparkSession, _Encoder, read_ranks(ranks_file))
    return map_column(values, lambda: partial(batch_fn, get_encoder()), result_type)


def _total_tokens(tree: Column) -> Column:
    return tree.tokens[1].cast("long")


def count_tokens(docs: DataFrame, ranks_file: str = RANKS_FILE) -> DataFrame:
    """Add ``n_tokens``, the full text's token count, and the ``tree`` needed by ``apply_edits``.

    Existing columns with those names are overwritten. Null and empty texts have zero tokens. Rows
    are processed independently without a shuffle, so duplicates are preserved, other columns pass
    through unchanged (including nulls), and empty input produces empty output.
    """
    tree = _apply_encoder(docs, ranks_file, _build_trees, text_bytes(), _TREE_TYPE)
    return docs.withColumn("tree", tree).withColumn(
        "n_tokens", _total_tokens(F.col("tree"))
    )


def apply_edits(counted_df: DataFrame, ranks_file: str = RANKS_FILE) -> DataFrame:
    """Apply the ``edits`` column to ``count_tokens`` output, updating the text, tree and count.

    An edit replaces ``length`` code points at the zero-based offset ``start`` with ``text``. Edits
    apply sequentially, each to the previous result, so they may overlap or share a start. Ranges
    are clamped to the text. A null list, edit or start is a no-op, and a null length or text is
    treated as empty. A row is recounted from scratch if its tree is null or does not match the text
    length. The output replaces ``edits`` with ``reencoded_chars``, the re-encoded character count.
    """
    edits = F.col("edits").cast(EDITS_TYPE).alias("edits")
    input_struct = F.struct(
        text_or_empty().alias("text"), "tree.chars", "tree.tokens", edits
    )
    result_type = f"struct<text: string, tree: {_TREE_TYPE}, reencoded_chars: bigint>"
    result = _apply_encoder(
        counted_df, ranks_file, _apply_edits_to_batch, input_struct, result_type
    )
    edited_df = counted_df.withColumn("edits", result)
    updates = {name: F.col("edits")[name] for name in _EDIT_RESULT_ARROW_TYPE.names}
    return edited_df.withColumns(
        {**updates, "n_tokens": _total_tokens(updates["tree"])}
    ).drop("edits")
