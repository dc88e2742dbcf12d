"""Store a token shard as a wavelet matrix in one compressed file (Claude and Navarro, 2012).

Token IDs are mapped to codes in descending order of frequency. The first bit plane holds the most
significant bit of every code; the codes are then stably sorted by that bit, the next plane holds
their next bit, and so on. Mapping a position to the next plane takes one rank query, and mapping
it to the previous plane takes one select query.

File layout: ``MAGIC``, each plane as independently compressed blocks, a directory, and the
directory's 8-byte offset. The directory stores each block's offset and the number of set bits
before it, so a rank or select decompresses a single block. It also lists the shard's documents.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from epochlab.llm.tasks import lengths_to_offsets

MAGIC = b"WAVELET1"

_BLOCK_BITS = 1 << 16


def _iter_blocks(values: np.ndarray) -> Iterator[np.ndarray]:
    """Split values into blocks. The last may be empty, so position ``len(values)`` has a block."""
    return (
        values[start : start + _BLOCK_BITS]
        for start in range(0, len(values) + 1, _BLOCK_BITS)
    )


def write_wavelet_matrix(
    sink: pa.NativeFile, token_ids: np.ndarray, **metadata: np.ndarray
) -> None:
    """Write token IDs as a wavelet matrix, storing any ``metadata`` arrays in its directory."""
    vocab_size = int(token_ids.max(initial=0)) + 1
    counts = sum(
        np.bincount(block, minlength=vocab_size) for block in _iter_blocks(token_ids)
    )
    alphabet = np.argsort(-counts, kind="stable")[: max(np.count_nonzero(counts), 1)]
    id_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate([id_to_code[block] for block in _iter_blocks(token_ids)])
    depth = max((len(alphabet) - 1).bit_length(), 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    block_sizes = []
    ones = []
    sink.write(MAGIC)
    for bit in reversed(range(depth)):
        zero_blocks, one_blocks = [], []
        for block in _iter_blocks(codes):
            bits = (block & (1 << bit)) != 0
            zero_blocks.append(block.compress(~bits))
            one_blocks.append(block.compress(bits))
            block_sizes.append(sink.write(compress(np.packbits(bits))))
        ones.append(lengths_to_offsets([len(block) for block in one_blocks]))
        codes = np.concatenate(zero_blocks + one_blocks)
    offsets = len(MAGIC) + lengths_to_offsets(block_sizes)
    directory = io.BytesIO()
    np.savez_compressed(
        directory,
        length=len(token_ids),
        alphabet=alphabet,
        offsets=offsets,
        ones=ones,
        **metadata
    )
    sink.write(directory.getvalue() + int(offsets[-1]).to_bytes(8, "little"))


class _BitPlane:
    def __init__(
        self, source: pa.NativeFile, offsets: np.ndarray, ones: np.ndarray, length: int
    ):
        self._source, self._offsets = source, offsets
        self._starts = np.minimum(np.arange(len(ones)) * _BLOCK_BITS, length)
        self._before = (self._starts - ones, ones)
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._zeros = length - int(ones[-1])

    def _bits(self, block: int) -> np.ndarray:
        start, end = self._offsets[block : block + 2]
        packed = np.frombuffer(
            self._decompress(self._source.read_at(end - start, start)), np.uint8
        )
        return np.unpackbits(
            packed, count=self._starts[block + 1] - self._starts[block]
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(self._rank(np.stack([positions, positions + 1])), axis=0)[0]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        ones = self._before[1][blocks]
        for block in np.unique(blocks):
            in_block = blocks == block
            ones[in_block] += lengths_to_offsets(self._bits(block))[
                bit_offsets[in_block]
            ]
        return ones

    def down(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions of codes with the given bits to the next plane using a rank query."""
        ones = self._rank(positions)
        return np.where(bits, self._zeros + ones, positions - ones)

    def up(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions of codes with the given bit back to this plane using a select query."""
        ranks = positions - bit * self._zeros
        blocks = np.searchsorted(self._before[bit], ranks, side="right") - 1
        source_positions = self._starts[blocks]
        ranks = ranks - self._before[bit][blocks]
        for block in np.unique(blocks):
            in_block = blocks == block
            source_positions[in_block] += np.flatnonzero(self._bits(block) == bit)[
                ranks[in_block]
            ]
        return source_positions

    def unsort(self, codes: np.ndarray, bit_mask: int) -> np.ndarray:
        """Add this plane's bit to each code and restore the codes to this plane's order."""
        codes[self._zeros :] |= bit_mask
        restored = np.empty_like(codes)
        partitions = (codes[: self._zeros], codes[self._zeros :])
        for block, target in enumerate(_iter_blocks(restored)):
            bits = self._bits(block)
            for mask, partition, offsets in zip(
                (~bits, bits), partitions, self._before
            ):
                target[np.flatnonzero(mask)] = partition[
                    offsets[block] : offsets[block + 1]
                ]
        return restored


class WaveletMatrix:
    """A reader for a token shard file that loads only the blocks each query needs."""

    def __init__(self, source: pa.NativeFile):
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a token shard")
        end = source.size() - 8
        start = int.from_bytes(source.read_at(8, end), "little")
        self.directory = dict(np.load(io.BytesIO(source.read_at(end - start, start))))
        self.length = int(self.directory["length"])
        self._alphabet = self.directory["alphabet"].astype("<i4")
        offsets = self.directory["offsets"]
        blocks_per_plane = self.length // _BLOCK_BITS + 1
        self._planes = [
            _BitPlane(source, offsets[level * blocks_per_plane :], ones, self.length)
            for level, ones in enumerate(self.directory["ones"])
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.down(positions, bits)
        return self._alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token ID in ``[start, end)``."""
        return len(
            self._descend(token_id, start, self.length if end is None else end)[0]
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token ID in ascending order."""
        leaf_range, bits = self._descend(token_id, 0, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in zip(reversed(self._planes), reversed(bits)):
            positions = plane.up(positions, bit)
        return positions

    def read_all(self) -> np.ndarray:
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for bit, plane in enumerate(reversed(self._planes)):
            codes = plane.unsort(codes, 1 << bit)
        return self._alphabet[codes]

    def _descend(self, token_id: int, start: int, end: int) -> tuple[range, list[int]]:
        """Return the range of a token's occurrences after the last plane, and its code's bits."""
        codes = np.flatnonzero(self._alphabet == token_id)
        if not len(codes):
            return range(0), []
        bits = [int(codes[0]) >> bit & 1 for bit in reversed(range(len(self._planes)))]
        bounds = np.array([start, end])
        for plane, bit in zip(self._planes, bits):
            bounds = plane.down(bounds, bit)
        return range(*bounds), bits
