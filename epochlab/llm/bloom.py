"""Bloom filters built with DataFrame operations, used to prefilter rows before a shuffle.

Each key hashes to a 64-bit slot of fifteen 4-bit counters and increments three of them, so
insertion is a sum with map-side partial aggregation. For probing, each counter is reduced to one
bit and four slots are packed into a word. The table is folded to at most
``spark.epochlab.bloom.maxWords`` rows of about 40 bytes each, which bounds the broadcast size.
Above roughly ten keys per word, the false positive rate rises until every row is shuffled, as it
would be without the filter. False negatives never occur.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.llm.corpus import pack_row, unpack_row
from epochlab.storage import materialize

MAX_WORDS = 1 << 21

_MAX_WORDS_SETTING = "spark.epochlab.bloom.maxWords"
_PROBES = 3
_COUNTERS_PER_PROBE = 5
_COUNTER_BITS = 4
_SLOT_BITS = 40


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), num_bits.cast("int"))


def _slot_index(hashed: Column, slots: int) -> Column:
    return hashed.bitwiseAND((1 << _SLOT_BITS) - 1) % slots


def _probe_mask(hashed: Column) -> Column:
    """Return a bitmask with the lowest bit set in each of the key's counters."""
    mask = F.lit(0)
    for probe in range(_PROBES):
        hash_byte = F.shiftrightunsigned(hashed, _SLOT_BITS + 8 * probe).bitwiseAND(255)
        counter_index = hash_byte % _COUNTERS_PER_PROBE + probe * _COUNTERS_PER_PROBE
        mask += _shift_left(F.lit(1), counter_index * _COUNTER_BITS)
    return mask


def _word_index(slot: Column, max_words: int) -> Column:
    return F.shiftright(slot, 2) % max_words


def _align_mask_to_slot(pattern: Column, slot: Column) -> Column:
    return _shift_left(pattern, slot % _COUNTER_BITS)


def _build_entries(rows: DataFrame, key: Column | str, slots: int) -> DataFrame:
    hashed = F.col("hashed")
    return rows.select(F.xxhash64(key).alias("hashed")).select(
        _slot_index(hashed, slots).alias("slot"), _probe_mask(hashed).alias("pattern")
    )


@dataclass(frozen=True)
class BloomFilter:
    words: DataFrame
    slots: int
    max_words: int

    @classmethod
    def of(cls, rows: DataFrame, key: Column | str) -> "BloomFilter":
        """Build a filter containing all keys. Scans ``rows`` twice, first to get the row count."""
        slots = rows.count() + 1
        return cls._folded(_build_entries(rows, key, slots), slots)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Column | str) -> "BloomFilter":
        """Build a filter of duplicate keys from the counters with a value of at least two."""
        slots = 2 * rows.count() + 1
        counters = F.try_sum("pattern")
        nonzero = F.bit_or("pattern")
        above_one = F.lit(0)
        for shift in range(1, _COUNTER_BITS):
            above_one = above_one.bitwiseOR(F.shiftright(counters, shift))
        may_have_overflowed = F.count("*") >= 1 << _COUNTER_BITS
        dup_mask = F.when(may_have_overflowed, nonzero).otherwise(
            above_one.bitwiseAND(nonzero)
        )
        dup_slots = (
            _build_entries(rows, key, slots)
            .groupBy("slot")
            .agg(dup_mask.alias("pattern"))
        )
        return cls._folded(dup_slots.filter(F.bit_count("pattern") >= _PROBES), slots)

    @classmethod
    def _folded(cls, entries: DataFrame, slots: int) -> "BloomFilter":
        slot = F.col("slot")
        bits = F.bit_or(_align_mask_to_slot(F.col("pattern"), slot)).alias("bits")
        max_words = int(
            entries.sparkSession.conf.get(_MAX_WORDS_SETTING, str(MAX_WORDS))
        )
        words = entries.groupBy(_word_index(slot, max_words).alias("word")).agg(bits)
        return cls(materialize(words), slots, max_words)

    def split(self, rows: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        slot = _slot_index(F.col("hashed"), self.slots)
        mask = _align_mask_to_slot(_probe_mask(F.col("hashed")), slot)
        probed = pack_row(rows, hashed=F.xxhash64(key)).join(
            F.broadcast(self.words),
            _word_index(slot, self.max_words) == F.col("word"),
            "left",
        )
        might_contain = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) == mask
        return unpack_row(probed.filter(might_contain)), unpack_row(
            probed.filter(~might_contain)
        )

    def keep(self, rows: DataFrame, key: Column | str) -> DataFrame:
        return self.split(rows, key)[0]
