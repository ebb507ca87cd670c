"""Bloom filter for pruning non-matching rows before a join's shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from duebook.sources.workspace import materialize

# Caps the broadcast size. Hitting the cap adds false positives but never false negatives.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 6
_HASHES_PER_KEY = 3


class BloomFilter:
    """A Bloom filter over the single column of ``keys``, including null, as a table of 64-bit words.

    The constructor scans ``keys`` twice. Release ``words`` once nothing will read the filtered rows.
    """

    def __init__(self, keys: DataFrame):
        (self._key,) = keys.columns
        distinct_count = keys.agg(approx_count_distinct(self._key)).first()[0]
        self._size = min(MAX_WORDS, distinct_count // _KEYS_PER_WORD + 1)
        word_index, bitmask = self._place()
        words_df = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        self.words = materialize(words_df)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives, without a shuffle."""
        return self._sifted(rows, passing=True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``candidates``: rows guaranteed not to match any key."""
        return self._sifted(rows, passing=False)

    def _sifted(self, rows: DataFrame, passing: bool) -> DataFrame:
        word_index, bitmask = self._place()
        might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        joined_df = rows.join(broadcast(self.words), word_index == col("_word"), "left")
        return joined_df.filter(might_contain if passing else ~might_contain).drop(
            "_word", "_bits"
        )

    def _place(self) -> tuple[Column, Column]:
        """Return the key's word index and its bitmask within that word."""
        key_hash = xxhash64(col(self._key).cast("string"))
        one = lit(1).cast("long")
        *bit_hashes, word_hash = (
            shiftrightunsigned(key_hash, 6 * n) for n in range(_HASHES_PER_KEY + 1)
        )
        masks = (
            call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
            for h in bit_hashes
        )
        return word_hash % self._size, reduce(
            lambda acc, mask: acc.bitwiseOR(mask), masks
        )
