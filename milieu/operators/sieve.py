"""Bloom filter pre-filtering, to avoid shuffling wide rows when only some keys need it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.runtime import checkpoint

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 19


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, including nulls, always small enough to broadcast.

    There are no false negatives. The false positive rate rises as the key count grows into the
    millions, which costs time but does not affect results as long as an exact step follows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        # Cast the keys, since equal values only have equal hashes if their types match.
        types = dict(df.dtypes)
        hash_sql = (
            f"xxhash64({', '.join(f'TRY_CAST({key} AS {types[key]})' for key in keys)})"
        )
        bit_masks = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        self._word = F.expr(f"pmod({hash_sql}, {MAX_WORDS})")
        self._bits = F.expr(" | ".join(bit_masks))
        words = df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = F.broadcast(checkpoint(words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Equal keys stay together."""
        joined = df.join(self._words, self._word == F.col("_word"), "left")
        might_match = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        candidates, unmatched = (
            joined.filter(c).drop("_word", "_bits") for c in (might_match, ~might_match)
        )
        return candidates, unmatched
