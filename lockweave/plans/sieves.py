"""Broadcast key filters that drop rows with no possible join match before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.plans.checkpoints import get_broadcast_threshold, checkpoint

_BLOCK_BITS = 32_768
_KEYS_PER_BLOCK = 1024
# Cap the bitmap at 32 MB. Keys beyond its capacity raise the false positive rate.
_MAX_BLOCKS = 8192
_BYTES_PER_DIGEST = 16
# Convert a block's bytes to big-endian 64-bit words.
_WORDS = (
    f"transform(sequence(1, {_BLOCK_BITS // 8}, 8), "
    "start -> bigint(conv(hex(substring(bits, start, 8)), 16, -10)))"
)


def can_broadcast_digests(spark: SparkSession, rows: int) -> bool:
    """Return whether ``rows`` key digests are small enough to broadcast."""
    return rows <= max(
        _KEYS_PER_BLOCK, get_broadcast_threshold(spark) // _BYTES_PER_DIGEST
    )


class KeyFilter:
    """An approximate membership filter on the key columns ``on`` that can always be broadcast.

    ``rows`` is the approximate input row count. Small key sets are stored as digests, and large
    ones as a size-capped bitmap that sets one bit per key.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], rows: int):
        self._on, self._blocks = on, 0
        if can_broadcast_digests(df.sparkSession, rows):
            self._keys = df.select(F.xxhash64(*on).alias("_wanted"))
            return
        self._blocks = min(rows // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        block, bit = self._place(on)
        bitmaps = (
            df.select(block.alias("_block"), bit.alias("bit"))
            .groupBy("_block")
            .agg(F.bitmap_construct_agg("bit").alias("bits"))
        )
        self._keys = checkpoint(bitmaps.selectExpr("_block", f"{_WORDS} AS _words"))

    def keep(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return all rows with a matching key, without a shuffle. May include false positives.

        The key columns may be named differently from the filter's, but must have the same types.
        """
        return self._join(df, on, "semi")

    def reject(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the rows that :meth:`keep` drops, which are guaranteed to have no matching key."""
        return self._join(df, on, "anti")

    def _join(self, df: DataFrame, on: Sequence[str] | None, how: str) -> DataFrame:
        on, keys = on or self._on, F.broadcast(self._keys)
        if not self._blocks:
            return df.join(keys, F.xxhash64(*on) == F.col("_wanted"), how)
        block, bit = self._place(on)
        word = F.get("_words", F.shiftright(bit, 6).cast("int"))
        is_set = F.getbit(word, (bit % 64).bitwiseXOR(56).cast("int")) == 1
        return df.join(keys, (block == F.col("_block")) & is_set, how)

    def _place(self, on: Sequence[str]) -> tuple[Column, Column]:
        digest = F.xxhash64(*on)
        return F.shiftrightunsigned(digest, 32) % self._blocks, digest.bitwiseAND(
            _BLOCK_BITS - 1
        )
