"""Hash aggregates for comparing groups of any size without collecting their rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_HASHES = 5
_BITS_PER_HASH = 26


def multiset_digest(*cols: Column | str) -> Column:
    """Return an aggregate digest that is equal for groups with the same multiset of values.

    The digest is an array of sums of independent hashes, so it is order-independent and supports
    map-side aggregation. The hashes total 130 bits and allow 2**37 rows per group without overflow.
    """
    return F.array(
        *(
            F.sum(
                F.shiftrightunsigned(
                    F.xxhash64(F.lit(seed), *cols), 64 - _BITS_PER_HASH
                )
            )
            for seed in range(_NUM_HASHES)
        )
    )
