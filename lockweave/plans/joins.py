"""Join strategies that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

HOT_KEY_SETTING = "spark.lockweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Many-to-many joins use splits this many times smaller, as output is the product of both sides.
_FAN_OUT_REFINEMENT = 25
# Push down up to this many keys as equality predicates; beyond that, use a range predicate.
_KEYS_PER_FILTER = 128
# Count rows by hash bucket so that each task can partially aggregate before the shuffle.
KEY_BUCKETS = 16_384
_BUCKETS_PER_TILE = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_tile_size(spark: SparkSession) -> int:
    """Return the number of input rows per task for operations that fan out."""
    return max(1, get_hot_key_threshold(spark) // _FAN_OUT_REFINEMENT)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> MeasuredFrame:
    """Return the digests and row counts of keys above the hot key threshold.

    The ``total`` metric counts hot key rows, and ``scanned`` counts all input rows. Only keys in
    buckets above the threshold are counted individually.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    digests = df.select(F.xxhash64(*keys))
    digests = digests.toDF("_digest").withColumn(
        "_bucket", F.pmod("_digest", KEY_BUCKETS)
    )
    bucket_counts = checkpoint_with_metrics(
        digests.groupBy("_bucket").count(), all=F.sum("count"), most=F.max("count")
    )
    hot_buckets = bucket_counts.frame.filter(F.col("count") > threshold)
    if (bucket_counts.metrics["most"] or 0) > threshold:
        counts = (
            digests.join(F.broadcast(hot_buckets), "_bucket", "semi")
            .groupBy("_digest")
            .count()
        )
        hot_keys = checkpoint_with_metrics(
            counts.filter(F.col("count") > threshold), total=F.sum("count")
        )
    else:
        hot_keys = MeasuredFrame(
            hot_buckets.toDF("_digest", "count"), 0, 0, {"total": None}
        )
    return replace(
        hot_keys,
        metrics=hot_keys.metrics | {"scanned": bucket_counts.metrics["all"] or 0},
    )


def with_hot_key_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: MeasuredFrame, count_col: str
) -> DataFrame:
    """Add each key's row count from :func:`find_hot_keys`, or null if the key is not hot."""
    counts = hot_keys.frame.toDF("_digest", count_col)
    return _join_stats_by_digest(
        df, F.xxhash64(*keys), counts, hot_keys.fits_broadcast()
    )


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_fits: bool = False,
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffle
    and nothing downstream relies on its partitioning. Joining a table to its own aggregate, which
    is common in graph algorithms, prevents this. An extra hash join key re-enables splitting
    without the counting pass of :func:`salted_join`, so prefer this join inside loops. As the
    leading integer key, the hash also resolves most sort comparisons. It is recomputed before and
    after the shuffle, so it adds no shuffle data.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Set ``right_fits`` if the right side has
    been measured as small enough to broadcast.
    """
    if right_fits:
        return left.join(F.broadcast(right), list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [F.hash(*on) == F.hash(*right_aliases.values())]
    conditions += [F.col(name) == F.col(alias) for name, alias in right_aliases.items()]
    reordered_left = left.select(
        *on, *(f"`{name}`" for name in left.columns if name not in on)
    )
    return reordered_left.join(
        right.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def prefilter_by_keys(
    df: DataFrame, probe: MeasuredFrame, on: Sequence[str]
) -> DataFrame:
    """Prune a large table at scan time, keeping at least the rows matching non-null ``probe`` keys.

    A predicate on the first key is pushed down, enabling data skipping on tables clustered by that
    key. Spark cannot broadcast the preserved side of an outer or anti join, so looking up a small
    batch in a stored table would otherwise shuffle the entire table.
    """
    first_key = F.col(on[0])
    key_values = probe.frame.select(first_key).distinct().take(_KEYS_PER_FILTER + 1)
    if len(key_values) > _KEYS_PER_FILTER:
        df = df.filter(
            first_key.between(
                *probe.frame.agg(F.min(first_key), F.max(first_key)).first()
            )
        )
    else:
        # Parquet skips pages per value for ORed equalities, but only by min/max range for IN.
        df = df.filter(_any_of([first_key == value for (value,) in key_values]))
    if not probe.fits_broadcast():
        return df
    return df.join(F.broadcast(probe.frame.select(*on)), list(on), "semi")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Salt the hot keys of ``left`` and join to ``right``, which should have few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The left side is read twice, so it
    should be a table or a checkpoint.
    """
    spark = left.sparkSession
    hot_keys = find_hot_keys(left, on)
    if not hot_keys.rows:
        return left.join(right, list(on), how)
    left, right = (
        with_hot_key_counts(df, on, hot_keys, "_rows") for df in (left, right)
    )
    num_splits = _get_split_count(spark, "_rows", get_hot_key_threshold(spark))
    left, right = _add_salt(left, "_salt", num_splits), _replicate_per_salt(
        right, "_salt", num_splits
    )
    return left.join(right, [*on, "_salt"], how).drop("_salt", "_rows")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_fits: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each hot key's matches into per-task tiles.

    AQE detects skew from input sizes, so it misses keys that are large only in the output. Both
    sides are read twice, so they should be tables or checkpoints. Set ``left_fits`` if the left
    side has been measured as small enough to broadcast, which avoids shuffling the right side.

    If ``rows`` gives the larger side's approximate row count, keys are counted and split by hash
    bucket, which shuffles far less. The few keys that share a bucket with a hot key are also split.
    """
    if left_fits:
        return F.broadcast(left).join(right, list(on))
    spark, digest = left.sparkSession, F.xxhash64(*on)
    tile_size = get_tile_size(spark)
    if rows is not None:
        digest = F.pmod(digest, _BUCKETS_PER_TILE * (rows // tile_size + 1))
    hot_keys = checkpoint_with_metrics(
        left.select(digest.alias("_digest"), F.lit(True).alias("is_left"))
        .union(right.select(digest, F.lit(False)))
        .groupBy("_digest")
        .agg(
            F.expr("count_if(is_left) AS _lefts"),
            F.expr("count_if(NOT is_left) AS _rights"),
        )
        .filter(f"greatest(_lefts, _rights) > {tile_size}")
    )
    if not hot_keys.rows:
        return left.join(right, list(on))
    can_broadcast = hot_keys.fits_broadcast()
    left, right = (
        _join_stats_by_digest(df, digest, hot_keys.frame, can_broadcast)
        for df in (left, right)
    )
    rows = _get_split_count(spark, "_lefts", tile_size)
    columns = _get_split_count(spark, "_rights", tile_size)
    left = _replicate_per_salt(_add_salt(left, "_row", rows), "_column", columns)
    right = _replicate_per_salt(_add_salt(right, "_column", columns), "_row", rows)
    # Fix the partition count so that AQE does not coalesce tiles with small input but large output.
    join_keys = [*on, "_row", "_column"]
    num_partitions = get_shuffle_partitions(spark)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column", "_lefts", "_rights")


def _join_stats_by_digest(
    df: DataFrame, digest: Column, stats: DataFrame, can_broadcast: bool
) -> DataFrame:
    hashed_df = df.withColumn("_digest", digest)
    return splittable_join(
        hashed_df, stats, ["_digest"], "left", right_fits=can_broadcast
    ).drop("_digest")


def _get_split_count(
    spark: SparkSession, count_col: str, rows_per_split: int
) -> Column:
    """Return the number of splits for a key, capped at enough to balance load across all tasks."""
    num_splits = F.ceil(F.greatest(count_col, F.lit(1)) / rows_per_split)
    return F.least(num_splits, F.lit(4 * get_shuffle_partitions(spark))).cast("int")


def _add_salt(df: DataFrame, salt_col: str, num_splits: Column) -> DataFrame:
    """Add a salt derived from the row hash, so that it is deterministic across task retries."""
    return df.withColumn(salt_col, F.pmod(F.hash(*df.columns), num_splits))


def _replicate_per_salt(df: DataFrame, salt_col: str, num_splits: Column) -> DataFrame:
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_splits - 1)))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree that is shallow enough for Spark to plan."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
