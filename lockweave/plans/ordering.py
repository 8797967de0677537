"""Ranking and running aggregates that avoid shuffling a whole table or hot key to one partition."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)
from lockweave.plans.joins import (
    KEY_BUCKETS,
    get_hot_key_threshold,
    find_hot_keys,
    with_hot_key_counts,
)
from lockweave.session import overridden

TASK_ROWS_SETTING = "spark.lockweave.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
# Chunks are hash partitioned, so several are needed per task to balance the load.
_CHUNKS_PER_TASK = 4

Aggregate = Callable[[Column | str], Column]
Prepare = Callable[[DataFrame], DataFrame]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "pos"
) -> DataFrame:
    """Sort a DataFrame and add a global row number starting at 1.

    Rows are numbered within each partition. Only partition counts are collected to compute offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(output_col, offset + F.col(output_col) % 2**_ROW_BITS)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number as ``pos``.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("pos", row_number).filter(F.col("pos") <= n)
    return top_rows.withColumn("pos", F.col("pos").cast("long"))


@dataclass(frozen=True)
class RunningAggregator:
    """Computes running aggregates over the preceding rows per key. See :func:`scan_in_order`."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    chunked_rows: int = 0

    def look_back(
        self, df: DataFrame, **aggs: tuple[Aggregate, Column | str]
    ) -> DataFrame:
        """Add a running aggregate column for each ``name=(aggregate, value)``.

        The aggregate must be ``F.sum``, ``F.min`` or ``F.max``. The current row is excluded, and
        the result is null if there is no preceding non-null value.
        """
        group_keys = [*self.keys, "_chunk"] if self.chunked_rows else list(self.keys)
        window = _build_preceding_window(group_keys, self.order)
        running_cols = {
            name: agg(value).over(window) for name, (agg, value) in aggs.items()
        }
        if not self.chunked_rows:
            return df.withColumns(running_cols)

        chunk_totals = df.groupBy(*group_keys).agg(
            *(agg(value).alias(name) for name, (agg, value) in aggs.items())
        )
        chunk_window = _build_preceding_window(self.keys, ["_chunk"])
        prefix_cols = (
            agg(name).over(chunk_window).alias(name) for name, (agg, _) in aggs.items()
        )
        prefixes = checkpoint_with_metrics(
            chunk_totals.select(*group_keys, F.struct(*prefix_cols).alias("_carried"))
        )
        prefix_df = (
            F.broadcast(prefixes.frame) if prefixes.fits_broadcast() else prefixes.frame
        )
        repartitioned = repartition_by_keys(df, group_keys, self.chunked_rows)
        joined = repartitioned.withColumns(running_cols).join(prefix_df, group_keys)
        combiners = {F.sum: _add_null_safe, F.min: F.least, F.max: F.greatest}
        return joined.withColumns(
            {
                name: combiners[agg](F.col(name), F.col(f"_carried.{name}"))
                for name, (agg, _) in aggs.items()
            }
        ).drop("_carried")


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[DataFrame, RunningAggregator], DataFrame],
    prepare: Prepare = lambda rows: rows.distinct(),
) -> DataFrame:
    """Apply an order-dependent transform to the distinct rows of each non-null key.

    Regular keys need one shuffle, shared by the deduplication, windows and any aggregation by key.
    Hot keys are split into sorted, evenly sized chunks. Each chunk is scanned independently and
    combined with the aggregates of the preceding chunks. ``transform`` runs on both sets and must
    treat keys independently. The input is read multiple times, so it should be cheap to scan, such
    as a filtered table or a checkpoint. Pass ``prepare`` to replace the deduplication with custom
    per-key preprocessing.
    """
    with scale_shuffle_partitions(df.sparkSession, KEY_BUCKETS):
        hot_keys = find_hot_keys(df, keys)
    regular_df, hot_chunks = split_hot_keys(df, keys, order_by, prepare, hot_keys)
    result = transform(regular_df, RunningAggregator(keys, order_by))
    if hot_chunks is None:
        return result
    aggregator = RunningAggregator(
        keys, order_by, chunked_rows=hot_keys.metrics["total"]
    )
    return result.unionByName(transform(hot_chunks, aggregator).drop("_chunk"))


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    prepare: Prepare = lambda rows: rows.distinct(),
    hot_keys: MeasuredFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys, partitioned by key, and hot keys (``None`` if there are none).

    Both sets are deduplicated by default. Hot key rows are range partitioned into even chunks of
    bounded size, numbered in order as ``_chunk``. Pass ``hot_keys`` to reuse existing counts.
    """
    spark = df.sparkSession
    hot_keys = hot_keys or find_hot_keys(df, keys)
    num_regular_rows = hot_keys.metrics["scanned"] - (hot_keys.metrics["total"] or 0)
    if not hot_keys.rows:
        return prepare(repartition_by_keys(df, keys, num_regular_rows)), None
    counted_df = with_hot_key_counts(df, keys, hot_keys, "_rows")
    regular_df = prepare(
        repartition_by_keys(
            counted_df.filter("_rows IS NULL").drop("_rows"), keys, num_regular_rows
        )
    )
    hot_df = prepare(counted_df.filter("_rows IS NOT NULL").drop("_rows"))
    with scale_shuffle_partitions(spark, hot_keys.metrics["total"]):
        num_tasks = min(
            get_shuffle_partitions(spark),
            hot_keys.metrics["total"] // get_hot_key_threshold(spark),
        )
        hot_chunks = hot_df.repartitionByRange(
            _CHUNKS_PER_TASK * num_tasks, *keys, *order_by
        )
        return regular_df, checkpoint(
            hot_chunks.withColumn("_chunk", F.spark_partition_id())
        )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by key, scaling the partition count with ``num_rows`` to bound partition size.

    AQE sizes partitions by compressed bytes, while a stage's sorts and aggregations need many times
    that in memory. It also never exceeds the session's shuffle partition count.
    """
    spark = df.sparkSession
    num_partitions = _get_partition_count(spark, num_rows)
    if num_partitions == 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def scale_shuffle_partitions(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise the session's shuffle partition count if ``num_rows`` rows require it.

    Unlike :func:`repartition_by_keys`, this allows partial aggregation before the shuffle.
    """
    num_partitions = _get_partition_count(spark, num_rows)
    if num_partitions <= get_shuffle_partitions(spark):
        return nullcontext()
    return overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def _get_partition_count(spark: SparkSession, num_rows: int) -> int:
    return (
        num_rows // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK)))
        + 1
    )


def _build_preceding_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
