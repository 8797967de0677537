"""Reliable checkpoints on shared storage that truncate lineage and survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Partitions with fewer rows than this do not justify the task overhead.
_MIN_ROWS_PER_TASK = 10_000
_HUGE_ESTIMATE = re.compile(r"E\+\d{4}")
_spill_folder: ContextVar[str | None] = ContextVar("spool_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder: on a cluster, the other machines could
    not read it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lockweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def spill_to_parquet(
    df: DataFrame, spark: SparkSession, path: str, **options: str
) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back in the given session."""
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def spooling_to(folder: str) -> Iterator[None]:
    """Write this thread's columnar checkpoints to ``folder`` so they are deleted along with it."""
    token = _spill_folder.set(folder)
    try:
        yield
    finally:
        _spill_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory."""
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed = df.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a long loop,
    # the number grows large enough to dominate planning time. A Parquet round trip resets it.
    if _HUGE_ESTIMATE.search(
        checkpointed._jdf.queryExecution().analyzed().stats().toString()
    ):
        return spill_to_parquet(checkpointed, spark, new_scratch_path(spark, "spool"))
    return checkpointed


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    def fits_broadcast(self, copies: int = 1) -> bool:
        """Return whether the data size times ``copies`` is within the broadcast threshold."""
        return self.size_bytes * copies <= get_broadcast_threshold(
            self.frame.sparkSession
        )

    def subset(self, condition: str, num_rows: int) -> DataFrame:
        """Filter by ``condition`` and adjust the partition count for ``num_rows`` matching rows.

        Iterative broadcast joins never shuffle, so parallelism would not otherwise grow with the
        data.
        """
        filtered = self.frame.filter(condition)
        num_partitions = _get_partition_count(num_rows)
        target_partitions = min(
            num_partitions, get_shuffle_partitions(filtered.sparkSession)
        )
        if (
            target_partitions > 2
            and target_partitions > 2 * self.frame.rdd.getNumPartitions()
        ):
            return filtered.repartition(target_partitions)
        return filtered.coalesce(num_partitions)


def checkpoint_with_metrics(
    df: DataFrame, *drop_cols: str, columnar: bool = False, **metrics: Column
) -> MeasuredFrame:
    """Checkpoint a DataFrame, collecting its size and any extra ``metrics`` in the same pass.

    ``drop_cols`` are available to the metrics but excluded from the checkpoint. Set ``columnar`` to
    write Parquet, which is more compact for large data but is never cleaned up by Spark.
    """
    observation = Observation()
    observed_df = df.observe(
        observation,
        *_build_size_metrics(
            field for field in df.schema if field.name not in drop_cols
        ),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).drop(*drop_cols)
    if columnar:
        spark = df.sparkSession
        folder = _spill_folder.get() or get_shared_folder(spark)
        checkpointed = spill_to_parquet(
            observed_df, spark, f"{folder}/spool-{uuid.uuid4().hex}", compression="zstd"
        )
    else:
        checkpointed = checkpoint(observed_df)
    metric_values = observation.get
    num_rows = metric_values.pop("_rows")
    size_bytes = metric_values.pop("_bytes")
    return MeasuredFrame(
        checkpointed.coalesce(_get_partition_count(num_rows)),
        num_rows,
        size_bytes,
        metric_values,
    )


def measure_stored(df: DataFrame) -> MeasuredFrame:
    """Measure the size of a file-backed DataFrame without copying it."""
    return MeasuredFrame(df, *df.agg(*_build_size_metrics(df.schema)).first(), {})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _get_partition_count(num_rows: int) -> int:
    return num_rows // _MIN_ROWS_PER_TASK + 1


def _build_size_metrics(fields: Iterable[StructField]) -> tuple[Column, Column]:
    row_bytes = " + ".join(
        _build_byte_size_sql(f"`{field.name}`", field.dataType) for field in fields
    )
    return F.expr("count(1) AS _rows"), F.expr(
        f"coalesce(sum({row_bytes}), 0) AS _bytes"
    )


def _build_byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _build_byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        fixed_size_sql = f"16L + 8L * coalesce(array_size({expr}), 0)"
        if isinstance(data_type.elementType, NumericType):
            return fixed_size_sql
        return f"{fixed_size_sql} + octet_length(concat_ws(' ', CAST({expr} AS array<string>)))"
    if isinstance(data_type, MapType):
        return _build_byte_size_sql(f"CAST({expr} AS string)", StringType())
    return "1L" if isinstance(data_type, BooleanType) else "8L"
