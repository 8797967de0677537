"""Run NumPy and Arrow code in Spark tasks with bounded memory and aggregate the results."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so process it in small slices.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "5m"

BLOCK_SCHEMA = "start long, numbers binary"
_BLOCK_LENGTH = 4096


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, aliased as ``text``."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Several copies of each batch are held outside the executor's heap.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    return df


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. Larger texts get their own."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        candidate_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(candidate_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], max_bytes):
            yield batch[chunk]


def annotate(
    df: DataFrame,
    text_col: str,
    schema: str,
    annotate_fn: Callable[[pa.Array], Iterable[tuple]],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns without a shuffle. ``annotate_fn`` returns one tuple per text."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @F.arrow_udf(struct_type)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for chunk in slice_by_bytes(texts, max_bytes)
            for row in annotate_fn(texts[chunk])
        ]
        return pa.array(rows, arrow_type)

    temp_col = f"_{uuid.uuid4().hex}"
    return (
        limit_arrow_batch_size(df)
        .withColumn(temp_col, annotate_udf(sanitize_text(text_col)))
        .withColumns({name: F.col(temp_col)[name] for name in struct_type.names})
        .drop(temp_col)
    )


def array_to_blocks(array: np.ndarray) -> pa.RecordBatch:
    """Encode an array as compressed ``BLOCK_SCHEMA`` rows, omitting all-zero blocks."""
    flat = array.ravel()
    blocks = {
        start: flat[start : start + _BLOCK_LENGTH]
        for start in range(0, len(flat), _BLOCK_LENGTH)
    }
    nonzero = {
        start: _compress_array(block) for start, block in blocks.items() if block.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(list(nonzero), pa.int64()),
            "numbers": pa.array(nonzero.values(), pa.binary()),
        }
    )


def sum_blocks(blocks: DataFrame, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Sum the per-task arrays encoded by :func:`array_to_blocks`.

    Executors reduce by block, so the driver collects one array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, compressed in zip(batch["start"].to_pylist(), batch["numbers"]):
                sums[start] = sums.get(start, np.float64(0)) + _decompress_array(
                    compressed.as_py(), dtype
                )
        if sums:
            compressed = [
                _compress_array(block.astype(dtype)) for block in sums.values()
            ]
            yield pa.record_batch({"start": list(sums), "numbers": compressed})

    total = np.zeros(shape, dtype)
    for start, compressed in (
        blocks.repartition("start").mapInArrow(sum_partition, BLOCK_SCHEMA).collect()
    ):
        total.ravel()[start : start + _BLOCK_LENGTH] = _decompress_array(
            compressed, dtype
        )
    return total


def _compress_array(array: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, since its high-order bytes tend to be similar."""
    return zstandard.compress(
        array.view(np.uint8).reshape(len(array), -1).T.tobytes(), 1
    )


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return np.frombuffer(
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
    max_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-size array with ``accumulate``. Requires a ``text`` column."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in split_batches(batches, max_bytes):
            accumulate(total, batch)
        yield array_to_blocks(total)

    return sum_blocks(
        limit_arrow_batch_size(df).mapInArrow(aggregate_partition, BLOCK_SCHEMA),
        shape,
        dtype,
    )


class _PickleByValue:
    """Pickles a value with its class definitions, which a broadcast would pickle by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def lent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value for a single iteration and destroy the broadcast on exit."""
    broadcast = share(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, priority: Column, sample_size: int) -> DataFrame:
    """Return distinct rows with the ``sample_size`` lowest priorities, sorting only priorities."""
    lowest_priorities = (
        df.select(priority.alias("priority"))
        .distinct()
        .orderBy("priority")
        .limit(sample_size)
    )
    cutoff = lowest_priorities.agg(F.max("priority")).first()[0]
    return df.where(priority <= F.lit(cutoff)).distinct()
