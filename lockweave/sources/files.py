"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lockweave.plans.checkpoints import new_scratch_path

_COPY_BUFFER_BYTES = 1 << 20


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the Spark part files in a folder, sorted by partition index."""
    names = [name for name in list_folder(spark, folder) if name.startswith("part-")]
    names.sort(key=lambda name: (int(name.split("-")[1]), name))
    return [f"{folder}/{name}" for name in names]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in the shared scratch space and delete it on exit."""
    folder = new_scratch_path(spark, "temporary")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def concat_and_publish(
    spark: SparkSession, part_files: Iterable[str], path: str
) -> None:
    """Concatenate files into ``path``, replacing an existing file only once the write completes.

    Bytes are streamed through a fixed-size buffer and never decoded or fully loaded into memory.
    """
    hadoop = spark._jvm.org.apache.hadoop
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(f"{path} is a folder, not a file")
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        output_stream = fs.create(temp_path, False)
        try:
            for part_file in part_files:
                part_fs, part_path = _get_filesystem_and_path(spark, part_file)
                input_stream = part_fs.open(part_path)
                try:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
                finally:
                    input_stream.close()
        finally:
            output_stream.close()
        rename_enum = getattr(hadoop.fs, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            fs.makeQualified(temp_path), fs.makeQualified(target_path), options
        )
    except Exception:
        fs.delete(temp_path, False)
        raise
