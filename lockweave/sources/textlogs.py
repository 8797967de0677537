"""Read and write text logs as ``(log_file, line)`` DataFrames.

A log is either a single file, identified by its file name, or a ``log_file=<name>`` partition
folder of part files. The partitioned layout lets multiple tasks write one large log in parallel.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

_FOLDER_PREFIX = "log_file="
_BYTE_ORDER_MARK = "\ufeff"


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read logs from a file, folder or glob pattern, decompressing files as needed."""
    return _with_log_file(spark.read.text(path, recursiveFileLookup=True))


def follow_logs(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the logs that arrive in a folder. Each file must be complete when it appears."""
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_log_file(reader.text(folder, recursiveFileLookup=True))


def write_logs(lines: DataFrame, folder: str, *, append: bool = False) -> None:
    """Write lines partitioned by ``log_file``. The folder must not exist unless appending.

    Readers strip a byte order mark (BOM) at the start of a file. To preserve it, lines that begin
    with a BOM are written to separate part files, prefixed with an extra BOM for readers to strip.
    """
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    observation = Observation()
    lines = lines.select("log_file", "line")
    non_bom_lines = lines.observe(
        observation, F.count_if(has_bom).alias("marked")
    ).filter(~has_bom)
    non_bom_lines.write.partitionBy("log_file").mode(
        "append" if append else "errorifexists"
    ).text(folder)
    if observation.get["marked"]:
        row_number = F.row_number().over(Window.partitionBy("log_file").orderBy("line"))
        bom_prefix = F.when(row_number == 1, _BYTE_ORDER_MARK).otherwise("")
        bom_lines = lines.filter(has_bom).withColumn(
            "line", F.concat(bom_prefix, "line")
        )
        bom_lines.write.partitionBy("log_file").mode("append").text(folder)


def _with_log_file(df: DataFrame) -> DataFrame:
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    folder = F.substring_index(path_suffix, "/", 1)
    file_name = F.substring_index(path_suffix, "/", -1)
    # Folder names are percent-encoded twice: as a partition value, then as part of a URI.
    partition_value = _percent_decode(
        _percent_decode(F.substr(folder, F.lit(len(_FOLDER_PREFIX) + 1)))
    )
    log_file = F.when(folder.startswith(_FOLDER_PREFIX), partition_value).otherwise(
        _percent_decode(file_name)
    )
    return df.select(log_file.alias("log_file"), F.col("value").alias("line"))


def _percent_decode(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
