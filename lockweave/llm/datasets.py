"""Parquet datasets in a corpus directory. Each may have additional columns.

``documents``   doc_id, text, lang, source
``labels``      doc_id, toxic (0 or 1)
``benchmark``   item_id, text
``pages``       page_id, url, html
``embeddings``  vec_id, embedding (a numeric array)
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return true for documents in ``fold``, assigned by CRC-32 of the id modulo ``num_folds``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
