"""Versioned Parquet tables with atomic, numbered commits."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockweave.sources import files

_COMMIT_FOLDER = re.compile(r"(\d+)-(add|full)-(\d+)")
_CLUSTERED_PAGE_ROWS = 500


@dataclass(frozen=True)
class CommitTable:
    """A single-writer table stored as one Parquet subfolder per commit.

    A commit becomes visible once Spark writes its ``_SUCCESS`` marker, so readers never see
    partial writes and the table is always readable. Files are never overwritten or deleted.
    Writes are idempotent per commit number, so streaming batches are safe to retry.

    With a ``key``, appends are upserts: reads return the latest row per key. Rows matching the
    ``deleted`` predicate are filtered out. Keyed or clustered tables are compacted every
    ``compact_every`` commits, dropping superseded and deleted rows. With ``clustered_by``, each
    commit is sorted by that column and written in small pages to improve data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    compact_every: int = 100
    clustered_by: str | None = None
    deleted: str = "false"

    def append(self, df: DataFrame, number: int | None = None) -> int:
        """Append rows and return the commit number."""
        number = self._commit(df, "add", number)
        if (self.key or self.clustered_by) and (number + 1) % self.compact_every == 0:
            self.compact()
        return number

    def replace(self, df: DataFrame, number: int | None = None) -> int:
        """Replace the table's contents with a full snapshot and return the commit number."""
        return self._commit(df, "full", number)

    def compact(self) -> None:
        """Rewrite the current rows as a full snapshot so reads need not merge multiple commits.

        Earlier versions stay readable; cleanup is left to the storage retention policy.
        """
        number = self.last_commit()
        if number >= 0:
            self._write(self.read_with_commit(), "full", number)

    def last_commit(self, before: int | None = None) -> int:
        """Return the latest successful commit number (below ``before``, if set), or -1 if none."""
        return max(self._live_commits(before), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the version preceding commit ``before``."""
        return self.read_with_commit(before).drop("commit")

    def read_with_commit(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's commit number in a ``commit`` column."""
        folders = self._live_commits(before)
        df = self._scan(folders.values())
        if self.key and len(folders) > 1:
            # Use an aggregate rather than a window so Spark pushes key predicates down through it.
            latest_values = [
                F.max_by(name, "commit").alias(name)
                for name in df.drop(*self.key).columns
            ]
            df = df.groupBy(*self.key).agg(*latest_values).select(*df.columns)
        return df.filter(f"NOT ({self.deleted})")

    def size_bytes(self, before: int | None = None) -> int:
        """Return the total size in bytes of the files backing :meth:`read`."""
        folders = self._live_commits(before).values()
        return sum(files.size_bytes(self.spark, folder) for folder in folders)

    def written(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Read a range of commits, including superseded rows. Does not require a shuffle."""
        folders = [
            path
            for number, path in self._live_commits(before).items()
            if number > after
        ]
        return self._scan(folders).filter(F.col("commit") > after)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = f"{self.schema}, commit bigint"
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def _commit(self, df: DataFrame, commit_type: str, number: int | None) -> int:
        number = self.last_commit() + 1 if number is None else number
        columns = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        )
        self._write(
            df.select(*columns, F.lit(number).cast("long").alias("commit")),
            commit_type,
            number,
        )
        return number

    def _write(self, df: DataFrame, commit_type: str, number: int) -> None:
        attempt_folders = (
            f"{self.path}/{number:08d}-{commit_type}-{attempt}" for attempt in count()
        )
        folder = next(
            folder for folder in attempt_folders if not files.exists(self.spark, folder)
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.clustered_by:
            df = df.orderBy(self.clustered_by, *self.key)
            options["parquet.page.row.count.limit"] = str(_CLUSTERED_PAGE_ROWS)
        df.write.options(**options).parquet(folder)

    def _live_commits(self, before: int | None) -> dict[int, str]:
        """Map each commit to its first successful folder, from newest back to the last snapshot."""
        matches = filter(
            None,
            map(_COMMIT_FOLDER.fullmatch, files.list_folder(self.spark, self.path)),
        )
        commit_folders: dict[int, str] = {}
        for match in sorted(
            matches, key=lambda m: (-int(m[1]), m[2] != "full", int(m[3]))
        ):
            number = int(match[1])
            folder = f"{self.path}/{match[0]}"
            if number in commit_folders or (before is not None and number >= before):
                continue
            if files.exists(self.spark, f"{folder}/_SUCCESS"):
                commit_folders[number] = folder
                if match[2] == "full":
                    break
        return commit_folders
