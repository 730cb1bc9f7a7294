"""Merge-on-read upserts on plain Parquet: each write adds a directory, and reads merge the directories by key.

Write cost therefore scales with the size of the change, not of the table. A write is committed only once its marker
file exists, so an interrupted write leaves the table unchanged. Every 16 writes are compacted into one directory,
every 16 of those are compacted again, and so on, which keeps both the directory count and write amplification low.

A table can also be hash-bucketed by its key. Each large directory is then split into buckets of roughly equal size,
sorted by key, and a read for specific keys scans only their buckets.
"""

import posixpath
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.narrowing import prefilter_by_keys
from tidemark.operators.skew import get_rows_per_task
from tidemark.sources.files import Files
from tidemark.sources.tables import create_empty_df

WRITE_NO_COLUMN = "write_no"
_COMPACTION_FACTOR = 16
_MAX_BUCKETS = 2**14


class _Part(NamedTuple):
    """A data directory covering writes ``first`` to ``last``. Its metadata is encoded in its marker file name."""

    first: int
    last: int
    folder: str
    write_id: str
    buckets: int

    @classmethod
    def named(cls, marker: str) -> "_Part":
        first, last, location, write_id = marker.split(".", 3)
        folder, _, num_buckets = location.partition("-")
        return cls(int(first), int(last), folder, write_id, int(num_buckets or 1))

    @property
    def marker(self) -> str:
        location = self.folder if self.buckets == 1 else f"{self.folder}-{self.buckets}"
        return f"current/{self.first}.{self.last}.{location}.{self.write_id}"


class MergeTable:
    """A keyed merge-on-read table that supports one writer at a time.

    ``merge`` reduces rows from multiple writes to one row per key and must be associative. Its input has the extra
    column ``write_no``, which orders the writes. Directories under ``data`` with no marker under ``current`` are
    retained for in-flight readers and may be expired later. A ``private`` table has no such readers, so its writer
    deletes the directories it wrote as soon as they are superseded. ``key`` names the column that the table is
    bucketed by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        private: bool = False,
        key: str | None = None,
    ):
        self._spark = spark
        self._files = Files(spark, path)
        self._schema = f"{schema}, {WRITE_NO_COLUMN} bigint"
        self._merge = merge
        self._private = private
        self._key = key

    def read(
        self,
        wanted: DataFrame | None = None,
        pick: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table, merged to one row per key.

        ``wanted`` enables best-effort pruning: the result includes every row whose ``key`` appears in it, but may
        include others. ``pick`` is an optional filter that drops keys before the merge.
        """
        parts = self._parts()
        df = self._scan(parts, wanted)
        df = pick(df) if pick else df
        return (self._merge(df) if len(parts) > 1 else df).select(*df.columns[:-1])

    def read_unmerged(self, wanted: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but return the unmerged rows of all writes, avoiding a shuffle."""
        return self._scan(self._parts(), wanted).drop(WRITE_NO_COLUMN)

    def read_newest(self) -> DataFrame:
        """Read only the directory that contains the latest write."""
        return self._scan(self._parts()[-1:]).drop(WRITE_NO_COLUMN)

    def has_write(self, write_id: str) -> bool:
        """Return whether a write with this id has been committed."""
        is_current = any(part.write_id == write_id for part in self._markers())
        return is_current or self._files.exists(f"superseded/{write_id}")

    def upsert(self, df: DataFrame, write_id: str | None = None) -> None:
        """Upsert rows, which must be unique by key. A write whose ``write_id`` is already committed is skipped."""
        write_id = write_id or uuid.uuid4().hex
        if self.has_write(write_id):
            return
        write_no = self._next_number()
        self._add(df, write_no, write_no, write_id)
        compaction_span = 1
        while write_no % (compaction_span * _COMPACTION_FACTOR) == 0:
            compaction_span *= _COMPACTION_FACTOR
        parts_to_compact = [
            part for part in self._parts() if part.first > write_no - compaction_span
        ]
        if len(parts_to_compact) > 1:
            self._add(
                self._merge(self._scan(parts_to_compact)),
                parts_to_compact[0].first,
                write_no,
                f"{write_id}-folded",
            )

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        write_id = write_id or uuid.uuid4().hex
        if not self.has_write(write_id):
            self._add(df, 1, self._next_number(), write_id)

    def clear(self, write_id: str) -> None:
        """Truncate the table."""
        if not self.has_write(write_id):
            data_dir = self._files.new_folder("data")
            self._files.make_folder(data_dir)
            self._commit(
                _Part(
                    1,
                    self._next_number(),
                    posixpath.basename(data_dir),
                    write_id,
                    buckets=1,
                )
            )

    def _add(
        self, df: DataFrame, first_write_no: int, last_write_no: int, write_id: str
    ) -> None:
        markers_before = self._markers()
        data_dir, num_buckets = self._write(
            df.withColumn(WRITE_NO_COLUMN, F.lit(last_write_no).cast("bigint"))
        )
        if self._markers() != markers_before:
            raise RuntimeError(
                f"another writer changed {self._files.root} meanwhile, so this write was not applied"
            )
        self._commit(
            _Part(
                first_write_no,
                last_write_no,
                posixpath.basename(data_dir),
                write_id,
                num_buckets,
            )
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write a new data directory, then rewrite it into buckets if the observed row count requires it."""
        data_dir = self._files.new_folder("data")
        observation = Observation()
        if self._key is None:
            df.write.parquet(self._files.path(data_dir))
            return data_dir, 1
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._files.path(data_dir)
        )
        num_buckets = min(
            _MAX_BUCKETS,
            2
            ** (observation.get["rows"] // get_rows_per_task(self._spark)).bit_length(),
        )
        if num_buckets == 1:
            return data_dir, 1
        bucketed_dir = self._files.new_folder("data")
        bucketed = (
            self._read_folders([data_dir])
            .withColumn("bucket", self._bucket(num_buckets))
            .hint("rebalance", "bucket")
        )
        bucketed.sortWithinPartitions("bucket", self._key).write.partitionBy(
            "bucket"
        ).parquet(self._files.path(bucketed_dir))
        self._files.discard(data_dir)
        return bucketed_dir, num_buckets

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(num_buckets))

    def _commit(self, part: _Part) -> None:
        self._files.write_text(part.marker)
        for superseded in set(self._markers()) - set(self._parts()):
            self._files.move(superseded.marker, f"superseded/{superseded.write_id}")
            if self._private:
                self._files.discard(f"data/{superseded.folder}")

    def _next_number(self) -> int:
        return max((part.last for part in self._markers()), default=0) + 1

    def _markers(self) -> list[_Part]:
        return [_Part.named(marker) for marker in self._files.children("current")]

    def _parts(self) -> list[_Part]:
        """Return the active parts, oldest first, excluding any superseded by a newer part."""
        parts = []
        for part in sorted(self._markers(), key=lambda part: (-part.last, part.first)):
            if not parts or part.last < parts[0].first:
                parts.insert(0, part)
        return parts

    def _scan(self, parts: list[_Part], wanted: DataFrame | None = None) -> DataFrame:
        if wanted is None or all(part.buckets == 1 for part in parts):
            return self._read_folders([f"data/{part.folder}" for part in parts])
        # Bucket counts are powers of two, so a key's bucket at the maximum count determines it at any smaller count.
        fine_bucket_ids = [
            bucket
            for (bucket,) in wanted.select(self._bucket(_MAX_BUCKETS))
            .distinct()
            .collect()
        ]
        df = self._read_folders(
            [
                data_dir
                for part in parts
                for data_dir in self._folders_with(part, fine_bucket_ids)
            ]
        )
        return prefilter_by_keys(
            df,
            wanted,
            [self._key],
            total=get_rows_per_task(self._spark) * sum(part.buckets for part in parts),
        )

    def _folders_with(self, part: _Part, fine_bucket_ids: list[int]) -> list[str]:
        bucket_ids = sorted({bucket % part.buckets for bucket in fine_bucket_ids})
        if 2 * len(bucket_ids) > part.buckets:
            return [f"data/{part.folder}"]
        return list(
            filter(
                self._files.exists,
                (f"data/{part.folder}/bucket={bucket}" for bucket in bucket_ids),
            )
        )

    def _read_folders(self, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._files.path, data_dirs), recursiveFileLookup=True
        )
