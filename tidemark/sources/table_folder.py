"""A directory of plain data files with idempotent appends and crash-safe overwrites.

Spark's append mode duplicates rows when a stream replays a batch, and its overwrite mode deletes the old files before
the new ones exist. Here Spark writes to a hidden staging directory first. A manifest then records the commit, the new
files are moved in, and the files they replace are archived under ``_replaced`` for rollback. A commit interrupted
after its manifest is written is completed by the next one; until then readers may see both old and new rows.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import Files
from tidemark.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

_PENDING_CHANGES_DIR = "_changes/open"
_COMPLETED_CHANGES_DIR = "_changes/done"
_PARALLEL_MOVES = 16
# Duplicate rows compress very well, so a size limit alone could leave a file with too many rows for one task to read.
_MAX_ROWS_PER_FILE = 10_000_000


class TableFolder:
    """A file-based table that any engine can read, optionally partitioned by the column ``partition_by``.

    If a partitioned table is given a ``writer`` name, each commit logs and persists its row counts per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        max_rows_per_file: int | None = None,
        writer: str | None = None,
    ):
        self._spark = spark
        self._files = Files(spark, path)
        self._schema = schema
        self._partition_by = partition_by
        self._format = file_format
        self._writer = writer
        self._options = {
            "compression": "snappy" if file_format == "parquet" else "none",
            "maxRecordsPerFile": max_rows_per_file or _MAX_ROWS_PER_FILE,
        }

    def create(self) -> None:
        """Create the table directory if needed, so that the table reads as empty before its first write."""
        self._files.make_folder()

    def entries(self) -> list[str]:
        """List the table's partition directory names, or its file names if it is unpartitioned."""
        return self._files.children()

    def read(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or files without listing the others."""
        reader = (
            self._spark.read.schema(self._schema)
            .format(self._format)
            .option("lineSep", "\n")
        )
        if entries is None or not self._files.exists():
            return reader.load(self._files.root)
        if not entries:
            return create_empty_df(self._spark, self._schema)
        return reader.option("basePath", self._files.root).load(
            [self._files.path(entry) for entry in entries]
        )

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append rows without modifying existing files. Idempotent per ``write_id``."""
        if write_id is None and self._writer is None:
            self._write(df, self._files.root)
        elif not self.complete(write_id := write_id or uuid.uuid4().hex):
            self._change(df, write_id, replaced=[])

    def amend(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        write_id: str,
        entries: Sequence[str] | None = None,
        apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Delete one matching row per row of ``deletes_df`` and insert ``inserts_df``. Idempotent per ``write_id``.

        Only files containing a matching row are rewritten. ``entries`` limits the scan, which defaults to the whole table.
        """
        if self.complete(write_id):
            return
        self.complete_replacements()
        existing_df = self.read(entries).withColumn("_file", F.input_file_name())
        matched_df = existing_df.join(deletes_df, deletes_df.columns, "left_semi")
        affected_files = [
            self._relative(uri)
            for (uri,) in matched_df.select("_file").distinct().collect()
        ]
        retained_df = (
            self.read(affected_files).select(*deletes_df.columns).exceptAll(deletes_df)
        )
        self._change(
            apply_layout(retained_df.unionByName(inserts_df)), write_id, affected_files
        )

    def complete(self, write_id: str) -> bool:
        """Finish any pending commit for ``write_id`` and return whether that id has been committed."""
        if self._files.exists(f"{_PENDING_CHANGES_DIR}/{write_id}"):
            self._complete(write_id)
        return self._files.exists(f"{_COMPLETED_CHANGES_DIR}/{write_id}")

    def reports(self) -> DataFrame:
        """Return the net ``rows`` added per ``partition`` for each completed commit by a named ``writer``."""
        schema = "writer string, gained map<string,bigint>"
        if self._files.exists(_COMPLETED_CHANGES_DIR):
            manifests = self._spark.read.schema(schema).json(
                self._files.path(_COMPLETED_CHANGES_DIR)
            )
        else:
            manifests = create_empty_df(self._spark, schema)
        return manifests.select(
            "writer", F.explode("gained").alias("partition", "rows")
        )

    def replace(self, df: DataFrame, existing_df: DataFrame | None = None) -> None:
        """Overwrite the whole table, or only the input files of ``existing_df``, a result of :meth:`read`.

        Files appended since ``existing_df`` was read are preserved. Only one replacement may run on a table at a time.
        """
        if existing_df is None:
            self.complete_replacements()
            existing_df = self.read() if self.entries() else None
        if existing_df is None:
            self.append(df)
            return
        self._change(
            df,
            f"replace-{uuid.uuid4().hex}",
            [self._relative(uri) for uri in existing_df.inputFiles()],
        )

    def complete_replacements(self) -> None:
        """Finish any interrupted replacement. Call this before reading rows in order to replace them."""
        for write_id in self._files.children(_PENDING_CHANGES_DIR):
            if write_id.startswith("replace-"):
                self._complete(write_id)

    def _change(self, df: DataFrame, write_id: str, replaced: list[str]) -> None:
        staging_dir = self._files.new_folder("_staging")
        self._write(df, self._files.path(staging_dir))
        manifest = {
            "staging": staging_dir,
            "added": self._data_files(staging_dir),
            "replaced": replaced,
        }
        if self._writer is not None:
            row_deltas = self._rows_per_partition(
                self._spark.read.schema(self._schema).parquet(
                    self._files.path(staging_dir)
                )
            )
            row_deltas.subtract(
                self._rows_per_partition(self.read(replaced)) if replaced else {}
            )
            manifest |= {"writer": self._writer, "gained": row_deltas}
        self._files.write_text(f"{staging_dir}/_note", json.dumps(manifest))
        self._files.move(f"{staging_dir}/_note", f"{_PENDING_CHANGES_DIR}/{write_id}")
        self._complete(write_id)
        self._files.discard(staging_dir)

    def _complete(self, write_id: str) -> None:
        manifest = json.loads(
            self._files.read_text(f"{_PENDING_CHANGES_DIR}/{write_id}")
        )
        self._move_remaining(
            {f"{manifest['staging']}/{name}": name for name in manifest["added"]}
        )
        self._move_remaining(
            {name: f"_replaced/{write_id}/{name}" for name in manifest["replaced"]}
        )
        self._files.move(
            f"{_PENDING_CHANGES_DIR}/{write_id}", f"{_COMPLETED_CHANGES_DIR}/{write_id}"
        )
        for partition_value, row_delta in sorted(manifest.get("gained", {}).items()):
            partition_dir = self._files.path(f"{self._partition_by}={partition_value}")
            logger.info(
                "%s added %d rows to %s", manifest["writer"], row_delta, partition_dir
            )

    def _rows_per_partition(self, df: DataFrame) -> Counter[str]:
        """Count rows per partition value. Only the file footers are read."""
        counts = df.groupBy(self._partition_by).count()
        return Counter(
            dict(
                counts.select(
                    F.col(self._partition_by).cast("string"), "count"
                ).collect()
            )
        )

    def _relative(self, uri: str) -> str:
        return unquote("/".join(uri.split("/")[-2 if self._partition_by else -1 :]))

    def _move_remaining(self, moves: dict[str, str]) -> None:
        def move_if_exists(source: str) -> None:
            if self._files.exists(source):
                self._files.move(source, moves[source])

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_if_exists, moves))

    def _data_files(self, directory: str) -> list[str]:
        entries = self._files.children(directory)
        if not self._partition_by:
            return entries
        return [
            f"{entry}/{name}"
            for entry in entries
            for name in self._files.children(f"{directory}/{entry}")
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.save(
            path,
            self._format,
            mode="append",
            partitionBy=self._partition_by,
            **self._options,
        )
