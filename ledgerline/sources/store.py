"""Atomic updates of job outputs on plain Parquet.

Parquet has no MERGE and cannot be overwritten while it is being read. Instead, a job writes new
folders alongside the existing ones, then commits a versioned manifest listing each table's folders.
Readers use the latest version. An interrupted job leaves only unreferenced folders, and committed
data is never modified or deleted.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.operators.frames import create_local_dataframe, union_all
from ledgerline.schemas import Table
from ledgerline.sources.files import Folder
from ledgerline.sources.scratch import new_scratch_dir

_COMMITS_DIR = "commits"
_DATA_DIR = "data"

_TARGET_FILE_BYTES = 128 * 1024 * 1024
# Compact a `split` output partition when its file count exceeds this multiple of the target count.
_MAX_FRAGMENTATION = 32
# Maximum number of folders per table before `compact` merges some of them.
MAX_FOLDERS = 16

# A partitioned write sorts each task's rows unless the task stays below this many open files.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Store:
    """The latest committed snapshot of the tables under `root`, plus uncommitted changes.

    Open a new instance for each unit of work. Only one writer is supported at a time: committing
    from a stale snapshot raises `FileExistsError`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        last_commit = self._root.last_match(f"{_COMMITS_DIR}/*.json")
        self.version = int(last_commit.removesuffix(".json")) if last_commit else 0
        self.restore(self.version)

    def restore(self, version: int) -> None:
        """Reset the working state to the snapshot at `version`. Version 0 is the empty store."""
        manifest = self._read_commit(version)
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self.properties: dict = manifest.get("properties", {})

    def commit(self, **properties) -> None:
        """Commit all changes atomically, with progress metadata for the next run to resume from."""
        self.properties.update(properties)
        manifest = {"folders": self._folders, "properties": self.properties}
        self._root.create_text(
            _get_commit_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version += 1

    def paths(self, table_name: str) -> list[str]:
        """Return the paths of a table's folders, oldest first."""
        return [self._path(folder) for folder in self._folders.get(table_name, [])]

    def read(self, table: Table) -> DataFrame:
        """Read `table`, returning an empty DataFrame if it was never written."""
        return self._read(table, self._folders.get(table.name, []))

    def size(self, table_name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(
            Folder(self.spark, path).usage("")[1] for path in self.paths(table_name)
        )

    def clear(self, *table_names: str) -> None:
        """Truncate tables without deleting their files. Existing DataFrames remain valid."""
        self._folders |= {name: [] for name in table_names}

    def move(self, source: str, target: str) -> None:
        """Reassign the folders of `source` to `target` as its newest. Only metadata changes."""
        self._folders.setdefault(target, []).extend(self._folders.pop(source))

    def link(self, table_name: str, path: str) -> None:
        """Register external Parquet data with a table. The data is never copied or modified."""
        self._add(table_name, Folder(self.spark, path).uri)

    def new_folder(self, table_name: str) -> str:
        """Register a new folder with a table and return its path for the caller to write to."""
        return self._path(self._add(table_name, self._fresh_name()))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to `table` and return a DataFrame backed by the new files."""
        folder = self._add(table.name, self._fresh_name())
        table.conform(df).write.parquet(self._path(folder))
        return self._read(table, [folder])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite `table` with `df` and return a DataFrame backed by the new files."""
        self.clear(table.name)
        return self.append(table, df)

    def split(
        self, df: DataFrame, condition: Column, matched: Table, unmatched: Table
    ) -> DataFrame:
        """Append each row to `matched` or `unmatched` in one pass and return the matched rows."""
        folder = self._fresh_name()
        flagged_df = df.withColumn("matches", condition.eqNullSafe(True))
        flagged_df.write.partitionBy("matches").parquet(self._path(folder))
        self._add_side(unmatched, f"{folder}/matches=false")
        return self._add_side(matched, f"{folder}/matches=true")

    def distribute(
        self, df: DataFrame, column: str, tables: Sequence[Table]
    ) -> list[Table]:
        """Append each row to the table named in `column` and return the tables that received rows.

        Runs in one pass with no sort. The files contain all columns; each table reads only its own.
        """
        folder = self._fresh_name()
        conf = df.sparkSession.conf
        original_max_writers = conf.get(_MAX_FILE_WRITERS_CONF)
        conf.set(_MAX_FILE_WRITERS_CONF, len(tables) + 1)
        try:
            df.write.partitionBy(column).parquet(self._path(folder))
        finally:
            conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)
        updated_tables = []
        for table in tables:
            if self._root.exists(partition_dir := f"{folder}/{column}={table.name}"):
                self._add(table.name, partition_dir)
                updated_tables.append(table)
        return updated_tables

    def compact(
        self,
        table: Table,
        transform: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Compact a table's newest folders once it has more than `MAX_FOLDERS`.

        An old folder is skipped while it is larger than all later ones combined, so the cost scales
        with the appended data rather than the table size. `transform` may filter the compacted
        rows; its second argument indicates whether they make up the whole table.
        """
        folders = self._folders.get(table.name, [])
        if len(folders) <= MAX_FOLDERS:
            return
        sizes = [self._root.usage(folder)[1] for folder in folders]
        num_skipped = 0
        while num_skipped < MAX_FOLDERS // 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        merged_df = self._read(table, folders[num_skipped:])
        self._folders[table.name] = folders[:num_skipped]
        self.append(
            table, transform(merged_df, num_skipped == 0) if transform else merged_df
        )

    def stale_folders(self, keep: Iterable[int] = ()) -> list[str]:
        """Return the data folders not referenced by the latest commit or any version in `keep`.

        Folders being staged for the next commit are always excluded.
        """
        referenced = set()
        for version in (self.version, *keep):
            for folders in self._read_commit(version).get("folders", {}).values():
                referenced |= {
                    folder.split("/")[1]
                    for folder in folders
                    if _is_managed_folder(folder)
                }
        return [
            self._path(f"{_DATA_DIR}/{name}")
            for name in self._root.names_in(_DATA_DIR)
            if name not in referenced and int(name.split("-")[0]) <= self.version
        ]

    def _read_commit(self, version: int) -> dict:
        return (
            json.loads(self._root.read_text(_get_commit_path(version)))
            if version
            else {}
        )

    def _add_side(self, table: Table, folder: str) -> DataFrame:
        """Register a `split` partition, compacting it if the tasks wrote too many small files."""
        if not self._root.exists(folder):
            return self._read(table, [])
        df = self._read(table, [folder])
        file_count, size_bytes = self._root.usage(folder)
        target_file_count = math.ceil(size_bytes / _TARGET_FILE_BYTES)
        if file_count > _MAX_FRAGMENTATION * target_file_count:
            return self.append(table, df.coalesce(target_file_count))
        self._add(table.name, folder)
        return df

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], table.schema)
        managed_paths = [
            self._path(folder) for folder in folders if _is_managed_folder(folder)
        ]
        # External data may have its own partition layout, so scan each linked path separately.
        scans = [
            managed_paths,
            *([folder] for folder in folders if not _is_managed_folder(folder)),
        ]
        reader = self.spark.read.schema(table.schema)
        return table.conform(union_all(reader.parquet(*scan) for scan in scans if scan))

    def _add(self, table_name: str, folder: str) -> str:
        self._folders.setdefault(table_name, []).append(folder)
        return folder

    def _path(self, folder: str) -> str:
        return f"{self._root.uri}/{folder}" if _is_managed_folder(folder) else folder

    def _fresh_name(self) -> str:
        return f"{_DATA_DIR}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"


def open_output_store(spark: SparkSession, out_dir: str | None, name: str) -> Store:
    """Open the store at `<out_dir>/<name>`, or a new one in scratch space if `out_dir` is unset."""
    return Store(
        spark, f"{out_dir}/{name}" if out_dir else new_scratch_dir(spark, name)
    )


def publish(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Commit `df` as the only table of a store (see `open_output_store`) and read it back."""
    store = open_output_store(df.sparkSession, out_dir, name)
    written_df = store.replace(Table(name, df.schema), df)
    store.commit()
    return written_df


def _is_managed_folder(folder: str) -> bool:
    return folder.startswith(f"{_DATA_DIR}/")


def _get_commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:08d}.json"
