"""Transactional storage for the Parquet tables that the jobs maintain.

Spark cannot update Parquet in place, and overwriting a folder loses data if the job fails midway.
Every write therefore goes to a new folder, and each step (transaction) commits a small JSON manifest
listing the current folders of each table. Until then, readers and restarted jobs see the previous snapshot.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime
from functools import cache
from hashlib import sha256
from math import ceil
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from boardtape.sources.folders import Folder, UniqueFolder
from boardtape.sources.scratch import new_scratch_path, scratch_scope
from boardtape.tables import INPUT_TABLES, Table

TARGET_FILE_BYTES = 128 << 20
# An append or merge compacts a partition once it has more folders of small files than this.
MAX_SMALL_FOLDERS = 30
# Each task writes one file per table partition. Data spanning more partitions than this is rebalanced first.
MAX_FILES_PER_TASK = 64
# A task appending to wide partitions keeps up to this many files open before falling back to a sort.
MAX_OPEN_FILES = 8
# Partitioned tables are the large ones, so they use this codec instead of Snappy unless the session sets one.
LARGE_TABLE_CODEC = "zstd"

_INPUT_NAMES = {table.name for table in INPUT_TABLES}


class Warehouse:
    """Read and write the tables under ``root``.

    Input tables that no job has written yet are read from the read-only ``source``: another warehouse,
    or a folder containing ``<name>.parquet``. It defaults to the source of the last commit, then to
    ``root``, so a plain folder of tables can be opened too. Only one process can write at a time; a
    concurrent writer fails on commit and can safely be retried.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self._steps = Folder(spark, f"{root}/steps")
        self.root = self._steps.path.removesuffix("/steps")
        source = Folder(spark, source).path if source else self.root
        self._given_source = None if source == self.root else source
        self._lock = RLock()
        self._in_step = False
        self._step_number = 0
        self._written: list[UniqueFolder] = []
        self._extent = cache(lambda path: Folder(spark, path).extent())
        self._load()

    @classmethod
    def for_run(
        cls, spark: SparkSession, source: str, target: str | None
    ) -> "Warehouse":
        """Open the warehouse at ``target``, or one in scratch space for a dry run if no target is given."""
        return cls(spark, target or new_scratch_path(spark, "warehouse"), source)

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, pruning folders outside ``partitions``."""
        return self._scan(table, self._select(table, partitions))

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the table partitions that the rows of ``df`` belong to."""
        return self.read(table, self.partitions_of(table, df))

    def partitions(self, table: Table) -> set[int]:
        """Return the table partitions that contain rows written by jobs."""
        return set(self._folders(table).values()) - {None}

    def partitions_of(self, table: Table, df: DataFrame) -> list[int] | None:
        """Return the partition values of ``df``, or None (no pruning) if the table has no partitions yet."""
        if not self.partitions(table):
            return None
        return _collect_partition_values(table, df)

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot. Any others are old versions for the owner to clean up."""
        return sorted(path for folders in self._tables.values() for path in folders)

    def version(self, *tables: Table, partitions: Collection[int] | None = None) -> str:
        """Return a hash that changes whenever the tables, or their ``partitions``, are written here or at the source."""
        fingerprints = []
        for table in tables:
            for path in sorted(self._select(table, partitions)):
                is_managed = path.startswith(f"{self.root}/{table.name}/")
                fingerprints.append(
                    [
                        self._relative(path),
                        None if is_managed else Folder(self.spark, path).extent(),
                    ]
                )
        return sha256(json.dumps(fingerprints).encode()).hexdigest()

    def holds(self, table: Table) -> bool:
        """Return whether a job has written the table to this warehouse."""
        return table.name in self._tables

    def check_columns(self, *tables: Table) -> None:
        """Raise ``ValueError`` if a table is missing declared columns, which would silently read as null."""
        errors = []
        for table in tables:
            actual_columns = self.spark.read.parquet(*self._folders(table)).columns
            if missing := [
                name for name in table.columns if name not in actual_columns
            ]:
                errors.append(f"{table.name} lacks {', '.join(missing)}")
        if errors:
            raise ValueError("; ".join(errors))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, filling missing columns with null, and return the rows as written."""
        with self.step():
            with (
                _concurrent_partition_writes(df.sparkSession)
                if table.wide_partitions
                else nullcontext()
            ):
                appended_df = self.replace(
                    table, df, partitions=(), gather=not table.wide_partitions
                )
            self.compact(table, MAX_SMALL_FOLDERS)
        return appended_df

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        with self.step():
            self._tables[table.name] = {}

    def drop_partitions(self, table: Table, partitions: Collection[int]) -> None:
        """Drop the given ``partitions`` from the table. Only partitions written by jobs are affected."""
        with self.step():
            self._exchange(
                table,
                [
                    path
                    for path, part in self._folders(table).items()
                    if part in partitions
                ],
                {},
            )

    def append_unseen(self, table: Table, df: DataFrame) -> None:
        """Append only the rows that are not already stored, so that reruns are idempotent."""
        with self.step():
            if self.holds(table):
                df = table.conform(df).exceptAll(self.read(table))
            self.append(table, df)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the table, or the given ``partitions``, with ``df`` and return the rows as written.

        ``gather`` rebalances each partition into a few files at the cost of a shuffle. It can be disabled
        for data that is evenly distributed across tasks, unless ``spans_many_partitions`` is true for it.
        """
        with self.step():
            new_folders = self._write(table, table.conform(df), gather)
            self._exchange(table, self._select(table, partitions), new_folders)
        return self._scan(table, list(new_folders))

    def merge(
        self, table: Table, df: DataFrame, superseded: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, deleting stored rows whose key is in ``superseded`` (by default, ``df`` itself).

        Only partitions with deletes are rewritten. Pass ``superseded`` if the old rows are in different
        partitions than their replacements, or if many rows of ``df`` are known to be inserts. Both
        DataFrames are evaluated more than once, so materialize expensive ones.

        Rows still read from the source are partitioned as part of the merge. Partitions without deletes
        are just copied, and only their keys are joined.
        """
        superseded = df if superseded is None else superseded
        with self.step():
            affected_partitions = self.partitions_of(table, superseded)
            stored_df = self.read(table, affected_partitions).alias("stored")
            join_condition = expr(
                " AND ".join(f"stored.{name} <=> gone.{name}" for name in table.key)
            )
            delete_keys_df = superseded.select(*table.key).alias("gone")
            if table.partition and None in self._folders(table).values():
                rewrite_partitions = _collect_partition_values(
                    table, stored_df.join(delete_keys_df, join_condition, "left_semi")
                )
                needs_rewrite = (
                    expr(table.partition).isin(rewrite_partitions).eqNullSafe(True)
                )
                unchanged_df, stored_df = stored_df.filter(
                    ~needs_rewrite
                ), stored_df.filter(needs_rewrite)
                self.replace(
                    table,
                    unchanged_df,
                    affected_partitions,
                    gather=spans_many_partitions(table, unchanged_df),
                )
                affected_partitions = ()
            retained_df = stored_df.join(delete_keys_df, join_condition, "left_anti")
            self.replace(
                table, retained_df.unionByName(table.conform(df)), affected_partitions
            )
            self.compact(table, MAX_SMALL_FOLDERS)

    def compact(
        self, table: Table, max_folders: int = 0, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact each partition that has more than ``max_folders`` folders of small files.

        Files of about ``file_bytes`` are skipped, so the cost scales with the appended data rather than
        the table size, and a second call is a no-op. Each task packs up to ``file_bytes`` of small files
        into one, without a shuffle.
        """

        def get_fragmented_partitions() -> list[int | None]:
            folder_counts = Counter(self._tables.get(table.name, {}).values())
            return [
                partition
                for partition, count in folder_counts.items()
                if count > max_folders
            ]

        if not get_fragmented_partitions():
            return
        with self.step():
            if table.partition and None in self._folders(table).values():
                self.replace(table, self.read(table))
            for partition in get_fragmented_partitions():
                self._merge_small_files(table, partition, max_folders, file_bytes)

    def remove_replaced(self) -> None:
        """Delete the folders written by this instance that no table references any more.

        Call this between transactions, once no DataFrame from an earlier snapshot is still needed.
        """
        with self._lock:
            if self._in_step:
                raise RuntimeError(
                    "replaced folders are needed until the step is published"
                )
            self._load()
            live_paths = {path.rpartition("/")[0] for path in self.live_folders()}
            for folder in self._written:
                if folder.path not in live_paths:
                    folder.remove()
            self._written = [
                folder for folder in self._written if folder.path in live_paths
            ]

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run the block as a transaction: commit its writes and ``marks`` atomically, or roll back on failure.

        Reads through this instance see uncommitted changes. A nested step joins the outer transaction.
        """
        with self._lock:
            if self._in_step:
                yield
                return
            self._load()
            self._in_step = True
            try:
                yield
                self._publish()
            except BaseException:
                self._load()
                raise
            finally:
                self._in_step = False

    def run_once(
        self, job_name: str, run_id: int | datetime, action: Callable[[], object]
    ) -> bool:
        """Run ``action`` in one transaction, unless the job has committed this batch ID or run time, or a later one."""
        if isinstance(run_id, datetime):
            run_id = int(run_id.timestamp())
        with self._lock:
            self._load()
            if job_name in self.marks and self.marks[job_name] >= run_id:
                return False
            with scratch_scope(self.spark), self.step():
                action()
                self.marks[job_name] = run_id
            return True

    def _load(self) -> None:
        # Manifests are numbered consecutively, so an exponential search finds the latest without listing them.
        stride = 1
        while stride:
            if self._steps.has(f"{self._step_number + stride}.json"):
                self._step_number += stride
                stride *= 2
            else:
                stride //= 2
        manifest = (
            json.loads(self._steps.read_text(f"{self._step_number}.json"))
            if self._step_number
            else {}
        )
        self._source = self._given_source or self._absolute(manifest.get("source", "."))
        self._tables: dict[str, dict[str, int | None]] = {
            name: {
                self._absolute(path): partition for path, partition in folders.items()
            }
            for name, folders in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, int | str | dict[str, str]] = manifest.get("marks", {})

    def _publish(self) -> None:
        tables = {
            name: {
                self._relative(path): partition for path, partition in folders.items()
            }
            for name, folders in self._tables.items()
        }
        manifest = {
            "source": self._relative(self._source),
            "marks": self.marks,
            "tables": tables,
        }
        self._steps.create_text(
            f"{self._step_number + 1}.json", json.dumps(manifest, indent=1)
        )

    def _relative(self, path: str) -> str:
        """Make paths under the root relative, so that a warehouse can be moved or copied."""
        return (
            f".{path.removeprefix(self.root)}"
            if f"{path}/".startswith(f"{self.root}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.root + path[1:] if path.startswith(".") else path

    def _folders(self, table: Table) -> dict[str, int | None]:
        """Map each folder of the table to its partition value, or to None if it is unpartitioned."""
        if self.holds(table):
            return self._tables[table.name]
        if table.name not in _INPUT_NAMES:
            return {}
        if self._source == self.root:
            return {f"{self.root}/{table.name}.parquet": None}
        return Warehouse(self.spark, self._source)._folders(table)

    def _select(self, table: Table, partitions: Collection[int] | None) -> list[str]:
        if partitions is None:
            return list(self._folders(table))
        selected_partitions = {None, *partitions} if partitions else set()
        return [
            path
            for path, partition in self._folders(table).items()
            if partition in selected_partitions
        ]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.frame(self.spark)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _exchange(
        self,
        table: Table,
        removed_paths: Collection[str],
        new_folders: dict[str, int | None],
    ) -> None:
        folders, removed_paths = self._folders(table) | new_folders, set(removed_paths)
        self._tables[table.name] = {
            path: part for path, part in folders.items() if path not in removed_paths
        }

    def _merge_small_files(
        self, table: Table, partition: int | None, max_folders: int, file_bytes: int
    ) -> None:
        folder_stats = {
            path: self._extent(path) for path in self._select(table, [partition])
        }
        small_paths = [
            path
            for path, stats in folder_stats.items()
            if 2 * stats.size < stats.files * file_bytes
        ]
        target_file_count = ceil(
            sum(folder_stats[path].size for path in small_paths) / file_bytes
        )
        suffix = f"-by{file_bytes}"
        is_compacted = len(small_paths) == 1 and f"{suffix}-" in self._relative(
            small_paths[0]
        )
        if (
            len(small_paths) > max_folders
            and not is_compacted
            and sum(folder_stats[path].files for path in small_paths)
            > target_file_count
        ):
            reader = Warehouse(
                _create_file_packing_session(self.spark, file_bytes), self.root
            )
            df = reader._scan(table, small_paths).withColumn(
                "part", lit(partition or 0)
            )
            self._exchange(table, small_paths, self._store(table, df, suffix))

    def _write(
        self, table: Table, df: DataFrame, gather: bool
    ) -> dict[str, int | None]:
        if table.partition is None:
            return self._store(table, df.withColumn("part", lit(0)))
        if not gather:
            return self._store(table, df.withColumn("part", expr(table.partition)))
        # Rebalancing splits large partitions across more tasks and avoids tiny files for small ones.
        salt = expr(f"pmod(xxhash64({', '.join(table.key)}), {table.writers})")
        salted_df = df.withColumns({"part": expr(table.partition), "writer": salt})
        return self._store(
            table, salted_df.hint("rebalance", "part", "writer").drop("writer")
        )

    def _store(
        self, table: Table, df: DataFrame, suffix: str = ""
    ) -> dict[str, int | None]:
        """Write one folder per ``part`` value. An empty DataFrame produces none."""
        folder = UniqueFolder(
            self.spark, f"{self.root}/{table.name}", f"{self._step_number + 1}{suffix}"
        )
        self._written.append(folder)
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", LARGE_TABLE_CODEC
        )
        df.write.partitionBy("part").parquet(
            folder.path, compression=codec if table.partition else None
        )
        return {
            f"{folder.path}/{name}": (
                int(name.removeprefix("part=")) if table.partition else None
            )
            for name in folder.names()
        }


def spans_many_partitions(table: Table, df: DataFrame) -> bool:
    """Return whether ``df`` spans so many partitions that writing it without a rebalance would create tiny files."""
    return len(_collect_partition_values(table, df)) > MAX_FILES_PER_TASK


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot of a warehouse, or from a folder of Parquet tables."""
    warehouse = Warehouse(spark, folder)
    return [warehouse.read(table) for table in tables]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from a warehouse or a folder of Parquet tables."""
    return Warehouse(spark, folder).read(table)


def _collect_partition_values(table: Table, df: DataFrame) -> list[int]:
    return [row[0] for row in df.selectExpr(table.partition).distinct().collect()]


@contextmanager
def _concurrent_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers to avoid sorting by partition, unless the session already configures them."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def _create_file_packing_session(spark: SparkSession, task_bytes: int) -> SparkSession:
    """Clone the session so that its scans pack ``task_bytes`` of files into each task, however small the files are."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
