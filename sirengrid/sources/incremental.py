"""Parquet tables updated incrementally in numbered, idempotent steps.

Steps start at 0, like streaming batch IDs. Concurrent writers to a table are not supported.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, year
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sirengrid.runtime import materialize, create_small_dataframe
from sirengrid.sources.files import Files
from sirengrid.sources.tables import (
    PARQUET,
    repartition_for_write,
    load_table,
    replace_partitions,
    build_writer,
)

PARTITION_COL = "part"

# Compaction fan-in: the number of sorted runs merged into one run of the next level.
RUNS_PER_LEVEL = 8


def month_partition(column: str) -> Column:
    """Return a yyyyMM partition value for a date or timestamp column, e.g. 201907."""
    return year(column) * 100 + month(column)


def _as_struct(schema: str | StructType) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def _count_committed_steps(files: Files, path: str) -> int:
    """Count committed steps by binary search over commit markers, avoiding a directory listing."""

    def is_uncommitted(step: int) -> bool:
        return not files.exists(f"{path}/done/{step}.json")

    upper_bound = 1
    while not is_uncommitted(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_uncommitted)


def _get_run_names(n_steps: int) -> list[str]:
    """Return the names of the active runs after `n_steps` steps, oldest first.

    Each digit of `n_steps` in base `RUNS_PER_LEVEL` gives the number of runs at that level.
    """
    runs, level = [], 0
    while n_steps:
        n_steps, n_runs = divmod(n_steps, RUNS_PER_LEVEL)
        runs[:0] = [f"run-{level}-{index}" for index in range(n_runs)]
        level += 1
    return runs


class StepLog:
    """An append-only table stored as runs sorted by the `order` column, with tiered compaction.

    Each step writes a new run. Every 8th step also compacts the previous seven runs, every 64th
    includes the next level too, and so on. The run count and write amplification therefore grow
    logarithmically with the number of steps. Superseded runs are no longer read, and their
    directories are reused. Filters on `order` skip most of the data in each run.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, order: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)
        self.order = order
        self._files = Files(spark)

    def n_steps(self) -> int:
        """Return the number of committed steps."""
        return _count_committed_steps(self._files, self.path)

    def append(self, step: int, rows: DataFrame) -> DataFrame:
        """Append a step's rows unless it is already committed, and return the stored rows."""
        commit_path = f"{self.path}/done/{step}.json"
        if not self._files.exists(commit_path):
            *unchanged_runs, target_run = _get_run_names(step + 1)
            rows = rows.to(self.schema).withColumn("step", lit(step).cast("bigint"))
            if runs_to_compact := _get_run_names(step)[len(unchanged_runs) :]:
                rows = self._compact(self._load(runs_to_compact).union(rows), step)
                rows = rows.repartitionByRange(self.order)
            build_writer(rows.sortWithinPartitions(self.order), PARQUET).save(
                self._folder(target_run)
            )
            self._files.commit_note(commit_path, {})
        return self.read_step(step)

    def read_step(self, step: int) -> DataFrame:
        """Read the rows of a single committed step."""
        n_steps = self.n_steps()
        runs = (
            _get_run_names(n_steps)[-1:]
            if step == n_steps - 1
            else _get_run_names(n_steps)
        )
        return self._load(runs).filter(col("step") == step).drop("step")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed steps, or only those earlier than `before` if given."""
        df = self._load(_get_run_names(self.n_steps()))
        return (df if before is None else df.filter(col("step") < before)).drop("step")

    def _compact(self, rows: DataFrame, step: int) -> DataFrame:
        return rows

    def _folder(self, run: str) -> str:
        return f"{self.path}/rows/{run}"

    def _load(self, runs: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("step", LongType())])
        if not runs:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, runs))


class VersionedTable(StepLog):
    """A merge-on-read table with one row per key, where each step writes only its incoming rows.

    Each step appends at most one version per `key`. `combine` reduces the versions of a key to one
    row and must be associative. It is applied on read, and its result is persisted on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema, key)
        self._combine = combine

    def current(self) -> DataFrame:
        """Return the current row for each key. Filters on the key are pushed down to the scan."""
        versions = self.read()
        is_compacted = len(_get_run_names(self.n_steps())) <= 1
        return versions if is_compacted else self._combine(versions).to(self.schema)

    def _compact(self, rows: DataFrame, step: int) -> DataFrame:
        merged = self._combine(rows.drop("step")).to(self.schema)
        return merged.withColumn("step", lit(step).cast("bigint"))


class KeyedTable:
    """A copy-on-write table with one row per key, where a step rewrites only affected partitions.

    `partition` is an integer expression over columns that are immutable for a given key. Updated
    partitions are staged before being copied into the table, so an interrupted copy loses no data:
    retrying the step copies them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        partition: Column,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)
        self.key, self.partition = list(key), partition
        self._files = Files(spark)
        self._rows = f"{path}/rows"

    def has_applied(self, step: int) -> bool:
        """Return whether the step has been committed."""
        return self._files.exists(f"{self.path}/done/{step}.json")

    def next_step(self) -> int:
        """Recover any staged but uncommitted step, and return the next step number."""
        step = _count_committed_steps(self._files, self.path)
        return step + 1 if self._resume(step) else step

    def read(self) -> DataFrame:
        """Read the full table."""
        if not self.has_applied(0):
            return create_small_dataframe(self.spark, [], self.schema)
        return self._load(self._rows).drop(PARTITION_COL)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that `rows` map to."""
        return self._read_partitions(self._partitions_of(rows))

    def upsert(
        self,
        step: int,
        rows: DataFrame,
        removed: DataFrame | None = None,
        reread: bool = False,
    ) -> None:
        """Delete the keys in `removed`, then upsert `rows` by key.

        Set `reread` to skip checkpointing when the rows are read directly from storage.
        """
        changes = rows.withColumn("_keep", lit(True))
        if removed is not None:
            deletions = removed.withColumn("_keep", lit(False))
            changes = changes.unionByName(deletions, allowMissingColumns=True)

        def apply_changes(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
            upserts = incoming.filter("_keep").select(self.schema.names)
            if existing is None:
                return upserts
            return existing.join(incoming, self.key, "left_anti").unionByName(upserts)

        self._apply(step, changes, apply_changes, reread)

    def merge(
        self,
        step: int,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        reread: bool = False,
    ) -> None:
        """Merge in `rows`, one per key. `combine` reduces existing and new rows to one per key."""

        def merge_changes(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
            return (
                incoming
                if existing is None
                else combine(existing.unionByName(incoming))
            )

        self._apply(step, rows.select(self.schema.names), merge_changes, reread)

    def _apply(
        self,
        step: int,
        changes: DataFrame,
        update_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
        reread: bool = False,
    ) -> None:
        if self.has_applied(step) or self._resume(step):
            return
        if step == 0:
            self._write(update_fn(None, changes), self._rows)
            self._mark_applied(step)
            return
        if not self.has_applied(step - 1):
            raise RuntimeError(
                f"{self.path} cannot take step {step} before step {step - 1}"
            )
        if not reread:
            changes = materialize(changes)
        partitions = self._partitions_of(changes)
        with self._files.work_folder(f"{self.path}/staged") as staging_dir:
            self._write(
                update_fn(self._read_partitions(partitions), changes), staging_dir
            )
            manifest = {"folder": staging_dir, "partitions": partitions}
            self._files.commit_note(f"{self.path}/staged/{step}.json", manifest)
            self._publish(step, **manifest)

    def _resume(self, step: int) -> bool:
        manifest = self._files.read_note(f"{self.path}/staged/{step}.json")
        if manifest is not None:
            self._publish(step, **manifest)
        return manifest is not None

    def _publish(self, step: int, folder: str, partitions: list[int]) -> None:
        replace_partitions(self._load(folder), self._rows, PARTITION_COL)
        for partition in partitions:
            if not self._files.exists(f"{folder}/{PARTITION_COL}={partition}"):
                empty_df = create_small_dataframe(self.spark, [], self.schema)
                build_writer(empty_df, PARQUET).save(
                    f"{self._rows}/{PARTITION_COL}={partition}"
                )
        self._mark_applied(step)

    def _mark_applied(self, step: int) -> None:
        self._files.commit_note(f"{self.path}/done/{step}.json", {})

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return sorted(
            value for (value,) in rows.select(self.partition).distinct().collect()
        )

    def _read_partitions(self, partitions: list[int]) -> DataFrame:
        return (
            self._load(self._rows)
            .filter(col(PARTITION_COL).isin(partitions))
            .drop(PARTITION_COL)
        )

    def _load(self, folder: str) -> DataFrame:
        schema = StructType([*self.schema, StructField(PARTITION_COL, IntegerType())])
        return load_table(self.spark, folder, schema, PARQUET)

    def _write(self, rows: DataFrame, folder: str) -> None:
        df = rows.to(self.schema).withColumn(PARTITION_COL, self.partition)
        build_writer(repartition_for_write(df, PARTITION_COL), PARQUET).partitionBy(
            PARTITION_COL
        ).save(folder)
