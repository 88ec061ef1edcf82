"""Runtime utilities shared by the jobs: scratch space, checkpoints, metrics and concurrency."""

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import NamedTuple, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from sirengrid.sources.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


class SizeLimit(NamedTuple):
    """A size limit in bytes that can be overridden in the session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# The maximum bytes to broadcast, and to sort in a single task.
BROADCAST_LIMIT = SizeLimit("spark.sirengrid.broadcastBytes", 128 * 2**20)
RANGE_LIMIT = SizeLimit("spark.sirengrid.rangeBytes", 32 * 2**20)
# Multiline CSV files are not splittable across tasks, so each file must stay small.
CSV_FILE_LIMIT = SizeLimit("spark.sirengrid.csvFileBytes", 64 * 2**20)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the durable directory shared by all executors, and set it up for checkpointing."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="sirengrid-")
    if checkpoint_dir is None or not Files(spark).overlap(shared_dir, checkpoint_dir):
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Zip this package into the shared directory and add it to the executors' Python path.

    Skipped if the package was loaded from an archive (e.g. `--py-files`), as executors already have it.
    """
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        Files(spark).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(Files(spark).qualified(path))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


@cache
def spare_loaded_libraries() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Spark runs GC after every task, and scanning pandas and pyarrow takes longer than a short task.
    """
    gc.freeze()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on `rows`.

    They are exact in a job's final stage. Before a shuffle, tasks retried after executor loss are
    double-counted, so use such metrics only for reporting, never to compute results.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so it can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class SizedTable(NamedTuple):
    """A materialized table with its row count and its approximate size in memory."""

    table: DataFrame
    n_rows: int
    n_bytes: int


def materialize_with_size(
    rows: DataFrame, extra_bytes: Column | None = None
) -> SizedTable:
    """Materialize `rows`, computing the row count and estimated size in the same pass.

    The estimate covers fixed-width and string columns; `extra_bytes` adds each row's nested data size.
    """
    row_bytes = lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    if extra_bytes is not None:
        row_bytes += extra_bytes
    rows, observation = observe_metrics(
        rows, n_rows=count("*"), n_bytes=F.sum(row_bytes)
    )
    table = materialize(rows)
    return SizedTable(table, observation.get["n_rows"], observation.get["n_bytes"] or 0)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return the results in input order."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        # Each action needs its own copy of the local properties, which Spark mutates as it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
