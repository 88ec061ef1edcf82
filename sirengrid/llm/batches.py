"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirengrid.runtime import ship_library, spare_loaded_libraries

# Process text in slices small enough for their arrays to fit in the CPU cache.
SLICE_BYTES = 2**19

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

Columns = Sequence[np.ndarray | pa.Array | list]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous slices of roughly `target_size` each, without splitting any row."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of `texts` of roughly `target_bytes` each."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        target_bytes,
    )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + count - 1` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list array's flattened values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return np.asarray(pc.list_flatten(list_array)), counts_to_offsets(lengths)


def rows_to_columns(rows: Iterable[Sequence]) -> list[list]:
    """Transpose rows into columns, returning an empty list if there are no rows."""
    return list(map(list, zip(*rows, strict=True)))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch from NumPy, Arrow or Python columns. Empty input produces an empty batch."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns or [[]] * len(schema), schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already configured.

    Each task holds several off-heap copies of a batch, in both the JVM and Python.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release a task's memory when it finishes.

    Python workers are reused across tasks, and Arrow's default allocator would retain its peak
    allocation through all later stages.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()
    spare_loaded_libraries()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields columns instead of record batches."""
    prepare_session(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from (
                to_record_batch(columns, arrow_schema)
                for columns in func(batches)
                if columns
            )

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their `text` column."""
    for batch in batches:
        yield from (batch[span] for span in slice_texts(batch["text"], target_bytes))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of a DataFrame with a `text` column to zero or more rows of `schema`."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, target_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each string to a struct of `schema`.

    It is marked nondeterministic only to stop Catalyst from re-evaluating it inside a filter.
    """
    prepare_session(spark)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            to_record_batch(func(texts[span]), arrow_schema)
            for span in slice_texts(texts)
        ]
        return pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from map(process_batch, batches)

    return arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply a function that yields rows to each group. Groups must be bounded in size.

    Rows are sorted by key so groups can share batches, which is much cheaper than one batch per
    group when most groups are tiny. Keys must not be null. Set `n_partitions` for small but
    expensive groups, which adaptive query execution would otherwise coalesce into a single task.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        group_batches, group_key = [], None
        for batch in batches:
            key_columns = [np.asarray(batch[key]) for key in keys]
            key_changed = np.any(
                [column[1:] != column[:-1] for column in key_columns], axis=0
            )
            results = []
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                key = [column[start] for column in key_columns]
                if group_batches and key != group_key:
                    results += func(pa.Table.from_batches(group_batches))
                    group_batches = []
                group_batches.append(batch[start:end])
                group_key = key
            yield rows_to_columns(results)
        if group_batches:
            yield rows_to_columns(func(pa.Table.from_batches(group_batches)))

    partitioned_df = (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*keys), process_partition, schema
    )
