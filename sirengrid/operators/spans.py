"""Range-based data skipping, to read only the stored history that a batch can overlap."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sirengrid.runtime import materialize
from sirengrid.sources.incremental import StepLog

# A batch's values are grouped into equal-width buckets, which are then merged into a few ranges.
BUCKETS = 4096
MAX_RANGES = 32


def compute_covering_ranges(
    batch: DataFrame, column: str, margin: int = 0
) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` inclusive ranges covering an integer column, padded by `margin`.

    The widest gaps are excluded, so a very late row only adds a small range around its own value.
    """
    low, high = batch.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    bucket_width = (high - low) // BUCKETS + 1
    buckets = batch.dropna(subset=column).groupBy(expr(f"{column} div {bucket_width}"))
    _, starts, ends = zip(
        *sorted(buckets.agg(F.min(column), F.max(column)).collect()), strict=True
    )
    gaps = {i: starts[i] - ends[i - 1] for i in range(1, len(starts))}
    widest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1]
    split_indices = sorted(i for i in widest_gap_indices if gaps[i] > 2 * margin + 1)
    bounds = zip([0, *split_indices], [*split_indices, len(starts)], strict=True)
    return [(starts[first] - margin, ends[stop - 1] + margin) for first, stop in bounds]


def any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR. An empty list evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def filter_to_batch_ranges(
    history: DataFrame, batch: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter `history` to the batch's covering ranges, so Parquet statistics can skip the rest."""
    ranges = compute_covering_ranges(batch, column, margin)
    return history.filter(
        any_of([col(column).between(low, high) for low, high in ranges])
    )


def deduplicate_across_batches(
    seen_log: StepLog, step: int, batch: DataFrame, key: str
) -> DataFrame:
    """Append to the log and return the rows whose key did not appear in an earlier batch.

    Rows that share a key must be exact duplicates. They are combined before the shuffle, and seen
    keys are stored in a table rather than in streaming state, so they never have to expire.
    """
    df = batch.select(seen_log.schema.names).distinct()
    if step > 0:
        df = materialize(df)
        df = df.join(
            filter_to_batch_ranges(seen_log.read(before=step), df, seen_log.order),
            key,
            "left_anti",
        )
    return seen_log.append(step, df)
