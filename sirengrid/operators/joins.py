"""Joins between a large, possibly skewed table and one whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sirengrid.runtime import (
    BROADCAST_LIMIT,
    materialize,
    materialize_with_size,
    observe_metrics,
    shuffle_partitions,
)

# Hot keys are split into salt buckets of a quarter of an average task's rows, subject to a minimum size.
SALT_BUCKETS_PER_TASK = 4
MIN_SALT_BUCKET_ROWS = 64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    extra_bytes: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key.

    The table is materialized and measured first. A small table is broadcast, which avoids
    shuffling `rows`. Otherwise a sort-merge join reshuffles both sides, the plan that adaptive
    query execution (AQE) needs to split a hot key of `rows` across tasks. If `spread_by` is set,
    a large table uses `salted_join` instead and must have each key's row count in `n_rows`.
    """
    table, _, n_bytes = materialize_with_size(table, extra_bytes)
    can_broadcast = n_bytes <= BROADCAST_LIMIT.of(table.sparkSession)
    if spread_by and not can_broadcast:
        return salted_join(rows, table, on, spread_by, how)
    hinted_table = broadcast(table) if can_broadcast else table.hint("merge")
    return rows.join(hinted_table, list(on), how)


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to their aggregate, which has one row per key with its row count in `n_rows`.

    Hot keys are salted with a hash of the `spread_by` columns, and their summary rows are
    replicated for each salt. There can be at most four hot keys per shuffle partition, so their
    list is broadcast. Unlike AQE skew handling, this also balances the shuffle files.
    """
    n_rows = col("n_rows")
    summary, metrics = observe_metrics(
        summary, total=F.sum(n_rows), largest=F.max(n_rows)
    )
    summary = materialize(summary)
    n_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
    bucket_size = max((metrics.get["total"] or 0) // n_buckets, MIN_SALT_BUCKET_ROWS)
    if (metrics.get["largest"] or 0) <= bucket_size:
        return rows.join(summary, list(on), how)

    n_salts = ceil(n_rows / bucket_size)
    hot_keys = broadcast(
        summary.filter(n_rows > bucket_size).select(*on, n_salts.alias("_salt"))
    )
    salt = coalesce(pmod(xxhash64(*spread_by), col("_salt")), lit(0))
    salted = rows.join(hot_keys, list(on), "left").withColumn("_salt", salt)
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
