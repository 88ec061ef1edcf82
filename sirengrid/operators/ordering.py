"""Running totals, row numbers and exact quantiles that never sort a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from sirengrid.operators.joins import lookup
from sirengrid.runtime import RANGE_LIMIT, materialize, materialize_with_size

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum `running_<name>` and group total `total_<name>` for each of `sum_cols`.

    `order_by` must be unique within a group, and neither group keys nor summed values may be null.
    A table too large for one task is range-partitioned evenly, regardless of group sizes. Each
    partition is summed independently, then offset by the totals of the preceding partitions.
    """
    max_partition_bytes = RANGE_LIMIT.of(df.sparkSession)
    df, _, n_bytes = materialize_with_size(df)
    if n_bytes <= max_partition_bytes:
        return _sum_in_windows(df, sum_cols, order_by, group_by)

    # Range boundaries are sampled, so materialize to give both branches below the same partitions.
    partitioned = df.repartitionByRange(
        math.ceil(n_bytes / max_partition_bytes), *group_by, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    partition_keys = [*group_by, "_range"]
    subtotals = partitioned.groupBy(partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = _sum_in_windows(subtotals, sum_cols, ["_range"], group_by).select(
        *partition_keys,
        *(
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(*_RUNNING_FRAME)
    )
    running_cols = {
        f"running_{name}": col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    with_totals = lookup(partitioned, offsets, partition_keys, "inner").withColumns(
        running_cols
    )
    return with_totals.drop("_range", *(f"_before_{name}" for name in sum_cols))


def _sum_in_windows(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[str | Column],
    group_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(window.rowsBetween(*frame))
            for prefix, frame in (
                ("running", _RUNNING_FRAME),
                ("total", _UNBOUNDED_FRAME),
            )
            for name in sum_cols
        }
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column], first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order, starting at `first`."""
    counted = with_running_totals(df.withColumn("one", lit(1)), ["one"], order_by)
    row_number = (col("running_one") + (first - 1)).cast("int")
    return counted.select(*df.columns, row_number.alias(output_col))


def histogram(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group and value, with its count `n` and the running totals for `quantile`.

    Rows are weighted by `weight_col`, if given. Aggregating first reduces a skewed group to its
    distinct values before the shuffle.
    """
    n = count("*") if weight_col is None else F.sum(weight_col)
    counts = df.groupBy(*group_by, value_col).agg(n.alias("n"))
    return with_running_totals(counts, ["n"], [value_col], group_by)


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative count reaches `percent` of the group."""
    return F.min(
        when(col("running_n") * 100 >= col("total_n") * percent, col(value_col))
    )
