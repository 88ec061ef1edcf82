"""Model features and the weighted points used for training.

All six features derive from a call's class, zone and date, so there are at most 4 x 2,352 distinct
points per day regardless of call volume. Calls are aggregated into distinct points with a call
count and a mean label, and k-means and boosting iterate over those. Weighting by call count gives
the same cluster centres, split gains and leaf values as training on individual calls. High-weight
points only need to be split again when a tree uses subsampling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    stddev_samp,
    when,
)

from sirengrid.functions.statistics import varies, weighted_mean
from sirengrid.runtime import materialize, materialize_with_size
from sirengrid.sources.schemas import MINUTES_COL

FEATURES = ("event_type_value", "zone", "day_of_year", "tavg", "prcp", "accident_count")
WEIGHT_COL = "n_calls"
LABEL_COL = "mean_label"

POINTS_PER_PARTITION = 15_000
# Trees sample calls individually, or in groups of at most 1 / MIN_SAMPLING_UNITS of all calls.
MIN_SAMPLING_UNITS = 100_000


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and sample standard deviation (0 for a constant feature)."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"scaled_{name}" for name in self.features]

    def expressions(self) -> list[str]:
        """Return SQL expressions for the scaled columns. Constant features scale to 0."""
        moments = zip(self.features, self.means, self.deviations, strict=True)
        exprs = (
            f"({name} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
            for name, mean, stddev in moments
        )
        return [
            f"{expr} AS {name}" for expr, name in zip(exprs, self.columns, strict=True)
        ]


def fit_scaling(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaling:
    """Compute scaling statistics from unaggregated calls in a single pass."""
    stddevs = (
        when(varies(name), stddev_samp(name)).otherwise(0.0) for name in features
    )
    stats = df.agg(array(*map(avg, features)), array(*stddevs)).first()
    return Scaling(features, *stats)


def aggregate_call_counts(
    df: DataFrame, *group_columns: str, label: str = MINUTES_COL
) -> DataFrame:
    """Count calls grouped by `group_columns`, features and label.

    Training sets and held-out errors can be derived from these counts without another scan.
    """
    return df.groupBy(*group_columns, *FEATURES, label).agg(
        count("*").alias(WEIGHT_COL)
    )


@dataclass(frozen=True)
class WeightedPoints:
    """A materialized table of distinct feature vectors with their `n_calls` and `mean_label`."""

    table: DataFrame
    features: Sequence[str]
    n_points: int
    n_calls: int
    scaling: Scaling


def build_weighted_points(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = MINUTES_COL
) -> WeightedPoints | None:
    """Aggregate calls or `aggregate_call_counts` output into points, or return None if empty.

    Partitioning and sort order depend only on the feature values, so seeded fits are reproducible
    regardless of input file layout or cluster size.
    """
    weight = col(WEIGHT_COL)
    call_count = weight if WEIGHT_COL in df.columns else lit(1)
    mean_label = weighted_mean(col(label).cast("bigint"), call_count).alias(LABEL_COL)
    points = df.groupBy(*features).agg(F.sum(call_count).alias(WEIGHT_COL), mean_label)
    table, n_points, _ = materialize_with_size(points)
    if n_points == 0:
        return None
    table = table.repartition(math.ceil(n_points / POINTS_PER_PARTITION), *features)
    table = materialize(table.sortWithinPartitions(*features))

    means = array(
        *(weighted_mean(col(name).cast("double"), weight) for name in features)
    )
    n_calls, means = table.agg(F.sum(weight), means).first()
    sum_squares = (
        when(varies(name), F.sum(weight * F.pow(col(name) - mean, 2))).otherwise(0.0)
        for name, mean in zip(features, means, strict=True)
    )
    stddevs = [
        math.sqrt(total / max(n_calls - 1, 1))
        for total in table.agg(*sum_squares).first()
    ]
    return WeightedPoints(
        table, features, n_points, n_calls, Scaling(features, means, stddevs)
    )


def split_heavy_points(points: WeightedPoints) -> DataFrame:
    """Split high-weight points evenly, adding at most 2 * `MIN_SAMPLING_UNITS` rows.

    MLlib samples by row, so a tree would otherwise get either all or none of the calls from a
    high-volume address.
    """
    weight = col(WEIGHT_COL)
    n_splits = col("n_pieces")
    max_weight = max(points.n_calls // MIN_SAMPLING_UNITS, 1)
    splits = points.table.withColumn("n_pieces", ceil(weight / max_weight))
    splits = splits.withColumn("piece", explode(sequence(lit(0), n_splits - 1)))
    split_weight = floor((weight + col("piece")) / n_splits)
    return splits.withColumn(WEIGHT_COL, split_weight).select(points.table.columns)
