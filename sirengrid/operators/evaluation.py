"""Evaluate predictions: error metrics, rankings, plot data and linear regression."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    floor,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import SECONDS_PER_MINUTE, to_integer, read_number
from sirengrid.functions.statistics import mae, r_squared, rmse, varies, weighted_mean
from sirengrid.operators.ordering import (
    histogram,
    quantile,
    with_running_totals,
    with_row_number,
)
from sirengrid.runtime import materialize, create_small_dataframe
from sirengrid.sources.schemas import MINUTES_COL

BIN_MINUTES = 0.5
LINEAR_FEATURES = ("zone", "tavg", "prcp", "accident_count", "event_type_value")

METRICS_SCHEMA = "predictor string, baseline_value double, n_rows bigint, rmse double, mae double, r2 double"

INTEGER_COLUMNS = {
    "event_type_value",
    "zone",
    "day_of_year",
    "accident_count",
    "cluster_prediction",
}


def parse_prediction_log(log: DataFrame, *columns: str) -> DataFrame:
    """Parse the given string columns of a prediction log as numbers; invalid values become null."""
    parsed = with_columns_once(log, **{name: read_number(name) for name in columns})
    integer_cols = [name for name in columns if name in INTEGER_COLUMNS]
    return parsed.withColumns({name: to_integer(col(name)) for name in integer_cols})


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Keep rows that have both a prediction and an actual value."""
    return scored.dropna(subset=["prediction", MINUTES_COL])


def residual() -> Column:
    """Return actual minus predicted minutes; positive means a slower response than predicted."""
    return col(MINUTES_COL) - col("prediction")


def _mean_and_median(actuals: DataFrame) -> dict[str, float | None]:
    mean = weighted_mean(col(MINUTES_COL), col("n"))
    median = quantile(MINUTES_COL, 50).cast("double")
    return actuals.agg(mean.alias("mean"), median.alias("median")).first().asDict()


def compute_constant_baselines(
    df: DataFrame, weight: str | None = None
) -> dict[str, float | None]:
    """Return the `mean` and lower `median` of the actual minutes, as constant baselines."""
    return _mean_and_median(histogram(df, MINUTES_COL, [], weight))


def compute_error_metrics(
    scored: DataFrame,
    baselines: Mapping[str, float] | None = None,
    weight: str | None = None,
) -> list[dict]:
    """Return RMSE, MAE and R squared for the 'model' and each constant baseline, or [] if no rows.

    Baselines default to the mean and median of the same rows. `weight` names a row weight column.
    A single scan sums the errors per actual value, and all metrics are derived from those sums.
    """
    row_weight = lit(1) if weight is None else col(weight)
    error_sums = (
        filter_evaluable_rows(scored)
        .groupBy(MINUTES_COL)
        .agg(
            F.sum(row_weight).alias("n"),
            F.sum(row_weight * residual() * residual()).alias("squared"),
            F.sum(row_weight * F.abs(residual())).alias("absolute"),
        )
    )
    actuals = with_running_totals(error_sums, ["n"], [MINUTES_COL])
    label_stats = _mean_and_median(actuals)
    if label_stats["mean"] is None:
        return []

    def sum_squared_deviations(value: float) -> Column:
        return F.sum(col("n") * F.pow(col(MINUTES_COL) - value, 2))

    def build_metrics(
        name: str, value: float | None, sse: Column, abs_error_sum: Column
    ) -> Column:
        r2 = 1 - try_divide(sse, sum_squared_deviations(label_stats["mean"]))
        return struct(
            lit(name).alias("predictor"),
            lit(value).cast("double").alias("baseline_value"),
            F.sum("n").alias("n_rows"),
            sqrt(sse / F.sum("n")).alias("rmse"),
            (abs_error_sum / F.sum("n")).alias("mae"),
            when(varies(MINUTES_COL), r2).alias("r2"),
        ).alias(name)

    aggregates = [build_metrics("model", None, F.sum("squared"), F.sum("absolute"))]
    for name, value in (label_stats if baselines is None else baselines).items():
        abs_error_sum = F.sum(col("n") * F.abs(col(MINUTES_COL) - value))
        aggregates.append(
            build_metrics(name, value, sum_squared_deviations(value), abs_error_sum)
        )
    return [metrics.asDict() for metrics in actuals.agg(*aggregates).first()]


def build_metrics_table(
    scored: DataFrame, baselines: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the results of `compute_error_metrics` as a DataFrame with one row per predictor."""
    rows = [
        tuple(metrics.values()) for metrics in compute_error_metrics(scored, baselines)
    ]
    return create_small_dataframe(scored.sparkSession, rows, METRICS_SCHEMA).coalesce(1)


def compute_segment_metrics(scored: DataFrame, **segments: str) -> DataFrame:
    """Compute error metrics over a cube of the segment columns, with totals labelled 'all'."""
    labels = {
        name: coalesce(col(column).cast("string"), lit("unknown"))
        for name, column in segments.items()
    }
    groups = filter_evaluable_rows(scored).withColumns(labels).cube(*segments)
    metrics = groups.agg(
        count("*").alias("n_rows"),
        avg(residual()).alias("bias"),
        mae(residual()).alias("mae"),
        rmse(residual()).alias("rmse"),
        r_squared(MINUTES_COL, residual()).alias("r2"),
    )
    return metrics.fillna("all", list(segments))


def rank_zones(scored: DataFrame) -> DataFrame:
    """Compute per-zone averages and rank zones by mean prediction, ascending and descending."""
    zones = (
        scored.dropna(subset="zone")
        .groupBy("zone")
        .agg(
            count("*").alias("n_rows"),
            avg("prediction").alias("avg_prediction"),
            avg(MINUTES_COL).alias("avg_response_time"),
            avg("latitude").alias("avg_latitude"),
            avg("longitude").alias("avg_longitude"),
        )
        .dropna(subset="avg_prediction")
    )
    zones = with_row_number(zones, "best_rank", ["avg_prediction", "zone"])
    return with_row_number(zones, "worst_rank", [desc("avg_prediction"), "zone"])


def residual_bins(scored: DataFrame) -> DataFrame:
    """Compute a histogram of residuals in half-minute bins, with the cumulative share of rows."""
    binned = filter_evaluable_rows(scored).select(
        floor(residual() / BIN_MINUTES).alias("residual_bin")
    )
    return histogram(binned, "residual_bin", []).select(
        "residual_bin",
        (col("residual_bin") * BIN_MINUTES).alias("bin_start"),
        col("n").alias("n_rows"),
        (col("running_n") / col("total_n")).alias("cumulative_share"),
    )


def scatter_bins(scored: DataFrame) -> DataFrame:
    """Compute a 2D histogram of predictions (half-minute bins) and actuals (one-minute bins)."""
    binned = filter_evaluable_rows(scored).select(
        floor(col("prediction") / BIN_MINUTES).alias("predicted_bin"),
        floor(MINUTES_COL).alias("actual_bin"),
    )
    return histogram(binned, "actual_bin", ["predicted_bin"]).select(
        "predicted_bin",
        "actual_bin",
        col("n").alias("n_rows"),
        (col("n") / col("total_n")).alias("share_of_predicted"),
    )


def daily_series(scored: DataFrame) -> DataFrame:
    """Compute the mean actual minutes per day of year, with `last_day` as the plot's axis limit."""
    days = materialize(
        scored.dropna(subset=["day_of_year", MINUTES_COL])
        .groupBy("day_of_year")
        .agg(count("*").alias("n_rows"), avg(MINUTES_COL).alias("avg_response_time"))
    )
    return days.withColumn("last_day", days.select(F.max("day_of_year")).scalar())


def compute_error_margins(
    scored: DataFrame, is_past: Column, segment: str, percent: int
) -> DataFrame:
    """Compute each segment's margin covering `percent` of past errors, and its later coverage.

    Errors are rounded up to whole seconds to keep their histogram small.
    """
    seconds = ceil(F.abs(residual()) * SECONDS_PER_MINUTE).alias("seconds")
    by_error = (
        filter_evaluable_rows(scored).dropna(subset=segment).groupBy(segment, seconds)
    )
    counts = by_error.agg(
        count_if(is_past).alias("n"), count_if(~is_past).alias("later")
    )
    errors = with_running_totals(counts, ["n", "later"], ["seconds"], [segment])
    # The running count is monotonic in `seconds`, so its quantile is its value at the margin.
    n_covered = quantile("running_later", percent)
    by_segment = errors.filter(col("total_n") > 0).groupBy(segment)
    return by_segment.agg(
        F.sum("n").alias("n_past"),
        quantile("seconds", percent).alias("margin_seconds"),
        F.sum("later").alias("n_later"),
        try_divide(n_covered, F.sum("later")).alias("later_coverage"),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str] = LINEAR_FEATURES
) -> DataFrame:
    """Fit response minutes by ordinary least squares and return the weights and intercept.

    One aggregation computes the covariances, and only that small matrix is solved on the driver.
    Constant features get weight 0, and collinear features share weight instead of failing the fit.
    """
    columns = [*features, MINUTES_COL]
    # Whole-stage codegen is limited to 100 buffer fields. Skipping the unused label variance and
    # using `var_pop` rather than `covar_pop` on the diagonal keeps five features under the limit.
    pairs = list(combinations_with_replacement(range(len(columns)), 2))[:-1]
    covariances = (
        var_pop(columns[i]) if i == j else covar_pop(columns[i], columns[j])
        for i, j in pairs
    )
    moments = (
        df.dropna(subset=columns)
        .agg(
            count("*").alias("n"),
            array(*map(avg, columns)).alias("means"),
            array(*map(varies, features)).alias("varying"),
            array(*covariances).alias("covariances"),
        )
        .first()
    )
    terms = []
    if moments.n:
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, moments.covariances, strict=True):
            covariance[i, j] = covariance[j, i] = value
        varying = np.flatnonzero(
            np.array(moments.varying) & (covariance.diagonal()[:-1] > 0)
        )
        stddev = np.sqrt(covariance.diagonal()[varying])
        correlations = covariance[np.ix_(varying, varying)] / np.outer(stddev, stddev)
        solution = np.linalg.lstsq(
            correlations, covariance[varying, -1] / stddev, rcond=1e-12
        )[0]
        weights = np.zeros(len(features))
        weights[varying] = solution / stddev
        intercept = moments.means[-1] - weights @ moments.means[:-1]
        terms = [
            *zip(features, weights.tolist(), strict=True),
            ("intercept", float(intercept)),
        ]
    rows = [(term, weight, moments.n) for term, weight in terms]
    schema = "term string, weight double, n_rows bigint"
    return create_small_dataframe(df.sparkSession, rows, schema).coalesce(1)
