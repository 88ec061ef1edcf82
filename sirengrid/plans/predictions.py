"""Evaluation of a model's prediction log: error metrics, segment breakdowns and plot data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirengrid.operators import evaluation
from sirengrid.runtime import map_concurrently, run_concurrently
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.schemas import MINUTES_COL, PREDICTION_LOG
from sirengrid.sources.tables import CSV, PARQUET, read_export, read_table


def _load_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return evaluation.parse_prediction_log(
        read_export(spark, data_dir, "scored_calls"), *columns, MINUTES_COL
    )


def prediction_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    predictions_dir: str | None = None,
    fmt: str = CSV,
) -> DataFrame:
    """Compare prediction errors against constant mean and median baselines.

    Also writes the zone rankings, the linear feature weights and the data for the three plots. If
    `predictions_dir` is set, analyse that training job output instead of the `scored_calls` export.
    """
    if predictions_dir is None:
        raw_log = read_export(spark, data_dir, "scored_calls").select(
            PREDICTION_LOG.names
        )
    else:
        raw_log = read_table(spark, predictions_dir, PREDICTION_LOG)
    out = open_output(spark, out_dir, data_dir, fmt=fmt)
    scored = out.store(
        "typed_predictions",
        evaluation.parse_prediction_log(raw_log, *raw_log.columns),
        PARQUET,
    )
    return store_analysis(out, scored)


def store_analysis(out: Output, scored: DataFrame) -> DataFrame:
    """Write all analyses of the typed predictions concurrently and return the error metrics."""

    def write_metrics() -> DataFrame:
        metrics = evaluation.build_metrics_table(scored)
        out.write("metrics", metrics)
        return metrics

    def write_plot_data(name: str, df: DataFrame, n_axes: int = 1) -> None:
        out.write(name, df.orderBy(df.columns[:n_axes]))

    metrics, *_ = run_concurrently(
        out.spark,
        write_metrics,
        lambda: store_zone_ranking(out, scored),
        lambda: out.write("linear_weights", evaluation.fit_least_squares(scored)),
        lambda: write_plot_data(
            "scatter_bins", evaluation.scatter_bins(scored), n_axes=2
        ),
        lambda: write_plot_data("residual_bins", evaluation.residual_bins(scored)),
        lambda: write_plot_data("daily_series", evaluation.daily_series(scored)),
    )
    return metrics


def store_zone_ranking(out: Output, scored: DataFrame) -> DataFrame:
    """Write `best_zones` and `worst_zones`, each sorted by its rank, and return the ranking."""
    ranking = evaluation.rank_zones(scored)
    map_concurrently(
        out.spark,
        lambda prefix: out.write(f"{prefix}_zones", ranking.orderBy(f"{prefix}_rank")),
        ["best", "worst"],
    )
    return ranking


def zone_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = CSV
) -> DataFrame:
    """Rank zones by mean predicted response time and write `best_zones` and `worst_zones`."""
    scored = _load_scores(
        spark, data_dir, "zone", "prediction", "latitude", "longitude"
    )
    return store_zone_ranking(open_output(spark, out_dir, data_dir, fmt=fmt), scored)


def linear_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = CSV
) -> DataFrame:
    """Fit a linear model and write its coefficients (minutes per unit) to `linear_weights`."""
    weights = evaluation.fit_least_squares(
        _load_scores(spark, data_dir, *evaluation.LINEAR_FEATURES)
    )
    open_output(spark, out_dir, data_dir, fmt=fmt).write("linear_weights", weights)
    return weights


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-call residuals for the model and for the mean and median baselines."""
    scored = evaluation.filter_evaluable_rows(
        _load_scores(spark, data_dir, "prediction")
    )
    baselines = evaluation.compute_constant_baselines(scored)
    return scored.select(
        "score_id",
        col(MINUTES_COL).alias("actual"),
        "prediction",
        evaluation.residual().alias("residual"),
        *(
            (col(MINUTES_COL) - value).alias(f"{name}_residual")
            for name, value in baselines.items()
        ),
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of residuals in half-minute bins to show bias and long tails."""
    return evaluation.residual_bins(_load_scores(spark, data_dir, "prediction"))


def prediction_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned counts for the scatter plot of predicted against actual minutes."""
    return evaluation.scatter_bins(_load_scores(spark, data_dir, "prediction"))


def daily_response_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual response time by day of year to show seasonality."""
    return evaluation.daily_series(_load_scores(spark, data_dir, "day_of_year"))


def segment_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by event class, by cluster, by both and overall."""
    segments = {
        "event_class": "event_type_value",
        "cluster_label": "cluster_prediction",
    }
    scored = _load_scores(spark, data_dir, "prediction", *segments.values())
    return evaluation.compute_segment_metrics(scored, **segments)


def prediction_margins(
    spark: SparkSession, data_dir: str, percent: int = 90, split_day: int = 183
) -> DataFrame:
    """Compute the prediction error margin for each event class and its holdout coverage.

    The margin is calibrated to cover `percent` of the errors before day of year `split_day`.
    `later_coverage` is the fraction of errors within the margin from that day onwards.
    """
    scored = _load_scores(
        spark, data_dir, "prediction", "event_type_value", "day_of_year"
    )
    is_calibration = col("day_of_year") < split_day
    return evaluation.compute_error_margins(
        scored, is_calibration, "event_type_value", percent
    )
