"""Response times by zone: rolling averages, year-over-year changes, a baseline and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    first,
    lit,
    log,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from sirengrid.functions.categories import EVENT_CLASSES
from sirengrid.functions.statistics import weighted_mean
from sirengrid.operators.evaluation import compute_error_metrics
from sirengrid.operators.frame import HOLDOUT_START, call_totals, is_before
from sirengrid.operators.ordering import with_row_number
from sirengrid.operators.zones import build_grid_cells
from sirengrid.plans.inputs import load_calls, load_capped_calls
from sirengrid.runtime import materialize
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import MINUTES_COL


def zone_rolling_response(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Compute each zone's daily mean response time and call-weighted rolling mean over `window_days`."""
    daily_totals = (
        load_calls(spark, data_dir).groupBy("zone", "event_date").agg(*call_totals())
    )
    zone_window = Window.partitionBy("zone").orderBy(unix_date("event_date"))
    rolling_window = zone_window.rangeBetween(1 - window_days, Window.currentRow)
    window_calls = F.sum("n_calls").over(rolling_window)
    return daily_totals.select(
        "zone",
        "event_date",
        "n_calls",
        (col("total_minutes") / col("n_calls")).alias("avg_response_time"),
        window_calls.alias("window_calls"),
        (F.sum("total_minutes").over(rolling_window) / window_calls).alias(
            "window_avg_response_time"
        ),
    )


def zone_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones by response time in each year, with the year-over-year change.

    A negative change is an improvement.
    """
    calls = load_capped_calls(spark, data_dir)
    yearly_stats = calls.groupBy("zone", year("event_date").alias("event_year")).agg(
        count("*").alias("n_calls"), avg(MINUTES_COL).alias("avg_response_time")
    )
    rank = F.rank().over(Window.partitionBy("event_year").orderBy("avg_response_time"))
    prior_year_window = (
        Window.partitionBy("zone").orderBy("event_year").rangeBetween(-1, -1)
    )

    def yoy_change(col_name: str) -> Column:
        return col(col_name) - first(col_name).over(prior_year_window)

    return yearly_stats.withColumn("year_rank", rank).withColumns(
        {
            "minutes_change": yoy_change("avg_response_time"),
            "rank_change": yoy_change("year_rank"),
        }
    )


def zone_mean_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: str = HOLDOUT_START,
) -> DataFrame:
    """Predict response times from `split` onward using the historical mean per zone and class.

    This is the baseline that a model should outperform. Without history for a zone and class, it
    falls back to the class mean, then the citywide mean. Reports the baseline's error metrics.
    """
    join_keys = ["zone", "event_type_value"]
    calls = load_capped_calls(spark, data_dir).withColumn("is_past", is_before(split))
    call_counts = materialize(
        calls.groupBy("is_past", *join_keys, MINUTES_COL).agg(*call_totals())
    )

    zones = build_grid_cells(spark).select("zone")
    zone_classes = zones.withColumn(
        "event_type_value", explode(lit(list(EVENT_CLASSES)))
    )
    sums = (F.sum(name).alias(name) for name in ("n_calls", "total_minutes"))
    history = zone_classes.join(
        call_counts.filter("is_past").groupBy(join_keys).agg(*sums), join_keys, "left"
    )

    def group_mean(basis: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        n = F.sum("n_calls").over(window)
        mean = F.sum("total_minutes").over(window) / n
        fields = (
            lit(basis).alias("basis"),
            n.alias("n_history"),
            mean.alias("prediction"),
        )
        return when(n > 0, struct(*fields))

    estimate = coalesce(
        group_mean("zone_class", *join_keys),
        group_mean("class", join_keys[1]),
        group_mean("city"),
    )
    means = history.select(*join_keys, estimate.alias("best")).select(
        *join_keys, "best.*"
    )
    # Safe to broadcast: one row per zone and class, so 9,408 rows regardless of input size.
    means = broadcast(materialize(means.fillna({"basis": "none", "n_history": 0})))

    is_holdout = ~col("is_past")
    metrics = compute_error_metrics(
        call_counts.filter(is_holdout).join(means, join_keys), {}, weight="n_calls"
    )
    open_output(spark, out_dir, data_dir).report("zone_mean_baseline", metrics=metrics)
    predictions = calls.filter(is_holdout).join(means, join_keys)
    return predictions.select("row_id", MINUTES_COL, "basis", "n_history", "prediction")


def zone_credible_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones by credibility-weighted response time, to limit small-sample noise.

    Includes all answered calls, with no cap. Zones are compared by mean log minutes, which is robust
    to outliers such as calls left open for days; `typical_response_time` is the geometric mean.
    It is shrunk toward the citywide mean, more strongly for zones with fewer calls. `credibility` is
    the weight on the zone's own mean, using the estimator of Bühlmann and Straub (1970).
    """
    by_zone = load_calls(spark, data_dir).groupBy("zone")
    zone_stats = materialize(
        by_zone.agg(
            count("*").alias("n_calls"),
            avg(MINUTES_COL).alias("avg_response_time"),
            avg(log(MINUTES_COL)).alias("mean_log"),
            var_pop(log(MINUTES_COL)).alias("variance"),
        )
    )
    n = col("n_calls").cast("double")
    zone_mean = col("mean_log")
    n_zones = count("*")
    (city_mean,) = zone_stats.agg(weighted_mean(zone_mean, n)).first()
    within_var = try_divide(F.sum(n * col("variance")), F.sum(n) - n_zones)
    excess_sum_of_squares = (
        F.sum(n * F.pow(zone_mean - city_mean, 2)) - (n_zones - 1) * within_var
    )
    between_var = try_divide(excess_sum_of_squares, F.sum(n) - weighted_mean(n, n))
    (buhlmann_k,) = zone_stats.agg(
        when(between_var > 0, within_var / between_var)
    ).first()

    credibility = lit(0.0) if buhlmann_k is None else n / (n + buhlmann_k)
    adjusted = zone_stats.select(
        "zone",
        "n_calls",
        "avg_response_time",
        exp(zone_mean).alias("typical_response_time"),
        credibility.alias("credibility"),
        # Round so that floating-point summation order cannot break ties.
        F.round(exp(credibility * (zone_mean - city_mean) + city_mean), 9).alias(
            "credible_response_time"
        ),
    )
    return with_row_number(adjusted, "best_rank", ["credible_response_time", "zone"])
