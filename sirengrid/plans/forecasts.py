"""Models that learn from past calls and are applied to later ones, which they never saw."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofyear,
    explode,
    lit,
    sequence,
    trunc,
)

from sirengrid.functions.categories import EVENT_CLASSES
from sirengrid.functions.statistics import mae, rmse, weighted_mean
from sirengrid.ml.clustering import CLUSTER_COL
from sirengrid.ml.features import FEATURES, WEIGHT_COL, aggregate_call_counts
from sirengrid.ml.model import (
    DEFAULT_TREES,
    TreeSettings,
    check_predictions_match,
    fit_response_model,
    fit_share_model,
    load_model,
    save_model,
    score,
)
from sirengrid.operators.evaluation import (
    compute_constant_baselines,
    compute_error_metrics,
    residual,
)
from sirengrid.operators.frame import (
    HOLDOUT_START,
    enrich,
    has_weather,
    is_before,
    is_slow,
    with_event_class,
)
from sirengrid.operators.zones import build_grid_cells
from sirengrid.plans.inputs import (
    load_calls,
    load_capped_calls,
    load_crash_counts,
    load_model_rows,
    load_weather,
)
from sirengrid.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import (
    PARQUET,
    repartition_for_write,
    load_table,
    replace_partitions,
    spool,
    build_writer,
)

BACKTEST_PREDICTIONS_SCHEMA = (
    f"row_id bigint, {MINUTES_COL} int, n_train bigint, baseline double, prediction double, "
    "quarter_start date"
)


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    frame_dir: str | None = None,
    split: str = HOLDOUT_START,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train on the calls before `split`, and score the later ones with the model as reloaded.

    The reloaded `model` must score exactly as it did before saving. Stores `held_out_predictions`
    and reports their errors beside those of the training calls' mean and median.
    """
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    rows = load_model_rows(spark, data_dir, frame_dir)
    rows = spool(
        rows.select("row_id", "event_date", *FEATURES, MINUTES_COL), "model-rows"
    )
    past = materialize(aggregate_call_counts(rows.filter(is_before(split))))
    fitted, baselines = run_concurrently(
        spark,
        lambda: fit_response_model(past, trees),
        lambda: compute_constant_baselines(past, WEIGHT_COL),
    )
    save_model(fitted, out.path("model"))
    model = fitted and load_model(out.path("model"))
    if model is not None:
        check_predictions_match(fitted, model, past)

    baseline = lit(baselines["mean"]).cast("double").alias("baseline")
    scored = score(model, rows.filter(~is_before(split) & lit(model is not None)))
    scored = scored.select("row_id", MINUTES_COL, baseline, CLUSTER_COL, "prediction")
    predictions = out.store("held_out_predictions", scored)
    out.report(
        "held_out_metrics", metrics=compute_error_metrics(predictions, baselines)
    )
    return predictions


def quarterly_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    frame_dir: str | None = None,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Retrain before each quarter on all earlier calls, and compare with their mean on the quarter.

    The exports are read once for all quarters. Stores `backtest_predictions`, split by quarter.
    """
    rows = load_model_rows(spark, data_dir, frame_dir).select(
        "row_id",
        *FEATURES,
        MINUTES_COL,
        trunc("event_date", "quarter").alias("quarter_start"),
    )
    by_quarter = new_scratch_path(spark, "quarters")
    replace_partitions(
        repartition_for_write(rows, "quarter_start"), by_quarter, "quarter_start"
    )
    rows = load_table(spark, by_quarter, rows.schema, PARQUET)
    tallies = materialize(aggregate_call_counts(rows, "quarter_start"))
    quarters = sorted(
        start for (start,) in tallies.select("quarter_start").distinct().collect()
    )

    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    path = out.path("backtest_predictions")
    # Start from an empty table, so that no quarter of an earlier run is left over.
    nothing = create_small_dataframe(spark, [], BACKTEST_PREDICTIONS_SCHEMA)
    build_writer(nothing, PARQUET).partitionBy("quarter_start").save(path)

    def predict(start: dt.date) -> None:
        quarter = col("quarter_start")
        weight = col(WEIGHT_COL)
        earlier = tallies.filter(quarter < start)
        n_train, mean = earlier.agg(
            F.sum(weight), weighted_mean(col(MINUTES_COL), weight)
        ).first()
        scored = score(
            fit_response_model(earlier, trees), rows.filter(quarter == start)
        )
        scored = scored.withColumns({"n_train": lit(n_train), "baseline": lit(mean)})
        predictions = scored.to(nothing.schema).drop("quarter_start")
        build_writer(predictions, PARQUET).save(f"{path}/quarter_start={start}")

    map_concurrently(spark, predict, quarters[1:])
    stored = load_table(spark, path, nothing.schema, PARQUET)
    errors = {"baseline": col(MINUTES_COL) - col("baseline"), "model": residual()}
    return stored.groupBy("quarter_start", "n_train").agg(
        count("*").alias("n_test"),
        *(
            metric(error).alias(f"{predictor}_{metric.__name__}")
            for predictor, error in errors.items()
            for metric in (rmse, mae)
        ),
    )


def zone_prediction_map(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2020-12-25",
    n_days: int = 7,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Predict response time for every zone, event class and day of a week, from earlier calls.

    This also covers places that no call came from. Days without full weather are left out.
    """
    weather = materialize(load_weather(spark, data_dir))
    counts = materialize(load_crash_counts(spark, data_dir))
    past = load_capped_calls(spark, data_dir).filter(is_before(first_day))
    model = fit_response_model(
        enrich(past, weather, counts).filter(has_weather()), trees
    )

    start = lit(first_day).cast("date")
    cases = (
        build_grid_cells(spark)
        .withColumn("event_date", explode(sequence(start, date_add(start, n_days - 1))))
        .withColumn("event_type_value", explode(lit(list(EVENT_CLASSES))))
        .withColumn("day_of_year", dayofyear("event_date"))
    )
    cases = enrich(cases, weather, counts.filter(~is_before(first_day)))
    scored = score(model, cases.filter(has_weather() & lit(model is not None)))
    return scored.select(
        "event_date",
        "zone",
        "event_type_value",
        "day_of_year",
        "tavg",
        "prcp",
        "accident_count",
        "prediction",
    )


def slow_response_risk(
    spark: SparkSession, data_dir: str, split: str = HOLDOUT_START
) -> DataFrame:
    """The chance that each call from `split` on takes ten minutes or more, learned from earlier.

    These are the calls that the capped response time model never sees.
    """
    calls = with_event_class(load_calls(spark, data_dir)).withColumn(
        "is_slow", is_slow()
    )
    rows = enrich(
        calls, load_weather(spark, data_dir), load_crash_counts(spark, data_dir)
    )
    rows = rows.filter(has_weather())
    model = fit_share_model(rows.filter(is_before(split)), "is_slow")
    scored = score(model, rows.filter(~is_before(split) & lit(model is not None)))
    return scored.select(
        "row_id", "is_slow", col("prediction").alias("slow_probability")
    )
