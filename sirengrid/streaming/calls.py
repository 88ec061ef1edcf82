"""Streaming jobs that maintain call-level tables as dispatch rows arrive."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from sirengrid.functions.parsing import all_non_empty
from sirengrid.ml.features import FEATURES
from sirengrid.ml.model import fit_response_model, load_model, save_model, score
from sirengrid.operators.calls import locate_calls, with_response_time
from sirengrid.operators.frame import (
    HOLDOUT_START,
    filter_calls_below_cap,
    enrich,
    is_before,
    with_event_class,
)
from sirengrid.operators.zones import filter_located, with_location
from sirengrid.plans.inputs import load_crash_counts, load_model_rows, load_weather
from sirengrid.runtime import materialize
from sirengrid.sources.files import Files
from sirengrid.sources.incremental import VersionedTable
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.schemas import MINUTES_COL, TRAINING_FRAME
from sirengrid.streaming.feeds import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    append_to_table,
    run_foreach_batch,
    read_feed,
)

CURRENT_EVENTS_SCHEMA = (
    "event_id bigint, row_id bigint, received_at timestamp_ntz, n_versions bigint, "
    f"event_date date, zone int, event_type_value int, {MINUTES_COL} int"
)


def _enrich_calls(spark: SparkSession, data_dir: str, calls: DataFrame) -> DataFrame:
    """Join a stream to a snapshot of the weather and crash counts taken at job start."""
    weather = materialize(load_weather(spark, data_dir))
    return enrich(calls, weather, load_crash_counts(spark, data_dir))


def stream_training_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Apply the training frame's transformations to incoming calls and append them to `live_frame`."""
    out = open_output(spark, out_dir, data_dir)
    calls = filter_calls_below_cap(
        locate_calls(read_feed(spark, data_dir, "service_calls", pace))
    )
    training_frame = _enrich_calls(spark, data_dir, calls).select(TRAINING_FRAME.names)
    live_frame = append_to_table(training_frame, out, "live_frame", pace)
    return live_frame.select(
        "row_id",
        "event_date",
        "zone",
        "event_type_value",
        "day_of_year",
        "prcp",
        "tavg",
        "accident_count",
        MINUTES_COL,
    )


def current_events(out: Output) -> VersionedTable:
    """Return the table maintained by `stream_call_upsert`, with one record per event."""
    path = out.path("current_events")
    return VersionedTable(
        out.spark, path, CURRENT_EVENTS_SCHEMA, "event_id", _get_latest_versions
    )


def stream_call_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the latest version of each event into `current_events`, regardless of arrival order.

    Each micro-batch writes only its own events. Versions of an event are deduplicated on read,
    and in storage when the files are compacted.
    """
    out = open_output(spark, out_dir, data_dir)
    events_table = current_events(out)
    calls = with_response_time(read_feed(spark, data_dir, "service_calls", pace))
    calls = with_event_class(with_location(calls, "incident_date")).withColumn(
        "n_versions", lit(1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(batch_id, _get_latest_versions(batch_df))

    run_foreach_batch(
        calls.select(events_table.schema.names),
        process_batch,
        out,
        "current_events",
        pace,
    )
    return events_table.current()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    record = struct(
        "received_at", "row_id", "event_date", "zone", "event_type_value", MINUTES_COL
    )
    events = versions.groupBy("event_id").agg(
        F.sum("n_versions").alias("n_versions"), F.max(record).alias("latest")
    )
    return events.select("event_id", "n_versions", "latest.*")


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    split: str = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming call dated on or after `split`, without waiting for a unit to arrive.

    Predictions are appended to `live_predictions` and are null on days without weather data. The
    model is loaded from `model_dir` if given. Otherwise, one is fitted on the calls before `split`
    and saved for reuse across restarts.
    """
    out = open_output(spark, out_dir, data_dir)
    model = (
        _load_stream_model(out, data_dir, split)
        if model_dir is None
        else load_model(model_dir)
    )
    incoming_calls = read_feed(spark, data_dir, "service_calls", pace).filter(
        all_non_empty("typ_desc")
    )
    calls = filter_located(with_location(incoming_calls, "incident_date")).filter(
        ~is_before(split)
    )
    features = _enrich_calls(spark, data_dir, with_event_class(calls)).select(
        "row_id", *FEATURES
    )
    predictions = score(model, features).select(*features.columns, "prediction")
    return append_to_table(predictions, out, "live_predictions", pace)


def _load_stream_model(out: Output, data_dir: str, split: str) -> PipelineModel | None:
    files = Files(out.spark)
    model_path = out.path("live_model")
    marker_path = out.path("live_model.json")
    if not files.exists(marker_path):
        model = fit_response_model(
            load_model_rows(out.spark, data_dir).filter(is_before(split))
        )
        if model is None:
            return None
        save_model(model, model_path)
        files.commit_note(marker_path, {"fitted_before": split})
    return load_model(model_path)
