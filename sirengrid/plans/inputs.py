"""Input loaders shared by most jobs. Each reads only the exports it needs.

The data directory may also be a snapshot written by `typed_snapshot`, which avoids reparsing calls
and crashes.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import read_time
from sirengrid.operators.calls import locate_calls
from sirengrid.operators.crashes import (
    count_by_day_and_zone,
    is_in_scope,
    locate_crashes,
)
from sirengrid.operators.frame import filter_calls_below_cap, enrich, has_weather
from sirengrid.operators.weather import (
    MANUAL_SHEET,
    STATION_EXPORT,
    build_daily_weather,
    parse_weather_readings,
)
from sirengrid.operators.zones import filter_located, with_location
from sirengrid.sources.schemas import TRAINING_FRAME
from sirengrid.sources.tables import (
    find_export_path,
    has_snapshot_columns,
    read_export,
    read_export_at,
    read_table,
)

# Maps each parsed call time column to its source column in the export.
CALL_TIME_COLUMNS = {
    "entry_second": "add_ts",
    "dispatch_second": "disp_ts",
    "arrival_second": "arrivd_ts",
    "close_second": "closng_ts",
}


def _load_export(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, bool]:
    """Return an export and whether it has the typed snapshot columns."""
    export = read_export_at(
        spark, find_export_path(spark, data_dir, name), name, keep_typed=True
    )
    return export, has_snapshot_columns(export, name)


def with_times(
    calls: DataFrame, time_columns: Iterable[str] = CALL_TIME_COLUMNS
) -> DataFrame:
    """Parse the requested `CALL_TIME_COLUMNS`, using null where the source column is missing."""
    available = {
        name for name in time_columns if CALL_TIME_COLUMNS[name] in calls.columns
    }
    calls = calls.withColumns(
        {name: lit(None).cast("bigint") for name in {*time_columns} - available}
    )
    return with_columns_once(
        calls,
        **{name: read_time(CALL_TIME_COLUMNS[name]) for name in sorted(available)}
    )


def load_rows_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unfiltered dispatch rows with all `CALL_TIME_COLUMNS`."""
    export, is_snapshot = _load_export(spark, data_dir, "service_calls")
    return export if is_snapshot else with_times(export)


def load_rows_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unfiltered dispatch rows with date, coordinates and zone where available."""
    export, is_snapshot = _load_export(spark, data_dir, "service_calls")
    return export if is_snapshot else with_location(export, "incident_date")


def load_calls(
    spark: SparkSession, data_dir: str, time_columns: Iterable[str] = ()
) -> DataFrame:
    """Load answered calls that have a type, a date and a zone, with no response time cap.

    `time_columns` lists any additional `CALL_TIME_COLUMNS` to parse.
    """
    export, is_snapshot = _load_export(spark, data_dir, "service_calls")
    if is_snapshot:
        return filter_located(export.filter("is_usable"))
    return with_times(locate_calls(export), time_columns)


def load_capped_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load calls below the response time cap, i.e. the training frame rows before enrichment."""
    return filter_calls_below_cap(load_calls(spark, data_dir))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather station data, one row per date."""
    return build_daily_weather(read_export(spark, data_dir, "weather_daily"))


def load_weather_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load parsed readings from the station export and the manual sheet, in priority order."""
    return [
        parse_weather_readings(
            read_export(spark, data_dir, "weather_daily"), STATION_EXPORT
        ),
        parse_weather_readings(
            read_export(spark, data_dir, "weather_sheet"), MANUAL_SHEET
        ),
    ]


def load_located_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crash reports that have a date and a zone, for all years."""
    export, is_snapshot = _load_export(spark, data_dir, "crashes")
    return filter_located(export) if is_snapshot else locate_crashes(export)


def load_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, in-scope crash reports."""
    return load_located_crashes(spark, data_dir).filter(is_in_scope())


def load_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, in-scope crash reports per day and zone."""
    return count_by_day_and_zone(load_crashes(spark, data_dir))


def load_frame(
    spark: SparkSession, data_dir: str, frame_dir: str | None = None
) -> DataFrame:
    """Read the training frame from `frame_dir` if set, otherwise build it from the exports."""
    if frame_dir is not None:
        return read_table(spark, frame_dir, TRAINING_FRAME)
    calls = load_capped_calls(spark, data_dir)
    return enrich(
        calls, load_weather(spark, data_dir), load_crash_counts(spark, data_dir)
    )


def load_model_rows(
    spark: SparkSession, data_dir: str, frame_dir: str | None = None
) -> DataFrame:
    """Load the training frame rows that have all six features."""
    return load_frame(spark, data_dir, frame_dir).filter(has_weather())
