"""Schemas for the raw exports and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MINUTES_COL = "response_time_in_minutes"


def _build_schema(*column_groups: tuple[str, type[DataType]]) -> StructType:
    return StructType(
        [
            StructField(name, dtype())
            for names, dtype in column_groups
            for name in names.split()
        ]
    )


# Export columns are strings, except for the IDs and timestamps added on delivery.
EXPORT_SCHEMAS = {
    "service_calls": _build_schema(
        ("row_id event_id", LongType),
        (
            "create_date incident_date incident_time precinct boro_nm patrol_area",
            StringType,
        ),
        ("geo_x geo_y radio_code typ_desc urgency", StringType),
        ("add_ts disp_ts arrivd_ts closng_ts latitude longitude", StringType),
        ("received_at", TimestampNTZType),
    ),
    "zip_calls": _build_schema(
        ("item_id", LongType),
        ("type_code type_text priority_code", StringType),
        ("initial_type initial_type_text initial_priority map_x map_y", StringType),
        ("time_create time_dispatch time_arrive time_closed", StringType),
        (
            "disposition disposition_text self_initiated beat block_address zip_code",
            StringType,
        ),
    ),
    "crashes": _build_schema(
        ("collision_id", LongType),
        ("crash_date crash_time borough zip_code latitude longitude", StringType),
        ("on_street_name persons_injured contributing_factor vehicle_type", StringType),
        ("received_at", TimestampNTZType),
    ),
    "crash_revisions": _build_schema(
        ("revision_id collision_id", LongType),
        ("change_kind crash_date crash_time latitude longitude", StringType),
        ("revised_at", TimestampNTZType),
    ),
    "crash_files": _build_schema(
        ("file_id", LongType), ("file_name csv_text", StringType)
    ),
    "scored_calls": _build_schema(
        ("score_id", LongType),
        ("event_type_value zone day_of_year tavg prcp accident_count", StringType),
        (f"cluster_prediction prediction {MINUTES_COL} latitude longitude", StringType),
    ),
    "weather_daily": _build_schema(
        ("line_no", LongType), ("station obs_date prcp snow tmax tmin", StringType)
    ),
    "weather_sheet": _build_schema(
        ("line_no", LongType),
        ("sheet_day high_in_f low_in_f precip_in_inches snow_in_inches", StringType),
    ),
    "zip_profiles": _build_schema(
        ("jurisdiction_name count_surveyed count_female count_male", StringType),
        (
            "count_receives_public_assistance count_nreceives_public_assistance",
            StringType,
        ),
    ),
    "service_areas": _build_schema(
        ("area_id", LongType), ("area_name center_lat center_lon side_km", StringType)
    ),
}

# Prediction log columns used by the analysis, regardless of which model produced the log.
PREDICTION_LOG = EXPORT_SCHEMAS["scored_calls"][1:]

# These exports fail validation only if a column listed here is missing. Their other columns are
# job-specific or are resolved through column roles.
REQUIRED_COLUMNS = {
    "service_calls": ("incident_date",),
    "zip_calls": (),
    "crashes": ("crash_date", "latitude", "longitude"),
    "scored_calls": ("prediction", MINUTES_COL),
    "weather_daily": ("obs_date", "prcp", "tmin", "tmax"),
    "weather_sheet": ("sheet_day", "precip_in_inches", "low_in_f", "high_in_f"),
}

# Columns whose values may contain line breaks.
MULTI_LINE_COLUMNS = ("typ_desc", "type_text", "csv_text")

# Source headers mapped to their canonical column names.
HEADER_ALIASES = {
    "weather_daily": {"DATE": "obs_date"},
    "weather_sheet": {"Day": "sheet_day"},
    "zip_profiles": {"COUNT PARTICIPANTS": "count_surveyed"},
}

_LOCATION_FIELDS = (
    ("event_date", DateType),
    ("zone", IntegerType),
    ("lat lon", DoubleType),
)

# Pre-parsed, typed columns that a snapshot adds to the two large exports.
SNAPSHOT_COLUMNS = {
    "service_calls": _build_schema(
        *_LOCATION_FIELDS,
        (
            "entry_second dispatch_second arrival_second close_second response_seconds",
            LongType,
        ),
        (MINUTES_COL, IntegerType),
        ("is_usable", BooleanType),
    ),
    "crashes": _build_schema(*_LOCATION_FIELDS),
}

CRASH_COUNTS = _build_schema(
    ("event_date", DateType), ("zone", IntegerType), ("accident_count", LongType)
)

USABLE_CALLS = _build_schema(
    ("row_id", LongType),
    ("incident_date typ_desc latitude longitude", StringType),
    (MINUTES_COL, IntegerType),
)

EVENT_TYPES = _build_schema(("typ_desc", StringType), ("event_type_index", IntegerType))

ZONED_CALLS = _build_schema(
    ("row_id", LongType),
    ("event_date", DateType),
    ("typ_desc", StringType),
    ("latitude longitude", FloatType),
    (f"{MINUTES_COL} event_type_index zone", IntegerType),
    ("zone_lat zone_lon", DoubleType),
    ("day_of_year", IntegerType),
)

CALLS_WITH_WEATHER = StructType(
    [*ZONED_CALLS, *_build_schema(("prcp tavg", DoubleType))]
)

TRAINING_FRAME = _build_schema(
    ("row_id", LongType),
    ("event_date", DateType),
    ("zone", IntegerType),
    ("typ_desc", StringType),
    ("latitude longitude", FloatType),
    (f"{MINUTES_COL} event_type_value day_of_year", IntegerType),
    ("prcp tavg", DoubleType),
    ("accident_count", LongType),
)

PREDICTIONS = _build_schema(
    ("row_id", LongType),
    ("event_type_value zone day_of_year", IntegerType),
    ("tavg prcp", DoubleType),
    ("accident_count", LongType),
    ("cluster_prediction", IntegerType),
    ("prediction", DoubleType),
    (MINUTES_COL, IntegerType),
    ("latitude longitude", FloatType),
)

ZONE_RANKING = _build_schema(
    ("zone", IntegerType),
    ("n_rows", LongType),
    ("avg_prediction avg_response_time avg_latitude avg_longitude", DoubleType),
    ("best_rank worst_rank", IntegerType),
)
