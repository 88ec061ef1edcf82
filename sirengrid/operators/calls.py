"""Transform a raw dispatch export into calls with a response time, date and zone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sirengrid.functions.categories import VEHICLE_ACCIDENT
from sirengrid.functions.grid import CITY_GRID, Grid
from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import (
    SECONDS_PER_MINUTE,
    all_non_empty,
    quoted,
    read_date,
    parse_duration,
    read_time,
)
from sirengrid.operators.joins import lookup
from sirengrid.operators.ordering import with_row_number
from sirengrid.operators.zones import filter_located, with_location
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.sources.tables import TableSchemaError

ColumnRef = int | str

UNKNOWN_TYPE_INDEX = -1

# String columns that must be non-empty in a usable call, in addition to its timestamps.
REQUIRED_CALL_COLUMNS = ("incident_date", "typ_desc", "latitude", "longitude")


@dataclass(frozen=True)
class CallColumnMapping:
    """Mapping from each role to a column in an agency's export, by name or 0-based position."""

    event_type: ColumnRef
    dispatch: ColumnRef
    arrival: ColumnRef
    location: Sequence[ColumnRef]
    call_id: ColumnRef = 0


# Mappings for the two known agencies. They use names, as positions can hide a missing column.
CITY_COLUMN_MAPPING = CallColumnMapping(
    "typ_desc", "disp_ts", "arrivd_ts", ("latitude", "longitude"), "row_id"
)
ZIP_COLUMN_MAPPING = CallColumnMapping(
    "type_code", "time_dispatch", "time_arrive", ("zip_code",), "item_id"
)


def select_mapped_columns(raw_calls: DataFrame, **roles: ColumnRef) -> DataFrame:
    """Select each mapped column, aliased to its role; raise TableSchemaError if one is missing."""
    names = raw_calls.columns

    def resolve_column(role: str, ref: ColumnRef) -> Column:
        name = names[ref] if isinstance(ref, int) and 0 <= ref < len(names) else ref
        if name not in names:
            raise TableSchemaError(
                f"the {role} role, {ref!r}, names none of the columns {names}"
            )
        return col(quoted(name)).alias(role)

    return raw_calls.select(*(resolve_column(role, ref) for role, ref in roles.items()))


def normalize_call_schema(raw_calls: DataFrame, roles: CallColumnMapping) -> DataFrame:
    """Project an export with coordinates onto the canonical call schema.

    The ID column must hold integers or integer strings; all other mapped columns must be strings.
    """
    if len(roles.location) != 2:
        raise ValueError("the location roles must be a latitude and a longitude")
    calls = select_mapped_columns(
        raw_calls,
        row_id=roles.call_id,
        incident_date="incident_date",
        typ_desc=roles.event_type,
        latitude=roles.location[0],
        longitude=roles.location[1],
        disp_ts=roles.dispatch,
        arrivd_ts=roles.arrival,
    )
    for role, dtype in calls.dtypes:
        if dtype != "string" and not (role == "row_id" and dtype.endswith("int")):
            raise TableSchemaError(f"the {role} role names a column of type {dtype}")
    return calls.withColumn("row_id", col("row_id").cast("bigint"))


def with_response_time(calls: DataFrame) -> DataFrame:
    """Add `dispatch_second` and the duration from `disp_ts` to `arrivd_ts` in seconds and minutes.

    Minutes are truncated toward zero. Unparseable timestamps produce nulls; no rows are dropped.
    """
    with_duration = with_columns_once(
        calls, response_seconds=parse_duration("disp_ts", "arrivd_ts")
    )
    minutes = (col("response_seconds") / SECONDS_PER_MINUTE).cast("int")
    return with_duration.withColumns(
        {"dispatch_second": read_time("disp_ts"), MINUTES_COL: minutes}
    )


def filter_answered_calls(calls: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Keep calls with non-empty `required_cols` and a response time of at least one minute."""
    complete = calls.filter(all_non_empty("disp_ts", "arrivd_ts", *required_cols))
    return with_response_time(complete).filter(
        col("response_seconds") >= SECONDS_PER_MINUTE
    )


def usable_calls(raw_calls: DataFrame) -> DataFrame:
    """Keep answered calls with a non-empty type, date and coordinates, all left as raw strings."""
    return filter_answered_calls(raw_calls, REQUIRED_CALL_COLUMNS)


def is_usable() -> Column:
    """Return whether a row passes `usable_calls`. Apply `with_response_time` first."""
    return (
        all_non_empty(*REQUIRED_CALL_COLUMNS)
        & (col("response_seconds") >= SECONDS_PER_MINUTE)
    ).eqNullSafe(True)


def locate_calls(raw_calls: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return usable calls that have a valid date and fall within a zone, without a shuffle.

    The date is parsed first, then the timestamps, then the coordinates, so a downstream filter on
    one of them avoids parsing the rest.
    """
    with_date = with_columns_once(raw_calls, event_date=read_date("incident_date"))
    return filter_located(with_location(usable_calls(with_date), grid=grid))


def is_vehicle_accident() -> Column:
    """Return whether a call's type mentions a vehicle accident, regardless of its event class."""
    return col("typ_desc").contains(VEHICLE_ACCIDENT)


def build_event_type_lookup(calls: DataFrame) -> DataFrame:
    """Assign each distinct event type a 0-based index, in code point order."""
    types = calls.select("typ_desc").distinct()
    return with_row_number(types, "event_type_index", ["typ_desc"], first=0)


def with_event_index(calls: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Add `event_type_index`, using -1 for types missing from the lookup table."""
    return lookup(calls, type_lookup, ["typ_desc"]).fillna(
        {"event_type_index": UNKNOWN_TYPE_INDEX}
    )
