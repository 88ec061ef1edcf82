"""The stages that lead from the raw exports to the stored training frame.

Each job can start from the exports or from the stored output of the stage before it. Those that
read calls take the export's column `roles`, and those that place points take the `grid`. The
`store_` functions are the stages themselves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, struct, when

from sirengrid.functions.grid import CITY_GRID, Grid
from sirengrid.operators.calls import (
    CITY_COLUMN_MAPPING,
    CallColumnMapping,
    build_event_type_lookup,
    normalize_call_schema,
    locate_calls,
    usable_calls,
    with_event_index,
)
from sirengrid.operators.crashes import (
    DAY_ZONE_KEYS,
    FIRST_YEAR,
    STATUS_KEPT,
    crash_counts,
    validate_crashes,
    with_crash_counts,
)
from sirengrid.operators.frame import SLOW_MINUTES, filter_calls_below_cap, is_slow
from sirengrid.operators.weather import with_weather
from sirengrid.operators.zones import filter_located, with_location
from sirengrid.plans.inputs import load_weather
from sirengrid.runtime import materialize, observe_metrics, run_concurrently
from sirengrid.sources import schemas
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.shards import (
    filter_shard,
    read_shards,
    shard_count_exprs,
    store_shards,
    with_shard,
)
from sirengrid.sources.tables import CSV, read_export, read_table, spool


def crash_zone_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    grid: Grid = CITY_GRID,
    fmt: str = CSV,
) -> DataFrame:
    """Count crashes per day and zone, the model's measure of traffic trouble.

    Stores `crash_counts`, highest count first, and reports how many rows each check dropped.
    """
    reports = read_export(spark, data_dir, "crashes")
    out = open_output(spark, out_dir, data_dir, fmt=fmt)
    return store_crash_counts(out, reports, first_year, grid)


def call_response_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: CallColumnMapping = CITY_COLUMN_MAPPING,
    fmt: str = CSV,
) -> DataFrame:
    """Reduce the dispatch export to its usable calls and their response minutes.

    A call is usable if it states a type, a date and a point, and a unit arrived a minute or more
    after dispatch. Stores `usable_calls` and reports how many rows were dropped.
    """
    export = read_export(spark, data_dir, "service_calls")
    return store_usable_calls(
        open_output(spark, out_dir, data_dir, fmt=fmt), export, roles
    )


def call_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calls_dir: str | None = None,
    roles: CallColumnMapping = CITY_COLUMN_MAPPING,
    fmt: str = CSV,
) -> DataFrame:
    """Deal the usable calls out to four shards, so that later stages can run on a quarter each.

    `calls_dir` is the output of `call_response_times`. Stores `call_shards/shard=0` to `shard=3`
    and reports their sizes.
    """
    if calls_dir is None:
        calls = usable_calls(_read_calls(spark, data_dir, roles))
    else:
        calls = read_table(spark, calls_dir, schemas.USABLE_CALLS)
    stored = store_call_shards(open_output(spark, out_dir, data_dir, fmt=fmt), calls)
    return stored.select("row_id", "shard", schemas.MINUTES_COL)


def zoned_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shard: int | None = None,
    shards_dir: str | None = None,
    roles: CallColumnMapping = CITY_COLUMN_MAPPING,
    grid: Grid = CITY_GRID,
    fmt: str = CSV,
) -> DataFrame:
    """Give the usable calls a zone, a day of the year and the index of their event type.

    Works on one `shard` or on all; the type index covers all shards either way. `shards_dir` is
    the output of `call_shards`. Stores `zoned_calls` and reports the calls it could not place.
    """
    if shards_dir is None:
        calls = _materialize_usable_calls(spark, data_dir, roles)
    else:
        calls = read_shards(spark, shards_dir, schemas.USABLE_CALLS)
    out = open_output(spark, out_dir, data_dir, fmt=fmt)
    return store_zoned_calls(out, calls, shard, grid).drop("shard")


def calls_with_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shard: int | None = None,
    shards_dir: str | None = None,
    refuse_repeats: bool = False,
    roles: CallColumnMapping = CITY_COLUMN_MAPPING,
    grid: Grid = CITY_GRID,
    fmt: str = CSV,
) -> DataFrame:
    """Add the day's precipitation and mean temperature to the zoned calls.

    No call is lost or doubled: a date with several weather lines takes its first and is reported,
    or stops the job if `refuse_repeats` is set. Works on one `shard` or on all; `shards_dir` is
    the output of `zoned_calls`. Stores `calls_with_weather`.
    """
    if shards_dir is None:
        usable = _materialize_usable_calls(spark, data_dir, roles)
        calls = _build_zoned_calls(
            with_location(usable, "incident_date", grid),
            build_event_type_lookup(usable),
        )
    else:
        calls = read_shards(spark, shards_dir, schemas.ZONED_CALLS, shard)
    out = open_output(spark, out_dir, data_dir, fmt=fmt)
    weather = load_weather(spark, data_dir)
    stored = store_calls_with_weather(out, calls, weather, shard, refuse_repeats)
    return stored.select(
        "row_id", "event_date", "zone", schemas.MINUTES_COL, "prcp", "tavg"
    )


def training_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards_dir: str | None = None,
    counts_dir: str | None = None,
    cap: int = SLOW_MINUTES,
    roles: CallColumnMapping = CITY_COLUMN_MAPPING,
    grid: Grid = CITY_GRID,
    fmt: str = CSV,
) -> DataFrame:
    """Build the model's input: calls under `cap` minutes with class, weather and crash count.

    `shards_dir` and `counts_dir` are the outputs of `calls_with_weather` and `crash_zone_counts`.
    Calls without weather stay. Stores `training_frame` and reports the size of each shard.
    """
    if shards_dir is None:
        calls = locate_calls(_read_calls(spark, data_dir, roles), grid)
        calls = with_shard(with_weather(calls, load_weather(spark, data_dir)))
    else:
        calls = read_shards(spark, shards_dir, schemas.CALLS_WITH_WEATHER)
    if counts_dir is None:
        counts = crash_counts(read_export(spark, data_dir, "crashes"), grid)
    else:
        counts = read_table(spark, counts_dir, schemas.CRASH_COUNTS)
    return store_training_frame(
        open_output(spark, out_dir, data_dir, fmt=fmt), calls, counts, cap
    )


def staged_training_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: CallColumnMapping = CITY_COLUMN_MAPPING,
    grid: Grid = CITY_GRID,
    fmt: str = CSV,
) -> DataFrame:
    """Take any city's exports to a training frame, storing every stage on the way.

    The exports and the roles are checked before anything is written. Each stage is the job of its
    name, started from what the one before it stored, so any of them can later be run again alone.
    """
    _read_calls(spark, data_dir, roles)
    for name in ("crashes", "weather_daily"):
        read_export(spark, data_dir, name)
    out = open_output(spark, out_dir, data_dir)
    place = (spark, data_dir, out.folder)

    def prepare_calls() -> None:
        call_response_times(*place, roles=roles, fmt=fmt)
        call_shards(*place, calls_dir=out.path("usable_calls"), fmt=fmt)
        zoned_calls(*place, shards_dir=out.path("call_shards"), grid=grid, fmt=fmt)
        calls_with_weather(*place, shards_dir=out.path("zoned_calls"), fmt=fmt)

    run_concurrently(
        spark, prepare_calls, lambda: crash_zone_counts(*place, grid=grid, fmt=fmt)
    )
    return training_frame(
        *place, out.path("calls_with_weather"), out.path("crash_counts"), fmt=fmt
    )


def _read_calls(
    spark: SparkSession, data_dir: str, roles: CallColumnMapping
) -> DataFrame:
    return normalize_call_schema(read_export(spark, data_dir, "service_calls"), roles)


def _materialize_usable_calls(
    spark: SparkSession, data_dir: str, roles: CallColumnMapping
) -> DataFrame:
    """The usable calls in shards, spooled so that indexing their types reads no time again."""
    calls = usable_calls(_read_calls(spark, data_dir, roles)).select(
        schemas.USABLE_CALLS.names
    )
    return with_shard(spool(calls, "usable-calls"))


def store_crash_counts(
    out: Output,
    reports: DataFrame,
    first_year: int = FIRST_YEAR,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Count the reports. One scan gives both the counts and the reasons for dropped rows."""
    is_kept = col("status") == STATUS_KEPT
    count = col("accident_count")
    # Dropped reports need no day or zone, which leaves a single tally for each reason.
    place = (when(is_kept, col(name)).alias(name) for name in DAY_ZONE_KEYS)
    screened = validate_crashes(reports, first_year, grid).groupBy("status", *place)
    tallies, totals = observe_metrics(
        screened.agg(F.count("*").alias("accident_count")),
        kept=F.sum(when(is_kept, count)),
        reasons=collect_list(when(~is_kept, struct("status", count))),
    )
    counts = materialize(tallies).filter(is_kept).drop("status")
    stored = out.store("crash_counts", counts.orderBy(count.desc(), *DAY_ZONE_KEYS))
    kept = totals.get["kept"] or 0
    reasons = dict(sorted(totals.get["reasons"]))
    out.report(
        "crash_counts", kept=kept, dropped=sum(reasons.values()), reasons=reasons
    )
    return stored


def store_usable_calls(
    out: Output, export: DataFrame, roles: CallColumnMapping = CITY_COLUMN_MAPPING
) -> DataFrame:
    """Keep an export's usable calls, counting the others while it is written."""
    calls, read = observe_metrics(normalize_call_schema(export, roles), n=F.count("*"))
    calls, kept = observe_metrics(
        usable_calls(calls).select(schemas.USABLE_CALLS.names), n=F.count("*")
    )
    stored = out.store("usable_calls", calls)
    out.report(
        "usable_calls", kept=kept.get["n"], dropped=read.get["n"] - kept.get["n"]
    )
    return stored


def store_call_shards(out: Output, calls: DataFrame) -> DataFrame:
    """Write usable calls to all shard folders in one pass."""
    sharded = with_shard(calls.select(schemas.USABLE_CALLS.names))
    stored, sizes = store_shards(out, "call_shards", sharded)
    out.report("call_shards", **sizes)
    return stored


def store_zoned_calls(
    out: Output, calls: DataFrame, shard: int | None = None, grid: Grid = CITY_GRID
) -> DataFrame:
    """Place the calls of one shard or of all. `calls` must hold all, for the type index."""
    dated = col("event_date").isNotNull()
    placed, dropped = observe_metrics(
        with_location(filter_shard(calls, shard), "incident_date", grid),
        dropped_for_date=count_if(~dated),
        dropped_for_point=count_if(dated & col("zone").isNull()),
    )
    stored, sizes = store_shards(
        out,
        "zoned_calls",
        _build_zoned_calls(placed, build_event_type_lookup(calls)),
        shard,
    )
    out.report(_report_name("zoned_calls", shard), **sizes, **dropped.get)
    return stored


def store_calls_with_weather(
    out: Output,
    calls: DataFrame,
    weather: DataFrame,
    shard: int | None = None,
    refuse_repeats: bool = False,
) -> DataFrame:
    """Join zoned calls to `daily_weather`, and report the dates that had several lines."""
    repeated = when(col("n_lines") > 1, col("event_date").cast("string"))
    weather, repeats = observe_metrics(weather, dates=collect_list(repeated))
    weather = materialize(weather)
    repeated_dates = sorted(repeats.get["dates"])
    if repeated_dates and refuse_repeats:
        raise ValueError(f"the weather has several lines for {repeated_dates}")
    enriched = with_weather(calls, weather).select(
        *schemas.CALLS_WITH_WEATHER.names, "shard"
    )
    stored, sizes = store_shards(out, "calls_with_weather", enriched, shard)
    out.report(
        _report_name("calls_with_weather", shard),
        **sizes,
        repeated_dates=repeated_dates,
    )
    return stored


def store_training_frame(
    out: Output, calls: DataFrame, counts: DataFrame, cap: int = SLOW_MINUTES
) -> DataFrame:
    """Cap and classify sharded calls with weather, and add their crash counts."""
    calls, sizes = observe_metrics(
        calls, **shard_count_exprs(), over_cap=count_if(is_slow(cap))
    )
    frame = with_crash_counts(filter_calls_below_cap(calls, cap), counts)
    stored = out.store("training_frame", frame.select(schemas.TRAINING_FRAME.names))
    out.report("training_frame", **sizes.get)
    return stored


def _build_zoned_calls(placed: DataFrame, dictionary: DataFrame) -> DataFrame:
    indexed = with_event_index(filter_located(placed), dictionary).withColumns(
        {
            "zone_lat": col("latitude").cast("double"),
            "zone_lon": col("longitude").cast("double"),
        }
    )
    return indexed.select(*schemas.ZONED_CALLS.names, "shard")


def _report_name(table: str, shard: int | None) -> str:
    return table if shard is None else f"{table}_shard_{shard}"
