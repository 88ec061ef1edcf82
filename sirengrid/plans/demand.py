"""Dispatch statistics: event types, distinct events, frequent locations and response quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
    year,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import read_date
from sirengrid.operators.calls import (
    build_event_type_lookup,
    usable_calls,
    with_event_index,
)
from sirengrid.operators.frame import HOLDOUT_START, is_before, with_event_class
from sirengrid.operators.ordering import histogram, quantile
from sirengrid.operators.zones import filter_located, with_location
from sirengrid.plans.inputs import load_calls, load_rows_with_location
from sirengrid.runtime import materialize, create_small_dataframe
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import EVENT_TYPES
from sirengrid.sources.tables import PARQUET, read_export, read_table

TOTAL = -1

# Sketches with 2**14 registers have a typical error of 0.8% and are near-exact for small groups.
SKETCH_BITS = 14

# Limit the task count, since a single task merges the address counters of all the others.
COUNTING_TASKS = 10_000


def _explode_with_total(key: Column) -> Column:
    return explode(array(key, lit(TOTAL)))


def event_type_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: str = HOLDOUT_START,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Index the event types seen before `split` and report later types missing from the index.

    Unseen types map to -1, so later calls never change existing indices. The index is written to
    `event_types`, which a later run can reuse unchanged through `dictionary_dir`.
    """
    calls = usable_calls(read_export(spark, data_dir, "service_calls"))
    dated_calls = with_columns_once(
        calls, event_date=read_date("incident_date")
    ).dropna(subset="event_date")
    is_before_split = is_before(split)
    type_counts = materialize(
        dated_calls.groupBy("typ_desc").agg(
            count_if(is_before_split).alias("n_before"),
            count_if(~is_before_split).alias("n_since"),
        )
    )
    if dictionary_dir is None:
        out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
        type_lookup = out.store(
            "event_types",
            build_event_type_lookup(type_counts.filter(col("n_before") > 0)),
        )
    else:
        type_lookup = read_table(spark, dictionary_dir, EVENT_TYPES)
    indexed = with_event_class(with_event_index(type_counts, type_lookup))
    return indexed.select(*EVENT_TYPES.names, "event_type_value", "n_before", "n_since")


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 response times in seconds per zone, and city-wide as zone -1.

    Integer seconds have low cardinality, so their histogram is smaller than the per-task sketches
    would be in total. It also merges in parallel and gives exact quantiles.
    """
    calls = load_calls(spark, data_dir)
    response_times = calls.select(
        _explode_with_total(col("zone")).alias("zone"), "response_seconds"
    )
    by_zone = histogram(response_times, "response_seconds", ["zone"]).groupBy("zone")
    return by_zone.agg(
        F.sum("n").alias("n_calls"),
        *(quantile("response_seconds", p).alias(f"p{p}_seconds") for p in (50, 90, 99)),
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and address counts per zone and year, with totals keyed by -1.

    HyperLogLog sketches are built once per zone and year, then unioned to compute the totals.
    """
    located_calls = filter_located(load_rows_with_location(spark, data_dir))
    sketch_cols = {
        "events": col("event_id"),
        "locations": xxhash64("latitude", "longitude"),
    }
    sketches = located_calls.groupBy(
        "zone", year("event_date").alias("event_year")
    ).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    totals = sketches.cube("zone", "event_year").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in sketch_cols
        ),
    )
    return totals.fillna(TOTAL, ["zone", "event_year"])


def approx_frequent_locations(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find addresses with over 1/`one_in` of all calls, such as terminals or geocoder defaults.

    Most addresses are rare, so counting them all would shuffle nearly every row. The first pass
    finds heavy-hitter candidates using about `one_in` counters, with no false negatives (Misra and
    Gries, 1982). The second pass computes exact counts for only those candidates.
    """
    location_cols = ["latitude", "longitude", "zone"]
    calls = with_location(read_export(spark, data_dir, "service_calls")).dropna(
        subset="zone"
    )
    calls = calls.select(
        *location_cols, concat_ws("|", "latitude", "longitude").alias("address")
    )
    coalesced_calls = calls.coalesce(
        max(COUNTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    )
    (frequent_addresses,) = coalesced_calls.freqItems(
        ["address"], support=1 / (one_in + 1)
    ).first()

    # Safe to broadcast: at most `one_in` + 1 rows, regardless of input size.
    candidates = create_small_dataframe(
        spark, zip(frequent_addresses), "candidate string"
    )
    calls = calls.join(
        broadcast(candidates), col("address") == col("candidate"), "left"
    )
    group_key = when(col("candidate").isNotNull(), struct(*location_cols)).alias(
        "place"
    )
    counts = materialize(calls.groupBy(group_key).agg(count("*").alias("approx_calls")))
    total = counts.select(F.sum("approx_calls")).scalar().alias("total_calls")
    candidate_counts = counts.dropna().select("place.*", "approx_calls", total)
    return candidate_counts.filter(col("approx_calls") * one_in > col("total_calls"))
