"""Imputation of missing call coordinates and linking of related events into incidents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import seconds_to_timestamp, read_integer, read_text
from sirengrid.operators.joins import lookup, salted_join
from sirengrid.operators.linking import LinkThresholds, group_linked_events
from sirengrid.operators.zones import with_location, with_float_coordinates
from sirengrid.plans.inputs import with_times
from sirengrid.runtime import materialize
from sirengrid.sources.output import open_output
from sirengrid.sources.tables import PARQUET, read_export

INCIDENT_THRESHOLDS = LinkThresholds(metres=200.0, seconds=900)
POSITION_COLUMNS = ["x", "y"]
COORDINATE_COLUMNS = ("latitude", "longitude")


def call_point_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, reach: int = 25
) -> DataFrame:
    """Impute coordinates for calls without a zone from calls at the same or a nearby map position.

    Uses the most frequent coordinates of the nearest position within `reach` map units that has
    zoned calls, breaking ties by lowest value. Writes the full export to `repaired_calls`, with
    imputed coordinates and a `repair_status` column, and returns the calls that needed repair.
    """
    raw_calls = read_export(spark, data_dir, "service_calls")
    calls = with_columns_once(
        with_location(raw_calls), x=read_integer("geo_x"), y=read_integer("geo_y")
    )
    needs_repair = col("zone").isNull()
    distance = col("map_distance")
    joined = lookup(
        calls,
        _find_imputation_donors(calls, reach),
        POSITION_COLUMNS,
        extra_bytes=lit(32),
    )
    joined = joined.withColumns(
        {name: when(needs_repair, col(name)) for name in ("taken", "map_distance")}
    )
    status = (
        when(col("x").isNull() | col("y").isNull(), "no_position")
        .when(distance.isNull(), "no_match")
        .when(distance == 0, "same_place")
        .otherwise("nearby")
    )
    imputed_cols = {
        name: coalesce(col("taken")[name].cast("string"), name)
        for name in COORDINATE_COLUMNS
    }
    repaired = joined.withColumns(
        {**imputed_cols, "repair_status": when(needs_repair, status)}
    )
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    stored = out.store(
        "repaired_calls",
        repaired.select(*raw_calls.columns, "repair_status", "taken", distance),
    )
    repair_results = stored.dropna(subset="repair_status")
    return repair_results.select(
        "row_id", col("repair_status").alias("status"), "taken.*", distance
    )


def _find_imputation_donors(calls: DataFrame, reach: int) -> DataFrame:
    """Find the donor point (`taken`) and its `map_distance` for each position with unzoned calls.

    A position that also has zoned calls is its own donor, so only the others need a spatial search.
    """
    point = when(col("zone").isNotNull(), struct(*COORDINATE_COLUMNS, "zone")).alias(
        "point"
    )
    counts = (
        with_float_coordinates(calls)
        .dropna(subset=POSITION_COLUMNS)
        .groupBy(*POSITION_COLUMNS, point)
        .count()
    )
    sort_key = when(col("point").isNotNull(), struct(-col("count"), "point"))
    positions = materialize(
        counts.groupBy(POSITION_COLUMNS).agg(
            F.min(sort_key)["point"].alias("taken"),
            bool_or(isnull("point")).alias("has_lost"),
        )
    )
    targets = positions.filter("has_lost").drop("has_lost")
    donors = positions.dropna().drop("has_lost").toDF("known_x", "known_y", "taken")
    exact_matches = targets.dropna().withColumn("map_distance", lit(0.0))
    nearby_matches = _find_nearest_known_point(
        targets.filter(isnull("taken")).select(POSITION_COLUMNS), donors, reach
    )
    return exact_matches.filter(col("map_distance") <= reach).unionByName(
        nearby_matches
    )


def _find_nearest_known_point(
    targets: DataFrame, donors: DataFrame, reach: int
) -> DataFrame:
    """Return the point (`taken`) and `map_distance` of each target's nearest donor within `reach`.

    Spark uses hash aggregation for a numeric minimum but sorts all rows for a struct minimum, so
    the minimum distance is computed first and only the pairs tied at that distance are sorted.
    """
    distance = col("map_distance")
    min_distances = (
        _find_candidate_pairs(targets, donors, reach)
        .groupBy(POSITION_COLUMNS)
        .agg(F.min(distance).alias("least"))
    )
    nearest_pairs = _find_candidate_pairs(min_distances, donors, reach).filter(
        distance == col("least")
    )
    best_match = F.min(struct("known_x", "known_y", "taken", distance)).alias("first")
    return (
        nearest_pairs.groupBy(POSITION_COLUMNS)
        .agg(best_match)
        .select(*POSITION_COLUMNS, "first.taken", "first.map_distance")
    )


def _find_candidate_pairs(
    targets: DataFrame, donors: DataFrame, reach: int
) -> DataFrame:
    """Join each target position to every donor position within `reach`, adding `map_distance`.

    Positions are integers, so a grid cell of width `reach` contains a bounded number of them.
    """
    for axis in POSITION_COLUMNS:
        target_cell, donor_cell = (
            floor(col(name) / max(reach, 1)) for name in (axis, f"known_{axis}")
        )
        targets = targets.withColumn(
            f"square_{axis}", explode(sequence(target_cell - 1, target_cell + 1))
        )
        donors = donors.withColumn(f"square_{axis}", donor_cell)
    squared_diffs = (
        F.pow(col(axis) - col(f"known_{axis}"), 2) for axis in POSITION_COLUMNS
    )
    return (
        targets.join(donors, ["square_x", "square_y"])
        .withColumn("map_distance", sqrt(sum(squared_diffs)))
        .filter(col("map_distance") <= reach)
    )


def incident_call_linking(
    spark: SparkSession, data_dir: str, closeness: LinkThresholds = INCIDENT_THRESHOLDS
) -> DataFrame:
    """Link related events into incidents and measure response time from each incident's first call.

    Events are deduplicated to their latest received record. Events with the same radio code that
    are close in entry time and location are linked transitively; each unlinked event is its own
    incident. `first_arrival_seconds` runs from the first entry to the first arrival at or after it.
    """
    event_cols = ("radio_code", "add_ts", "arrivd_ts", *COORDINATE_COLUMNS)
    latest = F.max(struct("received_at", "row_id", *event_cols)).alias("latest")
    latest_records = (
        read_export(spark, data_dir, "service_calls").groupBy("event_id").agg(latest)
    )
    latest_records = with_location(latest_records.select("event_id", "latest.*"))
    events = materialize(
        with_times(latest_records, ["entry_second", "arrival_second"]).select(
            col("event_id").alias("id"),
            when(col("zone").isNotNull(), read_text("radio_code")).alias("kind"),
            col("entry_second").alias("second"),
            "lat",
            "lon",
            "arrival_second",
        )
    )
    groups = group_linked_events(events.drop("arrival_second").dropna(), closeness)
    incident_events = materialize(
        events.join(groups, "id", "left").select(
            col("id").alias("event_id"),
            coalesce("group_id", "id").alias("incident_id"),
            "second",
            "arrival_second",
        )
    )

    def join_incident_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        summary = df.groupBy("incident_id").agg(count("*").alias("n_rows"), *agg_exprs)
        return salted_join(incident_events, summary, ["incident_id"], ["event_id"])

    wait_seconds = col("arrival_second") - col("first")
    with_first_entry = join_incident_aggregates(incident_events, first=F.min("second"))
    return join_incident_aggregates(
        with_first_entry,
        first=F.min("second"),
        wait=F.min(when(wait_seconds >= 0, wait_seconds)),
    ).select(
        "event_id",
        "incident_id",
        col("n_rows").alias("n_events"),
        seconds_to_timestamp("first").alias("first_call_at"),
        col("wait").alias("first_arrival_seconds"),
    )
