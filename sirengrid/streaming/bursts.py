"""Detect bursts of calls within a zone, which indicate a major incident."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence, struct, when

from sirengrid.functions.parsing import timestamp_to_seconds, seconds_to_timestamp
from sirengrid.operators.calls import locate_calls
from sirengrid.operators.frame import call_totals
from sirengrid.operators.joins import lookup
from sirengrid.operators.spans import (
    any_of,
    compute_covering_ranges,
    filter_to_batch_ranges,
)
from sirengrid.runtime import materialize
from sirengrid.sources.incremental import KeyedTable, StepLog, month_partition
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.schemas import MINUTES_COL
from sirengrid.streaming.feeds import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_foreach_batch,
    read_feed,
)

GAP_SECONDS = 900
MIN_EVENTS = 3

SESSION_KEYS = ["zone", "start"]

SLOTS_SCHEMA = (
    "zone int, slot bigint, event_id bigint, first bigint, last bigint, n_calls bigint, "
    "total_minutes bigint"
)
CHAINS_SCHEMA = (
    "zone int, first_dispatch timestamp_ntz, last_dispatch timestamp_ntz, n_calls bigint, "
    "n_events bigint, avg_response_time double, total_minutes bigint"
)


def stream_zone_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    min_events: int = MIN_EVENTS,
) -> DataFrame:
    """Sessionize calls by zone and return the chains with at least `min_events` distinct events.

    A chain is a session in which consecutive calls are at most 15 minutes apart. `call_chains`
    stores chains of every size, since a late-arriving call may extend one or merge two.
    """
    out = open_output(spark, out_dir, data_dir)
    tracker = ChainTracker(out)
    calls = locate_calls(read_feed(spark, data_dir, "service_calls", pace))
    calls = calls.select("zone", "event_id", "dispatch_second", MINUTES_COL)
    run_foreach_batch(calls, tracker.absorb, out, "call_chains", pace)
    return (
        tracker.chains.read()
        .filter(col("n_events") >= min_events)
        .drop("total_minutes")
    )


class ChainTracker:
    """Incrementally sessionizes calls into chains without sorting a zone's calls in one task.

    Calls are bucketed into time slots the length of the session gap, so calls in the same slot
    always share a chain. Only slots are sorted: at most 96 per zone per day, regardless of volume.

    A chain in a busy zone may span years, so it is never recounted in full. Each batch merges its
    slots with the stored chains. A merged chain starts from the event count of its `base`, the
    largest stored chain it contains, and adds the distinct events found only in its other spans.
    """

    def __init__(self, out: Output) -> None:
        self.slots = StepLog(out.spark, out.path("call_slots"), SLOTS_SCHEMA, "slot")
        self.chains = KeyedTable(
            out.spark,
            out.path("call_chains"),
            CHAINS_SCHEMA,
            ["zone", "first_dispatch"],
            month_partition("first_dispatch"),
        )

    def absorb(self, calls: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's chains, replacing any stored chains that it extends or merges."""
        if self.chains.next_step() > batch_id:
            return
        seconds = col("dispatch_second")
        by_slot = calls.groupBy(
            "zone", floor(seconds / GAP_SECONDS).alias("slot"), "event_id"
        )
        bounds = F.min(seconds).alias("first"), F.max(seconds).alias("last")
        batch_slots = self.slots.append(batch_id, by_slot.agg(*bounds, *call_totals()))

        spans = batch_slots.groupBy("zone", "slot").agg(
            *_span_aggregates(), lit(0).alias("n_events"), lit(True).alias("is_new")
        )
        if batch_id > 0:
            spans = spans.drop("slot").unionByName(self._stored_near(batch_slots))
        chain_spans = materialize(_assign_chains(spans))

        totals = chain_spans.groupBy(SESSION_KEYS).agg(
            *_span_aggregates(), F.max("base.n_events").alias("n_known")
        )
        added_counts = (
            self._events_beyond_base(chain_spans, batch_id)
            .groupBy(SESSION_KEYS)
            .count()
        )
        stats = totals.join(added_counts, SESSION_KEYS, "left").fillna(
            0, ["n_known", "count"]
        )
        chains = stats.select(
            "zone",
            seconds_to_timestamp("first").alias("first_dispatch"),
            seconds_to_timestamp("last").alias("last_dispatch"),
            "n_calls",
            (col("n_known") + col("count")).alias("n_events"),
            (col("total_minutes") / col("n_calls")).alias("avg_response_time"),
            "total_minutes",
        )
        old_keys = chain_spans.filter(~col("is_new"))
        old_keys = old_keys.select(
            "zone", seconds_to_timestamp("first").alias("first_dispatch")
        )
        self.chains.upsert(batch_id, chains, removed=old_keys)

    def _stored_near(self, batch_slots: DataFrame) -> DataFrame:
        overlap_conditions = [
            (col("last_dispatch") >= seconds_to_timestamp(lit(min_slot * GAP_SECONDS)))
            & (
                col("first_dispatch")
                < seconds_to_timestamp(lit((max_slot + 1) * GAP_SECONDS))
            )
            for min_slot, max_slot in compute_covering_ranges(
                batch_slots, "slot", margin=1
            )
        ]
        candidate_chains = self.chains.read().filter(any_of(overlap_conditions))
        return candidate_chains.select(
            "zone",
            "n_calls",
            "total_minutes",
            "n_events",
            timestamp_to_seconds("first_dispatch").alias("first"),
            timestamp_to_seconds("last_dispatch").alias("last"),
            lit(False).alias("is_new"),
        )

    def _events_beyond_base(self, chain_spans: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per chain and event, excluding events already in the chain's base."""
        non_base = chain_spans.filter(
            col("is_new") | (col("first") != col("base.first"))
        )
        slots = sequence(
            *(floor(col(bound) / GAP_SECONDS) for bound in ("first", "last"))
        )
        covered_slots = non_base.select(
            *SESSION_KEYS, "base.first", "base.last", explode(slots).alias("slot")
        )
        history = self.slots.read(before=batch_id + 1).select(
            "zone", "slot", "event_id"
        )
        if batch_id > 0:
            history = filter_to_batch_ranges(history, covered_slots, "slot")
        events = (
            lookup(history, covered_slots, ["zone", "slot"], "inner")
            .drop("slot")
            .distinct()
        )
        if batch_id == 0:
            return events

        events = materialize(events)
        prior_events = filter_to_batch_ranges(
            self.slots.read(before=batch_id), events, "event_id"
        )
        is_in_base = expr(
            "seen.zone = event.zone AND seen.event_id = event.event_id "
            "AND seen.first BETWEEN event.first AND event.last"
        )
        return events.alias("event").join(
            prior_events.alias("seen"), is_in_base, "left_anti"
        )


def _span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    sums = (F.sum(name).alias(name) for name in ("n_calls", "total_minutes"))
    return [F.min("first").alias("first"), F.max("last").alias("last"), *sums]


def _assign_chains(spans: DataFrame) -> DataFrame:
    """Label spans with their chain's `start` and `base`, keeping only chains with a new span."""
    zone_window = Window.partitionBy("zone").orderBy("first")
    chain_window = Window.partitionBy(SESSION_KEYS)
    max_prior_end = F.max("last").over(
        zone_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = max_prior_end.isNull() | (
        col("first") - max_prior_end > GAP_SECONDS
    )
    stored_chain = when(~col("is_new"), struct("n_calls", "first", "last", "n_events"))
    return (
        spans.withColumn("start", when(is_chain_start, col("first")))
        .withColumn("start", F.max("start").over(zone_window))
        .withColumns(
            {
                "base": F.max(stored_chain).over(chain_window),
                "is_touched": F.max("is_new").over(chain_window),
            }
        )
        .filter("is_touched")
    )
