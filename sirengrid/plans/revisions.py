"""Incremental upserts that apply corrections to the crash, crash count and weather tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    year,
)

from sirengrid.operators.crashes import DAY_ZONE_KEYS, add_up_counts, is_in_scope
from sirengrid.operators.spans import deduplicate_across_batches, filter_to_batch_ranges
from sirengrid.operators.weather import fill_weather_gaps
from sirengrid.operators.zones import with_location, with_float_coordinates
from sirengrid.plans.inputs import load_weather_sources
from sirengrid.runtime import materialize, materialize_with_size, run_concurrently
from sirengrid.sources.incremental import (
    KeyedTable,
    StepLog,
    VersionedTable,
    month_partition,
)
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.schemas import CRASH_COUNTS, EXPORT_SCHEMAS
from sirengrid.sources.tables import read_export

CHANGE_KINDS = ("upsert", "delete")
REPORT_COLUMNS = ("crash_date", "latitude", "longitude")
VERSION_COLUMNS = ("revised_at", "revision_id")

STORED_CRASHES_SCHEMA = (
    "collision_id bigint, n_copies bigint, event_date date, latitude float, longitude float, "
    "zone int, revised_at timestamp_ntz, revision_id bigint"
)


def weather_source_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both weather sources into `merged_weather`, a table with no missing dates.

    Prefers station data, falls back to the manual spreadsheet, then forward-fills. Calls on days
    without valid station data can then be used for training instead of being dropped.
    """
    daily_weather = fill_weather_gaps(*load_weather_sources(spark, data_dir))
    path = open_output(spark, out_dir, data_dir).path("merged_weather")
    table = KeyedTable(
        spark, path, daily_weather.schema, ["event_date"], year("event_date")
    )
    table.upsert(table.next_step(), daily_weather)
    return table.read()


def crash_counts_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored crashes and their daily counts.

    Returns the original and current count for each day and zone. Rerunning with the same
    `out_dir` applies only revisions that are newer than the stored versions.
    """
    store = CrashStore(open_output(spark, out_dir, data_dir))
    store.load(read_export(spark, data_dir, "crashes"))
    store.revise(read_export(spark, data_dir, "crash_revisions"))
    return store.counts_then_and_now()


class CrashStore:
    """One row per collision and the counts per day and zone, kept consistent across revisions.

    Each collision stores its revision version, and deletes are tombstones with `n_copies` = 0, so
    revisions are idempotent and may arrive out of order. Each batch's changes go to a write-ahead
    log before either table is updated, so an interrupted run can be recovered from the log.
    """

    def __init__(self, out: Output) -> None:
        spark, key = out.spark, "collision_id"
        self.spark = spark
        self.crashes = VersionedTable(
            spark, out.path("crashes"), STORED_CRASHES_SCHEMA, key, _get_latest_versions
        )
        self.counts = KeyedTable(
            spark,
            out.path("revised_counts"),
            CRASH_COUNTS,
            DAY_ZONE_KEYS,
            month_partition("event_date"),
        )
        self.quarantine = StepLog(
            spark,
            out.path("revision_quarantine"),
            EXPORT_SCHEMAS["crash_revisions"],
            "revision_id",
        )
        self.changes = StepLog(
            spark, out.path("crash_changes"), f"{STORED_CRASHES_SCHEMA}, sign int", key
        )

    def load(self, reports: DataFrame) -> None:
        """Run the initial load of the crash export and its counts; a no-op if already loaded."""
        deduplicated = reports.groupBy("collision_id", *REPORT_COLUMNS).agg(
            F.count("*").alias("n_copies")
        )
        unrevised = deduplicated.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(None)))
        loaded = self.crashes.append(0, self._placed(unrevised)).withColumn(
            "sign", lit(1)
        )
        self.counts.upsert(0, _compute_count_deltas(loaded))

    def revise(self, revisions: DataFrame) -> None:
        """Merge a batch of revisions, quarantining those with an unknown `change_kind`."""
        step = self.changes.n_steps()
        if step > 0:
            self._apply(step - 1)
        is_valid_kind = coalesce(col("change_kind").isin(*CHANGE_KINDS), lit(False))
        rejected = revisions.filter(~is_valid_kind)
        quarantine = self.quarantine
        _, changes = run_concurrently(
            self.spark,
            lambda: deduplicate_across_batches(
                quarantine, quarantine.n_steps(), rejected, "revision_id"
            ),
            lambda: materialize_with_size(
                self._changes_from(revisions.filter(is_valid_kind))
            ),
        )
        if changes.n_rows:
            self.changes.append(step, changes.table)
            self._apply(step)

    def counts_then_and_now(self) -> DataFrame:
        """Return the initial `old_count` and the current `accident_count`, where either is positive."""
        count = col("accident_count")
        current_counts = self.counts.read().withColumn("old_count", count)
        reversed_deltas = _compute_count_deltas(self.changes.read()).withColumns(
            {"old_count": -count, "accident_count": lit(0)}
        )
        sums = (F.sum(name).alias(name) for name in ("old_count", "accident_count"))
        return (
            current_counts.unionByName(reversed_deltas)
            .groupBy(DAY_ZONE_KEYS)
            .agg(*sums)
        )

    def _placed(self, reports: DataFrame) -> DataFrame:
        return with_float_coordinates(with_location(reports, "crash_date")).to(
            self.crashes.schema
        )

    def _changes_from(self, revisions: DataFrame) -> DataFrame:
        """Return the superseded stored rows with sign -1 and the new versions with sign 1."""
        n_copies = (col("change_kind") == "upsert").cast("bigint").alias("n_copies")
        latest = F.max(struct(*VERSION_COLUMNS, n_copies, *REPORT_COLUMNS)).alias(
            "latest"
        )
        latest_revisions = (
            revisions.groupBy("collision_id")
            .agg(latest)
            .select("collision_id", "latest.*")
        )
        latest_revisions = materialize(self._placed(latest_revisions))

        def to_signed_struct(df: DataFrame, name: str, sign: int) -> DataFrame:
            row_struct = struct(*self.crashes.schema.names, lit(sign).alias("sign"))
            return df.select("collision_id", row_struct.alias(name))

        def get_version(side: str) -> Column:
            return struct(*(f"{side}.{name}" for name in VERSION_COLUMNS))

        existing = to_signed_struct(
            filter_to_batch_ranges(
                self.crashes.current(), latest_revisions, "collision_id"
            ),
            "old",
            -1,
        )
        joined = to_signed_struct(latest_revisions, "new", 1).join(
            existing, "collision_id", "left"
        )
        updates = joined.filter(
            col("old.revised_at").isNull() | (get_version("new") > get_version("old"))
        )
        return updates.select(inline(array_compact(array("old", "new"))))

    def _apply(self, step: int) -> None:
        """Apply a change log step to both tables as `step + 1`, since their step 0 is the initial load."""
        changes = self.changes.read_step(step)
        run_concurrently(
            self.spark,
            lambda: self.counts.merge(
                step + 1, _compute_count_deltas(changes), add_up_counts
            ),
            lambda: self.crashes.append(step + 1, changes.filter("sign = 1")),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    value_cols = (
        name
        for name in versions.columns
        if name not in ("collision_id", *VERSION_COLUMNS)
    )
    latest = F.max(struct(*VERSION_COLUMNS, *value_cols)).alias("latest")
    return (
        versions.groupBy("collision_id").agg(latest).select("collision_id", "latest.*")
    )


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    in_scope = changes.filter(is_in_scope())
    return add_up_counts(
        in_scope.withColumn("accident_count", col("sign") * col("n_copies"))
    )
