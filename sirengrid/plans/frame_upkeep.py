"""Building a stored training frame in parts, and keeping it current as late rows arrive."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, trunc
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from sirengrid.functions.parsing import read_date
from sirengrid.operators.calls import locate_calls
from sirengrid.operators.crashes import (
    DAY_ZONE_KEYS,
    add_up_counts,
    filter_valid_crashes,
    crash_counts,
)
from sirengrid.operators.frame import filter_calls_below_cap, enrich, has_weather
from sirengrid.operators.joins import lookup
from sirengrid.plans.inputs import load_weather
from sirengrid.runtime import materialize, create_small_dataframe
from sirengrid.sources.files import Files
from sirengrid.sources.incremental import KeyedTable, StepLog, month_partition
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.schemas import CRASH_COUNTS, MINUTES_COL, TRAINING_FRAME
from sirengrid.sources.tables import (
    PARQUET,
    repartition_for_write,
    load_table,
    read_export,
    replace_partitions,
)

_CALL_COLUMNS = TRAINING_FRAME.names[: TRAINING_FRAME.names.index("prcp")]

FRAME_CHANGES = StructType(
    [
        *TRAINING_FRAME,
        StructField("change_kind", StringType()),
        StructField("old_accident_count", LongType()),
    ]
)
# A refresh's new crash reports, and all the reports that bear its last stamp.
CRASH_DELIVERIES = StructType([*CRASH_COUNTS, StructField("n_at_mark", LongType())])
MONTHLY_FRAME = StructType(
    [
        *TRAINING_FRAME,
        StructField("event_id", LongType()),
        StructField("month_start", DateType()),
    ]
)


def frame_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2020-07-01 00:00:00",
) -> DataFrame:
    """Merge later deliveries into a stored training frame, and list the rows that this changed.

    The frame is first built from what was delivered before `first_load_until`. New calls are then
    'inserted', and stored calls whose day and zone got a late crash report are 'updated'.
    """
    frame = IncrementalFrame(
        open_output(spark, out_dir, data_dir), *_load_sources(spark, data_dir)
    )
    if not frame.n_refreshes():
        frame.refresh(dt.datetime.fromisoformat(first_load_until))
    frame.refresh()
    return frame.last_changes().select(
        "row_id",
        "change_kind",
        *DAY_ZONE_KEYS,
        "old_accident_count",
        "accident_count",
        MINUTES_COL,
    )


def frame_backfill_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sittings: int = 2
) -> DataFrame:
    """Store the training frame by month over several sittings, and reconcile each month.

    A sitting stops after its share of the months. The next knows only what is on record, as after
    a crash. The result shows each stored month's size and how well weather and crashes joined.
    """
    out = open_output(spark, out_dir, data_dir)
    backfill = MonthlyBackfill(out, *_load_sources(spark, data_dir))
    share = math.ceil(len(backfill.months()) / sittings)
    for _ in range(sittings):
        backfill.run(max_months=share)
    return backfill.reconcile()


def _load_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_export(spark, data_dir, "service_calls"),
        read_export(spark, data_dir, "crashes"),
        load_weather(spark, data_dir),
    )


def _timestamp_literal(moment: dt.datetime | str) -> Column:
    return lit(str(moment)).cast("timestamp_ntz")


class IncrementalFrame:
    """A stored training frame that follows the exports by their `received_at`.

    Each feed has its own mark, the last stamp applied, so one may lag behind the other. A refresh
    reads the rows from that mark on, and rewrites only the months that they fall in. More rows can
    come with the mark's own stamp, so it is read again: calls then apply by their id, and crash
    reports, whose copies each count, by how far their number has grown. The new marks are recorded
    first and the changes are logged, so a stopped refresh can be finished.
    """

    def __init__(
        self, out: Output, calls: DataFrame, crashes: DataFrame, weather: DataFrame
    ) -> None:
        self.out = out
        self.feeds = {"calls": calls, "crashes": crashes}
        self.weather = weather
        spark = out.spark
        month = month_partition("event_date")
        self.frame = KeyedTable(
            spark, out.path("frame"), TRAINING_FRAME, ["row_id"], month
        )
        self.counts = KeyedTable(
            spark, out.path("frame_counts"), CRASH_COUNTS, DAY_ZONE_KEYS, month
        )
        self.reports = StepLog(
            spark, out.path("frame_crashes"), CRASH_DELIVERIES, "event_date"
        )
        self.changes = StepLog(
            spark, out.path("frame_changes"), FRAME_CHANGES, "row_id"
        )
        self._files = Files(spark)

    def n_refreshes(self) -> int:
        """How many refreshes have begun, the first load included."""
        return self._files.count(self._marks_note("*"))

    def refresh(self, until: dt.datetime | None = None) -> None:
        """Apply the new deliveries: those before `until`, or by default all of them."""
        step = self.n_refreshes()
        if step > 0:
            self._apply(step - 1)
        before = self._marks(step - 1)
        marks = {
            feed: self._next_mark(feed, before[feed], until) for feed in self.feeds
        }
        if step == 0 or marks != before:
            self._files.commit_note(self._marks_note(step), marks)
            self._apply(step)

    def last_changes(self) -> DataFrame:
        """The rows that the latest refresh inserted or updated. The first load does not count."""
        return self.changes.read_step(self.changes.n_steps() - 1)

    def _marks_note(self, step: int | str) -> str:
        return self.out.path(f"frame_deliveries/{step}.json")

    def _marks(self, step: int) -> dict[str, dict]:
        """Each feed's last `stamp` after a step, and the number of rows that bore it."""
        nothing_yet = dict.fromkeys(
            self.feeds, {"stamp": str(dt.datetime.min), "n_rows": 0}
        )
        return self._files.read_note(self._marks_note(step)) or nothing_yet

    def _next_mark(self, feed: str, mark: dict, until: dt.datetime | None) -> dict:
        received = col("received_at")
        rows = self.feeds[feed].filter(received >= _timestamp_literal(mark["stamp"]))
        if until is not None:
            rows = rows.filter(received < _timestamp_literal(until))
        (last,) = rows.agg(F.max(received).cast("string")).first()
        if last is None:
            return mark
        return {
            "stamp": last,
            "n_rows": rows.filter(received == _timestamp_literal(last)).count(),
        }

    def _span(self, feed: str, step: int) -> tuple[DataFrame, Column, Column]:
        """A step's rows of a feed, and whether a row bears the old mark, and the new one."""
        received = col("received_at")
        old, new = (
            _timestamp_literal(self._marks(each)[feed]["stamp"])
            for each in (step - 1, step)
        )
        return (
            self.feeds[feed].filter(received.between(old, new)),
            received == old,
            received == new,
        )

    def _apply(self, step: int) -> None:
        if self.frame.next_step() <= step:
            new_counts = self._new_crash_counts(step)
            self.counts.merge(step, new_counts, add_up_counts, reread=True)
            rows = enrich(self._new_calls(step), self.weather, self.counts.read())
            rows = rows.select(TRAINING_FRAME.names)
            if step > 0:
                inserted = rows.withColumn("change_kind", lit("inserted"))
                rows = self._recounted(new_counts).unionByName(
                    inserted, allowMissingColumns=True
                )
                rows = self.changes.append(step - 1, rows)
            self.frame.upsert(step, rows, reread=True)
        stamps = {feed: mark["stamp"] for feed, mark in self._marks(step).items()}
        latest = max(stamps.values())
        self.out.report(
            "frame_refresh", refreshes=step, applied_until=latest, marks=stamps
        )

    def _new_crash_counts(self, step: int) -> DataFrame:
        reports, _, at_new_mark = self._span("crashes", step)
        read = filter_valid_crashes(reports).select(
            *DAY_ZONE_KEYS, lit(1), at_new_mark.cast("int")
        )
        applied = self.reports.read_step(step - 1).filter(col("n_at_mark") > 0)
        applied = applied.select(*DAY_ZONE_KEYS, -col("n_at_mark"), lit(0))
        sums = (F.sum(name).alias(name) for name in ("accident_count", "n_at_mark"))
        net = (
            read.union(applied)
            .toDF(*CRASH_DELIVERIES.names)
            .groupBy(DAY_ZONE_KEYS)
            .agg(*sums)
        )
        return (
            self.reports.append(step, net)
            .filter(col("accident_count") > 0)
            .drop("n_at_mark")
        )

    def _new_calls(self, step: int) -> DataFrame:
        rows, at_old_mark, _ = self._span("calls", step)
        calls = filter_calls_below_cap(locate_calls(rows))
        if step == 0:
            return calls
        tied = materialize(calls.filter(at_old_mark).select(_CALL_COLUMNS))
        unseen = tied.join(self.frame.read_near(tied), "row_id", "left_anti")
        return calls.filter(~at_old_mark).select(_CALL_COLUMNS).unionByName(unseen)

    def _recounted(self, new_counts: DataFrame) -> DataFrame:
        added = new_counts.withColumnRenamed("accident_count", "added")
        touched = lookup(self.frame.read_near(added), added, DAY_ZONE_KEYS, "inner")
        return touched.withColumns(
            {
                "change_kind": lit("updated"),
                "old_accident_count": col("accident_count"),
                "accident_count": col("accident_count") + col("added"),
            }
        ).drop("added")


class MonthlyBackfill:
    """A training frame stored with one partition per month, and a record of the finished months.

    A month counts as finished once its row count is on record. Any other month is written anew,
    whatever its folder holds.
    """

    def __init__(
        self, out: Output, calls: DataFrame, crashes: DataFrame, weather: DataFrame
    ) -> None:
        self.out = out
        self.calls = calls
        self.crashes = crashes
        self.weather = weather
        self.path = out.path("monthly_frame")
        self._files = Files(out.spark)

    def months(self) -> list[str]:
        """The first days of the months to build, fixed when the backfill began."""

        def plan() -> dict[str, list[str]]:
            dates = self.calls.select("incident_date").distinct()
            found = (
                dates.select(trunc(read_date("incident_date"), "month"))
                .distinct()
                .collect()
            )
            return {
                "months": sorted(str(month) for (month,) in found if month is not None)
            }

        return self._files.note_once(self.out.path("backfill/plan.json"), plan)[
            "months"
        ]

    def finished(self) -> dict[str, int]:
        """The recorded row count of each finished month."""
        notes = {
            month: self._files.read_note(self._note(month)) for month in self.months()
        }
        return {
            month: note["n_rows"] for month, note in notes.items() if note is not None
        }

    def run(self, max_months: int | None = None) -> list[str]:
        """Build the earliest unfinished months, in one scan of the exports, and return them."""
        finished = self.finished()
        months = [month for month in self.months() if month not in finished][
            :max_months
        ]
        if not months:
            return []
        dates = [dt.date.fromisoformat(month) for month in months]
        month_start = trunc("event_date", "month")
        calls = locate_calls(self.calls).filter(month_start.isin(dates))
        counts = crash_counts(self.crashes).filter(month_start.isin(dates))
        frame = enrich(filter_calls_below_cap(calls), self.weather, counts)
        frame = frame.withColumn("month_start", month_start).select(MONTHLY_FRAME.names)
        replace_partitions(
            repartition_for_write(frame, "month_start"), self.path, "month_start"
        )

        written = (
            self.read()
            .filter(col("month_start").isin(dates))
            .groupBy("month_start")
            .count()
        )
        sizes = {str(month): n_rows for month, n_rows in written.collect()}
        for month in months:
            self._files.commit_note(self._note(month), {"n_rows": sizes.get(month, 0)})
        return months

    def read(self) -> DataFrame:
        """All stored months, finished or not."""
        if not self._files.exists(self.path):
            return create_small_dataframe(self.out.spark, [], MONTHLY_FRAME)
        return load_table(self.out.spark, self.path, MONTHLY_FRAME, PARQUET)

    def reconcile(self) -> DataFrame:
        """Summarize each stored month, after checking its rows against the record."""
        by_month_start = self.read().groupBy("month_start")
        summary = materialize(
            by_month_start.agg(
                count("*").alias("n_rows"),
                count_distinct("event_id").alias("n_events"),
                count_distinct("zone").alias("n_zones"),
                F.sum(MINUTES_COL).alias("total_minutes"),
                count_if(~has_weather()).alias("n_without_weather"),
                count_if(col("accident_count") > 0).alias("n_with_crashes"),
            )
        )
        stored = {(str(row.month_start), row.n_rows) for row in summary.collect()}
        recorded = {
            (month, n_rows) for month, n_rows in self.finished().items() if n_rows
        }
        if stored != recorded:
            months = sorted({month for month, _ in stored ^ recorded})
            raise RuntimeError(
                f"the stored rows of {months} differ from their recorded counts"
            )
        return summary

    def _note(self, month: str) -> str:
        return self.out.path(f"backfill/finished/{month}.json")
