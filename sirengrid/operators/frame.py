"""Build the training set: calls under the response cap, with class, weather and crash counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sirengrid.functions.categories import classify_event
from sirengrid.operators.crashes import with_crash_counts
from sirengrid.operators.weather import with_weather
from sirengrid.sources.schemas import MINUTES_COL

# Responses of at least this many minutes count as slow and are excluded from the training set.
SLOW_MINUTES = 10

# Default split date for jobs that train on earlier calls and evaluate on later ones.
HOLDOUT_START = "2020-01-01"


def is_slow(cap: int = SLOW_MINUTES) -> Column:
    """Return whether a call's response time is at least `cap` minutes."""
    return col(MINUTES_COL) >= cap


def has_weather() -> Column:
    """Return whether both weather features required by the model are non-null."""
    return col("tavg").isNotNull() & col("prcp").isNotNull()


def is_before(date: str) -> Column:
    """Return whether `event_date` is earlier than the given ISO date."""
    return col("event_date") < lit(date).cast("date")


def call_totals() -> tuple[Column, Column]:
    """Return the additive aggregates `n_calls` and `total_minutes`, which roll up into any mean."""
    return count("*").alias("n_calls"), F.sum(MINUTES_COL).alias("total_minutes")


def with_event_class(calls: DataFrame) -> DataFrame:
    """Add `event_type_value`, the event class derived from each call's type."""
    return calls.withColumn("event_type_value", classify_event(col("typ_desc")))


def filter_calls_below_cap(calls: DataFrame, cap: int = SLOW_MINUTES) -> DataFrame:
    """Keep located calls with a response time under `cap` minutes and add their event class."""
    return with_event_class(calls.filter(~is_slow(cap)))


def enrich(df: DataFrame, weather: DataFrame, crash_counts: DataFrame) -> DataFrame:
    """Join weather on date, and crash counts on date and zone."""
    return with_crash_counts(with_weather(df, weather), crash_counts)
