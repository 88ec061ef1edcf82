"""Strict parsers for string columns in the source exports.

Each parser returns null for malformed input, so bad values never fail a job. The format is
validated before casting, because Spark's casts accept more than the exports allow (`NaN`,
`1d`, `2019-1`) and incur the cost of an exception for every rejected value. Parsing dominates
the runtime of most jobs, so the parsers are optimized for the most common format.

Times are wall-clock, stored as seconds since 1970-01-01 00:00:00 with 24 hours in every day.
This keeps all arithmetic independent of the session time zone and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, timestamp_add, unix_date, when

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex patterns for the formats used in the exports.
_YEAR = r"(?:20|19)\d\d"
_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:1[0-2]|0?[1-9]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_TIME = f"{_DATE} {_TIME_OF_DAY}"
_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_ZIP_CODE = r" *+\d{5}(?:-\d{4})? *+"

# Zero-padded MM/dd values that are valid in every year (excludes February 29).
_VALID_MONTH_DAY = (
    r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0[13578]|1[02])/31"
)


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def _if_matches_sql(
    text: str, pattern: str, value: str, otherwise: str = "NULL"
) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', {value}, {otherwise})"


def _to_iso_date_sql(text: str) -> str:
    """Build SQL that extracts a castable year-month-day from a well-formed date or timestamp."""
    return rf"regexp_replace({text}, r'(\d+)/(\d+)/(\d+).*', '$3-$1-$2')"


def _parse_date_sql(text: str, padded_length: int) -> str:
    month, day, year = (f"substr({text}, {span})" for span in ("1, 2", "4, 2", "7, 4"))
    iso_date = f"concat({year}, '-', {month}, '-', {day})"
    is_padded = f"octet_length({text}) = {padded_length}"
    return f"try_cast(IF({is_padded}, {iso_date}, {_to_iso_date_sql(text)}) AS DATE)"


def _parse_time_of_day_sql(text: str) -> str:
    # Slice as binary to avoid scanning the preceding characters, as a string slice would.
    parts = (f"string(substr(binary({text}), {offset}, 2))" for offset in (-11, -8, -5))
    hour, minute, second = (f"try_cast({part} AS INT)" for part in parts)
    pm_offset = f"IF(contains({text}, 'P') OR contains({text}, 'p'), 12, 0)"
    return f"(({hour} % 12 + {pm_offset}) * {SECONDS_PER_HOUR} + {minute} * {SECONDS_PER_MINUTE} + {second})"


def all_non_empty(*columns: str) -> Column:
    """Return whether all the given string columns are non-null and non-empty."""
    identifiers = map(quoted, columns)
    return expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in identifiers)
    )


def read_text(column: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return expr(f"nullif({quoted(column)}, '')")


def read_number(column: str) -> Column:
    """Parse a finite decimal number as a double, allowing leading and trailing spaces."""
    text = quoted(column)
    # Reject hex, suffixes such as `d`, and leading/trailing control characters, which casts accept.
    is_decimal = (
        f"trim({text}) >= '+' AND contains('0123456789.', substr(trim({text}), -1)) "
        f"AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    number = f"IF({is_decimal}, try_cast({text} AS DOUBLE), NULL)"
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN.
    return expr(f"nanvl({number} % double('Infinity'), NULL)")


def to_integer(number: Column) -> Column:
    """Cast a number to a 32-bit integer, returning null if it is fractional or out of range."""
    int_value = number.try_cast("int")
    return when(number == int_value, int_value)


def read_integer(column: str) -> Column:
    """Parse a 32-bit integer from any supported numeric notation: `7`, `7.0`, `7e0`."""
    return to_integer(read_number(column))


def read_date(column: str) -> Column:
    """Parse a month/day/year date in the years 1900 to 2099. Zero-padding is optional."""
    text = quoted(column)
    return expr(_if_matches_sql(text, _DATE, _parse_date_sql(text, len("MM/dd/yyyy"))))


def read_iso_date(column: str) -> Column:
    """Parse an ISO date such as `2019-01-05` in the years 1900 to 2099."""
    text = quoted(column)
    return expr(_if_matches_sql(text, _ISO_DATE, f"try_cast({text} AS DATE)"))


def read_time(column: str) -> Column:
    """Parse a timestamp such as `1/5/2019 3:04:05 PM` into wall-clock seconds."""
    text = quoted(column)
    date = _parse_date_sql(text, len("MM/dd/yyyy hh:mm:ss AM"))
    seconds = f"bigint(unix_date({date})) * {SECONDS_PER_DAY} + {_parse_time_of_day_sql(text)}"
    return expr(_if_matches_sql(text, _TIME, seconds))


def parse_duration(start_column: str, end_column: str) -> Column:
    """Return the wall-clock seconds between two timestamp strings, or null if either is invalid.

    Nearly all pairs share a date and take a fast path: one regex match and no date arithmetic.
    """
    start = quoted(start_column)
    end = quoted(end_column)
    same_day_pattern = (
        rf"((?:{_VALID_MONTH_DAY})/{_YEAR}) {_TIME_OF_DAY}~\1 {_TIME_OF_DAY}"
    )
    start_date, end_date = (
        _if_matches_sql(text, _TIME, f"try_cast({_to_iso_date_sql(text)} AS DATE)")
        for text in (start, end)
    )
    days = _if_matches_sql(
        f"concat({start}, '~', {end})",
        same_day_pattern,
        "0",
        f"datediff({end_date}, {start_date})",
    )
    time_of_day_diff = (
        f"{_parse_time_of_day_sql(end)} - {_parse_time_of_day_sql(start)}"
    )
    return expr(f"bigint({days}) * {SECONDS_PER_DAY} + ({time_of_day_diff})")


def read_clock(column: str) -> Column:
    """Parse a 24-hour time such as `7:38` into seconds since midnight."""
    text = quoted(column)
    hour, minute = (f"int(substring_index({text}, ':', {index}))" for index in (1, -1))
    return expr(
        _if_matches_sql(
            text,
            _CLOCK,
            f"{hour} * {SECONDS_PER_HOUR} + {minute} * {SECONDS_PER_MINUTE}",
        )
    )


def read_zip_code(column: str) -> Column:
    """Extract the five-digit code from a ZIP or ZIP+4. Missing leading zeros are not restored."""
    text = quoted(column)
    return expr(_if_matches_sql(text, _ZIP_CODE, f"substr(trim({text}), 1, 5)"))


def date_to_seconds(date: Column) -> Column:
    """Convert a date to wall-clock seconds at the start of that day."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Convert wall-clock seconds to a `TIMESTAMP_NTZ`."""
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def timestamp_to_seconds(column: str) -> Column:
    """Convert a `TIMESTAMP_NTZ` to wall-clock seconds."""
    # Avoid `timestamp_diff`, which depends on the session time zone.
    return (col(column) - expr(_EPOCH)).cast("bigint")
