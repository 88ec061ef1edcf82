"""Parsing of crash CSVs uploaded as whole files, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from sirengrid.functions.once import with_columns_once
from sirengrid.functions.parsing import read_date, read_number

STATUS_OK = "ok"

# Required columns, each of which must appear exactly once in the header.
HEADER_NAMES = {
    "event_date": "CRASH DATE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
}

# A field either has no double quotes or is fully quoted with inner quotes doubled. Spark's CSV
# parser repairs malformed quoting instead of rejecting it. Possessive quantifiers keep matching
# linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their outer quotes. Return null if quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)

    def unquote(field: Column) -> Column:
        unquoted = substring(field, 2, length(field) - 2)
        return when(field.startswith('"'), unquoted).otherwise(field)

    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(fields, unquote)
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_uploads(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with its `raw_line` and `status`.

    Rows with status 'ok' include the parsed date and coordinates. Headers are resolved once per
    file, and lines are rebalanced before parsing so that a huge file does not cause a straggler task.
    """
    text = regexp_replace("csv_text", "\\A\ufeff", "")
    header = split_fields(_strip_carriage_return(substring_index("text", "\n", 1)))
    with_header = with_columns_once(
        files.select("file_id", text.alias("text")), header=header
    )

    def find_column_index(header_name: str) -> Column:
        is_unique = size("header") - size(array_remove("header", header_name)) == 1
        return when(is_unique, array_position("header", header_name).cast("int") - 1)

    index_cols = {
        f"{name}_at": find_column_index(header_name)
        for name, header_name in HEADER_NAMES.items()
    }
    lines = with_columns_once(
        with_header, n_fields=size("header"), **index_cols
    ).select("file_id", "n_fields", *index_cols, posexplode(split("text", "\n")))
    lines = (
        lines.withColumns(
            {"line_no": col("pos") + 1, "raw_line": _strip_carriage_return(col("col"))}
        )
        .filter((col("line_no") > 1) & (col("raw_line") != ""))
        .drop("pos", "col")
        .hint("rebalance", "file_id", "line_no")
    )

    tokenized = with_columns_once(lines, fields=split_fields(col("raw_line")))
    raw_values = tokenized.withColumns(
        {name: get("fields", f"{name}_at") for name in HEADER_NAMES}
    )
    parsed = with_columns_once(
        raw_values,
        event_date=read_date("event_date"),
        latitude=read_number("latitude"),
        longitude=read_number("longitude"),
    )

    def any_null(*names: str) -> Column:
        return greatest(*(col(name).isNull() for name in names))

    status = (
        when(any_null(*index_cols), "bad_header")
        .when(col("fields").isNull() | (size("fields") != col("n_fields")), "bad_line")
        .when(any_null(*HEADER_NAMES), "bad_value")
        .otherwise(STATUS_OK)
    )
    validated_cols = (
        when(col("status") == STATUS_OK, col(name)).alias(name) for name in HEADER_NAMES
    )
    return parsed.withColumn("status", status).select(
        "file_id", "line_no", "status", *validated_cols, "raw_line"
    )
