"""Jobs that ingest exports with different schemas into typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from sirengrid.functions.parsing import (
    seconds_to_timestamp,
    read_date,
    read_number,
    read_text,
    read_time,
)
from sirengrid.operators.calls import (
    CITY_COLUMN_MAPPING,
    ZIP_COLUMN_MAPPING,
    CallColumnMapping,
    filter_answered_calls,
    is_usable,
    select_mapped_columns,
    with_response_time,
)
from sirengrid.operators.uploads import STATUS_OK, parse_uploads
from sirengrid.operators.zones import with_location
from sirengrid.plans.inputs import with_times
from sirengrid.sources.files import Files
from sirengrid.sources.output import open_output
from sirengrid.sources.schemas import EXPORT_SCHEMAS, MINUTES_COL, SNAPSHOT_COLUMNS
from sirengrid.sources.tables import (
    CSV,
    PARQUET,
    estimate_csv_row_bytes,
    find_export_path,
    read_export,
    read_table,
    build_writer,
)

# Exports up to this size may be read by a single task, which would write a single file.
SINGLE_TASK_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Agency:
    """Source configuration for an agency: its name, calls export and column mapping."""

    name: str
    export: str
    roles: CallColumnMapping


AGENCIES = (
    Agency("city", "service_calls", CITY_COLUMN_MAPPING),
    Agency("zip", "zip_calls", ZIP_COLUMN_MAPPING),
)


def crash_files_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the crash CSV files uploaded by local offices, regardless of column order.

    Returns the status of every line. Valid lines are written to `uploaded_crashes`. The rest go to
    `upload_quarantine` with their file ID, line number, reason and raw text for the uploader to fix.
    """
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    lines = out.store(
        "upload_lines", parse_uploads(read_export(spark, data_dir, "crash_files"))
    )
    is_valid = col("status") == STATUS_OK
    tables = {
        "uploaded_crashes": lines.filter(is_valid).drop("status", "raw_line"),
        "upload_quarantine": lines.filter(~is_valid).select(
            "file_id", "line_no", col("status").alias("reason"), "raw_line"
        ),
    }
    out.store_all(tables)
    return lines.drop("raw_line")


def calls_typed_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load a directory of dispatch CSV files into `typed_calls` without dropping rows or text.

    Files with a mismatched header are rejected. If `csv_dir` is not set, the dispatch export is
    first written to `calls_csv` in the CSV format used for exchange with other agencies.
    """
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    if csv_dir is None:
        export = read_export(spark, data_dir, "service_calls")
        row_bytes = estimate_csv_row_bytes(export)
        export_bytes = Files(spark).size(
            find_export_path(spark, data_dir, "service_calls")
        )
        if export_bytes <= SINGLE_TASK_BYTES:
            export = export.repartition(
                max(2, spark.sparkContext.defaultParallelism), "row_id"
            )
        csv_dir = out.path("calls_csv")
        build_writer(export, CSV, row_bytes).save(csv_dir)
    calls = read_table(
        spark, csv_dir, EXPORT_SCHEMAS["service_calls"], allow_extra=False
    )
    typed_calls = calls.select(
        "row_id",
        "event_id",
        read_date("incident_date").alias("event_date"),
        read_text("precinct").alias("precinct"),
        read_text("typ_desc").alias("typ_desc"),
        seconds_to_timestamp(read_time("disp_ts")).alias("dispatched_at"),
        seconds_to_timestamp(read_time("arrivd_ts")).alias("arrived_at"),
        seconds_to_timestamp(read_time("closng_ts")).alias("closed_at"),
        read_number("latitude").alias("latitude"),
        read_number("longitude").alias("longitude"),
        "received_at",
    )
    return out.store("typed_calls", typed_calls)


def typed_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse calls and crashes once into a Parquet snapshot that can replace the raw exports.

    String parsing dominates report runtime. The snapshot preserves the rows and raw columns of
    every export and adds typed columns, so job results are unchanged. Most jobs then scan only a
    few typed columns, with predicate pushdown. Returns, for both typed exports, the row count, the
    number of rows with a date and a zone, and the date range.
    """
    available = (
        name for name in EXPORT_SCHEMAS if Files(spark).count(f"{data_dir}/{name}.*")
    )
    tables = {
        name: read_export(spark, data_dir, name)
        for name in {*available, *SNAPSHOT_COLUMNS}
    }
    calls = with_times(
        with_response_time(with_location(tables["service_calls"], "incident_date"))
    )
    typed_tables = {
        "service_calls": calls.withColumn("is_usable", is_usable()),
        "crashes": with_location(tables["crashes"], "crash_date"),
    }
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    stored = out.store_all(
        {f"{name}.{PARQUET}": df for name, df in (tables | typed_tables).items()}
    )
    summaries = (
        stored[f"{name}.{PARQUET}"].select(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            expr("count(event_date, zone)").alias("n_located"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        for name in typed_tables
    )
    return reduce(DataFrame.unionByName, summaries)


def agency_calls_union(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    agencies: Sequence[Agency] = AGENCIES,
) -> DataFrame:
    """Union the answered calls of agencies with different schemas into `agency_calls`."""
    tables = [
        normalize_agency_calls(
            read_export(spark, data_dir, agency.export), agency.name, agency.roles
        )
        for agency in agencies
    ]
    out = open_output(spark, out_dir, data_dir, fmt=PARQUET)
    return out.store("agency_calls", reduce(DataFrame.unionByName, tables))


def normalize_agency_calls(
    export: DataFrame, agency: str, mapping: CallColumnMapping
) -> DataFrame:
    """Map an agency's answered calls to the common schema, leaving type and location unparsed."""
    location_columns = {
        f"location_{i}": column for i, column in enumerate(mapping.location)
    }
    calls = select_mapped_columns(
        export,
        source_id=mapping.call_id,
        event_type=mapping.event_type,
        disp_ts=mapping.dispatch,
        arrivd_ts=mapping.arrival,
        **location_columns,
    )
    return filter_answered_calls(calls, ["event_type", *location_columns]).select(
        lit(agency).alias("agency"),
        "source_id",
        "event_type",
        concat_ws(",", *location_columns).alias("place"),
        seconds_to_timestamp("dispatch_second").alias("dispatched_at"),
        MINUTES_COL,
    )
