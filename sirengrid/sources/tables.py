"""Table I/O for directories of CSV (with header) or Parquet, always read with a declared schema."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rtrim,
)
from pyspark.sql.types import StructField, StructType

from sirengrid.functions.parsing import quoted
from sirengrid.runtime import CSV_FILE_LIMIT, new_scratch_path, get_shared_dir
from sirengrid.sources.files import Files
from sirengrid.sources.schemas import (
    REQUIRED_COLUMNS,
    EXPORT_SCHEMAS,
    MULTI_LINE_COLUMNS,
    HEADER_ALIASES,
    SNAPSHOT_COLUMNS,
)

CSV = "csv"
PARQUET = "parquet"
TEXT = "text"

# CSV follows RFC 4180 to preserve commas, quotes, backslashes, line breaks and surrounding spaces.
READ_OPTIONS = {
    CSV: {
        "header": True,
        "escape": '"',
        # Defaults to the NUL character, which the parser would then drop from quoted values.
        "charToEscapeQuoteEscaping": '"',
        # Reject any file whose header does not match the schema.
        "enforceSchema": False,
    },
    PARQUET: {},
}
# In multiline mode an unescaped quote would consume the following lines, so fail fast instead.
MULTI_LINE_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}
MULTI_LINE_SETTING = "spark.sirengrid.multiLineColumns"
WRITE_OPTIONS = {
    CSV: {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    PARQUET: {},
    TEXT: {},
}

# Default size estimate for a CSV field that is not measured.
FIELD_BYTES = 24
# Row sizes are averaged over chunks of this many rows, so one outlier does not shrink every file.
ROWS_PER_RUN = 16_384

# Number of salt values used to distribute each table partition across write tasks.
SALT_BUCKETS_PER_PARTITION = 8


class TableSchemaError(ValueError):
    """Raised when a table is missing or its columns do not match the declared schema."""


def read_options(
    spark: SparkSession, schema: StructType, fmt: str
) -> dict[str, object]:
    """Return reader options based on a table's format and declared columns, never on its size.

    CSV tables with a multiline column are read without splitting files, and a record with malformed
    quoting or the wrong field count fails the job. In other CSV tables, each line yields one row
    even if malformed, and large files are split across tasks.
    """
    multiline_cols = spark.conf.get(
        MULTI_LINE_SETTING, ",".join(MULTI_LINE_COLUMNS)
    ).split(",")
    is_multiline = fmt == CSV and not set(multiline_cols).isdisjoint(schema.names)
    return READ_OPTIONS[fmt] | (MULTI_LINE_OPTIONS if is_multiline else {})


def _build_reader(spark: SparkSession, schema: StructType, fmt: str) -> DataFrameReader:
    return spark.read.format(fmt).options(**read_options(spark, schema, fmt))


def estimate_csv_row_bytes(rows: DataFrame) -> int | None:
    """Estimate bytes per CSV row from the largest chunk, in one pass. Return None if empty."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    # A string field may need two quotes in addition to its delimiter.
    row_bytes = lit(
        3 * len(string_cols) + FIELD_BYTES * (len(rows.columns) - len(string_cols))
    )
    for name in string_cols:
        row_bytes += coalesce(octet_length(quoted(name)), lit(0))
    chunk_id = floor(monotonically_increasing_id() / ROWS_PER_RUN)
    chunks = rows.select(chunk_id.alias("run"), row_bytes.alias("width")).groupBy("run")
    chunk_sizes = chunks.agg(
        F.sum("width").alias("n_bytes"), count("*").alias("n_rows")
    )
    return chunk_sizes.agg(ceil(F.max("n_bytes") / F.max("n_rows"))).first()[0]


def build_writer(
    rows: DataFrame, fmt: str, row_bytes: int | None = None
) -> DataFrameWriter:
    """Build a writer that overwrites all existing output, whatever the session's overwrite mode.

    CSV files are capped near the size limit using `row_bytes`, which defaults to an estimate based
    on the column count.
    """
    options = {**WRITE_OPTIONS[fmt], "partitionOverwriteMode": "static"}
    if fmt == CSV:
        row_bytes = row_bytes or FIELD_BYTES * len(rows.columns)
        options["maxRecordsPerFile"] = max(
            CSV_FILE_LIMIT.of(rows.sparkSession) // row_bytes, 1
        )
    return rows.write.format(fmt).options(**options).mode("overwrite")


def load_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str
) -> DataFrame:
    """Read a table written by `build_writer` with this exact schema, allowing multiline values."""
    reader = _build_reader(spark, schema, fmt).options(
        **MULTI_LINE_OPTIONS if fmt == CSV else {}
    )
    return reader.schema(schema).load(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType, allow_extra: bool = True
) -> DataFrame:
    """Read the declared columns of a CSV or Parquet table, validating that all are present."""
    df = _open_table(spark, str(path), schema, schema.names, {})
    extra_cols = [name for name in df.columns if name not in schema.names]
    if extra_cols and not allow_extra:
        raise TableSchemaError(f"{path} has the unexpected columns {extra_cols}")
    return df.select(schema.names)


def _open_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Sequence[str],
    header_aliases: Mapping[str, str],
) -> DataFrame:
    """Read all columns in file order, applying the schema's names and types to declared ones."""
    if not Files(spark).exists(path):
        raise TableSchemaError(f"there is no table at {path}")
    fmt = detect_format(spark, path)
    df = _build_reader(spark, schema, fmt).load(path)
    canonical_names = {_normalize_header(name): name for name in schema.names}
    canonical_names |= {
        _normalize_header(header): name for header, name in header_aliases.items()
    }
    names = [
        canonical_names.get(_normalize_header(header), header) for header in df.columns
    ]
    missing_cols = [name for name in required_cols if name not in names]
    if missing_cols:
        raise TableSchemaError(f"{path} lacks the columns {missing_cols}")

    read_schema = StructType(
        [
            (
                StructField(field.name, schema[name].dataType)
                if name in schema.names
                else field
            )
            for field, name in zip(df.schema, names, strict=True)
        ]
    )
    if fmt == CSV:
        df = _build_reader(spark, schema, CSV).schema(read_schema).load(path)
        return _strip_trailing_cr(df.toDF(*names))
    return (df if df.schema == read_schema else df.to(read_schema)).toDF(*names)


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    """Strip the CR left on the last field when a file switches from LF to CRLF line endings."""
    name, dtype = df.dtypes[-1]
    if dtype != "string" or name in MULTI_LINE_COLUMNS:
        return df
    return df.withColumn(name, rtrim(col(quoted(name)), lit("\r")))


def _normalize_header(header: str) -> str:
    """Lowercase and strip separators so that `CRASH DATE`, `CrashDate` and `crash_date` match."""
    return re.sub(r"[\W_]", "", header).lower()


def spool(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to Parquet in the shared directory and read them back for reuse across passes.

    For call-level data this is much smaller than a checkpoint, and it allows column pruning.
    """
    return _reload_parquet(new_scratch_path(rows.sparkSession, label), rows)


@contextmanager
def spooling(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `spool`-like function whose tables are deleted on exit, e.g. for iterative jobs.

    A checkpoint inherits its plan's size estimate, which joins multiply. In a loop the estimate
    quickly grows to millions of digits and stalls query planning. A stored table reports its
    actual size.
    """
    with Files(spark).work_folder(get_shared_dir(spark)) as temp_dir:
        yield lambda rows: _reload_parquet(f"{temp_dir}/{uuid.uuid4().hex}", rows)


def _reload_parquet(path: str, rows: DataFrame) -> DataFrame:
    build_writer(rows, PARQUET).save(path)
    return load_table(rows.sparkSession, path, rows.schema, PARQUET)


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows by the partition column to reduce the number of output files.

    Salting prevents a skewed partition from going to a single task. Adaptive query execution then
    coalesces small shuffle partitions and splits those that are still large.
    """
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns), lit(SALT_BUCKETS_PER_PARTITION))
    )
    return salted.hint("rebalance", partition_col, "_salt").drop("_salt")


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the Parquet partitions present in `rows` (dynamic partition overwrite)."""
    writer = build_writer(rows, PARQUET).partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").save(path)


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect a table's format from the extension of its path, or else of the files it contains."""
    for fmt in (PARQUET, CSV):
        if path.rstrip("/").endswith(f".{fmt}"):
            return fmt
    patterns = (f"{path}/*.parquet", f"{path}/*/*.parquet")
    return PARQUET if any(map(Files(spark).count, patterns)) else CSV


def find_export_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an export's file or directory path, preferring `<name>.parquet` to `<name>.csv`."""
    files = Files(spark)
    for fmt in (PARQUET, CSV):
        path = f"{data_dir}/{name}.{fmt}"
        if files.exists(path):
            return path
    raise TableSchemaError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw export from the data directory."""
    return read_export_at(spark, find_export_path(spark, data_dir, name), name)


def read_export_at(
    spark: SparkSession, path: str, name: str, keep_typed: bool = False
) -> DataFrame:
    """Read a raw export from `path`, matching headers regardless of case and spacing.

    Column order is preserved so that roles can reference columns by position. If the ID column is
    missing, one is appended with values increasing in file order. Snapshot columns are dropped
    unless `keep_typed` is set.
    """
    schema = EXPORT_SCHEMAS[name]
    header_aliases = HEADER_ALIASES.get(name, {})
    required_cols = REQUIRED_COLUMNS.get(name, schema.names)
    df = _open_table(spark, str(path), schema, required_cols, header_aliases)
    if has_snapshot_columns(df, name) and not keep_typed:
        df = df.drop(*SNAPSHOT_COLUMNS[name].names)
    if schema.names[0] in df.columns:
        return df
    return df.withColumn(schema.names[0], monotonically_increasing_id())


def has_snapshot_columns(df: DataFrame, name: str) -> bool:
    """Return whether an export has all the columns that a snapshot adds."""
    return name in SNAPSHOT_COLUMNS and set(SNAPSHOT_COLUMNS[name]) <= set(df.schema)
