"""Read and write web pages as dictionary-compressed WARC archives on the executors.

Each record is compressed independently to allow random access by offset. A dictionary trained on
the records recovers the lost compression ratio, and is stored in a skippable frame at the start
of every file.
"""

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from sirengrid.llm import warc_format
from sirengrid.llm.batches import Columns, map_partitions, slice_texts, rows_to_columns
from sirengrid.llm.documents import quoted_col
from sirengrid.operators.joins import salted_join
from sirengrid.runtime import materialize, shuffle_partitions
from sirengrid.sources.files import Files

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, record_type string, "
    "page_id bigint, url string, refers_to_record string, payload_digest string, "
    "payload_bytes bigint, payload binary"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:invalid"
# Printable ASCII is left unchanged in a target URI; everything else is percent-encoded.
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Payloads of at least `min_revisit_bytes` are deduplicated. The compression dictionary is trained
    on up to `sample_records` pages, each no larger than `sample_record_bytes`. The writer rolls
    over to a new file once the current one reaches `file_bytes`.
    """

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 1000
    sample_record_bytes: int = 2**16
    level: int = 3
    file_bytes: int = 2**28
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to `.warc.zst` files in a new directory shared by all executors.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among rows with identical
    payloads, exactly one (lowest id, nulls last) becomes a `response`, and the rest become
    `revisit` records that refer to it. A missing URL is written as `about:invalid`. If there are
    too few pages to train a dictionary, none is used. Empty input produces no archive files.

    The `manifest` table in the directory lists the files and is committed last. Orphaned files
    from lost executors are not listed in it, so they are never read.
    """
    spark = pages.sparkSession
    settings = settings or ArchiveSettings()
    captures = pages.select(
        quoted_col(id_column).cast("bigint").alias("page_id"),
        quoted_col(url_column).alias("url"),
        coalesce(quoted_col(html_column), lit("")).cast("binary").alias("payload"),
    ).withColumns({"sha1": unhex(sha1("payload")), "n_bytes": F.length("payload")})
    dictionary = spark.sparkContext.broadcast(
        _train_zstd_dictionary(captures, settings)
    )
    write_partition = partial(
        _write_files, Files(spark).qualified(folder), settings, dictionary
    )
    manifest = map_partitions(
        _plan_records(captures, settings), write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the response and revisit records written by `write_archives`, as `RECORD_SCHEMA`.

    Checksums and digests are verified, and corrupt data fails the read. Revisit records have no
    payload; see `resolve_revisits`.
    """
    files = (
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest").select("file")
    )
    n_tasks = max(1, min(files.count(), 16 * shuffle_partitions(spark)))
    read_partition = partial(_read_files, Files(spark).qualified(folder), with_payload)
    return map_partitions(
        files.repartitionByRange(n_tasks, "file"), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get `payload_bytes` and the page id as `refers_to`.

    `records` is scanned several times, so materialize it first.
    """
    is_revisit = col("record_type") == "revisit"
    revisits = records.filter(is_revisit)
    responses = records.filter(~is_revisit)
    targets = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisit_counts = revisits.groupBy("refers_to_record").agg(
        count("*").alias("n_rows")
    )
    resolved = salted_join(
        revisits.drop("payload_bytes"),
        revisit_counts.join(targets, "refers_to_record"),
        ["refers_to_record"],
        ["record_id"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _plan_records(captures: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Deduplicate captures by payload into response and revisit rows.

    Only distinct payloads are shuffled, and revisit rows have no payload.
    """
    is_dedup_eligible = col("n_bytes") >= settings.min_revisit_bytes
    capture_key = struct(isnull("page_id").alias("no_id"), "page_id", "url")
    first_capture = F.min(struct(capture_key.alias("capture"), "payload")).alias(
        "first"
    )
    responses = (
        captures.filter(is_dedup_eligible)
        .groupBy("sha1", "n_bytes")
        .agg(first_capture)
        .select(
            "first.capture.page_id",
            "first.capture.url",
            "first.payload",
            "sha1",
            "n_bytes",
        )
    )
    if settings.min_revisit_bytes > 0:
        responses = responses.unionByName(captures.filter(~is_dedup_eligible))

    capture_counts = materialize(
        captures.filter(is_dedup_eligible)
        .groupBy("sha1", "n_bytes", capture_key.alias("capture"))
        .count()
    )
    duplicate_digests = (
        capture_counts.groupBy("sha1")
        .agg(F.min("capture").alias("first"), F.sum("count").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    n_revisits = col("count") - (col("capture") == col("first")).cast("int")
    revisits = salted_join(
        capture_counts, duplicate_digests, ["sha1"], ["capture"]
    ).select(
        "capture.page_id",
        "capture.url",
        "sha1",
        "n_bytes",
        col("first.url").alias("first_url"),
        n_revisits.alias("n_revisits"),
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_CHARACTERS) if url else UNKNOWN_URL


def _format_capture(capture: dict, settings: ArchiveSettings) -> bytes:
    """Serialize a capture as a response record, or as a revisit record if its payload is null.

    A response eligible for deduplication derives its record id from the payload digest, so that
    revisits can compute the same id.
    """
    digest = base64.b32encode(capture["sha1"]).decode()
    payload_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{settings.captured_at.isoformat()}/{digest}"
    )
    is_revisit = capture["payload"] is None
    is_revisit_target = (
        not is_revisit and capture["n_bytes"] >= settings.min_revisit_bytes
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(payload_id if is_revisit_target else uuid.uuid4()).urn}>",
        "WARC-Date": _format_warc_date(settings),
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{payload_id.urn}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(capture["first_url"])
        fields["WARC-Refers-To-Date"] = fields["WARC-Date"]
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {capture['n_bytes']}\r\n\r\n"
    )
    return warc_format.format_record(
        fields, http_headers.encode() + (capture["payload"] or b"")
    )


def _format_warc_date(settings: ArchiveSettings) -> str:
    return f"{settings.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"


def _format_warcinfo(filename: str, settings: ArchiveSettings) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(settings),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: sirengrid\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.format_record(fields, block)


def _train_zstd_dictionary(
    captures: DataFrame, settings: ArchiveSettings
) -> bytes | None:
    sample_fraction = min(1.0, 2 * settings.sample_records / max(captures.count(), 1))
    sample = (
        captures.filter(
            pmod(xxhash64("page_id", "url"), lit(2**40)) < sample_fraction * 2**40
        )
        .filter(col("n_bytes") <= settings.sample_record_bytes)
        .orderBy("sha1")
        .limit(settings.sample_records)
    )
    records = [_format_capture(row.asDict(), settings) for row in sample.collect()]
    return warc_format.train_dictionary(records, settings.dictionary_bytes)


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_files(
    folder: str,
    settings: ArchiveSettings,
    dictionary: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    compress = warc_format.make_record_compressor(
        dictionary.value, settings.level
    ).compress
    frames = (
        compress(_format_capture(capture, settings))
        for batch in batches
        for batch_slice in slice_texts(batch["payload"])
        for capture in batch[batch_slice].to_pylist()
        for _ in range(1 if capture["n_revisits"] is None else capture["n_revisits"])
    )
    fs, path = _resolve_filesystem(folder)
    frame = next(frames, None)
    while frame:
        filename = f"pages-{uuid.uuid4().hex}.warc.zst"
        n_records = 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", None, _BATCH_BYTES) as archive:
            archive.write(warc_format.build_dictionary_frame(dictionary.value))
            archive.write(compress(_format_warcinfo(filename, settings)))
            while frame and (n_records == 0 or archive.tell() < settings.file_bytes):
                archive.write(frame)
                frame, n_records = next(frames, None), n_records + 1
            n_bytes = archive.tell()
        yield [filename], [n_records], [n_bytes]


def _read_files(
    folder: str, with_payload: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fs, path = _resolve_filesystem(folder)
    for filename in (name for batch in batches for name in batch["file"].to_pylist()):
        rows, n_bytes = [], 0
        with fs.open_input_stream(f"{path}/{filename}", None, _BATCH_BYTES) as archive:
            for offset, length, record in warc_format.read_records(archive):
                if record.fields["WARC-Type"] in ("response", "revisit"):
                    rows.append(
                        (
                            filename,
                            offset,
                            length,
                            *_record_to_row(record, with_payload),
                        )
                    )
                    n_bytes += len(record.block)
                if n_bytes >= _BATCH_BYTES:
                    yield rows_to_columns(rows)
                    rows, n_bytes = [], 0
        yield rows_to_columns(rows)


def _record_to_row(record: warc_format.Record, with_payload: bool) -> tuple:
    fields, payload = record.fields, None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = record.block.partition(warc_format.BLANK_LINE)[2]
        if warc_format.compute_digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} has another digest"
            )
    page_id = fields.get("WARC-Page-ID")
    url = fields["WARC-Target-URI"]
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        page_id and int(page_id),
        None if url == UNKNOWN_URL else url,
        fields.get("WARC-Refers-To"),
        digest,
        None if payload is None else len(payload),
        payload if with_payload else None,
    )
