"""Tests for WARC archive round trips, format compliance and corruption detection."""

import base64
import hashlib
import random

import pytest
import zstandard

from sirengrid.llm.queries import archived_pages
from sirengrid.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from sirengrid.runtime import materialize, create_small_dataframe
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_same_rows


def write(spark, rows, archive_dir, **settings):
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    write_archives(
        add_conflicting_columns(pages_df), str(archive_dir), ArchiveSettings(**settings)
    )
    return materialize(read_archives(spark, str(archive_dir)))


def test_record_is_readable_by_offset_with_embedded_dictionary(spark, tmp_path):
    rng = random.Random(17)
    archive_dir = tmp_path / "two words"
    boilerplate = generate_text(rng, 150)
    rows = [
        (n, f"http://a.example/{n}", f"{boilerplate}<p>{generate_text(rng, 30)}")
        for n in range(300)
    ]
    records = write(spark, rows, archive_dir, file_bytes=40_000).collect()
    assert_same_rows(
        [(row.page_id, row.url, row.payload.decode()) for row in records], rows
    )
    assert len({row.file for row in records}) > 1

    record = records[-1]
    archive = (archive_dir / record.file).read_bytes()
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    content = decompressor.decompress(
        archive[record.offset : record.offset + record.length]
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        record.payload + b"\r\n\r\n"
    )
    assert record.length < 0.6 * len(zstandard.compress(content))


def test_writes_one_response_per_distinct_payload(spark, tmp_path):
    header_like_html = "é\r\n\r\nWARC/1.1\r\n"
    large_html = "x" * 10_000_000
    rows = [(n, None, "hot") for n in range(10, 400)] + [
        (10, None, "hot"),
        (None, None, "hot"),
    ]
    rows += [
        (1, "http://a\r\nWARC-Type: b", header_like_html),
        (2, "", None),
        (3, None, ""),
        (4, "u", large_html),
    ]
    records_df = resolve_revisits(write(spark, rows, tmp_path))
    expected = [(n, "revisit", 10, 3, None) for n in (*range(10, 400), None)]
    expected += [
        (10, "response", None, 3, b"hot"),
        (1, "response", None, 16, header_like_html.encode()),
    ]
    expected += [(2, "response", None, 0, b""), (3, "revisit", 2, 0, None)]
    expected += [(4, "response", None, len(large_html), large_html.encode())]
    columns = ("page_id", "record_type", "refers_to", "payload_bytes", "payload")
    assert_same_rows(records_df.select(*columns), expected)
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_small_payloads_skip_deduplication_and_empty_input_writes_no_records(
    spark, tmp_path
):
    rows = [(n, None, "ab" if n < 2 else "abc") for n in range(4)]
    records_df = write(spark, rows, tmp_path / "some", min_revisit_bytes=3)
    expected_types = enumerate(["response", "response", "response", "revisit"])
    assert_same_rows(records_df.select("page_id", "record_type"), expected_types)
    assert resolve_revisits(write(spark, [], tmp_path / "none")).isEmpty()


def test_read_ignores_orphaned_file_and_fails_on_truncated_archive(spark, tmp_path):
    write(spark, [(1, None, "page")], tmp_path)
    (archive_path,) = tmp_path.glob("*.warc.zst")
    # Truncate files to simulate partial output from a lost executor and a corrupted archive.
    (tmp_path / "pages-stray.warc.zst").write_bytes(archive_path.read_bytes()[:-9])
    assert read_archives(spark, str(tmp_path)).count() == 1
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).count()


def test_job_reports_all_sample_pages(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, _, html in sorted(
        spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_reference))
    assert_same_rows(archived_pages(spark, sample_dir), expected)
