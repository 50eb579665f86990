"""Tests that WARC archives deduplicate payloads and round-trip every record byte for byte."""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_row_counts, write_table
from waybill.llm import jobs, warc, warc_files

# All pages and records are synthetic, including the header injection and the malformed files.
HTML = "<p>é\r\n\r\nWARC-Type: revisit</p>"
LONG = "long " * 500_000
PAGES = [
    *[(n, f"http://example.com/{n}", HTML) for n in (1, 9, 4, None)],
    (2, "http://example.com/a b\r\nWARC-Page-ID: 666", LONG),
    (3, None, None),
    (5, "", ""),
    *[(6, "http://example.com/twice", "twice")] * 2,
    (6, "http://example.com/other", "other"),
]
THIRD_PARTY_RECORDS = [
    (b"WARC/1.0\r\nwarc-type:  warcinfo\r\ncontent-length: 3\r\n\r\n", b"\xff\x00\xfe"),
    (
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 23\r\nX: \xe9\r\n\r\n"
        b"HTTP/1.0 200 Ok!\r\n\r\n",
        b"\xff\x00\xfe",
    ),
    (b"WARC/1.1\r\nContent-Length: 0\r\n\r\n", b""),
]


def pages(spark, rows):
    ddl = "page_id bigint, url string, html string, payload int, address int"
    return spark.createDataFrame([(*row, 0, 0) for row in rows], ddl).coalesce(2)


def expected_record(page_id, html, refers_to=None):
    payload = html.encode()
    record_type = "revisit" if refers_to else "response"
    return (
        page_id,
        len(payload),
        b32encode(sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize(("least", "empty_refers_to"), [(0, 5), (1, None)])
def test_duplicates_become_revisit_records_of_max_page_id(
    strained_spark, tmp_path, least, empty_refers_to
):
    spark = strained_spark
    output_dir = str(tmp_path / "archive")
    source_dir = write_table(pages(spark, PAGES), tmp_path, "pages")
    result_df = jobs.archive_pages(
        spark, source_dir, output_dir=output_dir, min_revisit_bytes=least
    )
    assert collect_row_counts(result_df) == Counter(
        [
            expected_record(9, HTML),
            *(expected_record(n, HTML, refers_to=9) for n in (1, 4, None)),
            expected_record(2, LONG),
            expected_record(3, "", empty_refers_to),
            expected_record(5, ""),
            *[expected_record(6, "twice")] * 2,
            expected_record(6, "other"),
        ]
    )
    assert spark.read.parquet(f"{output_dir}/payloads").count() == 5


def test_warc_files_round_trip_through_archive(spark, tmp_path):
    records_df = warc.build_page_records(
        pages(spark, PAGES), datetime(2026, 1, 2, 3, 4, 5)
    )
    crawl_dir = tmp_path / "my crawl"
    warc_files.write_warc_files(records_df, str(crawl_dir))
    (crawl_dir / "foreign.warc").write_bytes(
        b"".join(b"%b%b\r\n\r\n" % record for record in THIRD_PARTY_RECORDS)
    )

    archive = warc.write_archive(warc_files.read_warc_files(spark, str(crawl_dir)))
    restored_df = warc.read_archive(spark, archive)
    assert collect_row_counts(restored_df, "head", "payload") == collect_row_counts(
        records_df
    ) + Counter(THIRD_PARTY_RECORDS)
    restored_bytes = b"".join(
        row.head + row.payload + b"\r\n\r\n" for row in sorted(restored_df.collect())
    )
    third_party_bytes, *gzip_parts = (
        path.read_bytes() for path in sorted(crawl_dir.iterdir())
    )
    assert restored_bytes == third_party_bytes + gzip.decompress(b"".join(gzip_parts))
    assert b"WARC-Date: 2026-01-02T03:04:05Z\r\n" in restored_bytes


@pytest.mark.parametrize(
    "content",
    [
        b"junk",
        THIRD_PARTY_RECORDS[0][0][:-2],
        THIRD_PARTY_RECORDS[0][0] + b"abcd\r\n\r\n",
    ],
)
def test_rejects_malformed_file(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(warc_files.parse_records(io.BytesIO(content)))


def test_verifies_payloads_on_write_and_read(spark, monkeypatch):
    records_df = spark.createDataFrame(
        [(b"1", b"a"), (b"2", b"b")], "head binary, payload binary"
    )
    with monkeypatch.context() as patch:
        patch.setattr(warc, "address_of", lambda payload: lit(b"one address for all"))
        with pytest.raises(warc.DigestCollisionError):
            warc.write_archive(records_df)
        corrupt_archive = warc.write_archive(
            records_df.filter(col("head") == lit(b"1"))
        )
    with pytest.raises(Exception, match="lost or damaged payload"):
        warc.read_archive(spark, corrupt_archive).collect()


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert (
        jobs.archive_pages(
            spark, write_table(pages(spark, []), tmp_path, "pages")
        ).count()
        == 0
    )
