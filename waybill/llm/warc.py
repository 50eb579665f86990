"""WARC 1.1 records, and a content-addressed archive that deduplicates payloads.

A record is a row with a binary ``head`` (the WARC header and any HTTP header, exactly as written)
and a binary ``payload``. An archive folder holds two Parquet tables: ``payloads``, one row per
distinct payload keyed by its SHA-256 ``address``, and ``headers``, one row per record. Joining
the two reconstructs every record byte for byte.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from waybill.errors import JobError
from waybill.llm.cluster import resolve_output_folder, workspace
from waybill.llm.documents import broadcast_if_small
from waybill.operators.keys import join_aggregate
from waybill.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML = "text/html; charset=utf-8"
_UNKNOWN_URI = "about:invalid"

# The base-32 digits produced by Spark's conv(), and the RFC 4648 alphabet they map to.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class DigestCollisionError(JobError):
    """Two different payloads share a digest. No headers are written, so the archive is unusable."""


def address_of(payload: Column) -> Column:
    """Return the SHA-256 digest used as the payload's content address."""
    return unhex(sha2(payload, 256))


def _base32(sha1: str) -> Column:
    """Convert a column of 40-digit hex digests to Base32, 40 bits at a time."""
    parts = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*parts), _DIGITS, _BASE32)


def _header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page: Column) -> Column:
    """Derive a name-based UUID from a page and its payload, so task retries write the same id."""
    digest = sha2(concat(to_json(page), F.hex("address")), 256)
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _target_uri(page: Column) -> Column:
    """Return the page's URL, percent-encoding characters that would break a header line."""
    uri = coalesce(nullif(page["url"], lit("")), lit(_UNKNOWN_URI))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (page_id, url, html), dated ``captured_at`` (UTC).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    a response record and the others get revisit records that refer to it. Null ids sort lowest and
    the URL breaks ties. Null html is treated as empty, and a null or empty URL becomes
    about:invalid. Identical rows produce identical records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = col("page")
    original_id = col("original")
    captures = pages.select(
        struct(col("page_id").cast("bigint").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        address_of(payload).alias("address"),
    )
    originals = materialize(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max(page).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .select("address", _record_id(original_id).alias("original"))
    )
    records = captures.join(
        broadcast_if_small(originals), "address", "left"
    ).withColumns({"record_id": _record_id(page), "sha1": F.sha1("payload")})

    is_revisit = coalesce(original_id != col("record_id"), lit(False))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {"Content-Type": _HTML, "Content-Length": length("payload")}
    http_header = _header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, original_id),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": octet_length(http_header) + length(body),
    }
    head = concat(_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return records.select(head.alias("head"), body.alias("payload"))


def write_archive(records: DataFrame, folder: str | None = None) -> str:
    """Write records to a new archive folder and return its path.

    Payloads are deduplicated by their bytes, not just their digest. Deduplication starts map-side,
    so even a payload shared by a third of all records is shuffled only once per task. A null
    payload is treated as empty. Duplicate records and any extra columns are preserved.
    """
    spark = records.sparkSession
    folder = resolve_output_folder(spark, folder)
    payload = coalesce("payload", lit(b""))
    address = address_of(payload).alias("address")
    with workspace(spark):
        payloads = records.select(payload.alias("payload")).distinct()
        payloads.select(address, "payload").write.parquet(
            f"{folder}/payloads", compression="zstd"
        )
        address_counts = (
            spark.read.parquet(f"{folder}/payloads").groupBy("address").count()
        )
        if not address_counts.filter("count > 1").isEmpty():
            raise DigestCollisionError(
                f"different payloads share an address in {folder}"
            )
        headers = records.select(
            address, struct("*").dropFields("payload").alias("record")
        )
        headers.write.parquet(f"{folder}/headers", compression="zstd")
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records. The query fails if it reads a missing or corrupt payload."""
    headers, payloads = (
        spark.read.parquet(f"{folder}/{name}") for name in ("headers", "payloads")
    )
    payload = col("payload")
    failure = raise_error(concat(lit("lost or damaged payload "), F.hex("address")))
    verified = when(address_of(payload) == col("address"), payload).otherwise(failure)
    return headers.join(payloads, "address", "left").select(
        "record.*", verified.alias("payload")
    )


def header_field(name: str) -> Column:
    """Extract a field from the record's WARC header, or null if it is missing or empty."""
    warc_header = substring_index(col("head").cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*([^\r]*)", 1), lit("")
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return metadata for each record from :func:`build_page_records`: ``page_id``, the length and
    Base32 SHA-1 of its full payload, its ``record_type``, and the page a revisit ``refers_to``.

    Lengths and digests are computed from the stored bytes; revisits use the referenced response.
    """
    response_id = coalesce(
        header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
    )
    with workspace(records.sparkSession) as persist:
        parsed = persist(
            records.select(
                header_field("WARC-Page-ID").cast("bigint").alias("page_id"),
                header_field("WARC-Type").alias("record_type"),
                response_id.alias("holder"),
                length("payload").cast("bigint").alias("payload_bytes"),
                F.sha1("payload").alias("sha1"),
            )
        )
    is_revisit = col("record_type") == "revisit"
    responses = parsed.filter(~is_revisit).select(
        "holder", col("page_id").alias("holder_page"), "payload_bytes", "sha1"
    )
    resolved = join_aggregate(
        parsed.drop("payload_bytes", "sha1"), responses.distinct(), "holder"
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        _base32("sha1").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("holder_page")).alias("refers_to"),
    )
