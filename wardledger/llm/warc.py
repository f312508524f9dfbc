"""Convert legacy ARC archives to WARC 1.1, and read and write WARC files.

ARC has no record ids, types or digests, so the converter derives them. Among captures with the same
payload, one becomes a response record and the rest become revisit records. Deduplication uses only
digests, so payloads are not shuffled unless the revisit table is too large to broadcast.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    rpad,
    sha1,
    translate,
    try_to_timestamp,
    when,
)

from wardledger.functions.columns import case_when, alias_columns
from wardledger.llm import archives
from wardledger.llm.arc import EPOCH, read_arc
from wardledger.llm.archives import CorruptArchiveError, escape_header_field
from wardledger.llm.corpus import broadcast_if_small
from wardledger.operators.joins import lookup_join
from wardledger.operators.ranking import deduplicate
from wardledger.sources.scratch import materialize, releasing_scratch

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_NARROW_ROW_BYTES = 32


@releasing_scratch()
def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    skip_damaged: bool = False,
) -> None:
    """Write a WARC record for each capture under ``arc_path`` into the new ``warc_folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated, keeping the first by ``precedence``,
    a sort order over the ``read_arc`` columns (default: date), with ties broken by ``file`` and
    ``place``. A capture without HTTP headers becomes a resource record, and an invalid date becomes
    1970. Corrupt input raises ``CorruptArchiveError`` before anything is written; ``skip_damaged``
    skips the rest of each corrupt file instead. If there are no captures, no records are written.
    """
    captures = read_arc(spark, arc_path).withColumn("record_id", _record_id())
    metadata = captures.withColumn("size", length("payload")).drop("payload")
    index = materialize(metadata, "captures")
    corrupt = None if skip_damaged else index.filter(isnotnull("error")).first()
    if corrupt:
        raise CorruptArchiveError(
            f"{corrupt.file}, record {corrupt.place}: {corrupt.error}"
        )

    order_by = [col("date") if precedence is None else precedence, "file", "place"]
    revisits = _find_revisits(index.filter(col("size") >= min_revisit_bytes), order_by)
    records = captures.filter(isnull("error")).join(revisits, "record_id", "left")
    is_revisit = isnotnull("refers_to")
    is_http = length("http_headers") > 0
    derived_cols = {
        "record_type": case_when(
            [(is_revisit, "revisit"), (is_http, "response")], "resource"
        ),
        "date": _warc_date(),
        "ip": when(~col("ip").isin("-", "0.0.0.0"), col("ip")),
        "profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "content_type": when(is_http, HTTP_RESPONSE_CONTENT_TYPE).otherwise(
            col("content_type")
        ),
        "payload": when(~is_revisit, col("payload")),
    }
    write_warc(records.withColumns(derived_cols), warc_folder)


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write ``FIELDS``, ``http_headers`` and ``payload`` as WARC records, omitting null fields."""

    def build_warcinfo(first_record: dict) -> bytes:
        return _serialize_record(
            {
                "record_type": "warcinfo",
                "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, first_record['record_id']).urn}>",
                "date": first_record["date"],
                "content_type": "application/warc-fields",
                "payload": b"software: wardledger\r\nformat: WARC File Format 1.1\r\n",
            }
        )

    rows = records.select(*FIELDS, "http_headers", "payload")
    archives.write_records(rows, output_dir, ".warc", build_warcinfo, _serialize_record)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, treating a SHA-1 block digest mismatch as corruption."""
    fields = ", ".join(f"{name} string" for name in FIELDS)
    schema = f"{fields}, http_headers binary, payload binary"
    return archives.read_records(spark, path, parse_warc, schema)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    while (line := archives.read_line(stream, skip_blank=True)) is not None:
        if not line.startswith("WARC/"):
            raise CorruptArchiveError(f"{line[:80]!r} does not start a WARC record")
        headers, name = {}, None
        while line := archives.read_line(stream):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip(" \t")
        block = archives.read_block(stream, headers.get("content-length", ""))
        digest = headers.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", digest
        ) and digest != archives.format_sha1_digest(block):
            raise CorruptArchiveError(
                f"the block of {headers.get('warc-record-id')} fails its digest"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        fields = {
            column: headers.get(field.lower()) for column, field in FIELDS.items()
        }
        yield {**fields, **archives.split_http(block, is_http)}


def _find_revisits(index: DataFrame, order_by: list) -> DataFrame:
    """Return the ``record_id`` of each duplicate capture, with references to its original."""
    reference_cols = {
        "refers_to": col("record_id"),
        "refers_to_url": col("url"),
        "refers_to_date": _warc_date(),
    }
    originals = deduplicate(index, ["payload_digest"], order_by)
    originals = originals.select("payload_digest", *alias_columns(reference_cols))
    joined = lookup_join(index, originals, ["payload_digest"], "inner")
    revisits = joined.filter("record_id != refers_to").select(
        "record_id", *reference_cols
    )
    revisits = materialize(revisits, "revisits")
    size_bytes = (
        revisits.agg(F.sum(octet_length(concat(*revisits.columns)))).first()[0] or 0
    )
    return broadcast_if_small(revisits, size_bytes // _NARROW_ROW_BYTES)


def _record_id() -> Column:
    """Build a name-based UUID (version 5) from the capture's file and record position."""
    name = concat_ws("#", "file", "place").cast("binary")
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        digest.substr(pos, size)
        for pos, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def _warc_date() -> Column:
    """Format the ARC date as ISO 8601. ARC dates are in UTC, and some omit the seconds."""
    pattern = lit("yyyyMMddHHmmss")
    digits = rpad("date", len(EPOCH), "0")
    valid = when(isnotnull(try_to_timestamp(digits, pattern)), digits).otherwise(EPOCH)
    return regexp_replace(valid, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")


def _serialize_record(record: dict) -> bytes:
    block = (record.get("http_headers") or b"") + (record.get("payload") or b"")
    lines = ["WARC/1.1"]
    for column, field in FIELDS.items():
        if value := record.get(column):
            sanitized = (
                escape_header_field(value, "")
                if column.endswith("url")
                else " ".join(value.split())
            )
            lines.append(f"{field}: {sanitized}")
    lines += [
        f"WARC-Block-Digest: {archives.format_sha1_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"
