"""Read and write versions 1 and 2 of the legacy ARC format.

A record is a header line ending in a length, followed by that many bytes. A ``filedesc`` record
declares the version, which determines the fields of subsequent header lines.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from wardledger.llm import archives
from wardledger.llm.archives import CorruptArchiveError, escape_header_field

# Header fields for each version, as listed in a file's first record.
FIELDS_BY_VERSION = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename"
    " Archive-length",
}
# Old crawlers left spaces in URLs and content types, so anchor the match on the IP and the date.
_COMMON_HEADER_PATTERN = (
    r"(?P<url>.+?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8,17}) (?P<content_type>.*)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_HEADER_PATTERN} (?P<length>[^ ]+)"),
    2: re.compile(
        rf"{_COMMON_HEADER_PATTERN} (?P<status>[^ ]+) (?P<checksum>[^ ]+) (?P<location>[^ ]+) [^ ]+ [^ ]+"
        r" (?P<length>[^ ]+)"
    ),
}
EPOCH = "19700101000000"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read captures from plain or gzipped ARC files, which may mix versions or be concatenated.

    ``date`` is left unparsed, and ``status``, ``checksum`` and ``location`` are null in version 1.
    An empty file yields no rows; for corrupt files see ``archives.read_records``.
    """
    schema = (
        "version int, url string, ip string, date string, content_type string, status string,"
        "checksum string, location string, http_headers binary, payload binary,"
        "payload_digest string"
    )
    return archives.read_records(spark, path, parse_arc, schema)


def write_arc(captures: DataFrame, out_dir: str, version: int = 1) -> None:
    """Write ``url``, ``ip``, ``date``, ``content_type``, ``http_headers`` and ``payload``.

    Null binary values are written as empty, and other nulls as the format's placeholders. The
    version 2 offset and file name are also placeholders, as they are unknown in a parallel write.
    """

    def encode_record(
        url: str, ip: str, date: str, content_type: str, block: bytes
    ) -> bytes:
        fields = [url, ip, date, content_type]
        if version == 2:
            status = re.match(rb"HTTP/\S+ ([0-9]{3})", block)
            fields += [
                status[1].decode() if status else "-",
                hashlib.md5(block).hexdigest(),
            ]
            fields += ["-", "-", "-"]
        return f"{' '.join(fields)} {len(block)}\n".encode() + block + b"\n"

    def encode_header(first_row: dict) -> bytes:
        block = f"{version} 0 wardledger\n{FIELDS_BY_VERSION[version]}\n".encode()
        return encode_record(
            "filedesc://part.arc",
            "0.0.0.0",
            first_row["date"] or EPOCH,
            "text/plain",
            block,
        )

    def encode_row(row: dict) -> bytes:
        return encode_record(
            re.sub(
                "^filedesc:",
                "filedesc%3A",
                escape_header_field(row["url"], "about:blank"),
            ),
            row["ip"] or "0.0.0.0",
            row["date"] or EPOCH,
            escape_header_field(row["content_type"], "no-type"),
            (row["http_headers"] or b"") + (row["payload"] or b""),
        )

    df = captures.select("url", "ip", "date", "content_type", "http_headers", "payload")
    archives.write_records(df, out_dir, ".arc", encode_header, encode_row)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version = None
    while (line := archives.read_line(stream, skip_blank=True)) is not None:
        if line.startswith("filedesc:"):
            version_match = re.match(
                rb"([12]) ", archives.read_block(stream, line.split()[-1])
            )
            if not version_match:
                raise CorruptArchiveError("the file is not of ARC version 1 or 2")
            version = int(version_match[1])
            continue
        header = version and _HEADER_PATTERNS[version].fullmatch(line)
        if not header:
            raise CorruptArchiveError(f"{line[:80]!r} is not an ARC header line")
        fields = header.groupdict()
        block = archives.read_block(stream, fields.pop("length"))
        if stream.read(1) not in b"\r\n":
            raise CorruptArchiveError(
                f"the record of {fields['url'][:80]} is longer than declared"
            )
        parts = archives.split_http(block, is_http=True)
        digest = archives.format_sha1_digest(parts["payload"])
        yield {"version": version, **fields, **parts, "payload_digest": digest}
