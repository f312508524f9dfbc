"""Shared record I/O for the ARC and WARC container formats.

Files are read with Spark's ``binaryFile`` source, one file per task and at most 2 GB each; archives
are usually split at 100 MB or 1 GB. Writes use Spark's commit protocol, so task retries leave no
duplicate output on any file system that Spark supports.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.llm.batches import BATCH_BYTES, map_arrow
from wardledger.sources.folders import SharedPath

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when archive data does not match the format or a declared length."""


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompresses many small gzip members about three times as fast as ``gzip.GzipFile``."""

    def __init__(self, content: pa.Buffer):
        self._source = pa.BufferReader(content)
        self._member = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            member = self._member
            pending = member.unused_data if member.eof else member.unconsumed_tail
            compressed = pending or self._source.read(1 << 13)
            if member.eof:
                if not compressed:
                    return 0
                member = self._member = zlib.decompressobj(wbits=31)
            if decompressed := member.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not member.eof:
                raise CorruptArchiveError("the file ends inside a gzip member")


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Read plain or gzipped files with ``parse``, adding ``file``, ``place`` and ``error`` columns.

    A corrupt file yields the records before the corruption, then one ``error`` row with no data.
    """
    spark_schema = StructType.fromDDL(
        f"file string, place long, {schema}, error string"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_file(file_path: str, content: pa.Buffer) -> Iterator[dict]:
        is_gzip = content[:2].to_pybytes() == _GZIP_MAGIC
        stream = io.BufferedReader(
            (_MultiMemberGzipReader if is_gzip else pa.BufferReader)(content), 1 << 16
        )
        record_index = 0
        try:
            for record in parse(stream):
                yield {"file": file_path, "place": record_index, **record}
                record_index += 1
        except (CorruptArchiveError, zlib.error) as error:
            yield {"file": file_path, "place": record_index, "error": str(error)}

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in parse_file(file_path, content.as_buffer()):
                    rows.append(record)
                    buffered_bytes += 1024 + len(record.get("payload", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(path)
    return map_arrow(files.select("path", "content"), parse_partition, spark_schema)


def write_records(
    df: DataFrame,
    out_dir: str,
    extension: str,
    encode_header: Callable[[dict], bytes],
    encode_row: Callable[[dict], bytes],
) -> None:
    """Write one file per partition to the new ``out_dir``, with one gzip member per record.

    ``encode_header`` builds a file's header record from its first row.
    """

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        for chunk_index, chunk in enumerate(map(pa.RecordBatch.to_pylist, chunks)):
            headers = [encode_header(chunk[0])] if chunk_index == 0 else []
            compressed = [
                _member(record) for record in [*headers, *map(encode_row, chunk)]
            ]
            yield pa.record_batch({"value": pa.array(compressed, pa.binary())})

    values = map_arrow(df, compress_partition, StructType.fromDDL("value binary"))
    raw_text = values.select(col("value").cast("string"))
    raw_text.write.text(out_dir, compression="none", lineSep="\0")
    SharedPath(df.sparkSession, out_dir).change_extensions(".txt", f"{extension}.gz")


def _member(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer restores as ``lineSep``.

    A gzip member ends with the high byte of its uncompressed length. That byte is nonzero for
    records of 16 MB or more, so an empty member is appended to those.
    """
    member = zlib.compress(record, 1, wbits=31)
    return (
        member if member.endswith(b"\0") else member + zlib.compress(b"", wbits=31)
    )[:-1]


def read_line(stream: BinaryIO, skip_blank: bool = False) -> str | None:
    """Return the next line without its terminator, or None at EOF. Try UTF-8, then Latin-1."""
    while raw := stream.readline(_MAX_LINE_BYTES):
        line = raw.rstrip(b"\r\n")
        if line or not skip_blank:
            try:
                return line.decode()
            except UnicodeDecodeError:
                return line.decode("latin-1")
    return None


def read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly the number of bytes declared in a record header."""
    if (
        not re.fullmatch("[0-9]{1,10}", declared_length)
        or int(declared_length) >= 1 << 31
    ):
        raise CorruptArchiveError(f"{declared_length[:40]!r} is not a record length")
    block = stream.read(int(declared_length))
    if len(block) < int(declared_length):
        raise CorruptArchiveError(
            f"a record of {declared_length} bytes ends after {len(block)}"
        )
    return block


def split_http(block: bytes, is_http: bool) -> dict:
    """Split a captured response into ``http_headers`` (with the blank line) and ``payload``."""
    header_end = 0
    if is_http and block.startswith(b"HTTP/"):
        match = _END_OF_HTTP_HEADERS.search(block)
        header_end = match.end() if match else len(block)
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def escape_header_field(value: str | None, default: str) -> str:
    """Percent-encode whitespace and control characters in a header field."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", value or default
    )
