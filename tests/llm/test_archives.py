"""Tests for ARC and WARC archives. All captures, including the corrupt ones, are synthetic."""

import gzip
import io
import uuid

import pytest

from tests.support import make_df, rows
from wardledger.llm import arc, warc
from wardledger.llm.archives import CorruptArchiveError

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
TRICKY_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\nhttp://example.org/ 192.0.2.1 19961104142103 text/html 3\n"
CAPTURES_SCHEMA = "url string, ip string, date string, content_type string, http_headers binary, payload binary"


def make_arc_record(fields: str, block: bytes) -> bytes:
    return f"{fields} {len(block)}\n".encode("latin-1") + block + b"\n"


ARC_V1_BYTES = b"".join(
    [
        make_arc_record(
            "filedesc://a.arc 0 19960923142103 text/plain", b"1 0 Test\nURL etc\n"
        ),
        make_arc_record(
            "http://example.org/a é 192.0.2.1 19991104142103 text/html; x=y",
            HTTP + TRICKY_PAYLOAD,
        ),
        make_arc_record("dns:example.org - 199611041421 text/dns", b"abc"),
    ]
)
ARC_V2_BYTES = b"".join(
    [
        make_arc_record(
            "filedesc://b.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 b.arc",
            b"2 0 Test\n",
        ),
        make_arc_record(
            "http://example.org/b 192.0.2.2 19971104142103 a/b 200 f0 - 9 b.arc",
            HTTP + TRICKY_PAYLOAD,
        ),
        make_arc_record(
            "http://example.org/c 192.0.2.2 19971399000000 a/b 302 - /d 9 b.arc",
            HTTP + b"abc",
        ),
    ]
)


def test_converts_arc_v1_and_v2_with_ids_dates_types_and_digests(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc").write_bytes(ARC_V1_BYTES)
    (tmp_path / "in/b.arc.gz").write_bytes(gzip.compress(ARC_V2_BYTES))
    (tmp_path / "in/empty.arc").write_bytes(b"")
    warc.convert_arc_to_warc(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", min_revisit_bytes=4
    )

    records = warc.read_warc(spark, str(tmp_path / "out")).collect()
    assert {row.record_type for row in records if row.place == 0} == {"warcinfo"}
    dns, a, b, c = sorted(
        (row for row in records if row.place), key=lambda row: row.url
    )
    assert (a.record_type, a.url, a.payload) == (
        "revisit",
        "http://example.org/a%20é",
        b"",
    )
    assert (a.refers_to, a.refers_to_url, a.refers_to_date) == (
        b.record_id,
        b.url,
        b.date,
    )
    assert (a.payload_digest, a.http_headers) == (b.payload_digest, HTTP)
    assert (b.record_type, b.date, b.payload) == (
        "response",
        "1997-11-04T14:21:03Z",
        TRICKY_PAYLOAD,
    )
    source_uri = f"file:{tmp_path}/in/b.arc.gz#0"
    assert b.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>"
    assert (c.record_type, c.date) == ("response", "1970-01-01T00:00:00Z")
    assert (dns.record_type, dns.date, dns.ip) == (
        "resource",
        "1996-11-04T14:21:00Z",
        None,
    )
    assert (
        dns.payload_digest
        == c.payload_digest
        == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    )
    for file in (tmp_path / "out").glob("part-*"):
        content = gzip.decompress(file.read_bytes())
        assert file.name.endswith(".warc.gz") and content.startswith(b"WARC/1.1\r\n")
        assert content.endswith(b"\r\n\r\n")


def test_parses_concatenated_files_with_different_versions():
    records = list(arc.parse_arc(io.BytesIO(ARC_V2_BYTES + ARC_V1_BYTES)))
    assert [
        (rec["version"], rec.get("status"), rec["content_type"]) for rec in records
    ] == [
        (2, "200", "a/b"),
        (2, "302", "a/b"),
        (1, None, "text/html; x=y"),
        (1, None, "text/dns"),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (ARC_V1_BYTES[:-3], "ends after 1"),
        (ARC_V1_BYTES.replace(b"text/dns 3", b"text/dns 2"), "longer than declared"),
        (ARC_V1_BYTES.replace(b"text/dns 3", b"text/dns -3"), "not a record length"),
        (ARC_V1_BYTES.replace(b"1 0 Test", b"3 0 Test"), "version 1 or 2"),
        (b"<html>", "not an ARC header"),
    ],
)
def test_corrupt_archive_raises_descriptive_error(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(arc.parse_arc(io.BytesIO(content)))


def test_conversion_fails_on_corrupt_records_unless_skipped(spark, tmp_path):
    source = tmp_path / "cut.arc"
    target = tmp_path / "out"
    source.write_bytes(ARC_V1_BYTES[:-3])
    with pytest.raises(CorruptArchiveError, match="cut.arc, record 1"):
        warc.convert_arc_to_warc(spark, str(source), str(target))
    assert not target.exists()
    warc.convert_arc_to_warc(spark, str(source), str(target), skip_damaged=True)
    assert rows(warc.read_warc(spark, str(target)), "record_type") == [
        ("response",),
        ("warcinfo",),
    ]


def test_corrupt_gzip_produces_error_row(spark, tmp_path):
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(ARC_V1_BYTES)[:-4])
    (tmp_path / "garbled.arc.gz").write_bytes(gzip.compress(ARC_V1_BYTES) + b"not gzip")
    result_df = arc.read_arc(spark, str(tmp_path)).selectExpr(
        "place", "error IS NOT NULL AS damaged"
    )
    assert rows(result_df) == sorted([(0, False), (1, False), (2, True)] * 2)


@pytest.mark.parametrize(
    "payloads",
    [
        [None, b"", TRICKY_PAYLOAD, TRICKY_PAYLOAD, TRICKY_PAYLOAD, b"x" * (17 << 20)],
        [],
    ],
    ids=["odd", "empty"],
)
def test_round_trip_preserves_payloads(spark, tmp_path, payloads):
    df = make_df(
        spark, CAPTURES_SCHEMA, [(None, None, None, "a\nb", HTTP, p) for p in payloads]
    )
    arc_dir = str(tmp_path / "arc")
    warc_dir = str(tmp_path / "warc")
    arc.write_arc(df.withColumn("value", df.url), arc_dir, version=2)
    warc.convert_arc_to_warc(spark, arc_dir, warc_dir)
    records = (
        warc.read_warc(spark, warc_dir).filter("record_type != 'warcinfo'").collect()
    )
    payload_by_id = {
        row.record_id: row.payload for row in records if row.record_type == "response"
    }
    restored = sorted(payload_by_id[row.refers_to or row.record_id] for row in records)
    assert restored == sorted(p or b"" for p in payloads) and len(payload_by_id) == len(
        set(restored)
    )
