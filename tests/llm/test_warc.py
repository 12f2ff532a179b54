"""Test exact WARC round trips and records derived from responses. The crawl data and corrupt files are synthetic."""

import gzip
import hashlib
import json

import pytest

from munipanel.llm.derivatives import build_derivatives, derive
from munipanel.llm.warc import (
    Record,
    compute_warc_digest,
    parse_header_fields,
    read_archive,
    read_warc,
    write_archive,
)
from tests.support import assert_rows, table

RECORDS_SCHEMA = "head string, block binary"
PAGE = "<title>Año</title><script>no</script><p>Señal &amp; <a HREF='/x?a=1&amp;b'>más</a><p>WARC/1.1"


def make_response_record(record_id, body, *http_headers, **warc_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
    }
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    return Record.of(
        {
            **headers,
            "WARC-Target-URI": f"http://example.org/{record_id}",
            **warc_headers,
        }.items(),
        block,
    )


def serialise_record(record):
    return record.head.encode() + b"\r\n\r\n" + record.block + b"\r\n\r\n"


def test_derivatives_preserve_source_reference_headers_and_digests():
    payload = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (payload[:20], payload[20:], b"")
    )
    http_headers = [
        "Content-Type: text/html;\r\n charset=ISO-8859-1",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    ]
    digest = "sha256:" + hashlib.sha256(payload).hexdigest()
    source = make_response_record(
        1,
        chunked,
        *http_headers,
        "Vary: a",
        "Vary: b",
        **{"WARC-Payload-Digest": digest},
    )
    metadata, conversion = derive(source)
    assert derive(source) == [metadata, conversion]
    assert conversion.block.decode() == "Señal & más\nWARC/1.1"

    headers = [
        dict(parse_header_fields(record.head)) for record in (metadata, conversion)
    ]
    assert [header["WARC-Type"] for header in headers] == ["metadata", "conversion"]
    assert headers[0]["WARC-Record-ID"] != headers[1]["WARC-Record-ID"]
    for header, record in zip(headers, (metadata, conversion)):
        assert (header["WARC-Refers-To"], header["WARC-Target-URI"]) == (
            "<urn:test:1>",
            "http://example.org/1",
        )
        assert (header["WARC-Date"], header["WARC-Source-Payload-Digest"]) == (
            "2020-02-03T04:05:06Z",
            digest,
        )
        assert header["WARC-Block-Digest"] == compute_warc_digest(record.block)
    assert compute_warc_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"

    parsed = json.loads(metadata.block)
    assert parsed["warc_headers"] == [
        line.split(": ") for line in source.head.split("\r\n")[1:]
    ]
    assert parsed["http_headers"][-2:] == [["Vary", "a"], ["Vary", "b"]]
    assert (parsed["http_status"], parsed["title"], parsed["links"]) == (
        200,
        "Año",
        ["/x?a=1&b"],
    )
    assert parsed["block_digest"]["verified"] and parsed["payload_digest"] == {
        "value": digest,
        "verified": True,
    }
    tampered = json.loads(
        derive(source._replace(block=source.block.replace(b"200", b"404")))[0].block
    )
    assert tampered["block_digest"]["verified"] is False


@pytest.mark.parametrize(
    ("http", "text", "has_problem"),
    [
        (["Content-Type: image/png"], None, False),
        (["Content-Type: text/plain; charset=nonsense"], "<p>\ufffd", False),
        (["Content-Type: text/html", "Content-Encoding: gzip"], None, True),
    ],
)
def test_derives_metadata_for_all_responses_and_conversion_only_for_text(
    http, text, has_problem
):
    metadata, *conversions = derive(make_response_record(1, b"<p>\xff", *http))
    assert [record.block.decode() for record in conversions] == ([text] if text else [])
    assert ("problem" in json.loads(metadata.block)) == has_problem


def test_records_round_trip_by_full_scan_and_by_offset(spark, tmp_path):
    records = [
        make_response_record(n, bytes(range(256)) * n**6 + b"\r\n\r\nWARC/1.1\r\n")
        for n in range(7)
    ]
    index = write_archive(
        table(spark, RECORDS_SCHEMA, [*records, (None, b"x")]).coalesce(1),
        str(tmp_path),
        2000,
    ).collect()
    assert 1 < len({entry.file for entry in index}) < len(index) == len(records)
    for entry, record in zip(sorted(index), records):
        gzip_member = (tmp_path / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.n_bytes
        ]
        assert gzip.decompress(gzip_member) == serialise_record(record)
    (tmp_path / "records" / "left-by-a-lost-task.warc.gz").write_bytes(
        gzip.compress(serialise_record(records[0]))
    )
    assert_rows(
        read_archive(spark, str(tmp_path))
        .filter("head NOT LIKE '%warcinfo%'")
        .select("head", "block"),
        records,
    )


def test_reads_external_files_and_reports_corruption(spark, tmp_path):
    record = make_response_record(1, b"body")
    data = serialise_record(record) * 2
    files = {
        "a b+c.warc": data,
        "whole.gz": gzip.compress(data),
        "cut.warc": data[:-9],
        "other.txt": b"hello",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [row[:2] for row in rows if not row.damage] == [record] * 5
    assert sorted(row.file.rpartition("/")[2] for row in rows if row.damage) == [
        "cut.warc",
        "other.txt",
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    large_record = make_response_record(
        1, b"<p>word " * 100_000, "Content-Type: text/html"
    )
    edge_cases = [
        (None, None),
        ("WARC/1.0\r\nWARC-Type: request", b"GET"),
        ("WARC/1.0\r\nwarc-type: Response", None),
    ]
    records_df = table(
        spark,
        f"{RECORDS_SCHEMA}, file int, damage int",
        [large_record, large_record, *edge_cases],
    ).coalesce(2)
    rows = build_derivatives(records_df, str(tmp_path / "odd")).collect()
    assert (
        sorted(row.record_type for row in rows) == ["conversion"] * 2 + ["metadata"] * 3
    )
    assert len({row.record_id for row in rows}) == 3
    assert {row.content for row in rows if row.record_type == "conversion"} == {
        "\n".join(["word"] * 100_000)
    }
    assert all(row.refers_to and not row.damage for row in rows)
    assert (
        build_derivatives(records_df.limit(0), str(tmp_path / "empty")).collect() == []
    )
