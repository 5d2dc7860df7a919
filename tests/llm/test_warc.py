"""Tests for derived WARC records and archive round trips. The malformed records are intentional."""

import gzip
import hashlib
import json

import pytest

from fleetledger.llm.warc import derive_records, read_warc, write_warc
from fleetledger.llm.warc_format import Page, digest, serialize_record, parse_record
from tests.llm.corpora import with_conflicting_columns

PAGE = b"<title>A &amp; B</title><script>x='</p>'</script><!--x--><p>One <b>two</b>\nthree<br><a HREF='/x?a&amp;b'>go"


def response(
    record_number: int, body: bytes, *headers: str, **fields: str | None
) -> bytes:
    default_fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{record_number}>",
        "Date": "2025-01-01T00:00:00Z",
        "Target-URI": f"https://example.org/{record_number}",
    }
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    return serialize_record(
        {f"WARC-{name}": value for name, value in (default_fields | fields).items()},
        block,
    )


def make_warc_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame([(record,) for record in records], "record binary")
    )


def test_derived_records_preserve_source_id_headers_and_digest(spark):
    payload_digest = f"sha256:{hashlib.sha256(PAGE).hexdigest()}"
    source = response(
        1,
        PAGE,
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
        **{"Payload-Digest": payload_digest},
    )
    rows = derive_records(make_warc_df(spark, [source, source])).collect()
    assert rows[:2] == rows[2:]
    metadata, conversion = (parse_record(bytes(row.record)) for row in rows[:2])

    for row, record, record_type in zip(
        rows, (metadata, conversion), ("metadata", "conversion")
    ):
        fields = record.by_name()
        assert row[:6] == (
            record_type,
            fields["warc-record-id"],
            "<urn:test:1>",
            "https://example.org/1",
            payload_digest,
            None,
        )
        assert (fields["warc-type"], fields["warc-refers-to"]) == (
            record_type,
            "<urn:test:1>",
        )
        assert fields["warc-block-digest"] == digest(record.body)
    metadata_json = json.loads(metadata.body)
    assert (
        list(map(tuple, metadata_json["warc_headers"])) == parse_record(source).fields
    )
    assert metadata_json["http_headers"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert (
        metadata_json["title"],
        metadata_json["links"],
        metadata_json["conversion_record_id"],
    ) == ("A & B", ["/x?a&b"], rows[1].record_id)
    assert metadata_json["block_digest_holds"] and metadata_json["payload_digest_holds"]
    assert conversion.body == b"A & B\nOne two three\ngo"


def test_bodies_are_decoded_and_errors_are_reported(spark):
    gzipped = gzip.compress(b"<p>zipped")
    chunked = b"3\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    cases = [
        (
            response(
                0, chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
            "zipped",
            None,
        ),
        (
            response(1, b"caf\xe9 <b>", "Content-Type: text/plain; charset=latin-1"),
            "café <b>",
            None,
        ),
        (response(2, b"<meta charset=nonsense>\xff"), "\ufffd", None),
        (response(3, b""), "", None),
        (response(4, b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            response(5, b"changed", **{"Payload-Digest": digest(b"original")}),
            "changed",
            "wrong payload digest",
        ),
        (
            response(6, gzipped[:-9], "Content-Encoding: gzip"),
            None,
            "compressed body is broken or too large",
        ),
        (
            response(7, b"ff\r\nshort", "Transfer-Encoding: chunked"),
            None,
            "broken chunks",
        ),
        (response(8, b"word " * 500_000), " ".join(["word"] * 500_000), None),
    ]
    rows = derive_records(
        make_warc_df(spark, [record for record, _, _ in cases])
    ).collect()
    texts = {
        r.refers_to: parse_record(bytes(r.record)).body.decode()
        for r in rows
        if r.record_type == "conversion"
    }
    actual = [
        (texts.get(row.refers_to), row.problem)
        for row in rows
        if row.record_type == "metadata"
    ]
    assert actual == [(text, error) for _, text, error in cases]


def test_malformed_records_are_reported_and_non_responses_are_skipped(spark):
    records = [
        None,
        b"junk",
        response(1, PAGE)[:-20],
        response(2, PAGE, Type="request"),
    ]
    rows = derive_records(
        make_warc_df(spark, [*records, response(3, PAGE, **{"Record-ID": None})])
    ).collect()
    expected_errors = [
        "no WARC header",
        "no WARC header",
        "record is cut off",
        "no WARC-Record-ID",
    ]
    assert [(row.problem, row.record) for row in rows] == [
        (error, None) for error in expected_errors
    ]
    assert derive_records(make_warc_df(spark, [])).collect() == []


@pytest.mark.parametrize("compressed", [False, True])
def test_archive_round_trip_preserves_record_bytes(spark, tmp_path, compressed):
    records = [
        response(i, bytes(range(256)) + b"\r\n\r\n" + response(0, PAGE))
        for i in range(20)
    ]
    write_warc(
        make_warc_df(spark, [*records, None]),
        str(tmp_path / "out"),
        compressed=compressed,
    )
    assert sorted(
        bytes(row.record) for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)


def test_read_warc_continues_after_invalid_lines_and_reports_truncation(
    spark, tmp_path
):
    parts = [response(1, PAGE), b"stray\n", response(2, PAGE), response(3, PAGE)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, parts))[:-30])
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        parts[0],
        b"stray",
        parts[2],
        None,
    ]


def test_unclosed_markup_is_parsed_in_linear_time():
    assert [
        Page.parse(f"a < b{markup * 200_000}").text
        for markup in ("<script>", "<!--", "<a ")
    ] == ["a < b"] * 3
