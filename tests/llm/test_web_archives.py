"""WARC round-trip tests using synthetic pages and corrupted archives."""

import base64
import hashlib
import struct

import pytest
import zstandard

from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows, make_dataframe
from wardcast.llm import web_archives, zstd_frames
from wardcast.llm.warc_records import build_page_record, parse_record

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = build_page_record(
    1, "http://example.org/", b"<p>page", None, "2025-01-01T00:00:00Z"
)


def round_trip(spark, output_dir, rows, **options):
    pages_df = (
        make_dataframe(spark, PAGES_SCHEMA, rows)
        .selectExpr("*", "0 AS payload", "0 AS content")
        .repartition(2)
    )
    web_archives.write_archives(pages_df, str(output_dir), **options)
    return web_archives.resolve_revisits(
        web_archives.read_archives(spark, str(output_dir))
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", generate_prose(n % 150)) for n in range(200)]
    rows += [
        (None, None, generate_prose(0)),
        (300, None, None),
        (301, "u", ""),
        (301, "u", ""),
    ]
    rows += [(400, "u", "\r\n\r\nWARC/1.1\r\n\x00é" * 100_000)]
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            row[0] or 0 for row in rows if (row[2] or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, url, payload, len(payload), digest, *type_and_ref, None)
        )
    columns = "page_id url payload payload_bytes payload_digest record_type refers_to error".split()
    assert_same_rows(
        round_trip(spark, tmp_path / "out", rows).select(columns), expected
    )

    record_count = 0
    for path in (tmp_path / "out").glob("*.warc.zst"):
        magic, size = struct.unpack_from("<II", data := path.read_bytes())
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            data, read_across_frames=True
        )
        record_count += reader.read().count(b"WARC/1.1\r\nWARC-Type")
    assert record_count == len(rows)


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (n, "a é\r\nWARC-Type: x", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    records_df = round_trip(spark, tmp_path / "out", rows, min_revisit_bytes=3)
    url = "a%20%C3%A9%0D%0AWARC-Type:%20x"
    expected = [(0, url, None), (1, url, None), (2, url, 3), (3, url, None)]
    assert_same_rows(records_df.select("page_id", "url", "refers_to"), expected)
    with pytest.raises(Exception, match="already exists"):
        round_trip(spark, tmp_path / "out", rows)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9", "version"),
        (b"WARC-Date", b"Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"URI", "warc-target-uri is missing"),
        (b"2025-01-01", b"yesterday", "WARC-Date"),
        (b"Page-ID: 1", b"Page-ID 1", "malformed"),
        (b"Page-ID: 1", b"Content-Length: 1", "repeated"),
        (b"<p>page", b"<p>pages", "Content-Length"),
        (b"page\r\n\r\n", b"page\r\n..", "Content-Length"),
        (b"<p>page", b"<p>cage", "warc-block-digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "warc-payload-digest"),
    ],
)
def test_rejects_invalid_records(old, new, complaint):
    assert parse_record(RECORD)["payload"] == b"<p>page"
    with pytest.raises(ValueError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_reports_corrupt_frames_and_continues_reading(spark, tmp_path):
    dictionary = zstandard.ZstdCompressionDict(RECORD[:200])
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(RECORD)
    frames = [
        zstd_frames.build_skippable_frame(
            dictionary.as_bytes(), zstd_frames.DICTIONARY_MAGIC
        ),
        valid_frame,
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        compress(RECORD * 2),
        compress(b"\0" * 20_000),
        valid_frame,
        valid_frame[:-9],
    ]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames))
    rows = web_archives.read_archives(
        spark, str(tmp_path), max_record_bytes=10_000
    ).collect()
    assert [row.offset for row in rows] == [
        len(b"".join(frames[:n])) for n in range(1, 7)
    ]
    expected_errors = [
        None,
        "checksum",
        "Content-Length",
        "more than",
        None,
        "ends inside",
    ]
    for row, expected_error in zip(rows, expected_errors):
        assert (
            expected_error in row.error if expected_error else row.payload == b"<p>page"
        )
