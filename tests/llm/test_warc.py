"""Tests for WARC round trips and byte-range split reads. Pages and corrupt files are synthetic test data."""

import gzip
from datetime import UTC, datetime
from random import Random

import pytest

from repurchase.errors import SettingsError
from repurchase.llm import warc_reader
from repurchase.llm.warc_reader import read_archives, resolve_revisits
from repurchase.llm.warc_writer import write_archives
from repurchase.sources.tables import small_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def pages(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )
    return gzip.compress(record, level, mtime=0)


def read_payloads_by_split(path, split_bytes: int) -> list[bytes]:
    starts = range(0, path.stat().st_size, split_bytes)
    splits = (
        warc_reader._read_split(path.as_uri(), start, start + split_bytes)
        for start in starts
    )
    return [
        payload
        for split in splits
        for batch in split
        for payload in batch["payload"].to_pylist()
    ]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_page = generate_text(Random(7), 60_000, "ru")
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\x1f\x8b\x08"
    cases = [
        (5, "é" * 50, None),
        (5, "é" * 50, None),
        (9, "é" * 50, 5),
        (None, "é" * 50, 5),
        (None, "n" * 100, None),
        *((page_id, "x" * 99, None) for page_id in (1, 2)),
        (3, None, None),
        (4, "", None),
        (-(2**63), long_page, None),
        (7, long_page, -(2**63)),
        (8, fake_record, None),
    ]
    output_dir = f"{tmp_path}/with space"
    pages_df = pages(
        spark,
        [
            (page_id, None if page_id else "http://a.invalid/é\r\nX: y", html)
            for page_id, html, _ in cases
        ],
    )
    files_df = write_archives(
        pages_df, output_dir, captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    assert sum(count for _, count, _ in collect_rows(files_df)) == len(cases)

    records_df = read_archives(spark, output_dir, split_bytes=7000)
    expected = [
        (
            page_id,
            (html or "").encode(),
            refers_to,
            "revisit" if refers_to else "response",
        )
        for page_id, html, refers_to in cases
    ]
    resolved_df = resolve_revisits(records_df, "payload")
    assert_same_rows(
        resolved_df.select("page_id", "payload", "refers_to", "record_type"), expected
    )
    expected_headers = [
        (url, "2024-05-06T00:00:00Z")
        for url in ("about:blank", "http://a.invalid/%C3%A9%0D%0AX:%20y")
    ]
    assert_same_rows(records_df.select("url", "date").distinct(), expected_headers)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*")
    )
    assert archive_bytes.count(long_page.encode()) == 1
    with pytest.raises(SettingsError, match="already"):
        write_archives(pages_df, output_dir)


@pytest.mark.parametrize("split_bytes", [1, 2, 83, 500, 10**6])
def test_each_record_is_read_by_exactly_one_split(tmp_path, split_bytes):
    payloads = [
        b"",
        b"first",
        b"\x1f\x8b\x08" * 40,
        gzip.compress(b"no record"),
        make_gzip_member(b"nested") * 3,
        b"last",
    ]
    (path := tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    assert read_payloads_by_split(path, split_bytes) == payloads


def test_archive_nested_in_payload_is_not_parsed_as_records(tmp_path):
    rng = Random(8)
    payloads = [
        b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(200)),
        b"after",
    ]
    (path := tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    assert read_payloads_by_split(path, 20_000) == payloads


@pytest.mark.parametrize("split_bytes", [50, 400, 10**6])
@pytest.mark.parametrize(
    "damage",
    [slice(0, 1), slice(700, 720), slice(-5, None)],
    ids=["start", "middle", "end"],
)
def test_corrupt_archive_raises_error(tmp_path, split_bytes, damage):
    data = bytearray(b"".join(make_gzip_member(b"record %d" % i) for i in range(20)))
    del data[damage]
    (path := tmp_path / "a.warc.gz").write_bytes(data)
    with pytest.raises(ValueError, match="damaged"):
        read_payloads_by_split(path, split_bytes)
