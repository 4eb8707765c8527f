import base64
import gzip
import hashlib
import io
import random

import pytest

from encore.llm.warc_reader import BrokenArchiveError, _inflate, read_archives
from encore.llm.warc_writer import extract_pages, write_archives
from tests.compare import (
    NO_BROADCAST_CONFIG,
    assert_same_table,
    collect_sorted,
    new_session,
)
from tests.llm.corpora import make_df, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(block: str, extra_length: int = 0) -> str:
    """Build a synthetic WARC record, deliberately overstating its Content-Length by `extra_length`."""
    return f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block) + extra_length}\r\n\r\n{block}\r\n\r\n"


def expected_pages(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            (
                key
                for key, _, other_html in pages
                if (other_html or "") == (html or "") and key is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", latest_id)
            if len(payload) >= min_revisit_bytes and latest_id != page_id
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("revisit_from", "range_bytes", "options"),
    [(0, 2**24, {}), (10, 5000, NO_BROADCAST_CONFIG)],
)
def test_round_trip_preserves_pages(
    spark, tmp_path, revisit_from, range_bytes, options
):
    spark = new_session(spark, options)
    rng = random.Random(1)
    bodies = [prose(rng, 50, "east") for _ in range(30)] + [
        None,
        "",
        "tiny",
        "\r\n\r\n",
        record("inner") * 200,
    ]
    pages = [
        (page_id, f"https://example.com/{page_id}", rng.choice(bodies))
        for page_id in range(120)
    ]
    pages += [
        (200, None, prose(rng, 50_000)),
        (201, "https://example.com/\r\nContent-Length: 1", "😀\x00"),
    ]
    pages += [
        (202, "a", bodies[0]),
        (202, "a", bodies[0]),
        pages[3],
        (None, "b", bodies[0]),
        (None, "c", "alone"),
    ]
    archive_dir = str(tmp_path / "my archives")

    write_archives(
        with_conflicting_columns(
            make_df(spark, pages, PAGES_SCHEMA), "digest", "payload", "pages"
        ),
        archive_dir,
        revisit_from,
    )
    summary_df = extract_pages(read_archives(spark, archive_dir, range_bytes))
    assert_same_table(
        summary_df, make_df(spark, expected_pages(pages, revisit_from), SUMMARY_SCHEMA)
    )


@pytest.mark.parametrize("range_bytes", [7, 100, 10_000])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, range_bytes):
    next_record = record("after")
    # One embedded record ends at the same offset as its enclosing record. Another overstates its length, so it
    # spans the next real record and ends where the following one starts.
    blocks = [
        record(record("deep")) * 3,
        record("twin")[:-4],
        record("", len(next_record))[:-4],
        "after",
        "WARC/1.1\r\n" * 9,
    ]
    (tmp_path / "nested.warc").write_bytes("".join(map(record, blocks)).encode())
    (tmp_path / "empty.warc").write_bytes(b"")
    records = collect_sorted(
        read_archives(spark, str(tmp_path), range_bytes), "offset", "payload"
    )
    assert [payload.decode() for _, payload in records] == blocks


def test_gzip_members_embedded_in_payloads_are_not_parsed(spark, tmp_path):
    inner_member = gzip.compress(record("inner").encode()).decode("latin-1")
    blocks = [
        inner_member * 3,
        "plain " * 500,
        "\x1f\x8b\x08 is no member",
        inner_member,
    ]
    members = (
        gzip.compress(record(block).encode("latin-1"), level)
        for block, level in zip(blocks, (0, 9, 0, 0))
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    records = collect_sorted(
        read_archives(spark, str(tmp_path), range_bytes=300), "offset", "payload"
    )
    assert [payload.decode("latin-1") for _, payload in records] == blocks


def test_large_compressed_records_are_not_truncated(spark, tmp_path):
    blocks = [random.Random(1).randbytes(1_500_000).hex(), "a" * 5_000_000, "last"]
    (tmp_path / "large.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block).encode()) for block in blocks)
    )
    records = collect_sorted(read_archives(spark, str(tmp_path)), "offset", "payload")
    assert [payload.decode() for _, payload in records] == blocks


@pytest.mark.parametrize(
    "start", ["", record("first"), "WARC/1.1\r\nno header\r\n\r\n"]
)
def test_decompression_stops_early_when_member_is_not_a_single_record(start):
    member = gzip.compress(start.encode() + random.Random(1).randbytes(8_000_000), 0)
    content, end_offset = _inflate(io.BytesIO(member), 0)
    assert end_offset is None and len(content.getvalue()) < 2_000_000


def test_truncated_archive_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        (record("whole") + record(record("inner") + "cut short")[:-7]).encode()
    )
    with pytest.raises(BrokenArchiveError, match="cut.warc"):
        read_archives(spark, str(tmp_path))
    assert collect_sorted(
        read_archives(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"whole",)]


def test_empty_table(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert extract_pages(read_archives(spark, str(tmp_path / "none"))).isEmpty()
