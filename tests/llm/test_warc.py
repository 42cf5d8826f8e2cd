"""Tests that pages round-trip through WARC archives and the index locates their exact bytes."""

from __future__ import annotations

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from metrikeep.llm import queries, warc
from metrikeep.llm.warc import ByteRange, WarcCollection, coalesce_ranges
from metrikeep.llm.warc_records import Capture, build_page_record, parse_record
from metrikeep.operators import skew
from metrikeep.plans import sql
from metrikeep.session import create_small_dataframe
from tests.comparing import assert_matches_sql
from tests.llm import corpus

CAPTURED_AT = datetime(2024, 2, 5, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "é" * 499 + "x"

# Synthetic pages, one of which mimics WARC record framing.
PAGES = [
    (1, "https://example.com/a", LARGE),
    (30, "https://example.com/b", LARGE),
    (30, "https://example.com/b", LARGE),
    (4, None, LARGE),
    (None, "https://example.com/no-id", LARGE),
    (5, "https://example.com/small", SMALL),
    (6, "https://example.com/small", SMALL),
    (7, "", None),
    (
        8,
        "https://example.com/ü b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n",
    ),
    (9, "https://example.com/long", corpus.generate_text(Random(1), 300_000)),
]


def pages(spark, rows: list[tuple]):
    return create_small_dataframe(
        spark, rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "odd name"


@pytest.fixture(scope="module")
def collection(spark, folder) -> WarcCollection:
    input_df = corpus.with_conflicting_columns(
        pages(spark, PAGES), "payload", "payload_digest"
    )
    return WarcCollection(spark, folder).write(
        input_df, CAPTURED_AT, archive_bytes=1500
    )


def test_round_trip_preserves_pages_and_payloads(collection):
    actual = collection.pages(collection.index()).collect()
    revisits = dict.fromkeys([1, 4, None], ("revisit", 30))
    assert Counter(
        (r.page_id, r.payload, r.record_type, r.refers_to) for r in actual
    ) == Counter(
        (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
        for page_id, _, html in PAGES
    )


def test_revisit_resolves_payload_from_unselected_response(collection):
    selected_df = collection.index().where(F.col("url").endswith("/a"))
    assert [row.payload for row in collection.records(selected_df).collect()] == [None]
    assert [row.payload for row in collection.pages(selected_df).collect()] == [
        LARGE.encode()
    ]


def test_archives_are_standard_warc_files(collection, folder):
    index_rows = collection.index().collect()
    assert Counter(row.url for row in index_rows) == Counter(url for _, url, _ in PAGES)
    archives = list((folder / "archives").iterdir())
    assert {path.name for path in archives} == {
        row.archive for row in index_rows
    } and len(archives) > 2
    headers = []
    for path in archives:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert raw_header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    type_counts = Counter(header["WARC-Type"] for header in headers)
    assert type_counts == {"warcinfo": len(archives), "response": 7, "revisit": 3}
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"] for header in headers if "WARC-Refers-To" in header
    } <= response_ids


def test_write_fails_if_collection_exists(spark, collection):
    with pytest.raises(FileExistsError):
        collection.write(pages(spark, PAGES), CAPTURED_AT)


def test_coalesces_nearby_byte_ranges():
    far_offset = 30 + warc.MAX_GAP_BYTES + 1
    ranges = [
        ("a", 0, 10),
        ("a", 20, 10),
        ("a", far_offset, 5),
        ("b", far_offset + 5, 5),
        ("b", far_offset + 10, 2**30),
    ]
    assert list(map(len, coalesce_ranges(ByteRange(*fields) for fields in ranges))) == [
        2,
        1,
        1,
        1,
    ]


def test_rejects_truncated_record():
    # Build a synthetic record and deliberately truncate it.
    record = build_page_record(
        Capture(1, "https://example.com", "00" * 20), b"page", "", None
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record[:-3])


@pytest.mark.usefixtures("tiny_slices")
def test_handles_skewed_payloads_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "is_small", lambda df: False)
    rows = [
        (n, f"https://example.com/{n}", LARGE if n % 2 else f"{LARGE}{n}")
        for n in range(200)
    ]
    skewed_collection = WarcCollection(spark, tmp_path).write(
        pages(spark, rows), CAPTURED_AT
    )
    actual = (
        skewed_collection.pages(skewed_collection.index())
        .select("page_id", "payload", "refers_to")
        .collect()
    )
    assert sorted(actual) == [
        (n, html.encode(), 199 if n % 2 and n < 199 else None) for n, _, html in rows
    ]


def test_handles_empty_input(spark, tmp_path):
    empty_collection = WarcCollection(spark, tmp_path).write(
        pages(spark, []), CAPTURED_AT
    )
    assert empty_collection.pages(empty_collection.index()).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    statement = sql.load_statements(queries.SQL_FOLDER)["warc_round_trip"]
    assert_matches_sql(queries.warc_round_trip(spark, data_dir), statement, data_dir)
