import gzip
import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termspace.llm import queries, queries_sql
from termspace.llm.warc import read_warc, resolve_revisits, write_warc
from termspace.llm.warc_format import (
    RECORD_START,
    chunked,
    format_record,
    frame_records,
    extract_http_payload,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, create_df

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
RECORD_HEADER_PATTERN = re.compile(
    rb"WARC/1\.1\r\nWARC-Type: (\w+)\r\n(?:.+\r\n)*?Content-Length: (\d+)\r\n\r\n"
)
# Synthetic page with a WARC record embedded in its body.
PAGE_WITH_WARC_MARKERS = "<pre>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.WARC/1.0\r\n0\r\n\r\n"
PAGES = [
    *EDGE_CASE_TEXTS * 2,
    PAGE_WITH_WARC_MARKERS,
    PAGE_WITH_WARC_MARKERS * 300,
    *["é" * 500, "a" * 999] * 2,
    *[prose(1, 4000)] * 20,
    prose(2, 200_000),
]


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        extract_http_payload(CHUNKED_HTTP_HEADER + chunked(payload, chunk_size))
        == payload
    )


@given(
    st.lists(
        st.lists(st.sampled_from([RECORD_START, b"\r\n", b"1", b"\xff"])).map(b"".join),
        max_size=5,
    )
)
def test_records_are_framed_by_length_regardless_of_content(blocks):
    archive = b"".join(format_record({"Note": "WARC/1.1"}, block) for block in blocks)
    assert [block for _, block in frame_records(archive.split(RECORD_START))] == blocks


@pytest.mark.parametrize(
    "body, payload",
    [
        (b"A;name=value\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n", b"0123456789"),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"xyz\r\n", None),
    ],
)
def test_chunk_extensions_and_malformed_framing(body, payload):
    assert extract_http_payload(CHUNKED_HTTP_HEADER + body) == payload
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_pages_round_trip_through_valid_warc_files(spark, any_room, tmp_path):
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(PAGES)
    ]
    rows += [
        rows[-1],
        rows[-3],
        (None, None, PAGES[-2]),
        (-1, "http://example.com/é x\r\nPage-ID: 7", "short"),
    ]
    pages = with_conflicting_columns(
        create_df(spark, rows, queries.SCHEMAS["pages"])
    ).repartition(3)
    write_warc(pages, str(tmp_path / "out"))

    records = resolve_revisits(read_warc(spark, str(tmp_path / "out"))).collect()
    actual = [
        (row.page_id, bytes((row.original or row).payload).decode()) for row in records
    ]
    assert sorted(actual, key=repr) == sorted(
        ((page_id, html or "") for page_id, _, html in rows), key=repr
    )
    assert {row.problem for row in records} == {None}
    assert {"about:blank", "http://example.com/%C3%A9%20x%0D%0APage-ID:%207"} < {
        row.url for row in records
    }
    for row in records:
        assert (
            row.declared_digest
            == f"sha1:{hashlib.sha1((row.original or row).payload).hexdigest()}"
        )

    record_types = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        offset = 0
        while offset < len(data):
            header = RECORD_HEADER_PATTERN.match(data, offset)
            record_types.append(header[1])
            offset = header.end() + int(header[2]) + 4
            assert int(header[2]) <= 8192 and data[offset - 4 : offset] == b"\r\n\r\n"
    assert record_types.count(b"continuation") > 300
    assert record_types.count(b"response") + record_types.count(b"revisit") == len(rows)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    message = CHUNKED_HTTP_HEADER + chunked(b"\xff\x00 not text " * 20, 50)

    def make_segments(record_id, block=message, total_length=len(message)):
        response_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http",
        }
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        segments = [
            (response_headers, block[:70]),
            (continuation_headers, block[70:99]),
            (
                continuation_headers | {"WARC-Segment-Total-Length": total_length},
                block[99:],
            ),
        ]
        return [
            format_record(headers | {"WARC-Segment-Number": n}, data)
            for n, (headers, data) in enumerate(segments, 1)
        ]

    # Build deliberately corrupted archives.
    records = [
        *make_segments("whole")[::-1],
        make_segments("whole")[1],
        *make_segments("gap")[::2],
        *make_segments("no end")[:2],
        *make_segments("no start")[1:],
        *make_segments("long", total_length=5),
        *make_segments("twice"),
        make_segments("twice", message[::-1])[1],
        *make_segments("framing", message.replace(b"32\r\n", b"31\r\n")),
        format_record({"WARC-Type": "resource", "WARC-Record-ID": "plain"}, b"as is"),
        format_record(
            {"WARC-Type": "resource", "WARC-Record-ID": "cut"}, b"0123456789"
        )[:-8],
    ]
    for file_idx in range(3):
        (tmp_path / f"{file_idx}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records[file_idx::3]))
        )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "problem", "payload")
    ) == [
        ("cut", "truncated", None),
        ("framing", "broken chunks", None),
        ("gap", "missing segment", None),
        ("long", "wrong total length", None),
        ("no end", "missing segment", None),
        ("no start", "missing segment", None),
        ("plain", None, b"as is"),
        ("twice", "conflicting segments", None),
        ("whole", None, b"\xff\x00 not text " * 20),
    ]


def test_warc_round_trip_query_matches_sql(spark, folders, tmp_path):
    for folder in folders["sample"], write_tables(
        tmp_path, pages=[(page_id, None, html) for page_id, html in enumerate(PAGES)]
    ):
        assert_same_rows(
            queries.warc_round_trip(spark, folder),
            run_sql(folder, queries_sql.WARC_ROUND_TRIP),
        )


def test_resolve_revisits_preserves_other_columns(spark):
    rows = [
        ("a", "response", None, b"page"),
        ("b", "revisit", "a", None),
        ("c", "revisit", "gone", None),
        (None,) * 4,
    ]
    schema = "record_id string, record_type string, refers_to string, body binary"
    records = with_conflicting_columns(create_df(spark, rows, schema))
    resolved = resolve_revisits(records, ["body"])
    expected_originals = [None, (b"page",), None, None]
    assert resolved.columns == [*records.columns, "original"]
    assert collect_sorted_rows(resolved) == [
        (*row, *CONFLICTING_COLUMNS, original)
        for row, original in zip(rows, expected_originals)
    ]
