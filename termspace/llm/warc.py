"""Read and write WARC archives, with support for revisit records, segmented records and chunked HTTP bodies.

All I/O goes through Spark's text data source, so any file system that Spark supports works. Readers stream their
input and hold only a few records in memory at a time, regardless of file size.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnull,
    length,
    lit,
    lower,
    sequence,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_to_timestamp,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termspace.llm.buffers import utf8
from termspace.llm.warc_format import (
    RECORD_START,
    chunked,
    format_record,
    frame_records,
    extract_http_payload,
)
from termspace.runtime.lookup import Lookup
from termspace.runtime.skew import salted_join
from termspace.runtime.workspace import ROW_KEY, with_row_key
from termspace.sources.filesystem import Location, replacing

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024
# Maps each output column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}
_RAW_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _FIELDS | _SEGMENT_FIELDS),
        ("block", pa.binary()),
    ]
)


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a revisit record for a duplicate page, otherwise a response record and any continuation records."""
    record_id = UUID(bytes=page["key"][:16], version=5)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    fields = common_fields | {
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Payload-Digest": f"sha1:{page['sha1']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"] not in (None, page["key"]):
        original_id = UUID(bytes=page["original"][:16], version=5)
        revisit = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id.urn}>",
        }
        yield format_record(revisit | fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + chunked(page["payload"], chunk_bytes)
    response = {
        "WARC-Type": "response",
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None,
    }
    yield format_record(response | fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(record_id, str(segment_number)).urn}>",
            "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(
            continuation | common_fields, block[start : start + segment_bytes]
        )


def _compress_as_line(records: Iterable[bytes]) -> bytes:
    """Compress each record as a gzip member and drop the final NUL, which the writer restores as its line separator.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero in the last member,
    an empty member is appended so that the dropped byte is always NUL.
    """
    members = b"".join(zlib.compress(record, 1, _GZIP_WBITS) for record in records)
    return (members + zlib.compress(b"", 1, _GZIP_WBITS) if members[-1] else members)[
        :-1
    ]


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 8192,
    chunk_bytes: int = 4096,
    date: datetime | None = None,
) -> None:
    """Write ``page_id, url, html`` rows to a directory of ``.warc.gz`` files, overwriting any existing output.

    The payload is the UTF-8 encoded HTML (empty for null), split into HTTP chunks of ``chunk_bytes``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the response record
    and the others get revisit records. Responses larger than ``segment_bytes`` are split into continuation records.

    Record ids are derived from the row, so duplicate rows produce identical records. URLs are percent-encoded where
    required, and a null URL becomes ``about:blank``. Other columns are ignored, and an empty input produces archives
    with no records.
    """
    spark = pages.sparkSession
    payload = utf8(col("html"))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    rows = rows.withColumn(
        "key", unhex(sha2(to_json(struct("page_id", "url", "content")), 256))
    )
    page_ref = struct("page_id", "key")
    candidates = rows.where(length("payload") >= min_revisit_bytes).select(
        "content", page_ref.alias("holder")
    )
    groups = candidates.groupBy("content").agg(
        F.max("holder").key.alias("original"), count("*").alias("n_pages")
    )
    originals = Lookup(groups.where(col("n_pages") > 1).drop("n_pages"), "content")
    joined = (
        originals.join(rows, "left", reread=True)
        .withColumn("sha1", sha1("payload"))
        .drop("content")
    )

    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    build_records = partial(
        _build_page_records,
        date=timestamp,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )

    def to_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                _compress_as_line(build_records(page)) for page in batch.to_pylist()
            ]
            yield pa.record_batch([pa.array(lines, pa.binary())], ["line"])

    with replacing(spark, path) as folder:
        joined.mapInArrow(to_lines, "line binary").select(
            col("line").cast("string")
        ).write.text(folder, lineSep="\0")
        for name in Location(spark, folder).names():
            if name.startswith("part-"):
                archive = Location(
                    spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz"
                )
                Location(spark, f"{folder}/{name}").move_to(archive)


def _parse_raw_records(fragments: DataFrame, segments: bool) -> DataFrame:
    """Parse the physical records, keeping only segments if ``segments`` is true and only unsegmented ones otherwise."""
    field_names = list((_FIELDS | _SEGMENT_FIELDS).values())

    def to_batch(rows: list[list]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        rows, n_bytes = [], 0
        for _, file_pairs in groupby(pairs, itemgetter(0)):
            for fields, block in frame_records(map(itemgetter(1), file_pairs)):
                if (_SEGMENT_FIELDS["number"] in fields) == segments:
                    rows.append([*map(fields.get, field_names), block])
                    n_bytes += _ROW_BYTES + len(block or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, n_bytes = [], 0
        if rows:
            yield to_batch(rows)

    return fragments.mapInArrow(parse_partition, from_arrow_schema(_RAW_RECORD_SCHEMA))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate and validate the segments of each record, which may be spread across files in any order."""
    segment_number = col("number").try_cast("int")
    parts = col("parts")
    grouped = segments.groupBy(coalesce("origin", "record_id").alias("origin")).agg(
        sort_array(collect_set(struct(segment_number.alias("number"), "block"))).alias(
            "parts"
        ),
        F.max(when(segment_number == 1, struct(*_FIELDS))).alias("head"),
        count_if(segment_number == 1).alias("n_heads"),
        F.max(col("total").try_cast("bigint")).alias("total"),
    )
    block = array_join(parts.block.cast("array<string>"), "").cast("binary")
    problem = (
        when(exists(parts, lambda part: part.block.isNull()), "truncated")
        .when(size(array_distinct(parts.number)) < size(parts), "conflicting segments")
        .when(
            col("total").isNull() | (parts.number != sequence(lit(1), size(parts))),
            "missing segment",
        )
        .when(length("block") != col("total"), "wrong total length")
    )
    validated = grouped.withColumn("block", block).withColumn("problem", problem)
    exploded = validated.withColumn(
        "copy", explode(sequence(lit(1), greatest("n_heads", lit(1))))
    )
    return exploded.select("head.*", "origin", "block", "problem").withColumn(
        "record_id", col("origin")
    )


def _decode_payload(block: Column) -> Column:
    def decode(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if data is None else extract_http_payload(data)
                for data in blocks.to_pylist()
            ],
            pa.binary(),
        )

    return arrow_udf(decode, "binary")(block)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc.gz`` files into one row per logical record, reassembling segments and decoding chunked bodies.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``, ``declared_digest``,
    ``refers_to``, ``page_id``, ``payload`` and ``problem``. The payload is null for revisits (see ``resolve_revisits``)
    and for corrupt records, where ``problem`` gives the reason: truncated, missing segment, conflicting segments,
    wrong total length or broken chunks. Records are not deduplicated, so one stored twice yields two rows.

    The files are scanned twice so that only segmented records need a shuffle.
    """
    lines = spark.read.text(path, lineSep=RECORD_START.decode())
    fragments = lines.select("_metadata.file_path", col("value").cast("binary"))
    unsegmented = _parse_raw_records(fragments, segments=False).withColumn(
        "problem", when(isnull("block"), "truncated")
    )
    columns = [*_FIELDS, "block", "problem"]
    records = unsegmented.select(columns).union(
        _reassemble_segments(_parse_raw_records(fragments, segments=True)).select(
            columns
        )
    )

    has_payload = isnull("problem") & ~col("record_type").eqNullSafe("revisit")
    is_http = lower("content_type").startswith("application/http")
    payload = when(
        has_payload,
        when(is_http, _decode_payload(col("block"))).otherwise(col("block")),
    )
    problem = when(has_payload & isnull("payload"), "broken chunks").otherwise(
        col("problem")
    )
    parsed_cols = {
        "date": try_to_timestamp("date"),
        "page_id": col("page_id").try_cast("bigint"),
        "payload": payload,
    }
    return records.withColumns(parsed_cols).select(
        *_FIELDS, "payload", problem.alias("problem")
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct column with the given ``columns`` of the record that each revisit refers to.

    It is null for non-revisit records and when the referenced record is not in ``records``. Each input row produces
    exactly one output row with its other columns unchanged, so an empty input yields no rows.
    """
    row = col("row")
    keyed = with_row_key(records.select(struct("*").alias("row")))
    is_revisit = row["record_type"].eqNullSafe("revisit")
    revisits = keyed.where(is_revisit).withColumn("target", row["refers_to"])
    non_revisits = keyed.where(~is_revisit)
    fields = struct(*(row[name].alias(name) for name in columns))
    originals = non_revisits.select(
        row["record_id"].alias("target"), fields.alias("original")
    ).dropDuplicates(["target"])
    resolved = salted_join(revisits, originals, ["target"], [ROW_KEY], "left")
    enriched_row = row.withField("original", col("original")).alias("row")
    return (
        non_revisits.unionByName(resolved, allowMissingColumns=True)
        .select(enriched_row)
        .select("row.*")
    )
