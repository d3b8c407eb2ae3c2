"""Write pages to WARC archives with deduplicated payloads."""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from pagetrail.llm.files import write_parts
from pagetrail.llm.warc_records import payload_digest, serialise_record
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.sources.scratch import materialise

PAGE_ID_FIELD = "Page-ID"
# The profile that the WARC standard defines for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_ROWS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compressed: bool = False,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, one file per partition.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as
    a response and the rest as revisits that refer to it. Returns the number of ``records`` in each ``part``.

    Null html becomes an empty payload. A null URL is written as ``about:blank``, and characters not allowed in a
    URI are percent-encoded. Null ids sort lowest, and rows that tie for the largest id are all responses.
    Duplicate rows produce duplicate records, other columns are ignored, and an empty input writes no files.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.withColumn("content", sha2("payload", 256))
    metadata = materialise(
        hashed.selectExpr(
            "content", "struct(page_id, url) AS page", "length(payload) AS bytes"
        )
    )
    by_content = metadata.filter(col("bytes") >= min_revisit_bytes).groupBy("content")
    originals = by_content.agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    revisit_targets = materialise(originals.filter("pages > 1").drop("pages"))
    records = join_lookup(
        hashed, revisit_targets, "content", "left", hot=HotKeys(metadata, "content")
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(_write_records, date=date, compressed=compressed)
    return write_parts(
        records,
        folder,
        ".warc.gz" if compressed else ".warc",
        write_partition,
        "records bigint",
    )


def _write_records(
    batches: Iterator[pa.RecordBatch], stream: BinaryIO, date: str, compressed: bool
) -> Iterator[pa.RecordBatch]:
    record_count = 0
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            for page in batch[start : start + _ROWS_PER_BATCH].to_pylist():
                stream.write(serialise_record(*_build_record(page, date), compressed))
        record_count += len(batch)
    yield pa.record_batch({"records": [record_count]})


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build the headers and content block of a page's response or revisit record."""
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None or original["page_id"] == page["page_id"]:
        return headers, http_header.encode() + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["content"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_header.encode()


def _record_id(page: dict, content_hash: str, date: str) -> str:
    """Return a deterministic record id, so any task writing a revisit can derive the original's id."""
    name = f"{_target_uri(page)} {page['page_id']} {content_hash} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)
