"""Tests for writing and reading WARC archives. The forged and corrupt records are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from pagetrail.llm.queries import warc_round_trip
from pagetrail.llm.tables import SCHEMAS
from pagetrail.llm.warc_reader import read_warc
from pagetrail.llm.warc_records import serialise_record
from pagetrail.llm.warc_writer import write_warc
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import assert_rows, frame

FORGED_RECORD = serialise_record(
    {"WARC-Type": "forged"}, b"not a record of this file", compressed=False
)


def build_warc_records(payloads: list[bytes], compressed: bool) -> list[bytes]:
    records = [
        serialise_record({"WARC-Type": "resource"}, payload, compressed=False)
        for payload in payloads
    ]
    # At compression level 0, gzip members embedded in a payload appear verbatim in the outer member.
    return (
        [gzip.compress(record, compresslevel=0) for record in records]
        if compressed
        else records
    )


@pytest.mark.parametrize("split_bytes", [61, 1000, 2**20])
def test_reads_only_records_reachable_from_file_start(spark, tmp_path, split_bytes):
    boundary_aligned_record = FORGED_RECORD.removesuffix(b"\r\n\r\n")
    payloads = [
        b"",
        FORGED_RECORD * 12,
        boundary_aligned_record,
        gzip.compress(FORGED_RECORD) * 3,
        b"WARC/1.0\r\n" * 9,
        b"last",
    ]
    expected = []
    for name in ("a.warc", "b c.warc.gz"):
        records = build_warc_records(payloads, name.endswith(".gz"))
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (sum(map(len, records[:index])), "resource", payload)
            for index, payload in enumerate(payloads)
        ]
    (tmp_path / "empty.warc").touch()
    assert_rows(
        read_warc(spark, str(tmp_path), split_bytes).select(
            "offset", "record_type", "payload"
        ),
        expected,
    )


def test_truncated_record_raises_unless_skip_damage_is_set(spark, tmp_path):
    records = build_warc_records(
        [b"first", b"second", FORGED_RECORD * 3], compressed=False
    )
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-9])
    with pytest.raises(
        PythonException, match=f"at byte {len(records[0] + records[1])}"
    ):
        read_warc(spark, str(tmp_path), 200).collect()
    assert_rows(
        read_warc(spark, str(tmp_path), 200, skip_damage=True).select("payload"),
        [(b"first",), (b"second",)],
    )


def test_round_trip_resolves_revisit_records(spark, tmp_path, either_join):
    htmls = ["copy"] * 30 + [
        None,
        "",
        "é😀",
        FORGED_RECORD.decode(),
        "\r\n\r\nlong" * 200_000,
    ]
    pages = [
        (page_id, f"https://example.org/{page_id} é\r\nX: y", html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [pages[3], pages[29], (None, None, "copy"), (-5, "", "alone")]
    create_df_with_conflicting_columns(spark, pages, SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(warc_round_trip(spark, str(tmp_path)), expected)


def test_small_payloads_are_not_deduplicated_and_output_is_valid_gzip(spark, tmp_path):
    pages_df = create_df_with_conflicting_columns(
        spark,
        [(1, "u", "a"), (2, "u", "a"), (3, "u", "abc"), (4, "u", "abc")],
        SCHEMAS["pages"],
    )
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes=3, compressed=True)
    actual_df = read_warc(spark, f"{tmp_path}/out").selectExpr(
        "int(headers['page-id'])", "record_type", "payload"
    )
    assert_rows(
        actual_df,
        [
            (1, "response", b"a"),
            (2, "response", b"a"),
            (3, "revisit", b""),
            (4, "response", b"abc"),
        ],
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in tmp_path.glob("out/*.gz")
        )
        == 4
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


def test_empty_input_round_trip(spark, tmp_path):
    write_warc(frame(spark, [], SCHEMAS["pages"]), f"{tmp_path}/out")
    assert_rows(read_warc(spark, f"{tmp_path}/out"), [])
