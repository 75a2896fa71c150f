"""Round-trip and integrity tests for the web archive."""

import base64
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_sorted_rows
from wardline.llm import queries
from wardline.llm.warc_files import read_warc_files, write_warc_files
from wardline.llm.web_archive import (
    archive_pages,
    archive_records,
    read_archive,
    warc_field,
)

HTML_WITH_WARC_HEADER = "<p>é😀</p>\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:wardline:page:1>\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (10, "http://a.example/", HTML_WITH_WARC_HEADER),
    (9, "http://b.example/a b\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADER),
    (-4, None, None),
    (3, "http://c.example/", ""),
    (None, "http://d.example/", HTML_WITH_WARC_HEADER),
    *[(7, "http://e.example/", generate_text(0, 300_000))] * 2,
]


def create_pages_df(spark, rows=PAGES):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def test_archived_pages_returns_metadata_and_deduplicates_payloads(spark, tmp_path):
    create_pages_df(spark).write.parquet(str(tmp_path / "pages.parquet"))
    refers_to = {10: 9, None: 9, 3: -4}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in PAGES
        )
    ]
    assert_rows(
        queries.archived_pages(spark, str(tmp_path), str(tmp_path / "archive")).drop(
            "record_bytes"
        ),
        expected,
    )
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 3


def test_payloads_below_min_revisit_bytes_remain_responses(spark, tmp_path):
    archive_pages(create_pages_df(spark, PAGES[:4]), str(tmp_path), min_revisit_bytes=1)
    assert collect_sorted_rows(
        read_archive(spark, str(tmp_path)).select(warc_field("head", "warc-type"))
    ) == [
        *[("response",)] * 3,
        ("revisit",),
    ]


def test_warc_round_trip_preserves_record_bytes(spark, tmp_path):
    source_dir, warc_dir, target_dir = (
        str(tmp_path / name) for name in ("first", "files", "second")
    )
    archive_pages(create_pages_df(spark), source_dir)
    binary_record = (
        b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length: 256\r\n\r\n"
        + bytes(range(256))
        + b"\r\n\r\n"
    )
    records_df = (
        read_archive(spark, source_dir)
        .select("record")
        .union(create_df(spark, "record binary", [(binary_record,)]))
    )
    write_warc_files(records_df, warc_dir, records_per_file=2)
    archive_records(read_warc_files(spark, warc_dir), target_dir)

    edge_cases = [
        (None,),
        (b"",),
        (b"\r\n\r\n",),
        (b"no record \xff",),
        (binary_record,),
    ]
    archive_records(
        with_conflicting_columns(create_df(spark, "record binary", edge_cases)),
        target_dir,
    )
    assert_rows(
        read_archive(spark, target_dir).select("record"),
        [*collect_sorted_rows(records_df), (b"",), *edge_cases[1:]],
    )
    payloads = pq.read_table(f"{target_dir}/payloads")["payload"].to_pylist()
    assert sorted(payloads) == sorted(
        [
            b"",
            HTML_WITH_WARC_HEADER.encode(),
            PAGES[-1][2].encode(),
            bytes(range(256)),
            b"no record \xff",
        ]
    )


def test_corrupt_payload_raises(spark, tmp_path):
    archive_pages(create_pages_df(spark, PAGES[:1]), str(tmp_path / "good"))
    for name in ("headers", "payloads"):
        table = pq.read_table(tmp_path / "good" / name)
        # Overwrite the payload to simulate corruption.
        table = (
            table.set_column(1, "payload", pa.array([b"forged"]))
            if name == "payloads"
            else table
        )
        pq.write_to_dataset(table, tmp_path / "bad" / name)
    with pytest.raises(Exception, match="Missing or damaged payload"):
        read_archive(spark, str(tmp_path / "bad")).collect()


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(Exception, match="Not a whole WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
