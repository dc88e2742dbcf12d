"""All pages and archives in these tests, including the corrupt archive, are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from epochlab.llm import queries, warc
from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.warc_records import gzip_record, read_records
from tests.llm.support import read_stored_rows, with_colliding_columns
from tests.support import rows_of, make_df


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(
    name: str, record_type: str, concurrent_to: str | None = None
) -> bytes:
    headers = {"WARC-Type": record_type, "warc-record-id": f"<urn:{name}>"}
    concurrent_header = (
        {"WARC-Concurrent-To": f"<urn:{concurrent_to}>"} if concurrent_to else {}
    )
    return gzip_record(headers | concurrent_header, name.encode())


def test_archived_pages_round_trips_every_page(spark, small_study):
    pages = sorted(
        (row["page_id"], row["html"].encode())
        for row in read_stored_rows(small_study, "pages")
    )
    canonical_ids = {payload: page_id for page_id, payload in pages}
    assert rows_of(queries.archived_pages(spark, small_study)) == Counter(
        (page_id, len(payload), digest(payload))
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in pages
    )


def test_round_trips_edge_case_pages_and_deduplicates_payloads(tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "<p>" * 1_000_000
    expected = [
        (1, "http://a/ü b\r\nWARC-Type: x", warc_like_html, "revisit", 9),
        (9, None, warc_like_html, "response", None),
        (None, "http://b", warc_like_html, "revisit", 9),
        (2, "", None, "revisit", 3),
        (3, "http://c", "", "response", None),
        (-4, "http://d", long_html, "response", None),
        (-4, "http://d", long_html, "revisit", -4),
    ]
    pages = with_colliding_columns(
        make_df(SCHEMAS["pages"], [row[:3] for row in expected])
    )
    archives = warc.write_archives(pages, str(tmp_path), archive_bytes=1000)
    captures = warc.assemble_captures(warc.read_archives(archives, str(tmp_path)))
    sizes = captures.selectExpr("size(requests)", "size(responses)", "size(metadata)")
    assert rows_of(sizes) == {(1, 1, 1): len(expected)} and archives.count() > 2
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    assert rows_of(warc.extract_pages(captures), *columns) == Counter(
        (
            page_id,
            record_type,
            refers_to,
            payload := (html or "").encode(),
            len(payload),
            digest(payload),
        )
        for page_id, _, html, record_type, refers_to in expected
    )
    stored_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert stored_bytes.count(warc_like_html.encode()) == 1 and len(
        stored_bytes
    ) < 1.1 * len(long_html)


def test_records_are_joined_across_files_in_either_direction(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ROW", 20)
    records_a = [
        make_warc_record("info", "warcinfo"),
        make_warc_record("q1", "request"),
        make_warc_record("m1", "metadata", "r1"),
    ]
    records_a += [
        make_warc_record("q2", "request", "r2"),
        make_warc_record("m3", "metadata", "lost"),
    ]
    records_b = [
        make_warc_record("r1", "response", "q1"),
        make_warc_record("r2", "revisit", "q2"),
        records_a[1],
    ]
    records_b += [
        make_warc_record("hot", "resource"),
        *(make_warc_record(f"n{n}", "metadata", "hot") for n in range(200)),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(records_b)))
    records = warc.read_archives(
        make_df("file string", [("a.warc.gz",), ("b.warc",)]), str(tmp_path)
    )
    rows = [
        (
            row.capture_id,
            [[record.payload.decode() for record in group] for group in row[2:]],
        )
        for row in warc.assemble_captures(records).collect()
    ]
    assert sorted(
        payloads for capture_id, payloads in rows if capture_id != "<urn:hot>"
    ) == [[[], [], ["m3"]], [["q1"], ["r1"], ["m1"]], [["q2"], ["r2"], []]]
    hot_key_row_sizes = [
        sum(map(len, payloads))
        for capture_id, payloads in rows
        if capture_id == "<urn:hot>"
    ]
    assert sum(hot_key_row_sizes) == 201 and max(hot_key_row_sizes) < 40


@pytest.mark.parametrize("records_per_row", [3, 1000])
def test_page_id_propagates_to_all_parts_of_capture(
    tmp_path, monkeypatch, records_per_row
):
    monkeypatch.setattr(warc, "RECORDS_PER_ROW", records_per_row)
    metadata_headers = {"WARC-Type": "metadata", "WARC-Concurrent-To": "<urn:q>"}
    metadata_headers["Content-Type"] = "application/warc-fields"
    revisit_headers = {"WARC-Type": "revisit"}
    raw_records = [
        make_warc_record("q", "request"),
        make_warc_record("m0", "metadata", "q"),
        make_warc_record("alone", "response"),
    ]
    for n in range(1, 21):
        raw_records += [
            make_warc_record(f"r{n}", "response", "q"),
            gzip_record(
                metadata_headers | {"WARC-Record-ID": f"<urn:m{n:02}>"},
                b"page-id: %d\n" % (8 - n),
            ),
            gzip_record(
                revisit_headers
                | {"WARC-Record-ID": f"<urn:v{n}>", "WARC-Refers-To": f"<urn:r{n}>"},
                b"",
            ),
        ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(raw_records))
    records = warc.read_archives(
        make_df("file string", [("a.warc.gz",)]), str(tmp_path)
    )
    pages = warc.extract_pages(warc.assemble_captures(records))
    assert rows_of(pages, "record_type", "page_id", "refers_to") == {
        ("response", 7, None): 20,
        ("response", None, None): 1,
        ("revisit", None, 7): 20,
    }


def test_corrupt_archive_raises_value_error():
    valid_record = gzip.decompress(make_warc_record("payload", "resource"))
    for corrupt_record in (valid_record[:-7], b"<html>" + valid_record):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record), payloads=True))


def test_empty_input_returns_empty_result(spark, tmp_path):
    make_df(SCHEMAS["pages"], []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
