import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import create_df, generate_text
from tonegauge.llm.warc import (
    PAGE_HEADERS,
    archive_pages,
    read_page_inventory,
    read_warc,
    register_warc,
)
from tonegauge.llm.warc_records import encode_record

COLUMNS = "page_id long, url string, html string"
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (7, "http://example.org/a", "<p>é😀</p>"),
    (-3, "http://example.org/b\r\nWARC-Type: request", "<p>é😀</p>"),
    (9, None, "<p>é😀</p>"),
    (4, "http://example.org/c", None),
    (5, "", ""),
    (6, "http://example.org/d", FAKE_WARC_RECORD),
    (8, "http://example.org/e", generate_text(1, 300_000)),
]
HTTP_RECORD_HEADERS = {
    "WARC-Target-URI": "http://a/",
    "Content-Type": "application/http",
}
RECORDS = [
    ({"WARC-Type": "warcinfo"}, b"software: none"),
    ({"warc-type": "request", **HTTP_RECORD_HEADERS}, b"GET / HTTP/1.1\r\n\r\n"),
    ({"WARC-Type": "response", **HTTP_RECORD_HEADERS}, b"HTTP/1.0 404 No\n\n\xff"),
    ({"WARC-Type": "resource", "WARC-Target-URI": "ftp://b/x"}, b"x" * 100_000),
]
UNCOMPRESSED_WARC = b"".join(
    encode_record(*record, compress=False) for record in RECORDS
)
WARC_FILES = {
    "plain.warc": UNCOMPRESSED_WARC,
    "whole.warc.gz": gzip.compress(UNCOMPRESSED_WARC),
    "members.warc.gz": b"".join(
        gzip.compress(encode_record(*record, compress=False)) for record in RECORDS
    ),
    "sized.warc.gz": b"".join(
        encode_record(*record, compress=True) for record in RECORDS
    ),
}


def get_payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, either_plan):
    archive_dir = str(tmp_path / "with space%20")
    archive_pages(
        create_df(spark, PAGES, COLUMNS).withColumn("payload", lit(1)), archive_dir
    )
    revisits = {7: -3, 9: -3, 5: 4}
    assert sorted(
        read_page_inventory(spark, archive_dir).drop("url").collect()
    ) == sorted(
        (
            page_id,
            *get_payload_size_and_digest(html),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
            True,
        )
        for page_id, _, html in PAGES
    )
    stored_rows = read_warc(spark, archive_dir, header_columns=PAGE_HEADERS).collect()
    assert {int(row.page_id): row.payload.decode() for row in stored_rows} == {
        page_id: "" if page_id in revisits else html or "" for page_id, _, html in PAGES
    }


def test_small_payloads_tied_ids_and_null_ids_are_stored_as_responses(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    archive_pages(create_df(spark, rows, COLUMNS), str(tmp_path), min_revisit_bytes=3)
    inventory = read_page_inventory(spark, str(tmp_path)).collect()
    assert len(inventory) == len(rows)
    assert [
        (row.page_id, row.refers_to)
        for row in inventory
        if row.record_type == "revisit"
    ] == [(4, 3)]


def test_empty_input_produces_empty_inventory(spark, tmp_path):
    archive_pages(create_df(spark, [], COLUMNS), str(tmp_path / "new"))
    assert read_page_inventory(spark, str(tmp_path / "new")).count() == 0


def test_reads_all_compression_layouts_and_skips_hidden_files(spark, tmp_path):
    for name, content in {
        **WARC_FILES,
        ".unfinished.warc": UNCOMPRESSED_WARC,
        "notes.txt": b"text",
        "empty.warc": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("warcinfo", None, b"software: none"),
        ("request", None, b""),
        ("response", 404, b"\xff"),
    ]
    records_df = read_warc(spark, str(tmp_path), "content_length < 99").select(
        "record_type", "http_status", "payload"
    )
    assert list(map(tuple, records_df.collect())) == expected * len(WARC_FILES)
    assert gzip.decompress(WARC_FILES["sized.warc.gz"]) == UNCOMPRESSED_WARC


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (
            "record_type IN ('request', 'resource') AND target_uri LIKE 'ftp%'",
            ["resource"],
        ),
        (
            "target_uri NOT IN ('ftp://b/x', 'other') AND record_type LIKE '%se'",
            ["response"],
        ),
        ("NOT target_uri <=> 'http://a/'", ["warcinfo", "resource"]),
        (
            "record_type > 'r' AND (http_status = 404 OR target_uri IS NULL)",
            ["warcinfo", "response"],
        ),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(spark, tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    assert [
        row.record_type
        for row in read_warc(spark, str(tmp_path / "a.warc"), condition).collect()
    ] == expected


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    records_df = read_warc(spark, str(tmp_path))
    requests_df = records_df.where("record_type = 'request'")
    resources_df = records_df.where("record_type = 'resource'")
    assert [row.record_type for row in requests_df.union(resources_df).collect()] == [
        "request",
        "resource",
    ]
    assert records_df.count() == len(RECORDS)


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt the first record's payload so that decompressing it fails.
    corrupt_record = bytearray(
        encode_record(
            {"WARC-Type": "resource"}, generate_text(1, 20_000).encode(), compress=True
        )
    )
    corrupt_record[-5000:-4000] = b"\xff" * 1000
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + WARC_FILES["sized.warc.gz"])
    assert (
        read_warc(spark, str(tmp_path), "record_type = 'response'").first().payload
        == b"\xff"
    )
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 1 + len(RECORDS)
    with pytest.raises(PythonException, match="Damaged archive"):
        read_warc(spark, str(tmp_path)).collect()


def test_large_file_is_split_at_record_boundaries(spark, tmp_path, set_conf):
    register_warc(spark)
    payloads = sorted(
        f"{generate_text(i, 50)}{FAKE_WARC_RECORD}".encode() for i in range(200)
    )
    df = create_df(spark, zip(payloads), "payload binary").coalesce(1)
    df.write.save(str(tmp_path), "warc", "append", split_bytes=500)
    set_conf("spark.sql.files.maxPartitionBytes", "10000")
    records = (
        read_warc(spark, str(tmp_path))
        .select("file", "payload", spark_partition_id().alias("task"))
        .collect()
    )
    assert (
        len({row.file for row in records}) == 1
        and len({row.task for row in records}) > 4
    )
    assert sorted(row.payload for row in records) == payloads


def test_decodes_text_and_preserves_raw_payload(spark, tmp_path):
    body = gzip.compress("<p>Grüße</p>".encode("latin-1"))
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\n\r\n"
    records = [
        ({"WARC-Type": "response", **HTTP_RECORD_HEADERS}, headers + body),
        ({"Content-Type": "image/png"}, b"\x89PNG"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(encode_record(*record, compress=True) for record in records)
    )
    payload_and_text_df = read_warc(spark, str(tmp_path), texts=True).select(
        "payload", "text"
    )
    assert list(map(tuple, payload_and_text_df.collect())) == [
        (body, "<p>Grüße</p>"),
        (b"\x89PNG", None),
    ]
    text_only_df = read_warc(
        spark, str(tmp_path), "record_type = 'response'", payloads=False, texts=True
    )
    assert (
        "payload" not in text_only_df.columns
        and text_only_df.first().text == "<p>Grüße</p>"
    )


@pytest.mark.parametrize("payloads", [True, False])
def test_reports_corruption_and_returns_preceding_records(spark, tmp_path, payloads):
    # These archives are deliberately truncated or given an oversized Content-Length.
    corrupt_files = {name: content[:-20] for name, content in WARC_FILES.items()}
    for n_digits in (12, 30):
        corrupt_files[f"{n_digits}.warc"] = (
            UNCOMPRESSED_WARC
            + b"WARC/1.1\r\nContent-Length: "
            + b"9" * n_digits
            + b"\r\n\r\n"
        )
    for name, content in {**corrupt_files, "sound.warc": UNCOMPRESSED_WARC}.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(
        spark, str(tmp_path), payloads=payloads, report_damage=True
    ).collect()
    assert sorted(row.file.rpartition("/")[2] for row in rows if row.damage) == sorted(
        corrupt_files
    )
    responses_df = read_warc(
        spark,
        str(tmp_path),
        "record_type = 'response'",
        payloads=payloads,
        report_damage=True,
    )
    assert [row.damage for row in responses_df.collect()] == [None] * (
        len(corrupt_files) + 1
    )
