import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType, StringType, StructType

from tagtide.llm import queries
from tagtide.llm.warc import read_warc, register
from tagtide.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    gzip_member,
    read_records,
)
from tagtide.llm.warc_source import WarcReader
from tests.building import frame
from tests.comparing import assert_rows, rows_of

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RANDOM_PAYLOAD = random.Random(1).randbytes(50_000)


def record(
    record_type: str, uri: str | None, payload: bytes, status: int | None = None
) -> bytes:
    http_head = (
        f"HTTP/1.1 {status} Any\r\nServer: none\r\n\r\n".encode() if status else b""
    )
    content_type = "application/http; msgtype=response" if status else "text/plain"
    return encode_record(
        {
            "WARC-Type": record_type,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        },
        http_head + payload,
    )


RECORDS = [
    ("warcinfo", None, b"about", None),
    ("response", "https://a.example/", RANDOM_PAYLOAD, 200),
    ("request", "https://a.example/", b"", None),
    ("response", "http://b.example/é", b"\r\n\r\nWARC/1.1\r\n", 404),
]
LAYOUTS = {
    "plain": b"".join,
    "one member": lambda records: gzip.compress(b"".join(records)),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "members with lengths": lambda records: b"".join(map(gzip_member, records)),
}


def scan(path: Path, *filters: api.Filter, skip_damaged: bool = False) -> list[tuple]:
    schema = StructType().add("record_type", StringType()).add("payload", BinaryType())
    reader = WarcReader(str(path), schema, 1 << 20, skip_damaged)
    assert not list(reader.pushFilters(list(filters)))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_filters_and_detects_truncation_in_every_layout(tmp_path, layout):
    content = LAYOUTS[layout]([record(*fields) for fields in RECORDS])
    (tmp_path / "a.warc").write_bytes(content)
    assert scan(tmp_path) == [
        (record_type, payload) for record_type, _, payload, _ in RECORDS
    ]
    assert scan(tmp_path, api.EqualTo(("record_type",), "request")) == [
        ("request", b"")
    ]
    assert scan(tmp_path, api.GreaterThan(("http_status",), 299)) == [
        ("response", RECORDS[3][2])
    ]

    (tmp_path / "a.warc").write_bytes(content[:20_000])
    for filters in [], [api.EqualTo(("record_type",), "warcinfo")]:
        with pytest.raises(CorruptArchiveError, match=r"a\.warc"):
            scan(tmp_path, *filters)
    assert scan(tmp_path, skip_damaged=True) == [("warcinfo", b"about")]


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    content = bytearray(
        LAYOUTS["members with lengths"]([record(*fields) for fields in RECORDS])
    )
    # Simulate corruption in the middle of the large payload.
    content[30_000:30_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(content)
    assert len(scan(tmp_path, api.Not(api.EqualTo(("record_type",), "response")))) == 2
    with pytest.raises(CorruptArchiveError):
        scan(tmp_path)


def test_parses_case_insensitive_header_names_and_folded_values():
    content = b"WARC/1.0\r\nwarc-type:  metadata\r\nNote: one\r\n\ttwo\r\nCONTENT-LENGTH: 0\r\n\r\n\r\n\r\n"
    (parsed_record,) = read_records(io.BufferedReader(io.BytesIO(content)))
    assert parsed_record.headers == {
        "warc-type": "metadata",
        "note": "one two",
        "content-length": "0",
    }


def test_small_files_share_a_partition(tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc": 60,
        "c.warc.gz": 30,
        "d.warc": 20,
        "e.warc.gz.draft": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), StructType(), 100, False).partitions()
    assert [
        [Path(path).name[0] for path in partition.value] for partition in partitions
    ] == [["a"], ["b", "c"], ["d"]]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(b"".join(record(*fields) for fields in RECORDS))
    reference_df = frame(
        spark,
        "record_type STRING, target_uri STRING, payload BINARY, http_status INT",
        RECORDS,
    )
    for condition in (
        "NOT target_uri LIKE 'https%'",
        "NOT http_status <=> 200 AND length(payload) > 0",
    ):
        records = read_warc(spark, str(tmp_path), reference_df.columns, condition)
        assert rows_of(records) == rows_of(reference_df.where(condition))
    records.explain()
    (residual_filter,) = (
        line for line in capsys.readouterr().out.splitlines() if " Filter " in line
    )
    assert "payload" in residual_filter and "http_status" not in residual_filter

    union_df = records.where("record_type IN ('request', 'warcinfo')").union(
        records.where("http_status = 404")
    )
    assert_rows(union_df, [RECORDS[0], RECORDS[3]])


def test_custom_header_is_selectable_and_filtered_before_reading_payload(
    spark, tmp_path
):
    http_head = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Type: text/html; charset=koi8-r\r\n\r\n"
    payloads = {
        "rus": gzip.compress("мир".encode("koi8-r")),
        "deu": RANDOM_PAYLOAD,
        None: b"",
        "fra": gzip.compress(RANDOM_PAYLOAD)[:99],
    }
    members = [
        gzip_member(
            encode_record(
                {"Content-Type": "application/http", "WARC-Language": language},
                http_head + payload,
            )
        )
        for language, payload in payloads.items()
    ]
    # Simulate corruption so that reading the second payload would fail the job.
    members[1] = members[1][:30_000] + bytes(100) + members[1][30_100:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records = read_warc(
        spark,
        str(tmp_path),
        ["warc-language", "text"],
        "`warc-language` IN ('rus', 'fra')",
    )
    assert_rows(records, [("rus", "мир"), ("fra", None)])
    with pytest.raises(ValueError, match="has no language"):
        read_warc(spark, str(tmp_path), ["language"])


def test_writes_valid_gzip_files_of_bounded_size(spark, tmp_path):
    register(spark)
    records_df = spark.range(0, 10, 1, 1).select(
        lit("resource").alias("record_type"), lit(RANDOM_PAYLOAD).alias("payload")
    )
    records_df.write.format("warc").mode("append").save(
        str(tmp_path), file_bytes=120_000
    )
    files = list(tmp_path.iterdir())
    assert sorted(
        gzip.decompress(file.read_bytes()).count(RANDOM_PAYLOAD) for file in files
    ) == [1, 3, 3, 3]
    assert scan(tmp_path) == [("resource", RANDOM_PAYLOAD)] * 10


def test_pages_round_trip_with_large_payloads_deduplicated(salting_spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, "https://a.example/\r\nWARC-Type: request", large_html, 7),
        *[(7, None, large_html, None)] * 2,
        (3, "https://a.example/3", large_html, 7),
        (None, "", large_html, 7),
        (4, "u", small_html, None),
        (5, "u", small_html, None),
        (6, "u", None, None),
        (8, "u", "\r\n\r\nWARC/1.1\0" * 200_000, None),
    ]
    pages_df = frame(
        salting_spark, PAGE_SCHEMA, [page[:3] for page in pages]
    ).withColumn("payload", lit("x"))
    pages_df.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    assert_rows(queries.archived_pages(salting_spark, str(tmp_path)), expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    frame(spark, PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(queries.archived_pages(spark, str(tmp_path)), [])
