import base64
import gzip
import hashlib
import json
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from leadloom.llm import queries, warc
from leadloom.llm.capture_index import CaptureIndex, find_overlapping_extents, url_key
from leadloom.llm.member_files import read_members, write_members
from tests.llm.support import without_broadcasts
from tests.support import table, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string, digest string, payload string"
NOON = datetime(2026, 1, 2, 12)
# Synthetic pages, including malformed URLs and payloads that resemble WARC syntax.
EDGE_CASE_PAGES = [
    (5, "http://a.example/x", "same"),
    (2, "https://www.a.example/x#top", "same"),
    (9, "http://blog.a.example:8080/", "same"),
    *[(3, "http://ab.example/", "twice")] * 2,
    (4, None, None),
    (6, " ", ""),
    (7, "http://b.example/ä b\r\nWARC-Type: x ", "é\r\n\r\nWARC/1.1\r\n\x00"),
    (8, "http://b.example/" + "long" * 500, "<p>long</p>" * 300_000),
    *[
        (page_id, "http://hot.example/", f"page {page_id % 20}")
        for page_id in range(10, 70)
    ],
]


def expected_rows(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    with without_broadcasts():
        captures_df = warc.write_archives(
            table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
            f"{folder}/warc",
            NOON,
            file_bytes=40,
        )
    CaptureIndex.build(captures_df, f"{folder}/index", block_lines=3)
    return folder


@pytest.mark.parametrize("extra_pages", [EDGE_CASE_PAGES, None])
def test_query_round_trips_every_page(spark, sample_folder, tmp_path, extra_pages):
    sample = [
        (page_id + 100, *rest)
        for page_id, *rest in collect_sorted(
            queries.read(spark, sample_folder, "pages")
        )
    ]
    pages = sample + extra_pages if extra_pages else []
    table(spark, PAGES_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted(queries.archive_round_trip(spark, str(tmp_path))) == list(
        expected_rows(pages)
    )


def test_warc_files_can_be_read_sequentially(archive):
    records = []
    for path in (archive / "warc").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip("\r\n").split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append(
                    {**headers, "block": stream.read(int(headers["Content-Length"]))}
                )
                assert stream.read(4) == b"\r\n\r\n"
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(records), len(revisits)) == (len(EDGE_CASE_PAGES), 43)
    for revisit in revisits:
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )
        assert revisit["block"].partition(b"\r\n\r\n")[2] == b""


def test_index_lookup_by_url_and_domain(spark, archive):
    index = CaptureIndex(spark, f"{archive}/index")
    urls = [
        "HTTP://A.example:80/x",
        "a.example/x",
        "http://hot.example",
        "http://a.example/y",
        "http://zz.zz/",
        None,
    ]
    url_matches_df = index.find_urls(table(spark, "url string", zip(urls)))
    assert collect_sorted(url_matches_df, "page_id") == [
        (2,),
        (5,),
        *zip(range(10, 70)),
    ]
    domain_matches_df = index.find_domains(
        table(spark, "domain string", [("a.example",)])
    )
    records_df = warc.read_records(domain_matches_df, f"{archive}/warc")
    assert collect_sorted(records_df, "page_id", "refers_to", "payload") == [
        (2, None, b"same"),
        (5, 2, b"same"),
        (9, 2, b"same"),
    ]


def test_sparse_index_resolves_key_to_single_block(spark, archive):
    index_uri = (archive / "index").as_uri().replace("%20", " ")
    shards = CaptureIndex(spark, f"{archive}/index").shards
    blocks = [
        block
        for text in read_members(index_uri, [shard[2:] for shard in shards])
        for block in json.loads(text)
    ]
    lines = b"".join(
        read_members(index_uri, [block[2:] for block in blocks])
    ).splitlines()
    keys = [line.partition(b" ")[0] for line in lines]
    assert keys == sorted(keys) and len(blocks) < len(keys) / 2
    (block,) = find_overlapping_extents(
        blocks, "example,a,blog:8080)/", "example,a,blog:8080)/"
    )
    assert b'"page_id":9' in next(read_members(index_uri, [block[2:]]))


def test_payload_digest_mismatch_raises(spark, archive):
    captures_df = CaptureIndex(spark, f"{archive}/index").find_urls(
        table(spark, "url string", [("a.example/x",)])
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_records(
            captures_df.withColumn("payload_at", F.col("record_at")), f"{archive}/warc"
        ).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (1, "a", "x"),
            (2, "b", "x"),
            (3, "c", "xy"),
            (4, "d", "xy"),
            (None, "e", "xy"),
        ],
    )
    captures_df = warc.write_archives(
        pages_df, str(tmp_path), NOON, min_revisit_bytes=2
    )
    assert collect_sorted(
        captures_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(4, 3)]


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    key = (
        spark.range(1)
        .select(url_key(F.lit("https://me@WWW.Blog.Example.com:443/A b?z=1&a=2#top")))
        .first()[0]
    )
    assert key == "com,example,blog)/A%20b?a=2&z=1"


def test_write_members_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ZeroDivisionError):
        write_members(
            tmp_path.as_uri(), ".gz", (bytes(1 // divisor) for divisor in (1, 0))
        )
    assert not list(tmp_path.glob("*.gz"))
    first, second = (
        write_members(tmp_path.as_uri(), ".gz", [b"a", b"b"]) for _ in range(2)
    )
    assert first == second
    assert [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.gz")] == [
        b"ab"
    ]


def test_read_records_partitions_by_payload_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "STRETCH_BYTES", 2000)
    pages_df = spark.range(200).selectExpr(
        "id as page_id", "string(null) as url", "repeat(id || ' ', 3000) as html"
    )
    captures_df = warc.write_archives(pages_df, str(tmp_path), datetime(2026, 1, 1))
    partition_ids = (
        warc.read_records(captures_df, str(tmp_path), task_bytes=200_000)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) >= 8
