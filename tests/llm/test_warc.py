"""Test WARC archives and their capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.capture_index import CaptureIndex, read_manifest, url_key
from shelfcast.llm.task_files import SharedFolder, AtomicFileWriter
from shelfcast.llm.warc import fetch_captures, list_domain_captures, write_archive
from tests.support import assert_rows_equal

SCHEMA = "page_id long, url string, html string, key int, payload int"
PAGES = [
    *(
        (page_id, f"https://www.example.org/{page_id % 40}", f"<p>{page_id % 70}</p>")
        for page_id in range(100)
    ),
    (100, "http://example.org/7#top", "\r\n\r\nWARC/1.1\r\n\r\nnot a header"),
    (101, None, None),
    (102, "", ""),
    (103, "no url\r\nWARC-Type: 日本", "é😀" * 200_000),
    (None, "https://example.net/", "<p>1</p>"),
    *[(104, "https://example.com/twice", "same")] * 2,
]


def create_pages_df(spark, pages):
    return spark.createDataFrame([(*page, 7, 7) for page in pages], SCHEMA).repartition(
        3
    )


def expected_records(min_revisit_bytes: int) -> list[tuple]:
    records = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            other_id or 0
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("revisit", response_id)
            if response_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        records.append(
            (
                page_id,
                url,
                *type_and_ref,
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                payload,
            )
        )
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "crawl [1] 50%"
    write_archive(
        create_pages_df(spark, PAGES), archive_dir, file_bytes=8000, lines_per_block=2
    )
    return archive_dir


def test_all_pages_round_trip_through_index(spark, archive):
    assert_rows_equal(
        fetch_captures(create_pages_df(spark, PAGES), archive), expected_records(0)
    )


def test_fetch_returns_all_captures_for_url_and_none_for_unknown_urls(spark, archive):
    urls_df = spark.createDataFrame(
        [("HTTP://example.org:80/7",), ("https://example.org/777",), ("a",), ("zz",)],
        "url string",
    )
    assert_rows_equal(
        fetch_captures(urls_df, archive).select("page_id"), [(7,), (47,), (87,), (100,)]
    )


def test_lists_and_fetches_all_domain_captures_across_shards(spark, archive):
    captures_df = list_domain_captures(spark, archive, "WWW.Example.org")
    expected = [
        record for record in expected_records(0) if "example.org" in (record[1] or "")
    ]
    assert_rows_equal(
        captures_df,
        [(page_id, url, digest) for page_id, url, _, _, digest, _ in expected],
    )
    assert captures_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(fetch_captures(captures_df, archive), expected)


def test_domain_lookup_matches_subdomains_and_ports_but_not_similar_names(
    spark, tmp_path
):
    hosts = [
        "shop.test",
        "a.b.shop.test",
        "shop.test:8080",
        "shops.test",
        "shop-2.test",
        "myshop.test",
        "shop.test.x",
    ]
    pages = [
        (i or None, f"https://{host}/shop.test", "") for i, host in enumerate(hosts)
    ]
    write_archive(create_pages_df(spark, pages), tmp_path)
    for domain, page_ids in {
        "shop.test": [None, 1, 2],
        "b.shop.test": [1],
        "sho.test": [],
        "aaa": [],
    }.items():
        assert_rows_equal(
            list_domain_captures(spark, tmp_path, domain).select("page_id"),
            zip(page_ids),
        )


def test_warc_files_are_well_formed_when_read_sequentially(archive):
    records = []
    for path in archive.glob("records/*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            data = rest[length + 4 :]
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert len(records) == len(PAGES)
    assert {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    } <= response_ids


def test_index_lookup_reads_at_most_two_blocks(spark, archive):
    folder_spy = mock.Mock(wraps=SharedFolder(str(archive / "index")))
    (capture,) = CaptureIndex(
        folder_spy, read_manifest(spark, str(archive / "index"))
    ).find("org,example)/15 55 ")
    assert capture["url"] == "https://www.example.org/15"
    assert (
        1
        <= sum(
            call.args[0].endswith(".cdxj.gz") for call in folder_spy.read.call_args_list
        )
        <= 2
    )


def test_small_payloads_are_not_deduplicated_and_overwrite_is_rejected(spark, tmp_path):
    write_archive(create_pages_df(spark, PAGES), tmp_path, min_revisit_bytes=9)
    assert_rows_equal(
        fetch_captures(create_pages_df(spark, PAGES), tmp_path), expected_records(9)
    )
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, PAGES), tmp_path)


def test_empty_archive_returns_no_captures(spark, tmp_path):
    write_archive(create_pages_df(spark, []), tmp_path)
    assert fetch_captures(create_pages_df(spark, PAGES), tmp_path).collect() == []
    assert list_domain_captures(spark, tmp_path, "example.org").collect() == []


def test_failed_and_duplicate_task_attempts_leave_one_visible_file(tmp_path):
    failed_attempt, *successful_attempts = (
        AtomicFileWriter(SharedFolder(str(tmp_path))) for _ in range(3)
    )
    failed_attempt.append(b"half")
    for attempt in successful_attempts:
        attempt.append(b"whole")
        attempt.publish(".gz")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_url_keys(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.org:443/A?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        "example.org:8080": "org,example:8080)/",
        "http://example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_rows_equal(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )
