import base64
import gzip
import hashlib
import os

import pytest

from marketlens.llm import warc
from marketlens.llm.warc import archived_pages, read_warc, store_address, write_warc

SCHEMA = "page_id long, url string, html string, shard string, payload int"


def rows():
    # Pages made up for the test.
    texts = [None, "", "<p>é</p>", "<p>x</p>" * 400, "\r\n\r\nWARC/1.1\r\n\r\n", "a" * 200_000]
    urls = ["http://a.example/ü b\n", None, "http://a.example/"]
    return [(i * 7 - 20, urls[i % 3], texts[i % 6] if i % 4 else f"<html>{i}</html>" * i, "clash", 1)
            for i in range(120)]


def archive(spark, folder, partitions, **options):
    write_warc(spark.createDataFrame(rows(), SCHEMA).repartition(partitions), folder, **options)
    return {f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".gz")}


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_round_trip(spark, scratch, least_bytes):
    folder = f"{scratch}/warc"
    files = archive(spark, folder, 3, shard_bytes=500_000, file_bytes=2_000, least_bytes=least_bytes)
    assert len(files) > 4
    assert b"".join(gzip.decompress(f) for f in files.values()).count(b"WARC-Record-ID") == 120
    found = {r.page_id: r for r in read_warc(spark, folder).collect()}
    first = {}
    for page_id, _, html, *_ in rows():
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id) if len(payload) >= least_bytes else page_id
        row = found.pop(page_id)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == (None if original == page_id else original)
        assert row.record_type == ("response" if original == page_id else "revisit")
        assert row.payload is None or bytes(row.payload) == payload
    assert not found


def test_same_pages_give_the_same_files(spark, scratch):
    options = {"shard_bytes": 300_000, "file_bytes": 3_000}
    assert archive(spark, f"{scratch}/a", 2, **options) == archive(spark, f"{scratch}/b", 7, **options)


def test_shards_grow_when_there_are_many(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "MOST_SHARDS", 3)
    files = archive(spark, f"{scratch}/few", 4, shard_bytes=10_000)
    assert {name.split("-")[1] for name in files} == {"000000", "000001", "000002"}
    assert b"".join(gzip.decompress(f) for f in files.values()).count(b"WARC-Record-ID") == 120


def test_result_of_the_whole_table(spark, scratch):
    os.mkdir(f"{scratch}/tables")
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{scratch}/tables/pages.parquet")
    first, expected = {}, set()
    for page_id, _, html, *_ in rows():
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add((page_id, len(payload), digest, *(("response", None) if original == page_id
                                                       else ("revisit", original))))
    found = archived_pages(spark, f"{scratch}/tables").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_addresses_of_shared_folders():
    assert store_address("s3a://bucket/a") == "s3://bucket/a"
    assert store_address("wasbs://c@x.blob.core.windows.net/a") == "abfss://c@x.dfs.core.windows.net/a"
    assert store_address("dbfs:/a/b") == "/dbfs/a/b"
    for known in ("/a/b", "file:///a/b", "hdfs://host/a", "gs://bucket/a", "abfss://c@x.dfs.core.windows.net/a"):
        assert store_address(known) == known


def test_no_pages(spark, scratch):
    write_warc(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").count() == 0
