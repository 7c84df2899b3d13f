"""Writes web pages as sharded WARC archives and reads them back."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.tables import read_table
from marketlens.session import fresh_folder

#: A shard covers pages with about this much payload; a file of it ends when it
#: holds this many compressed bytes.
SHARD_BYTES, FILE_BYTES = 64 << 20, 32 << 20
#: Shards grow once there would be more than this; files stay as they are.
MOST_SHARDS = 1 << 15
#: Ids looked at per shard to choose where shards begin: at most 26 MB of them in all.
SHARD_SAMPLE = 100

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"
_BLOCK = 1 << 16


def store_address(folder: str) -> str:
    """The address by which Arrow opens a folder that Spark knows as `folder`."""
    scheme, _, rest = folder.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme in ("wasb", "wasbs"):
        return f"abfs{scheme[4:]}:{rest.replace('.blob.', '.dfs.', 1)}"
    if scheme == "dbfs":
        return f"/dbfs/{rest.lstrip('/')}"
    return folder


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record, with headers and digests made anew from the payload.

    A revisit carries the HTTP headers alone and names the page that has the
    same payload. Characters that can't stand in a header are escaped in the URL.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode())
                     for c in url or f"{_RECORD}{page_id}")
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_RECORD}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{_base32_sha1(payload)}", f"WARC-Block-Digest: sha1:{_base32_sha1(block)}",
        *([f"WARC-Refers-To: <{_RECORD}{refers_to}>", f"WARC-Profile: {_REVISIT}"] if revisit else []),
        f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _shards(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Page ids at which shards begin, from the ids' hashes and the total size.

    The same pages give the same shards, however they are partitioned. What the
    driver gets is bounded by MOST_SHARDS * SHARD_SAMPLE ids.
    """
    rows, size = pages.agg(F.count("*"), F.sum(F.octet_length("payload"))).first()
    count = min(-(-(size or 0) // shard_bytes), MOST_SHARDS)
    if count < 2:
        return np.zeros(0, np.int64)
    every = max(1, -(-rows // (count * SHARD_SAMPLE)))
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").toPandas()
    ids = np.sort(sample.page_id.to_numpy(np.int64))
    return np.unique(ids[np.arange(1, count) * len(ids) // count]) if len(ids) else ids


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload a smaller page_id has too: page_id and refers_to, the smallest.

    Payloads under `least_bytes` are left out. Only ids and digests are
    compared; the first ids are stored, so that the join can split a digest
    that very many pages share.
    """
    keys = pages.where(F.octet_length("payload") >= least_bytes).select(
        "page_id", F.sha2("payload", 256).alias("digest"))
    first = (keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "refers_to").checkpoint())
    return keys.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, shard_bytes: int = SHARD_BYTES,
               file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page into `folder`, a new folder that all executors share.

    Takes page_id (long, one row per id, never null), url and html; other
    columns are ignored. A null html is an empty payload. Records are in order
    of page_id; the same pages give the same files. Each file is written under
    a temporary name and renamed when complete, so a repeated task replaces it
    by an equal one; a reader trusts only the manifest, written last. Returns
    the manifest: file, records, bytes.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url",
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    borders = _shards(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, page_id, side="right"), dtype="int32")

    def write(batches):
        out = name = None
        store, root = fs.FileSystem.from_uri(store_address(folder))
        store.create_dir(root, recursive=True)

        def close():
            out.close()
            store.move(temporary, posixpath.join(root, name))
            return pa.record_batch({"file": [name], "records": pa.array([records], pa.int64()),
                                    "bytes": pa.array([size], pa.int64())})

        repeat = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["refers_to"] is not None:
                    repeat = row["page_id"], row["refers_to"]
                    continue
                refers_to = repeat[1] if repeat[0] == row["page_id"] else None
                if out is None:
                    name = f"pages-{row['shard']:06d}-{row['page_id']}.warc.gz"
                    temporary = posixpath.join(root, f"{name}.{uuid.uuid4().hex}.tmp")
                    out, records, size = store.open_output_stream(temporary, compression=None), 0, 0
                member = _gzip_member(warc_record(row["page_id"], row["url"], row["payload"],
                                                  refers_to, date))
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= file_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    # A repeat's reference travels as a row of its own, just ahead of the page:
    # payloads then move once, to their shard, and take part in no join.
    (pages.unionByName(repeated_payloads(pages, least_bytes), allowMissingColumns=True)
     .withColumn("shard", shard("page_id")).repartitionById(len(borders) + 1, F.col("shard"))
     .sortWithinPartitions("page_id", F.col("refers_to").asc_nulls_last())
     .mapInArrow(write, "file string, records long, bytes long")
     .write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(stream):
    """Records of a file with one gzip member for each, read block by block."""
    unpacker, parts = zlib.decompressobj(31), []
    data = stream.read(_BLOCK)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(_BLOCK)
    if parts:
        raise ValueError("the archive ends within a record")


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _page(reference: str | None) -> int | None:
    return int(reference[len(_RECORD) + 1:-1]) if reference else None


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives that the manifest of `folder` lists.

    Returns page_id, url, record_type, refers_to, payload_digest, payload_bytes
    and payload (null for a revisit). A response whose payload doesn't have the
    digest in its header is an error.
    """

    def read(batches):
        store, root = fs.FileSystem.from_uri(store_address(folder))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    for record in _records(stream):
                        head, block = record.split(b"\r\n\r\n", 1)
                        head = _fields(head)
                        http, payload = block[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)
                        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and _base32_sha1(payload) != digest:
                            raise ValueError(f"{head['WARC-Record-ID']} in {name} is damaged")
                        rows.append({
                            "page_id": _page(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                            "record_type": kind, "refers_to": _page(head.get("WARC-Refers-To")),
                            "payload_digest": digest, "payload_bytes": int(_fields(http)["Content-Length"]),
                            "payload": payload if kind == "response" else None})
                        held += len(payload)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
                        "refers_to": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
                        "payload": pa.binary()})
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records read back."""
    folder = fresh_folder(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
