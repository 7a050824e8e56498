"""Writes pages as WARC 1.1 records in ZIP packages (WACZ), deduplicating large payloads."""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from math import ceil
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.documents import text_or_empty
from foldwise.llm.rows import map_rows
from foldwise.llm.zip_files import resolve_filesystem
from foldwise.operators.lookup import lookup_join
from foldwise.session import ConfigLimit
from foldwise.sources import files
from foldwise.sources.workspace import materialize

# Target uncompressed size of the records in one package.
PACKAGE_BYTES = ConfigLimit("spark.foldwise.llm.packageBytes", 16 << 20)

PAGE_ID_HEADER = "WARC-Page-ID"

_HEADER_BYTES = 512
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_NAME = "data.warc.gz"


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new or empty ``folder``, and return each ``package`` with its ``n_records``.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: all rows with the largest ``page_id`` become response records, and the rest become revisit
    records. Null ids sort lowest. Packages are moved into place only when complete, so task retries are safe.
    """
    spark = pages.sparkSession
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.write_text(spark, f"{folder}/_STARTED")
    output_dir = files.signature(spark, folder)["path"]
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)

    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    payload_stats = materialize(
        hashed_pages.groupBy("digest").agg(
            F.max("page_id").alias("original_id"),
            F.count("*").alias("n_rows"),
            F.max(F.length("payload")).alias("size"),
        )
    )
    should_dedup = (F.col("n_rows") > 1) & (F.col("size") >= min_revisit_bytes)
    n_bytes = (
        F.when(should_dedup, 1).otherwise(F.col("n_rows")) * F.col("size")
        + F.col("n_rows") * _HEADER_BYTES
    )
    n_packages = ceil(
        (payload_stats.agg(F.sum(n_bytes)).first()[0] or 1) / PACKAGE_BYTES.of(spark)
    )

    joined = lookup_join(
        hashed_pages,
        payload_stats.filter(should_dedup).select("digest", "original_id"),
        ["digest"],
        spread_by="page_id",
    )
    is_revisit = F.col("original_id").isNotNull() & ~F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    records = joined.withColumns(
        {
            "payload": F.when(~is_revisit, F.col("payload")),
            "number": F.pmod(F.xxhash64("page_id", "url"), n_packages),
        }
    )

    def write_partition(records: Iterator[dict]) -> Iterator[dict]:
        for package_id, package_records in groupby(records, itemgetter("number")):
            path = f"{output_dir}/pages-{package_id:06d}.wacz"
            yield {
                "package": path,
                "n_records": _write_package(path, package_records, timestamp),
            }

    partitioned = records.repartitionById(
        n_packages, F.col("number").cast("int")
    ).sortWithinPartitions("number", "page_id")
    written_packages = materialize(
        map_rows(partitioned, write_partition, "package string, n_records bigint")
    )
    files.write_text(spark, f"{folder}/_SUCCESS")
    return written_packages


def _write_package(path: str, records: Iterable[dict], timestamp: datetime) -> int:
    index_lines = []

    def compress_and_index_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            # Compress each record as a separate gzip member to allow random access.
            data = gzip.compress(
                _format_record(record, timestamp), compresslevel=1, mtime=0
            )
            entry = {
                "url": record["url"],
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(data),
            }
            index_lines.append(
                f"{_to_surt_key(record['url'])} {timestamp:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()
            )
            offset += len(data)
            yield data

    filesystem, final_path = resolve_filesystem(path)
    temp_path = f"{final_path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path) as stream, zipfile.ZipFile(
        stream, "w", zipfile.ZIP_STORED
    ) as package:
        resources = [
            _add_member(
                package, f"archive/{_ARCHIVE_NAME}", compress_and_index_records()
            )
        ]
        resources.append(
            _add_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    filesystem.move(temp_path, final_path)
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_record(record: dict, timestamp: datetime) -> bytes:
    payload = record["payload"]
    digest = record["digest"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (
        payload or b""
    )
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(record["page_id"], digest),
        "WARC-Date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_url(record["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if payload is None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(record["original_id"], digest),
        }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _escape_url(url: str | None) -> str:
    """Percent-encode a URL for use in a header line. The index stores the original URL."""
    return quote(url or "about:blank", safe=punctuation)


def _to_surt_key(url: str | None) -> str:
    """Convert a URL to a SURT key, reversing the host labels so that a site's pages sort together."""
    host, _, path = _escape_url(url).lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
