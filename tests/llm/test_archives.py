import gzip
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from foldwise.llm.archive_reader import (
    RANGE_BYTES,
    list_members,
    parse_record,
    read_index,
    read_records,
    resolve_revisits,
)
from foldwise.llm.archive_writer import PACKAGE_BYTES, write_packages
from foldwise.llm.zip_files import read_directory
from tests.llm.samples import sort_rows, pages, prose
from tests.support import session_conf

LARGE, SMALL = "é" * 500, "é" * 499
# Synthetic pages, including WARC header injection attempts.
ROWS = [
    *(
        (page_id, f"https://example.com/{page_id}", prose(page_id, 30))
        for page_id in range(30)
    ),
    *(
        (page_id, "https://example.com/copy", LARGE)
        for page_id in (40, 43, 43, 41, None)
    ),
    *((page_id, None, SMALL) for page_id in (50, 51)),
    (
        60,
        "https://example.com/a b\r\nWARC-Type: revisit\r\n\r\né",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    *(
        (61, "", None),
        (62, "no scheme", ""),
        (63, "https://example.com/huge", prose("huge", 200_000)),
    ),
]


def resource(payload):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )


def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, tmp_path):
    folder = str(tmp_path / "web archives")
    with session_conf(spark, {PACKAGE_BYTES.key: 400_000, RANGE_BYTES.key: 150}):
        packages = write_packages(
            pages(spark, ROWS, ["payload", "digest"]), folder
        ).collect()
        records = read_records(read_index(list_members(spark, folder)))
        records = records.withColumn(
            "page_id", F.col("headers")["warc-page-id"].cast("bigint")
        )
        actual = resolve_revisits(records, ["page_id", "payload"]).collect()
    assert sort_rows(
        (row.page_id, row.url, row.original.payload.decode()) for row in actual
    ) == sort_rows((page_id, url, html or "") for page_id, url, html in ROWS)
    revisits = [
        (row.page_id, row.original.page_id, len(row.payload))
        for row in actual
        if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == [(40, 43, 0), (41, 43, 0), (None, 43, 0)]

    assert len(packages) == 3 and sum(package.n_records for package in packages) == len(
        ROWS
    )
    for path in Path(folder).glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None and gzip.decompress(
                package.read("archive/data.warc.gz")
            ).startswith(b"WARC/")
    with pytest.raises(FileExistsError):
        write_packages(pages(spark, ROWS), folder)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_read_directory_locates_zip_and_zip64_members(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"first": b"x" * 100, "empty": b"", "näme/PK": b"PK\x05\x06" * 9}
    with zipfile.ZipFile(tmp_path / "package", "w") as package:
        package.comment = b"PK\x05\x06 is also in this comment, well before its end"
        for name, content in contents.items():
            package.writestr(name, content)
    data = (tmp_path / "package").read_bytes()
    assert (b"PK\x06\x06" in data) == (zip64_from == 10)
    assert {
        name: data[offset : offset + size]
        for name, offset, size, _ in read_directory(pa.BufferReader(data))
    } == contents
    for corrupt_data in (b"", data[:-70], data.replace(b"PK\x01\x02", b"????")):
        with pytest.raises(ValueError):
            list(read_directory(pa.BufferReader(corrupt_data)))


def test_reads_only_requested_byte_ranges_from_third_party_package(spark, tmp_path):
    # The first record is deliberately corrupt.
    corrupt_record = b"not a record"
    valid_record = resource(b"wanted")
    byte_ranges = {
        "broken": (0, len(corrupt_record)),
        "whole": (len(corrupt_record), len(valid_record)),
    }
    entries = (
        {"url": url, "filename": "a.warc", "offset": str(offset), "length": str(size)}
        for url, (offset, size) in byte_ranges.items()
    )
    index = "".join(f"key 2020 {json.dumps(entry)}\n" for entry in entries)
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/a.warc", corrupt_record + valid_record)
    entries = read_index(list_members(spark, str(tmp_path)))
    assert read_records(entries.filter("url = 'whole'")).select(
        "record_type", "payload"
    ).collect() == [("resource", b"wanted")]
    with pytest.raises(PythonException, match="Not a whole WARC record"):
        read_records(entries).collect()


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="Not a whole"):
        parse_record(resource(b"some payload")[:-8])
