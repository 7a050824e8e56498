"""Reads web archives that are packaged as ZIP files (WACZ) without extracting them.

Each step returns a DataFrame: the members of all packages, then their index entries, then the records.
Filtering the entries, for example by URL, limits reads to the byte ranges of the matching records. Tasks open
the packages through Arrow, so they can be stored on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.rows import repartition_work_items, map_rows
from foldwise.llm.zip_files import DEFLATED, STORED, open_random_access, read_directory
from foldwise.operators.lookup import lookup_join
from foldwise.session import ConfigLimit
from foldwise.sources.workspace import materialize

# Indexes and archives are split into byte ranges of this size, so a large package can be read in parallel.
RANGE_BYTES = ConfigLimit("spark.foldwise.llm.rangeBytes", 4 << 20)

# Records at most this many bytes apart are coalesced into a single read.
_MAX_GAP = 1 << 16
_LINE_BYTES = 1 << 12
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def list_members(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Return ``package``, ``name``, ``offset``, ``size`` and ``method`` for the members of all packages in a folder."""

    def read_members(packages: Iterator[dict]) -> Iterator[dict]:
        for package in packages:
            with open_random_access(package["package"]) as file:
                try:
                    yield from (
                        package | member._asdict() for member in read_directory(file)
                    )
                except ValueError as error:
                    raise ValueError(
                        f"Cannot read {package['package']}: {error}"
                    ) from error

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    schema = "package string, name string, offset bigint, size bigint, method int"
    return map_rows(files.select(F.col("path").alias("package")), read_members, schema)


def read_index(members: DataFrame) -> DataFrame:
    """Return ``package``, ``url``, ``offset`` in the package and ``length`` for each line of the CDXJ indexes.

    An entry fails the job unless it points into a member that is stored without ZIP compression.
    """
    range_bytes = RANGE_BYTES.of(members.sparkSession)
    indexes = members.filter(
        F.col("name").rlike(r"^indexes/.*\.cdxj?(\.gz)?$") & (F.col("size") > 0)
    )
    is_uncompressed = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    starts = F.sequence(
        F.lit(0),
        F.when(is_uncompressed, F.col("size") - 1).otherwise(0),
        F.lit(range_bytes),
    )
    splits = indexes.withColumn("is_plain", is_uncompressed).withColumn(
        "start", F.explode(starts)
    )

    def read_entries(splits: Iterator[dict]) -> Iterator[dict]:
        for split in splits:
            with open_random_access(split["package"]) as file:
                archives = {
                    member.name: member
                    for member in read_directory(file)
                    if member.method == STORED
                }
                for line in filter(
                    bytes.strip, _read_index_lines(file, split, range_bytes)
                ):
                    entry = json.loads(line.split(b" ", 2)[2])
                    archive = archives.get(f"archive/{entry['filename']}")
                    offset, length = int(entry["offset"]), int(entry["length"])
                    if archive is None or not 0 <= offset <= archive.size - length:
                        raise ValueError(
                            f"No stored member of {split['package']} holds the entry {entry}"
                        )
                    byte_range = {"offset": archive.offset + offset, "length": length}
                    yield {
                        "package": split["package"],
                        "url": entry.get("url"),
                        **byte_range,
                    }

    schema = "package string, url string, offset bigint, length bigint"
    return map_rows(
        repartition_work_items(splits, "package", "start"), read_entries, schema
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the WARC record of each index entry. A corrupt record fails the job.

    Returns:
        ``url``, ``record_type``, ``record_id``, ``refers_to``, all ``headers`` keyed by lowercase name, and
        the ``payload``: the raw bytes after the HTTP headers. Revisit records have an empty payload.
    """

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        for (package, _), range_entries in groupby(
            entries, itemgetter("package", "range")
        ):
            with open_random_access(package) as file:
                for group in _group_nearby_entries(range_entries):
                    start = group[0]["offset"]
                    data = file.read_at(
                        max(entry["offset"] + entry["length"] for entry in group)
                        - start,
                        start,
                    )
                    for entry in group:
                        buffer_offset = entry["offset"] - start
                        headers, payload = parse_record(
                            data[buffer_offset : buffer_offset + entry["length"]]
                        )
                        yield {
                            "url": entry["url"],
                            "headers": headers,
                            "payload": payload,
                        }

    with_range = entries.withColumn(
        "range", F.floor(F.col("offset") / RANGE_BYTES.of(entries.sparkSession))
    )
    sorted_entries = repartition_work_items(
        with_range, "package", "range"
    ).sortWithinPartitions("package", "offset")
    return map_rows(
        sorted_entries,
        fetch_records,
        "url string, headers map<string, string>, payload binary",
    ).select(
        "url",
        F.col("headers")["warc-type"].alias("record_type"),
        F.col("headers")["warc-record-id"].alias("record_id"),
        F.col("headers")["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits and the row itself otherwise.

    It is null for a revisit whose original is not in ``records``.
    """
    records = materialize(records.withColumn("own", F.struct(*columns)))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumnRenamed("own", "original")
    revisits = records.filter(is_revisit).drop("own")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), "original"
    ).dropDuplicates(["refers_to"])
    referenced_originals = materialize(
        originals.join(revisits.select("refers_to").distinct(), "refers_to")
    )
    return non_revisits.unionByName(
        lookup_join(
            revisits, referenced_originals, ["refers_to"], spread_by="record_id"
        )
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers and the payload of one WARC record, uncompressed or gzipped."""
    head, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    version, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError(f"Not a whole WARC record: {head[:80]!r}")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, (
        body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    )


def _read_index_lines(
    file: pa.NativeFile, split: dict, range_bytes: int
) -> list[bytes]:
    """Return the lines that start within a split of an uncompressed index, or all lines of a compressed one."""
    if not split["is_plain"]:
        data = file.read_at(split["size"], split["offset"])
        data = (
            zlib.decompress(data, -zlib.MAX_WBITS)
            if split["method"] == DEFLATED
            else data
        )
        return (gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data).split(
            b"\n"
        )
    # Read one byte before the split to detect whether it starts on a line boundary.
    start = max(split["start"] - 1, 0)
    end = min(split["start"] + range_bytes, split["size"])
    data = file.read_at(end - start, split["offset"] + start)
    while end < split["size"] and not data.endswith(b"\n"):
        chunk, newline, _ = file.read_at(
            min(_LINE_BYTES, split["size"] - end), split["offset"] + end
        ).partition(b"\n")
        data = data + chunk + newline
        end = end + len(chunk)
    return data.split(b"\n")[bool(split["start"]) :]


def _group_nearby_entries(entries: Iterator[dict]) -> Iterator[list[dict]]:
    group = []
    for entry in entries:
        if (
            group
            and entry["offset"] > group[-1]["offset"] + group[-1]["length"] + _MAX_GAP
        ):
            yield group
            group = []
        group.append(entry)
    yield group
