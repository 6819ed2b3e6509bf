"""Read WARC records from ZIP packages (WACZ) without extracting them.

A package contains WARC files as stored (uncompressed) members, and CDXJ indexes with each record's offset in them.
Together, the ZIP directory and an index map a record to a byte range of the package. Filter the index first to fetch
only the matching records:

    read_records(read_index(spark, folder).where("url LIKE 'https://example.org/%'"))
"""

import gzip
import itertools
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from driftwell.llm.task_files import open_random_access
from driftwell.llm.zip_directory import (
    STORED,
    data_offset,
    iter_member_blocks,
    read_directory,
    read_range,
)
from driftwell.session import get_shuffle_partitions

# Input split size. Records in the same split go to one task, so a large package is read in parallel.
STRETCH_BYTES = 2 << 20
# Records separated by at most this many bytes are coalesced into one read.
MAX_GAP_BYTES = 64 << 10

_INDEX_ROWS_PER_BATCH = 10_000
_GZIP_MAGIC = b"\x1f\x8b"
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["package", "member"], pa.string())
    | dict.fromkeys(["offset", "length"], pa.int64())
    | dict.fromkeys(["url", "timestamp", "mime", "status", "digest"], pa.string())
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": _HEADERS_TYPE,
    }
    | {
        "http_status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per indexed record in the .wacz and .zip files at or under `path`.

    Each row has the record's `package` and `member`, its `offset` and `length` within the package, and the nullable
    index fields url, timestamp, mime, status and digest. A folder without packages yields no rows. A package that is
    corrupt, has no index, or applies ZIP compression to its WARC members fails the job with an error naming it.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{wacz,zip}"
    )
    return (
        reader.load(path)
        .select("_metadata.file_path")
        .mapInArrow(_read_indexes, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the plain or gzipped record for each row returned by `read_index`.

    Returns package, offset, record_type, url, the WARC `headers`, http_status, http_headers and the raw `payload`.
    Header names are lowercased. A non-HTTP record has its whole content block as payload, and a revisit record has an
    empty payload. A corrupt record yields a row with only package, offset and `error` set.
    """
    locations = index.select("package", "offset", "length").dropna()
    # Set the partition count explicitly, or AQE would coalesce partitions based on the size of these small rows.
    num_partitions = get_shuffle_partitions(index.sparkSession)
    partitioned = locations.repartition(
        num_partitions, "package", expr(f"offset div {STRETCH_BYTES}")
    )
    return partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    with open_random_access(package) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"Cannot read {package}: {error!r}") from error


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in itertools.chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        with _open_package(package) as file:
            for entries in itertools.batched(
                _iter_index_entries(package, file), _INDEX_ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _iter_index_entries(package: str, file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    archives = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith(".warc")
    ]
    if archives and not indexes:
        raise ValueError("It has no CDXJ index")
    if any(member.method != STORED for member in archives):
        raise ValueError("Its WARC members must be stored, not compressed")
    archives_by_name = {
        posixpath.basename(member.name): (member, data_offset(file, member))
        for member in archives
    }

    for index in indexes:
        blocks = iter_member_blocks(file, index)
        for line in _iter_lines(
            _decompress_gzip(blocks) if index.name.endswith(".gz") else blocks
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, fields = line.decode(errors="replace").split(" ", 2)
            fields = json.loads(fields)
            member, member_offset = archives_by_name[
                posixpath.basename(fields["filename"])
            ]
            offset = int(fields["offset"])
            length = int(fields["length"])
            if not 0 <= offset <= offset + length <= member.size:
                raise ValueError(f"The index points outside {member.name}")
            metadata = {
                name: str(fields[name])
                for name in ("url", "mime", "status", "digest")
                if fields.get(name)
            }
            location = {
                "package": package,
                "member": member.name,
                "offset": member_offset + offset,
                "length": length,
            }
            yield location | metadata | {"timestamp": timestamp}


def _decompress_gzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of zero or more concatenated gzip members."""
    decompressor = None
    for block in blocks:
        while block:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(block)
            block = decompressor.unused_data


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations = itertools.chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    for package, rows in itertools.groupby(locations, key=lambda location: location[0]):
        with _open_package(package) as file:
            for ranges in _coalesce_ranges(
                range(offset, offset + length) for _, offset, length in rows
            ):
                start = ranges[0].start
                data = read_range(
                    file, start, max(span.stop for span in ranges) - start
                )
                records = [
                    {"package": package, "offset": span.start}
                    | _parse_record(data[span.start - start : span.stop - start])
                    for span in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _coalesce_ranges(ranges: Iterable[range]) -> Iterator[list[range]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for span in ranges:
        if group and (
            span.start - group[-1].stop > MAX_GAP_BYTES
            or span.stop - group[0].start > STRETCH_BYTES
        ):
            yield group
            group = []
        group.append(span)
    yield group


def _parse_record(data: bytes) -> dict:
    try:
        version, headers, body = _parse_message(
            gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
        )
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or not 0 <= length <= len(body):
            raise ValueError("Not a whole WARC record")
    except (ValueError, OSError, EOFError, zlib.error) as error:
        return {"error": str(error)}
    url = headers.get("warc-target-uri", "").removeprefix("<").removesuffix(">") or None
    record = {
        "record_type": headers.get("warc-type"),
        "url": url,
        "headers": headers,
        "payload": body[:length],
    }
    if not headers.get("content-type", "").startswith("application/http"):
        return record
    start_line, http_headers, payload = _parse_message(record["payload"])
    status = start_line.partition(" ")[2][:3] if start_line.startswith("HTTP/") else ""
    http_status = int(status) if status.isdecimal() else None
    return record | {
        "http_status": http_status,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC or HTTP message into (start line, headers, body). Repeated headers are joined with commas."""
    head, _, body = data.partition(b"\r\n\r\n")
    start_line, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers, body
