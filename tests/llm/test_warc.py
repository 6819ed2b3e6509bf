import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from driftwell.llm import warc_reader
from driftwell.llm.warc_reader import read_index, read_records
from driftwell.llm.warc_writer import write_packages
from driftwell.llm.zip_directory import iter_member_blocks, read_directory
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 3, 1)


def make_warc_record(record_type: str, block: bytes, content_type: str) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: <http://example.org/{record_type}>\r\n"
    return (
        f"{header}Content-Type:\r\n {content_type}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
    )


def write_third_party_package(
    path: Path, archives: dict[str, list[bytes]], compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a WACZ package as another tool might, with multiple archives and a deflated index of gzip blocks."""
    index_lines = ["!meta 0 {}\n"]
    with zipfile.ZipFile(path, "w") as package:
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records), compression)
            for i, record in enumerate(records):
                location = {
                    "offset": str(sum(map(len, records[:i]))),
                    "length": str(len(record)),
                    "filename": name,
                }
                index_lines.append(
                    f"org,example)/ 2024 {json.dumps(location | {'url': f'{name}/{i}'})}\n"
                )
        index = b"".join(gzip.compress(line.encode()) for line in index_lines)
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 5], ids=["zip", "zip64"])
def test_read_directory_matches_stdlib_zipfile(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "empty": b"",
        "dir/é.txt": generate_text(400_000, 1).encode(),
        "last": b"PK\x01\x02" * 9,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i, (name, content) in enumerate(contents.items()):
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED
            )
        archive.comment = (
            b"a comment that holds PK\x05\x06, the signature of the end record"
        )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit == 5)

    file = pa.BufferReader(buffer.getvalue())
    members = read_directory(file)
    expected = [
        (
            info.filename,
            info.compress_type,
            info.file_size,
            info.compress_size,
            info.header_offset,
        )
        for info in archive.filelist
    ]
    assert members == expected
    assert {
        member.name: b"".join(iter_member_blocks(file, member)) for member in members
    } == contents


@pytest.mark.parametrize(
    "data",
    [b"", b"PK\x05\x06", b"not a zip" * 9, b"PK\x05\x06" + b"\x01" * 16 + b"\0\0"],
)
def test_read_directory_rejects_invalid_zip(data):
    with pytest.raises(ValueError):
        read_directory(pa.BufferReader(data))


def test_round_trips_edge_case_pages(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc_reader, "STRETCH_BYTES", 20_000)
    duplicate_html = "é" * 50
    long_html = generate_text(500_000, 1)
    pages = [
        (
            n,
            f"https://www.example.org/{n}",
            duplicate_html if n % 3 else generate_text(50, n),
        )
        for n in range(4, 600)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/x y\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    pages += [
        (700, "u", long_html),
        (701, "u", "x" * 99),
        (702, "u", "x" * 99),
        (None, "u", duplicate_html),
        pages[0],
        pages[1],
    ]
    output_dir = tmp_path / "a folder"
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, pages), "digest", "payload", "size"
    ).repartition(3)
    assert write_packages(pages_df, str(output_dir), CAPTURE_TIME).groupBy().sum(
        "records"
    ).first()[0] == len(pages)

    records = read_records(read_index(spark, str(output_dir))).collect()
    payloads_by_id = {
        row.headers["warc-record-id"]: row.payload
        for row in records
        if row.record_type == "response"
    }
    actual = [
        (
            row.headers.get("page-id"),
            row.record_type,
            payloads_by_id.get(row.headers.get("warc-refers-to"), row.payload),
        )
        for row in records
    ]
    expected = [
        (
            n and str(n),
            "revisit" if html == duplicate_html and n != 4 else "response",
            (html or "").encode(),
        )
        for n, _, html in pages
    ]
    assert_same_rows(actual, expected)
    assert all(row.payload == b"" for row in records if row.record_type == "revisit")
    assert {"urn:page:1", "http://a/x%20y%0D%0AWARC-Type:%20forged"} < {
        row.url for row in records
    }
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_reads_third_party_packages_selectively_and_reports_corrupt_records(
    spark, tmp_path
):
    response = make_warc_record(
        "response",
        b"HTTP/1.1 404 Not Found\r\nVia: a\r\nvia: b\r\n\r\ngone",
        "application/http",
    )
    resource = make_warc_record("resource", b"plain\r\n\r\ntext", "text/plain")
    # The last two records are intentionally truncated.
    truncated_records = [gzip.compress(response)[:-9], resource[:-1]]
    write_third_party_package(
        tmp_path / "a.wacz",
        {"one.warc": [resource], "two.warc.gz": [gzip.compress(response)]},
    )
    write_third_party_package(tmp_path / "b.zip", {"three.warc": truncated_records})
    index_df = read_index(spark, str(tmp_path))

    records_df = read_records(index_df).selectExpr(
        "url", "http_status", "string(payload)", "error IS NOT NULL"
    )
    valid_rows = [
        ("http://example.org/resource", None, "plain\r\n\r\ntext", False),
        ("http://example.org/response", 404, "gone", False),
    ]
    assert_same_rows(records_df, valid_rows + [(None, None, None, True)] * 2)
    assert [
        row.http_headers
        for row in read_records(index_df.filter("url LIKE 'two%'")).collect()
    ] == [{"via": "a, b"}]


def test_deflated_archive_raises_error_with_package_name(spark, tmp_path):
    write_third_party_package(
        tmp_path / "packed.wacz", {"one.warc": [b"WARC/1.0"]}, zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match=r"packed\.wacz.*must be stored"):
        read_index(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_packages(
            create_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURE_TIME
        ).collect()
        == []
    )
    assert read_records(read_index(spark, str(tmp_path))).collect() == []
