"""Write web pages as WARC records to indexed ZIP64 packages (WACZ), deduplicating payloads."""

import gzip
import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from driftwell.llm.steps import store, stored_result
from driftwell.llm.task_files import new_folder, published
from driftwell.operators.frames import named_columns
from driftwell.operators.skew import join_groups

MIN_REVISIT_BYTES = 100
# WARC extension headers: the record's page_id and, for a revisit, the page_id of the record that holds the payload.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

_GZIP_LEVEL = 3
_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str
    size: int
    original: int | None
    payload: bytes


@stored_result
def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder. Return each `package` and its `records` count.

    The payload is the untruncated html in UTF-8, or empty if html is null. Payloads of at least `min_revisit_bytes`
    are deduplicated: the row with the smallest page_id becomes a response record and the rest become revisit records.
    Rows tied for the smallest page_id all become responses, and null page_ids sort last. A missing url is replaced by
    a URN, and whitespace and control characters in a url are percent-encoded. Other columns are ignored. Empty input
    produces no packages.
    """
    uri = new_folder(pages.sparkSession, folder)
    payload_sql = "binary(coalesce(html, ''))"
    payloads = pages.select(
        "page_id",
        "url",
        *named_columns(
            payload=payload_sql,
            digest=f"sha2({payload_sql}, 256)",
            size=f"length({payload_sql})",
        ),
    )
    by_digest = payloads.filter(f"size >= {min_revisit_bytes}").groupBy("digest")
    duplicates = store(
        by_digest.agg(*named_columns(first="min(page_id)", members="count(*)")).filter(
            "members > 1"
        )
    )
    joined = join_groups(
        payloads, duplicates, ["digest"], spread_by="page_id, url", how="left"
    )
    joined = joined.select("*", *named_columns(original="nullif(first, page_id)"))
    records = joined.selectExpr(
        *_Page._fields[:-1], "IF(original IS NULL, payload, X'') AS payload"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Page(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():06}.wacz"
            with published(uri, name) as stream, zipfile.ZipFile(
                stream, "w"
            ) as package:
                count = _write_package_contents(
                    package, itertools.chain([first_row], rows), captured_at
                )
            yield pa.record_batch({"package": [f"{uri}/{name}"], "records": [count]})

    return records.mapInArrow(write_partition, "package string, records long")


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterable[_Page], captured_at: datetime
) -> int:
    """Stream the records into one ZIP member, add the sorted index and the manifest, and return the record count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = _target_uri(page)
            record = gzip.compress(
                _serialize_record(page, url, date), _GZIP_LEVEL, mtime=0
            )
            fields = {
                "url": url,
                "mime": "text/html" if page.original is None else "warc/revisit",
                "status": "200",
                "digest": f"sha256:{page.digest}",
                "length": len(record),
                "offset": offset,
                "filename": _ARCHIVE_NAME,
            }
            index.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(fields)}\n".encode()
            )
            offset += len(record)
            yield record

    resources = [_add_member(package, f"archive/{_ARCHIVE_NAME}", iter_records())]
    resources.append(_add_member(package, "indexes/index.cdxj", sorted(index)))
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index)


def _add_member(package: zipfile.ZipFile, path: str, blocks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for block in blocks:
            digest.update(block)
            size += member.write(block)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialize_record(page: _Page, url: str, date: str) -> bytes:
    """Serialize a WARC record. Revisits keep the HTTP headers, so payload length and digest need no extra lookup."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page.size,
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + page.payload
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page.page_id, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        PAGE_FIELD: page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page.original is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page.original, page.digest),
            ORIGINAL_PAGE_FIELD: page.original,
        }
    return _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _target_uri(page: _Page) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f<>]",
        lambda match: quote(match[0]),
        page.url or f"urn:page:{page.page_id}",
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT key for sorting indexes: lowercased, with the scheme removed and host labels reversed."""
    host, path_and_query = re.fullmatch(
        r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^#]*).*", url.lower()
    ).groups()
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:')}){path_and_query or '/'}"
