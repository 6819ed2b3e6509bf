"""Read a directory of JSON files as one batch. Supports JSON Lines, arrays of objects and column-oriented JSON.

Spark's schema inference sorts columns by name and treats timestamps and large integers differently. Instead, records
are parsed once and materialized for both schema inference and value extraction. JSON Lines files are split across
tasks. Any other file is streamed by a single task, which only splits it into fragments: array elements or column
cells. A shuffle then distributes the elements and groups the cells into records, so parsing runs in parallel.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from driftwell.errors import BatchParseError
from driftwell.files import MEGABYTE, get_arrow_file_system
from driftwell.functions import json_text
from driftwell.functions.inference import is_time_column_name, json_type_flags
from driftwell.functions.syntax import literal
from driftwell.operators.frames import named_columns, with_computed
from driftwell.operators.placement import broadcast_if_small
from driftwell.session import materialize
from driftwell.sources.json_documents import split_json_document
from driftwell.sources.text_batch import TextRows

_FRAGMENT_SCHEMA = "path string, length long, position long, kind string, text string"
_FRAGMENTS_PER_BATCH = 10_000
_MAX_SKIPPED_LINE_BYTES = 256 * MEGABYTE
_NON_BLANK_PATTERN = literal(r"\S")


def read_json_rows(
    spark: SparkSession, path: str, file_filter: str = "true"
) -> list[TextRows]:
    """Read records from the files under `path` that match `file_filter`, preserving source column order.

    Raises if any file is unparsable or not UTF-8.
    """
    records = materialize(_read_records(spark, path, file_filter))
    type_flags = _collect_type_evidence(records)
    if not type_flags:
        return []
    tagged_df = with_computed(
        records,
        tagged=f"array({', '.join(f'record[{literal(name)}]' for name in type_flags)})",
    )
    text_df = tagged_df.selectExpr(
        *(json_text.text(f"tagged[{index}]") for index in range(len(type_flags)))
    )
    return [TextRows(text_df, type_flags)]


def _read_records(spark: SparkSession, path: str, file_filter: str) -> DataFrame:
    """Return one row per record with its file path, `position` in the file and tagged values (null if invalid)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .filter(file_filter)
    )
    files = listing.selectExpr("_metadata.file_path AS path", "length")
    fragments = materialize(files.mapInArrow(_split_files, _FRAGMENT_SCHEMA))
    kinds = {row.kind for row in fragments.select("kind").distinct().collect()}

    text_df = fragments.filter("kind IN ('record', 'broken')").select(
        "path", "position", "text"
    )
    text_df = text_df.repartition("path", "position")
    if "cell" in kinds:
        text_df = text_df.union(
            _assemble_rows_from_cells(fragments.filter("kind = 'cell'"))
        )
    if "lines" in kinds:
        text_df = _read_json_lines(spark, path, file_filter, fragments).union(text_df)
    record_expr = json_text.deduplicate_keys(
        json_text.parse("try_validate_utf8(text)", "map<string, string>")
    )
    return text_df.select("path", "position", *named_columns(record=record_expr))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = get_arrow_file_system(file["path"])
        open_file = partial(file_system.open_input_stream, path)
        positions = itertools.count()
        with open_file() as stream:
            for fragments in itertools.batched(
                split_json_document(stream, open_file), _FRAGMENTS_PER_BATCH
            ):
                kinds, texts = (
                    pa.array(column, pa.string()) for column in zip(*fragments)
                )
                metadata = {
                    name: pa.repeat(value, len(fragments))
                    for name, value in file.items()
                }
                metadata["position"] = pa.array(
                    itertools.islice(positions, len(fragments)), pa.int64()
                )
                yield pa.record_batch(metadata | {"kind": kinds, "text": texts})


def _read_json_lines(
    spark: SparkSession, path: str, file_filter: str, fragments: DataFrame
) -> DataFrame:
    # The semi join drops non-JSON Lines files. Large ones could be one huge line, so filter by path to avoid opening them.
    oversized = (
        fragments.filter(f"kind != 'lines' AND length > {_MAX_SKIPPED_LINE_BYTES}")
        .select("path")
        .distinct()
        .collect()
    )
    scan = spark.read.text(path, recursiveFileLookup=True).filter(file_filter)
    lines = scan.selectExpr("_metadata.file_path AS path", "value AS text").filter(
        f"text RLIKE {_NON_BLANK_PATTERN}"
    )
    jsonl_paths = broadcast_if_small(
        materialize(fragments.filter("kind = 'lines'").select("path"))
    )
    filtered = lines.filter(~col("path").isin(*(row.path for row in oversized)))
    numbered = filtered.selectExpr(
        "path", "monotonically_increasing_id() AS position", "text"
    )
    return numbered.join(jsonl_paths, "path", "left_semi")


def _assemble_rows_from_cells(cells: DataFrame) -> DataFrame:
    """Group cells by file and row key into one JSON object string per row."""
    keyed = cells.select("path", "position", split("text", "\t", 2).alias("parts"))
    members = "array_join(sort_array(collect_list(struct(position, parts[1] AS member))).member, ',')"
    grouped = keyed.groupBy("path", *named_columns(row_key="parts[0]"))
    return grouped.agg(
        *named_columns(position="min(position)", text=f"concat('{{', {members}, '}}')")
    ).drop("row_key")


def _collect_type_evidence(records: DataFrame) -> dict[str, int]:
    """Return each column's type inference flags, in order of first appearance across files and records."""
    members = with_computed(
        records.selectExpr(
            "path",
            "position",
            "record IS NULL AS is_broken",
            "posexplode_outer(record) AS (place, name, value)",
        ),
        kind=json_text.kind("value"),
        text=json_text.text("value"),
    )
    flags_expr = json_type_flags("kind", "text", is_time_column_name("name"))
    per_file = members.groupBy("path", "is_broken", "name", "place").agg(
        *named_columns(first_seen="min(position)", evidence=f"bit_or({flags_expr})")
    )
    aggregates = named_columns(
        first_seen="min(struct(path, first_seen, place))",
        broken="min(IF(is_broken, path, NULL))",
        evidence="bit_or(evidence)",
    )
    columns = sorted(
        per_file.groupBy("name").agg(*aggregates).collect(),
        key=lambda column: column.first_seen,
    )
    if malformed_path := next(
        (column.broken for column in columns if column.broken), None
    ):
        raise BatchParseError(
            f"{malformed_path} does not hold valid JSON records in UTF-8"
        )
    return {
        column.name: column.evidence for column in columns if column.name is not None
    }
