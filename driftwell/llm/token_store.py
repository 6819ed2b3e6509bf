"""Store a tokenized corpus as one flat array of token ids, in files that a trainer can memory-map.

A store is a folder of `part-N.tokens` files in ascending doc_id order, plus a Parquet `manifest` that is written last.
Each part contains little-endian token ids, then the document offsets and doc_ids (both Elias-Fano encoded), and a
footer. An encoded offset takes about 12 bits instead of 64.
"""

import bisect
from collections.abc import Iterator
from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from driftwell.llm.elias_fano import EliasFano, encode
from driftwell.llm.steps import store
from driftwell.llm.task_files import (
    folder_uri,
    new_folder,
    open_random_access,
    published,
)
from driftwell.llm.tokens import shared_encoder
from driftwell.llm.words import offsets_from_sizes, slice_by_budget
from driftwell.session import get_shuffle_partitions

# Footer layout: minimum doc_id, byte sizes of the two Elias-Fano sequences, bytes per token id, magic bytes.
_FOOTER = "<qQQB7s"
_MAGIC = b"EFTOK01"
_DOCUMENTS_PER_SELECT = 4_096
_TOKENS_PER_READ = 2 << 20


def write_token_store(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, write a token store to a new folder, and return its manifest.

    Texts are never truncated, and a null or empty text yields only `end_id`. No rows are dropped. Duplicate doc_ids
    are ordered by text hash, and null doc_ids sort last. Other columns are ignored. Empty input produces a store with
    no part files.
    """
    uri = new_folder(documents.sparkSession, folder)
    encoder = shared_encoder(documents.sparkSession, tokenizer_file)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        id_type = np.dtype(
            "<u2" if max(encoder.get().largest_id, end_id) < 2**16 else "<u4"
        )
        lengths, doc_ids = [], []
        with published(uri, part_name(partition_id)) as stream:
            while batch is not None:
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                for ids, offsets in encoder.get().encode(batch["text"]):
                    stream.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                    lengths.append(np.diff(offsets) + 1)
                batch = next(batches, None)
            offsets = offsets_from_sizes(np.concatenate(lengths))
            stream.write(_encode_trailer(offsets, np.concatenate(doc_ids), id_type))
        yield pa.record_batch(
            {
                "part": [partition_id],
                "documents": [len(offsets) - 1],
                "tokens": offsets[-1:],
            }
        )

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts = sorted_texts.mapInArrow(
        write_part, "part long, documents long, tokens long"
    )
    return store(
        parts.selectExpr("*", "sum(tokens) OVER (ORDER BY part) - tokens AS start"),
        f"{folder}/manifest",
    )


def read_token_store(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: doc_id, `start` (global token offset), `n_tokens`, and `ids` including the end id.

    `ids` is an array column or, if `packed` is set, a binary column of unsigned 32-bit little-endian integers.
    """
    uri = folder_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_random_access(f"{uri}/{part_name(entry['part'])}") as file:
                    for doc_ids, offsets, ids in TokenPart(file).blocks():
                        columns = {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                        }
                        yield pa.record_batch(
                            columns
                            | {"ids": _split_ids_by_document(ids, offsets, packed)}
                        )

    manifest = spark.read.parquet(f"{folder}/manifest").repartitionById(
        get_shuffle_partitions(spark), expr("int(part)")
    )
    ids_type = "binary" if packed else "array<int>"
    return manifest.mapInArrow(
        read_parts, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def part_name(part: int) -> str:
    return f"part-{part:06}.tokens"


class TokenPart:
    """Reader for an open part file. A lookup by position or doc_id costs an Elias-Fano select and one range read."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - calcsize(_FOOTER)
        footer = file.read_at(calcsize(_FOOTER), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("Not a whole part of a token store")
        self._first_doc_id, offsets_size, doc_ids_size, id_bytes, _ = unpack(
            _FOOTER, footer
        )
        encoded = file.read_at(
            offsets_size + doc_ids_size, footer_offset - offsets_size - doc_ids_size
        )
        self._bounds = EliasFano(encoded[:offsets_size])
        self._doc_ids = EliasFano(encoded[offsets_size:])
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self._ids(*self._bounds.values(position, position + 2))

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this doc_id, or None if it is not in this part."""
        relative_id = doc_id - self._first_doc_id
        position = bisect.bisect_left(self._doc_ids, relative_id)
        return (
            self[position]
            if position < len(self._doc_ids) and self._doc_ids[position] == relative_id
            else None
        )

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in size-bounded blocks of (doc_ids, document offsets, concatenated token ids)."""
        for start in range(0, len(self), _DOCUMENTS_PER_SELECT):
            stop = min(start + _DOCUMENTS_PER_SELECT, len(self))
            offsets = self._bounds.values(start, stop + 1).view(np.int64)
            relative_ids = self._doc_ids.values(
                *(min(i, len(self._doc_ids)) for i in (start, stop))
            ).view(np.int64)
            null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
            doc_ids = pa.concat_arrays(
                [pa.array(relative_ids + self._first_doc_id), null_ids]
            )
            for rows in slice_by_budget(np.diff(offsets), _TOKENS_PER_READ):
                block_offsets = offsets[rows.start : rows.stop + 1]
                yield doc_ids[rows], block_offsets, self._ids(
                    block_offsets[0], block_offsets[-1]
                )

    def _ids(self, start: int, stop: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at(int(stop - start) * id_bytes, int(start) * id_bytes),
            self._id_type,
        )


def _encode_trailer(
    offsets: np.ndarray, doc_ids: np.ndarray, id_type: np.dtype
) -> bytes:
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    encoded = encode(offsets), encode((doc_ids - first_doc_id).view(np.uint64))
    return b"".join(
        [
            *encoded,
            pack(_FOOTER, first_doc_id, *map(len, encoded), id_type.itemsize, _MAGIC),
        ]
    )


def _split_ids_by_document(
    ids: np.ndarray, doc_offsets: np.ndarray, packed: bool
) -> pa.Array:
    offsets = (doc_offsets - doc_offsets[0]).astype(np.int32)
    ids = ids.astype("<u4")
    if not packed:
        return pa.ListArray.from_arrays(offsets, ids.view("<i4"))
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
