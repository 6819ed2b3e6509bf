"""Find and remove the passages of benchmark items that have leaked into training documents.

The benchmark's word n-grams are broadcast as a set of hashes. Every window of every document is looked up in it, and
each hash match is verified word by word. The documents are never shuffled.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from driftwell.llm.steps import WorkerSingleton, nest_row, store, total, unnest_row
from driftwell.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    window_coverage_mask,
    find_matching_indices,
    offsets_from_sizes,
    window_hashes,
    word_chunks,
)
from driftwell.operators.frames import named_columns

WINDOW_WORDS = 10
# A benchmark with more text than this is split into blocks, and the documents are scanned once per block.
BROADCAST_BYTES = 32 << 20

_BYTES_PER_ITEM = 16


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Flag the words of each document that are covered by a window of a benchmark item (`item_id`, `text`).

    Returns the documents with `n_words`, `n_hit`, the `spans` of matched words (zero-based `start`, exclusive `end`),
    the sorted matching `item_ids`, and `clean_text`, the text with those spans removed. Words are runs of digits,
    letters and non-ASCII characters, with A to Z lowercased. A window is `window` consecutive words of an item, or the
    whole item if it is shorter.

    Texts are never truncated, and a null text has no words. Each row is evaluated independently, on its text alone.
    `item_ids` is deduplicated, and an item with a null item_id flags words but is not listed.
    """
    result_columns = {
        name: name for name in ("n_words", "n_hit", "spans", "item_ids", "clean_text")
    }
    return unnest_row(
        _scan_for_contamination(documents, benchmark, window), **result_columns
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove either the "documents" in which `find_contamination` flags any word, or only the flagged "spans"."""
    if remove not in ("documents", "spans"):
        raise ValueError('Remove either "documents" or "spans"')
    scanned = _scan_for_contamination(documents, benchmark, window)
    return (
        unnest_row(scanned.filter("n_hit = 0"))
        if remove == "documents"
        else unnest_row(scanned, text="clean_text")
    )


def _scan_for_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    items = benchmark.select("item_id", "text").filter("text != ''")
    id_type = items.schema["item_id"].dataType.simpleString()
    empty_results = named_columns(
        spans="CAST(array() AS array<struct<start int, end int>>)", item_ids="array()"
    )
    rows = nest_row(documents).select("row", *empty_results)
    for block_idx, block in enumerate(_split_broadcast_blocks(items)):
        index = WorkerSingleton(
            items.sparkSession, _BenchmarkIndex, block.toArrow(), window
        )
        rows = (
            store(rows.select("row", "spans", "item_ids")) if block_idx else rows
        ).select("*", _match_block(index, id_type))
        rows = rows.select(
            "row",
            *(f"found.{name}" for name in ("n_words", "n_hit", "spans")),
            *named_columns(
                item_ids="sort_array(array_union(item_ids, found.item_ids))",
                clean_text="coalesce(string(found.shortened), row.text)",
            ),
        )
    return rows


def _split_broadcast_blocks(items: DataFrame) -> Iterator[DataFrame]:
    """Split the items into blocks that each fit the broadcast size limit or contain a single item."""
    size_expr = f"octet_length(text) + {_BYTES_PER_ITEM}"
    num_blocks = math.ceil(total(items, size_expr) / BROADCAST_BYTES)
    if num_blocks <= 1:
        yield items
        return
    items = store(items.distinct())
    for num_blocks in (
        math.ceil(num_blocks * 1.25**attempt) for attempt in itertools.count(1)
    ):
        block_id = expr(f"pmod(xxhash64(item_id, text), {num_blocks})")
        block_sizes = (
            items.groupBy(block_id.alias("block"))
            .agg(*named_columns(size=f"sum({size_expr})", items="count(*)"))
            .collect()
        )
        if all(row.size <= BROADCAST_BYTES or row["items"] == 1 for row in block_sizes):
            yield from (items.filter(block_id == row.block) for row in block_sizes)
            return


def _match_block(index: WorkerSingleton, id_type: str) -> Column:
    """Return the `found` column: a row's matches in one benchmark block, merged with the spans from earlier blocks."""
    spans_type = "array<struct<start int, end int>>"

    @arrow_udf(
        f"n_words long, n_hit long, spans {spans_type}, item_ids array<{id_type}>, shortened binary"
    )
    def scan_texts(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        results = []
        for row_slice, words in word_chunks(texts, NON_ALPHANUMERIC, lower=True):
            hit_mask, item_ids = index.get().search(words)
            for text_idx, (text_mask, text_spans) in enumerate(
                zip(words.by_text(hit_mask), previous_spans[row_slice].to_pylist())
            ):
                for span in text_spans:
                    text_mask[span["start"] : span["end"]] = True
                if hit_count := int(text_mask.sum()):
                    boundaries = np.flatnonzero(
                        np.diff(text_mask, prepend=False, append=False)
                    ).tolist()
                    spans = list(itertools.batched(boundaries, 2))
                    results.append(
                        (
                            len(text_mask),
                            hit_count,
                            spans,
                            item_ids[text_idx] - {None},
                            words.without(text_idx, text_mask),
                        )
                    )
                else:
                    results.append((len(text_mask), 0, [], [], None))
        fields = {
            "n_words": pa.int64(),
            "n_hit": pa.int64(),
            "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            "item_ids": pa.list_(index.get().id_type),
            "shortened": pa.binary(),
        }
        return pa.array(results, pa.struct(fields))

    return scan_texts("row.text", "spans").alias("found")


class _WindowTable(NamedTuple):
    """The distinct windows of one length, sorted by hash.

    Window `n` starts at word `starts[n]` of the benchmark and occurs in `items[offsets[n] : offsets[n + 1]]`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    items: np.ndarray


class _BenchmarkIndex:
    """Index of the windows in a block of benchmark items, keyed by window length."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(
            items["text"].cast(pa.large_binary()).to_pylist(),
            NON_ALPHANUMERIC,
            lower=True,
        )
        self.id_type = items["item_id"].type
        self._item_ids = items["item_id"].to_pylist()
        self._numbers = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        self._words = words.ids
        self._windows = {}

        word_to_item = np.repeat(np.arange(len(items), dtype=np.int32), words.counts)
        lengths = np.minimum(words.counts, window)
        remaining_words = words.room()
        word_hashes = words.hashes()
        for length in set(lengths.tolist()) - {0}:
            hashes = window_hashes(word_hashes, length)
            starts = np.flatnonzero(
                (lengths[word_to_item] == length) & (remaining_words >= length)
            )
            starts = starts[np.argsort(hashes[starts])]
            first_indices = np.flatnonzero(
                np.append(
                    True,
                    ~_windows_equal(
                        words.ids, starts[1:], words.ids, starts[:-1], length
                    ),
                )
            )
            offsets = np.append(first_indices, len(starts))
            self._windows[length] = _WindowTable(
                hashes[starts[first_indices]],
                starts[first_indices],
                offsets,
                word_to_item[starts],
            )

    def search(self, words: Words) -> tuple[np.ndarray, list[set]]:
        """Return a mask of the matched words and, for each text, the ids of the matching items."""
        word_ids = np.array(
            [self._numbers.get(word, -1) for word in words.vocabulary], np.int32
        )[words.ids]
        remaining_words = words.room()
        word_hashes = words.hashes()
        unknown_prefix_sum = offsets_from_sizes(word_ids < 0)
        hit_mask = np.zeros(len(word_ids), bool)
        item_ids = [set() for _ in words.texts]
        for length, windows in self._windows.items():
            starts = np.flatnonzero(remaining_words >= length)
            starts = starts[
                unknown_prefix_sum[starts + length] == unknown_prefix_sum[starts]
            ]
            probe_indices, window_indices = find_matching_indices(
                window_hashes(word_hashes, length)[starts], windows.hashes
            )
            verified = _windows_equal(
                word_ids,
                starts[probe_indices],
                self._words,
                windows.starts[window_indices],
                length,
            )
            starts = starts[probe_indices][verified]
            window_indices = window_indices[verified]

            hit_mask |= window_coverage_mask(starts, length, len(word_ids))
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            for text_idx, window_idx in set(
                zip(text_indices.tolist(), window_indices.tolist(), strict=True)
            ):
                item_indices = windows.items[
                    windows.offsets[window_idx] : windows.offsets[window_idx + 1]
                ]
                item_ids[text_idx].update(
                    self._item_ids[item_idx] for item_idx in item_indices.tolist()
                )
        return hit_mask, item_ids


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
):
    """Return whether the windows of two sequences are equal at each pair of start positions."""
    return np.all(
        [
            left[left_starts + offset] == right[right_starts + offset]
            for offset in range(length)
        ],
        axis=0,
    )
