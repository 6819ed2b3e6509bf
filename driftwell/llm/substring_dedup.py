"""Exact substring deduplication: remove passages that appear in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. Whatever a
passage's offsets in two documents, its first period therefore contains a word at a cover position in both
(Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking", 2003). Only the short anchors
at cover positions are compared across the whole corpus. Shared anchors are then extended to the full windows around
them, and those are compared. No document pairs are generated, so a passage that appears in a third of all documents
costs no more than any other.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, sort_array

from driftwell.llm.shared_keys import find_shared_keys
from driftwell.llm.steps import nest_row, store, stored_result, total, unnest_row
from driftwell.llm.words import Words, window_coverage_mask, window_hashes, word_chunks

WINDOW_WORDS = 13
PERIOD = 7

_BYTES_PER_WORD = 5


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, period: int = PERIOD
) -> DataFrame:
    """Remove from each text every sequence of `window` words that also appears in a document with a lower doc_id.

    Returns the documents with the deduplicated `text`, the original word count `n_words` and `n_removed`. Words are
    split on ASCII whitespace and compared without normalisation, using 128-bit hashes of whole windows. Windows are
    matched against the original input. A longer `period` gives fewer but shorter anchors without changing the result.

    Null texts stay null and have zero words. Long texts are never truncated. Duplicates within one text, or between
    rows with the same doc_id, are kept. Rows with a null doc_id are left unchanged and do not affect other rows.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must be between 1 and the window's length")

    @arrow_udf("n_words long, n_removed long, shortened binary")
    def remove_windows(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        results = []
        for rows, words in word_chunks(texts):
            starts = _find_window_starts(words, window, duplicate_hashes[rows])
            for text_idx, is_duplicate in enumerate(
                words.by_text(window_coverage_mask(starts, window, len(words.ids)))
            ):
                num_removed = int(is_duplicate.sum())
                results.append(
                    (
                        len(is_duplicate),
                        num_removed,
                        words.without(text_idx, is_duplicate) if num_removed else None,
                    )
                )
        fields = {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "shortened": pa.binary(),
        }
        return pa.array(results, pa.struct(fields))

    duplicates_df = _find_duplicate_windows(
        documents, _Anchors(window, period, difference_cover(period))
    )
    joined_df = nest_row(documents).join(
        duplicates_df, expr("row.doc_id = owner"), "left"
    )
    return unnest_row(
        joined_df.select("row", remove_windows("row.text", "keys").alias("cut")),
        text="coalesce(string(cut.shortened), row.text)",
        n_words="cut.n_words",
        n_removed="cut.n_removed",
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Greedily build a small difference cover modulo `period`. For example, a period of 7 gives (0, 1, 3)."""

    def count_differences(residues: tuple[int, ...]) -> int:
        return len(
            {
                (left - right) % period
                for left, right in itertools.product(residues, repeat=2)
            }
        )

    cover = (0,)
    while count_differences(cover) < period:
        cover = max(
            ((*cover, residue) for residue in range(period)), key=count_differences
        )
    return cover


class _Anchors(NamedTuple):
    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def length(self) -> int:
        """The maximum anchor length that fits in a window from any start position in its first period."""
        return self.window - self.period + 1

    def at_cover(self, words: Words) -> np.ndarray:
        position = np.repeat(words.counts, words.counts) - words.room()
        return np.isin(np.arange(self.period), self.cover)[position % self.period]

    def entries(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the owner and hash of every anchor."""
        for rows, words in word_chunks(batch["text"]):
            is_anchor = self.at_cover(words) & (words.room() >= self.length)
            owners = np.repeat(batch["owner"][rows].to_numpy(), words.counts)
            yield np.column_stack(
                [
                    owners[is_anchor],
                    window_hashes(words.hashes(), self.length)[is_anchor],
                ]
            )

    def extensions(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the owner and two hashes of every window that has a shared anchor in its first period."""
        for rows, words in word_chunks(batch["text"]):
            anchor_starts = _find_window_starts(words, self.length, batch["keys"][rows])
            anchor_starts = anchor_starts[self.at_cover(words)[anchor_starts]]
            max_offset = self.period - 1
            is_candidate = window_coverage_mask(
                anchor_starts, self.period, len(words.ids) + max_offset
            )[max_offset:] & (words.room() >= self.window)
            owners = np.repeat(batch["owner"][rows].to_numpy(), words.counts)
            hashes = (
                window_hashes(words.hashes(seed), self.window)[is_candidate]
                for seed in (0, 1)
            )
            yield np.column_stack([owners[is_candidate], *hashes])


@stored_result
def _find_duplicate_windows(documents: DataFrame, anchors: _Anchors) -> DataFrame:
    """Return, for each `owner`, the hashes of its windows that also appear in a document with a lower doc_id."""
    texts_df = documents.selectExpr("bigint(doc_id) AS owner", "text").dropna()
    estimated_words = total(texts_df, "octet_length(text)") // _BYTES_PER_WORD
    shared_anchors_df = store(
        _collect_keys_by_owner(
            find_shared_keys(
                texts_df,
                anchors.entries,
                estimated_words * len(anchors.cover) // anchors.period,
            )
        )
    )
    max_windows = min(
        estimated_words, total(shared_anchors_df, "size(keys)") * anchors.period
    )
    candidates_df = texts_df.join(shared_anchors_df, "owner")
    duplicates_df = find_shared_keys(
        candidates_df,
        anchors.extensions,
        max_windows,
        key_columns=2,
        except_lowest=True,
    )
    return _collect_keys_by_owner(store(duplicates_df))


def _collect_keys_by_owner(keys_df: DataFrame) -> DataFrame:
    # An owner's keys are spread across many buckets, so map-side aggregation would not reduce the shuffle.
    return (
        keys_df.repartition("owner")
        .groupBy("owner")
        .agg(sort_array(collect_list("key")).alias("keys"))
    )


def _find_window_starts(words: Words, length: int, keys: pa.Array) -> np.ndarray:
    """Return the start positions of the `length`-word windows whose hash is in their text's sorted `keys`."""
    is_match = np.zeros(len(words.ids), bool)
    hashes = words.by_text(window_hashes(words.hashes(), length))
    for text_hashes, text_matches, text_keys in zip(
        hashes, words.by_text(is_match), keys, strict=True
    ):
        if text_keys.is_valid:
            sorted_keys = text_keys.values.to_numpy()
            text_matches[:] = (
                sorted_keys.take(sorted_keys.searchsorted(text_hashes), mode="clip")
                == text_hashes
            )
    return np.flatnonzero(is_match & (words.room() >= length))
