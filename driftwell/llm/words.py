"""The words of a batch of texts as arrays, for use inside tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The bytes between words: ASCII white space, or everything in ASCII but letters and digits.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Texts are worked on in chunks of about this size. A longer text is never cut.
CHUNK_BYTES = 4 << 20
REMEMBERED_BYTES = 256 << 20

_ENTRY_BYTES = 130
# 2^64 divided by the golden ratio, as a signed integer.
GOLDEN_RATIO_64 = np.int64(-0x61C8864680B583EB)


class Words:
    """The words of some UTF-8 texts, laid end to end.

    Word `n` is `vocabulary[ids[n]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = False
    ):
        joined = b" ".join([*texts, b""])
        inside = np.frombuffer(
            joined.translate(bytes(code not in separators for code in range(256))), bool
        )
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.texts = texts
        self._starts = edges[0::2]
        self._ends = edges[1::2]
        self._text_starts = offsets_from_sizes([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)

        letters = (joined.lower() if lower else joined).translate(None, separators)
        buffers = [
            None,
            pa.py_buffer(offsets_from_sizes(self._ends - self._starts)),
            pa.py_buffer(letters),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), buffers
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary: list[bytes] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Cut one value per word into one array per text."""
        return (
            values[start:end] for start, end in itertools.pairwise(self.bounds.tolist())
        )

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct = map(
            xxhash.xxh3_64_intdigest, self.vocabulary, itertools.repeat(seed)
        )
        return np.fromiter(distinct, np.uint64, len(self.vocabulary)).view(np.int64)[
            self.ids
        ]

    def without(self, text: int, marked: np.ndarray) -> bytes:
        """One of the texts with each run of its marked words cut out. What stands around a run is kept."""
        edges = (
            np.flatnonzero(np.diff(marked, prepend=False, append=False))
            + self.bounds[text]
        )
        cuts = (
            np.column_stack([self._starts[edges[0::2]], self._ends[edges[1::2] - 1]])
            - self._text_starts[text]
        )
        kept = itertools.batched([0, *cuts.ravel().tolist(), None], 2)
        return b"".join(self.texts[text][start:end] for start, end in kept)


def word_chunks(
    texts: pa.Array,
    separators: bytes = WHITESPACE,
    lower: bool = False,
    chunk_bytes: int | None = None,
) -> Iterator[tuple[slice, Words]]:
    """Split a column of texts chunk by chunk, giving each chunk's rows and words. Null has no words."""
    encoded = texts.cast(pa.large_binary())
    for rows in slice_by_budget(
        pc.binary_length(encoded).fill_null(0).to_numpy() + 1,
        chunk_bytes or CHUNK_BYTES,
    ):
        yield rows, Words(
            [text or b"" for text in encoded[rows].to_numpy(zero_copy_only=False)],
            separators,
            lower,
        )


def slice_by_budget(sizes: Iterable[int], budget: int) -> list[slice]:
    """Cut items into runs that exceed the budget by their last item at most."""
    offsets = offsets_from_sizes(sizes)
    starts = np.flatnonzero(np.diff(offsets[:-1] // budget, prepend=-1)).tolist()
    return [
        slice(start, end)
        for start, end in itertools.pairwise([*starts, len(offsets) - 1])
    ]


def offsets_from_sizes(sizes: Iterable[int]) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_matching_indices(
    values: np.ndarray, ordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places in `values` and in the sorted `ordered` of every two equal elements."""
    first = ordered.searchsorted(values)
    counts = ordered.searchsorted(values, side="right") - first
    asked = np.repeat(np.arange(len(values)), counts)
    return (
        asked,
        first[asked] + np.arange(len(asked)) - offsets_from_sizes(counts)[asked],
    )


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """For each place, a hash of the `length` values from there on, or of as many as are left."""
    hashes = values.astype(np.int64)
    for shift in range(1, min(length, len(values))):
        head = hashes[:-shift]
        head *= GOLDEN_RATIO_64
        head ^= (head.view(np.uint64) >> 32).view(np.int64)
        head += values[shift:]
    return hashes


def window_coverage_mask(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of `count` words lie in a window of `length` words that begins at one of `starts`."""
    changes = np.bincount(starts, minlength=count + 1) - np.bincount(
        starts + length, minlength=count + 1
    )
    return np.cumsum(changes[:count]) > 0


class WordCache:
    """Remembers what a costly function of a list of words gave for each. Once full, it starts afresh."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable]):
        self._compute = compute
        self._known = {}
        self._bytes = 0

    def __call__(self, words: list[bytes]) -> list:
        if self._bytes > REMEMBERED_BYTES:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, words))
        places = [place for place, result in enumerate(results) if result is None]
        unknown = [words[place] for place in places]
        for place, word, result in zip(
            places, unknown, self._compute(unknown), strict=True
        ):
            results[place] = self._known[word] = result
        self._bytes += _ENTRY_BYTES * len(unknown) + 3 * sum(map(len, unknown))
        return results
