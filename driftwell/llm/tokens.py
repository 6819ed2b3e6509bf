"""Tokenize text inside Spark tasks, using a tokenizer file from the `tokenizers` library."""

import itertools
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from driftwell.llm.steps import WorkerSingleton
from driftwell.llm.words import WHITESPACE, WordCache, word_chunks

_CHUNK_BYTES = 1 << 20
_TEXTS_PER_CALL = 2_000
_WORDS_PER_LINE = 64
_ID_BYTES = np.uint32().nbytes
# A rare single-token word, used to delimit words in the encoded output.
_SEPARATOR = b" ^ "
_PROBE_WORDS = ["It's", "12", "naïve,", "\u0301ΟΔΟΣ", "(x)", "'s"]


class Encoder:
    """Tokenizer wrapper that disables special tokens, padding and truncation.

    If the tokenizer ignores whitespace, a text's token ids are the concatenation of its words' ids. In that case each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        [self._divider_id] = self._packed_ids([_SEPARATOR])
        self._by_word = (
            WordCache(self._packed_word_ids) if self._drops_blanks() else None
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (concatenated token ids, text offsets) for each chunk of texts. Null texts produce no tokens."""
        for _, words in word_chunks(texts, chunk_bytes=_CHUNK_BYTES):
            if self._by_word:
                encoded_vocab = pa.array(
                    self._by_word(words.vocabulary), pa.large_binary()
                )
                packed_ids = encoded_vocab.take(words.ids)
                bounds = words.bounds
            else:
                packed_ids = pa.array(self._packed_ids(words.texts), pa.large_binary())
                bounds = slice(None)
            _, offsets, data = packed_ids.buffers()
            offsets = (
                np.frombuffer(offsets, np.int64, len(packed_ids) + 1)[bounds]
                // _ID_BYTES
            )
            yield np.frombuffer(data, np.uint32, offsets[-1]), offsets

    def _packed_ids(self, texts: list[bytes]) -> list[bytes]:
        batches = itertools.batched(
            (text.decode(errors="replace") for text in texts), _TEXTS_PER_CALL
        )
        encoded = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for encoding in itertools.chain.from_iterable(encoded)
        ]

    def _packed_word_ids(self, words: list[bytes]) -> list[bytes]:
        """Encode words joined into lines, since the tokenizer's per-text overhead costs as much as encoding a word.

        Falls back to encoding word by word if a line's token ids do not split cleanly on the separator.
        """
        if len(self._divider_id) != _ID_BYTES:
            return self._packed_ids(words)
        packed_ids = []
        for line in itertools.batched(words, _WORDS_PER_LINE):
            segments = self._packed_ids([_SEPARATOR.join(line)])[0].split(
                self._divider_id
            )
            is_aligned = len(segments) == len(line) and not any(
                size % _ID_BYTES for size in set(map(len, segments))
            )
            packed_ids += segments if is_aligned else self._packed_ids(list(line))
        return packed_ids

    def _drops_blanks(self) -> bool:
        words = [word.encode() for word in _PROBE_WORDS]
        probe_texts = [
            sep.join([b"", *words, b""])
            for sep in [WHITESPACE, *map(bytes, zip(WHITESPACE))]
        ]
        return set(self._packed_ids(probe_texts)) == {b"".join(self._packed_ids(words))}


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> WorkerSingleton:
    """Return a per-worker `Encoder`. The tokenizer file is read on the driver, so executors do not need a copy."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id and `n_tokens` per row. The count includes one end token, so it is 1 for null or empty text."""
    encoder = shared_encoder(documents.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.diff(offsets) + 1 for _, offsets in encoder.get().encode(texts)]
            )
        )

    return documents.select("doc_id", token_count_udf("text").alias("n_tokens"))
