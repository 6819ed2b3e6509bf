import os
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from driftwell.llm import token_store, tokens, words
from driftwell.llm.elias_fano import EliasFano, encode
from driftwell.llm.steps import WorkerSingleton
from driftwell.llm.token_store import TokenPart, read_token_store, write_token_store
from driftwell.llm.tokens import Encoder, count_tokens
from driftwell.session import session_setting
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "'s", " ", "\n", "\x0b", "\x1c", "\x85", " ", "́", "Σ", "İ", "e"]
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=40),
    st.integers(1, 30),
)
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_sorted_sequences(values, repeats):
    values = sorted(values * repeats)
    encoded = EliasFano(encode(np.array(values, np.uint64)))
    assert list(encoded) == values == encoded.values(0, len(values)).tolist()
    assert (
        encoded.values(len(values) // 3, len(values) // 2).tolist()
        == values[len(values) // 3 : len(values) // 2]
    )


def test_encoded_offsets_have_near_optimal_size():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 100_000))
    assert 8 * len(encode(offsets)) / len(offsets) < np.log2(1_000) + 2.3


@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5)).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None)
def test_encoding_matches_reference_tokenizer_on_full_texts(encoders, texts):
    encoder, tokenizer = encoders
    [(ids, offsets)] = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = Encoder(tokenizer.to_str())
    text = " ".join(f"Word{n}," for n in range(3_000))
    with mock.patch.object(encoder, "_tokenizer", wraps=tokenizer) as tokenizer_spy:
        [(ids, _)] = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        0
        < sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 100
    )


@pytest.mark.parametrize(
    "vocabulary",
    [
        {"?": 0, "a": 1, "b": 2, "^": 3},
        {"?": 3, "a": 1, "b": 2},
        {"?": 3, "a": 1, "b": 2, "^": 0},
    ],
    ids=["divider_known", "divider_unknown", "divider_across_two_ids"],
)
@pytest.mark.parametrize("texts", [["a", "b"], ["b", "a"], ["a ^", "b^ c", "^a b"]])
def test_separator_collisions_do_not_change_token_ids(vocabulary, texts):
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    [(ids, offsets)] = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["two_bytes", "four_bytes"])
def test_round_trips_edge_cases_across_multiple_parts(
    spark, monkeypatch, tmp_path, end_id
):
    monkeypatch.setattr(token_store, "_DOCUMENTS_PER_SELECT", 70)
    monkeypatch.setattr(token_store, "_TOKENS_PER_READ", 500)
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 10_000)
    rows = make_edge_case_rows(50_000) + [
        (3 * n, generate_text(n % 20, n)) for n in range(2_500)
    ]
    store_dir = str(tmp_path / "a store")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        manifest_df = write_token_store(
            with_conflicting_columns(create_documents_df(spark, rows)),
            store_dir,
            get_tokenizer_path(),
            end_id,
        )
    stored_rows = read_token_store(spark, store_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 3
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(row.ids) for row in stored_rows]
    ).tolist()
    assert manifest_df.count() > 1
    assert_same_rows(
        count_tokens(create_documents_df(spark, rows), get_tokenizer_path()),
        [(doc_id, len(ids)) for doc_id, ids in expected],
    )


def test_supports_random_access_to_documents(spark, tmp_path):
    rows = [(10 * n, generate_text(n % 9, n)) for n in range(1_000)]
    write_token_store(
        create_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(), 2
    )
    [path] = tmp_path.glob("*.tokens")
    part = TokenPart(pa.memory_map(str(path)))
    expected = [*Tokenizer.from_file(get_tokenizer_path()).encode(rows[700][1]).ids, 2]
    assert part[700].tolist() == part.find(7_000).tolist() == expected
    assert [part.find(doc_id) for doc_id in (-1, 7_001, 10**6)] == [None] * 3
    with pytest.raises(ValueError, match="whole part"):
        TokenPart(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(), 2
        )


def test_count_tokens_does_not_encode_words_individually(spark, monkeypatch):
    def make_multiword_only_encoder(tokenizer_json: str) -> Encoder:
        encoder = Encoder(tokenizer_json)
        original_packed_ids = encoder._packed_ids
        encoder._packed_ids = lambda texts: original_packed_ids(
            [text if b" " in text else b"" for text in texts]
        )
        return encoder

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [(1, " ".join(f"word{n}" for n in range(1_000)))]
    monkeypatch.setattr(
        tokens,
        "shared_encoder",
        lambda *_: WorkerSingleton(
            spark, make_multiword_only_encoder, tokenizer.to_str()
        ),
    )
    expected = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(create_documents_df(spark, rows), get_tokenizer_path()), expected
    )


def test_handles_empty_input(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 2
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
