import random

import pytest

from driftwell.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
# The vocabulary, including the toxic words, is synthetic test data.
SYLLABLES = "ba de fi go ku la me ni po ru sa te".split()
TOXIC_WORDS = "grawlix snarfwit blorpish zonkhead".split()


def text(seed: int, toxic: bool, length: int = 120) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    for toxic_word in rng.sample(TOXIC_WORDS, 2 * toxic):
        words.insert(rng.randrange(length), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(n, n % 5 == 0)) for n in range(600)]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9_001, 1),
        (777_777, 1),
    ]
    documents_df = create_documents_df(
        spark, [*rows, *rows[:20], (9_001, None), (None, "ba")]
    )
    return train_toxicity(
        with_conflicting_columns(documents_df, "toxic", "fold"),
        create_df(spark, LABELS_SCHEMA, labels),
        max_examples=500,
    )


def test_classifies_unseen_documents(spark, model):
    documents_df = create_documents_df(
        spark,
        [(n, text(n, n % 2 == 0, length=5 + n % 400)) for n in range(1_000, 1_400)],
    )
    assert (
        score_toxicity(documents_df, model)
        .filter("predicted != int(doc_id % 2 = 0)")
        .count()
        <= 4
    )
    assert_same_rows(
        drop_toxic(documents_df, model),
        score_toxicity(documents_df, model)
        .filter("score < 0.3")
        .select(documents_df.columns),
    )


def test_detects_mixed_case_toxic_words_at_end_of_long_text(spark, model):
    long_text = text(1, toxic=False, length=100_000)
    rows = [(0, long_text), (1, f"{long_text} GRAWLIX, Snarfwit! zonkhead")]
    assert dict(
        score_toxicity(create_documents_df(spark, rows), model)
        .select("doc_id", "predicted")
        .collect()
    ) == {0: 0, 1: 1}


def score_texts(spark, model, *texts: str) -> list[float]:
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


def test_repeated_toxic_word_increases_score(spark, model):
    single_score, repeated_score = score_texts(
        spark,
        model,
        *(text(1, toxic=False) + " grawlix" * repeats for repeats in (1, 100)),
    )
    assert repeated_score > single_score


def test_dense_toxic_passage_increases_score_after_scattered_occurrences(spark, model):
    scattered_text = " ".join(
        f"{toxic_word} {text(n, toxic=False, length=2_000)}"
        for n, toxic_word in enumerate(TOXIC_WORDS)
    )
    baseline_score, score_with_passage = score_texts(
        spark, model, scattered_text, " ".join([scattered_text, *TOXIC_WORDS])
    )
    assert score_with_passage > baseline_score


def test_dictionaries_separate_toxic_and_ordinary_words(model):
    assert set(model.toxic_dictionary.split()) == set(TOXIC_WORDS)
    assert not set(model.ordinary_dictionary.split()) & set(TOXIC_WORDS)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = make_edge_case_rows()
    scored_rows = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()
    assert_same_rows([row[:2] for row in scored_rows], rows)
    assert_conflicting_columns_preserved(scored_rows)
    assert all(
        0 <= row.score < 0.3 and (row.score > 0) == bool((row.text or "").strip())
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0)], [(2, 1)], [(1, 1)]],
    ids=["none", "ordinary", "wordless", "toxic"],
)
def test_scores_are_zero_without_training_examples_of_both_classes(spark, labels):
    documents_df = create_documents_df(spark, [(1, text(1, toxic=True)), (2, "")])
    scored_df = score_toxicity(
        documents_df,
        train_toxicity(documents_df, create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert scored_df.select("score", "predicted").collect() == [(0.0, 0), (0.0, 0)]


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df,
            train_toxicity(empty_df, create_df(spark, LABELS_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
