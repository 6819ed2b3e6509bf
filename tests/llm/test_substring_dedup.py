import itertools
import random

import pytest

from driftwell.llm import words as words_module
from driftwell.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = (text or "").encode().split()
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        words = (text or "").encode().split()
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def summarize_results(rows) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in rows
    ]


@pytest.mark.parametrize("period", range(1, 60))
def test_difference_cover_covers_all_residues(period):
    cover = difference_cover(period)
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )
    assert len(cover) <= 1.5 * period**0.5 + 1


def test_finds_minimum_length_passage_at_every_offset_pair(spark):
    rows = []
    for case, (left_offset, right_offset, length) in enumerate(
        itertools.product(range(7), range(7), (12, 13))
    ):
        passage = generate_words(length, seed=case)
        rows.append(
            (2 * case, " ".join(generate_words(left_offset, 1_000 + case) + passage))
        )
        rows.append(
            (
                2 * case + 1,
                " ".join(
                    generate_words(right_offset, 2_000 + case)
                    + passage
                    + generate_words(case % 3, 3_000 + case)
                ),
            )
        )
    results = summarize_results(
        remove_repeated_passages(create_documents_df(spark, rows)).collect()
    )
    assert_same_rows(results, brute_force_substring_dedup(rows, 13))
    assert sum(row[2] for row in results) == 49 * 13


@pytest.mark.parametrize(("window", "period"), [(13, 7), (8, 8), (9, 1)])
def test_matches_brute_force_with_small_vocabulary(spark, monkeypatch, window, period):
    monkeypatch.setattr(words_module, "CHUNK_BYTES", 2_000)
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), generate_text(rng.randrange(80), seed, vocabulary=2))
        for seed in range(200)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, period
    )
    assert_same_rows(
        summarize_results(result_df.collect()),
        brute_force_substring_dedup(rows, window),
    )


def test_removes_duplicate_passage_and_preserves_surrounding_text(spark):
    passage = generate_words(60, seed=1)
    rows = [
        (1, " ".join(passage)),
        (2, "Before:\n\n" + "\t".join(passage) + "\nafter é "),
    ]
    assert dict(
        remove_repeated_passages(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    ) == {
        1: rows[0][1],
        2: "Before:\n\n\nafter é ",
    }


def test_handles_edge_cases_common_passage_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n % 9, seed=n)} {generate_text(20, seed=-1)}")
        for n in range(600)
    ]
    results = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows), "N_Words")
    ).collect()
    assert_same_rows(summarize_results(results), brute_force_substring_dedup(rows, 13))
    assert_conflicting_columns_preserved(results)
    assert sum(row.text is None for row in results) == 3


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
