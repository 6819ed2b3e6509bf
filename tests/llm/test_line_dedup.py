import random

import pytest

from driftwell.llm import line_dedup
from driftwell.llm.line_dedup import remove_repeated_lines, word_edit_distance
from driftwell.operators import placement
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, create_df, get_physical_plan


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_words: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            words = tuple(line.encode().split())
            if words and words in seen:
                n_exact += 1
            elif any(
                min(len(words), len(other)) >= min_words
                and edit_distance(words, other) <= max_edits
                for other in seen
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(words)
        results.append(
            (doc_id, "\n".join(kept_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return results


@pytest.mark.parametrize("bound", [0, 1, 2, 3])
def test_banded_edit_distance_matches_full_matrix(spark, bound):
    pairs = [
        (
            generate_words(n % 7, n, vocabulary=2),
            generate_words(n // 7 % 7, -n, vocabulary=2),
        )
        for n in range(1_000)
    ]
    pairs += [
        (left, apply_random_edits(left, n % 4, random.Random(n), vocabulary=3))
        for n, (left, _) in enumerate(pairs)
    ]
    distances_df = create_df(
        spark, "a array<string>, b array<string>", pairs
    ).selectExpr("*", word_edit_distance("a", "b", bound))
    assert all(
        distance == min(edit_distance(left, right), bound + 1)
        for left, right, distance in distances_df.collect()
    )


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 5), (2, 3)])
def test_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    base_lines = [
        generate_words(1 + seed % 12, seed, vocabulary=5) for seed in range(60)
    ]

    def generate_line() -> str:
        return rng.choice([" ", "\t "]).join(
            apply_random_edits(rng.choice(base_lines), rng.randrange(4), rng, 5)
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(100)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), max_edits, min_words
    )
    assert_same_rows(result_df, brute_force_line_dedup(rows, max_edits, min_words))


def test_deduplicates_boilerplate_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(placement, "BROADCAST_BYTES", 0)
    plans, original_store = [], line_dedup.store
    monkeypatch.setattr(
        line_dedup,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or original_store(df),
    )
    rows = [
        (n, f"Own{n}\n\nPosted by user{n} on this site\r\nShare this")
        for n in range(3_000)
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert_same_rows(
        result_df,
        [(0, rows[0][1], 4, 0, 0)]
        + [(n, f"Own{n}\n", 4, 1, 1) for n in range(1, 3_000)],
    )
    assert not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(result_df)]
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    results = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows), "n_near")
    ).collect()
    assert_conflicting_columns_preserved(results)
    duplicate_counts = {rows[6]: (0, 1), rows[10]: (1, 0)}
    expected = [
        (
            (row[0], "", *duplicate_counts[row])
            if row in duplicate_counts
            else (*row, 0, 0)
        )
        for row in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_exact, row.n_near) for row in results], expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
