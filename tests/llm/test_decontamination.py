import random
import re

import numpy as np
import pytest

from driftwell.llm import decontamination
from driftwell.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def summarize_results(rows) -> list[tuple]:
    return [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in rows]


def generate_random_case() -> tuple[list, list]:
    rng = random.Random(0)
    items = [
        (
            n % 25 or None,
            generate_text(rng.choice([0, 6, 9, 10, 11, 30]), 500 + n, vocabulary=2),
        )
        for n in range(30)
    ]
    return [
        (n, generate_text(rng.randrange(60), n, vocabulary=2)) for n in range(200)
    ], [*items, (40, None), (41, "?!")]


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 600], ids=["one_block", "several_blocks"]
)
def test_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows, items = generate_random_case()
    result_df = find_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(
        summarize_results(result_df.collect()), brute_force_contamination(rows, items)
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda values, length: np.bitwise_and(values, 1),
    )
    rows, items = generate_random_case()
    result_df = find_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(
        summarize_results(result_df.collect()), brute_force_contamination(rows, items)
    )


def test_removes_spans_or_documents_without_shuffle(spark):
    items_df = create_df(
        spark, "item_id string, text string", [("q1", "What is the café's name?")]
    )
    input_df = create_df(
        spark,
        "doc_id long, text string",
        [(1, "So: WHAT is\nthe café's -- name, then"), (2, "What is it")],
    )
    assert find_contamination(input_df, items_df).first().spans == [(1, 7)]
    assert decontaminate(input_df, items_df, "spans").collect() == [
        (1, "So: , then"),
        (2, "What is it"),
    ]
    clean_df = decontaminate(input_df, items_df)
    assert clean_df.collect() == [(2, "What is it")]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    items = [
        (1, rows[6][1][-200:]),
        (2, "same"),
        (2, "same"),
        (None, rows[7][1]),
        (3, ""),
    ]
    benchmark_df = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    results = find_contamination(
        with_conflicting_columns(create_documents_df(spark, rows), "spans"),
        benchmark_df,
    ).collect()
    assert_same_rows(summarize_results(results), brute_force_contamination(rows, items))
    assert_conflicting_columns_preserved(results)


def test_handles_empty_input(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    assert decontaminate(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA, [])
    ).collect() == [(1, "a b")]
