import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from driftwell.llm import jaccard_join
from driftwell.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from driftwell.llm.partenum import compute_signatures
from driftwell.operators import placement
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows


def get_shingles(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length, 0) + 1)
    } - {()}


def brute_force_jaccard_join(
    rows: list[tuple], threshold_percent: int = 80, shingle_length: int = 5
) -> list[tuple]:
    shingle_sets = [get_shingles(text, shingle_length) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    group_doc_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, group_doc_ids)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate clusters of successively edited short and long texts above and below the similarity threshold; half share a passage."""
    rng, texts = random.Random(seed), []
    for cluster, length in enumerate([3, 6, 9, 14, 30, 60, 120, 400] * 3):
        members = [
            generate_words(length, seed=cluster)
            + generate_words(cluster % 2 * length, seed=-1)
        ]
        for _ in range(12):
            members.append(
                apply_random_edits(
                    rng.choice(members), rng.randint(1, 1 + length // 25), rng
                )
            )
        texts += [" ".join(member) for member in members[cluster % 3 :]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 40), 100, 1_000] * 40:
        num_differing = int(overlap / threshold) - overlap
        features = rng.integers(-(2**63), 2**63, overlap + num_differing)
        num_left_only = rng.integers(num_differing + 1)
        left = features[: overlap + num_left_only]
        right = features[num_left_only:]
        assert set(compute_signatures(left, threshold, len(right))) & set(
            compute_signatures(right, threshold, len(left))
        )


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    feature_sets = [
        rng.integers(-(2**63), 2**63, size) for size in [1, 2, 3, 30, 300] * 100
    ]
    signatures = np.concatenate(
        [
            compute_signatures(features, Fraction(4, 5), 10**6)
            for features in feature_sets
        ]
    )
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize(("percent", "length"), [(80, 5), (60, 2)])
def test_groups_match_brute_force(spark, monkeypatch, percent, length):
    monkeypatch.setattr(placement, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(jaccard_join, "VISITORS_PER_SALT", 3)
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 200)
    rows = [
        *generate_near_duplicates(percent),
        (-1, generate_text(8, seed=77)),
        (-2, generate_text(9, seed=77)),
        (-3, "A b"),
        (-4, "a\n B"),
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), percent / 100, length
        ),
        brute_force_jaccard_join(rows, percent, length),
    )


@pytest.mark.parametrize("shingles_per_block", [1, jaccard_join.SHINGLES_PER_BLOCK])
def test_final_stage_finds_all_groups_without_pivot_candidates(
    spark, monkeypatch, shingles_per_block
):
    empty_candidates_df = spark.range(0).selectExpr(
        "id AS block", "id AS node", "true AS is_visitor"
    )
    monkeypatch.setattr(
        jaccard_join, "_visits_to_pivots", lambda *_: empty_candidates_df
    )
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", shingles_per_block)
    rows = generate_near_duplicates(5)
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        brute_force_jaccard_join(rows),
    )


def test_large_clusters_generate_few_candidates_above_and_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(1)
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    near_duplicate_texts = [
        " ".join(apply_random_edits(generate_words(300, seed=1), 1 + n % 2, rng))
        for n in range(1_500)
    ]
    less_similar_rows = list(
        enumerate(
            (
                " ".join(apply_random_edits(generate_words(100, seed=2), 2, rng))
                for _ in range(700)
            ),
            3_000,
        )
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(
            spark,
            [
                *enumerate(near_duplicate_texts + near_duplicate_texts[:1] * 1_500),
                *less_similar_rows,
            ],
        )
    )
    assert groups_df.filter("doc_id < 3000").groupBy(
        "component_id"
    ).count().collect() == [(0, 3_000)]
    assert_same_rows(
        groups_df.filter("doc_id >= 3000"), brute_force_jaccard_join(less_similar_rows)
    )
    assert sum(candidate_counts) < 10 * (
        len(near_duplicate_texts) + len(less_similar_rows)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        find_near_duplicate_groups(input_df), brute_force_jaccard_join(rows)
    )

    deduplicated_rows = drop_near_duplicates(input_df).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    expected = [
        9_001,
        9_002,
        9_003,
        9_003,
        9_004,
        9_005,
        9_007,
        9_007,
        None,
        None,
        -(2**63),
    ]
    assert_same_rows([(row.doc_id,) for row in deduplicated_rows], zip(expected))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
