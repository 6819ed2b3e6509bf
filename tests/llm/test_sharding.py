import math
from collections import Counter

import numpy as np
import pytest

from driftwell.llm.sharding import (
    sample_without_replacement,
    matrix_line,
    write_shuffled_shards,
)
from driftwell.session import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([3, 0, 2, 4])
    trials = 20_000
    observed = Counter(
        tuple(sample_without_replacement(rng, population_counts, 4))
        for _ in range(trials)
    )
    for sample, count in observed.items():
        expected = (
            trials
            * math.prod(map(math.comb, population_counts, sample))
            / math.comb(9, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_matrix_rows_sum_to_marginals(scale):
    source_sizes = np.array([5, 0, 17, 1, 9, 8, 0]) * scale
    target_sizes = np.array([14, 13, 13]) * scale
    matrix = np.array(
        [
            matrix_line(source_sizes, target_sizes, source, seed=3)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_shuffle_is_uniform_and_reproducible(spark, tmp_path):
    input_df = materialize(spark.range(20_003, numPartitions=7))
    first_run, same_seed_run, other_seed_run = (
        write_shuffled_shards(input_df, str(tmp_path / name), 3, seed)
        .orderBy("id")
        .collect()
        for name, seed in (("first", 1), ("again", 1), ("other", 2))
    )
    assert first_run == same_seed_run != other_seed_run
    assert [row.id for row in first_run] == list(range(20_003))
    assert_shards_balanced_and_contiguous(first_run, 3)

    positions = np.array([row.shard * 6_668 + row.slot for row in first_run])
    counts, *_ = np.histogram2d(np.arange(len(positions)), positions, bins=10)
    # The chi-squared statistic has 81 degrees of freedom.
    assert 45 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 130
    assert abs((np.diff(np.argsort(positions)) > 0).mean() - 0.5) < 0.01
    assert {path.name for path in (tmp_path / "first").glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }


def test_handles_edge_cases_conflicting_columns_and_more_shards_than_rows(
    spark, tmp_path
):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "ticket"
    )
    sharded_rows = write_shuffled_shards(
        input_df, str(tmp_path / "shards"), 20
    ).collect()
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert_shards_balanced_and_contiguous(sharded_rows, 20)
    assert_conflicting_columns_preserved(sharded_rows)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shuffled_shards(
            create_documents_df(spark, []), str(tmp_path / "shards"), 8
        ).collect()
        == []
    )
