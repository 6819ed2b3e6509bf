import itertools
import random
from collections import defaultdict

import pytest

from driftwell.llm import packing
from driftwell.llm.packing import pack_best_fit, pack_documents, build_packed_sequences
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
BIN_COSTS = {32: 40, 64: 70, 128: 135}


def assert_valid_packing(placements: list, lengths: list[tuple], costs: dict) -> None:
    max_capacity = max(costs)
    expected_pieces = [
        (doc_id, piece, start, min(length - start, max_capacity))
        for doc_id, length in lengths
        for piece, start in enumerate(range(0, length or 0, max_capacity))
    ]
    assert_same_rows([row[:4] for row in placements], expected_pieces)
    bins = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        bins[row.bin_id].append(row)
    for rows in bins.values():
        *offsets, load = itertools.accumulate((row.n_tokens for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets
        assert {row.capacity for row in rows} == {
            min((size for size in costs if size >= load), key=costs.get)
        }


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets, capacities = pack_best_fit([7, 5, 4, 1], {10: 1})
    assert (bins.tolist(), offsets.tolist(), capacities.tolist()) == (
        [0, 1, 1, 1],
        [0, 0, 5, 9],
        [10, 10],
    )


@pytest.mark.parametrize(
    ("costs", "capacities"),
    [({10: 10, 20: 15}, [20, 10]), ({10: 10, 20: 25}, [10, 10, 10])],
)
def test_opens_cheapest_bin_size_and_shrinks_bins_to_fit(costs, capacities):
    assert pack_best_fit([10, 10, 5], costs).capacities.tolist() == capacities


def test_downsizes_underfilled_bin():
    assert pack_best_fit([12, 10, 8], {10: 10, 20: 12}).capacities.tolist() == [20, 10]


def test_grouped_packing_is_efficient_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 1_500)
    rng = random.Random(0)
    lengths = [(n, 1 + int(rng.lognormvariate(6.5, 1.1))) for n in range(5_000)]
    placements = pack_documents(create_df(spark, LENGTHS_SCHEMA, lengths)).collect()
    assert_valid_packing(placements, lengths, packing.DEFAULT_BIN_COSTS)
    capacities = {row.bin_id: row.capacity for row in placements}
    assert sum(length for _, length in lengths) > 0.97 * sum(capacities.values())
    assert len(set(capacities.values())) >= 3
    assert_same_rows(
        pack_documents(create_df(spark, LENGTHS_SCHEMA, lengths[::-1]).repartition(5)),
        placements,
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    lengths = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 40),
        (None, 40),
        (4, 128),
        (4, 129),
        (5, 1_000_000),
        *[(6, 9)] * 300,
    ]
    input_df = with_conflicting_columns(
        create_df(spark, LENGTHS_SCHEMA, lengths), "length", "piece", "bin_id"
    )
    assert_valid_packing(
        pack_documents(input_df, BIN_COSTS).collect(), lengths, BIN_COSTS
    )


def test_sequences_contain_each_token_exactly_once(spark):
    rows = [(n, list(range(1_000 * n, 1_000 * n + 1 + 17 * n))) for n in range(20)]
    tokens_df = create_df(spark, "doc_id long, ids array<int>", rows)
    placements_df = pack_documents(
        tokens_df.selectExpr("doc_id", "size(ids) AS n_tokens"), BIN_COSTS
    )
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(placements_df, tokens_df, pad_id=-1).collect()
    }
    for placement in placements_df.collect():
        _, ids, offsets = sequences[placement.bin_id]
        assert len(ids) == placement.capacity and placement.offset in offsets
        assert (
            ids[placement.offset :][: placement.n_tokens]
            == rows[placement.doc_id][1][placement.token_start :][: placement.n_tokens]
        )
    assert sum(token >= 0 for row in sequences.values() for token in row.ids) == sum(
        len(ids) for _, ids in rows
    )


def test_handles_empty_input(spark):
    assert pack_documents(create_df(spark, LENGTHS_SCHEMA, [])).collect() == []
