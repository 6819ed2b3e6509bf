import random
from collections import defaultdict

import numpy as np
import pytest

from driftwell.llm import shared_keys
from tests.support import create_df


@pytest.mark.parametrize("fan_out", [shared_keys.MAX_FAN_OUT, 10])
@pytest.mark.parametrize("except_lowest", [False, True])
def test_finds_shared_keys_regardless_of_fan_out_limit(
    spark, monkeypatch, fan_out, except_lowest
):
    monkeypatch.setattr(shared_keys, "KEYS_PER_BUCKET", range(50, 100))
    monkeypatch.setattr(shared_keys, "MAX_FAN_OUT", fan_out)
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(2_000)]
    rows = [
        (owner, key, rng.randrange(2))
        for owner in range(1_000)
        for key in [keys[0], *rng.sample(keys, 2)]
    ]
    owners_by_key = defaultdict(set)
    for owner, *key in rows:
        owners_by_key[tuple(key)].add(owner)
    expected = {
        key: sorted(owners)[except_lowest:]
        for key, owners in owners_by_key.items()
        if len(owners) > 1
    }

    def extract_entries(batch):
        yield from np.array_split(
            np.column_stack([column.to_numpy() for column in batch.columns]), 3
        )

    input_df = create_df(spark, "owner long, key long, more long", rows).repartition(4)
    result_df = shared_keys.find_shared_keys(
        input_df, extract_entries, len(rows), key_columns=2, except_lowest=except_lowest
    )
    assert set(map(tuple, result_df.collect())) == {
        (owner, key) for (key, _), owners in expected.items() for owner in owners
    }


def test_coarse_partition_maps_only_to_its_own_buckets():
    num_partitions = 1_000
    rng = np.random.default_rng(0)
    keys = rng.integers(2**50, size=20_000) * num_partitions + 7
    entries = np.column_stack([np.arange(100_000), np.tile(keys, 5)])
    buckets = shared_keys._partition_entries(
        entries, num_partitions**2, num_partitions, num_partitions**2
    )["bucket"].to_numpy()
    assert (buckets >= 0).sum() == (buckets < 0).sum() == num_partitions
