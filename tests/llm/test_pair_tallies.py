"""Tests for packed pair counts, using `collections.Counter` as the reference."""

import random
from collections import Counter

import pytest

from ledgerline.llm import pair_tallies
from ledgerline.llm.pair_tallies import PairCounts, frequent_pairs
from ledgerline.llm.zones import ENTRIES_PER_ZONE


@pytest.mark.parametrize("fan_out", [3, 256])
def test_pair_counts_are_exact_for_small_and_large_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(pair_tallies, "FAN_OUT", fan_out)
    rng = random.Random(0)
    keys = [*range(12), -1, 2**63 - 1, -(2**63)]
    blocks = [
        [rng.choices(values, k=60) for values in (keys, keys, (1, 2, 2**33))]
        for _ in range(12)
    ]
    expected = Counter()
    for block in blocks:
        for first, second, count in zip(*block):
            expected[first, second] += count

    def to_pair_counts(block):
        return PairCounts(*(column.flatten().to_numpy() for column in block.columns))

    df = spark.createDataFrame(
        [*blocks, [[], [], []]], "a array<long>, b array<long>, c array<long>"
    )
    schema = "firsts long, seconds long, counts long"
    result = frequent_pairs(
        df,
        to_pair_counts,
        10 * ENTRIES_PER_ZONE,
        4,
        lambda totals: totals._asdict(),
        schema,
    )
    assert sorted(result.collect()) == sorted(
        (*pair, count) for pair, count in expected.items() if count >= 4
    )
