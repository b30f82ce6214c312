"""Pairs of items that share a group, against a loop over all of them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventide.plans.baskets import count_pairs


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_pairs_equal_a_loop_however_groups_are_cut(spark, block):
    rng = random.Random(51)
    items = ["Tea", "tea", "Té", "", "cup ", "cup", *map(str, range(12))]
    # Group 0 holds a third of all rows; repeats, nulls and groups of one item occur.
    rows = [(rng.choice([None, 0, 0, *range(25)]), rng.choice([None, *items])) for _ in range(160)] + [(99, "alone")]
    held = defaultdict(set)
    for group, item in rows:
        if group is not None and item is not None:
            held[group].add(item)
    single = Counter(item for members in held.values() for item in members)
    both = Counter(pair for members in held.values() for pair in combinations(sorted(members, key=str.encode), 2))
    got = count_pairs(spark.createDataFrame(rows + rows[:30], "g INT, i STRING"), "g", "i", block).collect()
    assert sorted(tuple(r) for r in got) == sorted((a, b, n, single[a], single[b]) for (a, b), n in both.items())


def test_no_groups_give_no_pairs(spark):
    assert count_pairs(spark.createDataFrame([], "g INT, i STRING"), "g", "i").count() == 0
