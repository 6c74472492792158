"""Similar item sets against brute force, and what the search shuffles.  All sets and sales here are made up."""

import itertools
import random

import pytest
from saleslane.operators.setpairs import similar_pairs


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_pairs_of_crowded_keys_equal_brute_force(spark, block_rows):
    draw = random.Random(5)
    seeds = [draw.sample(range(3000), 40) for _ in range(12)]
    rows = [(f"r{i}", sorted(set(draw.choice(seeds)[: draw.randint(25, 40)] + [draw.randrange(3000)])), [draw.randrange(2), draw.randrange(3), i]) for i in range(300)]
    expected = {}
    for (a, x, p), (b, y, q) in itertools.combinations(rows, 2):
        similarity = len(set(x) & set(y)) / len(set(x) | set(y))
        if similarity >= 0.6 and any(k == m for k, m in zip(p, q)):
            expected[frozenset((a, b))] = similarity
    found = similar_pairs(spark.createDataFrame(rows, "id string, items array<long>, keys array<long>"), 0.6, block_rows).collect()
    assert len(found) == len(expected) > 1000
    assert {frozenset((r["a"], r["b"])): r["similarity"] for r in found} == expected
