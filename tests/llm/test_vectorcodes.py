"""Vector codes against plain k-means over all parts, on small vectors made up for the tests."""

import numpy as np
import pytest

from saleslane.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors):
    """Codes, errors and codebooks by comparing every part with every entry; ``vectors`` in order of their ids."""
    parts = np.floor(np.array(vectors, np.float64) * 4096).astype(np.int64).reshape(len(vectors), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        code = distance.argmin(-1)
        for p, k in np.ndindex(*books.shape[:2]):
            if turn < 6 and (mine := code[:, p] == k).any():
                books[p, k] = parts[mine, p].sum(0) // mine.sum()
    return ["".join(f"{c:02x}" for c in row) for row in code], distance.min(-1).sum(1).tolist(), books


@pytest.mark.parametrize("kind", ["clusters", "spread", "grid", "few", "equal"])
def test_codes_equal_plain_k_means(spark, kind):
    draw = np.random.default_rng(5)
    vectors = {
        "clusters": lambda: draw.normal(size=(9, 32))[draw.integers(0, 9, 900)] + draw.normal(scale=0.01, size=(900, 32)),
        "spread": lambda: draw.normal(size=(400, 16)),
        "grid": lambda: draw.integers(-1, 2, (700, 16)).astype(float),  # many ties and equal entries
        "few": lambda: draw.normal(size=(5, 8)),
        "equal": lambda: np.ones((90, 8)),
    }[kind]().astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    codes, books = vectorcodes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect())
    want_codes, want_errors, want_books = plain_codes(vectors)
    assert got == list(zip(range(len(rows)), want_codes, want_errors))
    assert np.array_equal(books, want_books)


def test_most_balls_of_clustered_parts_are_owned_whole():
    draw = np.random.default_rng(1)
    centres = draw.integers(-4096, 4096, (8, 8))
    points = np.repeat(centres, 500, axis=0) + draw.integers(-20, 20, (4000, 8))
    _, _, single, _ = vectorcodes.owned_balls(vectorcodes.build_tree(points), centres)
    assert len(single) < 400


def test_odd_rows(spark):
    fine = [(i, [0.1 * i] * 9, None) for i in range(3)]
    odd = [(3, None, 1), (4, [None] * 9, 1), (5, [float("nan")] * 9, 1), (6, [float("inf")] * 9, 1), (7, [1.0], 1), (2, [0.2] * 9, 1)]
    rows = spark.createDataFrame(fine + odd, SCHEMA)
    codes, _ = vectorcodes.compress_vectors(rows)
    assert sorted((r["vec_id"], r["code"] is None) for r in codes.collect()) == [(0, False), (1, False), (2, False), (2, False), (7, True)]
    assert vectorcodes.compress_vectors(rows.limit(0))[0].count() == 0
