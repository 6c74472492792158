"""Order MinHash: laws of the fingerprints, on texts made up for the tests."""

import random

from saleslane.llm.fingerprints import fingerprint_text, likeness, order_minhash


def near(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", likeness(order_minhash("a"), order_minhash("b")).alias("near")).collect()
    return [r["near"] for r in sorted(found)]


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    draw = random.Random(2)
    words = [f"word{draw.randrange(10_000)}" for _ in range(600)]
    text = " ".join(words)
    edited = lambda n: " ".join(w if i % (600 // n) else f"new{i}" for i, w in enumerate(words))
    # The same words, and nearly the same shingles, in blocks of ten that stand in another order.
    blocks = [words[i : i + 10] for i in range(0, 600, 10)]
    moved = " ".join(w for block in draw.sample(blocks, len(blocks)) for w in block)
    other = " ".join(f"other{i}" for i in range(600))
    same, one, ten, many, mixed, none = near(spark, [(text, t) for t in (text, edited(2), edited(10), edited(50), moved, other)])
    assert same == 1 and none == 0
    assert one > 0.8 and one > ten > many
    assert mixed < 0.4


def test_repeats_count(spark):
    once, twice = " ".join(map(str, range(200))), " ".join([*map(str, range(200))] * 2)
    equal, repeated = near(spark, [(twice, twice), (once, twice)])
    assert equal == 1 and 0 < repeated < 0.9


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a b", " a\nb ", "x " * 100_000, "é \U0001f600 中文"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    prints = [r["p"] for r in rows.select("i", fingerprint_text(order_minhash("text")).alias("p")).orderBy("i").collect()]
    assert all(len(p) == 256 for p in prints)
    assert prints[0] == prints[1] == prints[2] and prints[4] == prints[5]
    assert len(set(prints)) == 5
