"""Importance resampling against a brute-force version, on small texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from saleslane.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["Alpha", "βeta", "Straße", "x1", "É", "delta-pi", "don't", "end.", "\x00z"]
    some = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(60)]
    return [None, "", " \n", "...", "a", "x " * 200_000, *some, some[0]]


def test_ranks_equal_brute_force(spark, texts):
    target = ["alpha x1 alpha x1", None, "βeta É"]
    rules = resampling.ResamplingRules(buckets=50, percent=30, min_words=10)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r[0]: tuple(r)[2:] for r in resampling.rank_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), rules).collect()}

    found = {i: features(t, 50) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x, 50)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for i, (_, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((i for i in found if found[i][0] >= 10), key=lambda i: (-want[i][2], i))
    rank = {i: r for r, i in enumerate(fit[: 30 * len(fit) // 100], 1)}
    assert got == {i: (*w, rank.get(i)) for i, w in want.items()}


def test_drawn_rows_keep_their_columns_and_empty_tables_work(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, rank long")
    target = docs.where("doc_id = 8")
    drawn = resampling.draw_documents(docs, target)
    fit = sum(features(t, 50)[0] >= 20 for t in texts)
    assert drawn.columns == docs.columns and drawn.count() == 25 * fit // 100
    assert drawn.where("doc_id != rank").count() == 0
    assert resampling.draw_documents(docs.limit(0), target.limit(0)).count() == 0


def test_repeated_rows_are_ranked_one_by_one(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 8 + [(None, "word " * 30)], "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.rank_documents(docs, docs).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 9
