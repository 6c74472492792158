"""The index of one shard, against scoring every document, and the frequencies it is weighted by."""

import numpy as np
import pyarrow as pa
import pytest

from saleslane.llm import search

WORDS = 100


def rows(side, ids, terms, values):
    """A batch of documents (side 0, with counts) or queries (side 1, with weights), ``terms`` and ``values`` one row each."""
    ends = np.arange(1, len(ids) + 1) * terms.shape[1]
    n_words = values.sum(axis=1).astype(np.int64) if side == 0 else np.zeros(len(ids), dtype=np.int64)
    packed = [search._packed(np.ascontiguousarray(c).ravel(), ends) for c in (terms, values)]
    fixed = [pa.array(np.full(len(ids), v, dtype=np.int32)) for v in (0, side)]
    return pa.RecordBatch.from_arrays([*fixed, pa.array(ids), pa.array(n_words), *packed], ["shard", "side", "doc_id", "n_words", "terms", "values"])


def drawn(n, vocabulary, seed):
    """Distinct terms and their counts for ``n`` documents; small terms are common, as in language."""
    draw = np.random.default_rng(seed)
    steps = draw.geometric(np.linspace(0.9, WORDS / vocabulary, WORDS), (n, WORDS))
    return np.cumsum(steps, axis=1), draw.integers(1, 5, (n, WORDS)).astype(np.uint32)


@pytest.mark.parametrize("segment", [70, 150, 10_000])
def test_segments_give_the_best_of_all_documents(monkeypatch, segment):
    monkeypatch.setattr(search, "SEGMENT_DOCS", segment)
    terms, counts = drawn(400, 3_000, 1)
    terms[200:230], counts[200:230] = terms[0], counts[0]  # equal texts, whose scores tie
    ids = np.arange(400)
    weights = counts[::20] * np.random.default_rng(2).uniform(0.1, 5, (20, WORDS))
    # The last document of each batch comes again with the next one and is listed once.
    batches = [rows(0, ids[max(a - 1, 0) : a + 50], terms[max(a - 1, 0) : a + 50], counts[max(a - 1, 0) : a + 50]) for a in range(0, 400, 50)]
    found = pa.Table.from_batches(search.best_per_shard(iter([*batches, rows(1, ids[::20], terms[::20], weights)]), 250.0, 10)).to_pylist()
    n_words = counts.sum(axis=1)
    for q, weight in zip(ids[::20], weights):
        asked = dict(zip(terms[q].tolist(), weight))
        norm = 1.2 * (0.25 + 0.75 * n_words / 250)
        score = [sum(asked[t] * c * 2.2 / (c + norm[d]) for t, c in zip(terms[d].tolist(), counts[d].tolist()) if t in asked) for d in ids]
        best = sorted((-round(s, 5), d) for d, s in enumerate(score) if s > 0)[:10]
        assert [(-round(r["score"], 5), r["doc_id"]) for r in found if r["query_id"] == q] == best


def test_term_frequencies_take_one_python_process_for_each_task(spark, capsys):
    docs = spark.createDataFrame([(0, "red Fox red"), (1, "fox"), (2, None)], "doc_id long, text string")
    frequencies = search._frequencies(docs)
    assert sorted(r.n for r in frequencies.collect()) == [1, 2]
    frequencies.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("MapInArrow") == 1


def test_matches_left_to_merge_do_not_grow_with_the_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 10)
    for name, value in {"QUERY_BLOCK": 4, "LEAST_SHARES": 2, "LEAST_TASKS": 1}.items():
        monkeypatch.setattr(search, name, value, raising=False)
    texts = [(d, f"all share this and some share w{d % 7} or v{d % 11}") for d in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    is_query = docs.doc_id % 20 == 0
    assert search._shard_matches(docs, is_query, 3).count() <= 2 * 3 * 10
    found = search.search_documents(docs, is_query, 3).collect()
    # Texts with the same two numbers are equal, and they come every 77 documents.
    best = {q: [d for d in range(200) if (d - q) % 77 == 0][:3] for q in range(0, 200, 20)}
    assert {q: sorted(r.doc_id for r in found if r.query_id == q and r.doc_id in best[q]) for q in best} == best
    assert len(found) == 30
