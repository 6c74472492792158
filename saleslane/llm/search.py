"""Exact BM25 search for many queries at once.

Documents are dealt into segments, each an inverted index that is built once and
stored as one row.  It also gives every common term's largest weight per block of
documents.  Queries are stored in blocks, one row each.  Every block meets every
segment by reading both again, so neither is copied on disk.  A task takes one
block through a share of all segments and keeps each query's best so far, so the
matches left to merge grow with the queries and not with the segments.

A query first adds up its rare terms, whose lists are short.  With the maxima of
its common terms, taken for many queries in one matrix product, that bounds every
document's score.  Documents are then scored in full from the highest bound down,
until the next bound cannot reach the k-th best score.  Weights use the statistics
of the whole corpus, so the best of all segments together are the exact best.

Terms are lower-cased words of the whole text, by 64-bit hash.  Null and empty
texts match nothing; rows without an id are left out.  Rows that share an id
all count in the statistics, but the shortest one alone is searched and listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslane.llm.staging import staged
from saleslane.llm.textarrays import text_blocks

K1, B = 1.2, 0.75
SHARD_DOCS = 7_500  # documents dealt to one task that builds segments
SEGMENT_DOCS = 8_200  # one segment holds a shard, also one somewhat above the average
QUERY_BLOCK = 2_000
PRODUCT_QUERIES = 500
LEAST_SHARES = 8  # every query block goes through the segments in so many tasks, or in more
LEAST_TASKS = 32  # when there are few blocks
BLOCK_DOCS = 2
FIRST_DOCS = 32
LISTED_ROWS = 1 << 18
BATCH_DOCS = 1_000
COMMON_SHARE = 16  # a term is common when more than one in so many documents holds it

# Contributions to a score are rounded to whole units.  Their sums are then exact in any
# order, so equal texts tie whichever shard they are in.
UNITS = float(1 << 30)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` that ends at ``ends``."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def _unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of a packed column in one array without copying them, and where each row ends (0 first)."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(dtype).itemsize
    values = np.frombuffer(data, dtype, (ends[-1] - ends[0]) // size, ends[0]) if data and ends[-1] > ends[0] else np.zeros(0, dtype)
    return values, (ends - ends[0]) // size


def _vectors_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in text_blocks(batch.column("text")):
            starts, ends, doc = block.words
            term = block.hashes(starts, ends, lower=True)
            order = np.lexsort((term, doc))
            term, doc = term[order], doc[order]
            new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[: len(term)])
            counts = np.diff(np.append(new, len(term))).astype(np.uint32)
            ends = np.cumsum(np.bincount(doc[new], minlength=block.n_docs))
            n_words = pa.array(np.bincount(doc, minlength=block.n_docs))
            ids = batch.column("doc_id").slice(row, block.n_docs)
            yield pa.RecordBatch.from_arrays([ids, n_words, _packed(term[new], ends), _packed(counts, ends)], ["doc_id", "n_words", "terms", "counts"])


def _vectors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the distinct ``terms`` with their ``counts``, packed as bytes."""
    return docs.select("doc_id", "text").mapInArrow(_vectors_in, "doc_id long, n_words long, terms binary, counts binary")


def _size(docs: DataFrame) -> tuple[int, int]:
    """Number of documents and of all their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = sum(len(block.words[0]) for _, block in text_blocks(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"n_docs": [batch.num_rows], "n_words": [n_words]})

    found = docs.select("text").mapInArrow(count, "n_docs long, n_words long").agg(F.sum("n_docs"), F.sum("n_words")).first()
    return found[0] or 0, found[1] or 0


def _frequencies(docs: DataFrame) -> DataFrame:
    """In how many documents (``n``) each ``term`` is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts become counts in one step: a step of its own would be another Python process for every task.
        for batch in _vectors_in(batches):
            found = np.unique(_unpacked(batch.column("terms"), np.int64)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["term", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _listed(vectors: DataFrame) -> DataFrame:
    """One row per document and term: ``doc_id``, ``term``, ``times``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, ends = _unpacked(batch.column("terms"), np.int64)
            times, _ = _unpacked(batch.column("counts"), np.uint32)
            ids = np.repeat(batch.column("doc_id").to_numpy(), np.diff(ends))
            for a in range(0, len(ids), LISTED_ROWS):
                part = [pa.array(c[a : a + LISTED_ROWS]) for c in (ids, terms, times.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(part, ["doc_id", "term", "times"])

    return vectors.select("doc_id", "terms", "counts").mapInArrow(unpack, "doc_id long, term long, times long")


Matches = tuple[np.ndarray, np.ndarray]  # ids and scores in units, best first


class Queries(NamedTuple):
    """Some queries: their distinct terms in order, and each query's terms as places there with weights in units."""

    distinct: np.ndarray
    place: np.ndarray
    weights: np.ndarray
    ends: np.ndarray


def _row(**columns: np.ndarray) -> pa.RecordBatch:
    """One row that holds each array as bytes."""
    return pa.RecordBatch.from_pydict({name: pa.array([values.tobytes()], pa.binary()) for name, values in columns.items()})


def _inverted(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The postings of some documents by term, as one row.

    ``parts`` hold some documents each: ids, numbers of words, distinct terms, their counts, terms per document.
    """
    columns = [list(c) for c in zip(*parts)]
    parts.clear()
    ids, n_words, term, times, sizes = (np.concatenate(columns.pop(0)) for _ in range(5))
    by_length = np.argsort(n_words, kind="stable")
    place = np.empty(len(ids), dtype=np.min_scalar_type(len(ids)))
    place[by_length] = np.arange(len(ids))
    # Arrays over all postings are the memory of a task: few at a time, each dropped after its last use.
    order = np.argsort(term, kind="stable")
    term = term[order]
    start = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    terms, held = term[start], np.diff(np.append(start, len(term)))
    del term
    times = times.astype(np.min_scalar_type(times.max(initial=0)))[order]
    return _row(doc_ids=ids[by_length], n_words=n_words[by_length], terms=terms, held=held, docs=np.repeat(place, sizes)[order], times=times)


def index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of documents that come by id and length; of rows that share an id the first one counts."""
    parts, last = [], None
    for rows in batches:
        if not rows.num_rows:
            continue
        ids = rows.column("doc_id").to_numpy()
        new = np.append(ids[0] != last, ids[1:] != ids[:-1])
        last = ids[-1]
        if not new.all():
            rows = rows.filter(pa.array(new))
        terms, ends = _unpacked(rows.column("terms"), np.int64)
        counts, _ = _unpacked(rows.column("values"), np.uint32)
        # Copies, so that the batch itself can go.
        parts.append((ids[new], rows.column("n_words").to_numpy().copy(), terms.copy(), counts.copy(), np.diff(ends)))
        if sum(len(p[0]) for p in parts) >= SEGMENT_DOCS:
            yield _inverted(parts)
    if parts:
        yield _inverted(parts)


def block_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All the given queries as one row."""
    parts = []
    for rows in batches:
        terms, ends = _unpacked(rows.column("terms"), np.int64)
        weights, _ = _unpacked(rows.column("values"), np.float64)
        parts.append((rows.column("doc_id").to_numpy().copy(), terms.copy(), weights * UNITS, np.diff(ends)))
    if sum(len(p[0]) for p in parts):
        ids, terms, weights, sizes = (np.concatenate(c) for c in zip(*parts))
        distinct, place = np.unique(terms, return_inverse=True)
        yield _row(query_ids=ids, distinct=distinct, place=place.astype(np.int32), weights=weights, ends=np.append(0, np.cumsum(sizes)))


class Segment:
    """Inverted index of some thousand documents, with block maxima of its common terms.

    Rare terms have posting lists.  Common terms have a table of counts, one row per document.
    """

    def __init__(self, row: dict[str, pa.Buffer], mean_words: float):
        ids, n_words, self.terms, held = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "n_words", "terms", "held"))
        # Places and counts are stored in as few bytes as they need.
        doc, times = (np.frombuffer(row[c], f"u{row[c].size // max(held.sum(), 1) or 1}") for c in ("docs", "times"))
        # Blocks hold documents of like length, which keeps their maxima close to each one's weights.
        # A block is a column: its documents lie ``n_blocks`` apart.
        self.n_blocks = -(-len(ids) // BLOCK_DOCS)
        place = np.arange(len(ids), dtype=np.int32)
        place = place % BLOCK_DOCS * self.n_blocks + place // BLOCK_DOCS
        self.ids, self.norm = np.zeros(self.n_blocks * BLOCK_DOCS, dtype=np.int64), np.ones(self.n_blocks * BLOCK_DOCS)
        self.ids[place], self.norm[place] = ids, K1 * (1 - B + B * n_words / mean_words)

        common = held * COMMON_SHARE > max(len(ids), SEGMENT_DOCS // 8)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        listed = np.repeat(~common, held)
        self.counts = np.zeros((len(self.ids), common.sum()), dtype=times.dtype)
        self.counts[place[doc[~listed]], np.repeat(self.row[common], held[common])] = times[~listed]
        self.held = np.where(common, 0, held)
        self.start = np.cumsum(self.held) - self.held
        self.doc, times = place[doc[listed]], times[listed]
        # Weights are computed some at a time, as their steps take several times the memory of the result.
        self.weight = np.empty(len(self.doc))
        for a in range(0, len(self.doc), LISTED_ROWS):
            part = slice(a, a + LISTED_ROWS)
            self.weight[part] = self._weights(times[part], self.norm[self.doc[part]])
        self.most = np.zeros((self.n_blocks, common.sum()), dtype=np.float32)
        for a in range(0, self.n_blocks, BATCH_DOCS):
            most = self.most[a : a + BATCH_DOCS]
            for b in range(a, len(self.ids), self.n_blocks):
                docs = slice(b, b + len(most))
                np.maximum(most, self._weights(self.counts[docs], self.norm[docs, None]), out=most, casting="same_kind")

    @staticmethod
    def _weights(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """BM25 weight of terms that occur so many times in documents with these length norms."""
        times = times.astype(np.float64)
        return times * (K1 + 1) / (norm + times)

    def _from_lists(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every document's score from the rare terms ``at``."""
        held = self.held[at]
        ends = np.cumsum(held)
        posting = np.repeat(self.start[at] - (ends - held), held)
        posting += np.arange(len(posting))
        gain = self.weight[posting]
        gain *= np.repeat(weights, held)
        return np.bincount(self.doc[posting], np.rint(gain, out=gain), minlength=len(self.ids))

    def improve(self, best: list[Matches], queries: Queries, k: int) -> list[Matches]:
        """The k best of each query's matches so far and this segment's documents, ties to the smaller id."""
        at = np.minimum(np.searchsorted(self.terms, queries.distinct), max(len(self.terms) - 1, 0))
        known = self.terms[at] == queries.distinct if len(self.terms) else np.zeros(len(at), dtype=bool)
        row = np.where(known, self.row[at] if len(self.terms) else -1, -1)[queries.place]
        at = np.where(known, at, -1)[queries.place]
        asked = np.zeros((len(best), self.counts.shape[1]), dtype=np.float32)
        common = row >= 0
        asked[np.repeat(np.arange(len(best)), np.diff(queries.ends))[common], row[common]] = queries.weights[common]
        # Single precision may fall short by one part in 2**23 for each term added, and rounding to units by half a unit.
        slack = np.float32(1 + (asked.shape[1] + 8) / (1 << 23))
        products = (asked[a : a + PRODUCT_QUERIES] @ self.most.T * slack for a in range(0, len(best), PRODUCT_QUERIES))
        rare = ~common & (at >= 0)
        improved = []
        for found, bound, a, b in zip(best, chain.from_iterable(products), queries.ends[:-1], queries.ends[1:]):
            lists, rows = rare[a:b], common[a:b]
            score = self._from_lists(at[a:b][lists], queries.weights[a:b][lists])
            improved.append(self._best(found, score, bound + float(rows.sum()), row[a:b][rows], queries.weights[a:b][rows], k))
        return improved

    def _best(self, found: Matches, score: np.ndarray, bound: np.ndarray, row: np.ndarray, weights: np.ndarray, k: int) -> Matches:
        """``found`` and the documents that can still beat it, which are scored in full from the highest bound down."""
        ids, scores = found
        bound = (score.reshape(BLOCK_DOCS, -1) + bound).ravel()
        many = FIRST_DOCS
        while True:
            docs = np.flatnonzero(bound >= scores[-1] if len(ids) == k else bound > 0)
            if not len(docs):
                return ids, scores
            if len(docs) > many:
                docs = docs[np.argpartition(bound[docs], -many)[-many:]]
            bound[docs] = -1
            many *= 2
            gain = self._weights(self.counts[docs[:, None], row], self.norm[docs, None]) * weights
            full = score[docs] + np.rint(gain, out=gain).sum(axis=1)
            good = full >= scores[-1] if len(ids) == k else full > 0
            ids, scores = np.append(ids, self.ids[docs[good]]), np.append(scores, full[good])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]


def best_matches(pairs: Iterator[pa.RecordBatch], mean_words: float, k: int) -> Iterator[pa.RecordBatch]:
    """The k best matches of every query in all segments that its block is paired with: ``query_id``, ``doc_id``, ``score``."""
    segment, first, blocks = None, None, {}
    for batch in pairs:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_buffer() for name in batch.schema.names}
            # No two segments share a document and no two blocks a query, so their first ids name them.
            doc_id, query_id = (np.frombuffer(row[c], np.int64, 1)[0] for c in ("doc_ids", "query_ids"))
            if doc_id != first:
                segment = None  # so that no two are held at a time
                segment, first = Segment(row, mean_words), doc_id
            if query_id not in blocks:
                ids, distinct, ends = (np.frombuffer(row[c], np.int64).copy() for c in ("query_ids", "distinct", "ends"))
                queries = Queries(distinct, np.frombuffer(row["place"], np.int32).copy(), np.frombuffer(row["weights"]).copy(), ends)
                blocks[query_id] = ids, queries, [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(ids)
            ids, queries, best = blocks[query_id]
            blocks[query_id] = ids, queries, segment.improve(best, queries, k)
    for query_ids, _, best in blocks.values():
        ids, scores = (np.concatenate(c) for c in zip(*best))
        found = [np.repeat(query_ids, [len(d) for d, _ in best]), ids, scores / UNITS]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "doc_id", "score"])


def best_per_shard(batches: Iterator[pa.RecordBatch], mean_words: float, k: int) -> Iterator[pa.RecordBatch]:
    """The same search within one process, for a shard's documents (``side`` 0, by id and length) and its queries (``side`` 1)."""
    sides = [[], []]
    for batch in batches:
        for side, rows in enumerate(sides):
            rows.append(batch.filter(pc.equal(batch.column("side"), side)))
    segments, blocks = list(index_documents(iter(sides[0]))), list(block_queries(iter(sides[1])))
    pairs = (pa.RecordBatch.from_arrays([*s.columns, *q.columns], [*s.schema.names, *q.schema.names]) for s in segments for q in blocks)
    return best_matches(pairs, mean_words, k)


@contextmanager
def _small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send fewer rows to Python at a time: packed ones are large, and both sides hold whole batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _packed_queries(queries: DataFrame) -> DataFrame:
    """``doc_id``, ``terms`` and their weights (``values``) as bytes, at under half the size of an array of structs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = batch.column("query")
            ends = np.cumsum(query.value_lengths().to_numpy(zero_copy_only=False))
            term, weight = (query.flatten().field(f).to_numpy() for f in ("term", "weight"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _packed(term, ends), _packed(weight, ends)], ["doc_id", "terms", "values"]
            )

    return queries.mapInArrow(pack, "doc_id long, terms binary, values binary")


def _segments(docs: DataFrame, n_docs: int) -> DataFrame:
    """The index of all documents, one row per segment."""
    shards = -(-n_docs // SHARD_DOCS) or 1
    own = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    return (
        _vectors(docs)
        .select(own.alias("shard"), "doc_id", "n_words", "terms", F.col("counts").alias("values"))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("doc_id", "n_words", "terms", "values")
        .mapInArrow(index_documents, "doc_ids binary, n_words binary, terms binary, held binary, docs binary, times binary")
    )


def _query_blocks(docs: DataFrame, is_query: Column, n_docs: int) -> tuple[DataFrame, int]:
    """The queries with their weights, one row per block, and the number of blocks."""
    rarity = F.log1p((n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = _vectors(docs.where(is_query)).groupBy("doc_id").agg(F.min(F.struct("n_words", "terms", "counts")).alias("text")).select("doc_id", "text.*")
    queries = _packed_queries(
        _listed(asked)
        .join(_frequencies(docs), "term")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("term", (F.col("times") * rarity).alias("weight"))).alias("query"))
    )
    queries = staged(queries, "queries")
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    packed = "query_ids binary, distinct binary, place binary, weights binary, ends binary"
    rows = queries.repartition(blocks).mapInArrow(block_queries, packed).withColumn("block", F.spark_partition_id())
    return rows.repartitionById(blocks, "block").drop("block"), blocks


def _shard_matches(docs: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best documents for each query in every share of the segments."""
    docs = docs.where("doc_id is not null")
    n_docs, n_words = _size(docs)
    mean_words = (n_words or 1) / max(n_docs, 1)
    with _small_batches(docs.sparkSession, BATCH_DOCS):
        segments = staged(_segments(docs, n_docs), "segments")
        queries, blocks = _query_blocks(docs, is_query, n_docs)
    pairs = segments.coalesce(max(LEAST_SHARES, -(-LEAST_TASKS // blocks))).hint("shuffle_replicate_nl").crossJoin(queries)
    matches = pairs.mapInArrow(lambda rows: best_matches(rows, mean_words, k), "query_id long, doc_id long, score double")
    with _small_batches(docs.sparkSession, 1):
        return staged(matches, "matches")


def search_documents(docs: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best documents for each document that ``is_query`` selects: ``query_id``, ``rank``, ``doc_id``, ``score``.

    A query is a whole text, which also finds itself.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    best = _shard_matches(docs, is_query, k).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
