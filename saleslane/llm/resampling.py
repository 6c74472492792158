"""Importance resampling: draw the documents whose words are distributed most like those of a target corpus.

The features of a text are its words and its pairs of neighbouring words,
hashed into 10,000 buckets.  A bucket's gain says how much more frequent it is
in the target than in the documents; a document's weight is the mean gain of
its features.  Seeded Gumbel noise turns the highest scores into a random draw
without replacement in which documents of more weight are more likely.

Words are runs of letters a-z, digits and characters beyond ASCII, after
lower-casing A-Z.  Null and empty texts have no features and weight 0.  Repeated
rows count and are ranked one by one.  Columns other than ``doc_id`` and
``text`` are not read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.llm.staging import staged
from saleslane.llm.textarrays import TextBlock, text_blocks
from saleslane.operators.scans import global_positions

# Stands between two documents: a byte that no UTF-8 text holds.
SENTINEL = b"\xff"
TOKEN = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


@dataclass(frozen=True)
class ResamplingRules:
    """Buckets of features, the share (in percent) of the documents of at least ``min_words`` to draw, and the noise's seed."""

    buckets: int = 10_000
    percent: int = 25
    min_words: int = 20
    seed: int = 7


def hashed_features(block: TextBlock, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and document of every word and of every pair of neighbours, and the number of words per document.

    All texts of a block are joined and searched in one pass.
    """
    data, cuts = block.data.tobytes(), block.offsets
    tokens = TOKEN.findall(SENTINEL.join(data[a:b] for a, b in zip(cuts[:-1], cuts[1:])).lower())
    n = len(tokens)
    is_word = ~np.fromiter(map(SENTINEL.__eq__, tokens), bool, n)
    doc = np.searchsorted(np.flatnonzero(~is_word), np.arange(n))
    word = list(map(crc32, tokens))
    # The checksum of "left right" goes on from that of "left ".
    pair = map(crc32, islice(tokens, 1, None), map(crc32, repeat(b" "), word))
    within = is_word[1:] & is_word[:-1]
    found = np.concatenate([np.array(word, np.int64)[is_word], np.fromiter(pair, np.int64, max(n - 1, 0))[within]])
    return found % buckets, np.concatenate([doc[is_word], doc[:-1][within]]), np.bincount(doc[is_word], minlength=block.n_docs)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Number of features of all texts in each bucket; only these ``buckets`` numbers leave the cluster."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                total += np.bincount(hashed_features(block, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the documents, rounded down."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_documents / ((documents + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the features' mean gain, rounded down) per document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.zeros((3, 0), np.int64)]
            for _, block in text_blocks(batch.column("text")):
                bucket, doc, n_words = hashed_features(block, len(gains))
                n_features = np.bincount(doc, minlength=block.n_docs)
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(doc, gains[bucket], block.n_docs).astype(np.int64)
                columns.append(np.stack([n_words, n_features, total // np.maximum(n_features, 1)]))
            found = [pa.array(c) for c in np.concatenate(columns, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise of a document, in thousandths, drawn by hashing its id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    drawn = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn))).cast("long")


def rank_documents(docs: DataFrame, target: DataFrame, rules: ResamplingRules = ResamplingRules()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; null ranks are not drawn.

    Equal scores are ranked by ``doc_id``.  Texts are read twice and never
    shuffled; ranks come from a range-partitioned sort of the numbers alone.
    """
    gains = bucket_gains(bucket_counts(docs, rules.buckets), bucket_counts(target, rules.buckets))
    scored = with_weights(docs, gains).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), rules.seed))
    scored = staged(scored, "resampling-scores")
    fit = F.col("n_words") >= rules.min_words
    to_draw = rules.percent * scored.where(fit).count() // 100
    order = [(~fit).cast("int"), F.desc("score"), F.col("doc_id"), F.col("weight"), F.col("n_features")]
    ranked = global_positions(scored, order, reuse_input=False)
    return ranked.select(*scored.columns, F.when(F.col("position") <= to_draw, F.col("position")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, rules: ResamplingRules = ResamplingRules()) -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged; rows that repeat a drawn ``doc_id`` come with it."""
    drawn = rank_documents(docs, target, rules).where(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]), "left_semi")
