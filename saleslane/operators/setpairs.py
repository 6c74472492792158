"""Pairs of similar sets among rows that share a band key.

Rows with one key are compared with each other in blocks.  A key that many rows
share is cut into blocks of limited size, and each two of its blocks meet in a
group of their own, so its comparisons spread over many tasks.  A pair is
reported only in the first band that both rows share: pairs need no shuffle to
become distinct, and nothing but the sets themselves is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4_096
TILE = 1_024
GROUP = ["band", "key", "lower", "upper"]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of one group as a table, also when they span batches."""
    held, current = [], None
    for batch in batches:
        group = np.stack([batch.column(c).to_numpy() for c in GROUP])
        first = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))[: batch.num_rows])
        for a, b in zip(first, np.append(first[1:], batch.num_rows)):
            if current != (current := tuple(group[:, a])) and held:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _members(row: np.ndarray, item: np.ndarray, rows: tuple[int, int], items: tuple[int, int]) -> np.ndarray:
    """A part of the table of rows by items: 1 where the row's set holds the item.  ``row`` is sorted."""
    a, b = np.searchsorted(row, rows)
    row, item = row[a:b] - rows[0], item[a:b] - items[0]
    held = (item >= 0) & (item < items[1] - items[0])
    part = np.zeros((rows[1] - rows[0], items[1] - items[0]), np.float32)
    part[row[held], item[held]] = 1
    return part


def _similar(group: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers and similarity of the group's similar pairs that share no earlier band."""
    n, (band, lower, upper) = group.num_rows, (group.column(c)[0].as_py() for c in ("band", "lower", "upper"))
    items, keys = (group.column(c).combine_chunks() for c in ("items", "keys"))
    size = items.value_lengths().to_numpy()
    row, item = np.repeat(np.arange(n), size), np.unique(items.flatten().to_numpy(), return_inverse=True)[1]
    keys = keys.flatten().to_numpy().reshape(n, -1)[:, :band]
    # Two blocks are compared with each other only; rows are sorted by block.
    split = n if lower == upper else int(np.searchsorted(group.column("block").to_numpy(), upper))
    # Sets of sizes p and q reach the threshold t if they share t / (1 + t) * (p + q) items; single precision needs a margin.
    least = (size * (threshold / (1 + threshold) * (1 - 1e-5))).astype(np.float32)
    n_items = item.max() + 1
    columns = [(c, min(c + TILE, n_items)) for c in range(0, n_items, TILE)]
    for a in range(0, split, TILE):
        for b in range(a if lower == upper else split, n, TILE):
            left, right = (a, min(a + TILE, split)), (b, min(b + TILE, n))
            shared = sum(_members(row, item, left, c) @ _members(row, item, right, c).T for c in columns)
            i, j = np.nonzero(shared >= least[slice(*left), None] + least[slice(*right)])
            both = shared[i, j].astype(np.float64)
            i, j = i + a, j + b
            similarity = both / (size[i] + size[j] - both)
            new = (similarity >= threshold) & ((i < j) | (lower != upper))
            i, j, similarity = i[new], j[new], similarity[new]
            for k in range(band):
                new = keys[i, k] != keys[j, k]
                i, j, similarity = i[new], j[new], similarity[new]
            yield i, j, similarity


def similar_pairs(sets: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``a``, ``b`` and exact Jaccard ``similarity`` of rows that share a key in some band, each pair once.

    ``sets`` has a unique string ``id``, the distinct ``items`` (not empty) as longs, and
    ``keys``, one long per band.  It is read twice.
    """
    banded = sets.select("id", "items", "keys", F.posexplode("keys").alias("band", "key"))
    # One row per key that more than ``block_rows`` rows share: few enough to broadcast.
    crowded = banded.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")).where("blocks > 1")
    placed = banded.join(F.broadcast(crowded), ["band", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select(
        "band", "key", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"), "block", "id", "items", "keys"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if group.num_rows > 1:
                ids = group.column("id").combine_chunks()
                for i, j, similarity in _similar(group, threshold):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(i)), ids.take(pa.array(j)), pa.array(similarity)], ["a", "b", "similarity"])

    in_order = met.repartition(*GROUP).sortWithinPartitions(*GROUP, "block")
    return in_order.mapInArrow(compare, "a string, b string, similarity double")
