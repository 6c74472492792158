"""Groups of near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

A document's set holds the distinct runs of ``shingle_words`` lower-cased
words of its whole text; a shorter text is one shingle.  Two documents are
linked when their sets share at least ``min_percent`` of their union, and a
group is everything reachable over links.

Documents with equal sets are represented by the smallest id among them.
Representatives whose MinHash signatures agree in a band share a bucket.
Each is first compared with two others from its buckets; that joins most of a
group at a cost that grows with its size, not with its square.  Buckets that still hold several groups are then searched for any
link between them, in blocks of bounded size.

A text without words has an empty set and no links.  Rows that share an id
count as one document.  Documents without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.llm.components import connected_components
from saleslane.llm.staging import staged
from saleslane.llm.textarrays import TextBlock, mix, text_blocks


@dataclass(frozen=True)
class NearCopyRules:
    """What counts as a near copy, and the MinHash bands that find candidates.

    Two sets that share 80% of their union miss each other in all 32 bands of
    5 minima with a probability of 3 in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 5


_DRAW = np.random.default_rng(5)


def _shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and how many each document has."""
    window, doc, _ = block.windows(size, lower=True)
    starts, ends, word_doc = block.words
    short = np.flatnonzero(np.isin(np.bincount(word_doc, minlength=block.n_docs), np.arange(1, size)))
    if len(short):
        few = np.isin(word_doc, short)
        word, owner = block.hashes(starts[few], ends[few], lower=True), word_doc[few]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        place = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
        whole = np.add.reduceat(mix(word + place.astype(np.uint64)), first)
        window, doc = np.concatenate([window, mix(whole)]), np.concatenate([doc, owner[first]])
    order = np.lexsort((window, doc))
    window, doc = window[order], doc[order]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (window[1:] != window[:-1]) | (doc[1:] != doc[:-1])
    return window[new], np.bincount(doc[new], minlength=block.n_docs)


def _fingerprints(docs: DataFrame, rules: NearCopyRules) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``set_id`` of the shingle set and its ``bands``."""
    draw = np.random.default_rng(17)
    factors, shifts = draw.integers(0, 1 << 63, (2, rules.bands * rules.rows), dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    places = draw.integers(0, 1 << 63, rules.rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        minima = [np.minimum.reduceat(shingles * f + s, first) for f, s in zip(factors, shifts)]
        grouped = np.stack(minima, axis=1).reshape(len(first), rules.bands, rules.rows)
        return mix((grouped * places).sum(axis=2, dtype=np.uint64) + np.arange(rules.bands, dtype=np.uint64))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                shingles, counts = _shingles(block, rules.shingle_words)
                filled = counts > 0
                first = (np.cumsum(counts) - counts)[filled]
                ids = np.zeros((2, block.n_docs), dtype=np.uint64)
                keys = np.zeros((0, rules.bands), dtype=np.uint64)
                if len(first):
                    ids[0, filled] = np.add.reduceat(mix(shingles), first)
                    ids[1, filled] = np.add.reduceat(mix(~shingles), first)
                    keys = bands(shingles, first)
                ends = np.append(0, np.cumsum(filled * rules.bands)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, block.n_docs),
                        pa.array(counts),
                        *(pa.array(i.view(np.int64)) for i in ids),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "set_high", "set_low", "bands"],
                )

    schema = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(fingerprint, schema)


def _shingle_sets(docs: DataFrame, rules: NearCopyRules) -> DataFrame:
    """``doc_id`` and its sorted shingle hashes as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                shingles, counts = _shingles(block, rules.shingle_words)
                ends = np.append(0, 8 * np.cumsum(counts)).astype(np.int64)
                packed = pa.Array.from_buffers(
                    pa.large_binary(), block.n_docs, [None, pa.py_buffer(ends), pa.py_buffer(shingles)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, block.n_docs), packed.cast(pa.binary())], ["doc_id", "shingles"]
                )

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def _alike(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    if 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= min_percent * (len(both) - common)


def _possible_partners(sets: list[np.ndarray], others: np.ndarray, homes: np.ndarray, min_percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``others`` the ``homes`` that can be alike; every set that is alike is among them.

    Order all shingles from the rarest in the block.  Two alike sets then share
    one among the first ninth of the smaller and the first fifth of the larger
    (at 80%).  Pages filled in from one template have their own text there,
    and the template behind it, so they don't meet.
    """
    size = np.array([len(s) for s in sets])
    first, doc = np.cumsum(size) - size, np.repeat(np.arange(len(sets)), size)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shingle = shingle[np.lexsort((shingle, times[shingle], doc))]
    place = np.arange(len(doc)) - first[doc]
    as_smaller = size + (-2 * min_percent * size) // (100 + min_percent) + 1
    as_larger = size + (-min_percent * size) // 100 + 1
    home = np.isin(np.arange(len(sets)), homes)[doc]

    def holders(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(home & (place < length[doc]))
        rows = rows[np.argsort(shingle[rows], kind="stable")]
        return doc[rows], np.searchsorted(shingle[rows], np.arange(len(times) + 1))

    smaller, larger = holders(as_smaller), holders(as_larger)

    def meet(i: int, length: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        docs, start = lists
        own = shingle[first[i] : first[i] + length[i]]
        return np.concatenate([docs[a:b] for a, b in zip(start[own].tolist(), start[own + 1].tolist())])

    for i in others:
        up, down = meet(i, as_smaller, larger), meet(i, as_larger, smaller)
        yield i, np.unique(np.concatenate([up[size[up] >= size[i]], down[size[down] <= size[i]]]))


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] for c in ("of_a", "of_b"))
            alike = pa.array([_alike(x, y, min_percent) for x, y in zip(left, right)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(confirm, "a long, b long")


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Every bucket of at least two documents: ``bucket``, ``doc_id`` and two documents to compare with first.

    One is the smallest id, often the original of a set of copies, the other
    an arbitrary member, so that a group is not held together by one document.
    """
    buckets = classes.select(F.explode("bands").alias("bucket"), F.col("first_id").alias("doc_id"))
    centres = (
        buckets.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("smallest"),
            F.max("doc_id").alias("largest"),
            F.min_by("doc_id", F.xxhash64("doc_id")).alias("any_member"),
        )
        .where("smallest < largest")
        .drop("largest")
    )
    return buckets.join(centres, "bucket")


def _mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``component`` of the buckets that hold several groups."""
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return grouped.join(mixed.where("low < high").select("bucket"), "bucket")


def _search_blocks(mixed: DataFrame, block_docs: int) -> DataFrame:
    """Blocks in which every member outside a bucket's largest group meets the whole bucket once.

    Both sides are dealt into parts of about ``block_docs`` documents; a block
    holds one part of each, marked ``other`` and ``home``.
    """
    sizes = mixed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(
        F.sum("n").alias("n_docs"), F.max("n").alias("n_largest"), F.max_by("component", F.struct("n", "component")).alias("largest")
    )
    # Bands often gather the same documents: such a bucket is searched once.
    contents = mixed.groupBy("bucket").agg(F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("contents"))
    once = contents.groupBy("contents").agg(F.min("bucket").alias("bucket")).select("bucket")
    parts = lambda n: F.ceil(n / block_docs).cast("int")
    part_of = lambda seed, n: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(n)).cast("int")
    members = (
        mixed.join(once, "bucket")
        .join(largest, "bucket")
        .withColumn("is_other", F.col("component") != F.col("largest"))
        .withColumn("homes", parts(F.col("n_docs")))
        .withColumn("others", parts(F.col("n_docs") - F.col("n_largest")))
        .withColumn("own_home", part_of(1, "homes"))
        .withColumn("own_other", part_of(2, "others"))
    )
    block = lambda others, homes, other, home: F.struct(
        others.alias("other_part"), homes.alias("home_part"), other.alias("other"), home.alias("home")
    )
    at_home = F.transform(
        F.sequence(F.lit(0), F.col("others") - 1),
        lambda part: block(part, F.col("own_home"), F.col("is_other") & (part == F.col("own_other")), F.lit(True)),
    )
    elsewhere = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("homes") - 1), lambda part: F.col("is_other") & (part != F.col("own_home"))),
        lambda part: block(F.col("own_other"), part, F.lit(True), F.lit(False)),
    )
    return members.select("bucket", "doc_id", "component", F.explode(F.concat(at_home, elsewhere)).alias("block")).select(
        "bucket", "doc_id", "component", "block.*"
    )


def _links_between_groups(mixed: DataFrame, sets: DataFrame, min_percent: int, block_docs: int = 1000) -> DataFrame:
    """Links between different groups of a bucket, enough of them to join all groups that have any.

    Most members of a large bucket belong to one group by now.  Every other
    member has to meet the whole bucket, in blocks of bounded size, where it is
    compared with those that share one of its rarest shingles.
    """

    def search(block: pa.Table) -> pa.Table:
        docs, components, others, homes = (block.column(c).to_pylist() for c in ("doc_id", "component", "other", "home"))
        shingles = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        joined: dict[int, int] = {}

        def group(component: int) -> int:
            while component in joined:
                component = joined[component]
            return component

        found = []
        for i, partners in _possible_partners(shingles, np.flatnonzero(others), np.flatnonzero(homes), min_percent):
            for j in partners.tolist():
                a, b = group(components[i]), group(components[j])
                if a != b and _alike(shingles[i], shingles[j], min_percent):
                    joined[a] = b
                    found.append((docs[i], docs[j]))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    blocks = _search_blocks(mixed, block_docs).join(sets, "doc_id")
    return blocks.groupBy("bucket", "other_part", "home_part").applyInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, rules: NearCopyRules = NearCopyRules()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``.

    ``kept`` marks the document that stands for its group.  A document
    without an id has no component and is kept.
    """
    prints = staged(_fingerprints(docs, rules), "fingerprints")
    same_set = ["set_high", "set_low"]
    classes = staged(
        prints.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")),
        "equal-sets",
    )
    members = staged(_shared_buckets(classes), "buckets")
    sets = staged(_shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), rules), "shingles")

    centres = members.groupBy("doc_id").agg(F.min("smallest").alias("near"), F.min("any_member").alias("other"))
    pairs = centres.select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(F.array("near", "other"))).alias("b"))
    links = staged(_confirmed(pairs.where("a != b"), sets, rules.min_percent), "links")
    mixed = staged(_mixed_buckets(members, connected_components(links)), "mixed-buckets")
    more = staged(_links_between_groups(mixed, sets, rules.min_percent), "links")
    groups = connected_components(links.union(more))

    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return (
        prints.drop("bands")
        .join(classes.drop("bands"), same_set, "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_copies(docs: DataFrame, rules: NearCopyRules = NearCopyRules()) -> DataFrame:
    """``docs`` without the documents that another one of their group stands for, columns unchanged."""
    copies = near_copies(docs, rules).where("not kept").select("doc_id").distinct()
    return docs.join(staged(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)
