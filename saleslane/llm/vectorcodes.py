"""Product quantisation: every vector as eight small numbers, from codebooks fitted to all vectors.

A vector is cut into eight parts, and each part is replaced by the nearest of
16 entries of that part's codebook.  Codebooks are fitted by k-means over whole
numbers, so that results do not depend on how the rows are dealt.

Fitting compares balls of parts with the entries instead of single parts.  Each
batch of vectors is arranged once into metric trees: anchors are picked one
after another, each takes over the parts nearest to it, and the anchors are
then joined upwards and split downwards from this middle layer.  Every ball
caches the sum and count of its parts.  In each round a ball hands its children
only the entries that may still be nearest to one of their parts; when one is
left, it owns the whole ball and the cached sums are added at once.

Vectors that are null or hold null or non-finite components are left out.  The
vector of the smallest ``vec_id`` sets the length; vectors of another length get
no code.  A length that eight does not divide is filled up with zeros.  Components
count as at most 32,768 in size.  With fewer than 16 vectors, codebooks are that
much smaller.  Repeated rows count one by one.  Only the columns ``vec_id``,
``embedding`` and ``label`` are read.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.llm.staging import staged

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 27  # of a scaled component: squared distances stay exact in 64 bits
LEAF_SIZE = 24


class Tree(NamedTuple):
    """Balls of one part position.  Row 0 is the root; a ball's parts are ``points[first:last]``."""

    points: np.ndarray
    rows: np.ndarray  # row of the batch that each point comes from
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray  # two rows of balls, or -1 twice for a leaf


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Split points among about the square root of their number of anchors, each point to its nearest anchor.

    The next anchor is the point farthest from its own.  A point can only move
    to it if it lies farther from its anchor than half the way between the two.
    """
    pivots = [points[0]]
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(squares(points, points[0]))
    while len(pivots) < np.sqrt(len(points)) and (far := int(away.argmax())) >= 0 and away[far] > 0:
        pivot = points[far]
        between = np.sqrt(squares(np.array(pivots), pivot))
        near = np.flatnonzero(away >= between[owner] / 2)
        to_new = np.sqrt(squares(points[near], pivot))
        moved = to_new < away[near]
        owner[near[moved]], away[near[moved]] = len(pivots), to_new[moved]
        pivots.append(pivot)
    return [found for i in range(len(pivots)) if len(found := np.flatnonzero(owner == i))]


def _join(groups: list, points: np.ndarray):
    """Join groups of points pairwise into one binary tree, always the two that fit into the smallest ball."""
    members = [np.concatenate(_leaves(g)) for g in groups]
    centre = np.array([points[m].mean(axis=0) for m in members])
    radius = np.array([np.sqrt(squares(points[m], c).max()) for m, c in zip(members, centre)])
    size = np.array([float(len(m)) for m in members])
    wide = np.sqrt(squares(centre[:, None], centre[None])) + radius[:, None] + radius[None]
    np.fill_diagonal(wide, np.inf)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(wide.argmin()), len(groups))
        groups[i] = (groups[i], groups[j])
        middle = (centre[i] * size[i] + centre[j] * size[j]) / (size[i] + size[j])
        radius[i] = max(np.sqrt(squares(centre[k], middle)) + radius[k] for k in (i, j))
        centre[i], size[i] = middle, size[i] + size[j]
        gone = np.isinf(wide[i])
        gone[[i, j]] = True
        wide[i] = np.where(gone, np.inf, np.sqrt(squares(centre, middle)) + radius + radius[i])
        wide[:, i] = wide[i]
        wide[j] = wide[:, j] = np.inf
    return groups[i] if len(groups) > 1 else groups[0]


def _leaves(group) -> list[np.ndarray]:
    """Point numbers of all leaves below a group, from left to right."""
    found, open_groups = [], [group]
    while open_groups:
        group = open_groups.pop()
        if isinstance(group, tuple):
            open_groups += group[::-1]
        else:
            found.append(group)
    return found


def _grow(points: np.ndarray, chosen: np.ndarray):
    """A group of the chosen points: their numbers, or a pair of groups."""
    if len(chosen) <= LEAF_SIZE:
        return chosen
    anchors = _anchors(points[chosen])
    return chosen if len(anchors) == 1 else _join([_grow(points, chosen[a]) for a in anchors], points)


def build_tree(points: np.ndarray) -> Tree:
    """The metric tree over one part position of a batch."""
    root = _grow(points, np.arange(len(points)))
    rows = np.concatenate(_leaves(root))
    points = points[rows]
    first, last, children, open_groups = [], [], [], [(root, 0, -1, 0)]
    while open_groups:
        group, begin, parent, side = open_groups.pop()
        number = len(first)
        if parent >= 0:
            children[parent][side] = number
        first.append(begin)
        children.append([-1, -1])
        if isinstance(group, tuple):
            middle = begin + sum(map(len, _leaves(group[0])))
            last.append(middle + sum(map(len, _leaves(group[1]))))
            open_groups += [(group[1], middle, number, 1), (group[0], begin, number, 0)]
        else:
            last.append(begin + len(group))
    first, last = np.array(first), np.array(last)
    running = np.zeros((len(points) + 1, points.shape[1]), np.int64)
    np.cumsum(points, axis=0, out=running[1:])
    total = running[last] - running[first]
    centre = total // (last - first)[:, None]
    radius = np.array([np.sqrt(squares(points[a:b], c).max()) for a, b, c in zip(first, last, centre)])
    return Tree(points, rows, centre, radius, total, first, last, np.array(children))


def owned_balls(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls that one entry owns whole, their entries, and the remaining single points with theirs.

    For every part of a ball, entry b is nearer than entry j if j's squared
    distance from the centre exceeds b's by more than twice the radius times
    the distance of b and j.  Ties go to the lower entry, so an entry equal to
    an earlier one is no candidate at all.
    """
    apart = np.sqrt(squares(entries[:, None], entries[None]))
    first_alike = (apart == 0).argmax(axis=1) == np.arange(len(entries))
    balls, candidates = np.zeros(1, np.int64), first_alike[None]
    whole, owners, points, nearest = [], [], [], []
    while len(balls):
        distance = np.where(candidates, squares(tree.centre[balls][:, None], entries), np.iinfo(np.int64).max)
        best = distance.argmin(axis=1)
        lead = distance - distance.min(axis=1)[:, None]
        candidates = candidates & (lead <= 2.000001 * apart[best] * tree.radius[balls][:, None])
        alone = candidates.sum(axis=1) == 1
        whole.append(balls[alone])
        owners.append(best[alone])
        leaf = ~alone & (tree.children[balls, 0] < 0)
        size = tree.last[balls[leaf]] - tree.first[balls[leaf]]
        inside = np.arange(size.sum()) + np.repeat(tree.first[balls[leaf]] - np.cumsum(size) + size, size)
        among = np.repeat(candidates[leaf], size, axis=0)
        points.append(inside)
        nearest.append(np.where(among, squares(tree.points[inside][:, None], entries), np.iinfo(np.int64).max).argmin(axis=1))
        split = ~alone & ~leaf
        balls, candidates = tree.children[balls[split]].ravel(), np.repeat(candidates[split], 2, axis=0)
    return tuple(np.concatenate(found) for found in (whole, owners, points, nearest))


def assign_sums(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Per entry, the sum of the parts nearest to it, then their number."""
    whole, owners, points, nearest = owned_balls(tree, entries)
    sums = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    np.add.at(sums, owners, np.column_stack([tree.total[whole], tree.last[whole] - tree.first[whole]]))
    np.add.at(sums, nearest, np.column_stack([tree.points[points], np.ones(len(points), np.int64)]))
    return sums


def assign_codes(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and its squared distance, in the batch's row order."""
    whole, owners, points, nearest = owned_balls(tree, entries)
    code = np.zeros(len(tree.points), np.int64)
    code[points] = nearest
    for a, b, owner in zip(tree.first[whole], tree.last[whole], owners):
        code[a:b] = owner
    codes, errors = np.empty_like(code), np.empty_like(code)
    codes[tree.rows], errors[tree.rows] = code, squares(tree.points, entries[code])
    return codes, errors


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Whole-numbered parts: one row per vector, then the part position, then the components."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    filled = np.pad(whole, ((0, 0), (0, -whole.shape[1] % PARTS)))
    return filled.reshape(len(filled), PARTS, filled.shape[1] // PARTS)


def _pack(trees: list[Tree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{f"{part}_{name}": array for part, tree in enumerate(trees) for name, array in tree._asdict().items()})
    return out.getvalue()


def _unpack(data: bytes) -> list[Tree]:
    arrays = np.load(io.BytesIO(data), allow_pickle=False)
    return [Tree(*(arrays[f"{part}_{name}"] for name in Tree._fields)) for part in range(PARTS)]


def _tree_table(vectors: DataFrame, length: int) -> DataFrame:
    """One row per batch of vectors of this length: their ids and labels, and a tree for each part position."""

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                parts = _scaled(flat.reshape(batch.num_rows, length))
                trees = _pack([build_tree(parts[:, p]) for p in range(PARTS)])
                columns = [pa.array([batch.column(c).to_pylist()], pa.list_(batch.schema.field(c).type)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([trees], pa.binary())], ["vec_ids", "labels", "trees"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    fitting = vectors.where(F.size("embedding") == length)
    return fitting.mapInArrow(arrange, f"vec_ids array<{types['vec_id']}>, labels array<{types['label']}>, trees binary")


def _new_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round of k-means.  A few hundred sums, whatever the number of vectors, reach the Spark driver."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for data in batch.column("trees"):
                for part, tree in enumerate(_unpack(data.as_py())):
                    sums[part] += assign_sums(tree, codebooks[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    sums = np.zeros(shape, np.int64)
    for row in trees.select("trees").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums.flat[row["place"]] = row["total"]
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def fit_codebooks(trees: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of k-means from ``start``."""
    for _ in range(rounds):
        start = _new_codebooks(trees, start)
    return start


def _codes(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [assign_codes(t, codebooks[p]) for p, t in enumerate(_unpack(batch.column("trees")[row].as_py()))]
                digits = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                code = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
                error = pa.array(sum(errors for _, errors in found))
                ids, labels = (batch.column(c)[row].values for c in ("vec_ids", "labels"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(code), error], ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.elementType.simpleString() for f in trees.schema if f.name != "trees"}
    return trees.mapInArrow(encode, f"vec_id {types['vec_ids']}, label {types['labels']}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error`` of every vector, and the codebooks."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    smallest = [r["embedding"] for r in kept.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").collect()]
    length = len(smallest[0]) if smallest else 0
    alike = [v for v in smallest if len(v) == length]
    start = _scaled(np.array(alike, np.float64).reshape(len(alike), length)).transpose(1, 0, 2)
    trees = staged(_tree_table(kept, length), "vector-trees")
    codebooks = fit_codebooks(trees, start) if smallest else start
    other = kept.where(F.size("embedding") != length).select("vec_id", "label", F.lit(None).cast("string"), F.lit(None).cast("long"))
    return _codes(trees, codebooks).union(other), codebooks
