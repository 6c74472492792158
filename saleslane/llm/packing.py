"""Packing of tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for the plan, so it is made from the histogram of piece
lengths, which has at most one entry per possible length however large the
corpus is.  A knapsack program finds patterns of lengths that fill a sequence,
at prices that rise for lengths that lag behind.  Such patterns are taken a
whole number of times as they are found, and the pieces left over, at least a
quarter of each length, are packed best-fit.  Where best fit alone needs fewer
sequences, its plan is used.  Each piece then looks up its place from its
length and its rank among pieces of that length.

A null text is an empty one; every document ends with one separator token, so
it has at least one piece.  Repeated rows are packed one by one.
"""

from __future__ import annotations

import binascii
import bisect
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.llm.staging import staged


def byte_level_encoder(tokenizer_json: str):
    """A function from text to ids for a byte-level BPE vocabulary in tokenizers' JSON form.

    The vocabulary lists its merges in order of rank, so the same ids come
    from the faster tiktoken encoder.  Special tokens in a text are recognised.
    Runs of about a million spaces are too long for tiktoken's pattern; the
    tokenizers library encodes such texts.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in {t["content"] for t in spec["added_tokens"]}},
        special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
    )
    whole = Tokenizer.from_str(tokenizer_json)
    whole.no_truncation()
    whole.no_padding()

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return whole.encode(text, add_special_tokens=False).ids

    return encode


def _pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int, separator: int) -> DataFrame:
    """Pieces of every document with their place among pieces of equal length in the same ``part`` of the table."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(vocabulary.value)
        part = TaskContext.get().partitionId()
        seen = [0] * (max_tokens + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), separator], dtype="<u4")
                first = len(ids) % max_tokens or max_tokens
                ends = range(first, len(ids) + 1, max_tokens)
                for piece, end in enumerate(ends):
                    start = 0 if piece == 0 else end - max_tokens
                    length = end - start
                    rows.append((doc_id, piece, start, length, binascii.crc32(ids[start:end].tobytes()), part, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()])]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


STEP = 0.001  # small, so that prices choose among full patterns rather than against them


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns (piece lengths filling one sequence) and how often to use each, covering ``counts`` exactly."""
    total = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        total[length] = n
    rest = -(-total // 4)  # kept for best fit, which needs some of every length to close the last gaps
    left = total - rest
    size = np.arange(capacity + 1) / capacity
    price = size * (1 + STEP * size)
    plan = []
    for turn in range(16):
        share = max(1, 8 - turn // 2)  # of what is left of a length, one part in so many leads a pattern
        if not left.any():
            break
        choice = _best_fill(np.flatnonzero(left), price, capacity)
        for lead in np.flatnonzero(left)[::-1]:
            while left[lead]:
                pattern, room = [int(lead)], capacity - int(lead)
                while choice[room]:
                    pattern.append(int(choice[room]))
                    room -= pattern[-1]
                lengths, times = np.unique(pattern, return_counts=True)
                uses = int((left[lengths] // times).min())
                wanted = -(-int(left[lead]) // share)
                if not uses or room > 0:  # spent or not full: left for later rounds and best fit
                    break
                uses = min(uses, wanted)
                left[lengths] -= uses * times
                plan.append((pattern, uses))
                if share > 1:
                    break
        lag = left / np.maximum(total, 1)
        price *= np.exp(STEP * (lag - (lag[left > 0].mean() if left.any() else 0)))
    return min(plan + _best_fit(left + rest, capacity), _best_fit(total, capacity), key=lambda p: sum(uses for _, uses in p))


def _best_fill(lengths: np.ndarray, price: np.ndarray, capacity: int) -> np.ndarray:
    """For every room, the first length of the dearest set of pieces that fits in it (0: none does)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, side="right")][::-1]  # small pieces fit anywhere: keep them
        if len(fits):
            gains = value[room - fits] + price[fits]
            best = int(gains.argmax())
            value[room], choice[room] = gains[best], fits[best]
    return choice


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Best-fit decreasing over a histogram: equal sequences stay together as one pattern and a count."""
    rooms: list[int] = []  # sorted rooms, each with the open patterns that have it
    patterns: dict[int, list[tuple[list[int], int]]] = {}

    def put(pattern: list[int], uses: int, room: int) -> None:
        if room not in patterns:
            bisect.insort(rooms, room)
        patterns.setdefault(room, []).append((pattern, uses))

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, n)
                put([length] * each, n // each, capacity - each * length)
                n %= each
                continue
            room = rooms[at]
            pattern, uses = patterns[room].pop()
            if not patterns[room]:
                del patterns[room], rooms[at]
            used = min(uses, n)
            if uses > used:
                put(pattern, uses - used, room)
            put([*pattern, length], used, room - length)
            n -= used
    return [p for same_room in patterns.values() for p in same_room]


def _places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, the ranks where a new run of places begins, with its first sequence and its offset."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    given: dict[int, int] = {}
    sequence = 0
    for pattern, uses in plan:
        offset = 0
        for length in pattern:
            rank = given.get(length, 0)
            runs.setdefault(length, []).append((rank, sequence, offset))
            given[length] = rank + uses
            offset += length
        sequence += uses
    return {length: np.array(r, dtype=np.int64).T for length, r in runs.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Documents longer than ``max_tokens`` are cut into full pieces, of which the first may be shorter.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        pieces = staged(_pieces(docs, f.read(), max_tokens, separator), "pieces")
    per_part = staged(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, max_tokens)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros((2, len(batch)), dtype=np.int64)
            rank = (batch["before"] + batch["nth"]).to_numpy()
            for length, rows in batch.groupby("length").indices.items():
                first, sequences, offsets = places.value[length]
                run = np.searchsorted(first, rank[rows], side="right") - 1
                sequence[rows] = sequences[run] + rank[rows] - first[run]
                offset[rows] = offsets[run]
            yield batch.drop(columns=["before", "nth"]).assign(sequence_id=sequence, offset=offset)

    earlier = per_part.selectExpr(
        "part", "length", "sum(n) over (partition by length order by part) - n as before"
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (
        pieces.join(earlier, ["part", "length"])
        .select(*columns, "nth", "before")
        .mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )

