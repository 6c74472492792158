"""Removal of lines that several documents share.

Lines are compared by key: white space stripped at both ends and A-Z read as
a-z.  A key of at least ``min_chars`` code points found in at least
``min_docs`` documents keeps its lines only in the document with the largest
id; short lines always stay.

Only 128-bit line hashes are shuffled.  They are range-partitioned and sorted
by hash, then by document (largest first) and position, so one pass sees each
line's first document before the others.  A very common line spreads over many
partitions; lines that may continue in a neighbouring partition are settled
afterwards from counts.  The result is a compressed bitmap of kept lines per
document, not text.

Documents without an id are not counted and keep all lines.  Rows that share
an id count as one document.  A null or empty text is one empty line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from saleslane.llm.staging import staged
from saleslane.llm.textarrays import text_blocks


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash (``high``, ``low``), document, text and position of every line long enough to count."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            for first, block in text_blocks(batch.column("text")):
                starts, ends, doc = block.lines
                position = np.arange(len(starts)) - np.searchsorted(doc, doc)
                solid = np.append(np.flatnonzero(~block.space), len(block.data))
                left = solid[np.searchsorted(solid, starts)]
                right = solid[np.searchsorted(solid, ends) - 1] + 1
                filled = np.flatnonzero(left < ends)
                chars = block.per_span(block.char_starts, left[filled], right[filled])
                long = filled[chars >= min_chars]
                row = first + doc[long]
                hashes = [block.hashes(left[long], right[long], seed, lower=True).view(np.int64) for seed in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (*hashes, ids[row], keys[row], position[long].astype(np.int32))],
                    ["high", "low", "doc_id", "text_key", "position"],
                )

    return docs.where("doc_id is not null").mapInArrow(
        lines, "high long, low long, doc_id long, text_key long, position int"
    )


def _changes(*columns: pd.Series) -> np.ndarray:
    """True where any of the columns differs from the row before, and at the first row."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for values in (c.to_numpy() for c in columns):
        changed[1:] |= values[1:] != values[:-1]
    return changed


def _settle(min_docs: int):
    """A pass over sorted lines: those surely dropped, and (``open``) those that may go on in a neighbouring partition.

    Between batches it holds the rows of the current line's first ``min_docs`` documents, no more.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            t = batch.to_pandas()
            first = first or (t["high"].iat[0], t["low"].iat[0])
            edge = (t["high"] == first[0]) & (t["low"] == first[1])
            if edge.any():
                yield pa.RecordBatch.from_pandas(t[edge].assign(open=True), preserve_index=False)
            t = pd.concat([held, t[~edge]], ignore_index=True)
            if t.empty:
                continue
            new_line = _changes(t["high"], t["low"])
            line = np.cumsum(new_line) - 1
            count = np.cumsum(_changes(t["high"], t["low"], t["doc_id"]))
            rank = count - count[np.flatnonzero(new_line)][line] + 1
            documents = np.maximum.reduceat(rank, np.flatnonzero(new_line))[line]
            unfinished = line == line[-1]
            drop = np.where(unfinished, rank > min_docs, (rank > 1) & (documents >= min_docs))
            yield pa.RecordBatch.from_pandas(t[drop].assign(open=False), preserve_index=False)
            held = t[unfinished & (rank <= min_docs)]
        if held is not None:
            yield pa.RecordBatch.from_pandas(held.assign(open=True), preserve_index=False)

    return settle


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.xxhash64("text"))


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bits, one per line: 1 keeps the line.  Lines beyond the last whole byte stay."""

    def bitmap(positions: np.ndarray) -> bytes:
        bits = np.ones((positions.max() // 8 + 1) * 8, dtype=bool)
        bits[positions] = False
        return zlib.compress(np.packbits(bits).tobytes())

    return dropped.map(bitmap)


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents that lose lines: ``doc_id``, ``text_key`` (a hash of the text) and ``keep``, a compressed bitmap."""
    lines = _long_lines(_with_text_key(docs.select("doc_id", "text")), min_chars)
    order = ["high", "low", F.desc("doc_id"), "text_key", "position"]
    by_line = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "high long, low long, doc_id long, text_key long, position int, open boolean"
    settled = staged(by_line.mapInArrow(_settle(min_docs), schema), "shared-lines")

    # At most two lines per partition are open, so their counts are a small table.
    open_lines = settled.where("open")
    counted = (
        open_lines.groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
    )
    dropped = settled.where("not open").select("doc_id", "text_key", "position")
    late = open_lines.join(F.broadcast(counted), ["high", "low"]).where("doc_id < last_doc")
    return (
        dropped.union(late.select(*dropped.columns))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("position").alias("dropped"))
        .select("doc_id", "text_key", _keep_bitmap("dropped").alias("keep"))
    )


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its number of lines and how many went."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).astype(bool)[: len(lines)]
    dropped = np.flatnonzero(~bits)
    rest = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
    return "\n".join(rest), len(lines), len(dropped)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Columns of these two names are replaced; a text that loses nothing is returned as it is, null included.
    """
    docs = docs.drop("n_lines", "n_dropped")
    bitmaps = shared_line_bitmaps(docs, min_chars, min_docs)
    rows = _with_text_key(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    joined = rows.join(bitmaps, ["doc_id", "text_key"], "left")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuild(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
        kept = [kept_lines(t, k) for t, k in zip(text, keep)]
        return pd.DataFrame(kept, columns=["text", "n_lines", "n_dropped"])

    rebuilt = joined.select("row", rebuild("text", "keep").alias("new"))
    columns = [
        F.when(F.col("new.n_dropped") > 0, F.col("new.text")).otherwise(F.col("row.text")).alias("text")
        if c == "text"
        else F.col("row").getField(c).alias(c)
        for c in docs.columns
    ]
    return rebuilt.select(*columns, "new.n_lines", "new.n_dropped")
