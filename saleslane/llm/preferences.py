"""Training examples from pairs of conversations, one preferred over the other.

The turns that both conversations begin with are rendered once, as the prompt.
What follows on each side is its completion, with a mask: the character ranges
that a model is trained on, which are the assistant's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text


def render(turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The turns as one text, and the ranges of the assistant's texts, each with its end mark."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{role}|>\n", f"{text}<|end|>\n"
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(head + body)
        at += len(head) + len(body)
    return "".join(parts), spans


def split_pair(chosen: list[Turn], rejected: list[Turn]) -> tuple[list[Turn], list[Turn], list[Turn]]:
    """The longest common beginning, and the rest of either conversation."""
    n = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
    return chosen[:n], chosen[n:], rejected[n:]


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id``: ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``.

    ``turns`` has ``pair_id``, ``preferred`` (boolean), ``turn``, ``role`` and
    ``text``.  A missing side is an empty conversation, and equal conversations
    have empty completions.  Repeated rows count once; a null role or text is
    empty; turns with one number follow each other by role and text.  Rows
    without a pair or a side are left out.  An example is one row, so a
    conversation must fit in memory, as it has to for training.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = (
        turns.where("pair_id is not null and preferred is not null")
        .groupBy("pair_id")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("preferred"), turn))).alias("chosen"),
            F.sort_array(F.collect_set(F.when(~F.col("preferred"), turn))).alias("rejected"),
        )
    )
    mask = "array<struct<start:int,end:int>>"
    columns = {
        "pair_id": turns.schema["pair_id"].dataType.simpleString(),
        "n_prompt_turns": "int",
        "prompt": "string",
        "chosen": "string",
        "chosen_mask": mask,
        "rejected": "string",
        "rejected_mask": mask,
    }

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = []
            for pair in batch.to_pylist():
                sides = ([(t["role"], t["text"]) for t in pair[side]] for side in ("chosen", "rejected"))
                prompt, chosen, rejected = split_pair(*sides)
                rows.append((len(prompt), render(prompt)[0], *render(chosen), *render(rejected)))
            types = (pa.int32(), pa.string(), pa.string(), spans, pa.string(), spans)
            made = [pa.array(column, t) for column, t in zip(zip(*rows) if rows else [()] * 6, types)]
            yield pa.RecordBatch.from_arrays([batch.column("pair_id"), *made], list(columns))

    return pairs.mapInArrow(examples, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
