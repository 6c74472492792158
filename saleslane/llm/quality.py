"""Quality rules for documents and for the hosts (the ``source`` column) they come from.

Every document is measured on its whole text.  It fails outright when it is
very short or largely repeats itself.  A host whose documents nearly all
break one of the rules loses its remaining documents too.  Small hosts say
little on their own, so each host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to the hosts themselves.

Null or empty text counts as a text without words, which fails.  Documents
without a source form one host.  Repeated rows are measured one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from saleslane.llm.staging import staged
from saleslane.llm.textarrays import mix, text_blocks

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the document rules, and of a host's shrunken failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 1.0
    max_dup_line_share: float = 0.5
    max_host_rate: float = 0.9


def _measure(block) -> np.ndarray:
    """One row per document with the columns of MEASURES."""
    starts, ends, doc = block.words
    line_start, line_end, line_doc = block.lines
    filled = block.per_span(~block.space, line_start, line_end) > 0
    line_doc = line_doc[filled]
    line = block.hashes(line_start[filled], line_end[filled])
    order = np.lexsort((line, line_doc))
    line, ordered = line[order], line_doc[order]
    repeated_line = (line[1:] == line[:-1]) & (ordered[1:] == ordered[:-1])

    window, window_doc, first = block.windows(WINDOW_WORDS)
    window = window ^ mix(window_doc.astype(np.uint64))
    ranked = np.sort(window)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    found = first[np.isin(window, twice)] if len(twice) else first[:0]
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW_WORDS, -1)
    in_repeat = np.cumsum(edges)[: len(starts)] > 0

    n = block.n_docs
    return np.stack(
        [
            np.bincount(doc, minlength=n),
            block.per_doc(block.char_starts & ~block.space),
            block.per_doc(SYMBOLS[block.data]),
            np.bincount(line_doc, minlength=n),
            np.bincount(ordered[1:][repeated_line], minlength=n),
            np.bincount(doc[in_repeat], minlength=n),
        ],
        axis=1,
    )


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``measures`` (replaced if there is one), counted on the whole text.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` holding a word, ``n_dup_lines`` equal to an earlier one, and
    ``n_repeat_words`` covered by a run of five words that the text holds twice.
    """
    docs = docs.drop("measures")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measure(block) for _, block in text_blocks(batch.column("text"))]
            table = np.concatenate(found) if found else np.zeros((0, len(MEASURES)), np.int64)
            struct = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in table.T], MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, "measures"])

    schema = StructType([*docs.schema, StructField("measures", StructType([StructField(m, LongType()) for m in MEASURES]))])
    return docs.mapInArrow(measure, schema)


def document_rules(limits: QualityLimits) -> dict[str, Column]:
    """Each rule's failing condition on ``measures``; the first two alone reject a document."""
    m = {name: F.col(f"measures.{name}") for name in MEASURES}
    return {
        "too_short": m["n_words"] < limits.min_words,
        "repetitive": 100 * m["n_repeat_words"] > limits.max_repeat_percent * m["n_words"],
        "symbols": m["n_symbols"] > limits.max_symbols_per_word * m["n_words"],
        "repeated_lines": m["n_dup_lines"] > limits.max_dup_line_share * m["n_lines"],
    }


def failed_base_rules(limits: QualityLimits) -> Column:
    rules = document_rules(limits)
    return rules["too_short"] | rules["repetitive"]


def host_failure_rates(measured: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per host: documents, failures per rule and ``worst_rate``, its highest shrunken failure rate.

    The prior of a rule is the beta distribution with the mean and the
    between-host variance of that rule's failure rates; one row of sums over
    the hosts is all that leaves the cluster.
    """
    rules = document_rules(limits)
    hosts = measured.groupBy(F.col("source").alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.count_if(failed).alias(name) for name, failed in rules.items()]
    )
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n_docs").alias("docs"),
        *[F.sum(name).alias(name) for name in rules],
        *[F.sum(F.col(name) * F.col(name) / F.col("n_docs")).alias(f"{name}_squares") for name in rules],
    ).first()
    rates = []
    for name in rules:
        mean, strength = _beta_prior(sums["hosts"], sums["docs"] or 0, sums[name] or 0, sums[f"{name}_squares"] or 0.0)
        rates.append((F.col(name) + mean * strength) / (F.col("n_docs") + strength))
    return hosts.withColumn("worst_rate", F.greatest(*rates))


def _beta_prior(hosts: int, docs: int, failures: int, squares: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior, by the method of moments.

    ``squares`` is the sum over hosts of failures squared over documents.
    The strength stays between one document and the whole corpus.
    """
    if not docs:
        return 0.0, 1.0
    mean = failures / docs
    noise = mean * (1 - mean)
    between = (squares / docs - mean * mean) - noise * hosts / docs
    strength = noise / between - 1 if between > 0 else float(docs)
    return mean, min(max(strength, 1.0), float(docs))


def judge_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``measures``, ``base_failed``, ``host_rate`` and ``kept``."""
    measured = staged(with_measures(docs.select("doc_id", "source", "text")).drop("text"), "document-measures")
    hosts = host_failure_rates(measured, limits).select("host", F.col("worst_rate").alias("host_rate"))
    base_failed = failed_base_rules(limits)
    return measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left").select(
        "doc_id",
        "source",
        "measures",
        base_failed.alias("base_failed"),
        "host_rate",
        (~base_failed & (F.col("host_rate") < limits.max_host_rate)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that pass their own rules and come from no rejected host, columns unchanged.

    Texts are measured twice rather than shuffled; only the rejected hosts are joined.
    """
    measured = staged(with_measures(docs.select("source", "text")).drop("text"), "document-measures")
    rejected = staged(
        host_failure_rates(measured, limits).where(F.col("worst_rate") >= limits.max_host_rate).select("host"),
        "rejected-hosts",
    )
    good = with_measures(docs).where(~failed_base_rules(limits))
    return good.join(rejected, good["source"].eqNullSafe(rejected["host"]), "left_anti").select(*docs.columns)
