"""Removal of lines that many documents share, with levelled runs of line hashes.

A run holds 64-bit hashes of long lines in sorted order, each with the number of documents
that hold it and the largest doc_id among them. Every new batch of documents is merge-joined
with the runs: lines that none of them has become a run of their own, and for known lines only
their further documents are noted. So every line is in one run. When a level holds ``FAN_OUT``
runs they are merged into one run of the next level, so a line is rewritten only as often as
there are levels. Documents lose the lines that turn out too common over all batches.

Two different lines share a hash with a chance of 1 in 2**64; among a billion distinct
lines, 0.03 such pairs are expected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored

FAN_OUT = 4
MIN_CHARS = 40
MIN_DOCS = 5
_BLANK = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def line_hash(line: Column) -> Column:
    """Hash of the line's key: white space stripped at both ends, A to Z in lower case."""
    return F.xxhash64(lower_ascii(F.btrim(line, F.lit(_BLANK))))


def _long(line: Column) -> Column:
    return F.char_length(F.btrim(line, F.lit(_BLANK))) >= MIN_CHARS


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``line``) for each distinct long line of each document, as hashes."""
    lines = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"), _long)
    return docs.select("doc_id", F.explode(F.array_distinct(F.transform(lines, line_hash))).alias("line"))


class LineRuns:
    """Runs of line hashes by level; ``levels[0]`` holds those of single batches.

    ``repeats`` has the documents of later batches for lines that were in a run already.
    """

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, hashed: DataFrame) -> None:
        """Add one batch of ``hashed_lines`` and compact the levels that are full."""
        batch = hashed.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        known = F.lit(False)
        for i, run in enumerate(self._runs()):
            batch = batch.join(run.select("line", F.lit(True).alias(f"in_{i}")).hint("merge"), "line", "left")
            known = known | F.coalesce(f"in_{i}", F.lit(False))
        batch = stored(batch.select("line", "n_docs", "keeper", known.alias("known")))
        if self.levels:
            self.repeats.append(batch.filter("known").drop("known"))
        self._put(0, batch.filter("not known").drop("known"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self.repeats = [stored(_summed(self.repeats))]
            # No line is in two runs, so there is nothing to add up.
            self._put(level + 1, stored(_united(full).repartition("line").sortWithinPartitions("line")))

    def merged(self) -> DataFrame:
        """``line``, ``n_docs`` and ``keeper`` over all batches added so far."""
        runs = _united(self._runs())
        if not self.repeats:
            return runs
        more = _summed(self.repeats).toDF("line", "more_docs", "later")
        return runs.join(more, "line", "left").select(
            "line", (F.col("n_docs") + F.coalesce("more_docs", F.lit(0))).alias("n_docs"), F.greatest("keeper", "later").alias("keeper"))


def _united(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _summed(parts: list[DataFrame]) -> DataFrame:
    return _united(parts).groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def drop_common_lines(batches: list[DataFrame], min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents without the long lines that at least ``min_docs`` of them hold.

    Such a line stays only in the document with the largest doc_id that holds it. ``batches``
    are parts of one table with ``doc_id`` and ``text``; the result has ``doc_id``,
    ``n_lines`` (before), ``n_dropped`` and ``text``. A null text is one empty line. Rows
    sharing a doc_id count as documents of their own but keep or lose a line together, and a
    null doc_id comes before all others.
    """
    runs, hashed = LineRuns(), []
    for batch in batches:
        hashed.append(stored(hashed_lines(batch)))
        runs.add(hashed[-1])
    # Stored, so that both sides of the join are shuffled for it and Spark can split a hot line.
    common = stored(runs.merged().filter(F.col("n_docs") >= min_docs))
    dropped = (
        _united(hashed).join(common, "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("d_doc")).agg(F.collect_set("line").alias("dropped"))
    )
    docs = _united([b.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) for b in batches])
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("d_doc")), "left")
    lines = F.split("text", "\n")
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(
        lines, lambda line: ~(_long(line) & F.array_contains("dropped", line_hash(line)))))
    split = joined.select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
    return split.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                        F.array_join("kept", "\n").alias("text"))
