"""Quality rules: a threshold table compiled into one projection over the documents.

Every measure is a Spark expression over a single row, so the whole verdict is computed
while the table is read, without a shuffle and without user functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import words

#: Words in a window whose repetition marks copied passages.
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]+"
#: The commonest short words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the of and to a in is it that for on with as was be by are from this or an at not he she "
    "der die das und in zu den nicht von sie ist des sich mit dem ein eine auf für im es "
    "le la les de des et un une du en que qui dans pour au pas sur avec il est "
    "el los las del y que por una con para se no su lo al"
).split()


class Rule(NamedTuple):
    """A document passes while ``low <= measure <= high``."""

    measure: str
    low: float
    high: float


#: Production thresholds. Prose of any length from 20 words on stays inside them.
RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", 0.0, 0.25),
    Rule("stop_word_ratio", 0.02, 1.0),
    Rule("duplicate_line_ratio", 0.0, 0.5),
)


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur more than once, from the array of window hashes.

    Sorting (hash, place) pairs brings equal windows together; the places of those with an
    equal neighbour, back in text order, each add the words that the previous one left out.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # One-element transforms name an intermediate array, so it is computed once per document.
    places = F.transform(
        F.array(pairs),
        lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))),
            lambda x: x["i"])),
    )
    return F.transform(
        places,
        lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(WINDOW), i - F.coalesce(F.get(at, k - 1), F.lit(-WINDOW)))),
            F.lit(0), lambda total, x: total + x),
    )[0]


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict per document: ``kept`` is true if no rule is broken.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has no words and fails. Repeated rows are judged each on its own.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated
    windows of eight; the table ``rules`` decides about the others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "").alias("lines"),
    )
    n = F.size("words")
    hashed = split.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, w: total + F.char_length(w)).alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
        F.when(n > WINDOW, F.transform(
            F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))
        )).alias("windows"),
    )
    measured = hashed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("mean_word_chars"),
        (F.col("n_symbols") / F.greatest("n_words", F.lit(1))).alias("symbols_per_word"),
        (F.col("n_stop_words") / F.greatest("n_words", F.lit(1))).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_ratio"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passed = reduce(lambda a, r: a & F.col(r.measure).between(r.low, r.high), rules, F.lit(True))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & passed})
