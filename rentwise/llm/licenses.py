"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text that also stands in a license template votes for
a diagonal: the place in the text where that template would begin. A diagonal with the votes
of all pairs is a verbatim quote. Votes on neighbouring diagonals are merged, which bridges
words put in or left out, and a merged span counts if it holds enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.common import stored


class Template(NamedTuple):
    """Words that stand for a license. ``phrase`` marks those whose every place is counted."""

    label: str
    words: str
    phrase: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("mpl-2.0", "mozilla public license version 2 0"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nc", "cc by nc"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms "
                    "of the gnu general public license as published by the free software foundation"),
)
#: How far apart diagonals may lie to be merged, in words.
SLACK = 2

_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A to Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def pair_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per pair of neighbouring words."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=np.uint64)
    return (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]).view(np.int64)


def template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``template``, ``at`` and ``pair`` for every pair of every template, with its description."""
    rows = [
        (number, t.label, t.phrase, len(pairs), at, int(pair))
        for number, t in enumerate(templates) for pairs in [pair_hashes(text_words(t.words))]
        for at, pair in enumerate(pairs)
    ]
    return spark.createDataFrame(
        rows, "template int, label string, phrase boolean, n_pairs int, at int, pair long")


def voting_pairs(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Per document ``n_words`` and its pairs that occur in any template, with their places."""
    known = np.unique(np.concatenate([pair_hashes(text_words(t.words)) for t in templates]))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A small table over the lowest bits rules out nearly all pairs at once.
        possible = np.zeros(1 << 16, dtype=bool)
        possible[known & 0xFFFF] = True
        for part in parts:
            counts, votes = [], []
            for text in part["text"]:
                words = text_words(text.as_py())
                pairs = pair_hashes(words)
                places = np.flatnonzero(possible[pairs & 0xFFFF])
                places = places[np.isin(pairs[places], known)]
                counts.append(len(words))
                votes.append([{"place": int(p), "pair": int(pairs[p])} for p in places])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts, pa.int64()), pa.array(votes, _VOTES)],
                ["doc_id", "n_words", "votes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words long, votes array<struct<place: long, pair: long>>")


_VOTES = pa.list_(pa.struct([("place", pa.int64()), ("pair", pa.int64())]))


def license_spans(votes: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Accepted spans of templates: ``row``, ``label``, ``phrase``, ``start``, ``end``, ``coverage``.

    ``start`` and ``end`` are the first word of the span and the one after it. Phrases need
    all their words in a row. Other templates may lack three in ten pairs if they are long.
    """
    pairs = template_pairs(votes.sparkSession, templates)
    one = ["row", "template", "label", "phrase", "n_pairs"]
    # The templates are fixed and few, so they can go to every task.
    diagonals = (
        votes.select("row", F.explode("votes").alias("vote")).select("row", "vote.*")
        .join(F.broadcast(pairs), "pair")
        .groupBy(*one, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("seen"), F.min("place").alias("start"), (F.max("place") + 2).alias("end"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK)
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*one, "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
             F.min("start").alias("start"), F.max("end").alias("end"))
    )
    needed = F.col("n_pairs") - F.when(F.col("phrase"), 0).otherwise(F.floor(F.col("n_pairs") / 10) * 3)
    return merged.filter(F.col("seen") >= needed).select(
        "row", "label", "phrase", "start", "end", (F.col("seen") / F.col("n_pairs")).alias("coverage"))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """License evidence per document of ``docs`` (``doc_id``, ``text``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of the
    phrases; ``labels`` adds the other templates; ``score`` is the best coverage of any
    template found, 0 without one; ``spans`` lists all of them. A null text has no words.
    Repeated rows are scanned each on its own, and doc_id may be null.
    """
    votes = stored(voting_pairs(docs, templates).withColumn("row", F.monotonically_increasing_id()))
    spans = license_spans(votes.filter(F.size("votes") > 0), templates)
    phrase = F.col("phrase")
    found = spans.groupBy("row").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
        F.array_sort(F.collect_list(F.struct("start", "end", "label", "coverage"))).alias("spans"),
    )
    return votes.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"), "spans")
