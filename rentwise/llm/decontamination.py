"""Documents that contain benchmark items, also with other numbers, names or units.

Texts are reduced to templates: numbers, units and names become typed placeholders. Windows
of template words are joined with those of the benchmark items by hash. Along one diagonal
(an item's place in a document) only windows count whose placeholders are exchanged
consistently: the same word of the item always for the same word of the document. So an item
is found again with new parameters, while a chance likeness is not. Short windows find what
is left between edited words, long ones also passages full of numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored

#: Words in a long and a short window. At one place, a document must share as many words with
#: an item as a long window has; fewer are a chance likeness, unless they are the whole item.
WINDOW = 8
SHORT_WINDOW = 4
#: Words besides placeholders that an item needs to be found with other parameters, and the
#: share of an item's words that a document must hold.
MIN_LITERAL = 4
MIN_COVERAGE = 0.5

UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce "
    "ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents "
    "degree degrees mph kph volt volts watt watts"
).split()
_NUMBER = re.compile(rb"[$+-]?\d[\d.,:/-]*%?")
_EDGES = b"\"'()[]{}<>,;:.!?*#&$%|-"

# The lowest three bits of a word's hash say what it is.
_KIND, _END = np.uint64(3), np.uint64(4)
_LITERAL, _NUM, _UNIT, _CAPITAL = range(4)
_PLACEHOLDER = {kind: np.uint64(xxhash.xxh64_intdigest(bytes([kind]))) for kind in (_NUM, _UNIT, _CAPITAL)}
_FILTER_BITS = 24


class _Words(dict):
    """Hashes of words with their kind, worked out once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        bare = word.strip(_EDGES)
        lower = bare.lower()
        if _NUMBER.fullmatch(bare):
            kind = _NUM
        elif lower.decode() in UNITS:
            kind = _UNIT
        else:
            kind = _CAPITAL if bare[:1].isupper() else _LITERAL
        ends = word.rstrip(b"\"')]").endswith((b".", b"!", b"?", b":"))
        if len(self) > 250_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(lower) & ~7 | kind | 4 * ends
        return value


def template_windows(text: str | None, known: _Words, sizes: list[int] | None = None) -> tuple[list, np.ndarray]:
    """(size, hashes) of all template windows of ``text``, and per word what fills its placeholder.

    A capital letter makes a name, except at the beginning of a sentence. A window with more
    placeholders than other words says little as a template, so it stands for its exact
    words. Without ``sizes`` windows are long and short ones, or one for all of a text that
    is shorter than a long window.
    """
    raw = np.fromiter(map(known.__getitem__, (text or "").encode().split()), dtype=np.uint64)
    if not len(raw):
        return [], np.zeros(0, np.int64)
    kind, words = raw & _KIND, raw & ~np.uint64(7)
    starts = np.concatenate([[True], (raw[:-1] & _END) > 0])
    kind = np.where((kind == _CAPITAL) & starts, _LITERAL, kind)
    template = words.copy()
    for which, placeholder in _PLACEHOLDER.items():
        template[kind == which] = placeholder
    sizes = sizes or ([SHORT_WINDOW, WINDOW] if len(raw) >= WINDOW else [len(raw)])
    found = []
    hashes, exact, literal = np.zeros(len(raw), np.uint64), np.zeros(len(raw), np.uint64), np.zeros(len(raw), np.int64)
    for i in range(min(max(sizes), len(raw))):
        n = len(raw) - i
        hashes = (hashes[:n] ^ template[i:]) * np.uint64(0x9E3779B97F4A7C15)
        exact = (exact[:n] ^ words[i:]) * np.uint64(0xD6E8FEB86659FD93)
        literal = literal[:n] + (kind[i:] == _LITERAL)
        if i + 1 in sizes:
            mixed = np.where(2 * literal > i, hashes, exact) ^ np.uint64(i + 1)
            found.append((i + 1, (mixed ^ mixed >> np.uint64(29)).view(np.int64)))
    slots = np.where(kind == _LITERAL, np.uint64(0), words | np.uint64(1))
    return found, slots.view(np.int64)


def windows(texts: DataFrame, id_column: str, sizes: list[int] | None = None,
            possible: np.ndarray | None = None) -> DataFrame:
    """(``id``, ``copy``, ``n_words``, ``window``, ``at``, ``slots``) for the template windows of ``texts``.

    ``copy`` is a hash of the text, ``n_words`` its length. ``slots`` holds what fills the
    placeholders, 0 for literal words. With ``possible``, a bit table of wanted hashes, only
    windows that may be wanted are returned.
    """
    id_type = texts.schema[id_column].dataType.simpleString()

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for part in parts:
            rows, copies, lengths, hashes, places, slots = [], [], [], [], [], []
            for row, text in enumerate(part["text"]):
                text = text.as_py()
                cut, fill = template_windows(text, known, sizes)
                copy = None
                for size, found in cut:
                    at = np.arange(len(found))
                    if possible is not None:
                        low = found & ((1 << _FILTER_BITS) - 1)
                        at = np.flatnonzero(possible[low >> 6] >> (low & 63) & 1)
                    if not len(at):
                        continue
                    copy = copy or xxhash.xxh64_intdigest(text) >> 1
                    rows.append(np.full(len(at), row))
                    copies.append(np.full(len(at), copy))
                    lengths.append(np.full(len(at), len(fill)))
                    hashes.append(found[at])
                    places.append(at)
                    slots += [fill[i:i + size] for i in at]
            if slots:
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(np.concatenate(rows))),
                     *[pa.array(np.concatenate(values)) for values in (copies, lengths, hashes, places)],
                     pa.array(slots, pa.list_(pa.int64()))],
                    ["id", "copy", "n_words", "window", "at", "slots"])

    return texts.select(F.col(id_column).alias("id"), "text").mapInArrow(
        scan, f"id {id_type}, copy long, n_words long, window long, at long, slots array<long>")


def possible_hashes(hashes: DataFrame) -> np.ndarray:
    """A table of 2**24 bits with those of the lowest bits of all ``window`` hashes set.

    Its size is the same for any number of hashes; it only spares the join most windows.
    """
    low = F.col("window").bitwiseAND((1 << _FILTER_BITS) - 1)
    words = hashes.select(
        F.shiftright(low, 6).alias("word"),
        F.expr("shiftleft(1L, cast(window & 63 as int))").alias("bit"),
    ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def shared_words(hits: list[dict], n_words: int) -> tuple[list[int], bool]:
    """Places of the item's words that ``hits`` on one diagonal cover, and whether any is exchanged.

    A hit has ``i_at``, the place of a window in the item, and what fills its placeholders in
    the item (``i_slots``) and in the document (``slots``). Each word of the item has its
    commonest exchange, if tied the unchanged or else the first one; hits that contradict it
    don't count. Different words may become the same. There are no places if too few words
    are shared.
    """
    exchanged = {hit["i_at"] + i: pair for hit in hits for i, pair in enumerate(zip(hit["i_slots"], hit["slots"])) if all(pair)}
    usual: dict[int, int] = {}
    # Counter keeps pairs in the order of their first place, and sorting is stable.
    ranked = Counter(exchanged[at] for at in sorted(exchanged)).items()
    for (old, new), _ in sorted(ranked, key=lambda item: (-item[1], item[0][0] != item[0][1])):
        usual.setdefault(old, new)
    hits = [hit for hit in hits if all(usual[old] == new for old, new in zip(hit["i_slots"], hit["slots"]) if old and new)]
    covered = {hit["i_at"] + i: old for hit in hits for i, old in enumerate(hit["i_slots"])}
    reworded = any(old != new for hit in hits for old, new in zip(hit["i_slots"], hit["slots"]) if old and new)
    if len(covered) < min(WINDOW, n_words):
        return [], False
    if reworded and n_words < WINDOW and sum(not old for old in covered.values()) < MIN_LITERAL:
        return [], False
    return sorted(covered), reworded


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. The
    result has ``doc_id``, ``item_id``, ``coverage`` (share of the item's words found, at
    least ``min_coverage``), ``first_word`` and ``reworded``: whether placeholders are filled
    differently. Null and empty texts match nothing. Of different texts that share an id, null
    being an id as well, the one with the highest coverage counts. An item shorter than a long
    window must be there as a whole, so one of a single word is in every text with that word.
    """
    items = stored(windows(benchmark.filter("text is not null"), "item_id"))
    sizes = sorted(row[0] for row in items.select(F.size("slots")).distinct().collect())
    found = windows(docs, "doc_id", sizes or [WINDOW], possible_hashes(items)).drop("n_words")
    wanted = items.select(F.col("id").alias("item_id"), F.col("copy").alias("i_copy"), "n_words", "window",
                          F.col("at").alias("i_at"), F.col("slots").alias("i_slots"))
    end = F.col("i_at") + F.size("i_slots")
    diagonals = (
        found.join(wanted, "window")
        .groupBy(F.col("id").alias("doc_id"), "copy", "item_id", "i_copy", "n_words", (F.col("at") - F.col("i_at")).alias("diagonal"))
        .agg(F.collect_set(F.struct("i_at", "i_slots", "slots")).alias("hits"), (F.max(end) - F.min("i_at")).alias("span"))
        .filter(F.col("span") >= F.least(F.lit(WINDOW), "n_words")).drop("span")
    )
    kept = ["doc_id", "copy", "item_id", "i_copy", "n_words"]

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            judged = [shared_words(hits.as_py(), n) for hits, n in zip(part["hits"], part["n_words"].to_pylist())]
            first = [places[0] + at if places else None for (places, _), at in zip(judged, part["diagonal"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*[part[name] for name in kept], pa.array([places for places, _ in judged], pa.list_(pa.int64())),
                 pa.array(first, pa.int64()), pa.array([reworded for _, reworded in judged], pa.bool_())],
                [*kept, "places", "first_word", "reworded"])

    types = dict(diagonals.dtypes)
    shared = diagonals.mapInArrow(judge, ", ".join(f"{name} {types[name]}" for name in kept)
                                  + ", places array<long>, first_word long, reworded boolean")
    texts = shared.filter(F.size("places") > 0).groupBy(*kept).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
        F.min("first_word").alias("first_word"), F.max("reworded").alias("reworded"))
    coverage = (F.col("n_found") / F.col("n_words")).alias("coverage")
    best = F.max(F.struct(coverage, (-F.col("first_word")).alias("before"), (~F.col("reworded")).alias("same"))).alias("best")
    return texts.groupBy("doc_id", "item_id").agg(best).filter(F.col("best.coverage") >= min_coverage).select(
        "doc_id", "item_id", "best.coverage", (-F.col("best.before")).alias("first_word"), (~F.col("best.same")).alias("reworded"))
