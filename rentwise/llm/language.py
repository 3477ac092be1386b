"""The language of texts, from several kinds of evidence joined by Bayes' rule.

* The text itself: naive Bayes over byte trigrams, trained on a bounded sample of the rows
  that declare each language, and weakened for long texts, whose trigrams are not independent.
* The language that the source declares, such as the ``lang`` attribute of a page, by how
  often texts of each language carry that declaration.
* The address: what the other texts of the host are written in, smoothed by the hosts with
  the same suffix (``de``, ``com``), and these by all texts.

The last two are counted over all rows. An extra class, ``und``, stands for text that is no
more likely in any of the languages than random bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import small_side, stored

#: About how many labelled rows train the text model, and how many of each language at least.
SAMPLE_ROWS = 4000
MIN_SAMPLE = 200
#: Trigrams that count in full; longer texts weigh as much as this many.
FULL_WEIGHT = 200
#: Rows that a broader group counts for when it smooths a narrower one.
SMOOTHING = 20.0
MIN_CONFIDENCE = 0.6
UNDETERMINED = "und"
_BINS = 1 << 16
_CHUNK = 1 << 18


def _trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Bins of all trigrams of the lower-cased text, in pieces. Digits and signs count as blanks."""
    data = np.frombuffer(f" {text or ''} ".lower().encode().translate(_LETTERS), dtype=np.uint8).astype(np.uint32)
    for at in range(0, max(len(data) - 2, 0), _CHUNK):
        part = data[at:at + _CHUNK + 2]
        bins = (part[:-2] * 961 + part[1:-1] * 31 + part[2:]) * np.uint32(2654435761) >> np.uint32(16)
        yield bins[(part[1:-1] != 32) | (part[2:] != 32)]


_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per trigram bin from rows with ``text`` and ``declared``.

    Every declared language is learned, however rare it is. Its different texts are drawn by
    their hash, at least one and about as many as an equal part of ``sample_rows`` or
    ``MIN_SAMPLE``, whatever the size of the table. The last column is that of random bytes.
    """
    places = 1 << 30
    rows = labelled.filter("declared is not null and length(text) > 0").select(
        "declared", "text", F.pmod(F.xxhash64("text"), F.lit(places)).alias("place"))
    sizes = stored(rows.groupBy(F.col("declared").alias("of")).agg(F.count("*").alias("n_rows"), F.min("place").alias("first")))
    wanted = max(MIN_SAMPLE, sample_rows // max(1, sizes.count()))
    limits = sizes.select("of", F.greatest("first", (wanted / F.col("n_rows") * places).cast("long")).alias("last"))
    drawn = rows.join(F.broadcast(limits), (F.col("declared") == F.col("of")) & (F.col("place") <= F.col("last")))
    counts: dict[str, np.ndarray] = {}
    for row in drawn.select("declared", "text").distinct().toLocalIterator():
        total = counts.setdefault(row.declared, np.zeros(_BINS))
        for bins in _trigrams(row.text):
            total += np.bincount(bins, minlength=_BINS)
    names = sorted(counts)
    # Half the weight goes to random bytes, so a few rare trigrams don't rule a language out.
    logs = [np.log(0.5 * counts[name] / max(1, counts[name].sum()) + 0.5 / _BINS) for name in names]
    return [*names, UNDETERMINED], np.stack([*logs, np.full(_BINS, -np.log(_BINS))], axis=1).astype(np.float32)


def text_evidence(records: DataFrame, model: np.ndarray) -> DataFrame:
    """Per row the log-likelihood of its text in each language; null for texts without letters."""
    id_type = records.schema["id"].dataType.simpleString()
    shared = records.sparkSession.sparkContext.broadcast(model)  # 65,536 rows, a few MB at most

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for part in parts:
            evidence = []
            for text in part["text"]:
                total, n = np.zeros(table.shape[1]), 0
                for bins in _trigrams(text.as_py()):
                    total += table[bins].sum(axis=0)
                    n += len(bins)
                evidence.append(total * min(1.0, FULL_WEIGHT / n) if n else None)
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["declared"], part["host"], pa.array(evidence, pa.list_(pa.float64()))],
                ["id", "declared", "host", "evidence"])

    return records.mapInArrow(scan, f"id {id_type}, declared string, host string, evidence array<double>")


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _shares(rows: DataFrame, key: str | None, n: int, broader: DataFrame | None) -> DataFrame:
    """Share of each language among the rows of a key, smoothed by ``broader`` shares (column ``prior``)."""
    counted = F.array(*[F.count(F.when(F.col("best") == i, 1)).cast("double") for i in range(n)])
    if key is None:
        grouped = rows.agg(counted.alias("counts")).withColumn("prior", F.array_repeat(F.lit(1.0 / n), n))
    elif key == "host":
        grouped = rows.groupBy("host", "suffix").agg(counted.alias("counts")).join(broader, "suffix")
    else:
        grouped = rows.groupBy(key).agg(counted.alias("counts")).join(F.broadcast(broader))  # one row
    total = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
    smoothed = F.zip_with("counts", "prior", lambda c, p: (c + SMOOTHING * p) / (total + SMOOTHING))
    return grouped.select(*([key] if key else []), smoothed.alias("prior"))


def identify(records: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id``, ``language``, ``confidence`` and ``kept`` for every row of ``records``.

    ``records`` has ``id``, ``text``, ``declared`` (a language code) and ``host``; all may be
    null, and null declarations and hosts are groups of their own. Languages are all those
    declared in the table. Texts without letters are ``und`` with confidence 0.
    Rows are ``kept`` if a language is found with at least ``MIN_CONFIDENCE``. Repeated rows
    are judged alike. Without any labelled row every text is ``und``.
    """
    records = records.select("id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce("declared", F.lit("")).alias("declared"),
                             F.coalesce("host", F.lit("")).alias("host"))
    names, model = train(records.withColumn("declared", F.nullif("declared", F.lit(""))), sample_rows)
    n = len(names)
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise("")
    rows = stored(text_evidence(records, model).withColumn("best", _best(F.col("evidence")))).withColumn("suffix", suffix)
    known = rows.filter("best is not null")
    overall = _shares(known, None, n, None)
    hosts = _shares(known, "host", n, _shares(known, "suffix", n, overall))
    # By Bayes' rule the weight of a declaration is its share of languages over the overall one.
    declared = _shares(known, "declared", n, overall).join(F.broadcast(overall.withColumnRenamed("prior", "overall"))).select(
        "declared", F.when(F.col("declared") != "", F.zip_with("prior", "overall", lambda p, o: p / o)).alias("weight"))
    joined = rows.join(small_side(hosts), "host", "left").join(small_side(declared), "declared", "left")
    neutral = F.array_repeat(F.lit(1.0), n)
    fused = F.zip_with(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)), F.coalesce("weight", neutral),
                       lambda e, w: e + F.log(w))
    scored = joined.select("id", fused.alias("fused"))
    top = F.array_max("fused")
    odds = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    named = scored.select(
        "id", F.coalesce(F.get(F.array(*map(F.lit, names)), _best(F.col("fused"))), F.lit(UNDETERMINED)).alias("language"),
        F.coalesce(1 / odds, F.lit(0.0)).alias("confidence"))
    return named.withColumn("kept", (F.col("language") != UNDETERMINED) & (F.col("confidence") >= MIN_CONFIDENCE))
