"""Hard negatives by rotated one-bit codes with exact intervals around their estimates.

A random rotation spreads a vector's length evenly over its components, so their signs alone
describe its direction well. What a code leaves over is coded again, a few times; each code
has its alignment with the vector (how much of it the code explains), and the length of the
last remainder is kept. Counting bits then estimates an inner product, and by the inequality of
Cauchy and Schwarz the true one is no further off than the remainder's length times the
anchor's. Only rows whose interval reaches the scores asked for are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.common import written

#: Codes a vector, and bits of an anchor's rotated components.
LEVELS = 4
ANCHOR_BITS = 8
#: Anchors that are searched for together; every task gets this many.
ANCHOR_BATCH = 1 << 15
#: Components are whole numbers below this, so that every inner product fits 64 bits.
LARGEST = 1 << 22
_BLOCK = 256
_CODED = "row long, id long, label long, vector binary, codes binary, alignments array<double>, rest double, anchor boolean"


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix over ``dims`` components, filled up to whole words of bits."""
    size = -(-dims // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def sign_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x levels x words), alignments (rows x levels) and the lengths of what is left."""
    rest, codes, alignments = rotated.copy(), [], []
    for _ in range(LEVELS):
        positive = rest >= 0
        alignment = np.abs(rest).mean(axis=1)
        rest -= np.where(positive, alignment[:, None], -alignment[:, None])
        codes.append(np.packbits(positive, axis=1).view(np.uint64))
        alignments.append(alignment)
    # Rounding of the sums above is far below this share of a vector's length.
    left = np.linalg.norm(rest, axis=1) + 1e-9 * np.linalg.norm(rotated, axis=1)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), left


def coded(vectors: DataFrame, scale: int, turn: np.ndarray) -> DataFrame:
    """``vectors`` as whole numbers with their codes, in a table of their own."""

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = part["vector"]
            sizes = values.value_lengths().to_numpy(zero_copy_only=False)
            whole = np.zeros((len(sizes), len(turn)), dtype=np.int32)
            whole[np.arange(len(turn)) < sizes[:, None]] = np.floor(values.flatten().to_numpy() * scale)
            codes, alignments, rest = sign_codes(whole.astype(float) @ turn)
            yield pa.RecordBatch.from_arrays([
                part["row"], part["id"], part["label"], pa.array([w.tobytes() for w in whole], pa.binary()),
                pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(alignments)), pa.array(rest), part["anchor"],
            ], ["row", "id", "label", "vector", "codes", "alignments", "rest", "anchor"])

    return written(vectors.mapInArrow(encode, _CODED))


class Coded:
    """Coded rows as arrays."""

    def __init__(self, part: pa.RecordBatch | pa.Table, size: int):
        n = part.num_rows
        packed = {c: b"".join(part[c].to_pylist()) for c in ("vector", "codes")}
        self.row, self.id, self.label, self.rest = (part[c].to_numpy() for c in ("row", "id", "label", "rest"))
        self.vector = np.frombuffer(packed["vector"], np.int32).reshape(n, size)
        self.codes = np.frombuffer(packed["codes"], np.uint64).reshape(n, LEVELS, size // 64)
        self.alignments = np.array(part["alignments"].to_pylist()).reshape(n, LEVELS)


class Anchors:
    """Anchors with their rotated components cut into planes of bits."""

    def __init__(self, coded_rows: Coded, turn: np.ndarray):
        self.row, self.id, self.label, self.vector = coded_rows.row, coded_rows.id, coded_rows.label, coded_rows.vector
        rotated = self.vector.astype(float) @ turn
        self.low = rotated.min(axis=1, initial=0)
        self.step = np.maximum((rotated.max(axis=1, initial=0) - self.low) / (2**ANCHOR_BITS - 1), 1e-300)
        steps = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.uint16)
        self.planes = [np.packbits(steps >> b & 1, axis=1).view(np.uint64) for b in range(ANCHOR_BITS)]
        self.total = steps.sum(axis=1, dtype=np.int64)
        self.length = np.linalg.norm(rotated, axis=1)
        self.rounding = np.abs(rotated - self.low[:, None] - steps * self.step[:, None]).sum(axis=1)
        self.size = len(turn)

    def intervals(self, rows: Coded, some: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of all ``rows`` with ``some`` anchors, and how far off they can be."""
        estimate = np.zeros((len(rows.id), len(self.low[some])))
        for level in range(LEVELS):
            # Steps under the code's positive signs, counted plane by plane.
            under, ones = np.zeros(estimate.shape, dtype=np.int64), np.zeros(len(rows.id), dtype=np.int64)
            for word in range(self.size // 64):
                code = rows.codes[:, level, word]
                ones += np.bitwise_count(code)
                for bit, plane in enumerate(self.planes):
                    under += np.bitwise_count(code[:, None] & plane[some, word]).astype(np.int64) << bit
            signed = (2 * under - self.total[some]) * self.step[some] + (2 * ones - self.size)[:, None] * self.low[some]
            estimate += rows.alignments[:, level, None] * signed
        off = rows.rest[:, None] * self.length[some] + rows.alignments.sum(axis=1)[:, None] * self.rounding[some]
        return estimate, off * (1 + 1e-9)


def _best(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of every slot: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, slot))
    starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def _search(anchors: Anchors, slots: dict[str, np.ndarray], same_label: bool, k: int
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's first ``k`` rows for each slot: an anchor (by place) with the lowest and highest score that counts."""
    n, owner = len(anchors.id), slots["anchor"]
    first_slot = np.searchsorted(owner, np.arange(n + 1))  # slots are sorted by anchor

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {c: np.zeros(0, dtype=np.int64) for c in ("slot", "score", "id")}
        low = slots["low"].astype(float)  # rises to the k-th best score found
        high = np.full(n, -np.inf)
        np.maximum.at(high, owner, slots["high"])
        for part in parts:
            rows = Coded(part, anchors.size)
            floor = np.full(n, np.inf)
            np.minimum.at(floor, owner, low)
            for at in range(0, n, _BLOCK):
                some = slice(at, at + _BLOCK)
                estimate, off = anchors.intervals(rows, some)
                fits = (rows.label[:, None] == anchors.label[some]) == same_label
                fits &= rows.row[:, None] != anchors.row[some]
                least = floor[some]
                if same_label and len(rows.id) > k:
                    # k rows surely reach the k-th highest lower end; what stays below it is out.
                    sure = np.partition(np.where(fits, estimate - off, -np.inf), -k, axis=0)[-k]
                    least = np.maximum(least, sure)
                i, j = np.nonzero(fits & (estimate + off >= least) & (estimate - off <= high[some]))
                j += at
                score = np.einsum("ij,ij->i", rows.vector[i], anchors.vector[j], dtype=np.int64)
                # Every pair goes to all slots of its anchor that want its score.
                count = first_slot[j + 1] - first_slot[j]
                pair = np.repeat(np.arange(len(i)), count)
                slot = first_slot[j][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
                wanted = (score[pair] >= low[slot]) & (score[pair] <= slots["high"][slot])
                pair, slot = pair[wanted], slot[wanted]
                for name, values in (("slot", slot), ("score", score[pair]), ("id", rows.id[i[pair]])):
                    found[name] = np.concatenate([found[name], values])
            best = _best(found["slot"], found["score"], found["id"], k)
            found = {c: v[best] for c, v in found.items()}
            full = np.flatnonzero(np.bincount(found["slot"], minlength=len(owner)) == k)
            last = np.searchsorted(found["slot"], full, side="right") - 1
            low[full] = np.maximum(low[full], found["score"][last])
        yield pa.RecordBatch.from_pydict(found)

    return search


def _ranked(rows: DataFrame, search: Callable, k: int) -> DataFrame:
    """The first ``k`` of every slot over all tasks, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, "slot long, score long, id long").withColumn("rank", F.row_number().over(order))
    return found.filter(F.col("rank") <= k)


def _batches(anchors: DataFrame) -> Iterator[pa.Table]:
    last = -1
    while (batch := anchors.filter(F.col("row") > last).orderBy("row").limit(ANCHOR_BATCH).toArrow()).num_rows:
        yield batch
        last = batch["row"][-1].as_py()


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The hardest rows of other labels for each anchor and each of its nearest rows of its own label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; components become ``floor(scale * x)``
    and scores are inner products of these. For each anchor the first ``n_positives`` other rows of
    its label count as positives; for each of them the first ``n_negatives`` rows of other labels
    are returned whose score lies within ``window`` percent of the positive's (``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``). Higher
    scores come first, then smaller ids.

    Rows without id, label or vector, and those with a null, non-finite or very large component
    (``LARGEST`` after scaling) take no part. Shorter vectors count as filled up with zeros. Rows with
    the same id are different rows. All rows are compared with all anchors, in batches of anchors
    that are sent to every task; nothing but a batch and its positives passes through the driver.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("label").alias("label"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(dims)
    rows = coded(rows, scale, turn)
    results = []
    for batch in _batches(rows.filter("anchor")):
        anchors = Anchors(Coded(batch, len(turn)), turn)
        every = np.arange(len(anchors.id))
        nearest = {"anchor": every, "low": np.full(len(every), -np.inf), "high": np.full(len(every), np.inf)}
        positives = _ranked(rows, _search(anchors, nearest, True, n_positives), n_positives).toArrow()
        positives = positives.sort_by([("slot", "ascending"), ("rank", "ascending")])
        owner, score, ids = (positives[c].to_numpy() for c in ("slot", "score", "id"))
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        wanted = low <= high
        slots = {"anchor": owner[wanted], "low": low[wanted], "high": high[wanted]}
        named = spark.createDataFrame(pa.table({
            "n_slot": np.arange(wanted.sum()), "anchor_id": anchors.id[owner[wanted]],
            "positive_id": ids[wanted], "positive_score": score[wanted]}))
        negatives = _ranked(rows, _search(anchors, slots, False, n_negatives), n_negatives)
        results.append(written(negatives.join(F.broadcast(named), F.col("slot") == F.col("n_slot")).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.union, results)
