"""Scoring texts with a smoothed n-gram model that is read as a weighted backoff automaton.

States are the words seen in training, and one for the beginning of a text. A pair of words
seen in training is an arc between two states; every state has a failure arc to the root,
from which any word can be read by its own smoothed frequency. Walking through a text from
left to right adds up the log10 weights of the arcs taken: its log-probability.

The model is as large as the corpus allows, so no task ever holds all of it. Documents are
dealt into blocks of bounded size. A block asks for the training counts of its distinct
words and pairs (64-bit hashes), the shards of the model answer in the same order, and the
block builds the part of the automaton that its own texts walk through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored

#: Characters of text in a block, and distinct keys that a shard of the model should hold.
BLOCK_BYTES = 8 << 20
SHARD_KEYS = 3_000_000
#: Pseudo-count that a word's own frequency gets beside the counts of its pairs.
PRIOR = 100.0
#: The token that ends every text. No word contains a line feed.
END = xxhash.xxh64_intdigest(b"\n")
_WORD, _PAIR = 1, 2


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of ``texts`` in order, and the number of tokens of each text."""
    hashes, lengths = [], []
    for text in texts:
        found = (text.as_py() or "").encode().lower().split()
        found.append(b"\n")
        hashes.append(b"".join(map(xxhash.xxh64_digest, found)))
        lengths.append(len(found))
    return np.frombuffer(b"".join(hashes), dtype=">u8").astype(np.uint64), np.array(lengths)


def _previous(tokens: np.ndarray) -> np.ndarray:
    """The token before each one. A text begins where the one before it ended."""
    return np.concatenate([np.array([END], dtype=np.uint64), tokens[:-1]])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    mixed = _previous(tokens) * np.uint64(0x9E3779B97F4A7C15) ^ tokens
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences, byte by byte of equal rank."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.int64).tobytes(), "zstd", asbytes=True)


def _unpack_counts(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.int64)


def _shard_edges(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Where each of ``n_shards`` equal ranges of the key space begins and ends in sorted keys."""
    starts = np.array([i * (1 << 64) // n_shards for i in range(1, n_shards)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]])


def _bundles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of every batch by block, each lot as one compressed Arrow stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for part in parts:
        blocks = part["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        numbers, starts = np.unique(blocks[order], return_index=True)
        streams = []
        for rows in np.split(order, starts[1:]) if len(order) else []:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=options) as stream:
                stream.write_batch(part.take(pa.array(rows)))
            streams.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(streams, pa.binary())], ["block", "docs"])


def _unbundle(table: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(lot.as_buffer()).read_all() for lot in table["docs"])


def _requests(table: pa.Table, n_shards: int) -> Iterator[dict]:
    """The distinct words and pairs of a block, per shard, with their counts in training texts."""
    tokens, lengths = _tokens(table["text"])
    training = np.repeat(~table["held_out"].to_numpy(), lengths)
    for kind, keys in ((_WORD, tokens), (_PAIR, _pairs(tokens))):
        distinct, places = np.unique(keys, return_inverse=True)
        counts = np.bincount(places, weights=training, minlength=len(distinct))
        edges = _shard_edges(distinct, n_shards)
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if a < b:
                yield {"kind": kind, "shard": shard, "n": int(b - a), "keys": _pack(distinct[a:b]),
                       "counts": _pack_counts(counts[a:b])}


def _answers(table: pa.Table) -> pa.Table:
    """The counts over all blocks for the keys that each block sent to one shard."""
    rows = table.to_pylist()
    keys = np.concatenate([_unpack(r["keys"], r["n"]) for r in rows])
    distinct, places = np.unique(keys, return_inverse=True)
    counts = np.concatenate([_unpack_counts(r["counts"], r["n"]) for r in rows])
    totals = np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.int64)
    edges = np.cumsum([0] + [r["n"] for r in rows])
    # A row for no block carries what the shard adds to the size of the corpus and its vocabulary.
    answers = [{"block": None, "kind": rows[0]["kind"], "shard": rows[0]["shard"], "n": 0, "counts": b"",
                "tokens": int(totals.sum()), "distinct": int((totals > 0).sum())}]
    answers += [{"block": r["block"], "kind": r["kind"], "shard": r["shard"], "n": r["n"],
                 "counts": _pack_counts(totals[places[a:b]]), "tokens": 0, "distinct": 0}
                for r, a, b in zip(rows, edges[:-1], edges[1:])]
    return pa.Table.from_pylist(answers, _ANSWER)


_ANSWER = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("shard", pa.int32()), ("n", pa.int64()),
                     ("counts", pa.binary()), ("tokens", pa.int64()), ("distinct", pa.int64())])


def _walk(tokens: np.ndarray, answers: pa.Table, n_tokens: int, n_distinct: int,
          prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its training count, its base log10 weight, and that of the arcs taken to it.

    The state after a token is that token, so all steps of the walk can be taken at once.
    """
    rows = sorted(answers.to_pylist(), key=lambda r: (r["kind"], r["shard"]))
    counts = {}
    for kind, keys in ((_WORD, tokens), (_PAIR, _pairs(tokens))):
        totals = np.concatenate([_unpack_counts(r["counts"], r["n"]) for r in rows if r["kind"] == kind])
        distinct, places = np.unique(keys, return_inverse=True)
        counts[kind] = totals[places]
        if kind == _WORD:
            states = totals[np.searchsorted(distinct, _previous(tokens))]
    root = np.log10((counts[_WORD] + 0.1) / (n_tokens + 0.1 * (n_distinct + 1)))
    failure = np.log10(prior / (states + prior))
    arc = np.log10((counts[_PAIR] + prior * 10 ** root) / (states + prior))
    return counts[_WORD], root, np.where(counts[_PAIR] > 0, arc, failure + root)


def score_texts(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Log10 probabilities of all documents under a model trained on those not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. Letters A to Z count without case; a
    null or empty text consists of its end alone. Repeated rows are trained on and scored
    each on its own. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (by single words) and
    ``score``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / BLOCK_BYTES))
    n_shards = max(1, math.ceil(size / 5 / SHARD_KEYS))
    blocks = docs.select("doc_id", "text", "held_out", F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block")).mapInArrow(_bundles, "block long, docs binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([{"block": key[0].as_py()} | r for r in _requests(_unbundle(table), n_shards)])

    asked = blocks.groupBy("block").applyInArrow(
        ask, "block long, kind long, shard long, n long, keys binary, counts binary")
    answers = stored(asked.groupBy("kind", "shard").applyInArrow(
        _answers, "block long, kind int, shard int, n long, counts binary, tokens long, distinct long"))
    n_tokens, n_distinct = answers.filter(f"block is null and kind = {_WORD}").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(table: pa.Table, answer: pa.Table) -> pa.Table:
        table = _unbundle(table)
        tokens, lengths = _tokens(table["text"])
        seen, base, full = _walk(tokens, answer, n_tokens, n_distinct, prior)
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": lengths,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(lengths), n_tokens),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(full, starts)})

    return blocks.groupBy("block").cogroup(answers.filter("block is not null").groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
