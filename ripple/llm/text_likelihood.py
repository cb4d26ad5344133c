"""Score texts with prediction by partial matching, a byte model with contexts of up to four bytes.

A byte is predicted from the longest context seen in training.  If it never followed that context, the model escapes to
the next shorter one, where the bytes already ruled out no longer count (escape method C with exclusion).  The counts
are fixed before scoring, so what a context excludes is known in advance and whole arrays of bytes are scored at once.

A byte's score depends only on itself and its context, so each such combination is scored once, from the counts of all
contexts.  The most used scores are sent to all tasks, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import slices, utf8, words
from ripple.session import stored
from ripple.sources.tables import load

#: Bytes of context.
ORDER = 4
#: The score of a byte with its context is sent to all tasks if that is at least one in so many bytes of all texts, so at
#: most so many are.  In the same way a word is sent if it is at least one in so many training words.
NODES, FREQUENT = 4_000_000, 2_000_000
#: Parts that the bytes with contexts are scored in.  Those with the same two bytes of context are in one part.
PARTS = 509
#: Stands for the end of a text and fills the context at its start; no UTF-8 text holds it.
END = 0xFF


class Tally:
    """Numbers and how often each was seen."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        self.waiting.append((keys[first], np.diff(np.append(first, len(keys)))))
        self.size += len(first)
        if self.size > 2_000_000:
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *(x[0] for x in self.waiting)])
        counts = np.concatenate([self.counts, *(x[1] for x in self.waiting)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.waiting, self.size = [], 0


def _contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, and each text's end, with the ``ORDER`` bytes before it in one number; and where each text begins."""
    texts = len(offsets) - 1
    length = np.diff(offsets)
    begins = offsets + (ORDER + 1) * np.arange(texts + 1)
    padded = np.full(begins[-1], END, np.uint64)
    text = np.repeat(np.arange(texts), length)
    padded[np.arange(len(data)) + (ORDER + 1) * text + ORDER] = data
    code = padded[ORDER:].copy()
    for i in range(1, ORDER + 1):
        code |= padded[ORDER - i:len(padded) - i] << np.uint64(8 * i)
    scored = np.ones(len(padded), bool)
    for i in range(ORDER):
        scored[begins[:-1] + i] = False
    return code[scored[ORDER:]], offsets + np.arange(texts + 1)


class _Order(NamedTuple):
    """Contexts of one length: what follows them, and what they leave to the next shorter context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    rest: np.ndarray
    rest_kinds: np.ndarray


def _position(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


class ByteModel:
    """Log-probabilities of bytes after their contexts."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``tables``: for each context length from 0, the sorted contexts with their byte, and their counts."""
        self.orders: list[_Order] = []
        for length, (grams, counts) in enumerate(tables):
            contexts, first, kinds = np.unique(grams >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            rest = rest_kinds = np.zeros(0, np.int64)
            if length and len(first):
                shorter = self.orders[-1]
                mask = np.uint64((1 << 8 * length) - 1)
                at, _ = _position(shorter.grams, grams & mask)
                parent, _ = _position(shorter.contexts, contexts & (mask >> np.uint64(8)))
                rest = shorter.total[parent] - np.add.reduceat(shorter.counts[at], first)
                rest_kinds = shorter.kinds[parent] - kinds
            self.orders.append(_Order(grams, counts, contexts, total, kinds, rest, rest_kinds))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte, given with its context."""
        out, rows, left = np.zeros(len(codes)), np.arange(len(codes)), codes
        # What the last context left over; -1: no context has been known yet.
        mass, kinds = np.full(len(rows), -1, np.int64), np.zeros(len(rows), np.int64)
        for length in range(len(self.orders) - 1, -1, -1):
            order = self.orders[length]
            gram = left & np.uint64((1 << 8 * (length + 1)) - 1)
            at, known = _position(order.contexts, gram >> np.uint64(8))
            if not len(order.contexts):
                continue
            fresh = known & (mass < 0)
            mass, kinds = np.where(fresh, order.total[at], mass), np.where(fresh, order.kinds[at], kinds)
            place, seen = _position(order.grams, gram)
            whole = np.maximum(mass + kinds, 1)
            out[rows] += np.where(seen, np.log10(order.counts[place] / whole),
                                  np.where(known & (kinds > 0), np.log10(np.maximum(kinds, 1) / whole), 0))
            rows, left, at, known, mass, kinds = (x[~seen] for x in (rows, left, at, known, mass, kinds))
            if length:
                mass = np.where(known, order.rest[at], mass)
                kinds = np.where(known, order.rest_kinds[at], kinds)
        out[rows] -= np.log10(max(256 - len(self.orders[0].grams), 1))
        return out


class _Scores:
    """Scores of bytes with their contexts in a hash table; those whose slot is taken are looked up otherwise."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray) -> None:
        self.codes, self.scores, self.slots = codes, scores, None

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each code, 0 if it is not in the table, and whether it is."""
        if self.slots is None:
            bits = max(10, int(4 * len(self.codes)).bit_length())
            keys, values = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits, np.float32)
            slot = self.codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
            keys[slot] = self.codes
            own = keys[slot] == self.codes
            values[slot[own]] = self.scores[own]
            self.slots = keys, values, bits
        keys, values, bits = self.slots
        slot = codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
        known = keys[slot] == codes
        found = values[slot].astype(np.float64)
        rows = np.flatnonzero(~known)
        at, known[rows] = _position(self.codes, codes[rows])
        found[rows] = np.where(known[rows], self.scores[at], 0) if len(self.codes) else 0
        return found, known


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes with contexts (``kind`` 0) and training words (``kind`` 1) of a task's texts.

    ``n`` is how often each occurs in training, ``uses`` how often in all texts.
    """
    tallies = {(0, True): Tally(), (0, False): Tally(), (1, True): Tally()}
    for part in slices(batches):
        held_out = part.column("held_out").fill_null(True)
        for learned, rows in (True, part.filter(pc.invert(held_out))), (False, part.filter(held_out)):
            data, offsets = utf8(rows.column("text"))
            tallies[0, learned].add(_contexts(data, offsets)[0])
            if learned:
                tallies[1, True].add(words(data, offsets, fold_case=True).hash)
    for (kind, learned), tally in tallies.items():
        tally.settle()
        for i in range(0, len(tally.keys), 100_000):
            keys, uses = tally.keys[i:i + 100_000].view(np.int64), tally.counts[i:i + 100_000]
            yield pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(keys), kind, np.int32)), "key": pa.array(keys),
                                              "n": pa.array(uses * learned), "uses": pa.array(uses)})


def _arrays(df: DataFrame, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    table = df.select("key", value).toArrow()
    keys, values = table.column("key").to_numpy().view(np.uint64), table.column(value).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _shortened(grams: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted bytes with ``length`` bytes of their contexts, and their counts."""
    keys, at = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def _byte_scores(grams: DataFrame) -> DataFrame:
    """Score each byte with its context in ``grams`` (``key, n, uses``) by all that occur in training.

    Only contexts that end in the same two bytes bear on each other, besides those of up to one byte, which all tasks get.
    """
    pairs = _arrays(grams.filter("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key"))
                    .agg(F.sum("n").alias("n")))
    short = grams.sparkSession.sparkContext.broadcast([_shortened(*pairs, length) for length in range(2)])

    def score(part: pa.Table) -> pa.Table:
        codes, n = part.column("key").to_numpy().view(np.uint64), part.column("n").to_numpy()
        seen = n > 0
        model = ByteModel(short.value + [_shortened(codes[seen], n[seen], length) for length in range(2, ORDER + 1)])
        return pa.table({"key": part.column("key"), "uses": part.column("uses"), "value": pa.array(model.score(codes))})

    context = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    return grams.groupBy(context % PARTS).applyInArrow(score, "key long, uses long, value double")


def score_texts(documents: DataFrame) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score all of ``documents`` (``doc_id, text, held_out``).

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  ``score`` is the byte model's
    log10 probability of the text and its end.  ``base_score`` is that of a word model with one added to each count,
    over the text's words, ASCII letters folded, and its end; ``n_known`` of these ``n_tokens`` occur in training.  A
    NULL text is an empty one.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             "held_out")
    counts = stored(texts.select("text", "held_out").mapInArrow(_counted, "kind int, key long, n long, uses long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")),
                    "context-and-word-counts")
    vocabulary = counts.filter("kind = 1")
    sizes = {x.kind: x for x in counts.groupBy("kind").agg(F.sum("uses").alias("n"), F.count("*").alias("kinds")).collect()}
    ends = texts.filter(~F.col("held_out")).count()
    n = (sizes[1].n if 1 in sizes else 0) + ends
    distinct = (sizes[1].kinds if 1 in sizes else 0) + (ends > 0)
    scores = stored(_byte_scores(counts.filter("kind = 0")), "byte-scores")
    often, common = F.col("uses") * NODES >= (sizes[0].n if 0 in sizes else 0), F.col("n") * FREQUENT >= n
    model = spark.sparkContext.broadcast(_Scores(*_arrays(scores.filter(often), "value")))
    frequent = spark.sparkContext.broadcast(_arrays(vocabulary.filter(common)))
    joined = (scores.filter(~often).select(F.lit(0).alias("kind"), "key", "value")
              .union(vocabulary.filter(~common).select("kind", "key", F.log10(F.col("n") + 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, times = frequent.value
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            codes, begins = _contexts(data, offsets)
            w = words(data, offsets, fold_case=True)
            at, known = _position(table, w.hash)
            value = np.where(known, np.log10(times[at] + 1.0) if len(table) else 0.0, 0.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": pa.array(np.diff(w.first) + 1), "score": pa.array(np.add.reduceat(model.value.find(codes)[0], begins[:-1])),
                "known": pa.array(np.bincount(w.text[known], minlength=part.num_rows)),
                "value": pa.array(np.bincount(w.text, value, minlength=part.num_rows).astype(float))})

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, _ = frequent.value
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            codes, begins = _contexts(data, offsets)
            w = words(data, offsets, fold_case=True)
            byte = np.flatnonzero(~model.value.find(codes)[1])
            word = np.flatnonzero(~_position(table, w.hash)[1])
            text = np.concatenate([np.searchsorted(begins, byte, "right") - 1, w.text[word]])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(text)),
                "kind": pa.array(np.repeat(np.array([0, 1], np.int32), [len(byte), len(word)])),
                "key": pa.array(np.concatenate([codes[byte], w.hash[word]]).view(np.int64))})

    scored = texts.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, score double, known long, value double")
    word = F.col("kind") == 1
    others = (texts.select("doc_id", "text").mapInArrow(rare, "doc_id long, kind int, key long").join(joined, ["kind", "key"])
              .groupBy("doc_id").agg(F.count_if(word).alias("more_known"), F.sum(F.when(word, F.col("value"))).alias("more_value"),
                                     F.sum(F.when(~word, F.col("value"))).alias("more_score")))
    zero = F.lit(0)
    return scored.join(others, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", zero) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("value") + F.coalesce("more_value", zero) + F.log10(F.lit(float(ends + 1)))
         - F.col("n_tokens") * F.log10(F.lit(float(n + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(load(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))
