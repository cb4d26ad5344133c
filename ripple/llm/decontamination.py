"""Find benchmark passages in documents by q-gram filtering and banded alignment.

A passage of m characters changed by at most k edits keeps at least m - q + 1 - k * q of its q-grams (the q-gram
lemma), and they lie on diagonals at most k apart.  So shared q-grams are counted in overlapping bands of diagonals,
and only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import letters, runs, slices
from ripple.sources.tables import load

Q = 12
#: Edits allowed, as a share of the passage's characters.
EDITS = 0.07
#: Shorter passages say nothing about where a text comes from and are not searched for.
SHORTEST = 40
#: Characters of passages, or places in their bands, that are aligned together.
PAIRED = 1_000_000
#: Characters of passages that are sent to every task at once; more passages are searched for in several scans.
BLOCK_CHARACTERS = 16_000_000
_FILTER_BITS = 22


def _plain(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with each run of white space as one blank, and where each text begins."""
    points, offsets = letters(column)
    blank = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D)) | (points == 0xA0)
    keep = np.ones(len(points), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    points = np.where(blank, np.uint32(0x20), points)[keep]
    return points, np.concatenate([[0], np.cumsum(keep)])[offsets]


class _Passages(NamedTuple):
    """Passages to search for, with an index of their q-grams sorted by hash."""

    ids: np.ndarray
    points: np.ndarray
    begins: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, rows: list) -> _Passages:
        points, begins = _plain(pa.array([x.text.strip() for x in rows], pa.string()))
        grams = runs(points.astype(np.uint64), Q)
        item = np.repeat(np.arange(len(rows)), np.diff(begins))[:len(grams)]
        inside = np.arange(len(grams)) + Q <= begins[item + 1]
        order = np.flatnonzero(inside)[np.argsort(grams[inside], kind="stable")]
        some = np.zeros(1 << _FILTER_BITS, bool)
        some[grams[order] >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array([x.item_id for x in rows], np.int64), points, begins, grams[order], item[order],
                   order - begins[item[order]], some)


def edits(points: np.ndarray, low: np.ndarray, high: np.ndarray, begin: np.ndarray, passages: np.ndarray,
          length: np.ndarray, most: int) -> np.ndarray:
    """Fewest edits that turn each of ``passages`` into a part of its region of ``points``, from ``low`` to ``high``.

    Passages are rows of ``length`` characters; ``begin`` is where each would begin in ``points``.  Parts are looked for on
    diagonals up to ``2 * most + 1`` off.  All pairs are aligned together, and a pair is given up once it needs more than
    ``most`` edits; it then gets ``most + 1``.
    """
    width = 2 * most + 1
    step = np.arange(2 * width + 1, dtype=np.int32)
    low, high, begin = (x.astype(np.int32)[:, None] for x in (low, high, begin))
    fewest = np.full(len(length), most + 1)
    pair = np.argsort(-length, kind="stable")
    row = np.zeros((len(pair), len(step)), np.int32)  # the part may begin anywhere in the band
    for i in range(int(length.max(initial=0)) + 1):
        going = int(np.searchsorted(-length[pair], -i, "left"))  # the first so many are longer than i
        if going < len(pair) or i % 8 == 0:
            least = row.min(1)
            fewest[pair[going:]] = np.minimum(least[going:], most + 1)
            left = np.flatnonzero(least[:going] <= most)
            pair, row = pair[left], row[left]
        if not len(pair):
            break
        at = begin[pair] + np.int32(i - width) + step
        inside = (at >= low[pair]) & (at < high[pair])
        other = ~inside | (points[np.clip(at, 0, len(points) - 1)] != passages[pair, i, None])
        change = row + other
        change[:, :-1] = np.minimum(change[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(change - step, axis=1) + step
    return fewest


def _found(part: pa.RecordBatch, passages: _Passages) -> Iterator[tuple[int, int, int]]:
    points, offsets = _plain(part.column("text"))
    grams = runs(points.astype(np.uint64), Q)
    at = np.flatnonzero(passages.filter[grams >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(passages.grams, grams[at], "left")
    many = np.searchsorted(passages.grams, grams[at], "right") - low
    entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    at = np.repeat(at, many)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + Q <= offsets[text + 1]
    at, entry, text = at[inside], entry[inside], text[inside]
    item, place = passages.item[entry], passages.place[entry]
    length = np.diff(passages.begins)
    budget = np.minimum((length * EDITS).astype(np.int64), (length - Q) // Q)
    # Each diagonal lies in two bands, so every stretch of k + 1 diagonals lies whole in one of them.
    band = (at - place) // (budget[item] + 1)
    keys = np.concatenate([np.stack([text, item, band - shift], 1) for shift in (0, 1)])
    both = np.concatenate([at - place, at - place])
    # A q-gram of the passage counts once in a band, however often the text repeats it.
    once = np.unique(np.column_stack([keys, np.concatenate([place, place])]), axis=0, return_index=True)[1]
    keys, both = keys[once], both[once]
    _, first, count = np.unique(keys, axis=0, return_index=True, return_counts=True)
    need = length - Q + 1 - budget * Q
    best: dict[tuple[int, int], int] = {}
    met = keys[first[count >= need[keys[first, 1]]]]
    for k in np.unique(budget[met[:, 1]]):
        alike = met[budget[met[:, 1]] == k]
        longest = int(length[alike[:, 1]].max())
        for some in np.array_split(alike, len(alike) * max(4 * k + 3, longest) // PAIRED + 1):
            t, p, b = some.T
            begin = b * (k + 1) + k  # the middle of the band
            low = np.maximum(offsets[t], begin - 2 * k - 2)
            high = np.minimum(offsets[t + 1], begin + length[p] + 2 * k + 2)
            place = np.minimum(passages.begins[p, None] + np.arange(longest), len(passages.points) - 1)
            changed = edits(points, low, high, begin, passages.points[place], length[p], int(k))
            for pair in np.flatnonzero(changed <= k):
                both = int(t[pair]), int(p[pair])
                best[both] = min(int(changed[pair]), best.get(both, int(k)))
    for (t, p), changed in best.items():
        yield t, int(passages.ids[p]), changed


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) that occur in ``documents`` (``doc_id, text``).

    Returns one row per pair: ``doc_id, item_id, edits``.  A passage occurs in a text if at most ``EDITS`` of its
    characters have to be changed, added or left out, with case and the kind and amount of white space ignored.
    Passages under ``shortest`` characters are not searched for, as they also occur by chance.  NULL and empty texts match nothing.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .filter(F.length(F.trim("text")) >= shortest).distinct())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS)
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits int"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_Passages.of(rows)) if rows else None
        if not shared:
            continue

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                rows = list(_found(part, shared.value))
                if rows:
                    text, item, changed = zip(*rows)
                    yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(pa.array(text)),
                                                      "item_id": pa.array(item, pa.int64()),
                                                      "edits": pa.array(changed, pa.int32())})

        found = found.union(texts.mapInArrow(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits")) if blocks else found


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in ``documents``: one row per document and passage."""
    return benchmark_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
