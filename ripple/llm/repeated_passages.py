"""Remove passages that occur more than once, with super-k-mer partitioning.

Every window of ``window`` words has a minimiser: the smallest hash of the runs of ``ANCHOR`` words in it.  Consecutive
windows mostly share it, so they travel as one packed string to the minimiser's bucket, where sorting counts them.
Equal windows have equal minimisers and meet in one bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import Words, mix, runs, slices, utf8, words
from ripple.session import stored
from ripple.sources.tables import load

#: Words in the runs that minimisers are chosen from.
ANCHOR = 4
#: Bytes that stand for a window in a packed string.  Two windows are taken for equal if these and their minimisers
#: agree, which happens to different windows with a probability of 2**-48.
CODE = 6
#: Windows sorted at a time; the windows of one minimiser stay together.
SORTED = 4_000_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if width > have else values


class _Strings:
    """Super-k-mers of some texts: minimiser, identity, first window and number of windows of each."""

    def __init__(self, w: Words, window: int) -> None:
        anchor = min(ANCHOR, window)
        self.windows = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.minimiser = self.identity = np.zeros(0, np.uint64)
        if len(w.hash) < window:
            return
        smallest = _smallest(runs(w.hash, anchor), window - anchor + 1)
        self.windows = runs(w.hash, window)
        n = len(smallest)
        inside = w.text[:n] == w.text[window - 1:]
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (smallest[1:] != smallest[:-1]) | (w.text[1:n] != w.text[:n - 1])
        self.start = np.flatnonzero(new)
        if not len(self.start):
            return
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | new[1:]
        self.size = np.flatnonzero(ends) + 1 - self.start
        self.minimiser = smallest[self.start]
        # A sum over positions within the string tells the order of its windows.
        place = np.arange(self.size.sum()) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        self.at = np.repeat(self.start, self.size) + place
        codes = mix(self.windows[self.at] + mix(place.astype(np.uint64)))
        self.identity = np.add.reduceat(codes, np.cumsum(self.size) - self.size)


def _packed(window: int, keep_first: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if keep_first:
                part = part.take(pc.sort_indices(part.column("doc_id")))
            w = words(*utf8(part.column("text")))
            s = _Strings(w, window)
            if not len(s.start):
                continue
            # Equal strings of the slice travel once, with their number, as the first of them.
            _, one, copies = np.unique(s.identity ^ mix(s.minimiser), return_index=True, return_counts=True)
            begins = np.cumsum(s.size) - s.size
            size = s.size[one]
            ends = np.cumsum(size)
            at = np.repeat(begins[one] - (ends - size), size) + np.arange(ends[-1])
            codes = s.windows[s.at[at]].view(np.uint8).reshape(-1, 8)[:, :CODE]
            offsets = np.concatenate([[0], ends * CODE]).astype(np.int32)
            out = {
                "minimiser": pa.array(s.minimiser[one].view(np.int64)),
                "identity": pa.array(s.identity[one].view(np.int64)), "copies": pa.array(copies, pa.int64()),
                "packed": pa.Array.from_buffers(pa.binary(), len(one), [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(codes))])}
            if keep_first:
                text = w.text[s.start[one]]
                out |= {"first_doc": part.column("doc_id").take(pa.array(text)),
                        "first_at": pa.array(s.start[one] - w.first[text])}
            yield pa.RecordBatch.from_pydict(out)

    return pack


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by minimiser into tables that hold every row of their minimisers."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += utf8(batch.column("packed"))[1][-1]
        if size > SORTED * CODE:
            table = pa.Table.from_batches(held)
            key = table.column("minimiser").to_numpy()
            cut = int(np.flatnonzero(key == key[-1])[0])
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(utf8(x.column("packed"))[1][-1] for x in held)
    if held:
        yield pa.Table.from_batches(held)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each string with repeated windows, one bit for each of its windows.

    If strings come with their first places, they are returned too, with the bits that hold there: without those windows
    that occur nowhere before.
    """
    for table in _whole_buckets(batches):
        places = "first_doc" in table.column_names
        if places:
            table = table.sort_by([("first_doc", "ascending"), ("first_at", "ascending")])
        part = table.combine_chunks().to_batches()[0]
        data, offsets = utf8(part.column("packed"))
        size = np.diff(offsets) // CODE
        codes = np.zeros((len(data) // CODE, 8), np.uint8)
        codes[:, :CODE] = data.reshape(-1, CODE)
        minimiser = part.column("minimiser").to_numpy().view(np.uint64)
        identity = part.column("identity").to_numpy().view(np.uint64)
        keys = mix(codes.view(np.uint64)[:, 0] ^ np.repeat(mix(minimiser), size))
        order = np.argsort(keys, kind="stable" if places else None)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        copies = np.repeat(part.column("copies").to_numpy(), size)[order]
        often = np.add.reduceat(copies, new) > 1
        bits = np.zeros(len(keys), bool)
        bits[order] = np.repeat(often, np.diff(np.append(new, len(keys))))
        # Bits of a string fill whole bytes.
        first = np.cumsum(size) - size
        some = np.zeros(len(size), bool)
        _, one = np.unique(identity ^ mix(minimiser), return_index=True)
        some[one] = np.logical_or.reduceat(bits, first)[one]
        rows = np.flatnonzero(some)
        if not len(rows):
            continue
        wide = -(-size[rows] // 8)
        ends = np.cumsum(wide)
        place = np.arange(size[rows].sum()) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows])

        def packed(bits: np.ndarray) -> pa.Array:
            spread = np.zeros(ends[-1] * 8, bool)
            spread[np.repeat((ends - wide) * 8, size[rows]) + place] = bits[np.repeat(first[rows], size[rows]) + place]
            return pa.Array.from_buffers(pa.binary(), len(rows), [
                None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(np.packbits(spread))])

        out = {name: part.column(name).take(pa.array(rows)) for name in ("minimiser", "identity")} | {"bits": packed(bits)}
        if places:
            bits[order[new]] = False
            out |= {name: part.column(name).take(pa.array(rows)) for name in ("first_doc", "first_at")}
            out["first_bits"] = packed(bits)
        yield pa.RecordBatch.from_pydict(out)


def _located(window: int):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            w = words(*utf8(part.column("text")))
            s = _Strings(w, window)
            text = w.text[s.start] if len(s.start) else s.start
            yield pa.RecordBatch.from_pydict({
                "minimiser": pa.array(s.minimiser.view(np.int64)), "identity": pa.array(s.identity.view(np.int64)),
                "doc_id": part.column("doc_id").take(pa.array(text)), "at": pa.array(s.start - w.first[text])})

    return locate


def _cut(window: int, digest: bool):
    """Remove covered words; give the remaining text in its layout, or the digest of its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            w = words(data, offsets)
            found = part.column("found")
            texts = np.repeat(np.arange(part.num_rows), found.value_lengths().fill_null(0).to_numpy())
            found = found.flatten()
            bits, begins = utf8(found.field("bits"))
            repeated = np.flatnonzero(np.unpackbits(bits))
            string = np.searchsorted(begins, repeated // 8, "right") - 1
            windows = (w.first[texts] + found.field("at").to_numpy())[string] + repeated - 8 * begins[string]
            steps = np.bincount(windows, minlength=len(w.hash) + 1)[:len(w.hash) + 1]
            steps[window:] -= steps[:-window].copy() if len(steps) > window else 0
            covered = np.cumsum(steps)[:len(w.hash)] > 0
            counts = np.diff(w.first)
            removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[w.first])
            keep = np.zeros(len(data) + 1, np.int8)
            if digest:
                data = data.copy()
                kept = np.flatnonzero(~covered)
                last = np.ones(len(kept), bool)
                last[:-1] = w.text[kept[1:]] != w.text[kept[:-1]]
                data[w.end[kept[~last]]] = 0x20
                keep[w.start[kept]] += 1
                np.subtract.at(keep, w.end[kept] + ~last, 1)
            else:
                after = np.append(w.start[1:], len(data))
                after = np.minimum(after, offsets[w.text + 1])
                keep[0] = 1
                np.subtract.at(keep, w.start[covered], 1)
                np.add.at(keep, after[covered], 1)
            keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
            begins = np.concatenate([[0], np.cumsum(keep)])[offsets]
            rest = data[keep].tobytes()
            rest = [rest[i:j] for i, j in zip(begins, begins[1:])]
            out = {"doc_id": part.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}
            if digest:
                out["kept_sha256"] = pa.array([hashlib.sha256(x).hexdigest() for x in rest], pa.string())
            else:
                out["kept_text"] = pa.array([x.decode() for x in rest], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return cut


def remove_repeats(documents: DataFrame, window: int = 50, digest: bool = False,
                   keep_first: bool = False) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts anywhere else.

    ``documents`` has ``doc_id`` (unique) and ``text``; words are separated by spaces and the characters 0x09 to 0x0D
    and compared as they are.  Every occurrence goes, the first one too; overlapping occurrences in one document
    count.  With ``keep_first`` the occurrence with the smallest ``doc_id`` and position does not count as repeated, so
    each text stays once.  Returns ``doc_id, n_words, n_removed`` and ``kept_text``, the rest in its own layout, or with ``digest``
    ``kept_sha256``, the SHA-256 of the kept words joined by one space.  NULL and empty texts have no words.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    first = ", first_doc long, first_at long" if keep_first else ""
    strings = texts.select("text", *["doc_id"] * keep_first).mapInArrow(
        _packed(window, keep_first), f"minimiser long, identity long, copies long, packed binary{first}")
    repeated = stored(strings.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        _repeated, f"minimiser long, identity long, bits binary{first}{', first_bits binary' * keep_first}"),
        "repeated-windows")
    places = texts.mapInArrow(_located(window), "minimiser long, identity long, doc_id long, at long")
    bits = F.when((F.col("doc_id") == F.col("first_doc")) & (F.col("at") == F.col("first_at")), F.col("first_bits")) \
        .otherwise(F.col("bits")).alias("bits") if keep_first else F.col("bits")
    found = (places.join(repeated, ["minimiser", "identity"])
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", bits)).alias("found")))
    kept = "kept_sha256 string" if digest else "kept_text string"
    return texts.join(found, "doc_id", "left").mapInArrow(
        _cut(window, digest), f"doc_id long, n_words long, n_removed long, {kept}")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` left after removing repeated windows of 35 words, as counts and a digest."""
    return remove_repeats(load(spark, folder, "documents"), window=35, digest=True)
