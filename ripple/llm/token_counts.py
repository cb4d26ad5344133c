"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

Each piece of the split text starts as one symbol per byte.  A heap gives the adjacent pair of the lowest merge rank, a
linked list joins it, and the piece's count is its number of bytes less its merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import slices, utf8
from ripple.sources.tables import load

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose counts a task remembers.
REMEMBERED = 1_000_000


@cache
def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in such vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceCounts(dict):
    """Number of tokens of each piece, worked out when first asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        super().__init__()
        self.single = [vocabulary[x] for _, x in sorted(_byte_letters().items())]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(merges)}

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = n = self.count(piece.encode())
        return n

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        merges, single = self.merges, self.single
        symbols: list[int | None] = [single[b] for b in piece]
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*found, i) for i in range(size - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        left = size
        while heap:
            _, joined, i = heappop(heap)
            j = after[i]
            if j >= size or symbols[i] is None or merges.get((symbols[i], symbols[j]), (0, -1))[1] != joined:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = joined, None
            left -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heappush(heap, (*found, i))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], joined))):
                heappush(heap, (*found, h))
        return left


def read_vocabulary(path: str) -> tuple[dict[str, int], list[list[str]], list[str]]:
    """Tokens, merges in order and special tokens of a byte-level BPE file in JSON form."""
    whole = json.loads(Path(path).read_text("utf-8"))
    added = whole["added_tokens"]
    if any(x[k] for x in added for k in ("lstrip", "rstrip", "single_word", "normalized")) or whole["normalizer"]:
        raise ValueError("special tokens that take in blanks, and normalizers, are not supported")
    merges = [x.split(" ") if isinstance(x, str) else x for x in whole["model"]["merges"]]
    return whole["model"]["vocab"], merges, [x["content"] for x in added]


def count_tokens(documents: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``documents`` (``doc_id, text``).

    ``path`` is a vocabulary file that the driver can read.  A special token's string in a text counts as that one
    token.  NULL and empty texts have no bytes and no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, merges, special = shared.value
        counts = PieceCounts(vocabulary, merges)
        pieces = regex.compile(SPLIT).findall
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        for part in slices(batches):
            tokens = []
            for text in part.column("text").to_pylist():
                parts = cut.split(text or "") if cut else [text or ""]
                tokens.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces(x))) for x in parts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(utf8(part.column("text"))[1])),
                "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of ``documents``; ``tokenizers`` is the folder of vocabularies (by default TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(load(spark, folder, "documents"), path)
