"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: two encoded halves are joined by encoding a window around their border anew and widening it
until the tokens outside cannot change.  They cannot once the window's outermost tokens stand next to their outer
neighbours as they would if the two were encoded alone: a token sequence is the encoding of its bytes exactly if each
adjacent pair is.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import slices
from ripple.llm.token_counts import REMEMBERED, SPLIT
from ripple.sources.tables import load

#: Bytes up to which a part is merged directly.
LEAF = 12


class Encoder(dict):
    """Token ids of each piece of a split text, worked out when first asked for.

    As a broadcast variable it is loaded once for a Python worker, whose later tasks know the pieces of earlier ones.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.stable: dict[tuple[int, int], bool] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
            self.stable.clear()
        self[piece] = ids = tuple(self.encode(piece.encode()))
        return ids

    def merged(self, part: bytes) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        ranks = self.ranks
        if part in ranks:
            return [ranks[part]]
        tokens = [part[i:i + 1] for i in range(len(part))]
        pairs = [ranks.get(part[i:i + 2]) for i in range(len(part) - 1)]
        while known := [x for x in pairs if x is not None]:
            i = pairs.index(min(known))
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(tokens[i - 1] + tokens[i])
            if i < len(pairs):
                pairs[i] = ranks.get(tokens[i] + tokens[i + 1])
        return [ranks[x] for x in tokens]

    def encode(self, part: bytes) -> list[int]:
        """Encode halves and join them."""
        if len(part) <= LEAF:
            return self.merged(part)
        middle = len(part) // 2
        return self.join(self.encode(part[:middle]), self.encode(part[middle:]))

    def settled(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        if (known := self.stable.get((left, right))) is None:
            together = self.merged(self.bytes_of[left] + self.bytes_of[right])
            self.stable[left, right] = known = together == [left, right]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the bytes of two encodings one after the other."""
        if not left or not right or self.settled(left[-1], right[0]):
            return left + right
        i, j = 1, 1
        while True:
            window = self.merged(b"".join(self.bytes_of[x] for x in chain(left[-i:], right[:j])))
            before = i >= len(left) or self.settled(left[-i - 1], window[0])
            behind = j >= len(right) or self.settled(window[-1], right[j])
            if before and behind:
                return left[:len(left) - i] + window + right[j:]
            i += 0 if before else min(i, len(left) - i)
            j += 0 if behind else min(j, len(right) - j)


def decode(ids: list[int], bytes_of: dict[int, bytes]) -> bytes:
    """Concatenate the tokens' bytes up a balanced tree."""
    if len(ids) <= 4096:
        return b"".join(map(bytes_of.__getitem__, ids))
    middle = len(ids) // 2
    return decode(ids[:middle], bytes_of) + decode(ids[middle:], bytes_of)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in Path(path).read_bytes().splitlines() if line)}


def encode_texts(documents: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Encode each text of ``documents`` (``doc_id, text``) and decode it again.

    ``path`` is a file of ranks that the driver can read.  Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids
    joined by commas), ``decoded_sha256`` and, unless left out, ``ids``.  NULL and empty texts have no tokens.  Strings
    of special tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(read_ranks(path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        pieces = regex.compile(SPLIT).findall
        names = {i: str(i) for i in encoder.bytes_of}
        for part in slices(batches):
            out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            every = []
            for text in part.column("text").to_pylist():
                ids = list(chain.from_iterable(map(encoder.__getitem__, pieces(text or ""))))
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decode(ids, encoder.bytes_of)).hexdigest())
                if with_ids:
                    every.append(pa.array(ids, pa.int32()))
            arrays = [part.column("doc_id"), pa.array(out["n_tokens"], pa.int64()),
                      pa.array(out["ids_sha256"], pa.string()), pa.array(out["decoded_sha256"], pa.string())]
            if with_ids:
                ends = pa.array([0, *accumulate(map(len, every))], pa.int32())
                arrays.append(pa.ListArray.from_arrays(ends, pa.concat_arrays(every)))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *out, *["ids"] * with_ids])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                            + ", ids array<int>" * with_ids)


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded ``documents``; ``tokenizers`` defaults to the folder TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(load(spark, folder, "documents"), path, with_ids=False)
