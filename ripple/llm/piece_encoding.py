"""Encoding and decoding with a sentence-piece BPE vocabulary by a table of distinct words.

The vocabulary marks each space with a character of its own, and no piece goes on past the end of a word.  So a text is
a row of marked words that are segmented independently.  A table holds each distinct word with its ids, segmented when it
first occurs, and texts take their ids from the table word by word.

Each worker keeps a table of its own.  One table for the whole corpus would have to be joined to every rare word of every
text, which moves several times as many bytes as the texts have.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.texts import slices
from ripple.sources.tables import load

MARK = "▁"
#: A marked word: the marks before it belong to it, those at the end of a text stand alone.
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Distinct words that a table holds before it starts afresh.
REMEMBERED = 1_000_000


class Vocabulary(NamedTuple):
    """Ids and merge order of the pieces, ids of single bytes, and the bytes that each id stands for."""

    ids: dict[str, int]
    order: dict[str, float]
    single: list[int]
    bytes_of: list[bytes]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a model file that the driver can open.

    Raises ValueError unless texts are taken as they are, unknown letters fall back to bytes, and every piece ends with
    its word.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [i for i in range(len(names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if (model.normalize(" ﬁ  A\t") != f"{MARK}{MARK}ﬁ{MARK}{MARK}A\t" or not all(map(model.is_byte, single))
            or any(model.is_unused(i) or MARK in names[i].lstrip(MARK) for i in plain)):
        raise ValueError(f"{path} changes texts, has no bytes, or has pieces that go past a word")
    bytes_of = [b""] * len(names)
    for i in plain:
        bytes_of[i] = names[i].replace(MARK, " ").encode()
    for b, i in enumerate(single):
        bytes_of[i] = bytes([b])
    return Vocabulary({names[i]: i for i in plain}, {names[i]: -model.get_score(i) for i in plain}, single, bytes_of)


def marked_words(text: str) -> list[str]:
    """The words of a text with marks for its spaces and one mark at its beginning; an empty text has none."""
    return WORD.findall(MARK + text.replace(" ", MARK)) if text else []


def segment(word: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of one marked word: join the neighbours that make the best piece, leftmost first, until none do."""
    ids, order = vocabulary.ids, vocabulary.order
    if len(word) == 1:
        return [ids[word]] if word in ids else [vocabulary.single[b] for b in word.encode()]
    parts: list[str] = list(word)
    size = len(parts)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(order[both], i, both) for i in range(size - 1) if (both := word[i:i + 2]) in order]
    heapify(heap)
    while heap:
        _, i, both = heappop(heap)
        j = after[i]
        if not parts[i] or j >= size or parts[i] + parts[j] != both:
            continue  # one of the two has been joined meanwhile
        parts[i], parts[j] = both, ""
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (more := both + parts[k]) in order:
                heappush(heap, (order[more], i, more))
        h = before[i]
        if h >= 0 and (more := parts[h] + both) in order:
            heappush(heap, (order[more], h, more))
    out = []
    for part in filter(None, parts):
        out += [ids[part]] if part in ids else [vocabulary.single[b] for b in part.encode()]
    return out


def decode(ids: list[int], bytes_of: list[bytes]) -> str:
    """Text of the ids, without the space that stands for its beginning."""
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class WordTable(dict):
    """Ids of each distinct marked word, as the bytes of 32-bit integers.

    As a broadcast variable it is loaded once for a Python worker, whose later tasks know the words of earlier ones.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = np.array(segment(word, self.vocabulary), np.int32).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, marked_words(text))), np.int32)


def encode_texts(documents: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Encode each text of ``documents`` (``doc_id, text``) and decode it again.

    ``path`` is a model file that the driver can read.  Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids
    joined by commas), ``decoded_sha256`` and, unless left out, ``ids``.  NULL and empty texts have no tokens.  Strings
    of special tokens are ordinary text.  Rows may repeat, with any ``doc_id``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(WordTable(read_vocabulary(path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        bytes_of = table.vocabulary.bytes_of
        names = list(map(str, range(len(bytes_of))))
        for part in slices(batches):
            out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            every = []
            for text in part.column("text").to_pylist():
                ids = table.encode(text or "")
                listed = ids.tolist()
                out["n_tokens"].append(len(listed))
                out["ids_sha256"].append(hashlib.sha256(",".join(map(names.__getitem__, listed)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decode(listed, bytes_of).encode()).hexdigest())
                if with_ids:
                    every.append(ids)
            arrays = [part.column("doc_id"), pa.array(out["n_tokens"], pa.int64()),
                      pa.array(out["ids_sha256"], pa.string()), pa.array(out["decoded_sha256"], pa.string())]
            if with_ids:
                ends = pa.array([0, *accumulate(map(len, every))], pa.int32())
                arrays.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *every]))))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *out, *["ids"] * with_ids])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                            + ", ids array<int>" * with_ids)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded ``documents``; ``tokenizers`` defaults to the folder TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(load(spark, folder, "documents"), path, with_ids=False)
