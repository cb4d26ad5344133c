"""Sentence-piece encoding against the library of that name.  All texts are made up."""

import hashlib
import os
import random

import pytest
import sentencepiece

from ripple.llm import piece_encoding
from ripple.llm.piece_encoding import encode_texts, marked_words, read_vocabulary, segment

ODD = [None, "", " ", "     ", "one", " one", "one  two   three ", "▁marked▁ text", "\x00\r\n\t a", "é́ ﬁ ｆ 　 \x1c\x85",
       "<s> </s> <unk> <0x41>", "😀👩‍👩‍👧 ​", "x" * 3000, " " * 3000, "中文没有空格的一句话。" * 200, "aaaaaaa bbbb " * 500]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = "aaaeeeiiostnrlchdg éüñß0179.,'-"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(600))) for _ in range(80)]


def test_equals_the_library(spark, texts, path):
    rows = [(i, x, 1, "extra") for i, x in enumerate(texts)] + [(None, "twice", 1, ""), (None, "twice", 1, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int, word string").repartition(3)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = []
    for i, text, *_ in rows:
        ids = model.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        want.append((i, len(ids), *digests, ids))
    got = list(map(tuple, encode_texts(table, path).collect()))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert encode_texts(table.limit(0), path).count() == 0


def test_table_starts_afresh(texts, path, monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 3)
    table = piece_encoding.WordTable(read_vocabulary(path))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in filter(None, texts):
        assert table.encode(text).tolist() == model.encode(text)
        assert len(table) <= 3


def test_words_add_up_to_the_text(texts, path):
    vocabulary = read_vocabulary(path)
    for text in filter(None, texts):
        ids = [i for word in marked_words(text) for i in segment(word, vocabulary)]
        assert b"".join(vocabulary.bytes_of[i] for i in ids).decode() == " " + text.replace("▁", " ")
