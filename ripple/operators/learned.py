"""Sentiment and language from caller-supplied pretrained models.

The lexicon scorer of ``ripple.functions.sentiment`` runs in the JVM.  When
a trained model is wanted instead, these operators run it in Arrow-batched
Python tasks: each task loads the model once (``load_model()``), then
scores whole batches of rows.  Sentence splitting follows the same rule as
the lexicon scorer, and a comment's sentiment is the mean of its sentence
classes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A sentence is a maximal run of characters other than . ! ? holding a letter.
_SENTENCE = re.compile(r"[^.!?]+")

SentenceModel = Callable[[Sequence[str], Sequence[str]], Sequence[float]]
LanguageModel = Callable[[Sequence[str]], Sequence[str]]


def split_sentences(text: str | None) -> list[str]:
    """Sentences of a text, as they appear."""
    if text is None:
        return []
    return [s for s in _SENTENCE.findall(text) if any(ch.isalpha() for ch in s)]


def learned_sentiment(df: DataFrame, load_model: Callable[[], SentenceModel], text: str = "text",
                      language: str = "language", languages: Sequence[str] = ("en", "it"),
                      out: str = "sentiment") -> DataFrame:
    """Add the mean sentence class (0-4) from a pretrained five-class model.

    ``load_model()`` returns ``predict(sentences, languages) -> classes`` and
    is called once per task.  Rows outside ``languages`` or without a
    sentence get NULL.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType(), True)])
    wanted = set(languages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = load_model()
        for pdf in batches:
            owners, sents, langs = [], [], []
            for i, (t, lang) in enumerate(zip(pdf[text], pdf[language])):
                if lang in wanted:
                    for s in split_sentences(t):
                        owners.append(i)
                        sents.append(s)
                        langs.append(lang)
            scores = [None] * len(pdf)
            if sents:
                classes = list(predict(sents, langs))
                sums: dict[int, list[float]] = {}
                for i, c in zip(owners, classes):
                    sums.setdefault(i, []).append(float(c))
                for i, cs in sums.items():
                    scores[i] = sum(cs) / len(cs)
            yield pdf.assign(**{out: pd.Series(scores, dtype="float64")})

    return df.mapInPandas(run, schema)


def learned_language(df: DataFrame, load_model: Callable[[], LanguageModel], text: str = "text",
                     out: str = "language") -> DataFrame:
    """Add a language code from a pretrained detector, loaded once per task."""
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StringType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = load_model()
        for pdf in batches:
            codes = list(detect([t if t is not None else "" for t in pdf[text]])) if len(pdf) else []
            yield pdf.assign(**{out: pd.Series(codes, dtype="object")})

    return df.mapInPandas(run, schema)
