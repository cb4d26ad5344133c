"""Turn raw documents into token ids for training a language model.

Each stage is a function ``(spark, docs, folder)`` that gets what the stage before it kept.  All but the last return
the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.byte_bpe import encode_texts
from ripple.llm.decontamination import benchmark_passages
from ripple.llm.language_id import UNDETERMINED, fit, predict
from ripple.llm.near_duplicates import near_duplicates
from ripple.llm.repeated_passages import remove_repeats
from ripple.session import stored
from ripple.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language: NULL, empty, without any letter, or unlike all labelled languages.

    The model learns from the documents' own ``lang`` labels; without any, nothing is dropped.
    """
    model = fit(docs.select("doc_id", "text", "lang").dropna())
    if not model.languages:
        return docs
    # The other columns travel in one of their own, where their names cannot meet those of the prediction.
    rows = docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    known = predict(rows, model, keep_text=True, reject=True).filter(F.col("lang_pred") != UNDETERMINED)
    return known.select("text", "others.*").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with at least 80 per cent of their shingles of five words in common."""
    copies = near_duplicates(docs.select("doc_id", "text")).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep passages of 50 words and more where they first occur only, and drop documents of which nothing is left."""
    rest = remove_repeats(docs.select("doc_id", "text"), window=50, keep_first=True).filter("n_words = 0 or n_removed < n_words")
    docs = docs.drop("text").join(rest.select("doc_id", F.col("kept_text").alias("text")), "doc_id").select(*docs.columns)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    leaks = benchmark_passages(docs, load(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a digest of the decoded text, by a vocabulary of the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
