"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.llm.texts import letters, slices
from ripple.sources.tables import load

#: Lengths of the n-grams and the number of hash buckets (a power of two) they fall into.
LENGTHS = (1, 2, 3)
BUCKETS = 1 << 16
#: Expected number of labelled documents that the model is fitted on, whatever the size of the table.
TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"
#: How much likelier a text must be with equal chances for all n-grams than in any language to count as in none.
STRANGE = 1e6


class Model(NamedTuple):
    """Languages, and the log-probability of each bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at every position, and where each text's n-grams begin and end."""
    points, offsets = letters(texts)
    code = np.zeros(len(points), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        code = (code[:max(0, len(points) - n + 1)] * np.uint32(0x01000193)) ^ (points[n - 1:] * np.uint32(0x9E3779B1))
        if n in LENGTHS:
            # n-grams that reach into the next text are left out.
            scattered = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            begins = np.minimum(offsets[:-1], len(code))
            yield scattered >> np.uint32(16), begins, np.maximum(offsets[1:] - (n - 1), begins)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for part in slices(batches):
        languages = part.column("lang").to_pylist()
        for bucket, begins, ends in _buckets(part.column("text")):
            for i, lang in enumerate(languages):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                if ends[i] > begins[i]:
                    total += np.bincount(bucket[begins[i]:ends[i]], minlength=BUCKETS)
        for lang in languages:
            texts[lang] = texts.get(lang, 0) + 1
    for lang, total in counts.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "texts": [texts[lang]], "counts": [total.tobytes()]})


def fit(labelled: DataFrame, seed: int = 7) -> Model:
    """Fit the model on ``doc_id, text, lang`` rows without NULLs.

    If there are more rows than ``TRAINING_DOCUMENTS``, about so many are drawn, each with the same chance.  The counts
    of a bounded number of tasks are summed on the driver: one vector of ``BUCKETS`` numbers per task and language.
    """
    rows = labelled.count()
    if rows > TRAINING_DOCUMENTS:
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
        labelled = labelled.filter(chance < 2**63 * TRAINING_DOCUMENTS // rows)
    sums: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for row in (labelled.select("text", "lang").repartition(16)
                .mapInArrow(_counted, "lang string, texts long, counts binary").toLocalIterator()):
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
        texts[row.lang] = texts.get(row.lang, 0) + row.texts
    languages = sorted(sums)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counts = np.stack([sums[x] for x in languages], 1) + 0.5
    prior = np.array([texts[x] for x in languages], float)
    return Model(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(prior / prior.sum()))


def _likelihoods(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text (rows) in each language (columns), and its number of n-grams."""
    total, n = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts), np.int64)
    for bucket, begins, ends in _buckets(texts):
        n += ends - begins
        for k in range(table.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(table[:, k].take(bucket), dtype=np.float64)])
            total[:, k] += sums[ends] - sums[begins]
    return total, n


def _strange(texts: pa.Array, total: np.ndarray, n: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Texts that equal chances for all n-grams explain better than any language; numbers and signs do not tell."""
    def unexplained(total: np.ndarray, n: np.ndarray) -> np.ndarray:
        return total.max(1) + n * np.log(BUCKETS) < -np.log(STRANGE)

    strange = unexplained(total, n)
    rows = np.flatnonzero(strange)
    if len(rows):
        spelled = pc.replace_substring_regex(texts.take(pa.array(rows)), r"[^\p{L}\p{M}]+", " ")
        strange[rows] = unexplained(*_likelihoods(spelled, table))
    return strange


def predict(documents: DataFrame, model: Model, keep_text: bool = False, reject: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a ``text`` column, which is left out unless ``keep_text``.

    Every n-gram of the whole text counts.  ``score`` is the language's posterior probability.  A text that is NULL or
    has no letter gets ``und`` with score 0, as does every text if the model knows no language.  With ``reject`` so does
    a text that is unlikely in all languages, such as one in another script.
    """
    names = [x for x in documents.columns if x not in ("lang_pred", "score")]
    left = [x for x in names if keep_text or x != "text"]
    if not model.languages:
        return documents.select(*left, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, prior = shared.value
        for part in slices(batches):
            total, n = _likelihoods(part.column("text"), table)
            known = part.column("has_letter").to_numpy(zero_copy_only=False)
            if reject:
                known = known & ~_strange(part.column("text"), total, n, table)
            total += prior
            best = total.argmax(1)
            share = 1 / np.exp(np.maximum(total - total.max(1, keepdims=True), -700)).sum(1)
            found = [languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(x) for x in left), pa.array(found, pa.string()), pa.array(np.where(known, share, 0.0))],
                names=[*left, "lang_pred", "score"])

    rows = documents.select(*(F.col(x).cast("string").alias(x) if x == "text" else x for x in names if x != "has_letter"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    left = [x for x in left if x != "has_letter"]
    schema = T.StructType(rows.select(*left).schema.fields).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(score, schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``; a quarter of the documents is held out of training."""
    documents = load(spark, folder, "documents")
    rows = documents.select("doc_id", "text", "lang",
                            (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = fit(rows.filter(~F.col("held_out") & F.col("text").isNotNull() & F.col("lang").isNotNull()))
    return predict(rows.select("doc_id", "held_out", "text"), model)
