"""Stop-word language labelling.

Tokens are maximal runs of letters (any script) of the lower-cased text.  A
text's language is the one whose stop-word list holds most of its tokens,
each occurrence counting; ties go to the language listed first, and a text
with no stop word at all is ``unk``.
"""

from __future__ import annotations

import functools
import glob
import os
import zipfile
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions.text import _col

UNKNOWN_LANGUAGE = "unk"

# Language codes in tie-break order, with the name of Spark ML's bundled list.
LANGUAGE_NAMES = {"en": "english", "it": "italian", "de": "german", "fr": "french", "es": "spanish"}

TOKEN_PATTERN = r"\p{L}+"


def _mllib_jars() -> list[str]:
    roots = []
    try:
        import pyspark
        roots.append(os.path.join(os.path.dirname(pyspark.__file__), "jars"))
    except ImportError:
        pass
    if os.environ.get("SPARK_HOME"):
        roots.append(os.path.join(os.environ["SPARK_HOME"], "jars"))
    jars = []
    for root in roots:
        jars += sorted(glob.glob(os.path.join(root, "spark-mllib_*.jar")))
    return jars


@functools.lru_cache(maxsize=None)
def _bundled_list(name: str) -> tuple[str, ...]:
    entry = f"org/apache/spark/ml/feature/stopwords/{name}.txt"
    for jar in _mllib_jars():
        with zipfile.ZipFile(jar) as zf:
            if entry in zf.namelist():
                text = zf.read(entry).decode("utf-8")
                return tuple(w.strip() for w in text.splitlines() if w.strip())
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords(name))


def default_stop_words() -> dict[str, tuple[str, ...]]:
    """Spark ML's default stop-word lists for en, it, de, fr and es, in that order."""
    return {code: _bundled_list(name) for code, name in LANGUAGE_NAMES.items()}


def tokens(text: Column | str) -> Column:
    """Array of lower-cased letter runs of the text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def language_hits(text: Column | str, stop_words: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Per language, the number of tokens found in its stop-word list."""
    toks = tokens(text)
    return {code: F.size(F.filter(toks, _in_list(words))) for code, words in stop_words.items()}


def _in_list(words: Sequence[str]):
    listed = sorted(set(words))
    return lambda t: t.isin(listed)


def pick_language(hits: Mapping[str, Column]) -> Column:
    """Code with the most hits, ties in mapping order; ``unk`` when there are none."""
    best = F.greatest(*hits.values()) if len(hits) > 1 else next(iter(hits.values()))
    expr = F.when(best <= 0, F.lit(UNKNOWN_LANGUAGE))
    for code, n in hits.items():
        expr = expr.when(n == best, F.lit(code))
    return expr.otherwise(F.lit(UNKNOWN_LANGUAGE))


def language(text: Column | str, stop_words: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Language code with the most stop-word hits, ties in list order, else ``unk``.

    A single column expression, convenient for small inputs.  It repeats the
    tokenisation per language; ``with_language`` computes tokens and hits
    once per row in staged projections and is what the jobs use.
    """
    return pick_language(language_hits(text, stop_words or default_stop_words()))


def with_language(df: DataFrame, text: str, stop_words: Mapping[str, Sequence[str]] | None = None,
                  out: str = "language") -> DataFrame:
    """Add the language label, tokenising each row once.

    Tokens, then per-language hit counts, are separate projections; the
    optimizer keeps them apart because merging would copy the expensive
    expressions (lambda functions are not shared by subexpression
    elimination).
    """
    words = stop_words or default_stop_words()
    staged = df.withColumn("_tok", tokens(text))
    hits = {code: F.size(F.filter(F.col("_tok"), _in_list(ws))).alias(f"_h_{code}") for code, ws in words.items()}
    staged = staged.select("*", *hits.values()).drop("_tok")
    labelled = staged.withColumn(out, pick_language({c: F.col(f"_h_{c}") for c in words}))
    return labelled.drop(*[f"_h_{c}" for c in words])
