"""Comment language, sentence and sentiment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.language import with_language
from ripple.functions.sentiment import (
    TextScorer,
    polarity_flags,
    sentence_class,
    sentence_classes,
    sentences,
    sentiment_class,
)
from ripple.functions.text import word_count
from ripple.functions.times import utc_date
from ripple.schemas import columns

COMMENT_COLUMNS = columns("comment")


def with_scores(df: DataFrame, text: str = "text", scorer: TextScorer | None = None,
                sentiment_col: str = "sentiment", language_col: str | None = None) -> DataFrame:
    """Add the text's sentiment (NULL outside the scored languages).

    Tokens, language, sentence classes and their mean are staged as
    separate projections so each is computed once per row; only rows in a
    scored language are split into sentences.  ``language_col`` also keeps
    the language label.
    """
    sc = scorer or TextScorer()
    lang = language_col or "_lang"
    labelled = with_language(df, text, sc.stop_words, out=lang)
    classes = F.when(F.col(lang).isin(list(sc.scored_languages)), sentence_classes(F.col(text), sc))
    staged = labelled.withColumn("_cls", classes)
    total = F.aggregate(F.col("_cls"), F.lit(0.0), lambda acc, c: acc + c)
    scored = staged.withColumn(sentiment_col, F.try_divide(total, F.size("_cls").cast("double"))).drop("_cls")
    return scored if language_col else scored.drop(lang)


def scored_only(df: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Rows that received a sentiment score."""
    return df.filter(F.col(sentiment_col).isNotNull())


def _materialize_scores(df: DataFrame, cols: list[str]) -> DataFrame:
    """Stop the optimizer from copying score expressions into a later filter.

    A filter on a computed score would otherwise be pushed below the
    projection with the whole scoring expression inlined, scoring each row
    twice.  A one-row generator per input row is a plan node filters cannot
    cross.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.array(packed)))


def comment_view(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """Scored comments: the nine comment columns, ``sentiment`` and ``textLength``.

    Only rows in a scored language with at least one sentence are kept;
    repeated rows stay repeated.
    """
    scored = with_scores(comments.select(*COMMENT_COLUMNS), scorer=scorer)
    scored = scored.withColumn("textLength", word_count("text"))
    out = COMMENT_COLUMNS + ["sentiment", "textLength"]
    return scored_only(_materialize_scores(scored, out))


def comment_language(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """``id`` and ``language`` for every comment row."""
    sc = scorer or TextScorer()
    return with_language(comments.select("id", "text"), "text", sc.stop_words).select("id", "language")


def sentence_scores(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """One row per sentence of each comment in a scored language.

    Columns ``id``, ``sentenceNo`` (from 0 in text order), ``sentence`` (as it
    appears) and ``class`` (0-4).
    """
    sc = scorer or TextScorer()
    labelled = _materialize_scores(
        with_language(comments.select("id", "text"), "text", sc.stop_words), ["id", "text", "language"])
    kept = labelled.filter(F.col("language").isin(list(sc.scored_languages)))
    exploded = kept.select("id", F.posexplode(sentences(F.col("text"))).alias("sentenceNo", "sentence"))
    return exploded.select(
        "id", F.col("sentenceNo").cast("int").alias("sentenceNo"), "sentence",
        sentence_class(F.col("sentence"), sc).alias("class"))


def comment_sentiment_class(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """``id``, ``sentiment`` and the three-way ``sentimentClass`` of scored rows."""
    scored = with_scores(comments.select("id", "text"), scorer=scorer)
    scored = scored_only(_materialize_scores(scored, ["id", "sentiment"]))
    return scored.select("id", "sentiment", sentiment_class("sentiment").alias("sentimentClass"))


def reaction_counts(arrived: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """Comments and their mood per ``dataset`` and UTC day of arrival (``timestamp``).

    All figures are sums, so those of separate batches add up.
    """
    day = utc_date(F.unix_millis("timestamp")).alias("day")
    scored = with_scores(arrived.select("dataset", day, "text"), scorer=scorer)
    scored = _materialize_scores(scored, ["dataset", "day", "sentiment"])
    return scored.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("comments"), F.count("sentiment").alias("scored"),
        *[F.sum(flag).alias(name) for name, flag in polarity_flags("sentiment").items()],
        F.sum("sentiment").alias("total"))
