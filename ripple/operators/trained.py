"""Language and sentiment models fitted on labelled texts with Spark ML.

Fitting and scoring both run as DataFrame jobs inside the JVM.  A model made elsewhere plugs in through
``ripple.operators.learned`` instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions.language import UNKNOWN_LANGUAGE, tokens
from ripple.functions.sentiment import LETTER_PATTERN, SCORED_LANGUAGES, sentences

FEATURES = 1 << 16


class LanguageModel(NamedTuple):
    """Language codes in the order of the model's classes, and the fitted stages."""

    languages: list[str]
    stages: PipelineModel


def fit_language(labelled: DataFrame) -> LanguageModel:
    """Fit naive Bayes over runs of three characters on the ``text, language`` rows without NULLs.

    A text labelled more than once with the same language counts once.
    """
    rows = labelled.select("text", "language").dropna().distinct()
    languages = sorted(r.language for r in rows.select("language").distinct().collect())
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    label = F.array_position(F.array(*map(F.lit, languages)), F.col("language")) - 1
    stages = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_letters", pattern=r"(?s).", gaps=False, toLowercase=True),
        NGram(n=3, inputCol="_letters", outputCol="_grams"),
        HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_class", probabilityCol="",
                   rawPredictionCol=""),
    ])
    return LanguageModel(languages, stages.fit(rows.withColumn("_label", label.cast("double"))))


def detect_language(df: DataFrame, model: LanguageModel, out: str = "language") -> DataFrame:
    """Add the likeliest language of the column ``text``; ``unk`` where it is NULL or has no letter."""
    has_letter = F.coalesce(F.col("text").rlike(LETTER_PATTERN), F.lit(False))
    scored = model.stages.transform(df.withColumn("_has_letter", has_letter).withColumn("_text", F.col("text"))
                                    .withColumn("text", F.coalesce("text", F.lit(""))))
    code = F.element_at(F.array(*map(F.lit, model.languages)), F.col("_class").cast("int") + 1)
    kept = [F.col("_text").alias("text") if c == "text" else F.col(c) for c in df.columns if c != out]
    return scored.select(*kept, F.when(F.col("_has_letter"), code).otherwise(UNKNOWN_LANGUAGE).alias(out))


def _words(text: Column, language: Column) -> Column:
    """The text's words, each marked with the language, so that every language has weights of its own."""
    return F.transform(tokens(text), lambda word: F.concat(language, F.lit(":"), word))


def fit_sentiment(labelled: DataFrame) -> PipelineModel:
    """Fit a five-class sentence model on the ``text, language, sentiment`` rows without NULLs."""
    rows = labelled.select("text", "language", "sentiment").dropna().distinct()
    rows = rows.select(_words(F.col("text"), F.col("language")).alias("_words"),
                       F.col("sentiment").cast("double").alias("_label"))
    return Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_class", family="multinomial",
                           regParam=0.002, maxIter=100, probabilityCol="", rawPredictionCol=""),
    ]).fit(rows)


def mean_sentiment(comments: DataFrame, model: PipelineModel,
                   languages: tuple[str, ...] = SCORED_LANGUAGES) -> DataFrame:
    """Mean class (0 to 4) of the sentences of each comment in one of ``languages``.

    Takes ``id, text, language`` and returns ``id, language, sentences, sentiment``, one row per id and language.
    Copies of a comment weigh alike, so they leave its mean as it is; ``sentences`` counts different sentences.
    Comments without a sentence have no row.
    """
    found = F.when(F.col("language").isin(list(languages)), sentences(F.col("text")))
    rows = comments.select("id", "language", F.explode(found).alias("sentence"))
    rows = rows.withColumn("_words", _words(F.col("sentence"), F.col("language")))
    return model.transform(rows).groupBy("id", "language").agg(
        F.count_distinct("sentence").alias("sentences"), F.avg("_class").alias("sentiment"))
