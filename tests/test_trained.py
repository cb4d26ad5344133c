"""Fitted models on labelled texts that they have not seen."""

import os

import pytest
from pyspark.sql import functions as F

from ripple.operators import trained
from ripple.plans import analytics


@pytest.fixture(scope="module")
def parts(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "labelled_texts.parquet"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    return rows.filter(~held_out), rows.filter(held_out)


def test_language_of_unseen_texts(parts):
    seen, unseen = parts
    model = trained.fit_language(seen)
    right = trained.detect_language(unseen.withColumnRenamed("language", "truth"), model)
    assert right.agg(F.avg((F.col("language") == F.col("truth")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark, parts):
    odd_rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !\n"), (4, "the music that they see\n")],
                                     "id int, text string")
    got = trained.detect_language(odd_rows, trained.fit_language(parts[0])).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, None, "unk"), (2, "", "unk"), (3, "12 !\n", "unk"),
                                       (4, "the music that they see\n", "en")]
    with pytest.raises(ValueError):
        trained.fit_language(parts[0].limit(0))


def test_sentiment_of_unseen_sentences(parts):
    seen, unseen = parts
    rows = unseen.dropna().select(F.col("text_id").alias("id"), "text", "language", F.col("sentiment").alias("truth"))
    got = trained.mean_sentiment(rows, trained.fit_sentiment(seen)).join(rows.select("id", "truth"), "id")
    close, exact = got.agg(F.avg((F.abs(F.col("sentiment") - F.col("truth")) <= 1).cast("int")),
                           F.avg((F.col("sentiment") == F.col("truth")).cast("int"))).first()
    assert close > 0.95 and exact > 0.75


def test_jobs_cover_all_comments(spark, odd):
    comments = spark.read.parquet(os.path.join(odd, "comments.parquet"))
    languages = analytics.learned_language(spark, odd)
    assert languages.count() == comments.count()
    scored = analytics.learned_sentiment(spark, odd)
    assert scored.filter("sentiment < 0 or sentiment > 4 or language not in ('en', 'it')").count() == 0
    assert scored.count() > 0
