"""Each stage's decisions on the small tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        seen[name] = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        assert stage(spark, before.limit(0), odd).count() == 0
    assert sorted(seen.values(), reverse=True) == list(seen.values())
    assert seen["token encoding"] > 0.8 * spark.read.parquet(os.path.join(odd, "documents.parquet")).count()


def test_repeated_text_stays_once(spark):
    passage = " ".join(f"w{i}" for i in range(80))  # made up for the test
    docs = spark.createDataFrame([(4, passage), (2, passage), (7, "again and so on " * 40)], "doc_id long, text string")
    kept = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {2: passage.split(), 7: "again and so on".split()}


def test_columns_of_any_name_pass_the_language_stage(spark):
    """Made-up texts with columns named like those that the language model works with."""
    rows = [(i, text, lang, 7, "kept", "x", True) for i, (text, lang) in enumerate(
        [("the cat and the dog", "en"), ("el gato y el perro", "es"), ("12 !!", None)] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string, others string, "
                                 "has_letter boolean")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[1] != "12 !!"]
