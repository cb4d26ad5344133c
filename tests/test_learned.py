"""Model-backed scoring against a direct Python computation on the comment table."""

from ripple.operators import learned


def _length_model():
    # A stand-in model made up for the test: long sentences are positive.
    return lambda sentences, languages: [4.0 if len(s.split()) > 4 else 1.0 for s in sentences]


def _first_letter_detector():
    # A stand-in detector made up for the test.
    return lambda texts: ["en" if t[:1].lower() in "aeiou" else "it" for t in texts]


def test_learned_scoring_matches_python(spark, odd):
    comments = spark.read.parquet(f"{odd}/comments.parquet").select("id", "text")
    labelled = learned.learned_language(comments, _first_letter_detector)
    scored = learned.learned_sentiment(labelled, _length_model).collect()
    assert len(scored) == comments.count()
    detect, model = _first_letter_detector(), _length_model()
    for row in scored:
        lang = detect([row.text or ""])[0]
        assert row.language == lang
        sents = learned.split_sentences(row.text)
        want = None
        if sents:
            classes = model(sents, [lang] * len(sents))
            want = sum(classes) / len(classes)
        assert (row.sentiment is None and want is None) or abs(row.sentiment - want) < 1e-9
