"""Lexicon sentiment on a 0-4 scale, gated by language.

A text is split into sentences: maximal runs of characters other than ``.``,
``!`` and ``?`` that contain a letter.  A sentence's class is 2 plus the sum of
its tokens' lexicon weights, clamped to [0, 4].  A text's sentiment is the
unweighted mean of its sentence classes, and is defined only for the scored
languages (English and Italian) and when a sentence exists; otherwise NULL.

All of it is built from native column expressions (regular expressions,
higher-order array functions and hash-set membership), so it runs inside the
JVM with no Python worker.  A caller with a trained model can replace the
lexicon scorer through ``ripple.operators.learned``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripple.functions.language import TOKEN_PATTERN, default_stop_words, language
from ripple.functions.text import _col

SENTENCE_PATTERN = r"[^.!?]+"
LETTER_PATTERN = r"\p{L}"
SCORED_LANGUAGES = ("en", "it")

# Default token weights for English and Italian: positive words raise a
# sentence's class above the neutral 2, negative words lower it.
DEFAULT_LEXICON: dict[str, int] = {
    # English
    "love": 2, "loved": 2, "amazing": 2, "awesome": 2, "best": 2, "excellent": 2,
    "great": 1, "good": 1, "nice": 1, "fine": 1, "thanks": 1, "like": 1, "enjoyed": 1,
    "bad": -1, "boring": -1, "poor": -1, "sad": -1,
    "hate": -2, "terrible": -2, "awful": -2, "worst": -2, "horrible": -2,
    # Italian
    "bellissimo": 2, "ottimo": 2, "fantastico": 2, "adoro": 2,
    "bello": 1, "buono": 1, "bravo": 1, "grazie": 1,
    "male": -1, "noioso": -1, "brutto": -1,
    "odio": -2, "pessimo": -2, "schifo": -2, "orribile": -2,
}


@dataclass(frozen=True)
class TextScorer:
    """Parameters of language labelling and lexicon sentiment.

    ``stop_words`` maps language codes, in tie-break order, to word lists;
    ``lexicon`` maps lower-case tokens to weights; ``scored_languages`` are
    the codes that receive a sentiment.
    """

    stop_words: Mapping[str, Sequence[str]] = field(default_factory=default_stop_words)
    lexicon: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_LEXICON))
    scored_languages: Sequence[str] = SCORED_LANGUAGES

    def language(self, text: Column | str) -> Column:
        return language(text, self.stop_words)

    def weight(self, token: Column) -> Column:
        """Lexicon weight of a token: one hash-set test per distinct weight."""
        by_weight: dict[float, list[str]] = {}
        for word, w in self.lexicon.items():
            if w:
                by_weight.setdefault(w, []).append(word)
        expr = None
        for w, words in sorted(by_weight.items()):
            cond = token.isin(sorted(words))
            expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
        return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def sentences(text: Column | str) -> Column:
    """Array of the text's sentences, exactly as they appear (not trimmed)."""
    runs = F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 0)
    return F.filter(runs, lambda s: s.rlike(LETTER_PATTERN))


def sentence_class(sentence: Column, scorer: TextScorer) -> Column:
    """Class 0-4 of one sentence: 2 plus its token weights, clamped."""
    toks = F.regexp_extract_all(F.lower(sentence), F.lit(TOKEN_PATTERN), 0)
    total = F.aggregate(F.transform(toks, scorer.weight), F.lit(0.0),
                        lambda acc, w: acc + w.cast("double"))
    return F.least(F.greatest(total + F.lit(2.0), F.lit(0.0)), F.lit(4.0))


def sentence_classes(text: Column | str, scorer: TextScorer) -> Column:
    """Array of the classes of the text's sentences, in text order."""
    return F.transform(sentences(text), lambda s: sentence_class(s, scorer))


def mean_class(text: Column | str, scorer: TextScorer) -> Column:
    """Mean sentence class, NULL when the text has no sentence."""
    classes = sentence_classes(text, scorer)
    return F.try_divide(F.aggregate(classes, F.lit(0.0), lambda acc, c: acc + c),
                        F.size(classes).cast("double"))


def sentiment(text: Column | str, scorer: TextScorer | None = None,
              lang: Column | None = None) -> Column:
    """Sentiment 0-4 of a text, NULL outside the scored languages.

    Pass ``lang`` when the language is already a column, to avoid labelling
    twice.
    """
    sc = scorer or TextScorer()
    lang_col = lang if lang is not None else sc.language(text)
    return F.when(lang_col.isin(list(sc.scored_languages)), mean_class(text, sc))


def polarity_flags(score: Column | str) -> dict[str, Column]:
    """0/1 flags: positive (>= 3), neutral (= 2), negative (<= 1).

    Scores strictly between 1 and 2, or 2 and 3, carry no flag.
    """
    s = _col(score)
    return {
        "positive": F.when(s >= 3, 1).otherwise(0),
        "neutral": F.when(s == 2, 1).otherwise(0),
        "negative": F.when(s <= 1, 1).otherwise(0),
    }


def sentiment_class(score: Column | str) -> Column:
    """Three-way class: 0 if <= 1, 1 if exactly 2, otherwise 3 (1.5 is 3)."""
    s = _col(score)
    return F.when(s <= 1, F.lit(0)).when(s == 2, F.lit(1)).otherwise(F.lit(3)).cast("int")
