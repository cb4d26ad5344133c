"""Column expressions shared by the jobs; all run inside the JVM."""

from ripple.functions.text import has_country, has_link, tag_count, word_count
from ripple.functions.times import duration_seconds, epoch_millis, utc_date, utc_day
from ripple.functions.ids import author_id
from ripple.functions.stats import burstiness, ratio_or_zero
from ripple.functions.language import default_stop_words, language, tokens
from ripple.functions.sentiment import (
    DEFAULT_LEXICON,
    TextScorer,
    polarity_flags,
    sentence_classes,
    sentences,
    sentiment,
    sentiment_class,
)

__all__ = [
    "DEFAULT_LEXICON", "TextScorer", "author_id", "burstiness", "default_stop_words",
    "duration_seconds", "epoch_millis", "has_country", "has_link", "language",
    "polarity_flags", "ratio_or_zero", "sentence_classes", "sentences", "sentiment",
    "sentiment_class", "tag_count", "tokens", "utc_date", "utc_day", "word_count",
]
