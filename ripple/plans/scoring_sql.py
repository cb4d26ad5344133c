"""DuckDB renderings of language labelling and lexicon sentiment.

They mirror ``ripple.functions.language`` and ``ripple.functions.sentiment``
so that reference SQL can state what scored jobs return.
"""

from __future__ import annotations

from ripple.functions.language import TOKEN_PATTERN, default_stop_words
from ripple.functions.sentiment import DEFAULT_LEXICON, LETTER_PATTERN, SENTENCE_PATTERN, SCORED_LANGUAGES


def _quote(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words)))


def language_sql(text: str) -> str:
    """CASE expression giving the stop-word language of ``text``."""
    lists = default_stop_words()
    toks = f"regexp_extract_all(lower({text}), '{TOKEN_PATTERN}')"
    hits = {code: f"len(list_filter({toks}, lambda t: t IN ({_quote(ws)})))" for code, ws in lists.items()}
    inner = ", ".join(f"{expr} AS h_{code}" for code, expr in hits.items())
    best = "greatest(" + ", ".join(f"h.h_{c}" for c in hits) + ")"
    cases = " ".join(f"WHEN h.h_{c} = {best} THEN '{c}'" for c in hits)
    return f"(SELECT CASE WHEN {best} <= 0 THEN 'unk' {cases} ELSE 'unk' END FROM (SELECT {inner}) h)"


def weight_sql(token: str) -> str:
    by_weight: dict[float, list[str]] = {}
    for word, w in DEFAULT_LEXICON.items():
        if w:
            by_weight.setdefault(w, []).append(word)
    cases = " ".join(f"WHEN {token} IN ({_quote(ws)}) THEN {w}" for w, ws in sorted(by_weight.items()))
    return f"(CASE {cases} ELSE 0 END)"


def sentences_sql(text: str) -> str:
    return (f"list_filter(regexp_extract_all({text}, '{SENTENCE_PATTERN}'), "
            f"lambda s: regexp_matches(s, '{LETTER_PATTERN}'))")


def class_sql(sentence: str) -> str:
    toks = f"regexp_extract_all(lower({sentence}), '{TOKEN_PATTERN}')"
    total = f"coalesce(list_sum(list_transform({toks}, lambda t: {weight_sql('t')})), 0)"
    return f"least(greatest(2.0 + {total}, 0.0), 4.0)::DOUBLE"


def mean_class_sql(text: str) -> str:
    classes = f"list_transform({sentences_sql(text)}, lambda x: {class_sql('x')})"
    return f"(list_sum({classes}) / nullif(len({classes}), 0))::DOUBLE"


def sentiment_sql(text: str, language: str) -> str:
    langs = ", ".join(f"'{c}'" for c in SCORED_LANGUAGES)
    return f"(CASE WHEN {language} IN ({langs}) THEN {mean_class_sql(text)} END)"


def word_count_sql(text: str) -> str:
    return (f"(CASE WHEN {text} = '' THEN 1 WHEN rtrim({text}, ' ') = '' THEN 0 "
            f"ELSE len(string_split(rtrim({text}, ' '), ' ')) END)::INTEGER")


def utc_day_sql(millis: str) -> str:
    return f"strftime(make_timestamp({millis} * 1000), '%Y-%m-%d')"


def scored_comments_cte(columns: str = "*") -> str:
    """CTEs ``lang_comments`` and ``scored_comments`` over the comments view."""
    return (
        f"lang_comments AS (SELECT {columns}, {language_sql('text')} AS language FROM comments), "
        f"scored_comments AS (SELECT *, {sentiment_sql('text', 'language')} AS sentiment, "
        f"{word_count_sql('text')} AS textLength FROM lang_comments)"
    )
