"""Size features of text and array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str) -> Column:
    """Pieces of the text split on single spaces, trailing spaces removed.

    Follows the classic ``split(" ")`` rule: the empty string gives 1, a text of
    spaces only gives 0, leading and repeated spaces add empty pieces, and
    newlines do not split.  NULL gives NULL.  Returns an int.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when(t == "", F.lit(1))
            .when(trimmed == "", F.lit(0))
            .otherwise(F.size(F.split(trimmed, " ")))
            .cast("int"))


def tag_count(tags: Column | str) -> Column:
    """Number of elements of an array column, as an int (NULL for NULL)."""
    return F.array_size(_col(tags)).cast("int")


def has_link(text: Column | str) -> Column:
    """True when the text holds the lower-case substring ``https``.

    ``http://`` is not a link, and the bare word ``https`` is one.
    """
    return _col(text).contains("https")


def has_country(country: Column | str) -> Column:
    """True unless the country is NULL; an empty string counts as a country."""
    return _col(country).isNotNull()
