"""Identifier clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripple.functions.text import _col

UNKNOWN_AUTHOR = "unk"


def author_id(value: Column | str) -> Column:
    """A comment author's channel id, or ``unk`` when missing or malformed.

    Valid ids are non-empty and made of ASCII letters, digits, ``_`` and ``-``.
    """
    v = _col(value)
    return F.when(v.rlike(r"^[A-Za-z0-9_-]+\z"), v).otherwise(F.lit(UNKNOWN_AUTHOR))
