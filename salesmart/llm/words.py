"""Words as the corpus operators count them: runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
#: A word with the white space that follows it; joined, these give the text back from its first word on.
WORD_AND_GAP = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often
    ``use`` mentions it, also inside the lambdas of array functions."""
    return F.transform(F.array(value), use)[0]
