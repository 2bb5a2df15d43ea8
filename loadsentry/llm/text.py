"""Column expressions over text that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
# Everything in ASCII that is neither a letter nor a digit.
NON_WORD_RUN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Letters outside A-Z that full lower-casing would change.
OTHER_CAPITALS = r"[[\p{IsUppercase}\p{Lt}]&&[^A-Z]]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Functions over arrays evaluate an outer expression again for each element;
    binding it to a lambda variable first keeps them linear.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` is much faster than ``translate`` and does the same unless the
    text holds other capital letters.
    """
    return F.when(text.rlike(OTHER_CAPITALS), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def blank_words(text: Column) -> Column:
    """The text's runs of anything but ASCII white space; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``max_rows`` rows; else leave the join to Spark.

    Counts ``df``, so it should be small to compute or already written.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


WORD_EDGES = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def plain_words(text: Column) -> Column:
    """The text's runs of ASCII letters, digits and any other character beyond ASCII; an empty array if it has none."""
    trimmed = F.btrim(text, F.lit(WORD_EDGES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, NON_WORD_RUN)).otherwise(F.array().cast("array<string>"))
