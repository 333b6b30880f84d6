"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are separated by runs of space, tab, line feed, vertical tab, form feed and return.
SPACES = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The text's words, unchanged and in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_total(text: Column) -> Column:
    """How many words the text has, as a long."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside a lambda the optimizer may put a column's whole expression in
    place of its name, and so compute it once for each array element; the
    bound variable of an outer lambda can't be replaced that way.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that share a doc_id but not a text; null-safe."""
    return F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("null")), F.coalesce(text, F.lit("")), text.isNull())
