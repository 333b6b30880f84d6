"""Splitting that follows Java's ``String.split`` and line readers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(line: Column, sep: str) -> Column:
    """Split on a literal separator keeping every empty field.

    An empty line is one empty field, as a line reader would give it.
    """
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.split(line, re.escape(sep), -1))


def java_split(line: Column, sep: str) -> Column:
    """Split like Java's ``line.split(sep)`` for a one-character separator.

    Leading and inner empty tokens stay, trailing ones are dropped; an empty
    line gives one empty token and a line of only separators gives none.
    """
    pat = re.escape(sep)
    stripped = F.regexp_replace(line, f"(?:{pat})+\\z", "")
    return _split_stripped(line, stripped, pat)


def text_lines(text: Column) -> Column:
    """Lines of a text split at ``\\n``; a final ``\\n`` starts no extra line."""
    stripped = F.regexp_replace(text, "\n\\z", "")
    return F.when(stripped == "", F.array(F.lit(""))).otherwise(F.split(stripped, "\n", -1))


# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \t\n\x0b\x0c\r]"


def java_split_class(line: Column, char_class: str) -> Column:
    """``java_split`` for a one-character class such as ``WHITESPACE``."""
    stripped = F.regexp_replace(line, f"{char_class}+\\z", "")
    return _split_stripped(line, stripped, char_class)


def _split_stripped(line: Column, stripped: Column, pattern: str) -> Column:
    empty = F.array().cast("array<string>")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, pattern, -1))
    )


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased text split at every single whitespace character, Java
    style: leading and inner empty tokens kept, trailing ones dropped."""
    return java_split_class(F.lower(text), WHITESPACE)


def word_tokens(text: Column) -> Column:
    """Lower-cased text split at every character other than ASCII letters,
    digits and underscore, without empty tokens."""
    return F.filter(F.split(F.lower(text), "[^a-zA-Z0-9_]", -1), lambda t: t != "")


def found_words(text: Column, pattern: str = r"\p{L}+") -> Column:
    """Lower-cased words that match ``pattern``, in order; by default the
    longest runs of letters of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0))


def line_words(text: Column) -> Column:
    """All words of a text: lines at ``\\n``, then single spaces, Java style."""
    return F.flatten(F.transform(text_lines(text), lambda line: java_split(line, " ")))
