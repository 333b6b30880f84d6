"""Typed fields picked by position from delimited text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fields, java_split


class UnreadableLine(ValueError):
    """A line lacked a field or held a value that does not cast."""


def delimited_scan(
    lines: DataFrame,
    sep: str,
    fields: Sequence[tuple[int, str, str]],
    trim: bool = True,
    on_error: str = "fail",
) -> DataFrame:
    """Columns ``name`` of type ``type`` from field ``index`` of every line,
    split on ``sep`` the way Java's ``String.split`` does (trailing empty
    fields dropped), optionally trimmed of spaces.

    ``on_error`` decides what happens to a line with a missing field or a
    value that does not cast: ``"fail"`` raises ``UnreadableLine``,
    ``"null"`` keeps the line with NULLs, ``"drop"`` leaves it out.
    """
    if on_error not in ("fail", "null", "drop"):
        raise ValueError(f"on_error must be fail, null or drop, not {on_error!r}")
    parts = java_split(F.col("value"), sep)
    cols, ok = [], F.lit(True)
    for index, name, dtype in fields:
        raw = F.get(parts, index)
        if trim:
            raw = F.trim(raw)
        value = raw.try_cast(dtype)
        ok = ok & value.isNotNull()
        cols.append(value.alias(name))
    typed = lines.select(*cols, ok.alias("_ok"))
    if on_error == "fail":
        bad = typed.where(~F.col("_ok")).limit(1).count()
        if bad:
            raise UnreadableLine("a line has a missing field or a value that does not cast")
    if on_error == "drop":
        typed = typed.where(F.col("_ok"))
    return typed.drop("_ok")


def delimited_records(lines: DataFrame, sep: str, columns: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Lines with exactly one field for each of ``columns`` (name, type), and
    the lines set aside: ``(records, rejected)``.

    Empty fields count. Text stays as it is; whole numbers may stand between
    spaces. A line is also set aside if a field doesn't read as its type.
    """
    parts = fields(F.col("value"), sep)
    ok, typed = F.size(parts) == len(columns), []
    for i, (name, dtype) in enumerate(columns):
        field = F.get(parts, i)
        if dtype != "string":
            number = F.trim(field)
            field = F.when(number.rlike(r"^[+-]?[0-9]+\z"), number).try_cast(dtype)
            ok = ok & field.isNotNull()
        typed.append(field.alias(name))
    tagged = lines.select("value", F.coalesce(ok, F.lit(False)).alias("_ok"), F.struct(*typed).alias("_fields"))
    return tagged.where("_ok").select("_fields.*"), tagged.where("not _ok").select("value")
