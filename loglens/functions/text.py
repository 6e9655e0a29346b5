"""Splitting and tokenising text columns with the exact rules of the log jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


_REGEX_META = set(".$|()[]{}^?*+\\")


def _literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally.

    One-character separators are written so that Java's ``String.split`` takes its
    non-regex fast path.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return "\\Q" + sep + "\\E"


def strip_bom(col: Column) -> Column:
    """Removes one leading byte-order mark (U+FEFF)."""
    return F.when(col.startswith(BOM), F.substring(col, 2, 2147483647)).otherwise(col)


def split_fields(col: Column, sep: str) -> Column:
    """Splits on ``sep`` and drops trailing empty fields, like Java's ``String.split``.

    Empty pieces before or between separators are kept; a text that is empty as given yields
    one empty field, and a non-empty text made only of separators yields none.
    """
    if len(sep) == 1:
        stripped = F.rtrim(col, F.lit(sep))
    else:
        stripped = F.regexp_replace(col, "(?:" + _literal_pattern(sep) + ")+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _literal_pattern(sep)))
    )


def space_tokens(col: Column) -> Column:
    """Word tokens of a line: trailing U+0020 removed, then split at every single space.

    Only the space character separates (tabs stay inside tokens); case, punctuation and
    Unicode are kept. An empty line gives one empty token, an all-space line none.
    """
    return split_fields(col, " ")


def is_ascii_integer(col: Column) -> Column:
    """True when the text is one or more ASCII digits and fits in a signed 64-bit integer."""
    return col.rlike("^[0-9]+\\z") & col.try_cast("bigint").isNotNull()


def ascii_integer(col: Column) -> Column:
    """The text as a bigint when it is made only of ASCII digits, else null."""
    return F.when(col.rlike("^[0-9]+\\z"), col.try_cast("bigint"))


def signed_integer(col: Column, dtype: str = "bigint") -> Column:
    """An optional '-' followed only by ASCII digits, read as an integer; anything else is null."""
    return F.when(col.rlike("^-?[0-9]+\\z"), col.try_cast(dtype))


def second_token(col: Column) -> Column:
    """The second space-separated token of a line (trailing spaces removed), or null."""
    return F.try_element_at(space_tokens(col), F.lit(2))
