"""Text splitting and validation with the rules of JVM string handling.

Java's ``String.split`` drops trailing empty pieces while Spark's ``split``
keeps them, and Java's ``trim`` removes every character up to U+0020 while
Spark's removes only spaces.  These helpers give the JVM answers with
built-in expressions, so they stay inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() and our "blank" test treat as white space.
CONTROL_AND_SPACE = "[\\x{0}-\\x{20}]"
SIGNED_INT = r"^[+-]?[0-9]+\z"


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split on the literal ``sep``; drop trailing empty pieces, keep inner ones.

    A value that is empty or made only of separators gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = re.escape(sep)
    stripped = F.regexp_replace(c, rf"(?:{quoted})+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1))


def split_all(col: Column | str, sep: str) -> Column:
    """Split on the literal ``sep`` keeping every piece, trailing empty ones too."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def jvm_trim(col: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends, as Java's trim does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{CONTROL_AND_SPACE}+|{CONTROL_AND_SPACE}+\\z", "")


def is_blank(col: Column | str) -> Column:
    """True for an empty value or one made only of characters up to U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(f"^{CONTROL_AND_SPACE}*\\z")


def strict_int(col: Column | str, type_name: str = "int") -> Column:
    """Signed ASCII integer text to a number; null for anything else or on overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(SIGNED_INT), c.try_cast(type_name))


def escape_field(col: Column | str, sep: str) -> Column:
    """Text as one field of one line: backslashes, ``sep`` and line breaks are written as
    ``\\\\``, ``\\s``, ``\\n`` and ``\\r``, and null as ``\\N``."""
    c = F.col(col) if isinstance(col, str) else col
    for plain, escaped in (("\\", "\\\\"), (sep, "\\s"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return F.coalesce(c, F.lit("\\N"))


def unescape_field(col: Column, sep: str) -> Column:
    """The text that ``escape_field`` wrote."""
    def restore(piece: Column) -> Column:
        for plain, escaped in ((sep, "\\s"), ("\n", "\\n"), ("\r", "\\r")):
            piece = F.replace(piece, F.lit(escaped), F.lit(plain))
        return piece

    text = F.array_join(F.transform(F.split(col, r"\\\\", -1), restore), "\\")
    return F.when(col == "\\N", F.lit(None)).when(F.contains(col, F.lit("\\")), text).otherwise(col)
