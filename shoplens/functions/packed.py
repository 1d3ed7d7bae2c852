"""Packed ``name=value|name=value`` records and comma-separated id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import split_all, split_keep_inner


def packed_entries(col: Column, sep: str = "|", assign: str = "=") -> Column:
    """Array of (name, value) structs of the entries that split into exactly two parts.

    Pieces follow JVM splitting (trailing empty pieces dropped), so ``a=`` is
    a one-part entry and is skipped like ``a`` and ``a=b=c``.
    """
    entries = split_keep_inner(col, sep)
    parts = F.transform(entries, lambda e: split_keep_inner(e, assign))
    pairs = F.filter(parts, lambda p: F.size(p) == 2)
    return F.transform(pairs, lambda p: F.struct(p[0].alias("name"), p[1].alias("value")))


def packed_field(entries: Column, name: str) -> Column:
    """Value of the first entry called ``name``; null when absent."""
    return F.get(F.filter(entries, lambda e: e["name"] == F.lit(name)), 0)["value"]


def update_packed_field(col: Column, field: str, value: str, sep: str = "|",
                        assign: str = "=") -> Column:
    """Replace the value of every ``field`` entry; never add one; keep order and the rest."""
    entries = split_all(col, sep)
    new = F.transform(entries, lambda e: F.when(
        (F.instr(e, assign) > 0) & (F.substring_index(e, assign, 1) == F.lit(field)),
        F.lit(f"{field}{assign}{value}")).otherwise(e))
    return F.array_join(new, sep)
