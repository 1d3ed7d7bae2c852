"""Array-valued columns: filtering one array by another, scaling, exploding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unseen_scaled(df: DataFrame, seen: str, candidates: str, weight: str,
                  key: str = "item_id", value: str = "rating") -> DataFrame:
    """One row per candidate whose ``key`` is not in the ``seen`` array, with its
    ``value`` multiplied by ``weight``.

    ``candidates`` is an array of structs holding ``key`` and ``value``.  The
    filter, the scaling and the explode are built-in array functions, so the
    work stays inside generated code.
    """
    kept = F.filter(F.col(candidates),
                    lambda c: ~F.array_contains(F.col(seen), c[key]))
    scaled = F.transform(kept, lambda c: F.struct(c[key].alias(key),
                                                  (c[value] * F.col(weight)).alias("score")))
    others = [c for c in df.columns if c not in (seen, candidates)]
    return df.select(*others, F.inline(scaled))


def sorted_set(col: Column) -> Column:
    """Distinct non-null elements, ascending."""
    return F.array_sort(F.array_distinct(F.filter(col, lambda x: x.isNotNull())))
