"""Normalization of boolean flags and lists that feeds send as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName, as_column, remembered


@remembered
def flag(text: ColumnOrName) -> Column:
    """Parse `1`/`true` and `0`/`false` as booleans, ignoring case and padding; null otherwise.

    A boolean cast would also accept `yes` and `t`, hiding values the quality gate must catch.
    """
    text = as_column(text)
    is_true = text.rlike(r"(?i)^ *(1|true) *\z")
    is_false = text.rlike(r"(?i)^ *(0|false) *\z")
    return F.when(is_true, True).when(is_false, False)


@remembered
def trimmed_list(items: ColumnOrName) -> Column:
    """Trim each element, preserving order, duplicates and nulls. A null array becomes empty."""
    return F.transform(F.coalesce(items, F.array()), lambda item: F.trim(item))
