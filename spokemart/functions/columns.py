"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def remembered(rule: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext for calls with only positional column names.

    Each expression node costs a round trip to the JVM, and every daily run needs hundreds.
    """

    @lru_cache(maxsize=64)
    def build_cached(_context: SparkContext, *names: str) -> Column:
        return rule(*names)

    @wraps(rule)
    def wrapper(*args: ColumnOrName, **kwargs: ColumnOrName) -> Column:
        if kwargs or not all(isinstance(arg, str) for arg in args):
            return rule(*args, **kwargs)
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper


def prevent_inlining(column: Column) -> Column:
    """Wrap a `withColumn` expression so that Spark does not inline it into downstream filters.

    Each inlined copy of a long expression is re-evaluated, in a method too large for the JVM to
    compile.
    """
    return F.explode_outer(F.array(column))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each named column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with zero, for counts produced by an outer join or an empty sum."""
    return F.coalesce(number, F.lit(0))


def first_match(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs; null if no condition matches."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def changed_fields(old: Column, new: Column, names: Iterable[str]) -> Column:
    """Return sorted, comma-separated names of the struct fields that differ (null-safe)."""
    changes = [F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(names)]
    return F.concat_ws(",", *changes)
