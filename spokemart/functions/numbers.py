"""Numeric parsing, formatting and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName, as_column, remembered

# A "station" with at least this many bikes is an operator's depot and would distort any total.
DEPOT_BIKES = 1000

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"


@remembered
def finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal string (padding and exponent allowed) as a finite double; null otherwise."""
    number = _parse_decimal(as_column(text))
    # Zero times infinity is NaN. Unlike a `when`, this lets Spark parse the text only once.
    return F.nanvl(number + number * 0, F.lit(None))


@remembered
def counter(text: ColumnOrName) -> Column:
    """Parse a decimal string as a 32-bit int, rounding half away from zero.

    Return null for non-numeric input or on overflow.
    """
    text = as_column(text)
    rounded = F.round(_parse_decimal(text)).try_cast("int")
    return F.when(text.rlike(r"^\d{1,9}\z"), text.try_cast("int")).otherwise(rounded)


def format_double(number: ColumnOrName) -> Column:
    """Format a finite double as Python does: `1.0`, `0.0005`, `5e-05`.

    Spark produces the same digits, but uses scientific notation below 1e-3 and from 1e7, whereas
    Python does so below 1e-4 and from 1e16. Spark also formats the exponent differently: `5.0E-5`.
    """
    magnitude = F.abs(number)
    text = as_column(number).cast("string")
    fixed_point = text.try_cast("decimal(38, 21)").cast("string")
    exponent = F.format_string(
        "e%+03d", F.substring_index(text, "E", -1).try_cast("int")
    )
    return (
        F.when(magnitude.between(1e-3, 1e6) | (magnitude == 0), text)
        .when(
            (magnitude >= 1e-4) & (magnitude < 1e16),
            F.regexp_replace(fixed_point, r"(\.\d+?)0+\z", "$1"),
        )
        .otherwise(F.concat(F.regexp_replace(text, r"(\.0)?E.*", ""), exponent))
    )


def round_half_even(number: ColumnOrName, decimals: int) -> Column:
    """Scale a double, round ties to even and scale back. Negative zero becomes zero."""
    scale = 10.0**decimals
    return F.rint(as_column(number) * scale) / scale + 0.0


def percent(
    part: ColumnOrName, total: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return `part` as a percentage of `total`, optionally rounded; null if `total` is zero."""
    percentage = F.try_divide(as_column(part) * 100.0, total)
    return percentage if decimals is None else round_half_even(percentage, decimals)


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer floor division, avoiding the precision loss of doubles."""
    return F.call_function("div", number - F.pmod(number, divisor), F.lit(divisor))


def total_docks(bikes: ColumnOrName, empty_docks: ColumnOrName) -> Column:
    """Add occupied and empty docks as a bigint, since two invalid counts can overflow an int."""
    return as_column(bikes).cast("bigint") + as_column(empty_docks)


def is_not_depot(bikes: ColumnOrName, depot_bikes: int = DEPOT_BIKES) -> Column:
    """Check that the count is below the depot threshold. Null and negative counts pass."""
    bikes = as_column(bikes)
    return bikes.isNull() | (bikes < depot_bikes)


def is_plausible_bike_count(bikes: ColumnOrName) -> Column:
    """Check that a reported count is non-negative and below the depot threshold."""
    return as_column(bikes).between(0, DEPOT_BIKES - 1)


def _parse_decimal(text: Column) -> Column:
    """Parse a decimal as a double, rejecting forms a plain cast accepts (`NaN`, `1d`, `0x1p3`)."""
    is_decimal = text.rlike(rf"^\s*+{DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\s*+\z")
    return F.when(is_decimal, text.try_cast("double"))
