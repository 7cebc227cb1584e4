"""Exact money arithmetic.

Floating-point sums depend on summation order, which is nondeterministic on a cluster and can flip a label at a
threshold boundary. Amounts are therefore summed as decimals and cast to doubles only for output.

Large amounts are never silently dropped. Sums that are stored or re-aggregated have 38 digits of precision, six of them
overflow headroom; output-only sums are split into high and low parts and have 58. An amount too large for its sum is
treated as corrupt and fails the job at the ``amount_range`` gate with an error message that identifies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(38,6)"
# Type of a single term in a MONEY_TYPE sum: an amount below 1e26.
SUMMAND_TYPE = "decimal(32,6)"
AMOUNT_GATE = "amount_range"

# The low part of a wide sum holds the last 20 digits before the decimal point; the high part holds the leading digits.
_LOW_DIGITS = 20
_UNIT = f"{10**_LOW_DIGITS}BD"


def _range_error_sql(amount: str, origin: str | None) -> str:
    message = f"concat_ws(' ', '{AMOUNT_GATE}: {amount} is', string({amount}), 'in ' || {origin or 'NULL'})"
    return f"raise_error({message})"


def cast_money_sql(amount: str, origin: str | None = None) -> str:
    """Build SQL that casts an amount column to decimal. ``origin`` is SQL that identifies the row in range errors."""
    on_overflow = f"IF({amount} IS NULL, NULL, {_range_error_sql(amount, origin)})"
    return f"CAST(coalesce(try_cast({amount} AS {SUMMAND_TYPE}), {on_overflow}) AS {MONEY_TYPE})"


def exact_sum(amount: str, where: str | None = None) -> Column:
    """Return the decimal sum of an amount column, optionally filtered by a SQL predicate; 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"coalesce(sum({cast_money_sql(amount)}){filter_clause}, 0)")


def wide_sum(amount: str, where: str = "true", origin: str | None = None) -> Column:
    """Sum a column of doubles below 1e46 exactly and return the nearest double; 0 if there are no values."""
    is_large = f"abs({amount}) >= 1e{_LOW_DIGITS}"
    digits = f"printf('%.0f', {amount})"
    low_digits = f"IF({amount} < 0, '-', '') || right({digits}, {_LOW_DIGITS})"
    high_digits = f"left({digits}, length({digits}) - {_LOW_DIGITS})"
    low_term = f"IF({is_large}, CAST({low_digits} AS {MONEY_TYPE}), CAST({amount} AS {MONEY_TYPE}))"
    high_term = f"coalesce(try_cast({high_digits} AS decimal(26,0)), {_range_error_sql(amount, origin)})"
    low_sum = f"coalesce(sum(IF({where}, {low_term}, NULL)), 0)"
    high_sum = f"sum(IF({where} AND {is_large}, {high_term}, NULL))"

    def propagate_carry(sign: str) -> tuple[str, str]:
        """Return SQL for the high and low parts of the sum or its negation, with the low part in ``[0, _UNIT)``."""
        remainder = f"pmod({sign}{low_sum}, {_UNIT})"
        return (
            f"({sign}{high_sum} + ({sign}{low_sum} - {remainder}) DIV {_UNIT})",
            f"lpad(string({remainder}), {_LOW_DIGITS + 7}, '0')",
        )

    (high, low), (negated_high, negated_low) = propagate_carry("+"), propagate_carry(
        "-"
    )
    return expr(
        f"""CASE WHEN {high_sum} IS NULL THEN double({low_sum}) WHEN {high} >= 0 THEN double({high} || {low})
                 ELSE -double({negated_high} || {negated_low}) END"""
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output. Call this only after all aggregation is done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
