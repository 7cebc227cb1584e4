"""Build wide projections from SQL strings, which takes one JVM call per column rather than one per operator."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a ``name -> SQL`` mapping to ``selectExpr`` arguments."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a ``name -> SQL`` mapping to aliased columns for ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in to_select_exprs(expressions)]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return to_aliased_columns({name: f"sum({name})" for name in names})


def struct_sql(**fields: object) -> str:
    """Build SQL for a named struct whose field values are SQL expressions."""
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def inline_sql(structs: Iterable[str]) -> str:
    """Build SQL that explodes each input row into one row per struct, with the struct's fields as columns."""
    return f"inline({array_sql(structs)})"
