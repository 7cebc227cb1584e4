"""Reference implementations of the queries in plain DuckDB SQL over the base tables.

The statements favour clarity over speed and share no logic with the Spark code, so tests can compare the two
implementations. Each file is one ``SELECT`` and may reference other files by name. Macros such as ``$amount(column)``
expand to the snippets below. ``$query(name, table=other)`` expands to a full statement with table overrides applied.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_PARSE_NUMBER_SQL = r"""CASE WHEN regexp_full_match(@, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
    AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END"""
_STRIP_WHITESPACE_SQL = r"regexp_replace(@, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')"
_STRIP_QUOTES_SQL = _STRIP_WHITESPACE_SQL.replace(
    "@",
    f"""trim(trim({_STRIP_WHITESPACE_SQL.replace("@", "coalesce(@, '')")}, '"'), '''')""",
)

SNIPPETS = {
    "id": "trim(@, '''')",
    "order_id": r"""regexp_extract(trim(trim(concat(@, ''), ''''), '"'), '(?s)[^\s\x0b].*')""",
    "free_text": """replace(trim(concat(@, ''), '"'), '""', '"')""",
    "amount": _PARSE_NUMBER_SQL.replace(
        "@", "replace(trim(coalesce(@, '0'), ''''), ',', '')"
    ),
    "level": f"TRY_CAST(round({_PARSE_NUMBER_SQL}) AS INTEGER)",
    "day": r"""CASE WHEN regexp_full_match(@, ' *\d{4}(-\d\d?-|/\d\d?/)\d\d? *')
    THEN try_strptime(replace(trim(@), '/', '-'), '%Y-%m-%d')::DATE END""",
    "time": r"""CASE WHEN regexp_full_match(@, ' *\d{4}(-\d\d?-|/\d\d?/)\d\d? +\d\d?:\d\d?:\d\d? *')
    THEN try_strptime(replace(trim(@), '/', '-'), '%Y-%m-%d %H:%M:%S') END""",
    "exact": "coalesce(TRY_CAST(@ AS DECIMAL(38, 6)), 0)",
    "strip": _STRIP_WHITESPACE_SQL.replace("@", "coalesce(@, '')"),
    "contact": rf"regexp_replace({_STRIP_QUOTES_SQL}, '^(\d+)\.0$', '\1')",
}


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _expand_macro(call: re.Match) -> str:
    macro_name, arguments = call.groups()
    if macro_name != "query":
        return SNIPPETS[macro_name].replace("@", arguments)
    name, *overrides = (argument.strip() for argument in arguments.split(","))
    return f"({build_statement(name, **dict(override.split('=') for override in overrides))})"


def build_statement(name: str, **table_overrides: str) -> str:
    """Build a self-contained statement with its SQL file dependencies prepended as common table expressions."""
    query_names, ctes = set(names()), {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        sql = re.sub(
            r"\b(FROM|JOIN) (\w+)",
            lambda match: f"{match[1]} {table_overrides.get(match[2], match[2])}",
            sql,
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in query_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(r"\$(\w+)\(([^()]*)\)", _expand_macro, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
