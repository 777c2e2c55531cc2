"""Helpers that write portable SQL text for the warehouse's reference queries.

The reference queries restate each job in plain SQL over the same tables, as an independent
statement of what the job returns. They need the same exact rules as the jobs: doubles become
decimals through their shortest text, and a mean is an exact integer quotient rounded half away
from zero.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], select: str) -> str:
    """``WITH name AS (body), ... select``."""
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes)
    return f"WITH {parts}\n{select}"


def double_to_decimal(expr: str, precision: int, scale: int) -> str:
    """A double as a decimal, converted through its shortest text and rounded half away from zero."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL({precision},{scale}))"


def unscaled(decimal_expr: str, scale: int) -> str:
    """The integer ``value * 10^scale`` of a decimal with at most ``scale`` places, as HUGEINT."""
    if scale == 0:
        return f"CAST({decimal_expr} AS HUGEINT)"
    return f"CAST(CAST({decimal_expr} AS DECIMAL(26,{scale})) * CAST({10**scale} AS DECIMAL({scale + 1},0)) AS HUGEINT)"


def rounded_quotient(numerator: str, denominator: str, places: int) -> str:
    """``numerator / denominator`` for HUGEINT operands, rounded half away from zero to an integer,
    then shifted right by ``places`` decimal places, as DECIMAL(38, places)."""
    n, d = numerator, denominator
    whole = f"(CASE WHEN {n} < 0 THEN -1 ELSE 1 END) * ((2 * abs({n}) + {d}) // (2 * {d}))"
    if places == 0:
        value = f"CAST({whole} AS DECIMAL(38,0))"
    else:
        value = f"CAST(CAST({whole} AS DECIMAL(30,0)) * CAST(0.{'0' * (places - 1)}1 AS DECIMAL({places + 1},{places})) AS DECIMAL(38,{places}))"
    return f"(CASE WHEN {d} > 0 THEN {value} END)"


def exact_mean_sql(decimal_expr: str, scale: int, places: int, times: int = 1) -> str:
    """Mean of a decimal (or integer, scale 0) expression times ``times``, rounded half away from
    zero to ``places``: the exact sum over the count of non-NULL values."""
    total = f"sum({unscaled(decimal_expr, scale)})"
    n = f"({total} * {times * 10**places})"
    d = f"(CAST(count({decimal_expr}) AS HUGEINT) * {10**scale})"
    return rounded_quotient(n, d, places)


def ratio_sql(numerator: str, denominator: str, places: int, times: int = 1) -> str:
    """``numerator * times / denominator`` for integer expressions, rounded half away from zero."""
    n = f"(CAST({numerator} AS HUGEINT) * {times * 10**places})"
    d = f"CAST({denominator} AS HUGEINT)"
    return rounded_quotient(n, d, places)
