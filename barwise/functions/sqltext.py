"""Text builders for the reference SQL that tests run on DuckDB.

The reference SQL states what a query returns in plain SQL over the landed
tables; tests compare the Spark job against it. These helpers keep the IEEE
division and rolling-window rules identical across those statements.
"""

from __future__ import annotations


def sql_div(a: str, b: str) -> str:
    """``a / b`` with ``x/0 = ±Infinity`` and ``0/0`` missing."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) "
        f"WHEN ({b}) = 0 AND ({a}) > 0 THEN 'Infinity'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-Infinity'::DOUBLE END)"
    )


def sql_finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def sql_rolling(agg: str, x: str, n: int, partition: str, order: str) -> str:
    """``agg(x)`` over the last ``n`` rows, missing unless all ``n`` are finite."""
    frame = f"OVER (PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    v = sql_finite(x)
    return f"(CASE WHEN count({v}) {frame} = {n} THEN {agg}({v}) {frame} END)"


def sql_round2(x: str) -> str:
    """Half-to-even rounding of ``x * 100``, scaled back."""
    return f"(round_even(({x}) * 100, 0) / 100)"


def sql_nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"
