"""Rounding and exact-aggregation expressions.

Two kinds of rounding are used on purpose:

* ``rnd`` rounds one value the way the staging models do: scale by ``10^d`` in
  double precision, round to a whole number with halves away from zero, and
  scale back (with ``rint`` and an exact tie test rather than a per-row
  ``BigDecimal``). ``2.675`` becomes ``2.68`` (``2.675 * 100`` is exactly ``267.5``
  in double) while ``1.005`` becomes ``1.0``.
* Sums and means of many values are computed exactly on integers (values
  scaled by their number of decimal places) or decimals, and rounded once at
  the end. Summing doubles would make the result depend on the order in which
  partitions are merged, and a mean landing on a half would round differently
  from run to run.

All builders return Spark SQL expression text so the same definitions serve
DataFrame code (through ``F.expr``/``selectExpr``) and the SQL staging views.
"""

from __future__ import annotations



def pow10(places: int) -> str:
    """``10^places`` as a double literal."""
    return f"{10 ** places}D"


def round_half_away(y: str) -> str:
    """Round a double to a whole number, halves away from zero, in pure double arithmetic.

    ``rint`` gives the nearest whole number, which is unique except at exact
    halves; ``y - rint(y)`` is exact, so a half is detected exactly and moved
    away from zero. Same result as ``round(y, 0)``, without building a
    ``BigDecimal`` per row.
    """
    return f"(CASE WHEN abs(({y}) - rint({y})) = 0.5D THEN ({y}) + 0.5D * signum({y}) ELSE rint({y}) END)"


def rnd(expr: str, places: int) -> str:
    """Round ``expr`` to ``places`` decimals, scaling in double, halves away from zero.

    Adding ``0.0`` turns a negative zero into zero.
    """
    scale = pow10(places)
    return f"({round_half_away(f'(({expr}) * {scale})')} / {scale} + 0.0D)"


def scaled_long(expr: str, places: int) -> str:
    """A value that has at most ``places`` decimals, as the exact integer ``value * 10^places``.

    The scaled value lies within a rounding error of a whole number, so
    ``rint`` recovers it.
    """
    return f"CAST(rint(({expr}) * {pow10(places)}) AS BIGINT)"


def exact_decimal(expr: str, places: int = 6) -> str:
    """A stored double read as the decimal it prints as, kept to ``places`` decimals."""
    return f"CAST(({expr}) AS DECIMAL(24, {places}))"


def half_away_div(num: str, den: str) -> str:
    """``num / den`` rounded to a whole number, halves away from zero, for ``den > 0``.

    Uses integral division only, so it is exact for BIGINT and DECIMAL inputs.
    """
    twice_den = f"(({den}) + ({den}))"
    return (
        f"(CASE WHEN ({num}) >= 0 THEN (({num}) + ({num}) + ({den})) div {twice_den} "
        f"ELSE -((-({num}) - ({num}) + ({den})) div {twice_den}) END)"
    )


def rounded_mean(scaled_sum: str, count: str, value_places: int, out_places: int) -> str:
    """Exact mean of values kept as ``value * 10^value_places``, rounded to ``out_places``.

    Returns NULL when ``count`` is 0. For a DECIMAL sum pass ``value_places=0``.
    """
    if out_places >= value_places:
        num = f"({scaled_sum}) * {10 ** (out_places - value_places)}"
        den = f"({count})"
    else:
        num = f"({scaled_sum})"
        den = f"({count}) * {10 ** (value_places - out_places)}"
    return (
        f"(CASE WHEN ({count}) = 0 THEN NULL "
        f"ELSE CAST({half_away_div(num, den)} AS DOUBLE) / {pow10(out_places)} END)"
    )


def exact_ratio(num: str, den: str, num_places: int = 0, factor: int = 1) -> str:
    """``factor * num / (den * 10^num_places)`` in double from exact integer inputs.

    The single division rounds once, so the result is the double nearest to the
    exact quotient while both integers stay below 2^53. NULL when ``den`` is 0.
    """
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(({num}) * {factor} AS DOUBLE) / (CAST({den} AS DOUBLE) * {pow10(num_places)}) END)"
    )
