"""Column expressions shared by the bar operators.

Everything here builds plain Spark ``Column`` expressions, so it stays inside
whole-stage code generation. The helpers pin down the numeric rules the bar
analytics depend on:

* missing values: ``NaN`` and ``NULL`` mean the same thing, ``±Infinity`` is a value;
* division follows IEEE 754: ``x/0`` is ``±Infinity`` and ``0/0`` is missing, so
  ANSI mode never raises;
* rounding scales first and then rounds half to even on the scaled value;
* a rolling statistic needs a full window of finite values.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F



def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


# The price columns of a bar, in their usual order.
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Map ``NaN`` to ``NULL``; everything else, infinities included, passes through."""
    return F.nanvl(col(c), F.lit(None))  # states ``c`` once, which keeps nested formulas short


def finite_or_null(c: str | Column) -> Column:
    """Keep finite values only; ``NaN`` and ``±Infinity`` become ``NULL``."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != pos_inf()), c)


def div(a: str | Column, b: str | Column) -> Column:
    """IEEE division: ``x/0`` is ``±Infinity``, ``0/0`` and ``NaN`` results are ``NULL``."""
    a, b = col(a), col(b)
    return (
        F.when(b != 0, nan_to_null(a / b))
        .when((b == 0) & (a > 0), pos_inf())
        .when((b == 0) & (a < 0), neg_inf())
    )


def ln_ratio(a: str | Column, b: str | Column) -> Column:
    """``ln(a / b)`` with ``ln(0) = -Infinity`` and ``ln(Infinity) = Infinity``."""
    r = div(a, b)
    return F.when(r == 0, neg_inf()).when(r == pos_inf(), pos_inf()).when(r > 0, F.ln(r))


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Scale by ``10**scale``, round half to even, scale back.

    This is ``rint(x * 100) / 100``: 1.015 gives 1.01 and 0.125 gives 0.12, where
    Spark's ``round`` and ``bround`` on the unscaled value would give 1.02.
    ``NaN`` gives ``NULL``; infinities stay.
    """
    f = float(10**scale)
    return nan_to_null(F.rint(col(c) * f) / f)


def rolling(agg, x: str | Column, n: int, window: WindowSpec) -> Column:
    """Aggregate over a frame of ``n`` rows, ``NULL`` unless all ``n`` values are finite.

    ``window`` must already be framed ``rowsBetween(-(n - 1), 0)``.
    """
    v = finite_or_null(x)
    return F.when(F.count(v).over(window) == n, agg(v).over(window))


def _over_whole_frame(agg, x: str | Column, n: int, window: WindowSpec) -> Column:
    """Like :func:`rolling` for aggregates that turn ``NaN`` if any value is. A sliding frame
    takes up all its rows again for every row, so their values are not counted there."""
    v = F.coalesce(finite_or_null(x), F.lit(float("nan")))
    rows_so_far = F.row_number().over(window.rowsBetween(Window.unboundedPreceding, 0))
    return F.when(rows_so_far >= n, nan_to_null(agg(v).over(window)))


def rolling_mean(x: str | Column, n: int, window: WindowSpec) -> Column:
    """Mean over a frame of ``n`` rows, ``NULL`` unless all ``n`` values are finite."""
    return _over_whole_frame(F.sum, x, n, window) / n


def rolling_deviation(x: str | Column, n: int, window: WindowSpec) -> Column:
    """Sample deviation over a frame of ``n`` rows, ``NULL`` unless all ``n`` values are finite."""
    return _over_whole_frame(F.stddev_samp, x, n, window)


def rows_frame(window: WindowSpec, n: int) -> WindowSpec:
    """The trailing frame of ``n`` rows, the current row included."""
    return window.rowsBetween(-(n - 1), 0)


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a naive ``datetime`` or ``date``, free of any
    time-zone conversion."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(value, "hour") else value.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp_ntz(F.lit(text))
