"""Column expressions shared by every report.

Money is summed as decimals and rounded half up, so that totals do not depend
on summation order. Ratios of counts or units are computed exactly to a fixed
number of places with integer arithmetic, so that a value is never rounded
twice. Ratios of money, and means of ratios, are divided once in double
precision.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"
RATIO = "decimal(18,4)"

# Income cut points of the customer bands, in currency: below the first is
# "very low", then "low", "mid", "high", and from the last on "very high".
DEFAULT_INCOME_CUTS = (30000, 60000, 90000, 120000)
INCOME_BANDS = ("very low", "low", "mid", "high", "very high")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str, unit_amount: Column | str) -> Column:
    """Quantity times a unit price or cost, as a wide decimal; NULL if either is NULL."""
    return (col(quantity).cast("decimal(10,0)") * col(unit_amount)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Exact decimal sum of money; NULL when every term is NULL."""
    return F.sum(col(amount)).cast(MONEY)


def markup_pct(revenue: Column | str, cost: Column | str) -> Column:
    """(revenue - cost) x 100 / cost in double precision; NULL if cost is 0 or NULL."""
    r = col(revenue).cast("double")
    c = col(cost).cast("double")
    return F.when(c.isNull() | (c == 0), F.lit(None).cast("double")).otherwise((r - c) * 100.0 / c)


def markup_whole(revenue: Column | str, cost: Column | str) -> Column:
    """(revenue - cost) x 100 / cost rounded half up to a whole number, from the exact quotient."""
    r, c = col(revenue).cast(MONEY), col(cost).cast(MONEY)
    return exact_ratio((r - c) * 10000, c * 10000, 0, percent=True).cast("bigint")


def round_whole(value: Column | str) -> Column:
    """Round half up (away from zero) to a whole number, as bigint."""
    return F.round(col(value), 0).cast("bigint")


def exact_ratio(numerator: Column | str, denominator: Column | str, digits: int = 4,
                percent: bool = False) -> Column:
    """numerator / denominator (x 100 if ``percent``) rounded half up to ``digits`` places.

    Computed as an integer division on exact decimals, so the quotient is rounded
    once, from its exact value. NULL when the denominator is 0 or NULL.
    """
    n = col(numerator).cast("decimal(38,0)")
    d = col(denominator).cast("decimal(38,0)")
    scale = 10 ** digits * (100 if percent else 1)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    doubled = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast("decimal(38,0)")
    divisor = F.abs(d) * F.lit(2)
    # Decimal division keeps six places; without the remainder there is nothing to round.
    units = ((doubled - doubled % divisor) / divisor).cast("decimal(38,0)") * sign
    value = (units * F.lit(Decimal(1).scaleb(-digits))).cast(RATIO)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(RATIO)).otherwise(value)


def double_ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator x scale / denominator in double precision; NULL if the denominator is 0 or NULL."""
    n = col(numerator).cast("double")
    d = col(denominator).cast("double")
    expr = n * scale / d if scale != 1.0 else n / d
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(expr)


def income_band(income: Column | str, cuts: Sequence[float] = DEFAULT_INCOME_CUTS) -> Column:
    """Band an income by four ascending cut points; a value on a cut goes to the upper band."""
    if len(cuts) != 4 or list(cuts) != sorted(cuts):
        raise ValueError("income cuts must be four ascending values")
    x = col(income)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts, INCOME_BANDS[:4]):
        expr = expr.when(x < F.lit(Decimal(str(cut))), F.lit(label))
    return expr.otherwise(F.lit(INCOME_BANDS[4]))


def price_band(price: Column | str, low: float, high: float, null_band: str | None = None) -> Column:
    """'low' below ``low``, 'mid' from ``low`` to ``high`` inclusive, 'high' above.

    A NULL price gets ``null_band`` (NULL by default).
    """
    x = col(price)
    lo = F.lit(Decimal(str(low)))
    hi = F.lit(Decimal(str(high)))
    return (F.when(x.isNull(), F.lit(null_band).cast("string"))
            .when(x < lo, F.lit("low"))
            .when(x <= hi, F.lit("mid"))
            .otherwise(F.lit("high")))


Period = tuple[_dt.date | str | None, _dt.date | str | None] | None


def _as_date(value) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def period_bounds(period: Period) -> tuple[_dt.date | None, _dt.date | None]:
    if period is None:
        return None, None
    start, end = period
    return _as_date(start), _as_date(end)


def in_period(date: Column | str, period: Period) -> Column | None:
    """Inclusive date-range predicate, or None for all time.

    Written as comparisons on the date column, so that a scan of a stored table
    can skip files and row groups; a filter above an aggregate reads everything.
    """
    start, end = period_bounds(period)
    if start is None and end is None:
        return None
    d = col(date)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond


def in_year(date: Column | str, year: int) -> Column:
    """Calendar-year predicate as a date range (prunable), not year(date) = y."""
    d = col(date)
    return (d >= F.lit(_dt.date(year, 1, 1))) & (d <= F.lit(_dt.date(year, 12, 31)))
