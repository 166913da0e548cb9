"""Column expressions shared by every operator.

Money is kept as exact decimals until the last projection.  Ratios are
rounded half away from zero on the exact fraction: both sides are scaled to
integers and divided with an integer rounding formula, so no intermediate
quotient is ever cut to a fixed number of places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Statuses that make a loan part of the live book.
LIVE_STATUSES = ("Active", "NPA")
NPA_STATUS = "NPA"

# One crore is one hundred lakhs; loan money is in lakhs, company money in crores.
LAKHS_PER_CRORE = 100

_CENT = Decimal("0.01")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period(year: str | Column = "year", month: str | Column = "month") -> Column:
    """'YYYY-MM' label with a zero-padded month."""
    return F.concat(
        col(year).cast("string"), F.lit("-"), F.lpad(col(month).cast("string"), 2, "0")
    )


def ordinal(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Month ordinal year * 12 + month, for ordering and month arithmetic."""
    return col(year) * 12 + col(month)


def is_live(status: str | Column = "status", live=LIVE_STATUSES) -> Column:
    """Exact, case- and space-sensitive membership in the live statuses."""
    return col(status).isin(*live)


def is_npa(status: str | Column = "status") -> Column:
    return col(status) == F.lit(NPA_STATUS)


def to_crores(lakhs: str | Column) -> Column:
    """Exact lakhs to crores: multiply by the decimal 0.01."""
    return col(lakhs) * F.lit(_CENT)


def dec(value) -> Column:
    """A decimal literal, never a double."""
    return F.lit(Decimal(str(value)))


def r2(c: str | Column) -> Column:
    """Round half away from zero to 2 places (exact on decimals)."""
    return F.round(col(c), 2)


def r4(c: str | Column) -> Column:
    return F.round(col(c), 4)


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def _units(c: Column, scale: int) -> Column:
    """The decimal `c` times 10**scale as an exact integer-valued decimal(38,0)."""
    scaled = c.cast(DecimalType(30, scale)) * F.lit(Decimal(10**scale))
    return scaled.cast(DecimalType(38, 0))


def _idiv(x: Column, y: Column) -> Column:
    """Exact floor(x / y) for non-negative integer-valued decimals, y > 0."""
    return ((x - x % y) / y).cast(DecimalType(38, 0))


def rounded_ratio(
    num: str | Column,
    den: str | Column,
    *,
    multiplier: int = 1,
    places: int = 2,
    scale: int = 2,
) -> Column:
    """round_half_away(multiplier * num / den, places) as an exact decimal.

    `scale` is the largest number of fractional digits of num and den.  The
    result is null when den is zero or null.
    """
    n = _units(col(num), scale)
    d = _units(col(den), scale)
    k = F.lit(Decimal(multiplier * 10**places))
    q = _idiv(F.abs(n) * k * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed * F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, value.cast(DecimalType(38, places)))


def pct(num: str | Column, den: str | Column, *, places: int = 2, scale: int = 2) -> Column:
    """round(100 * num / den, places); null when den is 0 or null."""
    return rounded_ratio(num, den, multiplier=100, places=places, scale=scale)


def exact_mean(total: str | Column, count: str | Column, *, places: int = 2, scale: int = 2) -> Column:
    """round(total / count, places) exactly; null when count is 0."""
    return rounded_ratio(total, col(count).cast(DecimalType(20, 0)), places=places, scale=scale)


def emi(principal: str | Column, annual_rate_pct: str | Column, term: int = 36) -> Column:
    """Level instalment r2(P*i / (1 - (1+i)^-term)), i = rate / 1200.

    P / term when the rate is 0, 0 when P is 0, null when P or the rate is
    null.  The power needs floating point, so the instalment is computed in
    doubles and rounded back to a 2-place decimal.
    """
    p = col(principal)
    rate = col(annual_rate_pct)
    i = rate.cast("double") / 1200.0
    level = p.cast("double") * i / (1.0 - F.pow(1.0 + i, float(-term)))
    flat = p / F.lit(Decimal(term))
    out = (
        F.when(p.isNull() | rate.isNull(), F.lit(None))
        .when(p == 0, F.lit(Decimal("0.00")))
        .when(rate == 0, F.round(flat, 2))
        .otherwise(F.round(level.cast(DecimalType(38, 10)), 2))
    )
    return out.cast(DecimalType(18, 2))
