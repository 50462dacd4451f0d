"""Price expressions.

Prices are parsed as doubles during cleaning and stored as ``DECIMAL(10,2)``
(local currency) and ``DECIMAL(10,4)`` (USD).  Spark's cast from double to
decimal goes through the shortest decimal text of the double and rounds half
away from zero, so ``1.005`` is stored as ``1.01``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestar.model import PRICE_KES_TYPE, PRICE_USD_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def storable(c: Column | str, dtype: T.DecimalType) -> Column:
    """The rounded decimal, or null when the double is infinite, NaN or too large."""
    c = _col(c)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c.try_cast(dtype))


def is_storable_price(c: Column | str, dtype: T.DecimalType) -> Column:
    """True when a non-null double fits the decimal type after rounding."""
    c = _col(c)
    return c.isNull() | storable(c, dtype).isNotNull()


def _strict(c: Column, dtype: T.DecimalType, name: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"{name} cannot be stored as {dtype.simpleString()}: "), c.cast("string")))
    return F.when(c.isNotNull(), F.coalesce(storable(c, dtype), error.cast(dtype)))


def to_price_kes(c: Column | str) -> Column:
    """Local price as stored; an unstorable value fails the query."""
    return _strict(_col(c), PRICE_KES_TYPE, "price")


def to_price_usd(c: Column | str) -> Column:
    """USD price as stored; an unstorable value fails the query."""
    return _strict(_col(c), PRICE_USD_TYPE, "usdprice")
