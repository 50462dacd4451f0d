"""Column expressions used by the loader and the checks.

Every function returns a built-in Spark ``Column`` so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from pricestar.functions.dates import day_of, is_valid_date, parse_day
from pricestar.functions.prices import is_storable_price, to_price_kes, to_price_usd, storable
from pricestar.functions.text import clean_commodity, is_missing, null_if_missing, strip_whitespace
from pricestar.functions.units import kilograms_per_unit

__all__ = [
    "clean_commodity", "day_of", "is_missing", "is_storable_price", "is_valid_date", "kilograms_per_unit",
    "null_if_missing", "parse_day", "storable", "strip_whitespace", "to_price_kes",
    "to_price_usd",
]
