"""Unit expressions.

Commodity units name a package: a plain weight (``KG``), a counted weight
(``2 KG``, ``50 KG``, ``400 G``) or something that is not a weight (``L``,
``Dozen``, ``Head``).  Only weights convert to kilograms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional amount, then a weight symbol: kilograms or grams.
WEIGHT_UNIT = r"^([0-9]+(\.[0-9]+)?)?\s*(KG|G)$"


def kilograms_per_unit(unit: Column) -> Column:
    """Kilograms in one unit as a double; null for a unit that is no weight, or a weight of nothing."""
    text = F.upper(F.trim(unit))
    amount = F.regexp_extract(text, WEIGHT_UNIT, 1)
    symbol = F.regexp_extract(text, WEIGHT_UNIT, 3)
    count = F.when(amount == "", F.lit(1.0)).otherwise(F.nullif(amount.cast("double"), F.lit(0.0)))
    return (F.when(~text.rlike(WEIGHT_UNIT), F.lit(None).cast("double"))
            .when(symbol == "KG", count)
            .otherwise(count / F.lit(1000.0)))
