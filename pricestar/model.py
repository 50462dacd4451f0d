"""Data model of the food-price star schema.

A feed row is a price observation of one commodity at one market on one day.
The warehouse holds four dimensions (date, location, commodity, market type),
each with a surrogate key and a natural key, and one fact table that points at
them and carries the two prices.  The loader is generic over
:class:`DimensionSpec`; :data:`FOOD_PRICE_STAR` is the food-price instance.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns that only locate a feed row in its source file; they never count as
# feed fields in null-dropping or deduplication.
SOURCE_FILE = "source_file"
LINE_NO = "line_no"
LOCATOR_COLUMNS = (SOURCE_FILE, LINE_NO)

# The sixteen fields of a feed CSV, in file order.
FEED_COLUMNS = (
    "date", "admin1", "admin2", "market", "market_id", "latitude", "longitude",
    "category", "commodity", "commodity_id", "unit", "priceflag", "pricetype",
    "currency", "price", "usdprice",
)

# Feed columns a load cannot run without.
REQUIRED_COLUMNS = (
    "date", "admin1", "admin2", "market", "category", "commodity", "unit",
    "pricetype", "price", "usdprice",
)

# Feed columns parsed as numbers during cleaning; all others stay text.
PRICE_COLUMNS = ("price", "usdprice")

# Values a feed field uses for "missing" (the default NA tokens of the pandas CSV
# reader), in addition to an empty field.  Matching is exact.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The token deleted from commodity names, with the whitespace around it.
COUNTRY_TOKEN = "Kenya"

# Warehouse decimal types of the two measures.
PRICE_KES_TYPE = T.DecimalType(10, 2)
PRICE_USD_TYPE = T.DecimalType(10, 4)


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension table.

    ``natural_key`` names the table's key columns; ``source`` maps each of them
    to the staging column it is loaded from; ``attributes`` are further columns
    the table stores (derived or left null on load).
    """

    table: str
    surrogate_key: str
    natural_key: tuple[str, ...]
    source: dict[str, str]
    schema: T.StructType
    label: str


DATE_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("date_value", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("admin1", T.StringType()),
    T.StructField("admin2", T.StringType()),
    T.StructField("market", T.StringType()),
])

COMMODITY_SCHEMA = T.StructType([
    T.StructField("commodity_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("commodity_name", T.StringType()),
    T.StructField("unit", T.StringType()),
])

MARKET_TYPE_SCHEMA = T.StructType([
    T.StructField("market_type_id", T.LongType()),
    T.StructField("market_type", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("market_type_id", T.LongType()),
    T.StructField("price_kes", PRICE_KES_TYPE),
    T.StructField("price_usd", PRICE_USD_TYPE),
])

DATE_DIM = DimensionSpec(
    table="dim_date", surrogate_key="date_id", natural_key=("date_value",),
    source={"date_value": "date_value"}, schema=DATE_SCHEMA, label="date",
)
LOCATION_DIM = DimensionSpec(
    table="dim_location", surrogate_key="location_id",
    natural_key=("admin1", "admin2", "market"),
    source={"admin1": "admin1", "admin2": "admin2", "market": "market"},
    schema=LOCATION_SCHEMA, label="location",
)
COMMODITY_DIM = DimensionSpec(
    table="dim_commodity", surrogate_key="commodity_id",
    natural_key=("category", "commodity_name", "unit"),
    source={"category": "category", "commodity_name": "commodity", "unit": "unit"},
    schema=COMMODITY_SCHEMA, label="commodity",
)
MARKET_TYPE_DIM = DimensionSpec(
    table="dim_market_type", surrogate_key="market_type_id",
    natural_key=("market_type",), source={"market_type": "pricetype"},
    schema=MARKET_TYPE_SCHEMA, label="market_type",
)


@dataclass(frozen=True)
class StarSpec:
    """A star schema: dimensions in lookup order, the fact table and its measures."""

    dimensions: tuple[DimensionSpec, ...]
    fact_table: str
    fact_key: str
    fact_schema: T.StructType
    measures: dict[str, tuple[str, T.DecimalType]] = field(default_factory=dict)

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        return tuple(d.surrogate_key for d in self.dimensions)

    def schemas(self) -> dict[str, T.StructType]:
        out = {d.table: d.schema for d in self.dimensions}
        out[self.fact_table] = self.fact_schema
        return out


FOOD_PRICE_STAR = StarSpec(
    dimensions=(DATE_DIM, LOCATION_DIM, COMMODITY_DIM, MARKET_TYPE_DIM),
    fact_table="fact_food_prices",
    fact_key="fact_id",
    fact_schema=FACT_SCHEMA,
    measures={"price_kes": ("price", PRICE_KES_TYPE), "price_usd": ("usdprice", PRICE_USD_TYPE)},
)

# Columns of the flat view, in order.
VIEW_COLUMNS = (
    "date_value", "region", "admin1", "admin2", "market", "category",
    "commodity_name", "unit", "market_type", "price_kes", "price_usd",
)

# A grain in readable form: the natural keys of the four dimensions.
GRAIN_COLUMNS = (
    "date_value", "admin1", "admin2", "market", "category", "commodity_name",
    "unit", "market_type",
)
