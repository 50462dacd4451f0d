"""Whole-warehouse loads of a given feed DataFrame, summarized.

These take any raw feed (with or without locators) and build a new warehouse
under the checkpoint folder, so they serve both first loads of a new feed and
end-to-end checks of the loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.config import checkpoint_root, scratch_dir
from pricestar.model import FOOD_PRICE_STAR
from pricestar.operators import analytics
from pricestar.plans import load
from pricestar.sources.warehouse import ParquetWarehouse


def new_empty_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """A new warehouse with the five tables created empty."""
    checkpoint_root(spark)
    wh = ParquetWarehouse(spark, scratch_dir(spark, "warehouse"), new=True)
    load.create_star_schema(wh)
    return wh


def initial_load_summary(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Load a feed into empty tables; one row of stage counts, table sizes and price sums."""
    wh = new_empty_warehouse(spark)
    report = load.initial_load(wh, feed)
    sizes = {spec.table: wh.read(spec.table).count() for spec in FOOD_PRICE_STAR.dimensions}
    facts = wh.read(FOOD_PRICE_STAR.fact_table).agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("price_kes").cast("decimal(20,2)").alias("sum_price_kes"),
        F.sum("price_usd").cast("decimal(20,4)").alias("sum_price_usd"))
    m = report.metrics
    return facts.select(
        F.lit(m["rows_read"]).cast("long").alias("raw_rows"),
        F.lit(m["rows_complete"]).cast("long").alias("complete_rows"),
        F.lit(m["rows_staged"]).cast("long").alias("staged_rows"),
        F.lit(sizes["dim_date"]).cast("long").alias("dates"),
        F.lit(sizes["dim_location"]).cast("long").alias("locations"),
        F.lit(sizes["dim_commodity"]).cast("long").alias("commodities"),
        F.lit(sizes["dim_market_type"]).cast("long").alias("market_types"),
        "facts", "sum_price_kes", "sum_price_usd")


def avg_price_after_initial_load(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Load a feed into empty tables, then average local prices per commodity over the view."""
    wh = new_empty_warehouse(spark)
    load.initial_load(wh, feed)
    return analytics.avg_price_by_commodity(analytics.view_of(wh))


def overlapping_load_summary(spark: SparkSession, batch_a: DataFrame, batch_b: DataFrame) -> DataFrame:
    """Load batch A into empty tables, then batch B incrementally; what B adds."""
    wh = new_empty_warehouse(spark)
    first = load.initial_load(wh, batch_a)
    second = load.load_feed_batch(wh, batch_b)
    return spark.createDataFrame(
        [(first.metrics["rows_staged"], second.metrics["rows_staged"], second.metrics["facts_added"])],
        "a_staged bigint, b_staged bigint, b_added bigint")
