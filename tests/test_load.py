"""Loads checked against figures and laws that were worked out without the library."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricestar.config import materialize
from pricestar.model import FOOD_PRICE_STAR, LINE_NO, SOURCE_FILE
from pricestar.operators import analytics, staging
from pricestar.operators.busy_keys import look_up
from pricestar.operators.facts import batch_days, date_blocks
from pricestar.plans import load, queries
from pricestar.sources.warehouse import ParquetWarehouse
from tests.rowcompare import as_multiset

# Made-up batches.  The first has a padded header, a copy that shows only after cleaning, two prices on one
# grain, ties in rounding, a country token inside a name, and a missing value in a column that isn't loaded.
FIRST = """date, admin1 ,admin2,market,category,commodity,commodity_id,unit,pricetype,price,usdprice,note
#date,#adm1,#adm2,#market,#category,#item,#code,#unit,#type,#value,#usd,#note
2020-01-15,Coast,Mombasa,Kongowea,cereals,Maize Kenya,51,KG,Retail,50,0.5,ok
2020-01-15,Coast,Mombasa,Kongowea,cereals,Maize,51,KG,Retail,50.0,0.50,ok
2020-01-15,Coast,Mombasa,Kongowea,cereals,Maize,51,KG,Retail,52,0.52,ok
2020-02-15,North Eastern,Garissa,Garissa,cereals,Maize,51,90 KG,Wholesale,3600,36,ok
2020-02-15,North Eastern,Garissa,Garissa,pulses,"Beans, dry",66,KG,Retail,1.005,0.01005,ok
2020-02-15,Coast,Mombasa,Kongowea,cereals,Rice Kenya white,70,KG,Retail,120,1.2,ok
2020-02-15,Coast,,Kongowea,cereals,Maize,51,KG,Retail,55,0.55,ok
2020-02-15,Coast,Mombasa,Kongowea,cereals,Maize,51,KG,Retail,56,0.56,N/A"""
# The second has a new price for a stored grain, which is ignored, a new day and a new market.
SECOND = """date,admin1,admin2,market,category,commodity,commodity_id,unit,pricetype,price,usdprice,note
#date,#adm1,#adm2,#market,#category,#item,#code,#unit,#type,#value,#usd,#note
2020-01-15,Coast,Mombasa,Kongowea,cereals,Maize,51,KG,Retail,99,0.99,ok
2020-03-15,Coast,Mombasa,Kongowea,cereals,Maize,51,KG,Retail,58,0.58,ok
2020-03-15,Nyanza,Kisumu,Kibuye,pulses,"Beans, dry",66,KG,Retail,101,1.01,ok"""


def csv_lines(spark, name, text):
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(text.split("\n"), 1)],
                                 "file_name string, line_no bigint, text string")


def averages(wh):
    view = analytics.view_of(wh)
    return {r.commodity_name: r[1] for r in analytics.avg_price_by_commodity(view).collect()}


def test_second_load_of_a_batch_adds_nothing(spark, sf_small):
    first = {r.metric: r.value for r in queries.load_feed_batch(spark, sf_small).collect()}
    again = {r.metric: r.value for r in queries.reload_feed_batch(spark, sf_small).collect()}
    same = ["rows_read", "rows_complete", "rows_staged"]
    assert [again[m] for m in same] == [first[m] for m in same] and first["facts_added"] > 0
    assert {m for m, v in again.items() if v == 0} >= {"dates_added", "locations_added", "commodities_added", "market_types_added",
                                                       "facts_added", "facts_orphaned"}
    assert again["facts_already_stored"] == again["facts_resolved"]


def test_facts_of_a_first_load_joined_back_are_the_feed(spark, sf_small, scratch):
    raw = spark.read.parquet(f"{sf_small}/price_reports.parquet")
    wh = ParquetWarehouse(spark, str(scratch / "wh"), new=True)
    load.initial_load(wh, raw)
    facts = wh.read("fact_food_prices")
    n = facts.count()
    assert (facts.agg(F.min("fact_id"), F.max("fact_id"), F.countDistinct("fact_id")).first()) == (1, n, n)
    for spec in FOOD_PRICE_STAR.dimensions:
        facts = facts.join(wh.read(spec.table), spec.surrogate_key)
    cents = F.round(F.col("price").cast("decimal(30,10)"), 2)
    names = ["admin1", "admin2", "market", "category", "commodity_name", "unit", "market_type"]
    sources = ["admin1", "admin2", "market", "category", "commodity", "unit", "pricetype"]
    staged = staging.extract_and_clean(raw)
    assert as_multiset(facts.select(F.col("date_value").cast("string"), *names, F.col("price_kes").cast("decimal(12,2)")).collect()) == \
        as_multiset(staged.select(F.substring("date", 1, 10), *sources, cents.cast("decimal(12,2)")).collect())


def test_numbered_files_change_no_position(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/price_reports.parquet")
    rows_read, files = staging.survey_files(raw)
    assert rows_read == raw.where("line_no <> 2").count()
    cleaned = staging.cleaned_rows(raw)
    numbered = staging.deduplicate(cleaned, "copies", files)
    assert as_multiset(numbered.collect()) == as_multiset(staging.deduplicate(cleaned, "copies").collect())
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_days_of_a_batch_are_parsed_once_per_text(spark):
    staged = spark.range(1000).select(F.lit("2020-01-15 08:30").alias("date")).union(spark.createDataFrame([("2020-02-15",)], "date string"))
    dates = spark.sql("SELECT 40L AS date_id, DATE'2020-01-15' AS date_value UNION ALL SELECT 70L, DATE'2020-02-15' UNION ALL SELECT 71L, DATE'2020-03-15'")
    days = batch_days(staged, dates)
    assert sorted(r.date_id for r in days.collect()) == [40, 70] and sorted(date_blocks(days)) == [1, 2]


def test_rows_of_a_busy_market_are_spread_over_tasks(spark):
    # Made-up rows: half of them report one market, some name none or one that isn't stored.
    rows = spark.range(40_000).select(
        F.lit("feed.csv").alias(SOURCE_FILE), F.col("id").alias(LINE_NO), F.lit("North").alias("admin1"),
        F.expr("CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 101 = 0 THEN NULL ELSE 'm' || id % 997 END").alias("market"))
    members = spark.range(990).select(F.col("id").alias("location_id"), F.lit("North").alias("admin1"), F.concat(F.lit("m"), "id").alias("market"))
    # Two members share the busy key, so each of its rows is found twice.
    members = members.union(spark.createDataFrame([(2000, "North", "busy"), (2001, "North", "busy")], members.schema))
    keys, adaptive = ["admin1", "market"], spark.conf.get("spark.sql.adaptive.enabled")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    expected = as_multiset(rows.join(members, keys, "left").collect())
    assert as_multiset(look_up(rows, members, keys).collect()) == expected
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = look_up(rows, members, keys, most_broadcast=0)
        assert as_multiset(found.collect()) == expected
        per_task = sorted(r[1] for r in found.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(per_task) == 8 and per_task[-1] <= 2 * per_task[4]
