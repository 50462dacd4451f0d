"""Named views, database keys and running averages follow what loads do to a warehouse."""

from __future__ import annotations

import uuid

from pricestar.config import scratch_dir
from pricestar.operators import analytics
from pricestar.plans import load
from pricestar.plans import queries as q
from pricestar.sources.warehouse import FLAT_VIEW, CatalogWarehouse, GeneratedKeyWarehouse
from tests.rowcompare import as_multiset


def rows(frame):
    return as_multiset(map(tuple, frame.collect()))


def test_named_view_sees_later_loads(spark, sf_small):
    name = f"prices_{uuid.uuid4().hex[:8]}"
    wh = CatalogWarehouse(spark, name, location=scratch_dir(spark, name))
    q.copy_warehouse(q.warehouse_over(spark, sf_small), wh)
    wh.create_view()
    wh.create_view("shared_prices", shared=True)
    before = spark.sql(f"SELECT * FROM {FLAT_VIEW}").count()
    added = load.load_feed_batch(wh, q.price_reports(spark, sf_small)).metrics["facts_added"]
    assert added and spark.sql(f"SELECT * FROM {FLAT_VIEW}").count() == before + added
    assert rows(spark.table(f"{name}.shared_prices")) == rows(analytics.view_of(wh))
    region = spark.sql(f"SELECT region FROM {FLAT_VIEW} WHERE region IS NOT NULL").first()[0]
    assert rows(spark.sql(f"SELECT * FROM {FLAT_VIEW} WHERE region = '{region}'")) == rows(
        analytics.filter_by_region(analytics.view_of(wh), region))


def test_database_chooses_free_keys(spark, sf_small):
    url = f"jdbc:derby:memory:keys_{uuid.uuid4().hex[:8]};create=true"
    wh = GeneratedKeyWarehouse(spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, text_type=None)
    wh.create()
    stored = q.warehouse_over(spark, sf_small)
    q.copy_warehouse(stored, wh)
    feed = q.price_reports(spark, sf_small)
    facts = load.load_with_generated_keys(wh, feed)
    start = stored.last_id("fact_food_prices")
    load.load_feed_batch(stored, feed)
    dims = [wh.read(d.table) for d in wh.star.dimensions]
    assert rows(analytics.star_view(facts, *dims)) == rows(q.appended_view(stored, start))
    for table, key in wh.keys.items():
        ids = [r[0] for r in wh.read(table).select(key).collect()]
        assert len(ids) == len(set(ids)) == stored.read(table).count()
        assert wh.generates_free_key(table)
        assert wh.read(table).count() == len(ids)
    # Copied rows keep their ids, and a second load finds nothing new.
    assert not rows(q.table(spark, sf_small, "dim_location")) - rows(wh.read("dim_location"))
    assert load.load_with_generated_keys(wh, feed).count() == 0
