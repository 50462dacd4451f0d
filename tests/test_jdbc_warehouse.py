"""A warehouse kept in a JDBC database loads exactly as one kept in Parquet folders."""

from __future__ import annotations

import uuid

from pricestar.plans import load
from pricestar.plans import queries as q
from pricestar.sources.warehouse import JdbcWarehouse
from tests.rowcompare import as_multiset, diff


def derby_warehouse(spark, read_partitions=1):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:12]};create=true"
    return JdbcWarehouse(spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                         text_type=None, read_partitions=read_partitions)


def test_jdbc_load_leaves_the_tables_of_a_parquet_load(spark, sf_small):
    feed = q.price_reports(spark, sf_small)
    in_files = q.warehouse_over(spark, sf_small)
    in_db = derby_warehouse(spark, read_partitions=3)
    q.copy_warehouse(q.warehouse_over(spark, sf_small), in_db)

    by_files = load.load_feed_batch(in_files, feed).metrics
    by_db = load.load_feed_batch(in_db, feed).metrics
    assert by_db == by_files
    assert by_files["facts_added"] > 0

    for name in q.WAREHOUSE_TABLES:
        got = [tuple(r) for r in in_db.read(name).collect()]
        expected = [tuple(r) for r in in_files.read(name).collect()]
        assert as_multiset(got) == as_multiset(expected), f"{name}\n{diff(got, expected)}"


def test_partitioned_read_returns_every_row_once(spark, sf_small):
    wh = derby_warehouse(spark, read_partitions=4)
    facts = q.table(spark, sf_small, "fact_food_prices")
    wh.append("fact_food_prices", facts)
    read = wh.read("fact_food_prices")
    assert read.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in read.select("fact_id").collect()) == \
        sorted(r[0] for r in facts.select("fact_id").collect())


def test_load_to_jdbc_warehouse_reports_the_file_load_counts(spark, sf_small):
    got = sorted(tuple(r) for r in q.load_to_jdbc_warehouse(spark, sf_small).collect())
    expected = sorted(tuple(r) for r in q.load_feed_batch(spark, sf_small).collect())
    assert got == expected
