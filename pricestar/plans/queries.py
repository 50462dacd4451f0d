"""Ready-made jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the feed and warehouse
tables as ``<name>.parquet`` and returns a DataFrame.  Jobs that write never
touch the given folder: they load into a new warehouse under the session's
checkpoint folder whose base tables are the given ones, so stored rows are read
in place and only appended rows are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.config import checkpoint_root, materialize, scratch_dir
from pricestar.model import FEED_COLUMNS, FOOD_PRICE_STAR, LINE_NO, PRICE_COLUMNS, SOURCE_FILE
from pricestar.operators import analytics, constraints, dependencies, key_hints, quality, staging, trends
from pricestar.plans import load
from pricestar.sources.warehouse import ParquetWarehouse

WAREHOUSE_TABLES = [d.table for d in FOOD_PRICE_STAR.dimensions] + [FOOD_PRICE_STAR.fact_table]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def price_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed table: locators and the sixteen text fields, spread over the cores."""
    return staging.spread(table(spark, folder, "price_reports").select(SOURCE_FILE, LINE_NO, *FEED_COLUMNS))


def stored_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {d.table: table(spark, folder, d.table) for d in FOOD_PRICE_STAR.dimensions}


def stored_view(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    dims = stored_dimensions(spark, folder)
    return analytics.star_view(table(spark, folder, "fact_food_prices"), dims["dim_date"],
                               dims["dim_location"], dims["dim_commodity"], dims["dim_market_type"], keep)


def staged_feed(spark: SparkSession, folder: str) -> DataFrame:
    return staging.extract_and_clean(price_reports(spark, folder), store=True)


def warehouse_over(spark: SparkSession, folder: str | None) -> ParquetWarehouse:
    """A new writable warehouse whose base tables are the stored ones in ``folder``."""
    checkpoint_root(spark)
    base = {t: f"{folder.rstrip('/')}/{t}.parquet" for t in WAREHOUSE_TABLES} if folder else {}
    return ParquetWarehouse(spark, scratch_dir(spark, "warehouse"), base=base, new=True)


def empty_warehouse(spark: SparkSession) -> ParquetWarehouse:
    wh = warehouse_over(spark, None)
    load.create_star_schema(wh)
    return wh


# --- Feed cleaning -------------------------------------------------------------------

def extract_and_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table of the stored feed, without locators."""
    return staging.staged_fields(staged_feed(spark, folder))


def incomplete_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.incomplete_rows(price_reports(spark, folder))


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.duplicate_rows(price_reports(spark, folder))


def commodity_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.commodity_name_changes(price_reports(spark, folder))


def feed_field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging.field_null_profile(price_reports(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.preview(staged_feed(spark, folder))


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging.file_profile(price_reports(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_key_names(spark, table(spark, folder, "price_reports").columns)


def invalid_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_date_rows(staged_feed(spark, folder))


def invalid_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_price_rows(staged_feed(spark, folder))


def validate_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    from pricestar.plans.validation import validate_feed

    return validate_feed(table(spark, folder, "price_reports"))


# --- Checks of a batch against the stored dimensions -----------------------------------

def check_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_key_coverage(staged_feed(spark, folder), stored_dimensions(spark, folder))


def check_join_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_join_cardinality(staged_feed(spark, folder), stored_dimensions(spark, folder))


def null_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_counts(staged_feed(spark, folder), stored_dimensions(spark, folder))


def match_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.match_dimension_keys(staged_feed(spark, folder), table(spark, folder, "dim_commodity"))


def unresolved_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unresolved_feed_keys(staged_feed(spark, folder), stored_dimensions(spark, folder))


def grain_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.grain_price_conflicts(staged_feed(spark, folder))


def ignored_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ignored_price_revisions(staged_feed(spark, folder), table(spark, folder, "fact_food_prices"),
                                           stored_dimensions(spark, folder))


def approx_distinct_batch_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_batch_keys(staging.cleaned_rows(price_reports(spark, folder)))


def column_rule_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Exceptions to the rules that the staged feed's text columns nearly keep among each other."""
    text = [c for c in FEED_COLUMNS if c not in PRICE_COLUMNS]
    return dependencies.column_rule_exceptions(staged_feed(spark, folder), text)


def estimate_stored_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return key_hints.estimate_overlap(staged_feed(spark, folder), stored_view(spark, folder))


# --- Checks of the stored warehouse ------------------------------------------------------

def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(stored_dimensions(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(table(spark, folder, "fact_food_prices"),
                                      stored_dimensions(spark, folder))


def stored_grain_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stored_grain_repeats(table(spark, folder, "fact_food_prices"))


def exact_duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_facts(table(spark, folder, "fact_food_prices"))


def audit_warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violating rows of every primary, unique and foreign key of the stored warehouse."""
    return constraints.audit_constraints(table(spark, folder, "fact_food_prices"), stored_dimensions(spark, folder))


def near_miss_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the feed that miss a stored member only by case or whitespace."""
    dims = {t: d for t, d in stored_dimensions(spark, folder).items() if t != "dim_date"}
    return constraints.near_miss_keys(staged_feed(spark, folder), dims)


# --- The flat view and its analyses ------------------------------------------------------

def star_view(spark: SparkSession, folder: str) -> DataFrame:
    return stored_view(spark, folder)


def filter_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """View rows of the region held by the most location rows."""
    region = analytics.most_common_region(table(spark, folder, "dim_location"))
    return analytics.filter_by_region_of(stored_view(spark, folder), region)


def filter_by_region_filled(spark: SparkSession, folder: str) -> DataFrame:
    """View rows of location 1's admin1, counting a location without region under its admin1."""
    region = analytics.admin1_of_location(table(spark, folder, "dim_location"), 1)
    return analytics.filter_by_region_of(stored_view(spark, folder), region, fill=True)


def avg_price_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_price_by_commodity(stored_view(spark, folder))


def avg_price_by_commodity_unit_market_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_price_by_commodity_unit_market_type(stored_view(spark, folder))


def avg_price_by_region_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_price_by_region_commodity(stored_view(spark, folder))


def monthly_avg_price_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_avg_price_by_commodity(stored_view(spark, folder))


def commodity_price_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.commodity_price_yoy_change(stored_view(spark, folder))


def market_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_month_coverage(stored_view(spark, folder))


def commodity_unit_price_per_kg(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unit_price_per_kg(stored_view(spark, folder))


def stale_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Markets that reported nothing in the last three months of the stored view."""
    return analytics.stale_markets(stored_view(spark, folder), gap_months=3)


def price_outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose price lies far outside the month's spread, for review."""
    return trends.price_outliers(stored_view(spark, folder, keep=("fact_id",)))


def food_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return trends.food_price_index(stored_view(spark, folder))


def price_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prices per market with an alert where they stand far above their trend and season."""
    return trends.price_spikes(stored_view(spark, folder))


def price_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The months in which each item's price trend turned, and how fast prices rose in between."""
    return trends.price_trend_breaks(stored_view(spark, folder))


def approx_markets_per_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_markets_per_commodity(stored_view(spark, folder))


def materialize_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write the view to a folder twice, the second run replacing the first, and read it back."""
    out = scratch_dir(spark, "star-view")
    view = stored_view(spark, folder)
    analytics.materialize_view(view, out)
    return analytics.materialize_view(view, out)


# --- Loads -------------------------------------------------------------------------------

def _stage_over_warehouse(spark: SparkSession, folder: str) -> tuple[ParquetWarehouse, DataFrame]:
    wh = warehouse_over(spark, folder)
    feed = price_reports(spark, folder)
    load.require_columns(feed.columns)
    batch = load.stage_batch(feed)
    return wh, batch.staged


def _load_one_dimension(spark: SparkSession, folder: str, table_name: str,
                        fill_region: bool = False) -> DataFrame:
    from pricestar.operators.dimensions import load_dimension

    wh, staged = _stage_over_warehouse(spark, folder)
    spec = next(d for d in FOOD_PRICE_STAR.dimensions if d.table == table_name)
    return load_dimension(wh, staged, spec, fill_region=fill_region).rows


def load_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one_dimension(spark, folder, "dim_date")


def load_location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one_dimension(spark, folder, "dim_location")


def load_location_dimension_region_filled(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one_dimension(spark, folder, "dim_location", fill_region=True)


def load_commodity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one_dimension(spark, folder, "dim_commodity")


def load_market_type_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one_dimension(spark, folder, "dim_market_type")


def load_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Facts appended by a full load of the stored feed."""
    report = load.load_feed_batch(warehouse_over(spark, folder), price_reports(spark, folder))
    return report.facts


def load_fact_unchecked(spark: SparkSession, folder: str) -> DataFrame:
    """Facts appended when stored grains are not checked."""
    report = load.load_feed_batch(warehouse_over(spark, folder), price_reports(spark, folder),
                                  check_stored=False)
    return report.facts


def load_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts of one incremental load of the stored feed."""
    report = load.load_feed_batch(warehouse_over(spark, folder), price_reports(spark, folder))
    return report.to_frame(spark)


def reload_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts of a second load of the same batch, right after the first."""
    wh = warehouse_over(spark, folder)
    feed = price_reports(spark, folder)
    load.load_feed_batch(wh, feed)
    return load.load_feed_batch(wh, feed).to_frame(spark)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Facts appended by rerunning a load that stopped after its dimension appends."""
    wh = warehouse_over(spark, folder)
    feed = price_reports(spark, folder)
    load.load_feed_batch(wh, feed, stop_after_dimensions=True)
    return load.load_feed_batch(wh, feed).facts


def initial_load_empty_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after building the warehouse from the feed into empty tables."""
    wh = empty_warehouse(spark)
    load.initial_load(wh, price_reports(spark, folder))
    return wh.read(FOOD_PRICE_STAR.fact_table)


def load_feed_with_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The view after a load of the stored feed whose prices replace stored ones."""
    wh = warehouse_over(spark, folder)
    load.load_with_revisions(wh, price_reports(spark, folder))
    return appended_view(wh, None)


def replay_feed_files_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Facts appended by loading the feed file by file in name order, in view form."""
    wh = warehouse_over(spark, folder)
    feed = price_reports(spark, folder)
    start = wh.last_id(FOOD_PRICE_STAR.fact_table)
    load.load_files_together(wh, feed)
    return appended_view(wh, start)


def appended_view(wh: ParquetWarehouse, start: int | None) -> DataFrame:
    """The view rows of facts numbered after ``start``, or of all facts if that is None."""
    facts = wh.read(FOOD_PRICE_STAR.fact_table)
    if start is not None:
        facts = facts.where(F.col(FOOD_PRICE_STAR.fact_key) > F.lit(start))
    return analytics.star_view(facts, wh.read("dim_date"), wh.read("dim_location"),
                               wh.read("dim_commodity"), wh.read("dim_market_type"))


def query_named_view(spark: SparkSession, folder: str) -> DataFrame:
    """Ask the flat view for averages by its name, after a load that came later than the view."""
    from pricestar.sources.warehouse import FLAT_VIEW, CatalogWarehouse

    name = f"prices_{uuid.uuid4().hex[:12]}"
    wh = CatalogWarehouse(spark, name, location=scratch_dir(spark, name))
    copy_warehouse(warehouse_over(spark, folder), wh)
    wh.create_view()
    load.load_feed_batch(wh, price_reports(spark, folder))
    # SQL's AVG cuts the mean of a decimal(10,2) at six places; more digits leave room to round.
    return spark.sql(f"SELECT commodity_name, CAST(AVG(CAST(price_kes AS DECIMAL(20,8))) AS DECIMAL(14,6)) AS avg_price_kes "
                     f"FROM {FLAT_VIEW} GROUP BY commodity_name")


# --- Raw CSV feed files --------------------------------------------------------------------


# --- Streaming ----------------------------------------------------------------------------


# --- Warehouse in a relational database ---------------------------------------------------

def copy_warehouse(source: ParquetWarehouse, target) -> None:
    """Copy every table of ``source`` into ``target``, table by table."""
    for name in WAREHOUSE_TABLES:
        target.append(name, source.read(name))


def load_to_jdbc_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts of one incremental load into a warehouse kept in a JDBC database.

    The stored tables are copied into an embedded in-memory Derby database (it
    lives inside this Spark process; no server runs), the load reads and
    appends its tables through Spark's JDBC reader and writer, and afterwards
    every table is read back from the database and checked against the load's
    counts.  On a cluster, pass a :class:`JdbcWarehouse` that names a database
    every executor reaches to :func:`pricestar.plans.load.load_feed_batch`.
    """
    from pricestar.sources.warehouse import JdbcWarehouse

    url = f"jdbc:derby:memory:pricestar_{uuid.uuid4().hex[:12]};create=true"
    # Derby binds a null string as CLOB, so text columns stay CLOB, its default.
    wh = JdbcWarehouse(spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                       text_type=None, read_partitions=spark.sparkContext.defaultParallelism)
    stored = warehouse_over(spark, folder)
    copy_warehouse(stored, wh)
    before = {name: wh.read(name).count() for name in WAREHOUSE_TABLES}
    report = load.load_feed_batch(wh, price_reports(spark, folder))
    added = {spec.table: report.metrics[load.ADDED_METRIC[spec.table]]
             for spec in FOOD_PRICE_STAR.dimensions}
    added[FOOD_PRICE_STAR.fact_table] = report.metrics["facts_added"]
    for name in WAREHOUSE_TABLES:
        after = wh.read(name).count()
        if after != before[name] + added[name]:
            raise RuntimeError(f"{name} holds {after} rows after the load, "
                               f"expected {before[name]} + {added[name]}")
    return report.to_frame(spark)


def load_database_generated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, in view form, that a load adds to a database that generates its keys.

    The database is an embedded in-memory one, as in :func:`load_to_jdbc_warehouse`.
    """
    from pricestar.sources.warehouse import GeneratedKeyWarehouse

    url = f"jdbc:derby:memory:pricestar_{uuid.uuid4().hex[:12]};create=true"
    wh = GeneratedKeyWarehouse(spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, text_type=None)
    wh.create()
    copy_warehouse(warehouse_over(spark, folder), wh)
    facts = load.load_with_generated_keys(wh, price_reports(spark, folder))
    for name in WAREHOUSE_TABLES:
        if not wh.generates_free_key(name):
            raise RuntimeError(f"{name} gives a new row a key that is taken")
    return analytics.star_view(facts, *[wh.read(d.table) for d in FOOD_PRICE_STAR.dimensions])


# --- The original loader's behaviour -------------------------------------------------------

def legacy_compatible_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts and fault flags of one load with the original loader's behaviour."""
    from pricestar.plans.legacy_load import legacy_load

    return legacy_load(warehouse_over(spark, folder), price_reports(spark, folder)).to_frame(spark)
