"""The original loader's behaviour, kept for comparison with earlier warehouses.

:func:`pricestar.plans.load.load_feed_batch` fixes three faults of the script
the warehouse was first filled with.  Reproducing them lets a team check a
warehouse built by that script against a Spark rebuild, or measure what the
faults cost.  :func:`legacy_load` stages and cleans the batch exactly as the
standard load does, and differs in these ways:

* **Dates are told apart by their full time stamp.**  The new days of the
  batch are inserted in one statement; if one new day carries two different
  times (``2020-03-15`` and ``2020-03-15 08:00``), two rows of that day break
  the unique day column, the whole insert is rejected, the error is ignored,
  and no new day is stored.  Every fact on a new day then finds no date key
  and is dropped.
* **Stored grains are compared as text keys.**  When any lookup of the batch
  fails, the id column concerned becomes a floating-point column in the
  original, so its keys read ``3.0`` and never equal a stored ``3``.  Then no
  fact counts as stored, and facts already in the table are appended again.
* **Errors fall back to appending everything.**  When reading the stored keys
  fails, every resolved fact is appended without a check.  When the append
  itself fails (a price too large for its decimal column), the fallback tries
  all resolved facts, fails on the same row, and the run ends with nothing
  appended after its dimensions.

New members and facts are numbered in order of first appearance, as a serial
column fills in insertion order.  Everything runs as distributed Spark jobs;
the only values brought to the driver are counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.dates import day_of
from pricestar.functions.prices import storable
from pricestar.model import (
    DATE_DIM, LINE_NO, PRICE_KES_TYPE, PRICE_USD_TYPE, SOURCE_FILE,
)
from pricestar.operators.dimensions import load_dimension, number_members
from pricestar.operators.facts import lookup_keys
from pricestar.operators.keys import assign_sequential_ids
from pricestar.plans.load import (
    ADDED_METRIC, METRICS, FeedError, materialize, require_columns, stage_batch, validation_counts,
)
from pricestar.sources.warehouse import Warehouse

LEGACY_METRICS = METRICS + ("date_insert_rejected", "stored_check_disabled", "fact_append_failed")


class LegacyReport(dict):
    """Metric name to value for one legacy load; every metric starts at zero."""

    def __init__(self):
        super().__init__((m, 0) for m in LEGACY_METRICS)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(m, int(self[m])) for m in LEGACY_METRICS]
        return spark.createDataFrame(rows, "metric string, value bigint")


def new_date_stamps(staged: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Distinct time stamps of the batch whose day is not stored, with first appearance.

    ``2020-03-15`` and ``2020-03-15 00:00`` are one stamp; ``2020-03-15 08:00``
    is another stamp of the same day.
    """
    stamps = staged.select(
        SOURCE_FILE, LINE_NO,
        F.regexp_replace("date", "T", " ").cast("timestamp_ntz").alias("_stamp"),
        day_of("date").alias("date_value"))
    first = F.min(F.struct(F.col(SOURCE_FILE), F.col(LINE_NO))).alias("_first")
    distinct = (stamps.groupBy("_stamp", "date_value").agg(first)
                .select("date_value", F.col("_first." + SOURCE_FILE).alias(SOURCE_FILE),
                        F.col("_first." + LINE_NO).alias(LINE_NO)))
    return distinct.join(stored_dates.select("date_value"), "date_value", "left_anti")


def load_dates(warehouse: Warehouse, staged: DataFrame) -> tuple[int, bool]:
    """Append the new days unless one of them carries two time stamps.

    Returns the number of days added and whether the insert was rejected.
    """
    stored = warehouse.read(DATE_DIM.table)
    new = materialize(new_date_stamps(staged, stored), "legacy-new-dates")
    row = new.agg(F.count(F.lit(1)), F.countDistinct("date_value")).first()
    stamps, days = int(row[0]), int(row[1])
    if stamps == 0:
        return 0, False
    if stamps != days:
        return 0, True
    warehouse.append(DATE_DIM.table, number_members(new, DATE_DIM, warehouse.last_id(DATE_DIM.table)))
    return days, False


def resolved_facts(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Looked-up facts with their prices as stored (null when unstorable) and an orphan flag."""
    star = warehouse.star
    ids = list(star.foreign_keys)
    dims = {spec.table: warehouse.read(spec.table) for spec in star.dimensions}
    looked = lookup_keys(staged, dims, star)
    orphan = F.lit(False)
    for c in ids:
        orphan = orphan | F.col(c).isNull()
    return looked.select(
        SOURCE_FILE, LINE_NO, *ids,
        storable("price", PRICE_KES_TYPE).alias("price_kes"),
        storable("usdprice", PRICE_USD_TYPE).alias("price_usd"),
        (F.col("price").isNotNull() & storable("price", PRICE_KES_TYPE).isNull()
         | F.col("usdprice").isNotNull() & storable("usdprice", PRICE_USD_TYPE).isNull()).alias("_unstorable"),
        orphan.alias("_orphan"))


def mark_stored(facts: DataFrame, stored_facts: DataFrame, ids: list[str]) -> DataFrame:
    """Flag facts whose grain occurs in the stored fact table (typed ids, exact match).

    Typed ids compare as the text keys do when no id column holds a null.  The
    stored table is first cut to the batch's days (a set bounded by the
    calendar, broadcast), so history outside the batch is not shuffled.
    """
    days = facts.select("date_id").distinct()
    grains = (stored_facts.select(*ids).join(F.broadcast(days), "date_id", "left_semi")
              .distinct().withColumn("_stored", F.lit(True)))
    return (facts.join(grains, ids, "left")
            .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False))))


def append_facts(warehouse: Warehouse, rows: DataFrame) -> int:
    """Number rows after the stored maximum in order of first appearance and append them."""
    star = warehouse.star
    start = warehouse.last_id(star.fact_table)
    order = [F.col(SOURCE_FILE), F.col(LINE_NO), *[F.col(c) for c in star.foreign_keys]]
    numbered = assign_sequential_ids(rows, star.fact_key, order, start)
    warehouse.append(star.fact_table,
                     numbered.select(*[F.col(f.name).cast(f.dataType) for f in star.fact_schema.fields]))
    return rows.count()


def legacy_load(warehouse: Warehouse, feed: DataFrame) -> LegacyReport:
    """Load one raw feed batch with the original loader's behaviour (see the module text).

    An unreadable date stops the run before anything is written, as the
    original failed while parsing dates.  Missing columns are reported before
    any work instead of part-way through.
    """
    require_columns(feed.columns)
    star = warehouse.star
    ids = list(star.foreign_keys)
    report = LegacyReport()
    batch = stage_batch(feed)
    staged = batch.staged
    counts = validation_counts(staged)
    if counts["invalid_dates"]:
        raise FeedError(f"{counts['invalid_dates']} staged rows have an unreadable date")
    report.update(rows_read=batch.rows_read, rows_complete=batch.rows_complete,
                  rows_staged=counts["rows_staged"])

    days, rejected = load_dates(warehouse, staged)
    report[ADDED_METRIC[DATE_DIM.table]] = days
    report["date_insert_rejected"] = int(rejected)
    for spec in star.dimensions:
        if spec.table != DATE_DIM.table:
            report[ADDED_METRIC[spec.table]] = load_dimension(warehouse, staged, spec).added

    facts = materialize(resolved_facts(staged, warehouse), "legacy-facts")
    row = facts.agg(F.count(F.lit(1)), F.count_if("_orphan")).first()
    resolved, orphaned = int(row[0]), int(row[1])
    report.update(facts_resolved=resolved, facts_orphaned=orphaned)
    kept = facts.where(~F.col("_orphan"))
    if resolved == orphaned:
        return report

    report["stored_check_disabled"] = int(orphaned > 0)
    try:
        if orphaned:
            flagged = kept.withColumn("_stored", F.lit(False))
        else:
            flagged = materialize(mark_stored(kept, warehouse.read(star.fact_table), ids),
                                  "legacy-flagged-facts")
        new = flagged.where(~F.col("_stored"))
        stored_count = flagged.where(F.col("_stored")).count()
    except Exception:
        new, stored_count = kept, 0
    report["facts_already_stored"] = stored_count
    if new.where(F.col("_unstorable")).limit(1).count():
        report["fact_append_failed"] = 1
        return report
    report["facts_added"] = append_facts(warehouse, new) if new.limit(1).count() else 0
    return report
