"""The incremental load of one feed batch into the star schema.

Order of work, each step a Spark job over the previous step's stored output:

1. check the required columns against the feed's schema (no job);
2. stage the batch: skip tag lines, drop incomplete rows, clean, deduplicate,
   and write the staging table to the checkpoint folder with the number of rows that
   each staged row stands for;
3. validate the staging table in one aggregate pass: an unreadable date or an
   unstorable price stops the load before any table is written;
4. load the four dimensions side by side, each appending only its new members;
5. look up the keys against the dimensions as they now are, flag orphans and
   already stored grains, write the flagged facts to the checkpoint folder,
   count them, number the new ones and append them.

Each append is seen whole or not at all, and dimensions are written before facts.  So a
run that stops anywhere is completed by running the same batch again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.config import materialize, scratch_dir
from pricestar.functions.dates import as_feed_date, parse_day
from pricestar.functions.prices import storable
from pricestar.model import (
    FOOD_PRICE_STAR, LINE_NO, PRICE_KES_TYPE, PRICE_USD_TYPE, REQUIRED_COLUMNS, SOURCE_FILE,
    DimensionSpec, StarSpec,
)
from pricestar.operators.busy_keys import MOST_BROADCAST_MEMBERS
from pricestar.operators.dimensions import DimensionLoad, attributes, load_dimension, members, new_members, number_members
from pricestar.operators.facts import batch_days, date_blocks, fact_metrics, flag_facts, grain_order, lookup_keys, number_facts
from pricestar.operators.keys import BUCKET_LINES, assign_sequential_ids
from pricestar.operators.quality import unloadable_fields
from pricestar.operators.staging import (
    TAG_LINE, any_missing, clean_fields, cleaned_rows, deduplicate, drop_tag_lines, feed_fields, has_locators, split_repeats,
    spread, strip_column_names, strip_names, survey_files, with_arrival_order,
)
from pricestar.sources.warehouse import GeneratedKeyWarehouse, Warehouse

METRICS = (
    "rows_read", "rows_complete", "rows_staged", "dates_added", "locations_added",
    "commodities_added", "market_types_added", "facts_resolved", "facts_orphaned",
    "facts_already_stored", "facts_added",
)

ADDED_METRIC = {"dim_date": "dates_added", "dim_location": "locations_added",
                "dim_commodity": "commodities_added", "dim_market_type": "market_types_added"}


class FeedError(ValueError):
    """A batch that must not be loaded."""


def missing_required_columns(columns: Sequence[str],
                             required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required feed columns absent from ``columns`` after their names are stripped."""
    present = set(strip_names(columns))
    return [c for c in required if c not in present]


def require_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Fail, naming the columns, when the feed lacks a required column."""
    missing = missing_required_columns(columns, required)
    if missing:
        raise FeedError(f"feed lacks required columns: {', '.join(missing)}")


@dataclass
class StagedBatch:
    """A staged batch, and how many rows were read and complete."""

    staged: DataFrame
    rows_read: int
    rows_complete: int


def stage_batch(feed: DataFrame, tag_line: int | None = TAG_LINE, date_format: str | None = None) -> StagedBatch:
    """Stage a raw feed and store the staging table, counting read and complete rows."""
    located = spread(strip_column_names(with_arrival_order(feed)))
    if not has_locators(feed):
        located = materialize(located, "arrived-rows")  # fixes the positions
    if date_format is not None:
        located = located.withColumn("date", as_feed_date("date", date_format))
    fields = feed_fields(located)
    read = drop_tag_lines(located, tag_line)
    rows_read, files = survey_files(located, tag_line)
    staged = deduplicate(clean_fields(read.where(~any_missing(fields))), "_copies", files, store=True)
    # Both counts are query results, so they stay right when a lost executor's tasks run again.
    rows_complete = staged.agg(F.sum("_copies")).first()[0] or 0
    return StagedBatch(staged.drop("_copies"), rows_read, rows_complete)


def validation_counts(staged: DataFrame) -> dict[str, int]:
    """Staged rows, unreadable dates and unstorable prices, in one pass."""
    bad_price = storable("price", PRICE_KES_TYPE).isNull() | storable("usdprice", PRICE_USD_TYPE).isNull()
    row = staged.agg(F.count(F.lit(1)), F.count_if(parse_day("date").isNull()),
                     F.count_if(bad_price)).first()
    return {"rows_staged": int(row[0]), "invalid_dates": int(row[1]), "invalid_prices": int(row[2])}


def validate_staged(staged: DataFrame) -> int:
    """Stop a load whose batch holds an unreadable date or an unstorable price."""
    counts = validation_counts(staged)
    if counts["invalid_dates"]:
        raise FeedError(f"{counts['invalid_dates']} staged rows have an unreadable date")
    if counts["invalid_prices"]:
        raise FeedError(f"{counts['invalid_prices']} staged rows have a price that cannot be stored")
    return counts["rows_staged"]


@dataclass
class LoadReport:
    """What one load did: counts per stage and the rows it appended."""

    metrics: dict[str, int] = field(default_factory=dict)
    dimensions: dict[str, DimensionLoad] = field(default_factory=dict)
    facts: DataFrame | None = None
    staged: DataFrame | None = None
    facts_by_file: DataFrame | None = None
    #: Per table, the first and last surrogate key that the load gave out; keep them to be able to undo the load.
    added_ids: dict[str, tuple[int, int]] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The report as (metric, value) rows."""
        rows = [(m, int(self.metrics.get(m, 0))) for m in METRICS]
        return spark.createDataFrame(rows, "metric string, value bigint")


def load_staged(warehouse: Warehouse, report: LoadReport, staged: DataFrame, *,
                check_stored: bool = True, fill_region: bool = False,
                stop_after_dimensions: bool = False) -> LoadReport:
    """Load an already staged and validated batch; dimensions first, then facts."""
    star = warehouse.star
    # The four dimension loads are independent (each reads the staging table and
    # appends to its own table), so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=len(star.dimensions)) as pool:
        loads = list(pool.map(
            lambda spec: load_dimension(warehouse, staged, spec, fill_region=fill_region),
            star.dimensions))
    for spec, loaded in zip(star.dimensions, loads):
        report.dimensions[spec.table] = loaded
        report.metrics[ADDED_METRIC.get(spec.table, f"{spec.table}_added")] = loaded.added
        report.added_ids[spec.table] = (loaded.start + 1, loaded.start + loaded.added)
    if stop_after_dimensions:
        return report
    dims = {spec.table: warehouse.read(spec.table) for spec in star.dimensions}
    days = batch_days(staged, dims["dim_date"])
    flagged = materialize(flag_facts(lookup_keys(staged, dims, star, MOST_BROADCAST_MEMBERS),
                                     warehouse.facts_in_blocks(date_blocks(days)), check_stored, star, days), "flagged-facts")
    counts = fact_metrics(flagged)
    start = warehouse.last_id(star.fact_table)
    if counts["added"]:
        new = flagged.where(~F.col("_orphan") & ~F.col("_stored"))
        warehouse.append(star.fact_table, number_facts(new, start, star), start + counts["added"])
    report.added_ids[star.fact_table] = (start + 1, start + counts["added"])
    report.metrics.update({
        "facts_resolved": counts["resolved"], "facts_orphaned": counts["orphaned"],
        "facts_already_stored": counts["already_stored"], "facts_added": counts["added"]})
    report.facts = warehouse.read(star.fact_table).where(F.col(star.fact_key) > F.lit(start))
    report.facts_by_file = (flagged.where(~F.col("_orphan") & ~F.col("_stored"))
                            .groupBy(SOURCE_FILE).agg(F.count("*").alias("facts_added")))
    return report


def load_feed_batch(warehouse: Warehouse, feed: DataFrame, *, check_stored: bool = True,
                    fill_region: bool = False, stop_after_dimensions: bool = False,
                    tag_line: int | None = TAG_LINE, date_format: str | None = None) -> LoadReport:
    """Run the whole incremental load of one raw feed batch and report its stage counts.

    ``check_stored=False`` appends every resolved fact without looking for stored
    grains (an explicit opt-in); ``fill_region`` stores a new location's admin1
    as its region; ``stop_after_dimensions`` ends the load after the dimension
    appends, as an interrupted run would.  ``tag_line`` is the line to skip in each
    file (None: skip none), and ``date_format`` the pattern of the feed's dates if they
    are not written year first, such as ``dd/MM/yyyy``.
    """
    require_columns(feed.columns)
    batch = stage_batch(feed, tag_line, date_format)
    report = LoadReport(staged=batch.staged)
    report.metrics["rows_read"] = batch.rows_read
    report.metrics["rows_complete"] = batch.rows_complete
    report.metrics["rows_staged"] = validate_staged(batch.staged)
    return load_staged(warehouse, report, batch.staged, check_stored=check_stored,
                       fill_region=fill_region, stop_after_dimensions=stop_after_dimensions)


def load_with_quarantine(warehouse: Warehouse, feed: DataFrame, quarantine: str, *, tag_line: int | None = TAG_LINE,
                         date_format: str | None = None, **options) -> LoadReport:
    """Load the good rows of a feed and append the others to the Parquet table at ``quarantine``.

    A complete row whose date or prices can't be loaded is set aside there with all its fields and
    ``reasons``, the names of the bad ones; it enters no other table.  Rows are set aside before
    the load, so none is lost if the load stops; running it again sets them aside again.
    """
    require_columns(feed.columns)
    rows = drop_tag_lines(strip_column_names(with_arrival_order(feed)), tag_line)
    written = F.struct("date")
    if date_format is not None:
        rows = rows.withColumn("_written", written).withColumn("date", as_feed_date("date", date_format))
        written = F.col("_written")
    incomplete, reasons = any_missing([c for c in feed_fields(rows) if c != "_written"]), unloadable_fields()
    (rows.where(~incomplete).withColumn("reasons", reasons).where(F.size("reasons") > 0)
     .withColumn("date", written["date"]).drop("_written").write.mode("append").parquet(quarantine))
    # Tag lines are gone and dates are in the usual form, so the load has nothing left to convert.
    return load_feed_batch(warehouse, rows.where(incomplete | (F.size(reasons) == 0)).drop("_written"), tag_line=None, **options)


#: Told of the facts that a change of the warehouse added and removed; None stands for none.
Changed = Callable[[DataFrame | None, DataFrame | None], None]


def load_with_revisions(warehouse: Warehouse, feed: DataFrame, changed: Changed | None = None) -> int:
    """Load feed files so that the newest report of a grain replaces the stored one; returns the facts written.

    For each grain, the facts of the last file by name that carries it replace the stored facts of
    that grain; several facts of that file all stay.  Facts of other grains are kept.  The fact table
    is rewritten as a whole, so collect corrections and load them together.  ``changed`` is then called
    with the new facts and the replaced ones.
    """
    require_columns(feed.columns)
    star, ids = warehouse.star, list(warehouse.star.foreign_keys)
    staged = stage_each_file(strip_column_names(feed))
    validate_staged(staged)
    load_staged(warehouse, LoadReport(), staged, stop_after_dimensions=True)
    dims = {spec.table: warehouse.read(spec.table) for spec in star.dimensions}
    stored, last_id = warehouse.read(star.fact_table), warehouse.last_id(star.fact_table)
    reported = materialize(flag_facts(lookup_keys(staged, dims, star), stored, False, star).where(~F.col("_orphan")),
                           "reported-facts")
    newest = reported.groupBy(*ids).agg(F.max(SOURCE_FILE).alias("_last_file"))
    new = materialize(number_facts(reported.join(newest, ids).where(F.col(SOURCE_FILE) == F.col("_last_file")), last_id, star),
                      "revised-facts")
    warehouse.overwrite(star.fact_table, stored.join(newest.select(*ids), ids, "left_anti").unionByName(new))
    if changed is not None:
        changed(new, stored.join(newest.select(*ids), ids, "left_semi"))
    return new.count()


def load_csv_batch(warehouse: Warehouse, lines: DataFrame, **options) -> LoadReport:
    """Run the incremental load on raw CSV lines (``file_name``, ``line_no``, ``text``).

    The required columns are checked against every file's cleaned header before
    any record is read, and the error names the first files at fault; the records then load as one batch, the file name
    serving as source file.  The feed's fields are the columns that all files name, so a file may lack any
    column that isn't required, and one that the warehouse doesn't store still tells rows apart.
    """
    from pricestar.sources import csv_feed

    bad = csv_feed.header_problems(lines).where("problem IS NOT NULL").orderBy(csv_feed.FILE_NAME).limit(5).collect()
    if bad:
        raise FeedError("; ".join(f"{name}: {problem} ({', '.join(columns)})" for name, problem, columns in bad))
    records = materialize(csv_feed.scan_feed_lines(lines, csv_feed.shared_columns(lines)), "feed-records")
    return load_feed_batch(warehouse, csv_feed.as_feed(records), **options)


def load_sound_files(warehouse: Warehouse, lines: DataFrame, **options) -> DataFrame:
    """Load the files of a folder whose headers name all required columns, as one batch, and set the others aside whole.

    Reads CSV lines like :func:`load_csv_batch`.  All headers are checked before anything is written.  Returns one row per
    file: file_name, problem and missing_columns as :func:`pricestar.sources.csv_feed.header_problems` finds them, and
    facts_added, the facts whose staged row first appears in the file.
    """
    from pricestar.sources import csv_feed

    files = materialize(csv_feed.header_problems(lines), "feed-files")
    sound = lines.join(files.where("problem IS NULL"), csv_feed.FILE_NAME, "left_semi")
    none = warehouse.spark.createDataFrame([], f"{SOURCE_FILE} string, facts_added bigint")
    added = load_csv_batch(warehouse, sound, **options).facts_by_file if files.where("problem IS NULL").limit(1).count() else none
    return (files.join(added.withColumnRenamed(SOURCE_FILE, csv_feed.FILE_NAME), csv_feed.FILE_NAME, "left")
            .select(csv_feed.FILE_NAME, "problem", "missing_columns", F.coalesce("facts_added", F.lit(0)).cast("bigint").alias("facts_added")))


def load_with_generated_keys(warehouse: GeneratedKeyWarehouse, feed: DataFrame) -> DataFrame:
    """Run the incremental load into a database that generates its keys; returns the appended facts, read back.

    New members are inserted without ids, and facts take the ids that the database then holds for their natural keys.
    If another program inserts facts during the load, they are returned as well.
    """
    require_columns(feed.columns)
    star, staged = warehouse.star, stage_batch(feed).staged
    validate_staged(staged)
    for spec in star.dimensions:
        new = materialize(new_members(members(staged, spec), warehouse.read(spec.table), spec), "new-members")
        warehouse.insert(spec.table, new.select(*spec.natural_key, *[c.alias(name) for name, c in attributes(spec).items()]))
    dims = {spec.table: warehouse.read(spec.table) for spec in star.dimensions}
    stored, last_id = warehouse.read(star.fact_table), warehouse.last_id(star.fact_table)
    new = materialize(flag_facts(lookup_keys(staged, dims, star), stored, True, star).where(~F.col("_orphan") & ~F.col("_stored")),
                      "new-facts")
    warehouse.insert(star.fact_table, new)
    return warehouse.read(star.fact_table).where(F.col(star.fact_key) > last_id)


def create_star_schema(warehouse: Warehouse) -> None:
    """Create the four dimension tables and the fact table, empty, where missing."""
    warehouse.create()


def initial_load(warehouse: Warehouse, feed: DataFrame, **options) -> LoadReport:
    """Build the warehouse from a feed into empty tables; every key starts at 1."""
    star: StarSpec = warehouse.star
    for table in [d.table for d in star.dimensions] + [star.fact_table]:
        if warehouse.exists(table) and warehouse.read(table).limit(1).count():
            raise FeedError(f"{table} is not empty")
    create_star_schema(warehouse)
    return load_feed_batch(warehouse, feed, **options)


def feed_files(feed: DataFrame, file_col: str = "source_file") -> list[str]:
    """The names of the files in a feed, in ascending order (one small aggregate)."""
    return [r[0] for r in feed.select(file_col).distinct().orderBy(file_col).collect()]


def stored_by_file(feed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Write the feed under the checkpoint folder partitioned by file and read it back.

    A filter on one file then reads only that file's folder instead of the
    whole feed.  Rows are spread by file and block of lines before the write,
    so a file holding most of the feed is written by many tasks.
    """
    spark = feed.sparkSession
    path = scratch_dir(spark, "feed-by-file")
    spread_by = [F.col(file_col)]
    if LINE_NO in feed.columns:
        spread_by.append(F.floor(F.col(LINE_NO) / F.lit(BUCKET_LINES)))
    feed.repartition(*spread_by).write.partitionBy(file_col).parquet(path)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def load_files_in_order(warehouse: Warehouse, feed: DataFrame, files: Sequence[str] | None = None,
                        file_col: str = "source_file", **options) -> list[LoadReport]:
    """Load each file of a feed as its own batch, in ascending name order.

    Each batch sees the warehouse as the previous one left it, so repeats are
    merged within a file only and a grain stored by an earlier file is skipped.
    The feed is first stored partitioned by file, so each batch reads only its
    own rows.
    """
    names = list(files) if files is not None else feed_files(feed, file_col)
    by_file = stored_by_file(feed, file_col) if names else feed
    reports = []
    for name in names:
        reports.append(load_feed_batch(warehouse, by_file.where(F.col(file_col) == F.lit(name)), **options))
    return reports


def first_invalid_file(staged: DataFrame) -> str | None:
    """The first file by name with an unreadable date or an unstorable price."""
    bad_price = storable("price", PRICE_KES_TYPE).isNull() | storable("usdprice", PRICE_USD_TYPE).isNull()
    return staged.where(parse_day("date").isNull() | bad_price).agg(F.min(SOURCE_FILE)).first()[0]


def stage_each_file(located: DataFrame) -> DataFrame:
    """Stage the files of a feed in one pass, with repeats merged within each file only."""
    names = [SOURCE_FILE, *feed_fields(located)]
    single, several = split_repeats(cleaned_rows(located), names)
    return single.unionByName(materialize(several.groupBy(*names).agg(F.min(LINE_NO).alias(LINE_NO)), "merged-rows"))


#: The column that tells which file, in name order, a row to be appended belongs to.
FILE_PLACE = "_file_place"


def load_files_together(warehouse: Warehouse, feed: DataFrame, after_file: Callable[[str, int, int], None] | None = None, *,
                        check_stored: bool = True, fill_region: bool = False) -> None:
    """Load the files of a feed in name order, with one pass over the feed for all of them.

    The warehouse ends as :func:`load_files_in_order` leaves it, ids included.  Repeats are merged within
    each file, and a member or grain that isn't stored belongs to the first file that carries it, so staging,
    numbering and key lookups are done once and so is the writing of rows.  Only the appends are made file by
    file, a file's members before its facts.  ``after_file`` is called after each with its name, rows read and facts added; a load
    that stops in between goes on with the files that are left.  A file that must not be
    loaded stops the load after the files before it.
    """
    require_columns(feed.columns)
    star, located = warehouse.star, strip_column_names(feed)
    rows_read = {r[0]: r[1] for r in located.groupBy(SOURCE_FILE).agg(F.count_if(F.col(LINE_NO) != TAG_LINE)).collect()}
    staged = stage_each_file(located)
    invalid = first_invalid_file(staged)
    good = staged.where(F.col(SOURCE_FILE) < F.lit(invalid)) if invalid is not None else staged

    # Files are known by their place in name order.
    names = sorted(rows_read)
    places = warehouse.spark.createDataFrame(list(enumerate(names)), f"{FILE_PLACE} int, {SOURCE_FILE} string")
    tables = [*[spec.table for spec in star.dimensions], star.fact_table]
    last_id = {table: warehouse.last_id(table) for table in tables}

    def prepare_members(spec: DimensionSpec) -> tuple[tuple, DataFrame]:
        stored = warehouse.read(spec.table)
        found = new_members(members(good, spec), stored, spec)
        new = materialize(number_members(found, spec, last_id[spec.table], fill_region, keep=(SOURCE_FILE,)), "new-members")
        appends = warehouse.prepare_appends(spec.table, new.join(F.broadcast(places), SOURCE_FILE), FILE_PLACE)
        return appends, stored.unionByName(new.drop(SOURCE_FILE))

    with ThreadPoolExecutor(max_workers=len(star.dimensions)) as pool:
        done = dict(zip(tables, pool.map(prepare_members, star.dimensions), strict=False))
    prepared, dims = {t: appends for t, (appends, _) in done.items()}, {t: rows for t, (_, rows) in done.items()}
    ids = list(star.foreign_keys)
    days = batch_days(good, dims["dim_date"])
    facts = flag_facts(lookup_keys(good, dims, star, MOST_BROADCAST_MEMBERS), warehouse.facts_in_blocks(date_blocks(days)),
                       check_stored, star, days)
    facts = facts.where(~F.col("_orphan") & ~F.col("_stored"))
    if check_stored:
        facts = materialize(facts, "new-facts")
        first = facts.groupBy(*ids).agg(F.min(SOURCE_FILE).alias("_first_file"))
        facts = facts.join(first, ids).where(F.col(SOURCE_FILE) == F.col("_first_file"))
    # Numbering reads its rows twice.
    facts = materialize(facts, "facts-by-first-file")
    numbered = assign_sequential_ids(facts, star.fact_key, grain_order(star), last_id[star.fact_table])
    prepared[star.fact_table] = warehouse.prepare_appends(star.fact_table, numbered.join(F.broadcast(places), SOURCE_FILE), FILE_PLACE)

    def append(table: str, place: int) -> int:
        counts, append_rows = prepared[table]
        if added := counts.get(place, 0):
            last_id[table] += added
            append_rows(place, last_id[table])
        return added

    for place, name in enumerate(names):
        if invalid is not None and name >= invalid:
            validate_staged(staged.where(F.col(SOURCE_FILE) == F.lit(name)))
        facts_added = [append(table, place) for table in tables][-1]
        if after_file is not None:
            after_file(name, rows_read[name], facts_added)
