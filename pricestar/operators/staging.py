"""From a raw feed to the staging table.

A raw feed is a DataFrame of text fields, one row per CSV record, located by
``source_file`` and ``line_no`` (line 1 is the header, line 2 a tag line that is
always skipped).  Every other column is a *feed field*: all of them count when
rows are dropped for a missing value or merged as repeats, whether or not the
warehouse loads them.

The staging table keeps one row per distinct cleaned row together with its
first appearance, the smallest ``(source_file, line_no)`` of the complete rows
it stands for.  Surrogate keys are numbered in that order, so the numbering
does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.config import materialize
from pricestar.functions.text import clean_commodity, is_missing, strip_whitespace
from pricestar.model import LINE_NO, LOCATOR_COLUMNS, PRICE_COLUMNS, SOURCE_FILE

TAG_LINE = 2


def feed_fields(feed: DataFrame) -> list[str]:
    """The feed's own fields: every column except the locators."""
    return [c for c in feed.columns if c not in LOCATOR_COLUMNS]


def strip_column_names(feed: DataFrame) -> DataFrame:
    """Trim surrounding whitespace (and a byte-order mark) from every column name."""
    names = [c.lstrip("\ufeff").strip() for c in feed.columns]
    return feed.toDF(*names) if names != feed.columns else feed


def has_locators(feed: DataFrame) -> bool:
    """True when rows carry their file and line (and so a tag line to skip)."""
    return SOURCE_FILE in feed.columns and LINE_NO in feed.columns


def with_arrival_order(feed: DataFrame) -> DataFrame:
    """Give a feed without locators an arrival position.

    Such a feed has no header or tag line, so its positions start after them
    (at line 3) and nothing is skipped.  Rows of one input keep their partition
    order; the position is only stable once the result is materialized, which
    the loader does for every batch.
    """
    if has_locators(feed):
        return feed
    return feed.select(
        F.lit("").alias(SOURCE_FILE),
        (F.monotonically_increasing_id() + F.lit(TAG_LINE + 1)).alias(LINE_NO),
        *[F.col(c) for c in feed_fields(feed)],
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that fewer tasks read than the session has cores.

    A feed stored as one file with one row group is read by a single task,
    which would then clean and pre-aggregate every row alone.  A round-robin
    repartition to the default parallelism spreads that work.  An input that
    already has at least that many partitions (any feed of real size) is left
    as it is and pays no extra shuffle.  Rows keep their locators, so nothing
    depends on the order the repartition gives.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def drop_tag_lines(feed: DataFrame, tag_line: int | None = TAG_LINE) -> DataFrame:
    """Drop the tag line of every file, whatever it holds; None states that files have none."""
    return feed if tag_line is None else feed.where(F.col(LINE_NO) != tag_line)


def any_missing(fields: Sequence[str]) -> Column:
    """True when at least one of the fields is null or a missing-value token."""
    cond = F.lit(False)
    for c in fields:
        cond = cond | is_missing(c)
    return cond


def complete_rows(feed: DataFrame) -> DataFrame:
    """Rows after the tag line is dropped that have no missing field."""
    return drop_tag_lines(feed).where(~any_missing(feed_fields(feed)))


# Decimal text, with an exponent or padding if need be, or an infinity.  A cast alone would also
# take Java's number suffixes and hexadecimal floats.
NUMBER_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*\z"


def as_number(c: str) -> Column:
    """A text field as a double, or null if it is no decimal number."""
    return F.when(F.col(c).rlike(NUMBER_TEXT), F.col(c).try_cast("double"))


def parse_price(c: str) -> Column:
    """A price field as a double; text that is no decimal number fails the query."""
    return F.coalesce(as_number(c), F.raise_error(F.concat(F.lit(f"{c} is not a number: "), F.col(c))).cast("double"))


def clean_fields(rows: DataFrame) -> DataFrame:
    """Clean the commodity name and parse the prices; nothing else is touched."""
    out = []
    for c in rows.columns:
        if c == "commodity":
            out.append(clean_commodity(c).alias(c))
        elif c in PRICE_COLUMNS:
            out.append(parse_price(c).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def cleaned_rows(feed: DataFrame) -> DataFrame:
    """Complete rows, cleaned, still located by source_file and line_no."""
    return clean_fields(complete_rows(feed))


#: A feed of more files than this is staged without numbering them.
MOST_NUMBERED_FILES = 100_000


class FileNumbers(NamedTuple):
    """A feed's files numbered by name, so that one BIGINT holds a row's file and line."""

    numbers: DataFrame
    line_bits: int


def survey_files(feed: DataFrame, tag_line: int | None = TAG_LINE) -> tuple[int, FileNumbers | None]:
    """The rows of a located feed besides tag lines, and its file numbers, from one pass over file and line.

    There are no numbers (None) for too many files, or if a file or line is null or does not fit.
    """
    line = F.col(LINE_NO)
    files = feed.groupBy(SOURCE_FILE).agg(
        F.count_if(F.lit(True) if tag_line is None else line != tag_line).alias("read"),
        F.count_if(line.isNull() | (line < 0)).alias("odd"), F.max(LINE_NO).alias("last")).limit(MOST_NUMBERED_FILES + 1).collect()
    if len(files) > MOST_NUMBERED_FILES:
        return drop_tag_lines(feed, tag_line).count(), None
    rows_read, line_bits = sum(f.read for f in files), 63 - max(0, len(files) - 1).bit_length()
    if any(f[SOURCE_FILE] is None or f.odd or f.last >= 1 << line_bits for f in files):
        return rows_read, None
    names = sorted((f[SOURCE_FILE] for f in files), key=str.encode)
    numbers = feed.sparkSession.createDataFrame(pa.table({
        SOURCE_FILE: pa.array(names, pa.string()), "_file_no": pa.array(range(len(names)), pa.int64())}))
    return rows_read, FileNumbers(numbers, line_bits)


#: Hashes of repeated rows up to this number are sent to every executor.
MOST_REPEATED = 5_000_000


def split_repeats(rows: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Store rows and tell those that surely equal no other row in ``fields`` from those that may.

    Only hashes are shuffled for it, and a feed's repeats are few, so most rows stay where they were read.
    If too many hashes repeat, all rows count as possible repeats.  Rows are computed twice, for their hashes and
    to be stored with a mark, so that those without a repeat need no second write.
    """
    row_hash = F.xxhash64(*fields).alias("_hash")
    repeated = materialize(rows.groupBy(row_hash).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash"),
                           "repeated-rows")
    if repeated.count() > MOST_REPEATED:
        marked = rows.withColumn("_repeated", F.lit(True))
    else:
        marked = (rows.select("*", row_hash).join(F.broadcast(repeated.withColumn("_found", F.lit(True))), "_hash", "left")
                  .select(*rows.columns, F.col("_found").isNotNull().alias("_repeated")))
    stored = materialize(marked, "cleaned-rows")
    return stored.where(~F.col("_repeated")).drop("_repeated"), stored.where("_repeated").drop("_repeated")


def deduplicate(cleaned: DataFrame, copies: str | None = None, files: FileNumbers | None = None, store: bool = False) -> DataFrame:
    """One row per distinct combination of the feed fields, with its first position.

    Only rows that may have a repeat are compared field by field, see :func:`split_repeats`.
    ``copies`` names a column for the number of rows that each one stands for, if wanted.
    With the numbers of its ``files``, the feed is aggregated by hashing; a minimum over file names makes Spark sort it.
    ``store`` writes the merged rows down as well, for a result that is read more than once.
    """
    fields = feed_fields(cleaned)
    single, several = split_repeats(cleaned, fields)
    single = single.select(SOURCE_FILE, LINE_NO, *fields, *([F.lit(1).cast("long").alias(copies)] if copies else []))
    merged = merge_repeats(several, fields, copies, files)
    return single.unionByName(materialize(merged, "merged-rows") if store else merged)


def merge_repeats(cleaned: DataFrame, fields: Sequence[str], copies: str | None, files: FileNumbers | None) -> DataFrame:
    """What :func:`deduplicate` returns, by comparing all rows."""
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    if files is not None:
        position = F.shiftleft("_file_no", files.line_bits).bitwiseOR(F.col(LINE_NO))
        return (cleaned.join(F.broadcast(files.numbers), SOURCE_FILE)
                .groupBy(*fields).agg(F.min(position).alias("_first"), *counted)
                .withColumn("_file_no", F.shiftright("_first", files.line_bits))
                .join(F.broadcast(files.numbers), "_file_no")
                .select(SOURCE_FILE, F.col("_first").bitwiseAND(F.lit((1 << files.line_bits) - 1)).alias(LINE_NO),
                        *fields, *([copies] if copies else [])))
    first = F.min(F.struct(F.col(SOURCE_FILE), F.col(LINE_NO))).alias("_first")
    return (cleaned.groupBy(*fields).agg(first, *counted)
            .select(F.col("_first." + SOURCE_FILE).alias(SOURCE_FILE),
                    F.col("_first." + LINE_NO).alias(LINE_NO), *fields, *([copies] if copies else [])))


def extract_and_clean(feed: DataFrame, store: bool = False) -> DataFrame:
    """The staging table of a raw feed: located, complete, cleaned, deduplicated; stored whole if it is read more than once."""
    located = strip_column_names(with_arrival_order(feed))
    return deduplicate(cleaned_rows(located), files=survey_files(located)[1], store=store)


def staged_fields(staged: DataFrame) -> DataFrame:
    """The staging table without its locators."""
    return staged.select(*feed_fields(staged))


# --- Row-level reports on the raw feed -------------------------------------------------

def incomplete_rows(feed: DataFrame) -> DataFrame:
    """Rows that cleaning drops for a missing field, with the missing field names."""
    fields = feed_fields(feed)
    names = F.array(*[F.when(is_missing(c), F.lit(c)) for c in fields])
    return (drop_tag_lines(feed)
            .select(SOURCE_FILE, LINE_NO, F.filter(names, lambda x: x.isNotNull()).alias("missing_columns"))
            .where(F.size("missing_columns") > 0))


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Cleaned rows that deduplication removes, each with the row kept in its place.

    The kept row of each repeated group is found by an aggregate (no skew: repeats are
    combined map-side), then joined back on the feed fields.
    """
    cleaned = cleaned_rows(feed)
    fields = feed_fields(cleaned)
    kept = (cleaned.groupBy(*fields)
            .agg(F.min(F.struct(SOURCE_FILE, LINE_NO)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 1)
            .select(*fields, F.col("_first." + SOURCE_FILE).alias("kept_source_file"),
                    F.col("_first." + LINE_NO).alias("kept_line_no")))
    return (cleaned.join(kept, fields, "inner")
            .where((F.col(SOURCE_FILE) != F.col("kept_source_file"))
                   | (F.col(LINE_NO) != F.col("kept_line_no")))
            .select(SOURCE_FILE, LINE_NO, "kept_source_file", "kept_line_no"))


def commodity_name_changes(feed: DataFrame) -> DataFrame:
    """Raw commodity names that cleaning rewrites, with their clean form and row count."""
    return (complete_rows(feed)
            .groupBy(F.col("commodity").alias("raw_commodity"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("raw_commodity", clean_commodity("raw_commodity").alias("clean_commodity"), "row_count")
            .where(F.col("raw_commodity") != F.col("clean_commodity")))


def field_null_profile(feed: DataFrame) -> DataFrame:
    """Per feed field: rows considered, null values and missing-value tokens.

    One pass computes all counts; the wide result is then unpivoted.
    """
    from pricestar.model import MISSING_TOKENS

    rows = drop_tag_lines(feed)
    fields = feed_fields(rows)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(fields):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(F.col(c).isin(*MISSING_TOKENS)).alias(f"_t{i}"))
    wide = rows.agg(*aggs)
    per_field = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_t{i}").alias("token_count"))
        for i, c in enumerate(fields)]))
    return (wide.select(F.col("_rows").alias("rows"), per_field)
            .select("column_name", "rows", "null_count", "token_count"))


def preview(staged: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` staged rows in a repeatable order, numbered from 1.

    Ordering is by every feed field in feed order; Spark runs this as a
    per-partition top-k followed by one small merge.
    """
    fields = feed_fields(staged)
    top = staged.select(*fields).orderBy(*[F.col(c).asc_nulls_first() for c in fields]).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in fields])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *fields)


def file_profile(feed: DataFrame) -> DataFrame:
    """Per source file: rows, rows with a valid date, date span and distinct days."""
    from pricestar.functions.dates import parse_day

    rows = drop_tag_lines(feed).select(SOURCE_FILE, parse_day("date").alias("_day"))
    per_day = rows.groupBy(SOURCE_FILE, "_day").agg(F.count(F.lit(1)).alias("_n"))
    return (per_day.groupBy(SOURCE_FILE)
            .agg(F.sum("_n").alias("rows"),
                 F.sum(F.when(F.col("_day").isNotNull(), F.col("_n")).otherwise(0)).alias("dated_rows"),
                 F.min("_day").alias("earliest_date"),
                 F.max("_day").alias("latest_date"),
                 F.count("_day").alias("distinct_dates"))
            .select(SOURCE_FILE, F.col("rows").cast("long"), F.col("dated_rows").cast("long"),
                    "earliest_date", "latest_date", "distinct_dates"))


def strip_names(names: Sequence[str]) -> list[str]:
    """Header names as the loader compares them: surrounding whitespace removed."""
    return [n.lstrip("\ufeff").strip() for n in names]


__all__ = [
    "any_missing", "clean_fields", "cleaned_rows", "commodity_name_changes", "complete_rows",
    "deduplicate", "drop_tag_lines", "duplicate_rows", "extract_and_clean", "feed_fields",
    "field_null_profile", "file_profile", "incomplete_rows", "parse_price", "preview",
    "staged_fields", "strip_column_names", "strip_names", "strip_whitespace", "survey_files", "with_arrival_order",
]
