"""Removal of boilerplate lines that spread over many sites.

A line is boilerplate if it stands on at least ``min_sites`` distinct sites.  The sites of
each line hash are counted by HyperLogLog sketches, which merge by aggregation, so
a line on every page costs one small sketch per task.  Lines whose estimate lies near
the threshold get an exact distinct count before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.llm.tables import stored
from pricestar.operators.busy_keys import look_up

MIN_SITES = 10
#: A document that would lose more than this share of its text is a copy, not a page
#: with boilerplate.  It stays whole, for near-duplicate removal to decide on.
MOST_LOST = 0.5
#: Keys of boilerplate lines that may be broadcast (under 100 MB).
MOST_LINES = 2_000_000
SKETCH_LOG_K = 10
#: Six standard errors of a sketch with 2**SKETCH_LOG_K registers.
SKETCH_ERROR = 6 * 1.04 / 2 ** (SKETCH_LOG_K / 2)


def line_key(line: Column) -> Column:
    """A hash of the line without outer white space; null for a blank line."""
    trimmed = F.trim(line, F.lit(" \t\r\x0b\x0c\xa0"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The keys of lines that stand on at least ``min_sites`` distinct values of ``source``.

    A null source counts as no site.
    """
    lines = (docs.where("source IS NOT NULL")
             .select("source", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
             .where("line IS NOT NULL"))
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_LOG_K)).alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 1), "line-spread")
    far_above = F.col("sites") > min_sites * (1 + SKETCH_ERROR) + 1
    near = lines.join(spread.where(~far_above).select("line"), "line", "left_semi")
    exact = near.groupBy("line", "source").agg(F.lit(1)).groupBy("line").agg(F.count("*").alias("sites"))
    return spread.where(far_above).select("line").union(exact.where(F.col("sites") >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, most_lost: float = MOST_LOST) -> DataFrame:
    """Take boilerplate lines out of every text.

    Reads ``doc_id``, ``text`` and ``source``.  Returns all columns of ``docs``, with ``text``
    cleaned, in a struct ``doc``, and beside it n_lines and n_removed.  Documents stay in
    the table even if little is left of them; null texts stay null, and rows that share
    a doc_id are treated one by one.
    """
    lines = F.coalesce(F.split("text", "\n"), F.array().cast("array<string>"))
    numbered = F.transform(lines, lambda line, i: F.struct(line_key(line).alias("line"), i.alias("at"), F.length(line).alias("size")))
    # Rows are joined by hashes of what was read, as ids may repeat.
    row_key = F.struct(F.xxhash64("doc_id", "text"), F.hash("text"))
    boilerplate = stored(boilerplate_lines(docs, min_sites).withColumn("shared", F.lit(True)), "boilerplate")
    own = (docs.select(row_key.alias("row_key"), F.length("text").alias("n_chars"), F.explode(numbered).alias("l"))
           .select("row_key", "n_chars", "l.*").where("line IS NOT NULL"))
    found = (look_up(own, boilerplate, ["line"], MOST_LINES, position=("row_key", "at")).where("shared")
             .groupBy("row_key", "n_chars").agg(F.collect_set(F.struct("at", "size")).alias("hits")))
    lost = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, hit: total + hit["size"])
    found = found.where(lost <= most_lost * F.col("n_chars")).select("row_key", F.col("hits.at").alias("drop"))
    joined = docs.select(F.struct("*").alias("doc"), row_key.alias("row_key")).join(found, "row_key", "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("drop", i))
    text = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("doc").withField("text", text).alias("doc"),
                         F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed"))
