"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the stage before
it kept.  Stages are written as tables, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.llm import decontamination, jobs, line_dedup, packing, quality_rules, simhash
from pricestar.llm.tables import stored


def known_by() -> Column:
    """What a document is known by: its id and text, as ids may repeat or be missing."""
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = docs.select(F.struct("*").alias("doc"), "source", F.col("lang").alias("language"),
                           quality_rules.measure(F.col("text"), jobs.vocabulary(jobs.RULES_VOCABULARY)).alias("q"))
    return quality_rules.judge(measured).where("kept").select("doc.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sites share; n_chars follows the new text."""
    cleaned = line_dedup.remove_boilerplate(docs).select("doc.*").select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, where a null comes first.

    Exact repeats of a row count as one document.
    """
    groups = simhash.near_duplicate_groups(docs.select(known_by().alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("known_by")).distinct()
    return (docs.select(F.struct("*").alias("doc"), known_by().alias("known_by")).join(firsts, "known_by", "left_semi")
            .dropDuplicates(["known_by"]).select("doc.*"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs.select(known_by().alias("doc_id"), "text"), jobs.table(spark, folder, "benchmark"))
    return (docs.select(F.struct("*").alias("doc"), known_by().alias("known_by"))
            .join(leaks.select(F.col("doc_id").alias("known_by")).distinct(), "known_by", "left_anti").select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences; one row per piece with its place."""
    return packing.place_pieces(packing.token_pieces(docs, jobs.vocabulary(jobs.PACKED_VOCABULARY), jobs.PACKED_END_ID))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaking_documents),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
