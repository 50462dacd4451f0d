"""Ready-made jobs over stored corpus tables, each taking (spark, folder).

The folder holds ``documents``, ``benchmark``, ``labels``, ``conversations`` and ``embeddings``
as ``<name>.parquet``.  Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.config import scratch_dir
from pricestar.llm import (
    decontamination, line_dedup, packing, perspectives, phrases, quality_model, quality_rules, secrets, simhash, token_counts,
    token_files, toxicity, whitening,
)

PACKED_VOCABULARY, PACKED_END_ID = "word_bpe_49k.json", 1
FILED_VOCABULARY, FILED_END_ID = "byte_bpe_50k.json", 2
COUNTED_VOCABULARY, TOKEN_LIMIT = "byte_bpe_50k.json", 512
RULES_VOCABULARY = "piece_bpe_32k.model"
WORDS_VOCABULARY = "byte_bpe_50k.json"
GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece with its place."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), vocabulary(PACKED_VOCABULARY), PACKED_END_ID)
    return packing.place_pieces(pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known format, their digest, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", secrets.secrets(F.col("text"), vocabulary(WORDS_VOCABULARY)).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_span_list(known), 256).alias("base_sha256"),
                        _span_list(F.col("found")).alias("spans"), count("novel").alias("n_novel"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other names, numbers or units."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    trees = quality_model.train(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to Arrow token files and describe each document as read back from them."""
    index = token_files.write_token_files(table(spark, folder, "documents"), vocabulary(FILED_VOCABULARY), FILED_END_ID,
                                          scratch_dir(spark, "token-files"))
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def render_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once for each speaker as the assistant."""
    return perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def remove_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return (line_dedup.remove_boilerplate(table(spark, folder, "documents"))
            .select("doc.doc_id", "doc.text", "n_lines", "n_removed"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, through a count cache that starts empty."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary(COUNTED_VOCABULARY),
                                       scratch_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    measured = table(spark, folder, "documents").select(
        "doc_id", "source", F.col("lang").alias("language"), quality_rules.measure(F.col("text"), vocabulary(RULES_VOCABULARY)).alias("q"))
    return quality_rules.judge(measured).select("doc_id", "q.*", "kept").drop("content")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    examples = toxicity.learn(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), examples).alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                    "toxicity.evidence"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return (whitening.whiten(table(spark, folder, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("bigint")))
