"""Token counts that are remembered by content.

Counts are kept in a cache table under a digest of the content and a digest of the
tokenizer (its file and its library's version).  A run compares digests first, so texts
with cached counts never move.  It encodes each distinct content that the cache lacks once, appends the new counts, and reads every document's count
from the cache.
"""

from __future__ import annotations

import hashlib
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.llm.encoding import encoder
from pricestar.llm.tables import broadcast_up_to, stored

#: Digests that are sent to every task, at most (32 bytes each).
MOST_BROADCAST = 500_000
BUSY = 1000
CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def tokenizer_digest(vocabulary: str) -> str:
    """Changes with the vocabulary file and with the library that reads it."""
    library = "sentencepiece" if vocabulary.endswith(".model") else "tokenizers"
    return hashlib.sha256(f"{library} {version(library)}\n".encode() + Path(vocabulary).read_bytes()).hexdigest()[:32]


def content(text: Column) -> Column:
    """What is counted: a null text counts as empty.  Anything else may change the count, so it stays."""
    return F.coalesce(text, F.lit(""))


def count_tokens(docs: DataFrame, vocabulary: str, cache_path: str) -> DataFrame:
    """Count the tokens of every text, by way of the cache table at ``cache_path``.

    Reads ``doc_id`` and ``text``; returns doc_id, n_bytes (UTF-8) and n_tokens, one row
    per input row, repeated rows included.  The cache is created if it is missing.
    """
    spark, tokenizer = docs.sparkSession, tokenizer_digest(vocabulary)

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.compute.list_value_length(encoder(vocabulary).encode(texts)).cast(pa.int64())

    def cached() -> DataFrame:
        # Two runs at once may have stored the same content.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == tokenizer)
                .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))

    def append(counts: DataFrame) -> None:
        counts.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    append(spark.createDataFrame([], "content binary, n_tokens bigint"))
    text = content(F.col("text"))
    digest = F.unhex(F.sha2(text, 256))
    rows = stored(docs.select("doc_id", digest.alias("content"), F.octet_length(text).cast("bigint").alias("n_bytes")), "text-digests")
    copies = stored(rows.groupBy("content").agg(F.count(F.lit(1)).alias("copies")), "digest-copies")
    misses = stored(copies.join(cached(), "content", "left_anti").select("content"), "digests-to-count")
    if not misses.isEmpty():
        # Copies meet before the shuffle, so a content that fills a third of the table still sends one row
        # per task.  All of them are equal; unlike first(), min() lets a broadcast list drop the rest even earlier.
        distinct = docs.select(digest.alias("content"), text.alias("text")).groupBy("content").agg(F.min("text").alias("text"))
        fresh = distinct.join(broadcast_up_to(misses, MOST_BROADCAST), "content", "left_semi")
        append(fresh.select("content", n_tokens("text").alias("n_tokens")))
    # A content with more than this share of all rows gets its count by broadcast; there are fewer than BUSY of them.
    busy = copies.where(F.col("copies") * BUSY > rows.count()).select("content")
    counts = cached()
    joined = (rows.join(F.broadcast(busy), "content", "left_anti").join(counts, "content")
              .unionByName(rows.join(F.broadcast(counts.join(F.broadcast(busy), "content", "left_semi")), "content")))
    return joined.select("doc_id", "n_bytes", "n_tokens")
