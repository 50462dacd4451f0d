"""Phrases whose words belong together, by dynamic itemset counting.

A phrase can only be frequent if the phrases it leaves without its first and without its last word
are.  Counting one length after another would need a pass over the corpus for each.  Here
lengths overlap: the corpus is cut into shards that are scanned in a cycle, and a phrase
is counted from the first shard on before which both its parts have reached the
threshold.  After one full cycle its count is complete.

These counts are kept by hashes, which are small, so two phrases may share one.  That never hides a frequent
phrase.  A last scan counts the phrases found so by their words.

Which phrases have reached the threshold is told to the tasks by a filter of fixed size, as the
phrases themselves grow with the corpus.  A crowded filter takes some phrases for frequent that
aren't; these are counted as well, which costs time but changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestar.config import scratch_dir
from pricestar.llm.tables import stored, text_slices

#: More shards start longer phrases sooner, but each newly frequent phrase prolongs the scan by up to that many jobs.
SHARDS = 2
LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
#: Bits of the filter of frequent phrases, 8 MB, in buckets that Spark's bitmap functions build.
FILTER_BITS, BUCKET_BITS = 1 << 26, 1 << 15
#: An odd number that spreads the bits of a phrase's hash.
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Counts that a task holds at most before it passes them on.
MOST_HELD = 2_000_000
#: Parts that the phrases of one language are ranked in before their best are ranked together.
RANKED_PARTS = 64

# Lower-cases A-Z, and makes every break a line feed and every gap between words a space.
UPPER, BREAKS = bytes(range(65, 91)), b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(UPPER + BREAKS + b"\t", UPPER.lower() + b"\n" * len(BREAKS) + b" ")
BREAK, GAP = 10, 32


def encode_words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers, with -1 at each break, and the words that the numbers stand for."""
    raw = np.frombuffer("\n".join(texts).encode().translate(PLAIN), np.uint8)
    inside = np.concatenate([[False], (raw != BREAK) & (raw != GAP), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Without the characters between them, words follow one another as Arrow stores strings.
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside[1:-1]].tobytes()))
    encoded = words.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(raw == BREAK), starts)
    codes = np.insert(encoded.indices.to_numpy(), np.flatnonzero(np.diff(piece)) + 1, -1)
    return np.append(codes, -1).astype(np.int32), encoded.dictionary


def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal texts out to the shards and encode them; words are written as language, tab, word."""
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column("text")):
            languages = batch.column("lang").slice(done, len(texts)).to_pylist()
            done += len(texts)
            texts = texts.to_pylist()
            for shard in range(min(SHARDS, len(texts))):
                by_language: dict[str, list[str]] = {}
                for language, text in zip(languages[shard::SHARDS], texts[shard::SHARDS], strict=True):
                    by_language.setdefault(language, []).append(text)
                codes, vocabulary, known = [], [], 0
                for language, some in by_language.items():
                    code, words = encode_words(some)
                    codes.append(np.where(code < 0, -1, code + known).astype("<i4"))
                    vocabulary.append(pc.binary_join_element_wise(pa.scalar(language), words, "\t"))
                    known += len(words)
                if not known:
                    continue
                words = pa.concat_arrays(vocabulary)
                marks = np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False)), "<u8", known)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([np.concatenate(codes).tobytes()], pa.binary()),
                     pa.array([marks.tobytes()], pa.binary()), pa.ListArray.from_arrays([0, known], words)],
                    ["shard", "codes", "marks", "vocabulary"])


def holds(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the filter holds the phrases with these marks."""
    place = (marks & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7)) & 1 == 1


def lengthen(mark: np.ndarray, starts: np.ndarray, codes: np.ndarray, marks: np.ndarray, length: int) -> None:
    """Turn the marks of phrases of ``length`` words that begin at ``starts`` into those with the next word."""
    mark[starts] = (mark[starts] ^ (mark[starts] >> np.uint64(29))) * MIXER + marks[codes[starts + length]]


def count_active(codes: np.ndarray, marks: np.ndarray, reached: np.ndarray, completed: np.ndarray,
                 words_too: bool) -> Iterator[pa.RecordBatch]:
    """Count the phrases of one encoded text that are active, by their marks, length by length.

    Active are phrases whose parts both are in ``reached``, the filter of now, but not both in
    ``completed``, the filter of one cycle ago.  Single words are active in the first cycle.  A mark is a
    hash; ``marks`` has those of the words.
    """
    said, mark = codes >= 0, marks[codes]
    now, before = said & holds(reached, marks)[codes], said & holds(completed, marks)[codes]
    active = said & words_too
    for length in range(1, LONGEST + 1):
        # Here now, before and mark tell of the phrases of this length that begin at each place.
        counts = pa.array(mark[active].view(np.int64)).value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["mark", "n"])
        both, both_before = (np.append(held[:-1] & held[1:], False) for held in (now, before))
        active = both & ~both_before
        starts = np.flatnonzero(both)
        lengthen(mark, starts, codes, marks, length)
        now, before = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
        # A phrase that the filter took for frequent before its parts were so counts only from then on.
        now[starts], before[starts] = holds(reached, mark[starts]), both_before[starts] & holds(completed, mark[starts])


def distinct(codes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each distinct phrase among those that begin at ``starts``, and how often it occurs."""
    ids = codes[starts].astype(np.int64)
    for place in range(1, length):
        ids = pa.array(ids << 32 | codes[starts + place]).dictionary_encode().indices.to_numpy().astype(np.int64)
    counts = np.bincount(ids)
    example = np.zeros(len(counts), np.int64)
    example[ids] = starts
    return example[counts > 0], counts[counts > 0]


def count_found(codes: np.ndarray, marks: np.ndarray, vocabulary: pa.Array, found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the phrases of one encoded text that the filter ``found`` holds, by their words, and all words of each language."""
    row = lambda phrases, n: pa.RecordBatch.from_arrays([phrases, pa.array(n).cast(pa.int64())], ["phrase", "n"])
    said, mark = codes >= 0, marks[codes]
    languages = pc.replace_substring_regex(vocabulary, r"[^\t]*\z", "").dictionary_encode()
    yield row(languages.dictionary, np.bincount(languages.indices.to_numpy()[codes[said]], minlength=len(languages.dictionary)))
    words, kept = pc.replace_substring_regex(vocabulary, r"^(?s:.*)\t", ""), said & holds(found, marks)[codes]
    for length in range(1, LONGEST + 1):
        if not kept.any():
            return
        example, counts = distinct(codes, np.flatnonzero(kept), length)
        parts = [words.take(pa.array(codes[example + place])) for place in range(1, length)]
        yield row(pc.binary_join_element_wise(vocabulary.take(pa.array(codes[example])), *parts, " "), counts)
        starts = np.flatnonzero(kept[:-1] & kept[1:])
        lengthen(mark, starts, codes, marks, length)
        kept = np.zeros(len(codes), bool)
        kept[starts] = holds(found, mark[starts])


def added_up(counts: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Add up the counts of a task's texts, as far as ``MOST_HELD`` rows go, so that fewer leave it."""
    held, rows = [], 0
    for batch in counts:
        held.append(batch)
        rows += len(batch)
        if rows > MOST_HELD:
            sums = sum_by(held, key)
            held, rows = [sums], len(sums)
            if rows > MOST_HELD // 2:
                yield sums
                held, rows = [], 0
    if rows:
        yield sum_by(held, key)


def sum_by(counts: list[pa.RecordBatch], key: str) -> pa.RecordBatch:
    sums = pa.Table.from_batches(counts).group_by(key).aggregate([("n", "sum")]).combine_chunks()
    return pa.RecordBatch.from_arrays([sums[name].combine_chunks() for name in (key, "n_sum")], [key, "n"])


def frequent_filter(counts: DataFrame, least: int) -> np.ndarray:
    """The filter of all phrases counted at least ``least`` times; its size is fixed."""
    place = F.col("mark").bitwiseAND(F.lit(FILTER_BITS - 1))
    buckets = (counts.where(F.col("n") >= least).select(place.alias("place"))
               .groupBy(F.floor(F.col("place") / BUCKET_BITS).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.col("place") % BUCKET_BITS).alias("bits")))
    bits = np.zeros((FILTER_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in buckets.collect():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Count all phrases of up to five words that occur at least ``least`` times in their language.

    Returns lang, phrase (words joined by spaces), words (how many), n, and total (all words of the language).
    """
    spark = docs.sparkSession
    text = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = scratch_dir(spark, "phrase-shards")
    (text.mapInArrow(encode_shards, "shard int, codes binary, marks binary, vocabulary array<string>")
     .write.partitionBy("shard").option("compression", "zstd").parquet(encoded))
    shards = spark.read.schema("codes binary, marks binary, vocabulary array<string>, shard int").parquet(encoded)

    # Phrases that are still counted, by their marks, each with the step in which it was first seen.
    counts = spark.createDataFrame([], "mark bigint, n bigint, since int")
    reached = np.zeros(FILTER_BITS // 8, np.uint8)
    # The filter before each step.  One that is hardly filled compresses to little.
    filters, step = [zlib.compress(reached, 1)], 0
    # A cycle without a newly frequent phrase leaves nothing to count.
    while step < SHARDS or filters[step] != filters[step - SHARDS]:
        known = spark.sparkContext.broadcast((filters[step], filters[max(step - SHARDS, 0)]))

        def count(batches: Iterator[pa.RecordBatch], known=known, words_too=step < SHARDS) -> Iterator[pa.RecordBatch]:
            now, completed = (np.frombuffer(zlib.decompress(f), np.uint8) for f in known.value)
            counted = (count_active(np.frombuffer(codes.as_buffer(), "<i4"), np.frombuffer(marks.as_buffer(), "<u8"), now, completed, words_too)
                       for batch in batches for codes, marks in zip(*batch.columns, strict=True))
            yield from added_up(chain.from_iterable(counted), "mark")

        new = (shards.where(F.col("shard") == step % SHARDS).select("codes", "marks")
               .mapInArrow(count, "mark bigint, n bigint").withColumn("since", F.lit(step)))
        counts = counts.unionByName(new).groupBy("mark").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # What was first seen a cycle ago has its whole count; if it is too small, the phrase is done with.
        unfinished = F.col("since") > step - SHARDS + 1
        counts = stored(counts.where(unfinished | (F.col("n") >= least)), "phrase-counts")
        known.destroy()
        reached = reached | frequent_filter(counts, least)
        filters.append(zlib.compress(reached, 1))
        counts = counts.where(unfinished)
        step += 1

    found = spark.sparkContext.broadcast(filters[step])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(zlib.decompress(found.value), np.uint8)
        counted = (count_found(np.frombuffer(codes.as_buffer(), "<i4"), np.frombuffer(marks.as_buffer(), "<u8"), vocabulary.values, bits)
                   for batch in batches for codes, marks, vocabulary in zip(*batch.columns, strict=True))
        yield from added_up(chain.from_iterable(counted), "phrase")

    exact = (shards.select("codes", "marks", "vocabulary").mapInArrow(count_words, "phrase string, n bigint")
             .groupBy("phrase").agg(F.sum("n").alias("n")))
    exact = stored(exact.select(F.regexp_extract("phrase", r"^((?s).*)\t", 1).alias("lang"),
                                F.substring_index("phrase", "\t", -1).alias("phrase"), "n"), "exact-counts")
    return (exact.where((F.col("phrase") != "") & (F.col("n") >= least)).withColumn("words", F.size(F.split("phrase", " ")))
            .join(exact.where("phrase = ''").select("lang", F.col("n").alias("total")), "lang"))


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The phrases of each language that occur more often than their parts would let expect.

    Reads ``lang`` and ``text``.  Words are lower-cased (A-Z) and parted by spaces and tabs; phrases don't reach over
    punctuation or line ends.  A phrase of two to five words with ``least`` occurrences or more scores
    1000 · a · n / (l · r), rounded down, where a, l and r count the phrase and the two parts of a cut, and n all words of the language.
    Its lowest-scoring cut counts.  Phrases that occur only inside one longer phrase are left out.
    Returns the best ``most`` of each language: lang, rank, phrase, a, l, r, n, score; ties go by a, then by phrase.

    A null language counts as "und" and a null text as empty; every copy of a row counts.  An empty table
    gives no rows.
    """
    counts = stored(count_phrases(docs, least), "frequent-phrases")
    # A phrase that lies in a longer one each time also does so in one that is longer by a word.
    longer = counts.where(F.col("words") > 2).withColumn("in", F.split("phrase", " "))
    inner = F.explode(F.array(*[F.array_join(F.slice("in", first, F.col("words") - 1), " ") for first in (1, 2)]))
    swallowed = longer.select("lang", inner.alias("phrase"), "n").distinct()
    candidates = counts.where(F.col("words") > 1).join(swallowed, ["lang", "phrase", "n"], "left_anti")

    part = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "total", F.col("n").alias("a"), "words", part.alias("in"),
                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    join = lambda first, length: F.array_join(F.slice("in", first, length), " ")
    cuts = cuts.select("lang", "phrase", "total", "a", "cut", join(F.lit(1), F.col("cut")).alias("left"),
                       join(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    of = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("total"), whole("l") * whole("r"))
    scored = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "total", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")))

    best = [F.desc("worst.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)).alias("part")
    for group in (["lang", part], ["lang"]):
        scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)))
                  .where(F.col("rank") <= most))
    return scored.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "worst.l", "worst.r",
                         F.col("total").alias("n"), "worst.score")
