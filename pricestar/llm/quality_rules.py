"""Quality rules on whole texts: repetition, length, and how well public vocabularies fit.

A vocabulary trained on ordinary prose needs few tokens for ordinary prose.  Shouting,
symbol noise and wrongly decoded text need many more, and repeated filler uses few
distinct ones.  So each text is measured by its characters per token, its share of
byte-fallback tokens and the entropy of its tokens, and rejected outside the band of
its language.  The bands follow from the quartiles over the distinct texts of a language, so
they fit any vocabulary and any mix of languages, and copies don't shift them.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricestar.llm.encoding import encoder
from pricestar.llm.tables import broadcast_up_to, stored

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

#: How many quartile distances beyond the quartiles a band reaches.
FENCE = 2.0
#: Distances count as at least this share of the upper quartile, so equal texts don't make a band of no width.
LEAST_SPREAD = 0.02
#: By how much a measure of one token varies by chance; a text's band widens by this over the root of its tokens.
NOISE = {"chars_per_token": 2.0, "byte_share": 0.5, "token_entropy_share": 0.6}
MOST_LANGUAGES = 10_000
#: Texts by which a source sets the bands of a language; the texts of a larger source share that weight.
SOURCE_VOTES = 100
#: The weight of a whole vote, as quartiles take whole numbers only.
VOTE = 1_000_000_000
#: Sources (per language) whose sizes may be broadcast.
MOST_SOURCES = 1_000_000

KINDS = {
    **dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), pa.int64()),
    "base_failed": pa.bool_(), "n_tokens": pa.int64(),
    **dict.fromkeys(("chars_per_token", "byte_share", "token_entropy", "token_entropy_share"), pa.float64()),
    "content": pa.int64(),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which the text has more than once."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    # Equal hashes only propose windows; the words themselves decide.
    at = np.sort(order[np.append(same, False) | np.append(False, same)]).tolist()
    seen = Counter(tuple(words[i:i + WINDOW]) for i in at)
    covered = np.zeros(len(words), bool)
    for i in at:
        if seen[tuple(words[i:i + WINDOW])] > 1:
            covered[i:i + WINDOW] = True
    return int(covered.sum())


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(raw) - len(raw.translate(None, SPACES))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def measure(text: Column, vocabulary: str) -> Column:
    """All measures of a text as one struct; a null text counts as one without words.

    ``base_failed`` is true below ten words or if over a fifth of the words lie in repeated
    five-word windows.  ``token_entropy_share`` is the entropy over the highest that a text of as many tokens can have.
    ``content`` is a hash by which copies are known.
    """
    @F.arrow_udf(from_arrow_type(pa.struct(list(KINDS.items()))))
    def of(texts: pa.Array) -> pa.Array:
        tokens = encoder(vocabulary)
        ids = tokens.encode(texts)
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        rows = []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            counts = rule_counts(text)
            base_failed = counts[0] < MIN_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]
            own = flat[ends[i]:ends[i + 1]]
            n = len(own)
            share = np.unique(own, return_counts=True)[1] / max(n, 1)
            entropy = float(-(share * np.log2(share)).sum())
            rows.append((*counts, base_failed, n, len(text) / max(n, 1), float(tokens.byte_ids[own].mean()) if n else 0.0,
                         entropy, entropy / math.log2(min(n, tokens.size)) if n > 1 else 0.0,
                         int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)))
        columns = zip(*rows, strict=True) if rows else [[] for _ in KINDS]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS.values(), strict=True)], list(KINDS))

    # Not to be run again for each place where the struct is used.
    return of.asNondeterministic()(text)


def quality_bands(measured: DataFrame) -> DataFrame:
    """The quartiles of each measure in NOISE, per language, over the texts that pass the base rules.

    Copies of a text count once.  Sources count equally, except that one with fewer than
    SOURCE_VOTES texts counts by its texts, so a single page doesn't weigh as much as a whole site.
    """
    texts = stored(measured.where("NOT q.base_failed").groupBy("language", F.col("q.content").alias("content"))
                   .agg(F.min("source").alias("source"), *(F.min(f"q.{name}").alias(name) for name in NOISE)), "distinct-texts")
    sizes = stored(texts.groupBy("language", "source").agg(F.count("*").alias("n_texts")), "source-sizes")
    weight = F.greatest(F.lit(1), F.floor(VOTE / F.greatest(F.lit(1.0), F.col("n_texts") / SOURCE_VOTES))).cast("bigint")
    # Rounded values keep the counts that a quartile needs small for any number of texts.
    quartiles = [F.percentile(F.round(name, 4), [0.25, 0.75], weight).alias(name) for name in NOISE]
    return (texts.join(broadcast_up_to(sizes, MOST_SOURCES), ["language", "source"])
            .groupBy("language").agg(*quartiles))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``kept`` to rows that hold the measures ``q`` of a text and its ``language``.

    A column ``source``, if there is one, tells where a text comes from.
    The texts that pass the base rules set the bands of their language; texts without a language form
    one of their own.  A text is kept if it passes the base rules and lies within all three bands.
    All other columns are carried along.
    """
    measured = stored(measured.withColumn("language", F.coalesce("language", F.lit(""))), "measured")
    source = F.xxhash64("source") if "source" in measured.columns else F.lit(0).cast("bigint")
    bands = stored(quality_bands(measured.select("language", "q", source.alias("source"))), "quality-bands")
    bands = bands.select("language", F.struct(*NOISE).alias("band"))

    def reach(name: str) -> Column:
        low, high = F.col("band")[name][0], F.col("band")[name][1]
        return FENCE * F.greatest(high - low, LEAST_SPREAD * high) + NOISE[name] / F.sqrt("q.n_tokens")

    fits = F.col("q.chars_per_token").between(F.element_at("band.chars_per_token", 1) - reach("chars_per_token"),
                                              F.element_at("band.chars_per_token", 2) + reach("chars_per_token"))
    fits &= F.col("q.byte_share") <= F.element_at("band.byte_share", 2) + reach("byte_share")
    fits &= F.col("q.token_entropy_share") >= F.element_at("band.token_entropy_share", 1) - reach("token_entropy_share")
    return (measured.join(broadcast_up_to(bands, MOST_LANGUAGES), "language", "left")
            .withColumn("kept", F.when(F.col("q.base_failed"), False).otherwise(fits)).drop("band"))
