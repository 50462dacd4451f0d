"""Benchmark items in training text, also with other numbers, names or units.

Texts become templates: numbers, capitalised names and units of measure turn into typed
placeholders, where a name of several words is one.  Every five-word window of a template is hashed and joined with the
windows of the benchmark items.  A document leaks an item if at least four fifths of
the item's windows stand in it and the placeholders are filled consistently: whatever
replaces a name or number at one place replaces it everywhere.

Some short items are little more than numbers and names, so their templates fit too much.
They are searched for as they stand, with their real numbers and names.

All steps are built-in column functions.  Only hashes and positions are shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.llm.tables import broadcast_up_to, stored

WINDOW = 5
MIN_LITERALS = 3
MIN_SHARE = 0.8
#: Benchmark windows, and documents with hits, that may be broadcast (under 50 and 100 MB).
MOST_WINDOWS, MOST_HIT_ROWS = 1_000_000, 2_000_000

WORD = r"\p{L}[\p{L}\p{M}'’-]*|\d+(?:[.,]\d+)*"
#: A capitalised word, with titles and initials before it; and several such words in a row.
NAME_WORD = (r"(?:(?:\p{Lu}|Mrs?|Ms|Dr|Prof|St)\.[\s\p{Z}]*+){0,3}"
             r"[\p{Lu}\p{Lt}][\p{L}\p{M}'’\-&&[^\p{Lu}\p{Lt}]]*+(?!\p{L})")
SPACE = r"[\s\p{Z}]+"
WHOLE_NAME = f"{NAME_WORD}(?:{SPACE}{NAME_WORD})*+"
NUMBER, NAME, UNIT = "\x01number", "\x01name", "\x01unit"
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles",
    "mg", "g", "kg", "grams", "kilograms", "ounces", "pound", "pounds", "tons",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "cup", "cups",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros",
    "percent", "degrees", "mph", "kmh", "watts", "volts",
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even if inner functions use it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words and numbers of a text, in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 0), F.array().cast("array<string>"))


def terms(text: Column) -> Column:
    """The words and numbers of a text, with neighbouring name words as one."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"{WHOLE_NAME}|{WORD}"), 0), F.array().cast("array<string>"))


def is_number(word: Column) -> Column:
    return F.substring(word, 1, 1).between("0", "9")


def template(own: Column) -> Column:
    """Each word in lower case, or the placeholder that stands for it."""
    def canonical(word: Column, before: Column) -> Column:
        low, rest = F.lower(word), F.substring(word, 2, 1 << 30)
        return (F.when(is_number(word), NUMBER).when(low.isin(*UNITS) & is_number(before), UNIT)
                .when((low != word) & ((F.lower(rest) == rest) | word.rlike(SPACE) | word.contains(".")), NAME).otherwise(low))

    return let(own, lambda all_words: F.transform(all_words, lambda word, i: canonical(word, F.get(all_words, i - 1))))


def windows(template_words: Column) -> Column:
    """The hash of each run of WINDOW words, in order; none for a shorter text."""
    return let(F.transform(template_words, lambda word: F.xxhash64(word)), lambda hashes: F.when(
        long_enough(hashes), F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1),
                                         lambda at: F.xxhash64(F.slice(hashes, at, WINDOW)))))


def long_enough(own: Column) -> Column:
    return F.size(own) >= WINDOW


def real_windows(own: Column) -> Column:
    """The windows of the words as they stand, in any case."""
    return windows(F.transform(own, F.lower))


def readings(benchmark: DataFrame) -> DataFrame:
    """Each item in two ways: by its terms, and (``lower``) by its single words, as copies in lower case have them.

    Places in an item count its terms or words, so they compare only between readings of the same length ``n_words``.
    """
    both = F.array(*(F.struct(own.alias("own"), F.lit(lower).alias("lower"))
                     for own, lower in ((terms(F.col("text")), False), (words(F.col("text")), True))))
    return (benchmark.where("item_id IS NOT NULL").select("item_id", F.explode(both).alias("r")).select("item_id", "r.*")
            .where(long_enough(F.col("own"))).select("item_id", "own", "lower", F.size("own").alias("n_words"), template(F.col("own")).alias("form")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (item_id, n_words, lower, item_at, window) of all readings, and n_windows of those of one length.

    A window counts if at least MIN_LITERALS of its words are no placeholders.  It is
    listed as a template and, for copies in lower case, as plain words.
    """
    plain = F.transform("own", lambda word: F.when(is_number(word), NUMBER).otherwise(F.lower(word)))
    enough = let(F.col("form"), lambda form: F.transform(
        F.sequence(F.lit(1), F.size(form) - WINDOW + 1),
        lambda at: F.size(F.filter(F.slice(form, at, WINDOW), lambda word: ~word.startswith("\x01"))) >= MIN_LITERALS))
    rows = (readings(benchmark).select("item_id", "n_words", "lower", F.posexplode(F.arrays_zip(
                windows(F.when(F.col("lower"), plain).otherwise(F.col("form"))).alias("window"), enough.alias("enough"))).alias("item_at", "w"))
            .where("w.enough").select("item_id", "n_words", "lower", "item_at", "w.window").distinct())
    sizes = rows.groupBy("item_id", "n_words").agg(F.count_distinct("item_at").alias("n_windows"))
    return rows.join(sizes, ["item_id", "n_words"])


def fillings(found: Column) -> Column:
    """What stands in the item and in the document at each placeholder of the windows found.

    A capitalised word right before or after the item joins the name at its edge.  Such a name
    counts as the one that it holds, if that is the item's own or stands for it elsewhere.
    """
    def pair(at: Column) -> Column:
        value = lambda own, i: F.lower(F.regexp_replace(F.get(own, i), SPACE, " "))
        return F.struct(value("item_words", at).alias("item"), value("own", at + F.col("shift")).alias("doc"))

    def holds(outer: Column, inner: Column) -> Column:
        return F.concat(F.lit(" "), outer, F.lit(" ")).contains(F.concat(F.lit(" "), inner, F.lit(" ")))

    def whole(edge: Column, others: Column) -> Column:
        same = F.filter(others, lambda f: (f["item"] == edge["item"]) & holds(edge["doc"], f["doc"]))
        own = F.when(holds(edge["doc"], edge["item"]), edge["item"])
        return F.struct(edge["item"].alias("item"), F.coalesce(F.get(same, F.lit(0))["doc"], own, edge["doc"]).alias("doc"))

    places = F.array_distinct(F.flatten(F.transform(found, lambda at: F.sequence(at, at + WINDOW - 1))))
    slots = F.filter(places, lambda at: F.get("item_form", at).startswith("\x01"))
    at_edge = lambda at: (at == 0) | (at == F.col("n_words") - 1)
    return let(F.transform(F.filter(slots, lambda at: ~at_edge(at)), pair), lambda inner: F.array_distinct(F.concat(
        inner, F.transform(F.transform(F.filter(slots, at_edge), pair), lambda edge: whole(edge, inner)))))


def find_literal_leaks(docs: DataFrame, benchmark: DataFrame, known: DataFrame, min_share: float) -> DataFrame:
    """Leaks of the items whose terms have no windows in ``known``, by their real words."""
    items = (benchmark.where("item_id IS NOT NULL").join(known.where("NOT lower").select("item_id").distinct(), "item_id", "left_anti")
             .select("item_id", F.posexplode(real_windows(words(F.col("text")))).alias("item_at", "window")).distinct())
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"))
    by_window = (items.join(sizes, "item_id").groupBy("window")
                 .agg(F.collect_set(F.struct("item_id", "item_at", "n_windows")).alias("items")))
    return (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(real_windows(words(F.col("text")))).alias("at", "window"))
            .join(broadcast_up_to(stored(by_window, "literal-windows"), MOST_WINDOWS), "window")
            .select("doc_id", "at", F.explode("items").alias("item")).select("doc_id", "item.*", (F.col("at") - F.col("item.item_at")).alias("shift"))
            .groupBy("doc_id", "item_id", "n_windows", "shift").agg(F.count_distinct("item_at").alias("found"))
            .groupBy("doc_id", "item_id", "n_windows").agg(F.max("found").alias("found"))
            .where(F.col("found") >= min_share * F.col("n_windows"))
            .select("doc_id", "item_id", (F.col("found") / F.col("n_windows")).alias("share"), F.lit(0).cast("bigint").alias("n_changed")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it leaks.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.  Returns
    doc_id, item_id, share (of the item's windows found) and n_changed (slots filled
    otherwise than in the item), one row per pair.  Items without a window of MIN_LITERALS plain words are
    found with their own numbers and names only.  Null or short texts leak nothing; items of fewer than five words can't be
    found; rows without an id are left out.
    """
    known = stored(benchmark_windows(benchmark), "benchmark-windows")
    by_window = known.groupBy("window").agg(F.collect_set(F.struct("item_id", "n_words", "item_at", "n_windows")).alias("items"))
    own = docs.where("doc_id IS NOT NULL").select("doc_id", terms(F.col("text")).alias("own"))
    hits = stored(
        own.select("doc_id", F.posexplode(windows(template(F.col("own")))).alias("at", "window"))
        .join(broadcast_up_to(stored(by_window, "benchmark-windows"), MOST_WINDOWS), "window")
        .select("doc_id", "at", F.explode("items").alias("item")).select("doc_id", "at", "item.*"), "window-hits")
    # A run is one place where the item may stand: all its hits have the same distance
    # between their places in the document and in the item.
    reading = ["doc_id", "item_id", "n_words", "n_windows"]
    likely = (hits.groupBy(reading).agg(F.count_distinct("item_at").alias("found"))
              .where(F.col("found") >= min_share * F.col("n_windows")).select("doc_id", "item_id", "n_words"))
    runs = stored(hits.join(likely, ["doc_id", "item_id", "n_words"]).groupBy(*reading, (F.col("at") - F.col("item_at")).alias("shift"))
                  .agg(F.collect_set("item_at").alias("found")), "leak-runs")
    items = readings(benchmark).select("item_id", "n_words", F.col("own").alias("item_words"), F.col("form").alias("item_form")).distinct()
    placed = own.join(broadcast_up_to(runs, MOST_HIT_ROWS), "doc_id").join(items, ["item_id", "n_words"])
    leaks = (placed.select(*reading, "found", fillings(F.col("found")).alias("filled"))
             .where(F.size(F.array_distinct("filled.item")) == F.size("filled"))
             .groupBy(reading)
             .agg(F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"),
                  F.min(F.size(F.filter("filled", lambda f: f["item"] != f["doc"]))).cast("bigint").alias("n_changed"))
             .where(F.col("found") >= min_share * F.col("n_windows"))
             .select("doc_id", "item_id", (F.col("found") / F.col("n_windows")).alias("share"), "n_changed"))
    # An item may be found by more than one reading.
    best = F.max(F.struct("share", (-F.col("n_changed")).alias("kept")))
    return (leaks.union(find_literal_leaks(docs, benchmark, known, min_share)).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.share", (-F.col("best.kept")).alias("n_changed")))
