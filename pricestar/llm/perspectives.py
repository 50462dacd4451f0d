"""Multi-party dialogues rendered once from every participant's side.

A conversation among several speakers teaches a model as many parts as it has
speakers.  For each of them the dialogue is rendered with that speaker's turns as the
assistant's and all other turns as those of named users.  The loss mask covers the assistant's words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Roles that speak to all and take no part in the rotation.
STAGE_ROLES = ("system",)
#: Turn numbers in one rendered block.  A longer conversation is cut into blocks, so no row
#: and no task grows with a conversation's length.
BLOCK_TURNS = 256
UNNUMBERED_BLOCKS = 1024
START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT, NAMED_USER = "assistant", "user name="


def escaped(text: Column) -> Column:
    """Put a backslash into turn markers that a text itself holds, so that it can't begin or end a turn.

    Removing one backslash from each such marker gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")


def rotate_perspectives(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Render every conversation for each of its speakers.

    Reads ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.  Returns conv_id,
    perspective (the speaker who is the assistant), block, start, text, and mask: the spans (start, end) in
    code points of the block's text that the model learns to write.  A long dialogue is cut into blocks; joined by
    number they are the whole dialogue, in which a block's text begins at code point ``start``.  Turn markers inside
    texts and names are escaped, and line breaks in names become spaces.  A null text counts as empty, and a null role as
    the speaker "unknown".  Turns of one number are ordered by role and text, and exact
    repeats of a turn are rendered once.  Turns without a number have no order among the others: they
    get blocks of their own with negative numbers.  A conversation with system turns alone gives no row.
    """
    said = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        escaped(F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\r\n]+", " ")).alias("role"),
                        escaped(F.coalesce("text", F.lit(""))).alias("text"))
    speakers = said.where(~F.col("role").isin(*STAGE_ROLES)).select(F.col("conv_id").alias("conv"), "role").distinct()
    block = F.coalesce(F.floor(F.col("turn") / block_turns), -1 - F.pmod(F.xxhash64("role", "text"), F.lit(UNNUMBERED_BLOCKS)))
    said = said.distinct().withColumn("block", block.cast("bigint"))
    blocks = said.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    seen = (blocks.join(_block_starts(said, speakers), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("nth")))
            .drop("conv", "nth"))

    def heading(turn):
        return (F.when(turn["role"].isin(*STAGE_ROLES), turn["role"]).when(turn["role"] == F.col("perspective"), ASSISTANT)
                .otherwise(F.concat(F.lit(NAMED_USER), turn["role"])))

    parts = F.transform("turns", lambda turn: F.struct(
        F.concat(F.lit(START), heading(turn), F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"),
        (turn["role"] == F.col("perspective")).alias("own")))
    # The spans follow from the lengths of what stands before each turn.
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("mask"))

    def step(done, part):
        begin = done["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(part["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    return (seen.select("conv_id", "perspective", "block", "start", parts.alias("parts"))
            .select("conv_id", "perspective", "block", "start",
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    F.aggregate("parts", nothing, step, lambda done: done["mask"]).alias("mask")))


def _block_starts(said: DataFrame, speakers: DataFrame) -> DataFrame:
    """Where each block begins in the whole dialogue, per conversation (``conv``), block (``nth``) and perspective.

    Lengths are added up without the texts.
    """
    name = F.when(F.col("role").isin(*STAGE_ROLES), 0).otherwise(len(NAMED_USER)) + F.length("role")
    as_heard = F.sum(len(START) + name + 1 + F.length("text") + len(END))
    lengths = said.groupBy(F.col("conv_id").alias("of"), F.col("block").alias("nth")).agg(
        as_heard.alias("as_heard"), F.collect_list("role").alias("roles"))
    own_turns = F.size(F.filter("roles", lambda role: role == F.col("role")))
    length = F.col("as_heard") - own_turns * (len(NAMED_USER) + F.length("role") - len(ASSISTANT))
    earlier = Window.partitionBy("conv", "role").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (lengths.join(speakers, F.col("of").eqNullSafe(F.col("conv")))
            .select("conv", "nth", "role", length.alias("length"))
            .select("conv", "nth", F.col("role").alias("perspective"), F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start")))
