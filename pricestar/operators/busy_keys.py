"""Lookups in dimensions of any size, also when a few members hold most of the rows.

A dimension of checked size is broadcast.  A larger one is joined by a shuffle, which sends all
rows of one key to one task.  A market or commodity that holds half of a feed would keep that task
busy long after the others are done, so the rows of *busy* keys are dealt out in pieces: a
count finds the keys with more rows than a piece, their rows are spread over numbered
pieces by position, and their members are repeated once for each piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.config import materialize
from pricestar.model import LINE_NO, SOURCE_FILE

#: Members up to this number are sent to every executor.
MOST_BROADCAST_MEMBERS = 500_000
#: Pieces that make up one task's fair share of the rows; more pieces even out the tasks.
PIECES_PER_TASK = 16


def busy_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """The keys with more rows than one piece, and the number of ``_pieces`` for each.

    All rows make ``tasks * PIECES_PER_TASK`` pieces, so there are never more busy keys than that.
    """
    counts = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), "rows-per-key")
    piece = max(1, (counts.agg(F.sum("_rows")).first()[0] or 0) // (tasks * PIECES_PER_TASK))
    return counts.where(F.col("_rows") > piece).select(*keys, F.ceil(F.col("_rows") / piece).alias("_pieces"))


def look_up(rows: DataFrame, members: DataFrame, keys: Sequence[str], most_broadcast: int = MOST_BROADCAST_MEMBERS,
            position: Sequence[str] = (SOURCE_FILE, LINE_NO)) -> DataFrame:
    """Left join of ``rows`` to ``members`` on ``keys``, with no task holding all rows of a busy key.

    ``position`` names columns that tell the rows of one key apart.

    Returns what ``rows.join(members, keys, "left")`` does: a row without a member stays, with nulls, and
    a key held by several members gives one row for each.
    """
    keys = list(keys)
    if members.limit(most_broadcast + 1).count() <= most_broadcast:
        return rows.join(F.broadcast(members), keys, "left")
    busy = F.broadcast(busy_keys(rows, keys, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    place = F.xxhash64(*position)
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    # Rows with a null in their key match nothing, so any piece will do.
    dealt = (rows.join(busy, keys, "left")
             .withColumn("_piece", F.when(no_key, place).otherwise(F.pmod(place, F.coalesce("_pieces", F.lit(1)))))
             .drop("_pieces"))
    repeated = (members.join(busy, keys, "left")
                .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_pieces", F.lit(1)) - 1)))
                .drop("_pieces"))
    return dealt.join(repeated, [*keys, "_piece"], "left").drop("_piece")
