"""Packing of token sequences by their length histogram.

Shortest-pack-first packing works on the histogram of piece lengths, which has at most
``capacity`` entries however large the corpus is.  Lengths are placed longest first,
each into the emptiest pack that still has room, and only counts of equal packing
patterns are kept.  Every piece then finds its place by its rank among the pieces of
its length, so no task ever holds a group of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestar.llm.encoding import encoder
from pricestar.llm.tables import stored

CAPACITY = 2048
RANK_BITS = 40


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode each text, append ``end_id``, and cut the ids into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``; a null or empty text yields one piece with the end id
    alone.  Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens and token_ids (little-endian unsigned 32-bit ids).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(vocabulary).encode(batch.column("text"))
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            rows, starts, lengths, totals, payload = [], [], [], [], []
            for row, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                own = np.append(flat[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start:start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    totals.append(len(own))
                    payload.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(payload, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, token_ids binary")


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in order of placement) and how many packs follow each."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=None)
            if room is None:
                # Without room elsewhere, each new pack takes pieces of this length until it is full.
                each = min(capacity // length, left)
                packs, left = divmod(left, each)
                by_room.setdefault(capacity - each * length, []).append(((length,) * each, packs))
                continue
            pattern, packs = by_room[room].pop()
            used = min(packs, left)
            if packs > used:
                by_room[room].append((pattern, packs - used))
            by_room.setdefault(room - length, []).append(((*pattern, length), used))
            left -= used
    return [entry for packs in by_room.values() for entry in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go, as sorted rows of (key, first sequence, offset).

    A row holds for the ranks from the one in its key up to the next row's.
    """
    rows, sequence, ranked = [], 0, {}
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rank = ranked.get(length, 0)
            rows.append((length << RANK_BITS | rank, sequence, offset))
            ranked[length] = rank + packs
            offset += length
        sequence += packs
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence_id and its offset there.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; every other column is
    carried along, so leave out what the result doesn't need.  Each piece, repeated
    rows included, gets exactly one place, and a sequence has no gaps.  An empty table
    gives an empty result.
    """
    # A piece's rank among its length: its place within one part of the stored table
    # plus the pieces of that length in earlier parts.  Both are bounded by a part's size
    # or the number of parts, also when most pieces have one length.
    own = stored(pieces.select(
        F.struct("*").alias("piece"), F.col("length").cast("bigint").alias("length"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("nth")), "pieces")
    per_part = own.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = slots(shortest_pack_first(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys = length.to_numpy() << RANK_BITS | rank.to_numpy()
        found = places[np.searchsorted(places[:, 0], keys, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(found[:, 1] + keys - found[:, 0]), pa.array(found[:, 2])], ["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("part", "length").orderBy("nth")) - 1
    return (own.withColumn("within", within).join(before, ["part", "length"])
            .select("piece", place("length", F.col("before") + F.col("within")).alias("place"))
            .select("piece.*", "place.*"))
