"""Token ids of whole texts packed into sequences of bounded length.

Texts longer than a sequence are cut into full ones and a rest.  How many pieces
there are of each length is all that the plan needs: best fit goes through the
lengths from long to short and puts them, many pieces at a time, where they leave
the least room.  The result is a few thousand patterns of lengths, each with the
number of sequences built after it, however many texts there are.  Every piece
then finds its slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from richlens.llm.id_sets import broadcast_if_few
from richlens.llm.piece_codes import byte_level_codes
from richlens.sources.sinks import stored

SEQUENCE_TOKENS = 2048
_SLOT_COLUMNS = ("length", "first_rank", "per_sequence", "first_sequence", "offset")


def best_fit(counts: dict[int, int], room: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length in sequences of ``room`` tokens.

    A row (length, first rank, per sequence, first sequence, offset) serves the
    pieces from its first rank on: so many go side by side, from the offset on,
    into its first sequence, as many into the next, and so forth.
    """
    slots, made = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    spaces = 0  # the same rooms as bits, to find the least that is large enough
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            enough = spaces >> length
            if enough:
                space = length + (enough & -enough).bit_length() - 1
                first, many = free[space].pop()
                if not free[space]:
                    spaces ^= 1 << space
            else:
                space, first, many = room, made, -(-left // (room // length))
                made += many
            each = min(space // length, left)
            used = min(many, left // each)
            slots.append((length, rank, each, first, room - space))
            rank, left = rank + used * each, left - used * each
            for rest, start, size in ((space - each * length, first, used), (space, first + used, many - used)):
                if size and rest:
                    free.setdefault(rest, []).append((start, size))
                    spaces |= 1 << rest
    return np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))


def token_pieces(docs: DataFrame, tokenizer_file: str, room: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece with its checksum, its task and its place among the task's pieces of its length."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, task, seen = byte_level_codes(tokenizer_file), TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
        for batch in batches:
            rows, pieces, starts, lengths, sums, nth = [], [], [], [], [], []
            for row, ids in enumerate(codes.encode(batch.column(1))):
                content = np.append(ids, end_id).astype("<u4")
                borders = [0, *range((len(content) - 1) % room + 1, len(content) + 1, room)]
                for piece, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(content[a:b]))
                    nth.append(seen[b - a])
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums)),
                 pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())], ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")) \
        .mapInArrow(encoded, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint")


def packed_sequences(docs: DataFrame, tokenizer_file: str, room: int = SEQUENCE_TOKENS, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (``id_col``, piece, start, length, ids_crc32, sequence_id, offset).

    Each text's ids, closed by ``end_id``, stay whole if they fit into ``room``
    tokens.  A longer text is cut into pieces of ``room`` tokens behind a first
    piece that takes the rest.  ``start`` counts the text's ids before the piece;
    the checksum is the CRC-32 of its ids as little-endian 32-bit integers.
    Pieces of a sequence follow each other without gaps from offset 0.  A null or
    empty text is one piece of one token; repeated rows are packed each.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, room, end_id, id_col, text_col), "token_pieces")
    sizes = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(sizes.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "piece_ranks")
    totals = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``room`` rows
    slots = best_fit(totals, room)
    slots = docs.sparkSession.sparkContext.broadcast(slots[np.lexsort([slots[:, 1], slots[:, 0]])])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, each, first_sequence, offset = slots.value.T
        keys = length << 48 | first_rank
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, own << 48 | rank, "right") - 1
            past = rank - first_rank[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first_sequence[at] + past // each[at]), pa.array(offset[at] + past % each[at] * own)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    return pieces.join(broadcast_if_few(firsts.drop("n")), ["length", "task"]) \
        .select("id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank")) \
        .mapInArrow(place, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint") \
        .withColumnRenamed("id", id_col)
