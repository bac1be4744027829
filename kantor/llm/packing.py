"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Only documents longer than a sequence are cut.  Pieces above one third of the capacity
are matched first, at most two to a sequence: the longest with the longest partner that
still fits.  The smaller ones then go, longest first, into the sequence with the smallest
gap that holds them, and open new sequences when no gap does.

A packing depends on lengths alone, and there are at most ``capacity`` of them.  So the
plan is made on the histogram of lengths, whose size does not grow with the data, as runs
of the kind "pieces 500 to 899 of length 700 go to sequences 80 to 479".  Pieces are then
numbered within their length and each finds its place by its number.  A common length is
numbered in several slots, so no task holds all pieces of one length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from kantor.llm.fragments import word_encoder
from kantor.session import scratch_path


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): token ids of each text with an end id, cut at ``capacity``.

    ``start`` counts the document's ids before the piece; ``ids`` are little-endian unsigned
    32-bit integers.  Null texts count as empty: their only id is the end id.
    """
    schema = StructType([
        docs.schema[id_col], StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()),
    ])
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            rows, numbers, starts, parts = [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids += end
                for number, at in enumerate(range(0, len(ids), width)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    parts.append(ids[at:at + width])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary()),
            ], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, first sequence, pieces per sequence, offset) that place every piece.

    Piece ``first number + k`` of a length goes to sequence ``first sequence + k // per`` at
    ``offset + k % per * length``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    lengths = sorted(left)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> runs of (first sequence, sequences)
    rooms: list[int] = []  # the keys of gaps, sorted
    runs, sequences = [], 0

    def place(length: int, n: int, first: int, per: int, offset: int) -> None:
        runs.append((length, used[length], first, per, offset))
        used[length] += n
        left[length] -= n

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                insort(rooms, room)
            gaps.setdefault(room, []).append((first, n))

    large = [length for length in lengths if 3 * length > capacity]
    for length in reversed(large):
        while left[length]:
            fits = bisect_left(large, capacity - length + 1) - 1
            partner = next((large[i] for i in range(fits, -1, -1) if left[large[i]] > (large[i] == length)), None)
            if partner is None:
                n, room = left[length], capacity - length
                place(length, n, sequences, 1, 0)
            else:
                n = left[length] // 2 if partner == length else min(left[length], left[partner])
                room = capacity - length - partner
                place(length, n, sequences, 1, 0)
                place(partner, n, sequences, 1, length)
            leave(room, sequences, n)
            sequences += n
    for length in reversed(lengths[:len(lengths) - len(large)]):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            room = rooms[at]
            first, n = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            per = room // length
            full = min(n, left[length] // per)
            if full:
                place(length, full * per, first, per, capacity - room)
                leave(room - per * length, first, full)
            elif left[length]:
                rest, full = left[length], 1
                place(length, rest, first, per, capacity - room)
                leave(room - rest * length, first, 1)
            leave(room, first + full, n - full)
    return runs


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """The given rows with ``sequence_id`` and ``offset``, the place of each piece.

    ``pieces`` has a whole number ``length`` between 1 and ``capacity`` in each row; rows
    with another or no length are kept and get nulls.  Further columns are passed on, whatever
    their names; earlier columns ``sequence_id`` and ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("given"), "length", F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    stored = spark.read.parquet(path)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fitting = F.col("length").between(1, capacity)
    slotted = stored.where(fitting).withColumn("_slot", F.pmod(F.xxhash64("_row"), F.lit(slots)))
    counts = slotted.groupBy("length", "_slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    histogram = {r[0]: r[1] for r in stored.where(fitting).groupBy("length").count().collect()}  # at most capacity rows
    numbered = (
        slotted.withColumn("_in_slot", F.row_number().over(Window.partitionBy("length", "_slot").orderBy("_row")))
        .join(firsts, ["length", "_slot"])
        .select("given", "length", (F.col("_first") + F.col("_in_slot") - 1).alias("_number"))
    )
    placed = _place(numbered, plan_packing(histogram, capacity), numbered.drop("_number").schema)
    others = stored.where(~F.coalesce(fitting, F.lit(False))).select("given", "length")
    return placed.unionByName(others, allowMissingColumns=True).select("given.*", "sequence_id", "offset")


def _place(numbered: DataFrame, runs: list[tuple[int, int, int, int, int]], schema: StructType) -> DataFrame:
    """Look up the run of each numbered piece."""
    out = StructType([*schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    # One sorted key for (length, first number).
    span = int(table[:, 1].max(initial=0)) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            number = batch.column("_number").to_numpy(zero_copy_only=False)
            run = table[np.searchsorted(keys, length * span + np.minimum(number, span - 1), "right") - 1]
            nth = number - run[:, 1]
            places = [run[:, 2] + nth // run[:, 3], run[:, 4] + nth % run[:, 3] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, places)], names=out.names)

    return numbered.mapInArrow(place, out)
