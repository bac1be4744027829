"""Token-id files compressed with a static range asymmetric numeral system (rANS).

One table of token frequencies, counted over all documents and scaled to ``2**SCALE_BITS``,
serves every block.  A block holds whole documents and decodes on its own.  Its ids are
dealt to ``LANES`` interleaved coders, so each step handles many ids at once.  After every
``SEGMENT_STEPS`` steps the block keeps a checkpoint (the coders' states and the place in
the stream), so its segments decode side by side; checksums guard the stored bytes and the
decoded ids.

Layout of a block, little-endian: the header ``HEADER`` (magic, version, ids, words,
segments, CRC-32 of the ids, CRC-32 of what follows), the word position of each segment
(uint32), the states of each segment's coders (uint64) and the stream of words (uint32).
Blocks travel as the ``payload`` column of Parquet files, so Spark's committer writes them
and a lost task leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

from kantor.llm.fragments import byte_level_encoder, token_bytes
from kantor.session import scratch_path

SCALE_BITS = 20
LANES = 512
SEGMENT_STEPS = 128
BLOCK_IDS = 1 << 19
HEADER = "<4sIIIIII"
MAGIC, VERSION = b"RANS", 1
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
MASK = np.uint64((1 << SCALE_BITS) - 1)


def scale_frequencies(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Frequencies by id that sum to ``2**SCALE_BITS``; every id that occurs has at least 1."""
    total = 1 << SCALE_BITS
    table = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    if not len(ids):
        table[0] = total
        return table
    if len(ids) > total:
        raise ValueError("more distinct ids than the scale has room for")
    share = counts * ((total - len(ids)) / counts.sum())
    table[ids] = 1 + share.astype(np.int64)
    table[ids[np.argmax(counts)]] += total - table.sum()
    return table


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """One block for an array of unsigned 32-bit ids, all of which the table knows."""
        steps = -(-len(ids) // LANES)
        rows = np.pad(ids, (0, steps * LANES - len(ids)), mode="edge" if len(ids) else "constant").reshape(steps, LANES)
        state, words, states, counts = np.full(LANES, LOW), [], [], np.zeros(steps + 1, np.int64)
        for step in range(steps - 1, -1, -1):
            freq = self.freq[rows[step]]
            full = state >= freq << np.uint64(63 - SCALE_BITS)
            words.append(state[full].astype("<u4"))
            counts[step + 1] = len(words[-1])
            state = np.where(full, state >> WORD, state)
            whole = state // freq
            state = (whole << SCALE) + (state - whole * freq) + self.first[rows[step]]
            if step % SEGMENT_STEPS == 0:
                states.append(state)
        places = np.cumsum(counts)[:-1][::SEGMENT_STEPS].astype("<u4") if steps else np.zeros(0, "<u4")
        body = b"".join([places.tobytes(), *(s.astype("<u8").tobytes() for s in reversed(states)),
                         *(w.tobytes() for w in reversed(words))])
        header = struct.pack(HEADER, MAGIC, VERSION, len(ids), int(counts.sum()), len(states),
                             zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body))
        return header + body

    def decode(self, block: bytes) -> np.ndarray:
        """The ids of a block; its segments advance together from their checkpoints."""
        magic, version, n, n_words, segments, ids_crc, body_crc = struct.unpack_from(HEADER, block)
        body = memoryview(block)[struct.calcsize(HEADER):]
        if magic != MAGIC or version != VERSION or zlib.crc32(body) != body_crc:
            raise ValueError("damaged token block")
        place = np.frombuffer(body, "<u4", segments).astype(np.int64)
        state = np.frombuffer(body, "<u8", segments * LANES, 4 * segments).astype(np.uint64).reshape(segments, LANES)
        words = np.frombuffer(body, "<u4", n_words, segments * (4 + 8 * LANES))
        steps = -(-n // LANES)
        out = np.zeros((segments, SEGMENT_STEPS, LANES), "<u4")
        for step in range(min(steps, SEGMENT_STEPS)):
            live = segments - (step >= steps - (segments - 1) * SEGMENT_STEPS)  # the last segment may be shorter
            now = state[:live]
            slot = now & MASK
            out[:live, step] = symbol = self.symbol[slot]
            now = self.freq[symbol] * (now >> SCALE) + slot - self.first[symbol]
            low = now < LOW
            taken = np.cumsum(low, axis=1)
            at = (taken - 1 + place[:live, None])[low]
            now[low] = now[low] << WORD | words[at]
            place[:live] += taken[:, -1]
            state[:live] = now
        ids = out.reshape(-1)[:n]
        if zlib.crc32(ids.tobytes()) != ids_crc:
            raise ValueError("damaged token block")
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, append ``end_id`` to each, and write their ids in ascending id order.

    ``path`` gets two Parquet folders: ``blocks`` and ``frequencies``.  Null texts count as
    empty; null document ids come first; rows that share an id stay separate documents.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "token-ids")
    _tokenize(docs.select(id_col, text_col), tokenizer_json, end_id).write.parquet(scratch)
    ids = spark.read.parquet(scratch)
    width = _width(tokenizer_json)
    _count_ids(ids, width).coalesce(1).write.parquet(f"{path}/frequencies")  # one row per token of the vocabulary
    coder = _coder(spark, path)
    _encode_blocks(ids.repartitionByRange(id_col).sortWithinPartitions(id_col), coder, width).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it."""
    coder = _coder(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))  # one row per written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    placed = blocks.join(F.broadcast(firsts), "part").select(
        (F.col("_first") + F.col("start_in_part")).alias("start"), "docs", "lengths", "payload")
    doc_id = blocks.schema["docs"].dataType.elementType
    schema = StructType([StructField("doc_id", doc_id), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, docs, lengths, payload = (c[row] for c in batch.columns)
                lengths = np.asarray(lengths.values.to_numpy(zero_copy_only=False), np.int64)
                ends = np.cumsum(lengths)
                raw = coder.decode(payload.as_py()).tobytes()
                ids = [raw[4 * a:4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(ends - lengths + start.as_py()), pa.array(lengths), pa.array(ids, pa.binary())],
                    names=schema.names)

    return placed.mapInArrow(decode, schema)


def _tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(id, ids): every text's ids and the end id in the fewest bytes that hold the vocabulary."""
    schema = StructType([docs.schema[0], StructField("ids", BinaryType())])
    width = _width(tokenizer_json)
    end = np.array([end_id], width).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json)
        for batch in batches:
            narrow = (np.frombuffer(x, "<u4").astype(width).tobytes() for x in encoder.encode(batch.column(1)))
            ids = pa.array([x + end for x in narrow], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=schema.names)

    return docs.mapInArrow(encode, schema)


def _width(tokenizer_json: str) -> str:
    return "<u2" if len(token_bytes(tokenizer_json)) <= 1 << 16 else "<u4"


def _count_ids(ids: DataFrame, width: str) -> DataFrame:
    """(id, n): how often each token id occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["id", "n"])

    return ids.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _coder(spark: SparkSession, path: str) -> Coder:
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()  # at most one row per token
    return Coder(scale_frequencies(np.array([r.id for r in rows], np.int64), np.array([r.n for r in rows], np.int64)))


def _encode_blocks(ids: DataFrame, coder: Coder, width: str) -> DataFrame:
    """Blocks of whole documents in the order of the rows, at least ``BLOCK_IDS`` ids each but the last."""
    schema = StructType([
        StructField("part", IntegerType()), StructField("start_in_part", LongType()), StructField("n_ids", LongType()),
        StructField("docs", ArrayType(ids.schema[0].dataType)), StructField("lengths", ArrayType(LongType())),
        StructField("payload", BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        size_of_id = np.dtype(width).itemsize
        part, start, docs, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            raw = np.frombuffer(b"".join(parts), width).astype("<u4")
            values = [[part], [start], [len(raw)], [docs], [[len(p) // size_of_id for p in parts]], [coder.encode(raw)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, kinds, strict=True)], names=schema.names)

        for batch in batches:
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(batch.schema[0].type), pa.list_(pa.int64()), pa.binary()]
            for doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs.append(doc)
                parts.append(found)
                size += len(found) // size_of_id
                if size >= BLOCK_IDS:
                    yield block()
                    start, docs, parts, size = start + size, [], [], 0
        if docs:
            yield block()

    return ids.mapInArrow(encode, schema)
