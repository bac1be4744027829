"""Byte-pair encoding and decoding of whole texts.

Texts are cut at byte pairs that occur inside no token of the vocabulary, the fragments
are encoded independently and their ids concatenated (see ``fragments``).  Spark spreads
the texts; a task keeps the ids of the fragments it has met.

Null texts count as empty and give no ids.  Repeated rows are encoded each on their own.
Only the named columns are read, so further columns of any name do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from kantor.llm.fragments import byte_level_encoder, token_bytes


ROWS_AT_ONCE = 1000


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``ROWS_AT_ONCE`` rows, so that results do not pile up in a worker."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every text as little-endian unsigned 32-bit integers."""
    schema = StructType([docs.schema[id_col], StructField("ids", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json)
        for batch in _parts(batches):
            ids = pa.array(encoder.encode(batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_json: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text): the text that the ids of each row stand for; invalid UTF-8 becomes U+FFFD."""
    schema = StructType([encoded.schema[id_col], StructField("ids", BinaryType()), StructField("text", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(token_bytes(tokenizer_json), pa.large_binary())
        for batch in _parts(batches):
            texts = [_text(tokens, ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(id_col, "ids").mapInArrow(decode, schema)


def _text(tokens: pa.Array, ids: bytes | None) -> str:
    if not ids:
        return ""
    _, offsets, data = tokens.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()
    return data.to_pybytes()[:np.frombuffer(offsets, np.int64)[len(ids) // 4]].decode("utf-8", "replace")
