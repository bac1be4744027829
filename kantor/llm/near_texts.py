"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning of candidates.

Texts that agree on all MinHash values of a band are candidates.  Their values are then
compared a few at a time: from the number that agree so far follows the posterior
probability that the similarity reaches the threshold, and a pair is dropped as soon as
that falls below a tolerance.  Groups of texts that remain connected are compared exactly
on their shingle sets, so a link never rests on an estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kantor.llm.links import exact_links, signature_components
from kantor.llm.words import mix, shingles, text_slices
from kantor.session import scratch_path

BANDS, ROWS = 24, 5
COMPARED_AT_ONCE = 20
TOLERANCE = 1e-4
COLUMNS_AT_ONCE = 1024


def near_duplicate_texts(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows whose five-word shingles have a Jaccard similarity of
    ``threshold`` or more; ``component_id`` is the smallest id reachable by links; ``kept``
    marks the row with that id.  Case and punctuation do not count.  Null texts and texts
    without words link with nothing.  Texts with equal shingles are compared once and count
    as often as they occur; rows that share an id are kept or dropped together.
    """
    spark = docs.sparkSession
    hashed, texts = scratch_path(spark, "text-hashes"), scratch_path(spark, "texts")
    _min_hashes(docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash"))).write.parquet(hashed)
    rows = spark.read.parquet(hashed)
    (
        rows.where("shingle_set is not null").groupBy("shingle_set")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "text_hash")).alias("first"),
             F.min("signature").alias("signature"))
        .select("shingle_set", "copies", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_text"), "signature")
        .withColumn("node", F.monotonically_increasing_id()).write.parquet(texts)
    )
    distinct = spark.read.parquet(texts)
    width = 4 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)])
    groups = signature_components(distinct.select("node", "signature", bands.alias("buckets")), _likely(threshold))
    members = distinct.join(groups, "node").select("node", "group", "copies", "first_id", "first_text", "shingle_set")
    counts, components = exact_links(_with_shingles(docs.select(id_col, text_col), members), _by_shingles(threshold), F.octet_length("shingles"))
    named = components.join(distinct.select("node", "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = (
        distinct.drop("signature").join(counts, "node", "left").join(components, "node", "left").join(named, "component", "left")
        .select("shingle_set", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                F.coalesce("component_id", "first_id").alias("_component"))
    )
    component = F.coalesce("_component", id_col)
    return rows.select(id_col, "shingle_set").join(found, "shingle_set", "left").select(
        id_col, F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col(id_col).eqNullSafe(component).alias("kept"))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for codes, starts in text_slices(texts):
        hashes, bounds = shingles(codes, starts)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            yield np.unique(hashes[a:b])


def _set_key(found: np.ndarray) -> bytes | None:
    """A 128-bit key of a shingle set."""
    if not len(found):
        return None
    return b"".join(int(mix(found + np.uint64(salt)).sum(dtype=np.uint64)).to_bytes(8, "little") for salt in (1, 2))


def _min_hashes(docs: DataFrame) -> DataFrame:
    """(id, text_hash, shingle_set, signature): a key of the shingle set and its MinHash values."""
    schema = StructType([docs.schema[0], docs.schema[2], StructField("shingle_set", BinaryType()), StructField("signature", BinaryType())])
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[bytes | None] = []
            signatures: list[bytes | None] = []
            for codes, starts in text_slices(batch.column(1)):
                hashes, bounds = shingles(codes, starts)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
                keys += map(_set_key, sets)
                full = np.flatnonzero([len(s) > 0 for s in sets])
                values: list[bytes | None] = [None] * len(sets)
                if len(full):
                    joined = np.concatenate(sets)
                    begins = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])])[:-1]
                    least = np.stack([np.minimum.reduceat(joined * f, begins) >> np.uint64(32) for f in factors], axis=1)
                    for i, row in zip(full.tolist(), least.astype("<u4"), strict=True):
                        values[i] = row.tobytes()
                signatures += values
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())], names=schema.names)

    return docs.mapInArrow(hash_texts, schema)


def least_agreeing(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest agreeing MinHash values of ``compared`` with which a pair stays.

    With every similarity equally likely beforehand, the posterior probability of reaching
    the threshold is that of at most ``agreeing`` successes in ``compared + 1`` draws.
    """
    n, total = compared + 1, 0.0
    for agreeing in range(compared + 1):
        total += math.comb(n, agreeing) * threshold ** agreeing * (1 - threshold) ** (n - agreeing)
        if total >= tolerance:
            return agreeing
    return compared


def _likely(threshold: float):
    steps = [(a, least_agreeing(a + COMPARED_AT_ONCE, threshold)) for a in range(0, BANDS * ROWS, COMPARED_AT_ONCE)]

    def similar(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        values = signatures.view("<u4")
        alive, agreeing = np.arange(len(left)), np.zeros(len(left), np.int64)
        for start, least in steps:
            part = values[:, start:start + COMPARED_AT_ONCE]
            agreeing = agreeing + (part[left[alive]] == part[right[alive]]).sum(axis=1)
            stay = agreeing >= least
            alive, agreeing = alive[stay], agreeing[stay]
        passed = np.zeros(len(left), bool)
        passed[alive] = True
        return passed

    return similar


def _first_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The members with the text of the first row that has their shingles.

    The text's hash keeps rows apart that share an id or have none.
    """
    id_col, text_col = docs.columns
    same = docs[id_col].eqNullSafe(members["first_id"]) & (F.xxhash64(docs[text_col]) == members["first_text"])
    return docs.join(members, same).select(docs[text_col].alias("text"), "node", "group", "copies", "shingle_set")


def _with_shingles(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The members with their shingle sets."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal texts that share an id bring a member again
        for batch in batches:
            rows, values = [], []
            for row, (found_set, key, node) in enumerate(zip(_sets(batch.column(0)), *(batch.column(c).to_pylist() for c in (4, 1)), strict=True)):
                if node not in seen and _set_key(found_set) == key:  # other texts may share the hash
                    seen.add(node)
                    rows.append(row)
                    values.append(found_set.tobytes())
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns[1:4], pa.array(values, pa.binary())], names=["node", "group", "copies", "shingles"])

    return _first_texts(docs, members).mapInArrow(sets, StructType([StructField(c, LongType()) for c in ("node", "group", "copies")]
                                             + [StructField("shingles", BinaryType())]))


def _by_shingles(threshold: float):
    def compare(table: pa.Table, cell: np.ndarray, block: np.ndarray, across: np.ndarray) -> Iterator[tuple]:
        sets, node = table["shingles"].to_pylist(), table["node"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]])).tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            _, once = np.unique(node[start:end], return_index=True)  # repeated rows bring a text twice
            rows = start + once
            own = [np.frombuffer(sets[r], np.uint64) for r in rows]
            size = np.array([len(s) for s in own])
            shared = shared_counts(own)
            linked = np.triu(shared >= threshold * (size[:, None] + size - shared) - 1e-9, 1)
            if across[start]:
                linked &= block[rows][:, None] != block[rows]
            left, right = np.nonzero(linked)
            yield rows[left], rows[right]

    return compare


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each two different sets; the diagonal means nothing."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    common = count[element] > 1
    owner, column = owner[common], column[element[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, width - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)
