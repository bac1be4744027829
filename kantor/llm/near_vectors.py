"""Near-duplicate embeddings: sign hashing in several tables, exact cosine, components.

Random hyperplanes turn a vector into sign bits.  Each table hashes some of the bits to a
bucket, and vectors that share a bucket are compared by a signature of up to ``SIGNATURE_BITS``
of their bits, whose differences estimate the angle.  The groups that remain are compared by exact cosine in double precision.

The number of bits per table follows the logarithm of the number of vectors, which keeps
buckets small, and the number of tables follows from the wanted recall at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kantor.llm.links import exact_links, pairs, signature_components
from kantor.session import scratch_path

RECALL = 0.998
SIGNATURE_BITS = 512  # sent with a vector to each of its buckets, however many tables there are
SEED = 17


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more; ``component_id``
    is the smallest id reachable by links; ``kept`` marks the row with that id.  A vector that
    is null, empty or zero, or holds a null, NaN or infinite number, links with nothing.
    Vectors of different length are not compared.  Equal vectors are compared once and count
    as often as they occur.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    value = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col), F.when(usable, value).alias("vector"))
    (
        rows.where("vector is not null").groupBy("vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()).write.parquet(path)
    )
    distinct = spark.read.parquet(path)
    agree = 1 - math.acos(threshold) / math.pi
    bits = max(8, math.ceil(math.log2(max(distinct.count(), 1))) - 4)
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - agree ** bits))
    groups = signature_components(_sign_bits(distinct, bits, tables), _close_signs(min(bits * tables, SIGNATURE_BITS), agree))
    counts, components = exact_links(distinct.join(groups, "node"), _by_cosine(threshold))
    first = distinct.select("node", "first_id")
    named = components.join(first, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = (
        distinct.join(counts, "node", "left").join(components, "node", "left").join(named, "component", "left")
        .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                F.coalesce("component_id", "first_id").alias("_component"))
    )
    component = F.coalesce("_component", id_col)
    return rows.join(found, "vector", "left").select(
        id_col, F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col(id_col).eqNullSafe(component).alias("kept"))


def _sign_bits(distinct: DataFrame, bits: int, tables: int) -> DataFrame:
    """(node, signature, buckets): the packed signs under the first hyperplanes and one bucket per table."""
    def hash_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
                planes = np.random.default_rng([SEED, int(size)]).standard_normal((size, bits * tables))
                signs = (matrix / np.abs(matrix).max(axis=1, keepdims=True)) @ planes > 0
                first = signs[:, :SIGNATURE_BITS]
                padded = np.pad(first, ((0, 0), (0, -first.shape[1] % 64)))
                weights = np.int64(1) << np.arange(bits)
                codes = signs.reshape(len(rows), tables, bits) @ weights
                buckets = (codes * tables + np.arange(tables)) * 8191 + size  # vectors of other sizes stay apart
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array([r.tobytes() for r in np.packbits(padded, axis=1)], pa.binary()),
                    pa.array(list(buckets), pa.list_(pa.int64())),
                ], names=["node", "signature", "buckets"])

    return distinct.select("node", "vector").mapInArrow(hash_signs, "node long, signature binary, buckets array<long>")


def _close_signs(n: int, agree: float):
    """Passes pairs whose differing signs are within five standard deviations of those at the threshold."""
    most = n * (1 - agree) + 5 * math.sqrt(n * agree * (1 - agree))

    def similar(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        words = signatures.view(np.uint64)
        return np.bitwise_count(words[left] ^ words[right]).sum(axis=1, dtype=np.int64) <= most

    return similar


def _by_cosine(threshold: float):
    def compare(table: pa.Table, cell: np.ndarray, block: np.ndarray, across: np.ndarray) -> Iterator[tuple]:
        vectors = table["vector"].combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(table), sizes.max(initial=0)))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        for left, right in pairs(cell, block, across):
            for at in range(0, len(left), 1 << 16):
                a, b = left[at:at + (1 << 16)], right[at:at + (1 << 16)]
                linked = (np.einsum("ij,ij->i", matrix[a], matrix[b]) >= threshold) & (sizes[a] == sizes[b])
                yield a[linked], b[linked]

    return compare
