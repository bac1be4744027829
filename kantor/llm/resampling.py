"""Draws documents that resemble a target corpus, by importance weights of hashed word features.

Features are words, or words and pairs of words in a row.  A feature's bucket is its CRC-32
modulo the number of buckets.  Buckets that are commoner in the target than in the documents
carry a positive gain; a document's weight is the mean gain of its features, and noise that
depends only on its identifier turns the highest weights into a random draw.

Words follow a steep distribution, so features are looked up in a vocabulary with a head and a
tail.  The head holds the CRC state of the most frequent words and the bucket of the most
frequent pairs; it is small and sent to every task.  Whatever it lacks gets its CRC directly,
for a pair by continuing the state of its first word.  Both give the same bucket, so the head
decides only the speed and all bucket totals are exact.

Null and empty texts have no features and the weight 0; long texts count whole, repeated rows
each for themselves.  Rows without identifier sort behind others of the same score.  Further
columns are ignored.  Without a target text, gains follow from the documents alone.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kantor.llm.licenses import text_words
from kantor.operators.keys import number_rows
from kantor.session import store

BUCKETS = 10_000
HEAD_SIZE = 50_000
LEAST_WORDS = 20


class States(dict):
    """CRC states of the frequent words; any other word is computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class Head(NamedTuple):
    """The frequent features: CRC states of words and, where pairs count, buckets of pairs."""

    words: States
    pairs: dict[tuple[bytes, bytes], int]
    longest: int
    buckets: int


def feature_buckets(words: list[bytes], head: Head) -> np.ndarray:
    """The bucket of every feature of a text, repeated ones included."""
    states = list(map(head.words.__getitem__, words))
    found = np.array(states, np.int64) % head.buckets
    if head.longest == 1 or len(words) < 2:
        return found
    pairs = list(zip(words, words[1:]))
    known = list(map(head.pairs.get, pairs))
    for at, bucket in enumerate(known):
        if bucket is None:
            known[at] = zlib.crc32(b" " + pairs[at][1], states[at]) % head.buckets
    return np.concatenate([found, np.array(known, np.int64)])


def frequent_features(docs: DataFrame, text_col: str = "text", longest: int = 1, size: int = HEAD_SIZE,
                      buckets: int = BUCKETS) -> Head:
    """The head of the vocabulary: about the ``size`` most frequent words, and as many pairs if ``longest`` is 2.

    Each task names its own most frequent features, so that no task holds or sends the whole vocabulary.
    """
    if longest not in (1, 2):
        raise ValueError("features are one or two words long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [Counter() for _ in range(longest)]
        for batch in batches:
            for text in batch.column(0):
                words = text_words(text.as_py())
                totals[0].update(words)
                if longest == 2:
                    totals[1].update(zip(words, words[1:]))
                for run, counts in enumerate(totals):
                    if len(counts) > 10 * size:
                        totals[run] = Counter(dict(counts.most_common(2 * size)))
        for run, counts in enumerate(totals):
            top = counts.most_common(size)
            yield pa.RecordBatch.from_arrays([
                pa.array([run + 1] * len(top), pa.int32()), pa.array([f if run == 0 else b" ".join(f) for f, _ in top], pa.binary()),
                pa.array([n for _, n in top], pa.int64())], names=["run", "feature", "n"])

    counted = docs.select(text_col).mapInArrow(count, "run int, feature binary, n long").groupBy("run", "feature").agg(F.sum("n").alias("n"))
    tops = [[bytes(r.feature) for r in counted.where(F.col("run") == run).orderBy(F.desc("n"), "feature").limit(size).collect()]
            for run in range(1, longest + 1)]
    pairs = {tuple(f.split(b" ")): zlib.crc32(f) % buckets for f in tops[1]} if longest == 2 else {}
    return Head(States({word: zlib.crc32(word) for word in tops[0]}), pairs, longest, buckets)


def bucket_totals(docs: DataFrame, head: Head, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(head.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text_words(text.as_py()), head), minlength=head.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = np.zeros(head.buckets, np.int64)
    for row in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n  # one row per bucket
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share of the target and of the source, rounded down."""
    size = len(source)
    all_source, all_target = float(source.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * all_source / ((float(s) + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, head: Head, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight): the mean gain of each text's features, rounded down."""
    schema = StructType([docs.schema[id_col], *[StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = text_words(text.as_py())
                found = feature_buckets(words, head)
                rows.append((len(words), len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(columns[:, i]) for i in range(3)]], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(weigh, schema)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, from the hash of seed and identifier."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, seed: int = 2024, id_col: str = "doc_id",
             text_col: str = "text", least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """(id, n_features, weight, score, rank) of all documents; rank numbers the drawn ones by falling score.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn; ties go to the smaller
    identifier.  ``target`` needs only the text column.
    """
    head = frequent_features(docs, text_col, longest, buckets=buckets)
    gains = bucket_gains(bucket_totals(docs, head, text_col), bucket_totals(target, head, text_col))
    weighed = weigh_documents(docs, head, gains, id_col, text_col).withColumnRenamed(id_col, "id")
    scored = store(weighed.withColumn("score", F.col("weight") + gumbel_noise("id", seed)), "weights")
    fit = F.col("n_words") >= least_words
    drawn = percent * scored.where(fit).count() // 100
    order = {"_falling": -F.col("score"), "_no_id": F.col("id").isNull()}
    ranked = number_rows(scored.where(fit).withColumns(order), [*order, "id"], "rank", key_type="long")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank")))
