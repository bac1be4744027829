"""Ranked search for the words of many items over all documents.

One pass over the texts writes, for each document, its length and how often it holds each word
that an item asks for.  Corpus statistics follow from that table, and a second pass over it
scores documents in slices.  Within a slice an item's words have lists of documents with their
share of the score:

* Short lists are read term at a time: their shares are summed into one table of accumulators.
* That table and the long lists are then read document at a time.  Each has a bound, the largest
  share in it.  Lists that cannot lift a document above the lowest of the best scores found so
  far propose no documents; they are only looked up, and skipped for documents out of reach.

A task hands on at most the best documents of each slice, and windows over parts of an item's
documents, then over what they left, give the final order.  All scores are exact integers.

Null and empty texts hold no words and are never found; an item without words finds nothing.
Long texts count whole and repeated documents each for themselves, ties going to the smaller
identifier, none last.  Equal items count once.  Further columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from kantor.llm.licenses import text_words
from kantor.session import store

ITEMS_AT_ONCE = 2000  # their words go to every task
SLICE_ENTRIES = 1 << 20
DOCS_AT_ONCE = 1024
SHORT = 16  # a list is short if it holds less than one in so many documents of a slice
PARTS = 64
LENGTH_SHARE = 50  # per cent of the length norm that depends on the length


def search(docs: DataFrame, items: DataFrame, best: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``best`` documents of each item with a score above 0."""
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    found = [_search_block(docs, list(block), asked.schema["item"], best, id_col, text_col)
             for block in batched(asked.toLocalIterator(), ITEMS_AT_ONCE)]
    if not found:
        found = [_search_block(docs, [], asked.schema["item"], best, id_col, text_col)]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"item": item_col, "id": id_col})


def _search_block(docs: DataFrame, items: list, item_field: StructField, best: int, id_col: str, text_col: str) -> DataFrame:
    words = [sorted(set(text_words(item.text))) for item in items]
    vocabulary = {word: at for at, word in enumerate(sorted({w for ws in words for w in ws}))}
    terms = [np.array([vocabulary[w] for w in ws], np.int64) for ws in words]
    index = store(index_words(docs, vocabulary, id_col, text_col), "word-index")
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most the vocabulary
    weights = np.zeros(len(vocabulary), np.int64)
    for row in held:
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    hits = _score(index, terms, weights, n_docs, n_terms, best)

    def rank(*parts: str):
        return F.row_number().over(Window.partitionBy("no", *parts).orderBy(F.desc("score"), F.col("id").isNull(), "id"))

    top = hits.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))).withColumn("rank", rank("part")).where(F.col("rank") <= best)
    top = top.withColumn("rank", rank()).where(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame(
        [(at, item.item) for at, item in enumerate(items)], StructType([StructField("no", LongType()), item_field]))
    return top.join(F.broadcast(names), "no").select("item", "rank", "id", "score")  # one small row per item of the block


def index_words(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, terms, times): the number of words of each text, and which words of the vocabulary it holds how often."""
    numbers = ArrayType(IntegerType())
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("n", LongType()),
                         StructField("terms", numbers), StructField("times", numbers)])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = text_words(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                terms.append(list(counts))
                times.append(list(counts.values()))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(times, lists)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(index, schema)


class Slice:
    """The lists of one slice of documents: numbers of documents and shares of the score, term after term."""

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray,
                 n_docs: int, n_terms: int):
        docs = np.repeat(np.arange(len(lengths)), sizes)
        norm = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * n_docs) // max(n_terms, 1)
        shares = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * norm[docs]))
        order = np.argsort(terms, kind="stable")
        self.n_docs, self.docs, self.shares = len(lengths), docs[order], shares[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self._rows: dict[int, np.ndarray] = {}

    def size(self, term: int) -> int:
        return int(self.bounds[term + 1] - self.bounds[term])

    def accumulate(self, terms: list[int]) -> np.ndarray:
        """The summed shares of some lists for every document of the slice."""
        total = np.zeros(self.n_docs, np.int64)
        for term in terms:
            part = slice(self.bounds[term], self.bounds[term + 1])
            total[self.docs[part]] += self.shares[part]
        return total

    def row(self, term: int) -> np.ndarray:
        """One long list, laid out by document number and kept for the other items."""
        if term not in self._rows:
            self._rows[term] = self.accumulate([term])
        return self._rows[term]


def best_of_slice(lists: Slice, terms: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(documents, scores, new least): the best documents of a slice that reach the score ``least``, which is above 0."""
    sizes = {int(t): lists.size(t) for t in terms if lists.size(t)}
    short = [t for t, n in sizes.items() if n * SHORT < lists.n_docs]
    iterators = [lists.accumulate(short)] if short else []
    iterators += [lists.row(t) for t in sizes if t not in short]
    iterators = sorted(((int(row.max()), row) for row in iterators), key=lambda it: -it[0])
    reach = np.cumsum([bound for bound, _ in iterators][::-1])[::-1].tolist() + [0]  # what the iterators from each on can add
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, lists.n_docs, DOCS_AT_ONCE):
        proposing = [row[start:start + DOCS_AT_ONCE] for (_, row), most in zip(iterators, reach) if most >= least]
        if not proposing:
            break
        some = start + np.flatnonzero(reduce(np.logical_or, [row > 0 for row in proposing]))
        total = np.zeros(len(some), np.int64)
        for at, (_, row) in enumerate(iterators):
            total += row[some]
            near = total + reach[at + 1] >= least
            if not near.all():
                some, total = some[near], total[near]
            if not len(some):
                break
        docs, scores = np.concatenate([docs, some]), np.concatenate([scores, total])
        if len(docs) > best:
            keep = np.sort(np.lexsort((docs, -scores))[:best])
            docs, scores = docs[keep], scores[keep]
        if len(docs) == best:
            least = max(least, int(scores.min()))
    return docs, scores, least


def _score(index: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """(no, id, score) of all documents that can be among an item's best."""
    schema = StructType([StructField("no", LongType()), index.schema["id"], StructField("score", LongType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [1] * len(items)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.take(pc.sort_indices(table, [("id", "ascending")]))  # numbers follow ids, so ties do as well
            entries = np.cumsum(pc.list_value_length(table["terms"]).to_numpy())
            start = 0
            while start < len(table):
                before = entries[start - 1] if start else 0
                upto = max(start + 1, int(np.searchsorted(entries, before + SLICE_ENTRIES, "right")))
                part = table.slice(start, upto - start).combine_chunks()
                start = upto
                lists = Slice(part["n"].to_numpy(), pc.list_value_length(part["terms"]).to_numpy(),
                              pc.list_flatten(part["terms"]).to_numpy().astype(np.int64),
                              pc.list_flatten(part["times"]).to_numpy().astype(np.int64), weights, n_docs, n_terms)
                for no, terms in enumerate(items):
                    docs, scores, least[no] = best_of_slice(lists, terms, best, least[no])
                    if len(docs):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(docs), no)), part["id"].combine_chunks().take(pa.array(docs)), pa.array(scores)],
                            names=schema.names)

    return index.mapInArrow(score, schema)
