"""Groups of similar items from short signatures, without spelling out all pairs.

Items meet in buckets.  Inside a bucket their signatures are compared pair by pair, but a
task hands on only enough links to keep the surviving items connected.  The connected
items are then compared exactly, which yields the number of links of each item and the
final components.

A bucket or component of any size is split into blocks, and each pair of blocks is one
cell of work, so no task holds a whole large group and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kantor.operators.lineage import connected_components
from kantor.session import materialize

BLOCK = 1500
BLOCK_BYTES = 32 << 20
PAIRS_AT_ONCE = 1 << 19
CELL = ["group", "cell_a", "cell_b"]


def cells(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Rows (group, node) of groups with two rows or more, dealt to cells of two blocks at most.

    Adds ``cell_a``, ``cell_b`` and ``block``.  A cell with two blocks is for the pairs between them.
    A block has about ``BLOCK`` rows, or fewer where the ``weight`` of the rows in bytes would exceed ``BLOCK_BYTES``.
    """
    filled = F.count(F.lit(1)) / BLOCK
    if weight is not None:
        filled = F.greatest(filled, F.sum(weight) / BLOCK_BYTES)
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("_size"), F.ceil(filled).alias("_blocks")).where("_size > 1")
    split = rows.join(sizes, "group")
    return (
        split.withColumn("block", F.pmod(F.xxhash64("node"), "_blocks"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell_a", F.least("block", "_other")).withColumn("cell_b", F.greatest("block", "_other"))
        .drop("_size", "_blocks", "_other")
    )


def by_cell(rows: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, next to each other."""
    return rows.repartition(*CELL).sortWithinPartitions(*CELL)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete cells, and the number of the cell of each row."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        number = _numbered(held)
        if len(number) and number[-1]:
            cut = int(np.searchsorted(number, number[-1]))
            yield held.slice(0, cut).combine_chunks(), number[:cut]
            held = held.slice(cut)
    if held is not None and len(held):
        yield held.combine_chunks(), _numbered(held)


def _numbered(table: pa.Table) -> np.ndarray:
    new = np.zeros(len(table), bool)
    for name in CELL:
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def pairs(cell: np.ndarray, block: np.ndarray, across: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All row pairs within each cell, some hundred thousand at a time; where ``across``, between its blocks only."""
    rows = np.arange(len(cell))
    partners = np.searchsorted(cell, cell, "right") - rows - 1
    before = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(cell):
        upto = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE, "right")) - 1)
        n = partners[at:upto]
        left = np.repeat(rows[at:upto], n)
        right = left + 1 + np.arange(len(left)) - np.repeat(before[at:upto] - before[at], n)
        keep = ~across[left] | (block[left] != block[right])
        yield left[keep], right[keep]
        at = upto


class Forest:
    """The connected components of numbered rows; links are added in bulk."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up

    def links(self, node: np.ndarray) -> pa.RecordBatch:
        """A link from each row to the first row of its component."""
        rows = np.flatnonzero(self.root != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[rows]), pa.array(node[self.root[rows]])], names=["src", "dst"])


def signature_components(nodes: DataFrame, similar: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(node, group): components of two items or more under links whose signatures pass ``similar``.

    ``nodes`` has ``node`` (a unique long), ``signature`` (binary of one length, whole 32-bit words) and ``buckets``
    (array of long).  ``similar`` gets the signatures as rows of bytes and two arrays of
    row numbers, and returns which pairs pass.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cell in whole_cells(batches):
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(table), -1)
            forest = Forest(len(table))
            across = table["cell_a"].to_numpy() != table["cell_b"].to_numpy()
            for left, right in pairs(cell, table["block"].to_numpy(), across):
                ok = similar(signatures, left, right)
                forest.add(left[ok], right[ok])
            yield forest.links(table["node"].to_numpy())

    buckets = nodes.select(F.explode("buckets").alias("group"), "node")
    members = cells(buckets).join(nodes.select("node", "signature"), "node")
    edges = materialize(by_cell(members).mapInArrow(link, "src long, dst long").distinct())
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return materialize(connected_components(ends, edges).withColumnRenamed("component", "group"))


def exact_links(members: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]],
                weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Compare all items of each group exactly.

    ``members`` has ``node``, ``group``, ``copies`` and what ``compare`` needs.  ``compare``
    gets a table of complete cells, the cell and block of each row, and whether a row's cell
    is for pairs between blocks; it yields arrays (left, right) of linked rows, each pair once.
    ``weight`` is the size of a member in bytes, where sizes vary widely.
    Returns (node, n_links), the copies of all linked items, and (node, component).
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cell in whole_cells(batches):
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            across = table["cell_a"].to_numpy() != table["cell_b"].to_numpy()
            forest, linked = Forest(len(table)), np.zeros(len(table), np.int64)
            for left, right in compare(table, cell, table["block"].to_numpy(), across):
                linked += np.bincount(left, copies[right], len(table)).astype(np.int64)
                linked += np.bincount(right, copies[left], len(table)).astype(np.int64)
                forest.add(left, right)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(node[forest.root]), pa.array(linked)], names=["src", "dst", "n_links"])

    found = materialize(by_cell(cells(members, weight)).mapInArrow(link, "src long, dst long, n_links long"))
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("n_links").alias("n_links"))
    return counts, connected_components(found.select(F.col("src").alias("node")), found.select("src", "dst"))
