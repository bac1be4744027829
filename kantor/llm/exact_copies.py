"""Exact duplicates by stateful streaming.

Documents arrive as a stream of digests.  Keyed state on disk (RocksDB), which never
expires, holds for each digest how many documents had it, the identifier of the one that
stays, and its locator: the file and row where its content lies.  A digest seen more than
once is only a hit; the contents of all its documents are then fetched by their locators
and compared byte by byte.

The state lives in a folder that the caller may name.  Running the operator again with the
same folder takes up only the files that it has not seen, and finds copies of earlier documents,
whose contents it reads from their own files; these must stay as they were.

Very long texts are hashed and compared whole, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kantor.session import scratch_path, store
from kantor.sources.tables import read_table

WHITE_SPACE = "\t\n\v\f\r "
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
STATE_MEMORY_MB = 256


def without_white_space(text: Column) -> Column:
    """The text, null as empty, without any ASCII white space."""
    return reduce(lambda column, space: F.replace(column, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", state_dir: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, digest, file, row) for every document that has arrived.

    ``docs`` must be read from Parquet files, whose names and row numbers are the locators.
    Texts are equal when the same after deleting ASCII white space; null counts as empty.  Of
    equal texts, the one with the most code points stays, then the smallest id (null last),
    then the first place.  ``kept`` holds for exactly one row of a group, also where ids repeat.
    """
    spark = docs.sparkSession
    state_dir = state_dir or scratch_path(spark, "copies")
    known = store(read_table(spark, f"{state_dir}/arrivals", StructType([StructField("file", StringType())])).distinct(), "known-files")
    located = _located(docs, text_col, F.col(id_col).alias("doc_id"))
    later = not known.isEmpty()
    if later:
        located = located.join(known, "file", "left_anti")
    arrivals = located.select(
        "doc_id", "file", "row", digest(without_white_space(F.col("text"))).alias("digest"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"))
    arrivals.write.mode("append").parquet(f"{state_dir}/arrivals")
    _update_state(spark, state_dir)
    state = (
        spark.read.parquet(f"{state_dir}/updates").groupBy("digest")
        .agg(F.min("best").alias("best"), F.max("group_size").alias("group_size"))
    )
    arrived = spark.read.parquet(f"{state_dir}/arrivals")
    hits = arrived.join(state.where("group_size > 1").select("digest"), "digest")
    texts = located.select("file", "row", "text")
    if later:
        files = [unquote(row.file) for row in hits.join(known, "file", "left_semi").select("file").distinct().collect()]
        if files:  # no more than the files that the caller has handed over
            texts = texts.unionByName(_located(spark.read.schema(StructType([docs.schema[text_col]])).parquet(*files), text_col))
    contents = texts.join(hits.select("digest", "file", "row"), ["file", "row"]).select(
        "digest", "file", "row", without_white_space(F.col("text")).alias("content"))
    differing = store(
        contents.groupBy("digest").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("digest"), "differing")
    best = F.col("best")
    found = arrived.join(state, "digest").select(
        "doc_id", best["doc_id"].alias("keep_id"), "group_size",
        ((F.col("file") == best["file"]) & (F.col("row") == best["row"])).alias("kept"), "digest", "file", "row")
    if differing.isEmpty():
        return found.withColumnRenamed("doc_id", id_col)
    apart = _by_content(arrived.join(contents.join(differing, "digest"), ["digest", "file", "row"]))
    return found.join(differing, "digest", "left_anti").unionByName(apart).withColumnRenamed("doc_id", id_col)


def _located(docs: DataFrame, text_col: str, *columns: Column) -> DataFrame:
    """Texts with the file and row where they lie."""
    place = docs.metadataColumn("_metadata")
    return docs.select(*columns, place["file_path"].alias("file"), place["row_index"].alias("row"), F.col(text_col).alias("text"))


def _preference() -> Column:
    """Sorts the document that stays first."""
    return F.struct((-F.col("n_points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")


def _update_state(spark: SparkSession, state_dir: str) -> None:
    """Feed new arrivals to the keyed state; each batch writes the keys that it changed.

    A key's count only grows and its best document only improves, so the maximum and the
    minimum over all updates are the current state, also when a batch is written twice.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", str(STATE_MEMORY_MB))
    # Many partitions with little state each would otherwise reserve far more disk than they fill.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # One log of changes for each partition and batch instead of a copy of its whole state in several files.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # On local and mounted disks the default manager starts several processes to rename one file.
    session.conf.set("spark.sql.streaming.checkpointFileManagerClass", FILE_MANAGER)
    schema = spark.read.parquet(f"{state_dir}/arrivals").schema
    keyed = (
        session.readStream.schema(schema).parquet(f"{state_dir}/arrivals")
        .groupBy("digest").agg(F.min(_preference()).alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    query = (
        keyed.writeStream.outputMode("update").trigger(availableNow=True)
        .option("checkpointLocation", f"{state_dir}/progress")
        .foreachBatch(lambda changed, batch: changed.write.mode("append").parquet(f"{state_dir}/updates/batch={batch}"))
        .start()
    )
    query.awaitTermination()


def _by_content(rows: DataFrame) -> DataFrame:
    """Groups by the content itself, for digests that different contents share."""
    same = Window.partitionBy("digest", "content")
    best = F.min(_preference()).over(same)
    return rows.select(
        "doc_id", best["doc_id"].alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"),
        ((F.col("file") == best["file"]) & (F.col("row") == best["row"])).alias("kept"), "digest", "file", "row")
