"""Cleans a table of documents for training and packs what is left into sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns a table;
all but the last return documents with the columns they got.  ``run`` writes the result of
every stage as Parquet under the session's checkpoint folder and reads it again for the next,
so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kantor.llm import exact_copies, language, near_texts, packing, toxicity
from kantor.llm.fragments import read_tokenizer
from kantor.llm.queries import TOXIC_FROM, WORD_TOKENIZER, held_out
from kantor.session import scratch_path, store

# Texts further than this from every known language are not prose in any of them.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without letters and texts in none of the languages that the table names, if it names any."""
    profiles = language.learn_profiles(docs.where(~held_out()))
    if not profiles:
        return docs.where(F.col("text").rlike(language.LETTER))
    found = language.identify_languages(_keyed(docs), profiles, id_col="key")
    bad = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)
    return _without(docs, _places(found.where(bad)))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts that the toxicity model marks."""
    model = toxicity.learn_toxicity(docs.where(~held_out()), spark.read.parquet(f"{root}/labels.parquet"))
    scored = toxicity.score_toxicity(_keyed(docs), model, id_col="key")
    return _without(docs, _places(scored.where(F.col("score") >= TOXIC_FROM)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that is equal but for white space."""
    return _without(docs, exact_copies.exact_duplicates(docs).where("not kept").select("file", "row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return _without(docs, _places(near_texts.near_duplicate_texts(_keyed(docs), id_col="key").where("not kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places all remaining documents in sequences of 4096 tokens."""
    pieces = packing.cut_into_pieces(docs, read_tokenizer(None, WORD_TOKENIZER))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packing."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that is unique also where ids are missing or repeated; it sorts by id, rows without id last."""
    place = docs.metadataColumn("_metadata")
    return docs.select("text", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", place["file_path"].alias("file"), place["row_index"].alias("row")).alias("key"))


def _places(keyed: DataFrame) -> DataFrame:
    """Where the rows with these keys lie; stored, so that their size decides how to join."""
    return store(keyed.select("key.file", "key.row"), "rejected")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for those at the rejected files and row numbers, whatever their columns are called."""
    place = docs.metadataColumn("_metadata")
    located = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("row"))
    return located.join(rejected, ["file", "row"], "left_anti").select("doc.*")
