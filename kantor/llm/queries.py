"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and returns one row per document, vector or page (per
piece for packing).  ``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kantor.llm import bpe, disclosure, exact_copies, html_text, language, licenses, near_texts, near_vectors, packing, rans, resampling, search, toxicity
from kantor.llm.fragments import read_tokenizer
from kantor.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_copies.exact_duplicates(_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = _table(spark, root, "documents")
    model = toxicity.learn_toxicity(docs.where(~held_out()), _table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = read_tokenizer(None, BYTE_TOKENIZER)
    encoded = bpe.encode_texts(_table(spark, root, "documents"), tokenizer)
    both = bpe.decode_ids(encoded, tokenizer)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    pieces = packing.cut_into_pieces(_table(spark, root, "documents"), read_tokenizer(None, WORD_TOKENIZER))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = _table(spark, root, "documents")
    found = licenses.scan_licenses(docs, licenses.document_frequencies(docs))
    phrases = F.filter("finds", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["start"])

    def labels(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda f: f["share"])), F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the known ones outside the held-out third."""
    docs = _table(spark, root, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.identify_languages(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and lists what the files hold."""
    path = scratch_path(spark, "token-files")
    rans.write_token_files(_table(spark, root, "documents"), path, read_tokenizer(None, BYTE_TOKENIZER))
    return rans.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of documents whose word shingles are similar by 0.8 or more."""
    return near_texts.near_duplicate_texts(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, and words that would reveal it."""
    kinds = [kind.name for kind in disclosure.KINDS]
    found = disclosure.sanitise(_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(disclosure.span_list(*kinds), 256).alias("base_sha256"), disclosure.span_list(*kinds, disclosure.TERM).alias("spans"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
