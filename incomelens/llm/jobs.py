"""Corpus jobs over the tables of one folder, with the settings used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.bloom_fingerprints import fingerprint_text, likeness, lookup_table, paragraph_digests, with_next
from incomelens.llm.byte_codec import decode_bytes, encode_bytes, ids_digest
from incomelens.llm.language_id import identify_language, learn_profiles
from incomelens.llm.lexical_search import search_documents
from incomelens.llm.maxent_lm import score_texts
from incomelens.llm.near_duplicates import near_duplicate_groups
from incomelens.llm.nearest_vectors import nearest_vectors
from incomelens.llm.packing import pack_documents
from incomelens.llm.piece_codec import decode_pieces, encode_pieces
from incomelens.llm.pseudonyms import pseudonymize
from incomelens.llm.secret_scan import find_secrets
from incomelens.llm.sharding import shard_documents
from incomelens.sources.tables import read_table

DOCUMENTS = "documents"
PSEUDONYM_KEY = "spark.incomelens.pseudonymKey"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file, sent to the executors with the task.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 word-BPE tokens, as few as possible."""
    return pack_documents(read_table(spark, folder, DOCUMENTS), tokenizer_file("word_bpe_49k.json").decode())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards decided by ``doc_id``, with the shard of each if a ninth is added."""
    placed = shard_documents(read_table(spark, folder, DOCUMENTS), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in all documents, with counts and a digest of those that fixed patterns find."""
    found = find_secrets(read_table(spark, folder, DOCUMENTS), tokenizer_file("byte_bpe_50k.tiktoken"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda span: span["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in the session setting ``spark.incomelens.pseudonymKey``.

    Where it is unset, the session gets a random one: values are then linked within the session only.
    """
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The text of all documents with keyed pseudonyms for personal numbers, dates and addresses."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark), changed="values_replaced")


def revision_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each, and how alike they are.

    The edited text ends with the beginning of the next document (by descending ``doc_id``, then from the
    start again) in place of its own second half. ``near_edited`` compares a document with its edited text,
    ``near_next`` with the next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", text.alias("text"))
    docs = with_next(docs, "doc_id", ["text"]).withColumn("n_chars", F.char_length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced),
        F.substring("next_text", F.lit(1), replaced),
    )
    docs = docs.withColumn("edited", edited).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("digests"),
        paragraph_digests(F.col("edited")).alias("edited_digests"),
        paragraph_digests(F.col("next_text")).alias("next_digests"),
    )
    docs = docs.withColumns(
        {
            "table": lookup_table(F.col("digests")),
            "edited_table": lookup_table(F.col("edited_digests")),
            "next_table": lookup_table(F.col("next_digests")),
        }
    )
    own = F.col("table"), F.col("digests")
    return docs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("table")).alias("fingerprint"),
        fingerprint_text(F.col("edited_table")).alias("edited_fingerprint"),
        likeness(*own, F.col("edited_table"), F.col("edited_digests")).alias("near_edited"),
        likeness(*own, F.col("next_table"), F.col("next_digests")).alias("near_next"),
    )


def _remainder(parts: int) -> Column:
    """Deals documents over ``parts`` by the checksum of their number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them; the others are held out."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose sets of four-word sequences overlap by 85 percent."""
    return near_duplicate_groups(read_table(spark, folder, DOCUMENTS), width=4, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them; the others are held out."""
    docs = read_table(spark, folder, DOCUMENTS)
    training = F.coalesce(_remainder(10) != 0, F.lit(True))
    scored = score_texts(docs, training)
    held_out = F.coalesce(_remainder(10) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of all documents, and whether decoding them gives the text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    docs = docs.withColumn("ids", encode_pieces(F.col("text"), model))
    restored = decode_pieces(F.col("ids"), model).eqNullSafe(F.col("text"))
    return docs.select("doc_id", F.size("ids").alias("n_ids"), "ids", restored.alias("restored"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level BPE ids of all documents and of the bytes that these ids stand for."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", encode_bytes(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(decode_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each text of the benchmark, to find where it leaked into a corpus."""
    return search_documents(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "benchmark"))
