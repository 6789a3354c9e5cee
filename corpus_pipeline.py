"""Turn a table of documents into packed training sequences.

The stages run in order. Each gets the documents that the one before kept, and each result is written and
read again, so that a lost executor costs one stage at most. All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.jobs import DOCUMENTS, pseudonym_key, tokenizer_file
from incomelens.llm.language_id import UNKNOWN, identify_language, learn_profiles
from incomelens.llm.near_duplicates import near_duplicate_groups
from incomelens.llm.packing import pack_documents
from incomelens.llm.pseudonyms import pseudonymize
from incomelens.sources.locations import checkpoint
from incomelens.sources.tables import read_table

#: Texts less like every known language than this are no prose. Short and mixed texts stay above 0.35.
LEAST_LIKENESS = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that resemble none of the languages named in ``lang``.

    If no document names its language, nothing can be told and all documents stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs
    found = docs.withColumn("_found", identify_language(F.col("text"), profiles))
    known = (F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_LIKENESS)
    return found.where(known).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group of near duplicates.

    Rows without ``doc_id`` stay, and so do rows that repeat the ``doc_id`` of a document that stays.
    """
    groups = near_duplicate_groups(docs)
    spare = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def replace_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses, and count ``n_chars`` anew."""
    private = pseudonymize(docs, pseudonym_key(spark))
    if "n_chars" in docs.columns:
        private = private.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return private


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("pseudonyms", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, DOCUMENTS)
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
