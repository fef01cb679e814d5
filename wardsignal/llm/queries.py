"""The corpus jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, divergence, exact_dedup, language_id, mixing, near_dedup, packing, passage_dedup, pseudonyms, secrets
from .tables import documents, stored


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier one, white space aside."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.repetitions(documents(spark, folder)).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of five words."""
    return near_dedup.near_duplicates(documents(spark, folder), percent=85)


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that learned from two thirds of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    network = language_id.train_on(docs.filter(~language_id.held_out()))
    return language_id.label_languages(docs.select("doc_id", "text"), network).select(
        "document.doc_id", language_id.held_out("document.doc_id").alias("held_out"), "lang_pred", "score"
    )


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 2048 tokens."""
    return packing.pack_documents(documents(spark, folder))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words and more from earlier ones."""
    return passage_dedup.remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with a digest of those that need no context."""
    base = F.filter("spans", lambda s: s["nth"] < 3)
    count = lambda nth: F.size(F.filter("spans", lambda s: s["nth"] == nth)).cast("long")
    return secrets.scan_secrets(documents(spark, folder)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"),
    )


def pseudonyms_job(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, dates and addresses.

    Without a ``key`` a new one is drawn and forgotten: values stay linked within the result, and
    nobody can lead them back.  Give a secret key to link several corpora.
    """
    return pseudonyms.pseudonymise(documents(spark, folder), key or token_bytes(32))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(documents(spark, folder))


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    aligned = alignment.align_documents(documents(spark, folder))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    linked = alignment.count_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
