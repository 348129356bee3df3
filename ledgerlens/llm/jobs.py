"""The operators applied to a folder's tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language_id, toxicity
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.line_dedup import remove_repeated_passages
from ledgerlens.llm.main_text import extract_main_text, train_page_weights
from ledgerlens.llm.mixing import plan_mix
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.phrases import mine_phrases
from ledgerlens.llm.repetition import quality_by_repetition
from ledgerlens.llm.secret_scan import find_secrets
from ledgerlens.llm.set_join import near_duplicate_groups
from ledgerlens.llm.source_divergence import audit_sources
from ledgerlens.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def held_out() -> Column:
    """A quarter of the documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return plan_mix(documents(spark, folder)).drop("text_key", "draws")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the passages that earlier documents hold."""
    return remove_repeated_passages(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones not held out."""
    docs = documents(spark, folder)
    model = language_id.train_language_id(docs.where(~held_out()))
    return language_id.identify_languages(docs, model).withColumn("held_out", held_out())


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text that occurs several times."""
    return exact_duplicates(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials, keys and tokens."""
    return find_secrets(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(documents(spark, folder), width=3, percent=90)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier, learned from the labels of documents that are not held out."""
    docs, labels = (read_table(spark, folder, name).where(~held_out()) for name in ("documents", "labels"))
    return toxicity.train_toxicity(toxicity.deal_labelled(docs, labels), dealt=True)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is."""
    scored = toxicity.score_toxicity(documents(spark, folder), toxicity_model(spark, folder))
    return scored.withColumn("held_out", held_out())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the rules on length and repetition."""
    return quality_by_repetition(documents(spark, folder))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that are typical of each language."""
    return mine_phrases(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with weights from the pages that mark their article."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train_page_weights(pages))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that set them apart."""
    return audit_sources(documents(spark, folder))
