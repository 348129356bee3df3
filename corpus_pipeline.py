"""From raw documents to training sequences, in stages that are each stored.

``STAGES`` lists the stages; each is a function of (session, documents, folder of tables)
and returns what the next one reads. ``run`` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.line_dedup import remove_repeated_passages
from ledgerlens.llm.mixing import mix_documents
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.set_join import near_duplicate_groups
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.session import materialize, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier does not reject. Those without an id stay."""
    scored = score_toxicity(docs, jobs.toxicity_model(spark, folder))
    # Stored first, so that Spark knows its size and can spare the texts a shuffle.
    toxic = scored.where("predicted = 1").select("doc_id").distinct().transform(materialize)
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the passages that earlier ones hold."""
    kept = remove_repeated_passages(docs).drop("removed_lines", "removed_words")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicate_groups(docs)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as a mix with weighted sources draws them, in its order."""
    mixed = mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of documents with their token ids."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is stored, so that a stage
    reads its input once and a lost executor costs no earlier stage."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
