"""From raw documents to packed training sequences, in stages that each leave a table behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, table
from wharf.llm.encoding import tokenizer_file
from wharf.llm.packing import pack
from wharf.llm.quality import keep_good
from wharf.llm.simhash import deduplicate
from wharf.llm.storage import store
from wharf.llm.toxicity import keep_civil, learn


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that a quality rule rejects."""
    return keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that score as toxic, by a classifier fitted to the labelled ones."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    labelled = documents(spark, folder).select("doc_id", "text").join(labels, "doc_id")
    return keep_civil(docs, learn(labelled))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining documents into training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is stored and read again."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
