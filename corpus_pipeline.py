"""From a raw corpus to token ids: each stage works on all documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import bpe, languages, lines, mixing, similarity_join
from runledger.llm.jobs import byte_bpe_from_ranks, table
from runledger.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language; name the language of unlabelled ones."""
    found = languages.identify(docs, languages.train(docs)).where(~F.col("rejected"))
    return found.select("doc.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document with nothing else goes."""
    cleaned = lines.remove_repeated_lines(docs).where(F.col("removed").isNull() | (F.trim("text") != ""))
    return (
        cleaned.withColumn("doc", F.col("doc").withField("text", F.col("text")))
        .select("doc.*")
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, by id (those without one last) and text."""
    # No part of the key is null, so that keys can be joined.
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", no_id).alias("id"), F.xxhash64("text").alias("hash"))
    keyed = docs.withColumn("key", key)
    groups = similarity_join.similar_groups(keyed, id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    return mixing.mixed_documents(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, decoded again to see that they give its text."""
    return bpe.encode_documents(docs, byte_bpe_from_ranks(spark), checked=True)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = saved(docs, name)
    return docs
