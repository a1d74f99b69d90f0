"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import archive, bpe, languages, lines, mixing, sharding, similarity_join, token_files, tokens, vector_index
from runledger.llm.storage import shared_path

#: Ends each document in a token file.
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe(spark: SparkSession, folder: str | None = None) -> str:
    """The definition of the 50k byte-level vocabulary, from its tokenizers file."""
    return tokens.read_text(spark, tokenizer_file("byte_bpe_50k.json", folder))


def byte_bpe_from_ranks(spark: SparkSession, folder: str | None = None) -> str:
    """The definition of the 50k byte-level vocabulary, from its rank file."""
    return tokens.tokenizer_json_from_ranks(tokens.read_text(spark, tokenizer_file("byte_bpe_50k.tiktoken", folder)))


def corpus_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file, read it back, and list where each document lies."""
    path = shared_path(spark, "token-file")
    token_files.write_token_file(table(spark, data_dir, "documents"), path, byte_bpe(spark), END_ID)
    return token_files.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and give size and digests of ids, text and offsets."""
    definition = byte_bpe_from_ranks(spark)
    encoded = bpe.encode_documents(table(spark, data_dir, "documents"), definition, offsets=True)
    return bpe.decode_documents(encoded, definition).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("offsets", 256).alias("offsets_sha256"),
    )


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the source mix takes."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mix.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "doc.source"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, rebuild the records, and describe each."""
    path = shared_path(spark, "archive")
    archive.write_archive(table(spark, data_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        archive.header_field(F.col("header"), "WARC-Type").alias("record_type"),
        archive.referred_page(F.col("header")).alias("refers_to"),
        F.sha2(archive.record_bytes(F.col("header"), F.col("payload")), 256).alias("record_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    cleaned = lines.remove_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "text", "removed", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held_out))
    held_out = F.crc32(F.col("doc.doc_id").cast("string")) % 4 == 2
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_index.nearest(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similarity_join.similar_groups(table(spark, data_dir, "documents"), width=3, numerator=90, denominator=100)


def shard_corpus(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Write all documents into shards of equal bytes, read them back, and list where each lies."""
    path = shared_path(spark, "shards")
    docs = table(spark, data_dir, "documents")
    sharding.write_shards(docs, path, shards)
    return sharding.read_shards(spark, path, docs.schema).select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
