"""The operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm.blocked_names import blocked_names
from ctrkit.llm.byte_pairs import encode_and_decode
from ctrkit.llm.dedup import near_duplicates
from ctrkit.llm.licenses import license_report
from ctrkit.llm.mixing import mix
from ctrkit.llm.quality import judge
from ctrkit.llm.token_counts import count_tokens
from ctrkit.llm.token_files import read_tokens, write_tokens
from ctrkit.llm.url_filters import judge_urls
from ctrkit.llm.vector_codes import compress_vectors
from ctrkit.llm.web_archives import read_archives, write_archives
from ctrkit.session import scratch_path

# How the tokenizer with the rank file below splits texts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences mentioned in each document."""
    return license_report(_table(spark, folder, "documents"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, and the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to compact files and read back."""
    path = scratch_path(spark, "token-files")
    write_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path, END_ID)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those that people labelled good."""
    return judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used by their address."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"),
                      spark.createDataFrame([(name,) for name in blocked_names()], "key string"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each document in tokens, and whether it exceeds a context window."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    return mix(_table(spark, folder, "documents"))


def encode_table(docs: DataFrame) -> DataFrame:
    """Each document's ids, and the digest of the text that they decode to."""
    return encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)


def encode_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-pair ids, and the digest of their decoded text."""
    return encode_table(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "decoded_sha256")


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in four bytes, and how much each code is off."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what became of each payload."""
    path = scratch_path(spark, "web-archives")
    write_archives(_table(spark, folder, "pages"), path)
    digest = F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha1("payload"))
    return read_archives(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
