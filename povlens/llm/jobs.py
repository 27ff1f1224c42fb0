"""Corpus jobs over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from povlens.llm.byte_bpe import round_trip
from povlens.llm.exact_dedup import exact_duplicates
from povlens.llm.hamming_join import near_duplicate_groups
from povlens.llm.jaccard_join import near_duplicates
from povlens.llm.language_id import identify_languages
from povlens.llm.license_scan import scan_licences
from povlens.llm.packing import pack_documents
from povlens.llm.quality import judge_quality
from povlens.llm.secret_scan import find_secrets, span_digests, train_ratios
from povlens.llm.target_sampling import resample
from povlens.llm.token_counts import count_tokens
from povlens.llm.url_filter import default_rules, filter_urls
from povlens.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return identify_languages(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(_table(spark, folder, "documents")).drop("row")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return filter_urls(_table(spark, folder, "pages"), default_rules(spark))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licences(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(_table(spark, folder, "documents")).drop("row")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    documents = _table(spark, folder, "documents")
    return span_digests(find_secrets(documents, train_ratios(documents)))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    return round_trip(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that reviewers found good."""
    return _table(spark, folder, "labels").where(F.col("quality") == 1).select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return judge_quality(_table(spark, folder, "documents"), trusted_documents(spark, folder)).drop("row")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    return compress_vectors(_table(spark, folder, "embeddings"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents weighed, and a twentieth of them drawn, by their likeness to the benchmark texts."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_signature_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(_table(spark, folder, "documents"))
