"""From raw documents to packed training sequences, in stages that each write a table.

Each stage takes a DataFrame that reads files, as the one before it wrote them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from povlens.llm.exact_dedup import exact_duplicates
from povlens.llm.jaccard_join import near_duplicates
from povlens.llm.jobs import tokenizer_file, trusted_documents
from povlens.llm.packing import pack_documents
from povlens.llm.quality import judge_quality
from povlens.llm.rows import numbered_files, only_result, stored
from povlens.llm.secret_scan import mask_secrets, train_ratios


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that `judge` keeps. It gets row, a number, doc_id and text, and returns `row` and `kept`."""
    numbered = numbered_files(docs)
    texts = numbered.select("row", "doc.doc_id", "doc.text")
    dropped = only_result(lambda: judge(texts).where(~F.col("kept")).select("row"))
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail a base rule or are unlike trusted text go."""
    return _without(docs, lambda rows: judge_quality(rows, trusted_documents(spark, sf_dir), row_col="row"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the document with the smallest doc_id stays, NULL last."""
    return _without(docs, lambda rows: exact_duplicates(rows, row_col="row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group the document with the smallest doc_id stays, NULL last."""
    return _without(docs, lambda rows: near_duplicates(rows, row_col="row"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents stay, their secrets are masked; n_chars follows the new text."""
    masked = docs.withColumn("text", mask_secrets(F.col("text"), train_ratios(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 4096; one row per piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
