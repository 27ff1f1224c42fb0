"""Token counts of whole texts under a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import by_size, texts_of
from povlens.llm.units import BATCH_CHARS, UnitEncoder


@lru_cache(maxsize=4)
def _counter(path: str) -> Callable:
    """A function from texts to their numbers of tokens; one for each worker and file."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: (
            len(ids) for batch in by_size(texts, BATCH_CHARS) for ids in pieces.encode(batch, num_threads=1)
        )
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    units = UnitEncoder(lambda texts: map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))
    return lambda texts: map(sum, units(texts))


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; NULL counts as empty.

    Only the lengths leave the Arrow function. Inside, texts are batched by size,
    not by number, and for `.json` byte-level tokenizers long texts are cut where
    no token can cross. `.model` files are applied to whole texts.
    """

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(tokenizer_path)
        for batch in batches:
            yield pa.array(count(batch.to_pylist()), pa.int64())

    lengths.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(lengths, "long")(F.coalesce(text, F.lit("")))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    NULL and empty texts have no bytes and no tokens. Repeated rows stay repeated,
    and other columns of the input are left out.
    """
    texts = texts_of(documents, id_col, text_col)
    counted = texts.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
