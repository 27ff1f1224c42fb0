"""Drawing documents that resemble a target collection, by importance weights.

A text's features are its runs of one to three words, hashed into buckets. A bucket's
gain says how much more frequent it is in the target than in the corpus, and a
document's weight is the sum of its features' gains. Weights are summed bit by bit: a
document's counts become planes of one bit for each bucket, the gains do too,
and the common bits of two planes, counted, are worth a power of two. No rounding occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from povlens.llm.rows import stored

BUCKETS = 10_000
LONGEST = 3
_SLICE = 1 << 20
# A-Z in lower case; ASCII characters other than letters and digits part words.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def _slices(data: bytes) -> Iterator[bytes]:
    """Consecutive parts that end between words; only a longer word makes a longer part."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def bucket_counts(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and how many of the text's features fall into each bucket."""
    n_words, counts = 0, np.zeros(buckets, np.int64)
    # Hashes of the runs of 1, 2, ... words that end with the last word so far.
    last: list[list[int]] = [[] for _ in range(LONGEST - 1)]
    for data in _slices((text or "").encode().translate(_LETTERS)):
        words = data.split()
        n_words += len(words)
        spaced = [b" " + word for word in words]
        hashes = list(map(crc32, words))
        found = list(hashes)
        for k in range(1, LONGEST):
            shorter = last[k - 1] + hashes
            last[k - 1] = shorter[-1:]
            # Each run but the last goes on with the next word; a hash can be continued.
            hashes = list(map(crc32, spaced[len(words) + 1 - len(shorter) :], shorter)) if shorter else []
            found += hashes
        counts += np.bincount(np.array(found, np.int64) % buckets, minlength=buckets)
    return n_words, counts


def count_features(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += bucket_counts(text.as_py(), buckets)[1]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col(text_col).alias("text")).mapInArrow(counted, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its smoothed shares in target and corpus, in whole thousandths, rounded down."""
    every_s, every_t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * every_s / ((s + 1) * every_t) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """One row of packed bits for each of the numbers' lowest `bits` binary digits (two's complement)."""
    digits = (values >> np.arange(bits)[:, None] & 1).astype(bool)
    packed = np.packbits(digits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class PlaneSum:
    """Sums of fixed signed numbers, each taken as often as a vector of counts says."""

    def __init__(self, numbers: np.ndarray):
        bits = int(np.abs(numbers).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(numbers, bits)
        self.worth = 1 << np.arange(bits)
        self.worth[-1] *= -1

    def __call__(self, counts: np.ndarray) -> int:
        planes = bit_planes(counts, int(counts.max(initial=0)).bit_length())
        common = np.bitwise_count(planes[:, None] & self.planes).sum(2, dtype=np.int64)
        return int((1 << np.arange(len(planes))) @ common @ self.worth)


def weigh_documents(
    documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_words, n_features and weight, its likeness to the texts of `target`.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A NULL or
    empty text has no features and the weight 0. An empty target is as good as a uniform one.
    """
    numbers = gains(count_features(documents, text_col, buckets), count_features(target, target_col, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = PlaneSum(numbers)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, counts = bucket_counts(text.as_py(), buckets)
                rows.append((n_words, int(counts.sum()), weight(counts)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def _noise(doc_id: Column, seed: int) -> Column:
    """A Gumbel-distributed number in whole thousandths, fixed by seed and id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Draws `percent` of the documents without replacement, in proportion to their importance for `target`.

    One row per document: doc_id, n_features, weight, score and rank. A document's score is its
    weight plus random noise that only `seed` and doc_id decide. The highest scores of documents
    with `least_words` words or more are drawn and ranked from 1; equal scores go to the smaller
    doc_id, NULL last, and repeated rows are ranked each for itself. rank is NULL for all others.
    """
    # Written first, as sorting by ranges reads its input twice.
    weighed = stored(weigh_documents(documents, target, buckets, id_col, text_col, target_col))
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("able", F.col("n_words") >= least_words)
    order = (F.col("able").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    # Rows are numbered in order within each range, and the sizes of the ranges before it make up the rest.
    ordered = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part, nth = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("able").alias("able"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    drawn = percent * (sizes.agg(F.sum("able")).first()[0] or 0) // 100
    # One row for each task, so it can always be broadcast.
    numbered = ordered.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + nth + 1)
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
