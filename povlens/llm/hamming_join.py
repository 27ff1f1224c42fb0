"""Groups of near-duplicate texts by joining short signatures under the Hamming distance.

A signature has 40 signs of 16 bits, the hashed minima of a text's shingles; two
texts agree in a sign as often as their Jaccard similarity says. Signatures are cut into
8 chunks. If two differ in 15 signs or fewer, some chunk has one error at most, so both hold
the same key: that chunk without one of its signs. Texts that share a key are compared by whole
signatures: each with one other at first, which settles most keys, then all members of the
keys that still join separate groups. Texts within the distance form families, and within
families links are confirmed on the whole sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from povlens.llm.regions import similar_texts
from povlens.llm.rows import stored
from povlens.llm.shingles import hashed_sets, mix, pieces

CHUNKS = 8
WIDTH = 5
SIGNS = CHUNKS * WIDTH
# With one more error than this, every chunk could have two.
MOST_ERRORS = 2 * CHUNKS - 1

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SIGNS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(starts: np.ndarray, n: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One row of signs for each set that isn't empty."""
    at = starts[n > 0]
    minima = [np.minimum.reduceat(values * factor, at) for factor in _FACTORS] if len(at) else [np.zeros(0, np.uint64)] * SIGNS
    return (mix(np.stack(minima, 1)) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signs: np.ndarray) -> np.ndarray:
    """For each signature the keys that another shares if one of its chunks has one error at most."""
    chunks = signs.reshape(-1, CHUNKS, WIDTH)
    keys = [np.ascontiguousarray(np.delete(chunks, left_out, 2)).view(np.uint64)[:, :, 0] for left_out in range(WIDTH)]
    return mix(np.concatenate(keys, 1) ^ _FACTORS).view(np.int64)


def _profiles(texts: DataFrame, words: int) -> DataFrame:
    """doc_id, version, set_id, n_shingles, sketch (the signs) and keys of every text."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in pieces(batch["text"]):
                starts, n, set_id, values = hashed_sets(part, words)
                signs = np.zeros((len(part), SIGNS), np.uint16)
                signs[n > 0] = signatures(starts, n, values)
                keys = chunk_keys(signs)
                held = np.append(0, np.cumsum(np.where(n > 0, keys.shape[1], 0))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(held), pa.array(keys[n > 0].ravel()))
                kept = [batch[c].slice(at, len(part)) for c in ("doc_id", "version")]
                columns = [*kept, pa.array(set_id), pa.array(n), pa.array([row.tobytes() for row in signs]), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "set_id", "n_shingles", "sketch", "keys"])

    return texts.mapInArrow(computed, "doc_id long, version long, set_id long, n_shingles long, sketch binary, keys array<long>")


def near_duplicate_groups(
    documents: DataFrame, words: int = 3, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of `words`-word shingles (A-Z in lower
    case, split at ASCII white space) have a Jaccard similarity of `percent` or more, which the
    whole sets decide. Pairs whose signatures differ in more than MOST_ERRORS signs may be missed: of pairs
    with a similarity of 85 %, fewer than one in 5,000, and hardly any of closer ones.

    component_id is the smallest doc_id that links lead to, and `kept` says whether it is the
    row's own; so rows that repeat that doc_id all stay. In groups without any doc_id both are
    NULL. A text with fewer words is one shingle; NULL and empty texts
    have none, are linked with nothing and stay. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A set's shingles are looked up later by doc_id and a hash of the text, which no new scan can change.
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version"))
    profiles = stored(_profiles(texts, words))

    def within(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        return ((a != b).sum(-1) <= MOST_ERRORS) & (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b))

    labels = similar_texts(texts, profiles, words, percent, within, np.uint16)
    rows = profiles.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
    rows = stored(rows.select("doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label")))
    smallest = stored(rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("smallest")))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    grouped = rows.join(smallest, "label", "left").withColumn("component_id", component)
    return grouped.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
