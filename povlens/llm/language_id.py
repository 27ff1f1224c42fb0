"""Language of a text, by the nearest of several centroids for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SIZE = 4096
CENTROIDS = 3
SAMPLE_ROWS = 3_000
# Each language's documents are ranked in so many parts, up to a rank that Spark can apply before the shuffle.
PARTS = 4
PART_ROWS = 1_000
_CHUNK = 1 << 20
# Bytes of letters a-z and of non-ASCII characters stay, all others become spaces.
_LETTERS = np.array([b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    """`centroids` has a row for each of `langs`; `radius` is how far its own texts lie from it."""

    langs: list[str]
    centroids: np.ndarray
    radius: np.ndarray
    idf: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed three-byte sequences of the whole text: letters in lower case, one space for all between."""
    data = _LETTERS[np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8)]
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    counts = np.zeros(SIZE)
    for at in range(0, len(data) - 2, _CHUNK):
        part = data[at : at + _CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] * 65_599 + part[1:-1]) * 65_599 + part[2:]
        counts += np.bincount((mixed * np.uint32(2_654_435_761)) >> 20, minlength=SIZE)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = counts * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from evenly spaced starts; fewer centroids if clusters run empty."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(20):
        near = (vectors @ centroids.T).argmax(1)
        means = np.stack([vectors[near == i].sum(0) for i in np.unique(near)])
        centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    return centroids


def train_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Fits centroids to at most `rows` of the rows (doc_id, text, lang), picked by hash; None without any.

    Languages take turns, so one with few documents in a large table is learnt too. Rows with a NULL text or language teach nothing.
    """
    usable = labelled.dropna(subset=["text", "lang"])
    order = F.xxhash64("doc_id")
    turn = F.dense_rank().over(Window.partitionBy("lang", F.pmod(order, F.lit(PARTS))).orderBy(order, "doc_id"))
    ranked = usable.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= PART_ROWS).distinct()
    picked = ranked.orderBy("turn", order, "doc_id", "lang").limit(rows).select("doc_id", "lang")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(text).astype("<f4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "counts": counts})

    # Of repeated ids one text is enough, and only so many counts reach the driver.
    few = usable.join(F.broadcast(picked), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    sample = few.mapInPandas(counted, "doc_id long, lang string, counts binary").toPandas().sort_values(["doc_id", "lang"])[:rows]
    if not len(sample):
        return None
    counts = np.stack([np.frombuffer(x, "<f4") for x in sample["counts"]])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    vectors = _weighted(counts, idf)
    langs, found, radius = [], [], []
    for lang in sorted(sample["lang"].unique()):
        own = vectors[(sample["lang"] == lang).to_numpy()]
        middles = _cluster(own, centroids)
        distance = 1 - own @ middles.T
        for i, middle in enumerate(middles):
            langs.append(lang)
            found.append(middle)
            radius.append(distance[distance.argmin(1) == i, i].max(initial=0.0))
    return LanguageModel(langs, np.stack(found).astype("f4"), np.array(radius), idf.astype("f4"))


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang_pred, score and accepted for a text column.

    `lang_pred` is the language of the centroid nearest by cosine and `score` that
    cosine. `accepted` is false if the text lies more than half as far again from the
    centroid as any text it was made of: such a text is probably in none of the
    languages. A NULL text, one without letters, and every text without a model are
    `und` with score 0.
    """
    kind = "lang_pred string, score double, accepted boolean"

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(UNDETERMINED, 0.0, False)] * len(batch)
            known = np.flatnonzero(batch.notna().to_numpy()) if model else []
            for at in range(0, len(known), 256):
                rows = known[at : at + 256]
                cosine = _weighted(np.stack([ngram_counts(batch.iloc[i]) for i in rows]), model.idf) @ model.centroids.T
                for i, best, values in zip(rows, cosine.argmax(1), cosine, strict=True):
                    score = float(np.clip(values[best], 0, 1))
                    done[i] = model.langs[best], score, bool(1 - score <= 1.5 * model.radius[best] + 0.05)
            yield pd.DataFrame(done, columns=["lang_pred", "score", "accepted"])

    nearest.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(nearest, kind)(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learns from two thirds of the labelled rows and predicts every row of (doc_id, text, lang).

    One row per input row: doc_id, held_out, lang_pred, score and accepted. Held out are
    the rows whose crc32(doc_id) leaves 1 when divided by 3; a NULL doc_id is not. Only
    the text enters a prediction. Other columns are left out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_languages(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", "found.*")
