"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Everything is computed in whole numbers, so the codes don't depend on how rows are
dealt over tasks. The dot products still run as matrix products of doubles: numbers are
broken into limbs so short that no product or sum of them needs rounding, and
the limbs' products are put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import stored

SCALE = 256
# Components are held within this bound, so that a vector's squared distances fit in 64 bits.
LARGEST = 1 << 26
# Signed limbs: products stay under 2**38, so sums of up to 2**15 of them are exact doubles.
LIMB_BITS = 20


def limbs(values: np.ndarray) -> Iterator[np.ndarray]:
    """The numbers' signed digits to the base 2**LIMB_BITS as doubles, lowest first."""
    half = 1 << (LIMB_BITS - 1)
    while values.any():
        low = ((values + half) & (2 * half - 1)) - half
        yield low.astype(np.float64)
        values = (values - low) >> LIMB_BITS


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of two integer matrices, as 64-bit integers."""
    total = np.zeros((len(left), len(right)), np.int64)
    digits = [limb.T for limb in limbs(right)]
    for i, a in enumerate(limbs(left)):
        for j, b in enumerate(digits):
            total += (a @ b).astype(np.int64) << (LIMB_BITS * (i + j))
    return total


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the index of its nearest entry, the first of several, and the squared distance."""
    distances = (entries**2).sum(1) - 2 * exact_products(rows, entries)
    best = distances.argmin(1)
    return best, distances[np.arange(len(rows)), best] + (rows**2).sum(1)


def _whole_numbers(vectors: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Positions of the usable vectors in an array, and their components in whole steps of 1 / SCALE."""
    at = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)))
    values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    finite = np.isfinite(values).all(1)
    return pa.array(at[finite]), np.floor(np.clip(SCALE * values[finite], -LARGEST, LARGEST)).astype(np.int64)


def _better_books(vectors: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """Codebooks (part, entry, position) with each entry moved to the mean of the parts nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            rows = _whole_numbers(batch["vector"], length)[1].reshape(-1, len(books), books.shape[2])
            for part, book in enumerate(books):
                best, _ = nearest_entries(rows[:, part], book)
                count[part] += np.bincount(best, minlength=len(book))
                np.add.at(total[part], best, rows[:, part])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], list(total[part, entry])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", "total"])

    # A task sends at most one row for each entry, and so does the whole table to the driver.
    found = vectors.mapInArrow(sums, "part long, entry long, n long, total array<long>")
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(books.shape[2])]
    books = books.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        books[row["part"], row["entry"]] = [row[f"t{i}"] // row["n"] for i in range(books.shape[2])]
    return books


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per usable vector: vec_id, code, error, label_error and codebooks_sha256.

    Components count in whole steps of 1/256. A vector is cut into `parts` parts of equal
    length, and each position has a codebook of up to 256 `entries`: at first those parts
    of the vectors with the smallest ids (equal ids: the smaller vector; NULL last), then in
    each of `rounds` rounds the mean, rounded down, of the parts nearest to an entry. `code` has two hex
    digits for each part, `error` is the squared distance between vector and entries,
    `label_error` its sum over all vectors with the same label (NULL is a label too),
    and `codebooks_sha256` identifies the codebooks.

    Vectors that are NULL or hold NULL, NaN or infinite components are dropped, as are those
    whose length isn't that of the usable vector with the smallest id. Repeated rows are coded each for
    itself, other columns are left out, and an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    order = (F.col("vec_id").asc_nulls_last(), "vector")
    first = usable.orderBy(*order).select(F.size("vector").alias("length")).first()
    length = first["length"] if first else parts
    seeds = usable.where(F.size("vector") == length).orderBy(*order).limit(entries).select("vector").toArrow()["vector"]
    books = _whole_numbers(seeds.combine_chunks(), length)[1].reshape(-1, parts, length // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _better_books(rows.select("vector"), books, length)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, whole = _whole_numbers(batch["vector"], length)
            if len(at):
                found = [nearest_entries(whole[:, i * book.shape[1] :][:, : book.shape[1]], book) for i, book in enumerate(books)]
                codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                columns = [batch["vec_id"].take(at), batch["label"].take(at), pa.array(map(bytes, codes)), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    coded = stored(rows.mapInArrow(code, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, code binary, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
