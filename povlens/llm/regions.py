"""Comparing the members of many overlapping regions, without listing pairs.

Members of a region are compared in blocks by matrix operations inside tasks, and a block yields
no more links than it has members. Most regions are settled before that by
comparing each member with a single other one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from povlens.llm.components import connected_components
from povlens.llm.rows import likely_in, stored
from povlens.llm.shingles import hashed_sets, pieces

# The members of a block, and about how many shingles or bytes of fine sketches they have.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 19
FINE_BYTES = 1 << 22
_COLUMNS = 2048

# Whether sketches may belong to similar sets: (sketch, sketches, size, sizes) -> booleans, row by row.
Bound = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def links_in_blocks(members: DataFrame, load: Column, content: DataFrame, near: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect those members of a region that `near` finds to be connected.

    `members` has region and set_id, `content` has set_id and what `near` needs to give a square
    matrix of booleans; it moves only once its rows know their blocks. Regions are cut into blocks of about BLOCK_ROWS members and a total `load` of 1 each,
    and every two blocks of a region meet in one group.
    """

    def linked(table: pa.Table) -> pa.Table:
        close = near(table)
        label = np.arange(len(close))
        while True:
            lower = np.minimum(label, np.where(close, label, len(close)).min(1, initial=len(close)))
            if (lower == label).all():
                break
            label = lower[lower]
        ids = table["set_id"].to_numpy()
        other = ids != ids[label]
        return pa.table({"a": ids[other], "b": ids[label][other]})

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(load))).cast("int")
    sizes = members.groupBy("region").agg(blocks.alias("blocks")).where("blocks > 0")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = members.join(stored(sizes), "region").withColumn("own", own).withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = stored(dealt.select("region", "set_id", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high")))
    return dealt.join(content, "set_id").groupBy("region", "low", "high").applyInArrow(linked, "a long, b long")


def _sketches(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1 if rows else 0)


def families(regions: DataFrame, sets: DataFrame, bound: Bound, kind: type) -> DataFrame:
    """set_id and region of the sets that `bound` connects; any two within it that share a region end up in one family.

    `regions` has region and set_id, and each region is named by its smallest member. `sets` has
    set_id, n_shingles and sketch, an array of numbers of the numpy type `kind` as bytes.
    """

    @F.arrow_udf("boolean")
    def within(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        return pa.array(bound(_sketches(left, kind), _sketches(right, kind), np.asarray(n_left), np.asarray(n_right)))

    def near(table: pa.Table) -> np.ndarray:
        rows, n = _sketches(table["sketch"], kind), table["n_shingles"].to_numpy()
        return np.stack([bound(row, rows, size, n) for row, size in zip(rows, n, strict=True)])

    sets = sets.select("set_id", "n_shingles", "sketch")
    heads = sets.toDF("head", "n_head", "head_sketch")
    first = regions.groupBy("set_id").agg(F.min("region").alias("head")).where("head <> set_id")
    first = first.join(sets, "set_id").join(heads, "head").where(within("sketch", "head_sketch", "n_shingles", "n_head"))
    links = stored(first.select(F.col("head").alias("a"), F.col("set_id").alias("b")))
    labels = connected_components(links).withColumnRenamed("id", "set_id")
    grouped = regions.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    apart = grouped.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    members = stored(regions.join(stored(apart.select("region")), "region", "left_semi"))
    found = connected_components(links.union(links_in_blocks(members, F.lit(0), sets, near)))
    return found.select(F.col("id").alias("set_id"), F.col("label").alias("region"))


def split_families(close: DataFrame, sets: DataFrame, percent: int, bound: Bound) -> DataFrame:
    """The same families, but those too large for one block are split by finer sketches.

    `sets` has set_id, n_shingles and `fine`, counts of shingles by class as bytes; the number of classes is a
    power of two that grows with the set. Two sets are compared in the classes of the one with fewer.
    """

    def near(table: pa.Table) -> np.ndarray:
        n = table["n_shingles"].to_numpy()
        counts = [np.frombuffer(row, np.uint8) for row in table["fine"].to_pylist()]
        classes = np.array([len(row) for row in counts])
        found = np.eye(len(n), dtype=bool)
        for width in np.unique(classes):
            at = np.flatnonzero(classes >= width)
            at = at[np.argsort(n[at], kind="stable")]
            rows = np.stack([np.minimum(counts[i].reshape(-1, width).sum(0), 255).astype(np.uint8) for i in at])
            sizes = n[at]
            for k in np.flatnonzero(classes[at] == width):
                # Similar sets have similar sizes.
                low = np.searchsorted(100 * sizes, percent * sizes[k])
                high = np.searchsorted(percent * sizes, 100 * sizes[k], side="right")
                own = bound(rows[k], rows[low:high], sizes[k], sizes[low:high])
                found[at[k], at[low:high]] |= own
                found[at[low:high], at[k]] |= own
        return found

    sized = close.join(sets.select("set_id", "n_shingles", F.length("fine").alias("bytes")), "set_id")
    load = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    large = stored(sized.groupBy("region").agg(load.alias("load")).where("load > 1").select("region"))
    links = links_in_blocks(stored(sized.join(large, "region", "left_semi")), F.col("bytes") / FINE_BYTES, sets, near)
    parts = connected_components(links).select(F.col("id").alias("set_id"), F.col("label").alias("region"))
    return close.join(large, "region", "left_anti").select("set_id", "region").union(parts)


def similar_sets(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """id and label of the sets that similar ones of the same region connect.

    `members` has region, set_id and n_shingles, `shingles` has set_id and shingles.

    Two sets are similar if their Jaccard similarity is `percent` or more, by exact comparison.
    """

    def near(table: pa.Table) -> np.ndarray:
        lists = table["shingles"].combine_chunks()
        n = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        _, column, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles of one member alone are in no intersection.
        shared = holders > 1
        row, column = np.repeat(np.arange(len(n)), n)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(n), len(n)), np.float32)
        for first in range(0, int(shared.sum()), _COLUMNS):
            low, high = np.searchsorted(column, [first, first + _COLUMNS])
            held = np.zeros((len(n), _COLUMNS), np.float32)
            held[row[low:high], column[low:high] - first] = 1
            both += held @ held.T
        return (100 + percent) * both.astype(np.int64) >= percent * (n[:, None] + n)

    return connected_components(links_in_blocks(members, F.col("n_shingles") / BLOCK_SHINGLES, shingles, near))


def _whole_sets(texts: DataFrame, words: int) -> DataFrame:
    """set_id and shingles of every text."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in pieces(batch["text"]):
                _, n, set_id, values = hashed_sets(part, words)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_id), lists], ["set_id", "shingles"])

    return texts.select("text").mapInArrow(computed, "set_id long, shingles array<long>")


def similar_texts(texts: DataFrame, profiles: DataFrame, words: int, percent: int, bound: Bound, kind: type) -> DataFrame:
    """set_id and label of all sets of shingles that links of similarity `percent` or more connect to another.

    `texts` has doc_id, text and version, a hash of the text; `profiles` has the same ids with set_id,
    n_shingles, sketch and `keys`. Only sets that share a key and whose sketches
    `bound` accepts are compared. If `profiles` also has `fine`, a longer sketch or NULL, it splits large families.
    """
    held = profiles.select("set_id", F.explode("keys").alias("key"))
    shared = held.groupBy("key").agg(F.min("set_id").alias("region"), F.max("set_id").alias("other")).where("region <> other")
    shared = stored(shared.drop("other"))
    regions = stored(likely_in(held, "key", shared).join(shared, "key").select("region", "set_id").distinct())
    finer = [c for c in profiles.columns if c == "fine"]
    one = F.min(F.struct("doc_id", "version", "n_shingles", "sketch", *finer)).alias("one")
    wanted = profiles.join(regions.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(one)
    sets = stored(wanted.select("set_id", "one.*"))
    close = families(regions, sets, bound, kind)
    if finer:
        close = split_families(close, sets.select("set_id", "n_shingles", F.coalesce("fine", "sketch").alias("fine")), percent, bound)

    members = stored(close.join(sets, "set_id").select("region", "set_id", "n_shingles", F.col("doc_id").alias("of"), "version"))

    # Texts are found again by doc_id and content, which no new scan of the input can change. Each is sought once,
    # so this inner join only filters; a semi-join would be moved before the look at the map.
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (texts["version"] == members["version"])
    found = likely_in(texts, "version", members).join(members.select("of", "version"), same).select("text")
    whole = _whole_sets(found, words).groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    return similar_sets(members, whole, percent).withColumnRenamed("id", "set_id")
