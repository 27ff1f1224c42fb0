"""Exact duplicates by naming: equal texts get equal integers, without comparing hashes.

Texts are cut into blocks of fixed size. All blocks are sorted, and equal blocks
get the same integer. Then neighbouring names of a text are paired and the pairs are
sorted and named in turn, until one name stands for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from povlens.llm.rows import stored

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """The text with each stretch of ASCII white space turned into one space."""
    return F.regexp_replace(text, r"[ \t-\r]+", " ")


def name_keys(rows: DataFrame) -> DataFrame:
    """Replaces the text column `key` by `name`: a long, equal for equal keys only.

    The rows are sorted over all tasks by key and row, so a key with many copies
    spreads over several tasks. Each task numbers its keys; a table with one row
    for each task then shifts the numbers, one less where a key goes on from the
    task before.
    """
    kept = [c for c in rows.columns if c != "key"]
    ordered = rows.repartitionByRange("key", "row", "pos").sortWithinPartitions("key", "row", "pos")
    fields = ", ".join(f"{name} {kind}" for name, kind in rows.select(*kept).dtypes)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        first = last = None
        names = 0
        for batch in batches:
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            new = np.concatenate([[last is None or keys[0] != last], keys[1:] != keys[:-1]])
            first = keys[0] if first is None else first
            last = keys[-1]
            yield batch[kept].assign(task=task, nth=names + np.cumsum(new), first=None, last=None)
            names += int(new.sum())
        if names:
            edge = {c: [None] for c in kept} | {"task": [task], "nth": [names], "first": [first], "last": [last]}
            yield pd.DataFrame(edge)

    numbered = stored(ordered.mapInPandas(number, f"{fields}, task int, nth long, first string, last string"))
    by_task = Window.orderBy("task")
    follows = F.when(F.col("first") == F.lag("last").over(by_task), 1).otherwise(0)
    shifts = (
        numbered.where(F.col("first").isNotNull())
        .select("task", "nth", follows.alias("follows"))
        .select("task", (F.sum(F.col("nth") - F.col("follows")).over(by_task) - F.col("nth")).alias("shift"))
    )
    # One row for each task, so it can always be broadcast.
    named = numbered.where(F.col("first").isNull()).join(F.broadcast(shifts), "task")
    return named.select(*kept, (F.col("nth") + F.col("shift")).alias("name"))


def exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256 and row.

    Texts are equal if they are identical once white space is normalised; NULL
    counts as empty. Of equal texts the row with the smallest doc_id stays, NULL
    last, and the first of several rows with that doc_id. `row` numbers the input
    rows, or repeats `row_col`. Other columns are left out. The input must give the same
    rows in the same order each time it is read, as tables do.
    """
    row = F.monotonically_increasing_id() if row_col is None else F.col(row_col)
    text = normalised(F.coalesce(F.col(text_col), F.lit("")))
    texts = documents.select(row.alias("row"), F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    blocks = F.when(F.length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    digest = F.unhex(F.sha2("text", 256))
    cut = texts.select("row", "doc_id", digest.alias("digest"), F.size(blocks).alias("n"), F.posexplode(blocks).alias("pos", "key"))
    first = lambda c: F.when(F.col("pos") == 0, F.col(c)).alias(c)
    named = name_keys(cut.select("row", "pos", "n", first("doc_id"), first("digest"), "key"))
    whole, level = [], 0
    while True:
        whole.append(named.where("n = 1").select("row", "doc_id", "digest", F.lit(level).alias("level"), "name"))
        parts = named.where("n > 1")
        if parts.isEmpty():
            break
        side = lambda odd: F.coalesce(F.max(F.when(F.col("pos") % 2 == odd, F.col("name"))), F.lit(0))
        pairs = parts.groupBy("row", (F.col("pos") / 2).cast("int").alias("half"), F.ceil(F.col("n") / 2).cast("int").alias("n")).agg(
            F.max("doc_id").alias("doc_id"), F.max("digest").alias("digest"), F.format_string("%x %x", side(0), side(1)).alias("key")
        )
        named = name_keys(pairs.withColumnRenamed("half", "pos"))
        level += 1
    rows = whole[0]
    for more in whole[1:]:
        rows = rows.unionByName(more)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    # Written out, so that the join below may split a group that holds many of the rows.
    groups = stored(rows.groupBy("level", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size")))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )
