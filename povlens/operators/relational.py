"""Reusable relational building blocks: projections, filters, joins,
aggregations, windows and ordering.

All are thin, declarative DataFrame compositions so that Catalyst keeps
pushing filters and pruning columns through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from povlens.functions.scalar import extract_number
from povlens.session import materialize
from povlens.sources.io import require_columns


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projections


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Removes columns; unlike `DataFrame.drop`, a missing name is an error."""
    require_columns(df, cols, "drop_columns")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames in bulk; names absent from the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def reorder_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Moves `first` to the front; the rest keep their order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*[F.col(f"`{c}`") for c in list(first) + rest])


# -------------------------------------------------------------------- filters


def filter_on_derived(df: DataFrame, name: str, expr: Column, condition: Column) -> DataFrame:
    """Derives a column, then filters on it (SQL cannot filter on a SELECT alias)."""
    return df.withColumn(name, expr).where(condition)


# ---------------------------------------------------------------------- joins


def _key_cond(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in on:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keeps rows whose key occurs in `other`, never multiplying them."""
    if not null_safe:
        return df.join(other.select(*on), list(on), "left_semi")
    o = other.select(*on)
    return df.join(o, _key_cond(df, o, on, True), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.join(other.select(*on), list(on), "left_anti")


def left_join(df: DataFrame, other: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left join; unmatched left rows stay with NULL attributes."""
    if not null_safe:
        return df.join(other, list(on), "left")
    right = other.withColumnsRenamed({k: f"__r_{k}" for k in on})
    cond = None
    for k in on:
        c = df[k].eqNullSafe(right[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*[f"__r_{k}" for k in on])


def lookup_join(df: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]], null_safe: bool = False) -> DataFrame:
    """Left-joins a chain of dimensions, e.g. country then region.

    No broadcast hint: Spark broadcasts a dimension only when its size estimate
    (or, under adaptive execution, its measured size) is below the broadcast
    threshold, and otherwise falls back to a sort-merge join.
    """
    out = df
    for dim, key in dims:
        out = left_join(out, dim, key, null_safe)
    return out


def outer_merge(base: DataFrame, named_frames: Sequence[tuple[str, DataFrame]], on: Sequence[str]) -> DataFrame:
    """N-way full outer join with merged keys, in a single shuffle.

    On a name clash the accumulated left side keeps its name and the right
    side's column gets the suffix `_<name>`. The rows of all tables are put
    under each other and meet in one aggregation by key, where a chain of joins would
    shuffle for every table. As in a join, repeated keys combine with each
    other, and rows with a NULL key match nothing.
    """
    taken, frames = set(base.columns), [(base, {c: c for c in base.columns if c not in on})]
    for name, frame in named_frames:
        names = {c: f"{c}_{name}" if c in taken else c for c in frame.columns if c not in on}
        taken |= set(names.values())
        frames.append((frame, names))

    no_key = F.lit(False)
    for k in on:
        no_key = no_key | F.col(k).isNull()
    tagged = None
    for i, (frame, names) in enumerate(frames):
        own = F.struct(F.lit(i).alias("__table"), *[F.col(f"`{c}`").alias(new) for c, new in names.items()]).alias(f"__{i}")
        alone = F.when(no_key, F.struct(F.lit(i).alias("table"), F.monotonically_increasing_id().alias("row"))).alias("__alone")
        rows = frame.select(*on, alone, own)
        tagged = rows if tagged is None else tagged.unionByName(rows, allowMissingColumns=True)
    out = tagged.groupBy(*on, "__alone").agg(*[F.collect_list(f"__{i}").alias(f"__{i}") for i in range(len(frames))])
    for i in range(len(frames)):
        out = out.withColumn(f"__{i}", F.explode_outer(f"__{i}"))
    return out.select(*on, *[F.col(f"__{i}.`{new}`") for i, (_, names) in enumerate(frames) for new in names.values()])


# --------------------------------------------------------------- aggregations


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One whole row per key: the row with the smallest `order`.

    Written as a `min_by` aggregation rather than a `row_number` window, so
    each map task reduces its rows to one candidate per key before the
    shuffle: a key holding a third of all rows still moves one row per task.
    """
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), order).alias("__first"))
    return first.select(*[F.col(f"`{c}`") if c in keys else F.col(f"__first.`{c}`").alias(c) for c in df.columns])


# -------------------------------------------------------------------- windows


def lag_value(df: DataFrame, col: str, partition_by: Sequence[str], order_by: Sequence[str], name: str | None = None) -> DataFrame:
    """The previous row's value within a group; NULL on the first row. NULLs in `order_by` come first.

    Rows are range-partitioned by group and order, so a large group spreads over several
    tasks. Each range hands the value of its last row to the next range of the group.
    """
    name = name or f"prev_{col}"
    at = F.struct(*order_by)
    # Written once, because the range numbers must be the same for both readers.
    placed = materialize(df.repartitionByRange(*partition_by, *order_by).withColumn("__range", F.spark_partition_id()))
    in_range = Window.partitionBy(*partition_by, "__range").orderBy(*order_by)
    last = placed.groupBy(*partition_by, "__range").agg(F.max_by(F.struct(col), at).alias("__last"))
    handed = F.lag("__last").over(Window.partitionBy(*partition_by).orderBy("__range"))
    edges = last.select(F.struct(*partition_by, "__range").alias("__of"), handed.alias("__handed"))
    lagged = placed.select(
        "*",
        F.struct(*partition_by, "__range").alias("__at"),
        F.lag(F.struct(col)).over(in_range).alias("__previous"),
    )
    joined = lagged.join(edges, F.col("__at") == F.col("__of"))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce("__previous", "__handed")[col].alias(name))


# ------------------------------------------------------------------- ordering


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Global sort with NULLs last in either direction."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    return df.orderBy(*order)


def sort_natural(df: DataFrame, col: str) -> DataFrame:
    """Sorts labels by their embedded number, so `decile2` precedes `decile10`."""
    return df.orderBy(extract_number(F.col(col)).asc_nulls_last(), F.col(col).asc_nulls_last())


def top_k(df: DataFrame, by: Column | str, k: int, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """The k largest rows by `by`; planned as a bounded top-k, not a global sort."""
    order = [_c(by).desc_nulls_last()] + [
        (F.col(t).asc_nulls_last() if isinstance(t, str) else t) for t in tie_break
    ]
    return df.orderBy(*order).limit(k)


def value_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per distinct `value` in each group of `keys`: how many rows hold it
    (`rows`), how many of the group hold a smaller one (`before`), how many hold any
    (`filled`), and the group's size (`total`). NULL comes last in its group; NULL keys
    form groups too.

    Equal values are counted first, so a frequent one is a single row. The counts
    are then range-partitioned by group and value, and each partition's total
    shifts the positions in the next: no task holds a whole group.
    """
    counts = df.groupBy(F.struct(*[F.col(k) for k in keys]).alias("__k"), F.col(value).alias("__v")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    ranges = counts.repartitionByRange("__k", F.col("__v").asc_nulls_last())
    # Written once, because the partition numbers must be the same for both readers.
    placed = materialize(ranges.withColumn("__p", F.spark_partition_id()))
    group = Window.partitionBy("__k")
    earlier = group.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("__k", "__p").agg(
        F.sum("rows").alias("__c"), F.sum(F.when(F.col("__v").isNotNull(), F.col("rows"))).alias("__f")
    )
    blocks = blocks.select(
        "__k",
        "__p",
        F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__start"),
        F.coalesce(F.sum("__f").over(group), F.lit(0)).alias("filled"),
        F.sum("__c").over(group).alias("total"),
    )
    in_block = Window.partitionBy("__k", "__p").orderBy(F.col("__v").asc_nulls_last())
    before = F.col("__start") + F.sum("rows").over(in_block) - F.col("rows")
    return placed.join(blocks, ["__k", "__p"]).select(
        *[F.col(f"__k.`{k}`").alias(k) for k in keys],
        F.col("__v").alias(value),
        "rows",
        before.alias("before"),
        "filled",
        "total",
    )


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Adds `<value>_so_far` for each of `values`: its sum over the group's rows up to this one in `order`.

    Rows are range-partitioned by group and order, and each partition's total is added in the next,
    so no task holds a whole group. Rows with a NULL key are left out.
    """
    ranges = df.repartitionByRange(*keys, *order)
    # Written once, because the partition numbers must be the same for both readers.
    placed = materialize(ranges.withColumn("__p", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*keys, "__p").agg(*[F.sum(v).alias(v) for v in values])
    starts = blocks.select(*keys, "__p", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__{v}") for v in values])
    so_far = Window.partitionBy(*keys, "__p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = [(F.col(f"__{v}") + F.sum(v).over(so_far)).alias(f"{v}_so_far") for v in values]
    return placed.join(starts, [*keys, "__p"]).select(*df.columns, *sums)


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = True,
    rank_name: str = "rank",
    size_name: str = "group_rows",
) -> DataFrame:
    """Adds the competition rank of `value` within each group of `keys` (equal
    values share a rank, the next rank skips) and the group's row count.

    Rows with a NULL `value` are ranked last. Ranks come from `value_positions`,
    one for each distinct value, so a group of any size spreads over tasks.
    """
    df = materialize(df)
    positions = value_positions(df, keys, value)
    above = F.col("filled") - F.col("before") - F.col("rows") if descending else F.col("before")
    ranks = positions.select(
        F.struct(*keys, value).alias("__at"),
        (F.when(F.col(value).isNull(), F.col("filled")).otherwise(above) + 1).cast("int").alias(rank_name),
        F.col("total").alias(size_name),
    )
    return df.withColumn("__at", F.struct(*keys, value)).join(ranks, "__at").drop("__at")
