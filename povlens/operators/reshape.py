"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from povlens.functions.scalar import concat_label


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    name_col: str,
    value_col: str,
    values: Sequence[str] | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Wide to long over every non-identifier column (or `values`); NULL cells stay.

    Values are cast to one type first, as a long column has a single type.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in ids]
    cast = df.select(*[F.col(f"`{c}`") for c in ids], *[F.col(f"`{v}`").cast(value_type).alias(v) for v in values])
    return cast.unpivot(list(ids), values, name_col, value_col)


def pivot_mean(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    labels: Sequence[str] | Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to wide, averaging duplicate cells.

    Rows with a NULL index part, a NULL value or an unlisted label are dropped
    first, so an index whose values are all missing produces no row. `labels`
    fixes the output columns (a mapping renames label -> column) and keeps a
    column even when it is empty; with `labels=None` the non-empty labels are
    discovered and sorted. One conditional average per label needs a single
    shuffle, with map-side partial aggregation.
    """
    clean = df.where(F.col(value).isNotNull() & F.col(column).isNotNull())
    for k in index:
        clean = clean.where(F.col(k).isNotNull())
    if labels is None:
        found = [r[0] for r in clean.select(column).distinct().orderBy(column).collect()]
        names = {lab: lab for lab in found}
    elif isinstance(labels, Mapping):
        names = dict(labels)
    else:
        names = {lab: lab for lab in labels}
    clean = clean.where(F.col(column).isin(list(names)))
    aggs = [F.avg(F.when(F.col(column) == F.lit(lab), F.col(value))).alias(out) for lab, out in names.items()]
    return clean.groupBy(*index).agg(*aggs)


def pivot_composite(
    df: DataFrame,
    index: Sequence[str],
    columns: Sequence[str],
    value: str,
    prefix: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivots on several columns at once; labels read `<prefix>_<c1>_<c2>...`."""
    parts: list = [F.lit(prefix)]
    for c in columns:
        parts += [F.lit("_"), F.col(c)]
    labelled = df.withColumn("__label", concat_label(*parts))
    return pivot_mean(labelled, index, "__label", value, labels)
