"""Column profiles and table shapes.

The profile is computed in one distributed aggregation: the table is turned
into (column, numeric value, text value) rows and grouped by column, so its
cost grows with rows, not with a per-column loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from povlens.operators.relational import value_positions

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def summarize(df: DataFrame, exact: bool = True, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """One row per column: type, min, max, distinct count, mean, sample standard
    deviation, quartiles, row count and NULL percentage.

    `exact=True` uses exact distinct counts and linearly interpolated exact
    quantiles (see `exact_percentiles`: no column is held in one task).
    `exact=False` swaps them for sketches: `approx_count_distinct`
    (relative error `rsd`) and `percentile_approx`, whose answer is a value of
    the column with rank error at most n / `accuracy`. Means, deviations,
    counts and NULL shares are exact either way. Text columns get NULL moments.
    Fractional minima and maxima are shown with six decimals, without exponent.
    """
    spark = df.sparkSession
    if exact:
        from povlens.session import materialize

        # Two passes follow; read the input plan once.
        df = materialize(df)
    fields = df.schema.fields
    numeric = {f.name: isinstance(f.dataType, T.NumericType) for f in fields}
    entries = [
        F.struct(
            F.lit(i).alias("idx"),
            (F.col(f"`{f.name}`").cast("double") if numeric[f.name] else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if numeric[f.name] else F.col(f"`{f.name}`").cast("string")).alias("txt"),
        )
        for i, f in enumerate(fields)
    ]
    long = df.select(F.inline(F.array(*entries)))
    key = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    probs = [0.25, 0.5, 0.75]
    unique = F.count_distinct(key) if exact else F.approx_count_distinct(key, rsd)
    stats = long.groupBy("idx").agg(
        F.min("num").alias("min_num"),
        F.max("num").alias("max_num"),
        F.min("txt").alias("min_txt"),
        F.max("txt").alias("max_txt"),
        unique.alias("approx_unique"),
        F.avg("num").alias("avg"),
        F.stddev_samp("num").alias("std"),
        F.count(F.lit(1)).alias("count"),
        F.count(key).alias("filled"),
        *([] if exact else [F.percentile_approx("num", probs, accuracy).alias("quart")]),
    )
    if exact:
        quartiles = exact_percentiles(long, ["idx"], "num", probs).select("idx", F.array("q0", "q1", "q2").alias("quart"))
        stats = stats.join(quartiles, "idx", "left")
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), isinstance(f.dataType, _INTEGRAL)) for i, f in enumerate(fields)],
        "idx int, column_name string, column_type string, integral boolean",
    )

    def as_text(num_col: str, txt_col: str):
        return (
            F.when(F.col("integral"), F.col(num_col).cast("long").cast("string"))
            .when(
                F.col(num_col).isNotNull(),
                F.coalesce(F.col(num_col).try_cast("decimal(38,6)").cast("string"), F.col(num_col).cast("string")),
            )
            .otherwise(F.col(txt_col))
        )

    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return (
        meta.join(stats, "idx", "left")
        .select(
            "idx",
            "column_name",
            "column_type",
            as_text("min_num", "min_txt").alias("min"),
            as_text("max_num", "max_txt").alias("max"),
            F.coalesce(F.col("approx_unique"), F.lit(0)).cast("long").alias("approx_unique"),
            F.col("avg").cast("double").alias("avg"),
            F.col("std").cast("double").alias("std"),
            F.col("quart")[0].cast("double").alias("q25"),
            F.col("quart")[1].cast("double").alias("q50"),
            F.col("quart")[2].cast("double").alias("q75"),
            count.alias("count"),
            F.when(count > 0, F.round(F.lit(100.0) * (count - F.col("filled")) / count, 2))
            .cast("double")
            .alias("null_percentage"),
        )
        .orderBy("idx")
        .drop("idx")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, probs: list[float], count_name: str | None = None
) -> DataFrame:
    """Exact, linearly interpolated quantiles of `value` per group of `keys`.

    Output: the key columns, then `q0`, `q1`, ... in the order of `probs`, and with
    `count_name` the number of values. Groups with no non-NULL value are absent;
    NULL key parts form groups of their own. Values are found by their position
    (see `value_positions`), so no task holds a whole group.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__v"))
    first, end = F.col("before"), F.col("before") + F.col("rows")
    found = [F.max("filled").alias("__n")]
    quantiles = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("filled") - 1)
        for name, rank in ((f"__lo{i}", F.floor(at)), (f"__hi{i}", F.ceil(at))):
            found.append(F.max(F.when((first <= rank) & (rank < end), F.col("__v"))).alias(name))
        at = F.lit(float(p)) * (F.col("__n") - 1)
        low, high = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        between = (F.floor(at) + 1 - at) * low + (at - F.floor(at)) * high
        quantiles.append(F.when(low == high, low).otherwise(between).alias(f"q{i}"))
    if count_name:
        quantiles.append(F.col("__n").alias(count_name))
    return value_positions(rows, keys, "__v").groupBy(*keys).agg(*found).select(*keys, *quantiles)
