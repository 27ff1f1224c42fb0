"""The indicator revision feed: latest value per cell, applying revisions to
the long table, lateness and redelivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from povlens.catalog import INDICATOR_REVISIONS_SCHEMA
from povlens.operators.relational import semi_join
from povlens.plans.indicator_analytics import restrict_to_pairs, wide_cell_means
from povlens.plans.indicators import INDICATORS_LONG_SQL
from povlens.sources.io import ORDER_FILE, ORDER_ROW

REV_KEY = ("country_code", "indicator_code", "year")
LATEST_COLUMNS = ("country_code", "indicator_code", "year", "value", "published_at", "revision_id", "revisions")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Per (country, indicator, year): the revision with the latest publication
    time (ties to the larger id) and the number of distinct revisions.

    Redelivered copies share their revision id and content, so they neither
    change the winner nor the distinct count. Arrival order plays no part.
    """
    rank = F.struct("published_at", "revision_id")
    out = revisions.groupBy(*REV_KEY).agg(
        F.max_by(F.struct("value", "published_at", "revision_id"), rank).alias("w"),
        F.count_distinct("revision_id").alias("revisions"),
    )
    return out.select(*REV_KEY, "w.value", "w.published_at", "w.revision_id", "revisions")


def apply_revisions(long: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replaces the value of every long row whose cell has a latest revision.

    Returns (revised long table, revisions that matched no long row). The row
    count is unchanged; a withdrawn revision sets the value to NULL. Applying
    the same feed twice gives the same table.
    """
    rev = latest.select(
        "country_code",
        "indicator_code",
        F.col("year").alias("Year"),
        F.col("value").alias("__new"),
        F.lit(True).alias("__hit"),
    )
    joined = long.join(rev, ["country_code", "indicator_code", "Year"], "left")
    revised = joined.select(
        "country_name",
        "country_code",
        "indicator_name",
        "indicator_code",
        "Year",
        F.when(F.col("__hit"), F.col("__new")).otherwise(F.col("Value")).alias("Value"),
    )
    keys = long.select("country_code", "indicator_code", F.col("Year").alias("year")).distinct()
    unmatched = latest.join(keys, list(REV_KEY), "left_anti")
    return revised, unmatched


def late_revision_report(ordered: DataFrame, block_rows: int = 1 << 20) -> DataFrame:
    """Revisions whose first delivery arrived after a later-published row.

    Lateness is the greatest publication time among all earlier rows of the
    feed minus the row's own. The running maximum is computed without a
    single-task window over the whole feed: rows are cut into blocks of
    `block_rows` consecutive rows per file; each block's maximum is reduced to
    a small table, a prefix maximum over blocks gives each block's starting
    maximum, and only the within-block running maximum needs a window, whose
    partitions are bounded by `block_rows`.
    """
    rows = ordered.select(
        "revision_id",
        "published_at",
        F.col(ORDER_FILE).alias("f"),
        F.col(ORDER_ROW).alias("r"),
        F.floor(F.col(ORDER_ROW) / F.lit(block_rows)).alias("b"),
    )
    blocks = rows.groupBy("f", "b").agg(F.max("published_at").alias("block_max"))
    before = Window.orderBy("f", "b").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("f", "b", F.max("block_max").over(before).alias("start_max"))
    in_block = Window.partitionBy("f", "b").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.join(starts, ["f", "b"], "inner").withColumn(
        "prev_max", F.greatest(F.col("start_max"), F.max("published_at").over(in_block))
    )
    lateness = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("prev_max"))
    firsts = scanned.groupBy("revision_id").agg(
        F.min_by(F.struct("published_at", lateness.alias("late_us")), F.struct("f", "r")).alias("first")
    )
    return firsts.where(F.col("first.late_us") > 0).select(
        "revision_id",
        F.col("first.published_at").alias("published_at"),
        F.floor(F.col("first.late_us") / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )


def revision_redeliveries(revisions: DataFrame) -> DataFrame:
    """Revision ids delivered more than once, and whether all copies are identical."""
    cols = [f.name for f in INDICATOR_REVISIONS_SCHEMA.fields if f.name in revisions.columns]
    # All copies are identical exactly when the smallest and largest whole row
    # agree (NULL-safe); unlike a distinct count this pre-aggregates per task.
    row = F.struct(*cols)
    out = revisions.groupBy("revision_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    return out.where(F.col("deliveries") > 1).select(
        "revision_id", "deliveries", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def revision_value_changes(latest: DataFrame, series: DataFrame) -> DataFrame:
    """Each latest revision next to the export's mean value for that cell."""
    rows = restrict_to_pairs(series, latest)
    cells = wide_cell_means(rows).withColumnRenamed("value", "old_value")
    pairs = rows.select("country_code", "indicator_code").distinct()
    matched = semi_join(latest, pairs, ["country_code", "indicator_code"])
    joined = matched.join(cells, list(REV_KEY), "left")
    change = F.col("value") - F.col("old_value")
    return joined.select(
        *REV_KEY,
        "old_value",
        F.col("value").alias("new_value"),
        change.alias("change"),
        F.when(F.col("old_value") != 0, change / F.abs(F.col("old_value"))).alias("relative_change"),
    )


def indicator_value_history(revisions: DataFrame, series: DataFrame) -> DataFrame:
    """Which value each revised cell held, and from when until when.

    The export's own value comes first and has no start; the value that holds now has no
    end. Of revisions published at the same moment only the one with the largest id counts.
    """
    counted = revisions.groupBy(*REV_KEY, F.col("published_at").alias("valid_from")).agg(
        F.max_by(F.struct("value", "revision_id"), "revision_id").alias("w")
    )
    counted = counted.select(*REV_KEY, "w.value", "w.revision_id", "valid_from")
    nothing = {"revision_id": F.lit(None).cast("long"), "valid_from": F.lit(None).cast(counted.schema["valid_from"].dataType)}
    original = revision_value_changes(latest_revisions(revisions), series).select(*REV_KEY, F.col("old_value").alias("value"))
    periods = counted.unionByName(original.withColumns(nothing))
    # A cell has few revisions, so its periods fit in one task.
    following = F.lead("valid_from").over(Window.partitionBy(*REV_KEY).orderBy(F.col("valid_from").asc_nulls_first()))
    return periods.withColumn("valid_to", following)


# Reference SQL (DuckDB dialect) over the raw exports registered as views under
# their table names; the tests compare the plans above with it.

LATEST_REVISIONS_SQL = """
SELECT country_code, indicator_code, year,
       arg_max(struct_pack(v := value), (published_at, revision_id)).v AS value,
       max(published_at) AS published_at,
       arg_max(revision_id, (published_at, revision_id)) AS revision_id,
       count(DISTINCT revision_id) AS revisions
FROM indicator_revisions GROUP BY 1, 2, 3
"""

APPLY_INDICATOR_REVISIONS_SQL = f"""
WITH l AS ({INDICATORS_LONG_SQL}), r AS ({LATEST_REVISIONS_SQL})
SELECT l.country_name, l.country_code, l.indicator_name, l.indicator_code, l."Year",
       CASE WHEN r.country_code IS NOT NULL THEN r.value ELSE l."Value" END AS "Value"
FROM l LEFT JOIN r ON r.country_code = l.country_code AND r.indicator_code = l.indicator_code
  AND r.year = l."Year"
"""

LATE_REVISION_REPORT_SQL = """
WITH o AS (SELECT revision_id, published_at, row_number() OVER () AS rn FROM indicator_revisions),
m AS (SELECT *, max(published_at) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM o),
f AS (SELECT revision_id, arg_min(published_at, rn) AS published_at,
             arg_min(epoch_us(prev_max) - epoch_us(published_at), rn) AS late_us
      FROM m GROUP BY revision_id)
SELECT revision_id, published_at, CAST(floor(late_us / 1000000) AS BIGINT) AS lateness_seconds
FROM f WHERE late_us > 0
"""

REVISION_REDELIVERIES_SQL = """
SELECT revision_id, count(*) AS deliveries,
       count(DISTINCT row(revision_id, country_code, indicator_code, year, value, published_at, release, note)) = 1
         AS identical
FROM indicator_revisions GROUP BY revision_id HAVING count(*) > 1
"""

REVISION_VALUE_CHANGES_SQL = f"""
WITH r AS ({LATEST_REVISIONS_SQL}),
cells AS (
  SELECT country_code, indicator_code, CAST(substr(ycol, 2, 4) AS INTEGER) AS year, avg(v) AS old_value
  FROM indicator_series UNPIVOT (v FOR ycol IN (COLUMNS('^y[0-9]{{4}}$')))
  GROUP BY 1, 2, 3
)
SELECT r.country_code, r.indicator_code, r.year, c.old_value, r.value AS new_value,
       r.value - c.old_value AS change,
       CASE WHEN c.old_value <> 0 THEN (r.value - c.old_value) / abs(c.old_value) END AS relative_change
FROM r LEFT JOIN cells c ON c.country_code = r.country_code AND c.indicator_code = r.indicator_code
  AND c.year = r.year
WHERE (r.country_code, r.indicator_code) IN (SELECT (country_code, indicator_code) FROM indicator_series)
"""

INDICATOR_VALUE_HISTORY_SQL = f"""
WITH counted AS (
  SELECT country_code, indicator_code, year, arg_max(struct_pack(v := value), revision_id).v AS value,
         max(revision_id) AS revision_id, published_at AS valid_from
  FROM indicator_revisions GROUP BY country_code, indicator_code, year, published_at
),
periods AS (
  SELECT * FROM counted
  UNION ALL
  SELECT country_code, indicator_code, year, old_value, NULL, NULL FROM ({REVISION_VALUE_CHANGES_SQL})
)
SELECT *, lead(valid_from) OVER (PARTITION BY country_code, indicator_code, year ORDER BY valid_from NULLS FIRST) AS valid_to
FROM periods
"""

REVISIONS_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT revision_id, country_code, value IS NULL AS withdrawn,
                  CAST(date_trunc('day', published_at) AS TIMESTAMP) AS window_start
           FROM indicator_revisions)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(DISTINCT revision_id) AS revisions,
       count(DISTINCT country_code) AS economies,
       count(DISTINCT revision_id) FILTER (WHERE withdrawn) AS withdrawn
FROM d GROUP BY window_start
"""

UNMATCHED_INDICATOR_REVISIONS_SQL = f"""
WITH r AS ({LATEST_REVISIONS_SQL}), l AS ({INDICATORS_LONG_SQL})
SELECT * FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.country_code = r.country_code
                  AND l.indicator_code = r.indicator_code AND l."Year" = r.year)
"""
