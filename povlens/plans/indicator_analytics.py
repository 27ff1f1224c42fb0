"""Questions answered from the long and wide indicator exports: changes,
latest values, gap filling, coverage and export quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from povlens.catalog import POPULATION_BANDS
from povlens.operators.profile import exact_percentiles
from povlens.operators.relational import anti_join, semi_join
from povlens.plans.indicators import INDICATORS_IN_SCOPE_SQL, INDICATORS_LONG_SQL, in_scope_wide, unpivot_years
from povlens.plans.surveys import COUNTRY_DIMENSION_SQL, truncated_year
from povlens.sources.validation import year_columns

def wide_cell_means(wide: DataFrame) -> DataFrame:
    """Per (country, indicator, year) the mean of the non-NULL cells, from wide rows.

    Grouping wide rows by (country, indicator) shuffles one row per export row
    rather than one per cell, and leaves the result partitioned by (country,
    indicator), so a window over a series needs no further shuffle.
    """
    years = year_columns(wide)
    means = wide.groupBy("country_code", "indicator_code").agg(*[F.avg(y).alias(y) for y in years])
    cells = F.array(*[F.struct(F.lit(int(y[1:])).alias("year"), F.col(y).alias("value")) for y in years])
    return means.select("country_code", "indicator_code", F.inline(cells)).where(F.col("value").isNotNull())


def indicator_changes(in_scope_wide: DataFrame) -> DataFrame:
    """Change of every catalog indicator since the economy's previous reported year.

    Takes the in-scope export rows in wide form (see `in_scope_wide`)."""
    cells = wide_cell_means(in_scope_wide)
    w = Window.partitionBy("country_code", "indicator_code").orderBy("year")
    lagged = cells.withColumns({"prev_year": F.lag("year").over(w), "prev_value": F.lag("value").over(w)})
    return lagged.where(F.col("prev_year").isNotNull()).select(
        "country_code",
        "indicator_code",
        "year",
        "value",
        "prev_year",
        "prev_value",
        (F.col("value") - F.col("prev_value")).alias("change"),
    )


def latest_indicator_values(catalog_wide: DataFrame) -> DataFrame:
    """Most recent reported value of each indicator per economy (aggregates included).

    Takes the catalog export rows in wide form (see `catalog_rows`)."""
    cells = wide_cell_means(catalog_wide)
    return cells.groupBy("country_code", "indicator_code").agg(
        F.max("year").alias("latest_year"),
        F.max_by("value", "year").alias("latest_value"),
        F.count(F.lit(1)).alias("observed_years"),
    )


def interpolate_missing_years(in_scope_wide: DataFrame) -> DataFrame:
    """Each series from its first to its last reported year, gaps filled by
    straight-line interpolation between the neighbouring reported years.

    Takes the in-scope export rows in wide form (see `in_scope_wide`)."""
    cells = wide_cell_means(in_scope_wide)
    w = Window.partitionBy("country_code", "indicator_code").orderBy("year")
    spans = cells.withColumns({"next_year": F.lead("year").over(w), "next_value": F.lead("value").over(w)})
    last = F.coalesce(F.col("next_year") - 1, F.col("year"))
    expanded = spans.select(
        "country_code",
        "indicator_code",
        F.col("year").alias("a"),
        F.col("value").alias("va"),
        "next_year",
        "next_value",
        F.explode(F.sequence(F.col("year"), last)).alias("year"),
    )
    frac = (F.col("year") - F.col("a")).cast("double") / (F.col("next_year") - F.col("a")).cast("double")
    value = F.when(F.col("year") == F.col("a"), F.col("va")).otherwise(
        F.col("va") + (F.col("next_value") - F.col("va")) * frac
    )
    return expanded.select(
        "country_code",
        "indicator_code",
        "year",
        value.alias("value"),
        (F.col("year") != F.col("a")).alias("interpolated"),
    )


def export_cells(series: DataFrame) -> DataFrame:
    """Every non-NULL year cell of the export, all codes: (country, code, year, value)."""
    ids = ("country_name", "country_code", "indicator_name", "indicator_code")
    long = unpivot_years(series.select(*ids, *year_columns(series)))
    return long.where(F.col("Value").isNotNull()).select(
        "country_code", "indicator_code", F.col("Year").alias("year"), F.col("Value").alias("value")
    )


def indicator_coverage(series: DataFrame, meta: DataFrame) -> DataFrame:
    """Economies and filled cells per indicator and year, with the indicator's topic.

    The metadata table has a fixed size (one row per described code), so it
    is broadcast explicitly.
    """
    filled = filled_pairs(series).drop("country_code")
    counts = filled.groupBy("indicator_code", "year").agg(
        F.count(F.lit(1)).alias("economies"), F.sum("n").alias("cells")
    )
    topics = F.broadcast(meta.select(F.col("series_code").alias("indicator_code"), "topic"))
    return counts.join(topics, "indicator_code", "left").select("indicator_code", "year", "economies", "cells", "topic")


def filled_pairs(series: DataFrame) -> DataFrame:
    """(indicator, economy, year, n): non-NULL cells of each indicator and
    economy per year, n > 0. Built per export row pair (one shuffled row per
    export row), not per cell."""
    years = year_columns(series)
    per_pair = series.groupBy("indicator_code", "country_code").agg(*[F.count(y).alias(y) for y in years])
    cells = F.array(*[F.struct(F.lit(int(y[1:])).alias("year"), F.col(y).alias("n")) for y in years])
    return per_pair.select("indicator_code", "country_code", F.inline(cells)).where(F.col("n") > 0)


def approx_economies_per_indicator(series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based count of reporting economies per indicator and year, fed
    with one row per (indicator, economy, year) rather than one per cell."""
    return filled_pairs(series).groupBy("indicator_code", "year").agg(
        F.approx_count_distinct("country_code", rsd).alias("approx_economies")
    )


def indicator_duplicate_cells(series: DataFrame) -> DataFrame:
    """Cells given more than once, with how many distinct values they carry.

    A cell can repeat only where its (economy, indicator) export row repeats,
    so only rows of repeated keys are unpivoted and shuffled per cell.
    """
    keys = ["country_code", "indicator_code"]
    repeated = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(*keys)
    out = export_cells(semi_join(series, repeated, keys)).groupBy("country_code", "indicator_code", "year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return out.where(F.col("cells") >= 2)


def _non_null_cells(series: DataFrame):
    years = year_columns(series)
    return sum((F.col(y).isNotNull().cast("long") for y in years), F.lit(0).cast("long"))


def economies_without_survey(series: DataFrame, poverty: DataFrame) -> DataFrame:
    """Export economies with no survey row (aggregates and unsurveyed countries)."""
    rows = anti_join(series, poverty.select("country_code").distinct(), ["country_code"])
    return rows.groupBy("country_code").agg(
        F.min("country_name").alias("country_name"),
        F.count(F.lit(1)).alias("series_rows"),
        F.sum(_non_null_cells(series)).alias("non_null_cells"),
    )


def surveys_without_indicators(poverty: DataFrame, series: DataFrame) -> DataFrame:
    """Surveyed economies with no row in the indicator export."""
    rows = anti_join(poverty, series.select("country_code").distinct(), ["country_code"])
    return rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("survey_rows"),
        F.min(truncated_year()).alias("first_year"),
        F.max(truncated_year()).alias("last_year"),
    )


def unknown_indicator_codes(series: DataFrame, revisions: DataFrame, meta: DataFrame) -> DataFrame:
    """Codes used by the export or the revision feed that the metadata lacks."""
    s = series.groupBy(F.col("indicator_code").alias("code")).agg(F.count(F.lit(1)).alias("series_rows"))
    r = revisions.groupBy(F.col("indicator_code").alias("code")).agg(F.count(F.lit(1)).alias("revision_rows"))
    used = s.join(r, "code", "full")
    described = F.broadcast(meta.select(F.col("series_code").alias("code")))
    return anti_join(used, described, ["code"]).select(
        "code",
        F.coalesce("series_rows", F.lit(0)).cast("long").alias("series_rows"),
        F.coalesce("revision_rows", F.lit(0)).cast("long").alias("revision_rows"),
    )


def indicator_topic_summary(meta: DataFrame, series: DataFrame) -> DataFrame:
    """Per metadata topic: described codes, codes present in the export and their filled cells."""
    per_code = series.groupBy("indicator_code").agg(F.sum(_non_null_cells(series)).alias("filled"))
    m = meta.select(F.col("series_code").alias("indicator_code"), "topic")
    joined = m.join(per_code, "indicator_code", "left")
    return joined.groupBy("topic").agg(
        F.count("indicator_code").alias("described"),
        F.count("filled").alias("present"),
        F.coalesce(F.sum("filled"), F.lit(0)).cast("long").alias("filled_cells"),
    )


def restrict_to_pairs(series: DataFrame, keys: DataFrame) -> DataFrame:
    """Export rows whose (country_code, indicator_code) occurs in `keys`."""
    return semi_join(series, keys.select("country_code", "indicator_code").distinct(), ["country_code", "indicator_code"])


def regional_aggregates(series: DataFrame, meta: DataFrame, poverty: DataFrame, countries: DataFrame) -> DataFrame:
    """Value of every indicator per region and year, combined as the metadata says.

    Values of economies are added, averaged by population, or their exact median is taken.
    Economies without a region and codes without one of these methods are left out, and weights
    need all six population bands, with gaps between years filled. The metadata table
    has a fixed size and is broadcast.
    """
    described = meta.select(F.col("series_code").alias("indicator_code"), "aggregation_method")
    regions = countries.select("country_code", "region_code")

    def values(*methods: str) -> DataFrame:
        codes = F.broadcast(described.where(F.col("aggregation_method").isin(*methods)))
        rows = series.join(codes.select("indicator_code"), "indicator_code", "left_semi")
        return wide_cell_means(rows).join(codes, "indicator_code").join(regions, "country_code")

    keys = ["region_code", "indicator_code", "year"]
    bands = in_scope_wide(series, poverty).where(F.col("indicator_code").isin(*POPULATION_BANDS))
    people = interpolate_missing_years(bands).groupBy("country_code", "year").agg(F.sum("value").alias("people"), F.count("*").alias("bands"))
    people = people.where(F.col("bands") == len(POPULATION_BANDS)).drop("bands")
    added = F.col("aggregation_method") == "Sum"
    weighed = values("Sum", "Weighted average").join(people, ["country_code", "year"], "left")
    sums = weighed.where(added | F.col("people").isNotNull()).groupBy(*keys, "aggregation_method").agg(
        F.count("*").alias("economies"),
        F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("people")).alias("weighted"),
        F.sum("people").alias("people"),
    )
    mean = F.when(F.col("people") != 0, F.col("weighted") / F.col("people"))
    combined = sums.select(*keys, "aggregation_method", "economies", F.when(added, F.col("total")).otherwise(mean).alias("value"))
    medians = exact_percentiles(values("Median"), keys, "value", [0.5], count_name="economies")
    return combined.unionByName(medians.withColumnRenamed("q0", "value").withColumn("aggregation_method", F.lit("Median")))


# Reference SQL (DuckDB dialect) over the raw exports registered as views under
# their table names; the tests compare the plans above with it.

_CELLS_ALL = """
SELECT country_code, indicator_code, CAST(substr(ycol, 2, 4) AS INTEGER) AS year, v AS value
FROM indicator_series UNPIVOT (v FOR ycol IN (COLUMNS('^y[0-9]{4}$')))
"""

_CELL_MEANS_IN_SCOPE = f"""
SELECT country_code, indicator_code, "Year" AS year, avg("Value") AS value
FROM ({INDICATORS_IN_SCOPE_SQL}) WHERE "Value" IS NOT NULL GROUP BY 1, 2, 3
"""

INDICATOR_CHANGES_SQL = f"""
WITH c AS ({_CELL_MEANS_IN_SCOPE}),
l AS (SELECT *, lag(year) OVER w AS prev_year, lag(value) OVER w AS prev_value
      FROM c WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year))
SELECT country_code, indicator_code, year, value, prev_year, prev_value, value - prev_value AS change
FROM l WHERE prev_year IS NOT NULL
"""

LATEST_INDICATOR_VALUES_SQL = f"""
WITH c AS (SELECT country_code, indicator_code, "Year" AS year, avg("Value") AS value
           FROM ({INDICATORS_LONG_SQL}) WHERE "Value" IS NOT NULL GROUP BY 1, 2, 3)
SELECT country_code, indicator_code, max(year) AS latest_year, arg_max(value, year) AS latest_value,
       count(*) AS observed_years
FROM c GROUP BY 1, 2
"""

INTERPOLATE_MISSING_YEARS_SQL = f"""
WITH c AS ({_CELL_MEANS_IN_SCOPE}),
s AS (SELECT *, lead(year) OVER w AS nyear, lead(value) OVER w AS nvalue
      FROM c WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)),
e AS (SELECT country_code, indicator_code, year AS a, value AS va, nyear, nvalue,
             unnest(range(year, coalesce(nyear, year + 1))) AS y FROM s)
SELECT country_code, indicator_code, CAST(y AS INTEGER) AS year,
       CASE WHEN y = a THEN va ELSE va + (nvalue - va) * (CAST(y - a AS DOUBLE) / CAST(nyear - a AS DOUBLE)) END AS value,
       y <> a AS interpolated
FROM e
"""

INDICATOR_COVERAGE_SQL = f"""
WITH c AS ({_CELLS_ALL})
SELECT c.indicator_code, c.year, count(DISTINCT c.country_code) AS economies, count(*) AS cells, m.topic
FROM c LEFT JOIN series_meta m ON m.series_code = c.indicator_code
WHERE c.value IS NOT NULL
GROUP BY c.indicator_code, c.year, m.topic
"""

INDICATOR_DUPLICATE_CELLS_SQL = f"""
WITH c AS ({_CELLS_ALL})
SELECT country_code, indicator_code, year, count(*) AS cells, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM c WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_NON_NULL_CELLS = "(" + " + ".join(f"(y{y} IS NOT NULL)::BIGINT" for y in range(1990, 2024)) + ")"

ECONOMIES_WITHOUT_SURVEY_SQL = f"""
SELECT country_code, min(country_name) AS country_name, count(*) AS series_rows,
       sum({_NON_NULL_CELLS}) AS non_null_cells
FROM indicator_series
WHERE country_code NOT IN (SELECT country_code FROM poverty_estimates)
GROUP BY country_code
"""

SURVEYS_WITHOUT_INDICATORS_SQL = """
SELECT country_code, count(*) AS survey_rows, min(CAST(trunc(survey_year) AS INTEGER)) AS first_year,
       max(CAST(trunc(survey_year) AS INTEGER)) AS last_year
FROM poverty_estimates
WHERE country_code NOT IN (SELECT country_code FROM indicator_series)
GROUP BY country_code
"""

UNKNOWN_INDICATOR_CODES_SQL = """
WITH s AS (SELECT indicator_code AS code, count(*) AS n FROM indicator_series GROUP BY 1),
r AS (SELECT indicator_code AS code, count(*) AS n FROM indicator_revisions GROUP BY 1)
SELECT coalesce(s.code, r.code) AS code, coalesce(s.n, 0) AS series_rows, coalesce(r.n, 0) AS revision_rows
FROM s FULL JOIN r ON s.code = r.code
WHERE coalesce(s.code, r.code) NOT IN (SELECT series_code FROM series_meta)
"""

INDICATOR_TOPIC_SUMMARY_SQL = f"""
WITH p AS (SELECT indicator_code, sum({_NON_NULL_CELLS}) AS filled FROM indicator_series GROUP BY 1)
SELECT m.topic, count(*) AS described, count(p.filled) AS present, coalesce(sum(p.filled), 0) AS filled_cells
FROM series_meta m LEFT JOIN p ON p.indicator_code = m.series_code
GROUP BY m.topic
"""

REGIONAL_AGGREGATES_SQL = f"""
WITH c AS (
  SELECT country_code, indicator_code, year, avg(value) AS value FROM ({_CELLS_ALL}) WHERE value IS NOT NULL GROUP BY ALL
), p AS (
  SELECT country_code, year, sum(value) AS people FROM ({INTERPOLATE_MISSING_YEARS_SQL})
  WHERE indicator_code IN ({", ".join(f"'{code}'" for code in POPULATION_BANDS)})
  GROUP BY ALL HAVING count(*) = 6
), v AS (
  SELECT region_code, indicator_code, c.year, aggregation_method AS how, value, people
  FROM c JOIN series_meta ON series_code = indicator_code
         JOIN ({COUNTRY_DIMENSION_SQL}) d ON d.country_code = c.country_code
         LEFT JOIN p ON p.country_code = c.country_code AND p.year = c.year
  WHERE how IN ('Sum', 'Median') OR how = 'Weighted average' AND people IS NOT NULL
)
SELECT region_code, indicator_code, year, how AS aggregation_method, count(*) AS economies,
       CASE how WHEN 'Sum' THEN sum(value) WHEN 'Median' THEN median(value)
                ELSE sum(value * people) / nullif(sum(people), 0) END AS value
FROM v GROUP BY region_code, indicator_code, year, how
"""
