"""Survey-side table builds: cleaned estimates, region and country
dimensions, the survey and decile entity tables and the denormalized
poverty_surveys table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from povlens.catalog import DECILES, POVERTY_ESTIMATES_SCHEMA, SURVEY_COLUMNS, SURVEY_DROPPED, SURVEY_KEY
from povlens.functions.scalar import extract_number, to_int
from povlens.operators.relational import lookup_join
from povlens.operators.reshape import unpivot
from povlens.sources.io import ORDER_FILE, ORDER_ROW, input_order, require_columns


# About how many rows of a large table one task sorts.
ROWS_SORTED = 1_000_000


def truncated_year(col: str = "survey_year") -> Column:
    """Survey year truncated toward zero (2011.75 -> 2011)."""
    return F.col(col).cast("int")


def key_is_complete(key=SURVEY_KEY) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def surveys_clean(raw: DataFrame) -> DataFrame:
    """Cleaned estimates: whole-number survey year and population, twelve unused
    columns removed, every row kept (repeats and revisions included).

    A NULL survey year or population raises an error rather than silently
    dropping the row; a missing column to drop is an error too.
    """
    require_columns(raw, list(SURVEY_DROPPED) + ["survey_year", "reporting_pop"], "poverty_estimates")
    keep = [c for c in raw.columns if c not in SURVEY_DROPPED and c not in (ORDER_FILE, ORDER_ROW)]
    return raw.select(
        *[
            to_int("survey_year", "int", "survey_year").alias(c)
            if c == "survey_year"
            else to_int("reporting_pop", "bigint", "reporting_pop").alias(c)
            if c == "reporting_pop"
            else F.col(c)
            for c in keep
        ]
    )


# What revisions of an estimate change, and names that are only spelled otherwise.
_REVISED = ("gini", "headcount")
_SPELLED = ("country_name", "region_name")


def current_surveys(ordered: DataFrame) -> DataFrame:
    """The cleaned estimates as they stand now: one row per estimate, in its newest version.

    Rows that agree in all columns but names, Gini and headcount are deliveries of one estimate, and
    its versions are as old as their first deliveries. So a late repeat of an old version
    doesn't bring it back. Both steps pre-aggregate, so repeats hardly move.
    """
    columns = [c for c in ordered.columns if c not in (ORDER_FILE, ORDER_ROW)]
    same = [c for c in columns if c not in _REVISED + _SPELLED]
    first = F.min(F.struct(input_order().alias("at"), *_SPELLED)).alias("first")
    versions = ordered.groupBy(*same, *_REVISED).agg(first)
    newest = versions.groupBy(*same).agg(F.max(F.struct("first", *_REVISED)).alias("newest"))
    place = {c: f"newest.{c}" for c in _REVISED} | {c: f"newest.first.{c}" for c in _SPELLED}
    return surveys_clean(newest.select(*[F.col(place.get(c, c)).alias(c) for c in columns]))


def places(ordered: DataFrame) -> DataFrame:
    """The distinct regions and countries of the estimates, with the first row of each in every file.

    A few rows per economy that stand for the whole table wherever only codes,
    names and their input order matter.
    """
    named = ("region_code", "region_name", "country_code", "country_name")
    return ordered.groupBy(*named, ORDER_FILE).agg(F.min(ORDER_ROW).alias(ORDER_ROW))


def region_dimension(ordered: DataFrame) -> DataFrame:
    """One row per region code with the name on its first row in input order.

    `ordered` must carry the scan's input order (see `with_input_order`); `places`
    of the estimates is enough.
    """
    return ordered.groupBy("region_code").agg(F.min_by(F.col("region_name"), input_order()).alias("region_name"))


def country_dimension(ordered: DataFrame) -> DataFrame:
    """One row per country code with region and name from its first row in input order."""
    first = ordered.groupBy("country_code").agg(
        F.min_by(F.struct("region_code", "country_name"), input_order()).alias("first")
    )
    return first.select("first.region_code", "first.country_name", "country_code")


def survey(clean: DataFrame) -> DataFrame:
    """The seventeen survey columns of every cleaned row; no deduplication."""
    return clean.select(*SURVEY_COLUMNS)


def decile(clean: DataFrame) -> DataFrame:
    """Ten (name, value) rows per cleaned row, NULL shares included."""
    return unpivot(clean.select(*SURVEY_KEY, *DECILES), list(SURVEY_KEY), "name", "value", list(DECILES))


def decile_for_export(decile_df: DataFrame) -> DataFrame:
    """Decile rows ordered by decile number read as a number (decile2 before decile10).

    The survey key and the value follow as further sort keys: a sort on ten distinct
    values alone would range-partition the table into at most ten tasks. There are
    as many ranges as the rows need, so that a task's memory doesn't grow with the table.
    """
    keys = [extract_number(F.col("name")), *[F.col(k) for k in SURVEY_KEY], F.col("value")]
    order = [key.asc_nulls_last() for key in keys]
    usual = int(decile_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(usual, -(-decile_df.count() // ROWS_SORTED))
    return decile_df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)


def key_decile_means(clean: DataFrame) -> DataFrame:
    """Mean of each decile share over all rows sharing a complete survey key.

    Equivalent to averaging the long decile table per key and pivoting it
    back, without materializing ten rows per estimate.
    """
    return (
        clean.where(key_is_complete())
        .groupBy(*SURVEY_KEY)
        .agg(*[F.avg(d).alias(d) for d in DECILES])
    )


POVERTY_SURVEYS_COLUMNS: tuple[str, ...] = (
    "country_code",
    "survey_year",
    "country_name",
    "region_code",
    "region_name",
    "welfare_type",
    "survey_acronym",
    "survey_comparability",
    "comparable_spell",
    "poverty_line",
    "headcount",
    "poverty_gap",
    "poverty_severity",
    "gini",
    "reporting_pop",
    "reporting_pce",
    "distribution_type",
    "spl",
    "survey_coverage",
    "reporting_level",
    "decile1",
    "decile10",
    "decile2",
    "decile3",
    "decile4",
    "decile5",
    "decile6",
    "decile7",
    "decile8",
    "decile9",
)


def poverty_surveys(clean: DataFrame, country_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Every survey row with its country name, region and key-averaged deciles.

    Rows sharing a survey key (other lines, welfare types, revisions) all get
    the same averages; a row with a NULL key part gets NULL deciles. The join
    with the per-key means is a shuffle join on the key that holds the means in memory and
    sorts no rows; adaptive execution splits a key that holds a large share of rows.
    """
    rows = survey(clean)
    with_deciles = rows.join(key_decile_means(clean).hint("shuffle_hash"), list(SURVEY_KEY), "left")
    enriched = lookup_join(
        with_deciles,
        [
            (country_dim.select("country_code", "country_name", "region_code"), ["country_code"]),
            (region_dim.select("region_code", "region_name"), ["region_code"]),
        ],
    )
    return enriched.select(*POVERTY_SURVEYS_COLUMNS)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """One row per (estimate row, reason) that would break or drop out of the builds."""
    reasons = F.array(
        F.when(F.col("survey_year").isNull(), F.lit("null_year")),
        F.when(F.col("reporting_pop").isNull(), F.lit("null_pop")),
        F.when(
            F.col("survey_acronym").isNull() | F.col("survey_coverage").isNull() | F.col("reporting_level").isNull(),
            F.lit("null_key"),
        ),
        F.when(F.col("poverty_line").isNull(), F.lit("null_line")),
        F.when(F.col("decile1") == 0, F.lit("zero_bottom")),
    )
    return raw.select(
        "country_code",
        "survey_year",
        "survey_acronym",
        "welfare_type",
        "poverty_line",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def rows_fit_for_clean(raw: DataFrame) -> DataFrame:
    """Rows that surveys_clean can cast: survey year and population present."""
    return raw.where(F.col("survey_year").isNotNull() & F.col("reporting_pop").isNotNull())


# Reference SQL (DuckDB dialect) over the raw exports registered as views under
# their table names. Each states what the plan above returns; the tests run
# both and compare. Input order is the scan order of the view.

_DECILE_LIST = ", ".join(DECILES)

SURVEYS_CLEAN_SQL = f"""
SELECT country_code, country_name, region_code, region_name, reporting_level, survey_acronym,
       survey_coverage, CAST(trunc(survey_year) AS INTEGER) AS survey_year, welfare_type,
       survey_comparability, comparable_spell, poverty_line, headcount, poverty_gap,
       poverty_severity, gini, {_DECILE_LIST},
       CAST(trunc(reporting_pop) AS BIGINT) AS reporting_pop, reporting_pce, distribution_type, spl
FROM poverty_estimates
"""

_SAME_ESTIMATE = ", ".join(f.name for f in POVERTY_ESTIMATES_SCHEMA.fields if f.name not in _REVISED + _SPELLED)
CURRENT_SURVEYS_SQL = f"""
WITH delivered AS (SELECT *, row_number() OVER () AS rn FROM poverty_estimates),
versions AS (SELECT *, min(rn) OVER (PARTITION BY {_SAME_ESTIMATE}, gini, headcount) AS since FROM delivered),
newest AS (SELECT *, max(since) OVER (PARTITION BY {_SAME_ESTIMATE}) AS current FROM versions)
{SURVEYS_CLEAN_SQL.replace("FROM poverty_estimates", "FROM newest WHERE rn = current")}
"""

REGION_DIMENSION_SQL = """
SELECT region_code, region_name FROM (
  SELECT region_code, region_name, row_number() OVER (PARTITION BY region_code ORDER BY rn) AS k
  FROM (SELECT region_code, region_name, row_number() OVER () AS rn FROM poverty_estimates)
) WHERE k = 1
"""

COUNTRY_DIMENSION_SQL = """
SELECT region_code, country_name, country_code FROM (
  SELECT region_code, country_name, country_code,
         row_number() OVER (PARTITION BY country_code ORDER BY rn) AS k
  FROM (SELECT region_code, country_name, country_code, row_number() OVER () AS rn FROM poverty_estimates)
) WHERE k = 1
"""

SURVEY_SQL = f"""
SELECT {", ".join(SURVEY_COLUMNS)} FROM ({SURVEYS_CLEAN_SQL})
"""

DECILE_SQL = f"""
SELECT country_code, survey_year, survey_acronym, survey_coverage, reporting_level, name, value
FROM (SELECT country_code, survey_year, survey_acronym, survey_coverage, reporting_level,
             {_DECILE_LIST} FROM ({SURVEYS_CLEAN_SQL}))
     UNPIVOT INCLUDE NULLS (value FOR name IN ({_DECILE_LIST}))
"""

POVERTY_SURVEYS_SQL = f"""
WITH clean AS ({SURVEYS_CLEAN_SQL}),
kd AS (
  SELECT country_code, survey_year, survey_acronym, survey_coverage, reporting_level,
         {", ".join(f"avg({d}) AS {d}" for d in DECILES)}
  FROM clean
  WHERE country_code IS NOT NULL AND survey_year IS NOT NULL AND survey_acronym IS NOT NULL
    AND survey_coverage IS NOT NULL AND reporting_level IS NOT NULL
  GROUP BY ALL
),
cd AS ({COUNTRY_DIMENSION_SQL}),
rd AS ({REGION_DIMENSION_SQL})
SELECT s.country_code, s.survey_year, cd.country_name, cd.region_code, rd.region_name,
       s.welfare_type, s.survey_acronym, s.survey_comparability, s.comparable_spell, s.poverty_line,
       s.headcount, s.poverty_gap, s.poverty_severity, s.gini, s.reporting_pop, s.reporting_pce,
       s.distribution_type, s.spl, s.survey_coverage, s.reporting_level,
       kd.decile1, kd.decile10, kd.decile2, kd.decile3, kd.decile4, kd.decile5, kd.decile6,
       kd.decile7, kd.decile8, kd.decile9
FROM clean s
LEFT JOIN kd ON kd.country_code = s.country_code AND kd.survey_year = s.survey_year
  AND kd.survey_acronym = s.survey_acronym AND kd.survey_coverage = s.survey_coverage
  AND kd.reporting_level = s.reporting_level
LEFT JOIN cd ON cd.country_code = s.country_code
LEFT JOIN rd ON rd.region_code = cd.region_code
"""

SURVEY_ROW_QUARANTINE_SQL = """
SELECT country_code, survey_year, survey_acronym, welfare_type, poverty_line, reason FROM (
  SELECT *, 'null_year' AS reason FROM poverty_estimates WHERE survey_year IS NULL
  UNION ALL SELECT *, 'null_pop' FROM poverty_estimates WHERE reporting_pop IS NULL
  UNION ALL SELECT *, 'null_key' FROM poverty_estimates
    WHERE survey_acronym IS NULL OR survey_coverage IS NULL OR reporting_level IS NULL
  UNION ALL SELECT *, 'null_line' FROM poverty_estimates WHERE poverty_line IS NULL
  UNION ALL SELECT *, 'zero_bottom' FROM poverty_estimates WHERE decile1 = 0
)
"""
