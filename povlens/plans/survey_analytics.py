"""Questions answered directly from the raw survey estimates: coverage,
inequality changes, implied Gini, poverty counts and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from povlens.catalog import DECILES, POVERTY_ESTIMATES_SCHEMA
from povlens.plans.surveys import COUNTRY_DIMENSION_SQL, REGION_DIMENSION_SQL, truncated_year


def _key_columns():
    return [
        F.col("country_code"),
        truncated_year(),
        F.col("survey_acronym"),
        F.col("survey_coverage"),
        F.col("reporting_level"),
    ]


def country_survey_summary(raw: DataFrame) -> DataFrame:
    """Per surveyed economy: rows, distinct complete survey keys, poverty lines,
    span of truncated survey years and welfare types."""
    return raw.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("survey_rows"),
        F.count_distinct(*_key_columns()).alias("survey_keys"),
        F.count_distinct("poverty_line").alias("poverty_lines"),
        F.min(truncated_year()).alias("first_year"),
        F.max(truncated_year()).alias("last_year"),
        F.count_distinct("welfare_type").alias("welfare_types"),
    )


def survey_counts_by_region_year(raw: DataFrame) -> DataFrame:
    """Economies, complete survey keys and rows per region and truncated survey year."""
    return raw.groupBy("region_code", truncated_year().alias("survey_year")).agg(
        F.count_distinct("country_code").alias("economies"),
        F.count_distinct(*_key_columns()).alias("survey_keys"),
        F.count(F.lit(1)).alias("survey_rows"),
    )


def gini_change_between_surveys(raw: DataFrame) -> DataFrame:
    """Change in mean Gini between consecutive survey years of the same economy,
    welfare type and reporting level."""
    series = ("country_code", "welfare_type", "reporting_level")
    per_year = (
        raw.groupBy(*series, "survey_year")
        .agg(F.avg("gini").alias("gini"))
        .where(F.col("gini").isNotNull())
    )
    w = Window.partitionBy(*series).orderBy("survey_year")
    lagged = per_year.withColumns(
        {"prev_survey_year": F.lag("survey_year").over(w), "prev_gini": F.lag("gini").over(w)}
    )
    return lagged.where(F.col("prev_survey_year").isNotNull()).select(
        *series,
        "survey_year",
        "gini",
        "prev_survey_year",
        "prev_gini",
        (F.col("gini") - F.col("prev_gini")).alias("gini_change"),
    )


def gini_from_deciles(raw: DataFrame) -> DataFrame:
    """Gini of the piecewise-linear Lorenz curve through each row's decile shares."""
    complete = F.lit(True)
    for d in DECILES:
        complete = complete & F.col(d).isNotNull()
    total = sum((F.col(d) for d in DECILES[1:]), F.col(DECILES[0]))
    rows = raw.where(complete).withColumn("__s", total).where(F.col("__s") > 0)
    cum = [F.col(DECILES[0])]
    for d in DECILES[1:]:
        cum.append(cum[-1] + F.col(d))
    lorenz = [c / F.col("__s") for c in cum]
    area = (F.lit(0.0) + lorenz[0]) / 10
    for k in range(1, 10):
        area = area + (lorenz[k - 1] + lorenz[k]) / 10
    g = (F.lit(1.0) - area).alias("gini_from_deciles")
    return rows.select(
        "country_code",
        "survey_year",
        "welfare_type",
        "poverty_line",
        "gini",
        g,
        (F.col("gini") - (F.lit(1.0) - area)).alias("difference"),
    )


def decile_consistency(raw: DataFrame) -> DataFrame:
    """Rows whose decile shares are partial, out of order, negative or do not sum to one."""
    present = [F.col(d).isNotNull().cast("int") for d in DECILES]
    n_present = sum(present[1:], present[0])
    share_sum = sum((F.coalesce(F.col(d), F.lit(0.0)) for d in DECILES[1:]), F.coalesce(F.col(DECILES[0]), F.lit(0.0)))
    out_of_order = F.lit(False)
    for a, b in zip(DECILES, DECILES[1:]):
        out_of_order = out_of_order | F.coalesce(F.col(a) - F.col(b) > F.lit(1e-9), F.lit(False))
    negative = F.lit(False)
    for d in DECILES:
        negative = negative | F.coalesce(F.col(d) < 0, F.lit(False))
    problems = F.array(
        F.when((n_present >= 1) & (n_present < 10), F.lit("partial")),
        F.when((n_present == 10) & (F.abs(share_sum - 1) > F.lit(0.001)), F.lit("sum")),
        F.when(out_of_order, F.lit("order")),
        F.when(negative, F.lit("negative")),
    )
    return raw.select(
        "country_code",
        "survey_year",
        "survey_acronym",
        "welfare_type",
        "poverty_line",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
        share_sum.alias("share_sum"),
    )


SURVEY6 = ("country_code", "survey_year", "survey_acronym", "welfare_type", "survey_coverage", "reporting_level")


def line_at_headcount(raw: DataFrame, target: float = 0.2) -> DataFrame:
    """Per survey, the poverty line at which the headcount reaches `target`,
    interpolated between the first pair of published lines bracketing it."""
    t = F.lit(float(target))
    lines = raw.groupBy(*SURVEY6, "poverty_line").agg(F.avg("headcount").alias("h"))
    valid = lines.where(F.col("poverty_line").isNotNull() & F.col("h").isNotNull())
    w = Window.partitionBy(*SURVEY6).orderBy("poverty_line")
    nxt = valid.withColumns({"p2": F.lead("poverty_line").over(w), "h2": F.lead("h").over(w)})
    p1, h1, p2, h2 = F.col("poverty_line"), F.col("h"), F.col("p2"), F.col("h2")
    bracket = (h1 <= t) & (t <= h2) & (h1 < h2)
    cand = nxt.select(
        *SURVEY6,
        F.when(h1 == t, p1).alias("exact"),
        F.when(bracket, F.struct(p1.alias("p"), (p1 + (t - h1) * (p2 - p1) / (h2 - h1)).alias("line"))).alias("pair"),
    )
    rest = lines.where(F.col("poverty_line").isNull() | F.col("h").isNull()).select(
        *SURVEY6, F.lit(None).cast("double").alias("exact"), F.lit(None).cast(cand.schema["pair"].dataType).alias("pair")
    )
    per_survey = cand.unionByName(rest).groupBy(*SURVEY6).agg(F.min("exact").alias("exact"), F.min("pair").alias("pair"))
    return per_survey.select(*SURVEY6, F.coalesce(F.col("exact"), F.col("pair.line")).alias("line"))


def regional_poor_population(raw: DataFrame, line: float = 2.15) -> DataFrame:
    """People below `line` per region and reporting year, from national estimates."""
    rows = raw.where(
        (F.col("reporting_level") == "national")
        & (F.col("poverty_line") == F.lit(float(line)))
        & F.col("headcount").isNotNull()
    )
    per_country = rows.groupBy("country_code", "reporting_year").agg(
        F.avg("headcount").alias("h"), F.avg("reporting_pop").alias("pop"), F.min("region_code").alias("region_code")
    )
    out = per_country.groupBy("region_code", "reporting_year").agg(
        F.count(F.lit(1)).alias("economies"),
        F.sum("pop").alias("population"),
        F.sum(F.col("h") * F.col("pop")).alias("poor"),
    )
    return out.withColumn("poverty_rate", F.try_divide(F.col("poor"), F.col("population")))


def survey_key_conflicts(raw: DataFrame) -> DataFrame:
    """Complete survey keys whose rows carry more than one decile distribution."""
    rows = raw.where(
        F.col("country_code").isNotNull()
        & F.col("survey_year").isNotNull()
        & F.col("survey_acronym").isNotNull()
        & F.col("survey_coverage").isNotNull()
        & F.col("reporting_level").isNotNull()
    ).withColumn("__year", truncated_year())
    out = rows.groupBy("country_code", "__year", "survey_acronym", "survey_coverage", "reporting_level").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*DECILES)).alias("decile_sets"),
        F.count_distinct("welfare_type").alias("welfare_types"),
        F.count_distinct("survey_year").alias("survey_years"),
    )
    return out.where(F.col("decile_sets") > 1).select(
        "country_code",
        F.col("__year").alias("survey_year"),
        "survey_acronym",
        "survey_coverage",
        "reporting_level",
        "row_count",
        "decile_sets",
        "welfare_types",
        "survey_years",
    )


def region_name_conflicts(raw: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Region codes seen with several names, with row counts and the kept name."""
    per_name = raw.where(F.col("region_name").isNotNull()).groupBy("region_code", "region_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    grouped = per_name.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list(F.struct("region_name", "n"))).alias("s")
    )
    conflicts = grouped.where(F.col("name_count") >= 2)
    kept = region_dim.select("region_code", F.col("region_name").alias("kept_name"))
    return conflicts.join(kept, "region_code", "left").select(
        "region_code",
        "name_count",
        "kept_name",
        F.transform("s", lambda x: x["region_name"]).alias("names"),
        F.transform("s", lambda x: x["n"]).alias("rows_per_name"),
    )


def country_name_conflicts(raw: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Economy codes seen with several names or regions, and the name kept."""
    grouped = raw.groupBy("country_code").agg(
        F.count_distinct("country_name").alias("name_count"),
        F.count_distinct("region_code").alias("region_count"),
        F.count(F.when(F.col("country_name").isNull(), F.lit(1))).alias("null_names"),
        F.array_sort(F.collect_set("country_name")).alias("names"),
    )
    conflicts = grouped.where((F.col("name_count") >= 2) | (F.col("region_count") >= 2))
    kept = country_dim.select("country_code", F.col("country_name").alias("kept_name"))
    return conflicts.join(kept, "country_code", "left").select(
        "country_code", "name_count", "region_count", "null_names", "kept_name", "names"
    )


def survey_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Sets of rows identical in every column (NULL equal to NULL), with their size."""
    cols = [f.name for f in POVERTY_ESTIMATES_SCHEMA.fields if f.name in raw.columns]
    # Only rows whose 64-bit content hash occurs twice can be copies: the first
    # shuffle moves one hash per row, the exact grouping only candidate rows.
    hashed = raw.withColumn("__h", F.xxhash64(*cols))
    repeated = hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("__h")
    candidates = hashed.join(repeated, "__h", "left_semi")
    groups = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select(
        "country_code",
        "survey_year",
        "survey_acronym",
        "welfare_type",
        "reporting_level",
        "survey_coverage",
        "poverty_line",
        "copies",
    )


# Reference SQL (DuckDB dialect) over the raw exports registered as views under
# their table names; the tests compare the plans above with it.

_TRUNC = "CAST(trunc(survey_year) AS INTEGER)"
_KEY_OR_NULL = (
    f"CASE WHEN survey_acronym IS NOT NULL AND survey_coverage IS NOT NULL AND reporting_level IS NOT NULL "
    f"THEN row(country_code, {_TRUNC}, survey_acronym, survey_coverage, reporting_level) END"
)

COUNTRY_SURVEY_SUMMARY_SQL = f"""
SELECT country_code, count(*) AS survey_rows, count(DISTINCT {_KEY_OR_NULL}) AS survey_keys,
       count(DISTINCT poverty_line) AS poverty_lines, min({_TRUNC}) AS first_year,
       max({_TRUNC}) AS last_year, count(DISTINCT welfare_type) AS welfare_types
FROM poverty_estimates GROUP BY country_code
"""

SURVEY_COUNTS_BY_REGION_YEAR_SQL = f"""
SELECT region_code, {_TRUNC} AS survey_year, count(DISTINCT country_code) AS economies,
       count(DISTINCT {_KEY_OR_NULL}) AS survey_keys, count(*) AS survey_rows
FROM poverty_estimates GROUP BY region_code, {_TRUNC}
"""

GINI_CHANGE_BETWEEN_SURVEYS_SQL = """
WITH g AS (
  SELECT country_code, welfare_type, reporting_level, survey_year, avg(gini) AS gini
  FROM poverty_estimates GROUP BY ALL HAVING avg(gini) IS NOT NULL
), l AS (
  SELECT *, lag(survey_year) OVER w AS prev_survey_year, lag(gini) OVER w AS prev_gini
  FROM g WINDOW w AS (PARTITION BY country_code, welfare_type, reporting_level ORDER BY survey_year)
)
SELECT country_code, welfare_type, reporting_level, survey_year, gini, prev_survey_year, prev_gini,
       gini - prev_gini AS gini_change
FROM l WHERE prev_survey_year IS NOT NULL
"""

_S = " + ".join(f"decile{k}" for k in range(1, 11))
_LORENZ = [" + ".join(f"decile{j}" for j in range(1, k + 1)) for k in range(1, 11)]
_AREA = " + ".join(
    [f"(0.0 + ({_LORENZ[0]}) / s) / 10"] + [f"(({_LORENZ[k - 1]}) / s + ({_LORENZ[k]}) / s) / 10" for k in range(1, 10)]
)

GINI_FROM_DECILES_SQL = f"""
WITH r AS (SELECT *, {_S} AS s FROM poverty_estimates
           WHERE {" AND ".join(f"decile{k} IS NOT NULL" for k in range(1, 11))})
SELECT country_code, survey_year, welfare_type, poverty_line, gini, 1.0 - ({_AREA}) AS gini_from_deciles,
       gini - (1.0 - ({_AREA})) AS difference
FROM r WHERE s > 0
"""

_PRESENT = " + ".join(f"(decile{k} IS NOT NULL)::INTEGER" for k in range(1, 11))
_SHARE_SUM = " + ".join(f"coalesce(decile{k}, 0.0)" for k in range(1, 11))
_ORDER = " OR ".join(f"coalesce(decile{k} - decile{k + 1} > 1e-9, false)" for k in range(1, 10))
_NEG = " OR ".join(f"coalesce(decile{k} < 0, false)" for k in range(1, 11))

DECILE_CONSISTENCY_SQL = f"""
WITH r AS (SELECT *, {_PRESENT} AS n, {_SHARE_SUM} AS share_sum FROM poverty_estimates)
SELECT country_code, survey_year, survey_acronym, welfare_type, poverty_line, problem, share_sum FROM (
  SELECT *, 'partial' AS problem FROM r WHERE n >= 1 AND n < 10
  UNION ALL SELECT *, 'sum' FROM r WHERE n = 10 AND abs(share_sum - 1) > 0.001
  UNION ALL SELECT *, 'order' FROM r WHERE {_ORDER}
  UNION ALL SELECT *, 'negative' FROM r WHERE {_NEG}
)
"""

LINE_AT_HEADCOUNT_SQL = """
WITH lines AS (
  SELECT country_code, survey_year, survey_acronym, welfare_type, survey_coverage, reporting_level,
         poverty_line, avg(headcount) AS h
  FROM poverty_estimates GROUP BY ALL
), valid AS (
  SELECT *, lead(poverty_line) OVER w AS p2, lead(h) OVER w AS h2
  FROM lines WHERE poverty_line IS NOT NULL AND h IS NOT NULL
  WINDOW w AS (PARTITION BY country_code, survey_year, survey_acronym, welfare_type, survey_coverage,
               reporting_level ORDER BY poverty_line)
), cand AS (
  SELECT country_code, survey_year, survey_acronym, welfare_type, survey_coverage, reporting_level,
         min(CASE WHEN h = 0.2 THEN poverty_line END) AS exact,
         arg_min(poverty_line + (0.2 - h) * (p2 - poverty_line) / (h2 - h),
                 CASE WHEN h <= 0.2 AND 0.2 <= h2 AND h < h2 THEN poverty_line END) AS interp
  FROM valid GROUP BY ALL
), surveys AS (
  SELECT DISTINCT country_code, survey_year, survey_acronym, welfare_type, survey_coverage, reporting_level
  FROM poverty_estimates
)
SELECT s.*, coalesce(c.exact, c.interp) AS line
FROM surveys s LEFT JOIN cand c
  ON c.country_code = s.country_code AND c.survey_year = s.survey_year
 AND c.survey_acronym IS NOT DISTINCT FROM s.survey_acronym AND c.welfare_type = s.welfare_type
 AND c.survey_coverage = s.survey_coverage AND c.reporting_level = s.reporting_level
"""

REGIONAL_POOR_POPULATION_SQL = """
WITH c AS (
  SELECT country_code, reporting_year, avg(headcount) AS h, avg(reporting_pop) AS pop,
         min(region_code) AS region_code
  FROM poverty_estimates
  WHERE reporting_level = 'national' AND poverty_line = 2.15 AND headcount IS NOT NULL
  GROUP BY country_code, reporting_year
)
SELECT region_code, reporting_year, count(*) AS economies, sum(pop) AS population,
       sum(h * pop) AS poor, sum(h * pop) / NULLIF(sum(pop), 0) AS poverty_rate
FROM c GROUP BY region_code, reporting_year
"""

SURVEY_KEY_CONFLICTS_SQL = f"""
SELECT country_code, {_TRUNC} AS survey_year, survey_acronym, survey_coverage, reporting_level,
       count(*) AS row_count,
       count(DISTINCT row({", ".join(DECILES)})) AS decile_sets,
       count(DISTINCT welfare_type) AS welfare_types, count(DISTINCT survey_year) AS survey_years
FROM poverty_estimates
WHERE survey_acronym IS NOT NULL AND survey_coverage IS NOT NULL AND reporting_level IS NOT NULL
GROUP BY country_code, {_TRUNC}, survey_acronym, survey_coverage, reporting_level
HAVING count(DISTINCT row({", ".join(DECILES)})) > 1
"""

REGION_NAME_CONFLICTS_SQL = f"""
WITH n AS (
  SELECT region_code, region_name, count(*) AS c FROM poverty_estimates
  WHERE region_name IS NOT NULL GROUP BY ALL
), g AS (
  SELECT region_code, count(*) AS name_count, list(region_name ORDER BY region_name) AS names,
         list(c ORDER BY region_name) AS rows_per_name
  FROM n GROUP BY region_code HAVING count(*) >= 2
), rd AS ({REGION_DIMENSION_SQL})
SELECT g.region_code, g.name_count, rd.region_name AS kept_name, g.names, g.rows_per_name
FROM g LEFT JOIN rd ON rd.region_code = g.region_code
"""

COUNTRY_NAME_CONFLICTS_SQL = f"""
WITH g AS (
  SELECT country_code, count(DISTINCT country_name) AS name_count, count(DISTINCT region_code) AS region_count,
         count(*) FILTER (WHERE country_name IS NULL) AS null_names,
         list_sort(list(DISTINCT country_name) FILTER (WHERE country_name IS NOT NULL)) AS names
  FROM poverty_estimates GROUP BY country_code
), cd AS ({COUNTRY_DIMENSION_SQL})
SELECT g.country_code, name_count, region_count, null_names, cd.country_name AS kept_name, names
FROM g LEFT JOIN cd ON cd.country_code = g.country_code
WHERE name_count >= 2 OR region_count >= 2
"""

SURVEY_EXACT_DUPLICATES_SQL = f"""
SELECT country_code, survey_year, survey_acronym, welfare_type, reporting_level, survey_coverage,
       poverty_line, count(*) AS copies
FROM poverty_estimates
GROUP BY {", ".join(f.name for f in POVERTY_ESTIMATES_SCHEMA.fields)}
HAVING count(*) >= 2
"""


def regional_poverty_gap(raw: DataFrame, line: float = 2.15) -> DataFrame:
    """Population-weighted mean poverty gap and severity per region and reporting
    year at one line, from national estimates.

    Each economy-year first becomes one value (means over welfare types,
    repeats and revisions), so an economy with many rows weighs by its
    population only.
    """
    rows = raw.where(
        (F.col("reporting_level") == "national")
        & (F.col("poverty_line") == F.lit(float(line)))
        & F.col("poverty_gap").isNotNull()
        & F.col("reporting_pop").isNotNull()
    )
    per_country = rows.groupBy("country_code", "reporting_year").agg(
        F.avg("poverty_gap").alias("gap"),
        F.avg("poverty_severity").alias("severity"),
        F.avg("reporting_pop").alias("pop"),
        F.min("region_code").alias("region_code"),
    )
    out = per_country.groupBy("region_code", "reporting_year").agg(
        F.count(F.lit(1)).alias("economies"),
        F.sum("pop").alias("population"),
        F.sum(F.col("gap") * F.col("pop")).alias("gap_weighted"),
        F.sum(F.when(F.col("severity").isNotNull(), F.col("severity") * F.col("pop"))).alias("sev_weighted"),
        F.sum(F.when(F.col("severity").isNotNull(), F.col("pop"))).alias("sev_pop"),
    )
    return out.select(
        "region_code",
        "reporting_year",
        "economies",
        "population",
        F.try_divide(F.col("gap_weighted"), F.col("population")).alias("poverty_gap"),
        F.try_divide(F.col("sev_weighted"), F.col("sev_pop")).alias("poverty_severity"),
    )


def comparable_spells(raw: DataFrame) -> DataFrame:
    """Runs of consecutive national surveys of one economy and welfare type that
    share a comparability group, with the Gini change across each run.

    Survey years are ordered per (economy, welfare type); a new run starts
    whenever the comparability group differs from the previous survey year's.
    """
    series = ("country_code", "welfare_type")
    years = (
        raw.where((F.col("reporting_level") == "national") & F.col("survey_comparability").isNotNull())
        .groupBy(*series, "survey_year")
        .agg(F.min("survey_comparability").alias("comparability"), F.avg("gini").alias("gini"))
    )
    w = Window.partitionBy(*series).orderBy("survey_year")
    flagged = years.withColumn(
        "__new", F.coalesce((F.lag("comparability").over(w) != F.col("comparability")).cast("int"), F.lit(1))
    )
    runs = flagged.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spells = runs.groupBy(*series, "__run").agg(
        F.first("comparability").alias("survey_comparability"),
        F.min("survey_year").alias("first_year"),
        F.max("survey_year").alias("last_year"),
        F.count(F.lit(1)).alias("surveys"),
        F.min_by("gini", "survey_year").alias("first_gini"),
        F.max_by("gini", "survey_year").alias("last_gini"),
    )
    return spells.select(
        *series,
        "survey_comparability",
        "first_year",
        "last_year",
        "surveys",
        "first_gini",
        "last_gini",
        (F.col("last_gini") - F.col("first_gini")).alias("gini_change"),
    )


_REVISION_KEY = (
    "country_code",
    "survey_year",
    "survey_acronym",
    "welfare_type",
    "survey_coverage",
    "reporting_level",
    "poverty_line",
)


def survey_revision_diff(ordered: DataFrame) -> DataFrame:
    """Estimate rows that revise the first-delivered row of the same survey and
    line: their Gini or headcount differs from it. Exact repeats are not listed.

    `ordered` carries the scan's input order (see `with_input_order`); the
    first row per key is a `min_by` aggregation, joined back null-safely on
    the key (a survey acronym may be NULL).
    """
    from povlens.sources.io import input_order

    keyed = ordered.select(*_REVISION_KEY, "gini", "headcount", input_order().alias("__order"))
    first = keyed.groupBy(*_REVISION_KEY).agg(
        F.min_by(F.struct("gini", "headcount", "__order"), "__order").alias("__first")
    )
    first = first.select(*[F.col(k).alias(f"__k_{k}") for k in _REVISION_KEY], "__first")
    cond = None
    for k in _REVISION_KEY:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    joined = keyed.join(first, cond, "inner")
    later = joined.where(
        (F.col("__order") != F.col("__first.__order"))
        & ~(
            F.col("gini").eqNullSafe(F.col("__first.gini"))
            & F.col("headcount").eqNullSafe(F.col("__first.headcount"))
        )
    )
    return later.select(
        "country_code",
        "survey_year",
        "survey_acronym",
        "welfare_type",
        "poverty_line",
        F.col("__first.gini").alias("first_gini"),
        F.col("gini").alias("revised_gini"),
        (F.col("gini") - F.col("__first.gini")).alias("gini_change"),
        F.col("__first.headcount").alias("first_headcount"),
        F.col("headcount").alias("revised_headcount"),
        (F.col("headcount") - F.col("__first.headcount")).alias("headcount_change"),
    )


REGIONAL_POVERTY_GAP_SQL = """
WITH c AS (
  SELECT country_code, reporting_year, avg(poverty_gap) AS gap, avg(poverty_severity) AS severity,
         avg(reporting_pop) AS pop, min(region_code) AS region_code
  FROM poverty_estimates
  WHERE reporting_level = 'national' AND poverty_line = 2.15 AND poverty_gap IS NOT NULL
    AND reporting_pop IS NOT NULL
  GROUP BY country_code, reporting_year
)
SELECT region_code, reporting_year, count(*) AS economies, sum(pop) AS population,
       sum(gap * pop) / NULLIF(sum(pop), 0) AS poverty_gap,
       sum(severity * pop) FILTER (WHERE severity IS NOT NULL)
         / NULLIF(sum(pop) FILTER (WHERE severity IS NOT NULL), 0) AS poverty_severity
FROM c GROUP BY region_code, reporting_year
"""

COMPARABLE_SPELLS_SQL = """
WITH y AS (
  SELECT country_code, welfare_type, survey_year, min(survey_comparability) AS comparability, avg(gini) AS gini
  FROM poverty_estimates
  WHERE reporting_level = 'national' AND survey_comparability IS NOT NULL
  GROUP BY country_code, welfare_type, survey_year
), f AS (
  SELECT *, coalesce(CAST(lag(comparability) OVER w <> comparability AS INTEGER), 1) AS new_run
  FROM y WINDOW w AS (PARTITION BY country_code, welfare_type ORDER BY survey_year)
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY country_code, welfare_type ORDER BY survey_year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
)
SELECT country_code, welfare_type, min(comparability) AS survey_comparability,
       min(survey_year) AS first_year, max(survey_year) AS last_year, count(*) AS surveys,
       arg_min(struct_pack(g := gini), survey_year).g AS first_gini,
       arg_max(struct_pack(g := gini), survey_year).g AS last_gini,
       arg_max(struct_pack(g := gini), survey_year).g - arg_min(struct_pack(g := gini), survey_year).g AS gini_change
FROM r GROUP BY country_code, welfare_type, run
"""

SURVEY_REVISION_DIFF_SQL = """
WITH o AS (
  SELECT country_code, survey_year, survey_acronym, welfare_type, survey_coverage, reporting_level,
         poverty_line, gini, headcount, row_number() OVER () AS rn
  FROM poverty_estimates
), k AS (
  SELECT *, first_value(struct_pack(g := gini, h := headcount, rn := rn)) OVER (
           PARTITION BY country_code, survey_year, survey_acronym, welfare_type, survey_coverage,
                        reporting_level, poverty_line ORDER BY rn) AS f
  FROM o
)
SELECT country_code, survey_year, survey_acronym, welfare_type, poverty_line,
       f.g AS first_gini, gini AS revised_gini, gini - f.g AS gini_change,
       f.h AS first_headcount, headcount AS revised_headcount, headcount - f.h AS headcount_change
FROM k
WHERE rn <> f.rn AND NOT (gini IS NOT DISTINCT FROM f.g AND headcount IS NOT DISTINCT FROM f.h)
"""
