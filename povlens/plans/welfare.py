"""Poverty, inequality and growth compared between surveys, years, economies and the world."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from povlens.catalog import DECILES
from povlens.operators.relational import running_sums
from povlens.plans.survey_analytics import COMPARABLE_SPELLS_SQL, comparable_spells
from povlens.plans.surveys import COUNTRY_DIMENSION_SQL


def _national(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("reporting_level") == "national")


def global_inequality(raw: DataFrame) -> DataFrame:
    """Gini and Theil index among all people of the surveyed economies, per reporting year.

    Each economy stands for ten groups of equal size that consume what its decile shares say.
    The Gini index needs, for every group, the people and consumption of all poorer ones:
    running sums over the year's groups, which may be spread over many tasks.
    """
    total = sum(F.col(d) for d in DECILES)
    complete = (F.least(*DECILES) >= 0) & (total > 0) & (F.col("reporting_pce") > 0) & (F.col("reporting_pop") > 0)
    # LEAST skips NULLs, the sum doesn't.
    means = [F.avg(c).alias(c) for c in ("reporting_pop", "reporting_pce", *DECILES)]
    economies = _national(raw).where(complete & F.col("reporting_year").isNotNull()).groupBy("reporting_year", "country_code").agg(*means)
    groups = economies.select(
        "reporting_year",
        "country_code",
        (F.col("reporting_pop") / 10).alias("people"),
        F.col("reporting_pce").alias("mean"),
        F.explode(F.array(*[10 * F.col("reporting_pce") * F.col(d) / total for d in DECILES])).alias("x"),
    ).withColumn("consumed", F.col("people") * F.col("x"))
    ranked = running_sums(groups, ["reporting_year"], ["x", "country_code"], ["people", "consumed"])
    poorer, theirs = F.col("people_so_far") - F.col("people"), F.col("consumed_so_far") - F.col("consumed")
    # With y = x / m, sum(w * y * ln(y)) = sum(w * x * ln(x)) / m - W * ln(m).
    entropy = lambda value: F.sum(F.when(F.col(value) > 0, F.col("people") * F.col(value) * F.ln(value)).otherwise(0.0))
    sums = ranked.groupBy("reporting_year").agg(
        (F.count("*") / 10).cast("long").alias("economies"),
        F.sum("people").alias("population"),
        F.sum("consumed").alias("consumption"),
        F.sum(F.col("people") * (F.col("x") * poorer - theirs)).alias("gaps"),
        entropy("x").alias("all"),
        entropy("mean").alias("between"),
        (F.min("x") == F.max("x")).alias("equal"),
    )
    mean = F.col("consumption") / F.col("population")
    theil = lambda part: F.col(part) / F.col("consumption") - F.ln(mean)
    return sums.select(
        "reporting_year",
        "economies",
        "population",
        mean.alias("mean_consumption"),
        (F.col("gaps") / (F.col("consumption") * F.col("population"))).alias("gini"),
        F.when(F.col("equal"), 0.0).otherwise(theil("all")).alias("theil"),
        F.when(~F.col("equal"), theil("between") / theil("all")).alias("between_share"),
    )


def shared_prosperity(raw: DataFrame) -> DataFrame:
    """Yearly consumption growth of the poorest 40 percent and of everyone across each run of comparable surveys."""
    series = ["country_code", "welfare_type"]
    poorest = F.col("reporting_pce") * sum(F.col(d) for d in DECILES[:4]) / 0.4
    known = _national(raw).where(poorest.isNotNull())
    means = known.groupBy(*series, "survey_year").agg(F.avg("reporting_pce").alias("all"), F.avg(poorest).alias("bottom40"))
    spells = comparable_spells(raw).where("last_year > first_year").select(*series, "first_year", "last_year")
    first = means.toDF(*series, "first_year", "all_first", "bottom40_first")
    last = means.toDF(*series, "last_year", "all_last", "bottom40_last")
    both = spells.join(first, [*series, "first_year"], "left").join(last, [*series, "last_year"], "left")

    def growth(group: str) -> Column:
        start, end = F.col(f"{group}_first"), F.col(f"{group}_last")
        return F.when((start > 0) & (end > 0), F.pow(end / start, 1 / (F.col("last_year") - F.col("first_year"))) - 1)

    grown = both.select(*series, "first_year", "last_year", growth("all").alias("growth_mean"), growth("bottom40").alias("growth_bottom40"))
    return grown.withColumn("premium", F.col("growth_bottom40") - F.col("growth_mean"))


def global_poverty(raw: DataFrame, countries: DataFrame, line: float = 2.15) -> DataFrame:
    """Poor people of every region, and of the world (region NULL), in every year from the first survey to the last.

    Years between two of an economy's own are on a straight line; years before its first
    or after its last repeat that one. `observed_share` is the share of people in economies with a value of their own.
    """
    rows = _national(raw).where((F.col("poverty_line") == line) & F.col("headcount").isNotNull() & F.col("reporting_year").isNotNull())
    own = rows.groupBy("country_code", F.col("reporting_year").cast("int").alias("own")).agg(
        F.avg("headcount").alias("headcount"), F.avg("reporting_pop").alias("people")
    )
    span = rows.agg(F.min("reporting_year").cast("int").alias("first"), F.max("reporting_year").cast("int").alias("last"))
    by_year = Window.partitionBy("country_code").orderBy("own")
    following = F.lead(F.struct("own", "headcount", "people")).over(by_year)
    parts = own.withColumns({"next": following, "begins": F.lag("own").over(by_year).isNull()})
    start = F.when(F.col("begins"), span.select("first").scalar()).otherwise(F.col("own"))
    end = F.coalesce(F.col("next.own") - 1, span.select("last").scalar())
    years = parts.withColumn("year", F.explode(F.sequence(start, end)))
    way = F.greatest(F.col("year") - F.col("own"), F.lit(0)) / (F.col("next.own") - F.col("own"))
    at = lambda c: F.coalesce(F.col(c) + (F.col(f"next.{c}") - F.col(c)) * way, F.col(c)).alias(c)
    lined_up = years.select("country_code", "year", at("headcount"), at("people"), (F.col("year") == F.col("own")).alias("observed"))
    placed = lined_up.join(countries.select("country_code", "region_code"), "country_code")
    sums = placed.groupingSets([["region_code", "year"], ["year"]], "region_code", "year").agg(
        F.count("*").alias("economies"),
        F.sum("people").alias("population"),
        F.sum(F.col("headcount") * F.col("people")).alias("poor"),
        F.sum(F.when(F.col("observed"), F.col("people")).otherwise(0.0)).alias("seen"),
    )
    share = lambda part: F.when(F.col("population") != 0, F.col(part) / F.col("population"))
    kept = ["region_code", "year", "economies", "population", "poor"]
    return sums.select(*kept, share("poor").alias("headcount"), share("seen").alias("observed_share"))


def _headcount_at(points: Column, line: Column) -> Column:
    """Headcount at a line, straight between the published ones; NULL above the highest."""
    below = F.filter(points, lambda p: p["line"] <= line)
    low, high = F.get(below, F.size(below) - 1), F.get(F.filter(points, lambda p: p["line"] >= line), F.lit(0))
    way = (line - low["line"]) / (high["line"] - low["line"])
    return F.when(high["line"] == low["line"], low["headcount"]).otherwise(low["headcount"] + (high["headcount"] - low["headcount"]) * way)


def poverty_change_decomposition(raw: DataFrame, line: float = 2.15) -> DataFrame:
    """How much of the change in headcount between two surveys growth and redistribution explain.

    Growth is what the earlier distribution would have given at the later mean consumption,
    redistribution what the later distribution would have given at the earlier mean.
    """
    survey = ["country_code", "welfare_type", "survey_year"]
    # Sums by line first: a survey has few lines, but may have very many rows.
    by_line = _national(raw).groupBy(*survey, "poverty_line").agg(
        F.sum("reporting_pce").alias("pce"), F.count("reporting_pce").alias("n"), F.avg("headcount").alias("headcount")
    )
    published = (F.col("poverty_line") > 0) & F.col("headcount").isNotNull()
    point = F.when(published, F.struct(F.col("poverty_line").alias("line"), "headcount"))
    origin = F.array(F.struct(F.lit(0.0).alias("line"), F.lit(0.0).alias("headcount")))
    surveys = by_line.groupBy(*survey).agg(
        F.try_divide(F.sum("pce"), F.sum("n")).alias("mean"), F.concat(origin, F.sort_array(F.collect_list(point))).alias("points")
    )
    earlier = F.lag(F.struct("survey_year", "mean", "points")).over(Window.partitionBy(*survey[:2]).orderBy("survey_year"))
    pairs = surveys.withColumn("prev", earlier).where(F.col("prev").isNotNull())
    fixed, means = F.lit(line), (F.col("prev.mean") > 0) & (F.col("mean") > 0)
    before = _headcount_at(F.col("prev.points"), fixed)
    grown = F.when(means, _headcount_at(F.col("prev.points"), fixed * (F.col("prev.mean") / F.col("mean"))))
    shared = F.when(means, _headcount_at(F.col("points"), fixed * (F.col("mean") / F.col("prev.mean"))))
    parts = pairs.select(
        *survey,
        F.col("prev.survey_year").alias("prev_survey_year"),
        (_headcount_at(F.col("points"), fixed) - before).alias("change"),
        (grown - before).alias("growth"),
        (shared - before).alias("redistribution"),
    )
    return parts.withColumn("residual", F.col("change") - F.col("growth") - F.col("redistribution"))


_SUM = " + ".join(DECILES)
_AVERAGES = ", ".join(f"avg({d}) AS {d}" for d in DECILES)

GLOBAL_INEQUALITY_SQL = f"""
WITH e AS (
  SELECT reporting_year, country_code, avg(reporting_pop) AS pop, avg(reporting_pce) AS pce, {_AVERAGES}
  FROM poverty_estimates
  WHERE reporting_level = 'national' AND reporting_year IS NOT NULL AND reporting_pce > 0 AND reporting_pop > 0
    AND {_SUM} > 0 AND {" AND ".join(f"{d} >= 0" for d in DECILES)}
  GROUP BY ALL
), g AS (
  SELECT reporting_year, country_code, pop / 10 AS w, pce,
         10 * pce * unnest([{", ".join(DECILES)}]) / ({_SUM}) AS x FROM e
), t AS (SELECT reporting_year, sum(w) AS pop, sum(w * x) / sum(w) AS m FROM g GROUP BY ALL),
d AS (SELECT a.reporting_year, sum(a.w * b.w * abs(a.x - b.x)) AS gaps FROM g a JOIN g b USING (reporting_year) GROUP BY ALL),
i AS (
  SELECT reporting_year, count(DISTINCT country_code) AS economies, any_value(pop) AS population, any_value(m) AS m,
         sum(CASE WHEN x > 0 THEN w * (x / m) * ln(x / m) ELSE 0 END) / any_value(pop) AS theil,
         sum(w * (pce / m) * ln(pce / m)) / any_value(pop) AS between_part
  FROM g JOIN t USING (reporting_year) GROUP BY ALL
)
SELECT reporting_year, economies, population, m AS mean_consumption, gaps / (2 * m * population * population) AS gini,
       theil, between_part / nullif(theil, 0) AS between_share
FROM i JOIN d USING (reporting_year)
"""

SHARED_PROSPERITY_SQL = f"""
WITH s AS ({COMPARABLE_SPELLS_SQL}),
m AS (
  SELECT country_code, welfare_type, survey_year, avg(reporting_pce) AS a,
         avg(reporting_pce * (decile1 + decile2 + decile3 + decile4) / 0.4) AS b
  FROM poverty_estimates
  WHERE reporting_level = 'national' AND reporting_pce + decile1 + decile2 + decile3 + decile4 IS NOT NULL
  GROUP BY ALL
), g AS (
  SELECT s.country_code, s.welfare_type, first_year, last_year,
         CASE WHEN f.a > 0 AND l.a > 0 THEN (l.a / f.a) ^ (1 / (last_year - first_year)) - 1 END AS growth_mean,
         CASE WHEN f.b > 0 AND l.b > 0 THEN (l.b / f.b) ^ (1 / (last_year - first_year)) - 1 END AS growth_bottom40
  FROM s LEFT JOIN m f ON (f.country_code, f.welfare_type, f.survey_year) = (s.country_code, s.welfare_type, first_year)
         LEFT JOIN m l ON (l.country_code, l.welfare_type, l.survey_year) = (s.country_code, s.welfare_type, last_year)
  WHERE last_year > first_year
)
SELECT *, growth_bottom40 - growth_mean AS premium FROM g
"""

GLOBAL_POVERTY_SQL = f"""
WITH o AS (
  SELECT country_code, CAST(reporting_year AS INTEGER) AS own, avg(headcount) AS h, avg(reporting_pop) AS p
  FROM poverty_estimates
  WHERE reporting_level = 'national' AND poverty_line = 2.15 AND headcount IS NOT NULL AND reporting_year IS NOT NULL
  GROUP BY ALL
), y AS (SELECT unnest(range(min(own), max(own) + 1)) AS year FROM o),
c AS (SELECT DISTINCT country_code FROM o),
n AS (
  SELECT c.country_code, y.year,
         (SELECT max(own) FROM o WHERE o.country_code = c.country_code AND own <= y.year) AS a,
         (SELECT min(own) FROM o WHERE o.country_code = c.country_code AND own >= y.year) AS b
  FROM c, y
), v AS (
  SELECT n.country_code, year, coalesce(a = b, false) AS observed,
         CASE WHEN a < b THEN l.h + (r.h - l.h) * (year - a) / (b - a) ELSE coalesce(l.h, r.h) END AS h,
         CASE WHEN a < b THEN l.p + (r.p - l.p) * (year - a) / (b - a) ELSE coalesce(l.p, r.p) END AS p
  FROM n LEFT JOIN o l ON l.country_code = n.country_code AND l.own = a
         LEFT JOIN o r ON r.country_code = n.country_code AND r.own = b
)
SELECT region_code, CAST(year AS INTEGER) AS year, count(*) AS economies, sum(p) AS population, sum(h * p) AS poor,
       sum(h * p) / nullif(sum(p), 0) AS headcount,
       sum(CASE WHEN observed THEN p ELSE 0 END) / nullif(sum(p), 0) AS observed_share
FROM v JOIN ({COUNTRY_DIMENSION_SQL}) d USING (country_code)
GROUP BY GROUPING SETS ((region_code, year), (year))
"""


def _at(survey: str, line: str) -> str:
    """The headcount of a survey of the statement below at some line."""
    same = f"h.country_code = {survey}.country_code AND h.welfare_type = {survey}.welfare_type AND h.survey_year = {survey}.survey_year"
    low = f"(SELECT max(struct_pack(z, v)) FROM h WHERE {same} AND z <= {line})"
    high = f"(SELECT min(struct_pack(z, v)) FROM h WHERE {same} AND z >= {line})"
    return f"({low}.v + coalesce(({high}.v - {low}.v) * ({line} - {low}.z) / nullif({high}.z - {low}.z, 0), 0 * {high}.v))"


POVERTY_CHANGE_DECOMPOSITION_SQL = f"""
WITH r AS (SELECT * FROM poverty_estimates WHERE reporting_level = 'national'),
s AS (SELECT country_code, welfare_type, survey_year, avg(reporting_pce) AS m FROM r GROUP BY ALL),
h AS (
  SELECT country_code, welfare_type, survey_year, poverty_line AS z, avg(headcount) AS v
  FROM r WHERE poverty_line > 0 AND headcount IS NOT NULL GROUP BY ALL
  UNION ALL SELECT country_code, welfare_type, survey_year, 0, 0 FROM s
), p AS (
  SELECT *, lag(survey_year) OVER w AS prev_survey_year, lag(m) OVER w AS prev_m
  FROM s WINDOW w AS (PARTITION BY country_code, welfare_type ORDER BY survey_year)
), b AS (
  SELECT country_code, welfare_type, prev_survey_year AS survey_year, survey_year AS later,
         CASE WHEN m > 0 AND prev_m > 0 THEN 2.15 * (prev_m / m) END AS grown,
         CASE WHEN m > 0 AND prev_m > 0 THEN 2.15 * (m / prev_m) END AS shared
  FROM p WHERE prev_survey_year IS NOT NULL
), x AS (
  SELECT b.country_code, b.welfare_type, b.survey_year, later, shared,
         {_at("b", "2.15")} AS h1, {_at("b", "b.grown")} AS g1 FROM b
), l AS (SELECT country_code, welfare_type, later AS survey_year, survey_year AS prev_survey_year, shared, h1, g1 FROM x),
d AS (
  SELECT l.country_code, l.welfare_type, l.survey_year, prev_survey_year,
         {_at("l", "2.15")} - h1 AS change, g1 - h1 AS growth, {_at("l", "l.shared")} - h1 AS redistribution FROM l
)
SELECT *, change - growth - redistribution AS residual FROM d
"""
