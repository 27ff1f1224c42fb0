"""Runnable jobs: each takes a SparkSession and the folder holding the raw
exports (one Parquet table per name) and returns a lazy DataFrame.

Jobs that write (builds, exports, streams) put their output under the
session's warehouse folder or, for stream progress, under the shared
checkpoint folder, in a subfolder stable for the given input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from povlens.plans import analytics as an
from povlens.plans import indicator_analytics as ia
from povlens.plans import indicators as ind
from povlens.plans import revisions as rv
from povlens.plans import stored
from povlens.plans import survey_analytics as sa
from povlens.plans import surveys as sv
from povlens.plans import versions
from povlens.plans import welfare
from povlens.plans import warehouse as wh
from povlens.session import checkpoint_root, scoped_folder, warehouse_root
from povlens.sources.validation import raw_schema_problems


def _d(spark: SparkSession, root: str) -> wh.Derived:
    return wh.Derived(wh.RawExports(spark, root))


# ------------------------------------------------------------ survey entities


def surveys_clean(spark: SparkSession, root: str) -> DataFrame:
    """Survey estimates with whole-number year and population and twelve unused columns dropped."""
    return _d(spark, root).surveys_clean()


def current_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Stores the survey estimates without repeats, each in its newest version, and reads them back."""
    out = scoped_folder(warehouse_root(spark), "current_surveys", root)
    versions.publish(spark, out, {"current_surveys": sv.current_surveys(wh.RawExports(spark, root).poverty_in_order())})
    return versions.open_version(spark, out)["current_surveys"]


def region_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per region code with the first region name seen in input order."""
    return _d(spark, root).region_dimension()


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per economy code with the first region and name seen in input order."""
    return _d(spark, root).country_dimension()


def survey(spark: SparkSession, root: str) -> DataFrame:
    """The seventeen survey columns of every cleaned estimate, repeats kept."""
    return sv.survey(_d(spark, root).surveys_clean())


def decile(spark: SparkSession, root: str) -> DataFrame:
    """Ten (decile, share) rows per cleaned estimate, NULL shares kept."""
    return sv.decile(_d(spark, root).surveys_clean())


def poverty_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows with economy name, region and survey-key-averaged decile shares."""
    return _d(spark, root).poverty_surveys()


# --------------------------------------------------------- indicator entities


def indicators_long(spark: SparkSession, root: str) -> DataFrame:
    """The 34 catalog indicators with one row per year cell, NULL cells kept."""
    return _d(spark, root).indicators_long()


def indicators_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Long indicator rows of economies that have at least one survey."""
    return _d(spark, root).indicators_in_scope()


def demography(spark: SparkSession, root: str) -> DataFrame:
    """Wide demography measures per year and surveyed economy."""
    return ind.demography(_d(spark, root).indicators_in_scope())


def economy(spark: SparkSession, root: str) -> DataFrame:
    """Wide tax revenue, inflation and GDP per year and surveyed economy."""
    return ind.economy(_d(spark, root).indicators_in_scope())


def education(spark: SparkSession, root: str) -> DataFrame:
    """Wide education measures per year and surveyed economy."""
    return ind.education(_d(spark, root).indicators_in_scope())


def employment(spark: SparkSession, root: str) -> DataFrame:
    """Wide labor measures per year and surveyed economy."""
    return ind.employment(_d(spark, root).indicators_in_scope())


def health(spark: SparkSession, root: str) -> DataFrame:
    """Wide hospital beds, physicians and health spending per year and surveyed economy."""
    return ind.health(_d(spark, root).indicators_in_scope())


def life_expectancy(spark: SparkSession, root: str) -> DataFrame:
    """Life expectancy per year, surveyed economy and gender, NULLs kept."""
    return ind.life_expectancy(_d(spark, root).indicators_in_scope())


def population(spark: SparkSession, root: str) -> DataFrame:
    """Population per year, surveyed economy, age band and gender, NULLs kept."""
    return ind.population(_d(spark, root).indicators_in_scope())


def country_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The wide year x economy table: names, region and the 34 catalog measures."""
    return _d(spark, root).country_indicators()


# -------------------------------------------------- queries on the wide tables


def regional_gdp_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean GDP and unemployment of one region after a cutoff year."""
    return an.regional_gdp_unemployment(_d(spark, root).country_indicators())


def regional_inequality(spark: SparkSession, root: str) -> DataFrame:
    """Mean Gini and poverty line per region, each survey weighted by its economy's indicator rows."""
    d = _d(spark, root)
    return an.regional_inequality(d.poverty_surveys(), d.country_indicators(), d.region_dimension())


def plain_regional_inequality(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean Gini and poverty line per region over survey rows."""
    return an.plain_regional_inequality(_d(spark, root).poverty_surveys())


def health_spending_increases(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest rises in health spending since the previous reported year."""
    return an.health_spending_increases(_d(spark, root).country_indicators())


def decile_ratio(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen survey rows with the highest top-to-bottom decile share ratio."""
    return an.decile_ratio(_d(spark, root).poverty_surveys())


def regional_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per region in one year: rows, mean and median GDP, range of women's labor share."""
    return an.regional_statistics(_d(spark, root).country_indicators())


def regional_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the regional statistics."""
    return an.regional_profile(_d(spark, root).country_indicators())


def indicator_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact column profile of the wide indicator table."""
    return an.indicator_profile(_d(spark, root).country_indicators())


def approx_indicator_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the wide indicator table from sketches."""
    return an.approx_indicator_profile(_d(spark, root).country_indicators())


def gdp_unemployment_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the correlation of GDP and unemployment after a cutoff year."""
    return an.gdp_unemployment_correlation(_d(spark, root).country_indicators())


def median_gdp_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, minimum and maximum GDP per region and year."""
    return an.median_gdp_by_region_year(_d(spark, root).country_indicators())


def approx_median_gdp_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median GDP per region and year."""
    return an.approx_median_gdp_by_region_year(_d(spark, root).country_indicators())


def gdp_growth_top(spark: SparkSession, root: str) -> DataFrame:
    """The twenty fastest GDP growth rates since the previous reported year."""
    return an.gdp_growth_top(_d(spark, root).country_indicators())


def gdp_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each economy's GDP within its region and year."""
    return an.gdp_rank_in_region(_d(spark, root).country_indicators())


def gdp_trend_growth(spark: SparkSession, root: str) -> DataFrame:
    """Long-run GDP growth per economy from a log-linear fit."""
    return an.gdp_trend_growth(_d(spark, root).country_indicators())


def regional_indicator_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every catalog measure per region and year."""
    return an.regional_indicator_means(_d(spark, root).country_indicators())


def country_year_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How many measures and topics each country-year fills."""
    return an.country_year_completeness(_d(spark, root).country_indicators())


def population_age_structure(spark: SparkSession, root: str) -> DataFrame:
    """Total population, old-age share and dependency ratio per country-year."""
    return an.population_age_structure(_d(spark, root).country_indicators())


def survey_indicator_join(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows next to their economy's GDP, unemployment and health spending that year."""
    d = _d(spark, root)
    return an.survey_indicator_join(d.poverty_surveys(), d.country_indicators())


def regional_decile_means(spark: SparkSession, root: str) -> DataFrame:
    """Average share held by each tenth of the population, per region."""
    return an.regional_decile_means(_d(spark, root).poverty_surveys())


# ------------------------------------------------------ queries on the surveys


def _poverty(spark: SparkSession, root: str) -> DataFrame:
    return wh.RawExports(spark, root).poverty_estimates()


def country_survey_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per surveyed economy: rows, surveys, poverty lines, years and welfare types."""
    return sa.country_survey_summary(_poverty(spark, root))


def survey_counts_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Economies, surveys and rows per region and survey year."""
    return sa.survey_counts_by_region_year(_poverty(spark, root))


def gini_change_between_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Gini change between consecutive surveys of one economy, welfare type and level."""
    return sa.gini_change_between_surveys(_poverty(spark, root))


def gini_from_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Gini implied by each row's decile shares next to the reported Gini."""
    return sa.gini_from_deciles(_poverty(spark, root))


def decile_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows whose decile shares are partial, out of order, negative or off one."""
    return sa.decile_consistency(_poverty(spark, root))


def line_at_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Per survey, the poverty line where the headcount reaches 20 %."""
    return sa.line_at_headcount(_poverty(spark, root))


def regional_poor_population(spark: SparkSession, root: str) -> DataFrame:
    """People below the 2.15 line per region and reporting year."""
    return sa.regional_poor_population(_poverty(spark, root))


def survey_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Survey keys whose rows carry different decile distributions."""
    return sa.survey_key_conflicts(_poverty(spark, root))


def region_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Region codes seen with several names, and the name kept."""
    d = _d(spark, root)
    return sa.region_name_conflicts(d.raw.poverty_estimates(), d.region_dimension())


def country_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Economy codes seen with several names or regions, and the name kept."""
    d = _d(spark, root)
    return sa.country_name_conflicts(d.raw.poverty_estimates(), d.country_dimension())


def survey_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows repeated with identical content, with their copy count."""
    return sa.survey_exact_duplicates(_poverty(spark, root))


def survey_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows that would break or drop out of the builds, with the reason."""
    return sv.quarantine_reasons(_poverty(spark, root))


# ---------------------------------------------------- queries on the indicators


def indicator_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change of every catalog indicator since the previous reported year."""
    raw = wh.RawExports(spark, root)
    return ia.indicator_changes(ind.in_scope_wide(raw.indicator_series(), raw.poverty_estimates()))


def latest_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """Most recent reported value of each catalog indicator per economy."""
    return ia.latest_indicator_values(ind.catalog_rows(wh.RawExports(spark, root).indicator_series()))


def interpolate_missing_years(spark: SparkSession, root: str) -> DataFrame:
    """Indicator series with gaps filled by straight-line interpolation."""
    raw = wh.RawExports(spark, root)
    return ia.interpolate_missing_years(ind.in_scope_wide(raw.indicator_series(), raw.poverty_estimates()))


def indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Economies and filled cells per indicator and year, with the topic."""
    raw = wh.RawExports(spark, root)
    return ia.indicator_coverage(raw.indicator_series(), raw.series_meta())


def approx_economies_per_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based count of reporting economies per indicator and year."""
    return ia.approx_economies_per_indicator(wh.RawExports(spark, root).indicator_series())


def indicator_duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    """Indicator cells given more than once, with the spread of their values."""
    return ia.indicator_duplicate_cells(wh.RawExports(spark, root).indicator_series())


def economies_without_survey(spark: SparkSession, root: str) -> DataFrame:
    """Export economies without any survey."""
    raw = wh.RawExports(spark, root)
    return ia.economies_without_survey(raw.indicator_series(), raw.poverty_estimates())


def surveys_without_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed economies without any indicator row."""
    raw = wh.RawExports(spark, root)
    return ia.surveys_without_indicators(raw.poverty_estimates(), raw.indicator_series())


def unknown_indicator_codes(spark: SparkSession, root: str) -> DataFrame:
    """Indicator codes used but not described by the metadata."""
    raw = wh.RawExports(spark, root)
    return ia.unknown_indicator_codes(raw.indicator_series(), raw.indicator_revisions(), raw.series_meta())


def indicator_topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per metadata topic: described codes, codes present and filled cells."""
    raw = wh.RawExports(spark, root)
    return ia.indicator_topic_summary(raw.series_meta(), raw.indicator_series())


# ------------------------------------------------------------------- revisions


def latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The latest revision per economy, indicator and year."""
    return rv.latest_revisions(wh.RawExports(spark, root).indicator_revisions())


def apply_indicator_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Stores the long indicator table with the latest revisions applied, and reads it back.

    Revisions that match no row are stored beside it as `unmatched_revisions`, in the same version.
    """
    raw = wh.RawExports(spark, root)
    revised, unmatched = rv.apply_revisions(
        ind.indicators_long(raw.indicator_series()), rv.latest_revisions(raw.indicator_revisions())
    )
    out = scoped_folder(warehouse_root(spark), "revised_indicators", root)
    versions.publish(spark, out, {"indicators_long": revised, "unmatched_revisions": unmatched})
    return versions.open_version(spark, out)["indicators_long"]


def unmatched_indicator_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Latest revisions that match no row of the long indicator table."""
    raw = wh.RawExports(spark, root)
    _revised, unmatched = rv.apply_revisions(
        ind.indicators_long(raw.indicator_series()), rv.latest_revisions(raw.indicator_revisions())
    )
    return unmatched


def late_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Revisions that arrived after later-published ones, with their delay."""
    return rv.late_revision_report(wh.RawExports(spark, root).revisions_in_order())


def revision_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Revisions delivered more than once, and whether the copies agree."""
    return rv.revision_redeliveries(wh.RawExports(spark, root).indicator_revisions())


def revision_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each latest revision next to the value the export held."""
    raw = wh.RawExports(spark, root)
    return rv.revision_value_changes(rv.latest_revisions(raw.indicator_revisions()), raw.indicator_series())


def indicator_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Which value every revised indicator cell held, from when until when."""
    raw = wh.RawExports(spark, root)
    return rv.indicator_value_history(raw.indicator_revisions(), raw.indicator_series())


# ------------------------------------------------------ builds, stores, checks


def raw_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Schema problems of the two raw exports; empty when both match."""
    raw = wh.RawExports(spark, root, validate=False)
    return raw_schema_problems(spark, raw.poverty_estimates(), raw.indicator_series())


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Builds every table and stores the analytical tables in the catalog."""
    out = scoped_folder(warehouse_root(spark), "build", root)
    return wh.build_warehouse(spark, wh.RawExports(spark, root), out)


def indicator_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the topic and survey entity tables as header CSV folders."""
    out = scoped_folder(warehouse_root(spark), "csv_export", root)
    return wh.export_csv(spark, wh.entity_tables(_d(spark, root)), out)


def partitioned_indicator_store(spark: SparkSession, root: str) -> DataFrame:
    """Stores the wide indicator table with one folder per year."""
    out = scoped_folder(warehouse_root(spark), "country_indicators_by_year", root)
    return wh.store_partitioned_by_year(_d(spark, root).country_indicators(), out)


EXAMPLE_SQL = """
SELECT ci.region_name, ci.year, count(*) AS economies, avg(ci.gdp) AS average_gdp,
       avg(ps.gini) AS average_gini
FROM country_indicators ci
JOIN (SELECT country_code, survey_year, avg(gini) AS gini
      FROM poverty_surveys GROUP BY country_code, survey_year) ps
  ON ps.country_code = ci.country_code AND ps.survey_year = ci.year
JOIN region r ON r.region_code = ci.region_code
GROUP BY ci.region_name, ci.year
"""


def _warehouse(spark: SparkSession, root: str) -> str:
    """Folder of the stored tables of this input, which are built first if there are none."""
    out = scoped_folder(warehouse_root(spark), "build", root)
    if not versions.version_paths(spark, out):
        wh.build_warehouse(spark, wh.RawExports(spark, root), out)
    return out


def adhoc_sql_over_warehouse(spark: SparkSession, root: str, text: str = EXAMPLE_SQL) -> DataFrame:
    """Runs SQL over the stored analytical tables by name (an example statement by default)."""
    return versions.sql_on_version(spark, _warehouse(spark, root), text)


def warehouse_answers(spark: SparkSession, root: str) -> DataFrame:
    """The five analytical questions, answered from the stored tables."""
    return stored.warehouse_answers(versions.open_version(spark, _warehouse(spark, root)))


def warehouse_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of both stored wide tables."""
    return stored.warehouse_preview(versions.open_version(spark, _warehouse(spark, root)))


# ------------------------------------------------------------------- streaming

# Bumped whenever a stream's state layout changes, so a rerun never resumes
# from a checkpoint written by an incompatible version of the job.
STREAM_STATE_VERSION = "v3"


def revision_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the revision feed into a maintained latest-value table."""
    from povlens.streaming.revisions import maintain_latest_revisions

    base = scoped_folder(checkpoint_root(spark), f"revision_stream_latest_{STREAM_STATE_VERSION}", root)
    return maintain_latest_revisions(spark, root, "indicator_revisions*.parquet", base)


def revisions_per_day_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the revision feed into per-day revision counts."""
    from povlens.streaming.revisions import revisions_per_day

    base = scoped_folder(checkpoint_root(spark), f"revisions_per_day_stream_{STREAM_STATE_VERSION}", root)
    return revisions_per_day(spark, root, "indicator_revisions*.parquet", base)


def survey_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams arriving survey files into the cleaned survey table."""
    from povlens.streaming.surveys import ingest_survey_files

    base = scoped_folder(checkpoint_root(spark), f"survey_stream_ingest_{STREAM_STATE_VERSION}", root)
    return ingest_survey_files(spark, root, "poverty_estimates*.parquet", base)


# ---------------------------------------------------------------------- models


def country_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters surveyed economies by their indicator profiles (k-means)."""
    from povlens.plans.models import country_clusters as clusters

    return clusters(_d(spark, root).country_indicators())


def headcount_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicts poverty headcount for country-years without a survey (random forest)."""
    from povlens.plans.models import predict_headcount

    d = _d(spark, root)
    return predict_headcount(d.poverty_surveys(), d.country_indicators())


def gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """GDP per person of the six age-and-gender bands, per country-year."""
    return an.gdp_per_capita(_d(spark, root).country_indicators())


def regional_poverty_gap(spark: SparkSession, root: str) -> DataFrame:
    """Population-weighted poverty gap and severity per region and year."""
    return sa.regional_poverty_gap(_poverty(spark, root))


def comparable_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of comparable surveys per economy and welfare type, with the Gini change."""
    return sa.comparable_spells(_poverty(spark, root))


def global_inequality(spark: SparkSession, root: str) -> DataFrame:
    """Inequality among all people of the surveyed economies per reporting year."""
    return welfare.global_inequality(_poverty(spark, root))


def shared_prosperity(spark: SparkSession, root: str) -> DataFrame:
    """Consumption growth of the poorest 40 percent next to everyone's, between comparable surveys."""
    return welfare.shared_prosperity(_poverty(spark, root))


def global_poverty(spark: SparkSession, root: str) -> DataFrame:
    """Poverty of every region and the world for every year, surveys lined up to the same years."""
    return welfare.global_poverty(_poverty(spark, root), _d(spark, root).country_dimension())


def poverty_change_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Changes in poverty between surveys, split into growth and redistribution."""
    return welfare.poverty_change_decomposition(_poverty(spark, root))


def regional_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator per region and year, combined as its metadata says."""
    raw = wh.RawExports(spark, root)
    countries = wh.Derived(raw).country_dimension()
    return ia.regional_aggregates(raw.indicator_series(), raw.series_meta(), raw.poverty_estimates(), countries)


def survey_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Estimate rows that revise the first-delivered row of their survey and line."""
    return sa.survey_revision_diff(wh.RawExports(spark, root).poverty_in_order())
