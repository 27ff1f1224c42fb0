"""A tiny worked example whose answers are computed by hand.

Every name, code and value is made up for the test.
"""

import pytest

from builders import write_poverty, write_series
from povlens import jobs
from povlens.plans.warehouse import Derived, RawExports

LAC = "Latin America & Caribbean"
N = None


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    series = [
        ("Alpha", "AAA", "GDP", "NY.GDP.MKTP.CD", 100.0, 110.0, N, 150.0),
        ("Alpha", "AAA", "Unemployment", "SL.UEM.TOTL.NE.ZS", N, 8.0, N, N),
        ("Alpha", "AAA", "Health spending", "SH.XPD.CHEX.GD.ZS", 7.0, 8.0, N, 11.0),
        ("Alpha", "AAA", "Education spending", "SE.XPD.TOTL.GD.ZS", N, 5.0, N, N),
        ("Alpha", "AAA", "Women in labor force", "SL.TLF.TOTL.FE.ZS", N, N, N, 43.0),
        ("Beta", "BBB", "GDP", "NY.GDP.MKTP.CD", N, 30.0, N, 50.0),
        ("Beta", "BBB", "Health spending", "SH.XPD.CHEX.GD.ZS", N, 9.0, N, 8.5),
        ("Beta", "BBB", "Women in labor force", "SL.TLF.TOTL.FE.ZS", N, N, N, 41.0),
        ("Gamma", "CCC", "GDP", "NY.GDP.MKTP.CD", N, N, N, 10.0),
        ("World", "ZZZ", "GDP", "NY.GDP.MKTP.CD", 900.0, 910.0, 930.0, 950.0),
        ("Alpha", "AAA", "Not in the catalog", "XX.NOT.LISTED", 1.0, 1.0, 1.0, 1.0),
    ]
    write_series(spark, folder, series)
    surveys = [
        dict(region_code="LAC", region_name=LAC, country_code="AAA", country_name="Alpha", survey_year=2011.0,
             survey_acronym="HS1", gini=0.50, decile1=0.01, decile10=0.40),
        dict(region_code="LAC", region_name=LAC, country_code="AAA", country_name="Alpha (old)", survey_year=2011.75,
             survey_acronym="HS1", gini=0.60, decile1=0.03, decile10=0.44),
        dict(region_code="LAC", region_name=LAC, country_code="BBB", country_name="Beta, Rep.", survey_year=2015.0,
             survey_acronym="HS2", gini=0.40, decile1=0.02, decile10=0.30),
        dict(region_code="SSA", region_name="Sub-Saharan Africa", country_code="CCC", country_name="Gamma",
             survey_year=2011.0, survey_acronym=None, gini=0.45, decile1=0.02, decile10=0.38),
        dict(region_code="OHI", region_name="Other high income", country_code="DDD", country_name="Delta",
             survey_year=2015.0, survey_acronym="HS3", gini=0.30, decile1=0.0, decile10=0.25),
    ]
    write_poverty(spark, folder, surveys)
    return folder


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_long_and_in_scope_counts(spark, root):
    assert jobs.indicators_long(spark, root).count() == 40
    assert jobs.indicators_in_scope(spark, root).count() == 36


def test_dimensions_keep_first_rows(spark, root):
    assert jobs.region_dimension(spark, root).count() == 3
    countries = {r.country_code: r.country_name for r in jobs.country_dimension(spark, root).collect()}
    assert countries == {"AAA": "Alpha", "BBB": "Beta, Rep.", "CCC": "Gamma", "DDD": "Delta"}
    assert jobs.decile(spark, root).count() == 50


def test_country_indicators(spark, root):
    ci = jobs.country_indicators(spark, root)
    assert len(ci.columns) == 39
    keys = rows(ci.select("country_code", "year"), "country_code", "year")
    assert keys == [("AAA", 2010), ("AAA", 2011), ("AAA", 2015), ("BBB", 2011), ("BBB", 2015), ("CCC", 2015)]
    aaa = ci.where("country_code = 'AAA' AND year = 2011").first()
    assert aaa["expenditure"] == 5 and aaa["expenditure_health"] == 8
    assert aaa["region_name"] == LAC and aaa["country_name"] == "Alpha"


def test_poverty_surveys(spark, root):
    ps = jobs.poverty_surveys(spark, root)
    assert len(ps.columns) == 30 and ps.count() == 5
    aaa = ps.where("country_code = 'AAA'").collect()
    assert [r.survey_year for r in aaa] == [2011, 2011]
    for r in aaa:
        assert r.decile1 == pytest.approx(0.02) and r.decile10 == pytest.approx(0.42)
        assert r.reporting_pop == 1000
    ccc = ps.where("country_code = 'CCC'").first()
    assert ccc.decile1 is None and ccc.decile10 is None


def test_regional_gdp_unemployment(spark, root):
    got = rows(jobs.regional_gdp_unemployment(spark, root))
    assert got == [(LAC, 2011, 70.0, 8.0), (LAC, 2015, 100.0, None)]


def test_regional_inequality_weights_by_indicator_rows(spark, root):
    got = rows(jobs.regional_inequality(spark, root))
    assert [r[0] for r in got] == [LAC, "Sub-Saharan Africa"]
    assert got[0][1] == pytest.approx(0.5125) and got[1][1] == pytest.approx(0.45)
    assert got[0][2] == pytest.approx(2.0) and got[1][2] == pytest.approx(2.0)
    plain = {r[0]: r[2] for r in rows(jobs.plain_regional_inequality(spark, root))}
    assert plain[LAC] == pytest.approx(0.5)


def test_health_spending_increases(spark, root):
    got = [(r[0], r[1], round(r[4], 6)) for r in rows(jobs.health_spending_increases(spark, root))]
    assert got == [("Alpha", 2015, 3.0), ("Alpha", 2011, 1.0), ("Beta, Rep.", 2015, -0.5)]


def test_decile_ratio(spark, root):
    got = [(r[0], round(r[3], 6)) for r in rows(jobs.decile_ratio(spark, root))]
    assert got == [("Alpha", 21.0), ("Alpha", 21.0), ("Beta, Rep.", 15.0)]


def test_regional_statistics_and_profile(spark, root):
    stats = {r[0]: tuple(r[1:]) for r in rows(jobs.regional_statistics(spark, root))}
    assert stats[LAC] == (2, 100.0, 100.0, 41.0, 43.0)
    assert stats["Sub-Saharan Africa"] == (1, 10.0, 10.0, None, None)
    prof = {r.column_name: r for r in jobs.regional_profile(spark, root).collect()}
    assert len(prof) == 6 and all(r["count"] == 2 for r in prof.values())
    g = prof["avg_gdp"]
    assert (float(g["min"]), float(g["max"]), g["avg"]) == (10.0, 100.0, 55.0)
    assert (g.q25, g.q50, g.q75) == (32.5, 55.0, 77.5)
    assert prof["min_female_labor_force"].null_percentage == 50.0
    assert prof["region_name"].avg is None


def test_first_seen_follows_file_then_row_order(spark, tmp_path):
    """Two made-up export files: names in the first file (by path) win, whatever
    order the rows sit in later files or shuffles."""
    import os

    from builders import poverty_rows
    from povlens.catalog import POVERTY_ESTIMATES_SCHEMA

    import shutil

    folder = tmp_path / "poverty_estimates.parquet"
    folder.mkdir()
    part_a = [dict(region_code="R1", region_name="North ", country_code="AAA", country_name="Alpha", survey_year=2011.0)]
    part_b = [
        dict(region_code="R1", region_name="NORTH", country_code="AAA", country_name="Alpha (former)", survey_year=2012.0),
        dict(region_code="R2", region_name=None, country_code="BBB", country_name=None, survey_year=2012.0),
        dict(region_code="R2", region_name="South", country_code="BBB", country_name="Beta", survey_year=2013.0),
    ]
    for name, part in (("part-b", part_b), ("part-a", part_a)):
        staging = tmp_path / f"staging-{name}"
        spark.createDataFrame(poverty_rows(part), POVERTY_ESTIMATES_SCHEMA).coalesce(1).write.parquet(str(staging))
        written = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        shutil.copy(staging / written, folder / f"{name}.parquet")
    root = str(tmp_path)
    assert sorted(os.listdir(folder)) == ["part-a.parquet", "part-b.parquet"]
    regions = {r.region_code: r.region_name for r in jobs.region_dimension(spark, root).collect()}
    countries = {r.country_code: r.country_name for r in jobs.country_dimension(spark, root).collect()}
    assert regions == {"R1": "North ", "R2": None}
    assert countries == {"AAA": "Alpha", "BBB": None}
