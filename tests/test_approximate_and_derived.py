"""Answers that are approximate, model-based or computed a non-obvious way,
checked against brute force on the small tables."""

import os

import pytest
from pyspark.sql import functions as F

from povlens import jobs
from povlens.plans import revisions as rv
from povlens.plans.warehouse import Derived, RawExports


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_economies_within_five_percent(spark, root):
    approx = jobs.approx_economies_per_indicator(spark, root)
    exact = jobs.indicator_coverage(spark, root).select("indicator_code", "year", "economies")
    joined = exact.join(approx, ["indicator_code", "year"], "full")
    assert joined.where("economies IS NULL OR approx_economies IS NULL").count() == 0
    assert joined.where("approx_economies < 1 OR abs(approx_economies - economies) > 0.05 * economies").count() == 0


def test_approx_median_has_bounded_rank_error(spark, root):
    ci = Derived(RawExports(spark, root)).country_indicators().where("gdp IS NOT NULL")
    approx = jobs.approx_median_gdp_by_region_year(spark, root)
    ranked = ci.join(approx, ["region_name", "year"]).groupBy("region_name", "year", "economies", "approx_median_gdp").agg(
        F.sum(F.when(F.col("gdp") < F.col("approx_median_gdp"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("gdp") == F.col("approx_median_gdp"), 1).otherwise(0)).alias("equal"),
    )
    for r in ranked.collect():
        n = r.economies
        tol = max(1.0, 0.01 * n)
        assert r.equal >= 1
        lo, hi = r.below + 1, r.below + r.equal
        assert lo - tol <= n / 2 + 1 and hi + tol >= n / 2, r


def test_approx_profile_bounds(spark, root):
    exact = {r.column_name: r for r in jobs.indicator_profile(spark, root).collect()}
    approx = {r.column_name: r for r in jobs.approx_indicator_profile(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a["count"], a.null_percentage, a["min"], a["max"]) == (e["count"], e.null_percentage, e["min"], e["max"])
        assert abs(a.approx_unique - e.approx_unique) <= 0.05 * e.approx_unique
        if e.avg is not None:
            assert a.avg == pytest.approx(e.avg, rel=1e-9)


def test_late_report_is_independent_of_block_size(spark, root):
    ordered = RawExports(spark, root).revisions_in_order()
    one_block = {tuple(r) for r in rv.late_revision_report(ordered).collect()}
    many_blocks = {tuple(r) for r in rv.late_revision_report(ordered, block_rows=37).collect()}
    assert one_block == many_blocks and len(one_block) > 0


def test_interpolation_fills_only_inside_spans(spark, root):
    out = jobs.interpolate_missing_years(spark, root)
    spans = out.groupBy("country_code", "indicator_code").agg(
        F.count("*").alias("n"), (F.max("year") - F.min("year") + 1).alias("span"),
        F.min(F.col("interpolated").cast("int")).alias("first_flag"),
    )
    assert spans.where("n != span").count() == 0


def test_clusters_cover_every_surveyed_economy(spark, root):
    clusters = jobs.country_clusters(spark, root)
    ci = Derived(RawExports(spark, root)).country_indicators()
    assert clusters.count() == ci.select("country_code").distinct().count()
    assert clusters.where("cluster IS NULL").count() == 0
