"""Physical plan shapes: everything stays in JVM expressions, filters and
column pruning reach the Parquet scans, and top-k never sorts globally."""

import contextlib
import io
import os

import pytest

from povlens import jobs

BATCH_JOBS = [
    n
    for n in dir(jobs)
    if callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == "povlens.jobs"
    and not n.startswith("_")
    and n not in {
        "build_warehouse", "indicator_csv_export", "partitioned_indicator_store", "revision_stream_latest",
        "revisions_per_day_stream", "survey_stream_ingest", "country_clusters", "headcount_model",
    }
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_catalog_filter_is_pushed_into_scan(spark, root):
    plan = plan_of(jobs.indicators_long(spark, root))
    assert "PushedFilters: [In(indicator_code" in plan


def test_dropped_columns_are_never_read(spark, root):
    plan = plan_of(jobs.decile_ratio(spark, root))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("watts" in s or "polarization" in s for s in scans)


@pytest.mark.parametrize("name", ["decile_ratio", "health_spending_increases", "gdp_growth_top"])
def test_top_k_is_bounded(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert "TakeOrderedAndProject" in plan


def test_wide_table_needs_one_aggregation_shuffle(spark, root):
    plan = plan_of(jobs.country_indicators(spark, root))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(year" in line]
    assert len(shuffles) == 1, shuffles


def test_surveys_are_reduced_per_economy_before_joining_weights(spark, root):
    plan = plan_of(jobs.regional_inequality(spark, root))
    assert "partial_sum(gini" in plan and "partial_count(gini" in plan


def test_duplicate_search_shuffles_hashes_first(spark, root):
    plan = plan_of(jobs.survey_exact_duplicates(spark, root))
    assert "xxhash64" in plan and "LeftSemi" in plan


def test_duplicate_cells_unpivot_only_repeated_rows(spark, root):
    tree = plan_of(jobs.indicator_duplicate_cells(spark, root)).split("\n\n")[0]
    # Parents print above children: the unpivot (Expand) consumes the semi-join's output.
    assert tree.index("Expand") < tree.index("LeftSemi")


def test_first_seen_uses_aggregation_not_window(spark, root):
    for name in ("region_dimension", "country_dimension"):
        plan = plan_of(getattr(jobs, name)(spark, root))
        assert "Window" not in plan and "partial_min_by" in plan, name
