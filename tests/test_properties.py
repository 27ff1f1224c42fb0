"""Properties that hold for any input: partitioning never changes an answer,
and reshaping round-trips."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oracle import compare
from povlens import jobs
from povlens.operators.reshape import pivot_mean, unpivot

STABLE = [
    "country_indicators",
    "poverty_surveys",
    "regional_inequality",
    "region_dimension",
    "country_dimension",
    "late_revision_report",
    "survey_exact_duplicates",
    "indicator_changes",
    "line_at_headcount",
]


@pytest.mark.parametrize("name", STABLE)
def test_answers_do_not_depend_on_partition_count(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("odd tables absent")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in getattr(jobs, name)(spark, root).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare(results[0], results[1]) is None


cells = st.dictionaries(
    keys=st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["y1", "y2", "y3"])),
    values=st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    min_size=1,
    max_size=9,
)


@settings(max_examples=15, deadline=None)
@given(cells)
def test_pivot_undoes_unpivot_for_unique_cells(spark, cell_values):
    keys = sorted({k for k, _ in cell_values})
    cols = ["y1", "y2", "y3"]
    rows = [(k, *[cell_values.get((k, c)) for c in cols]) for k in keys]
    wide = spark.createDataFrame(rows, "k string, y1 double, y2 double, y3 double")
    long = unpivot(wide, ["k"], "col", "v")
    back = pivot_mean(long, ["k"], "col", "v", cols)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)
