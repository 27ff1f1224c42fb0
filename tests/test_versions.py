"""Stored tables that change over together. All rows are made up."""

import threading

import pytest
from pyspark.sql import functions as F

from povlens import jobs
from povlens.plans import versions


def tables(spark, build):
    return {name: spark.range(5).select("id", F.lit(build).alias("build")) for name in ("a", "b", "c")}


def builds(opened):
    return {r["build"] for table in opened.values() for r in table.collect()}


def test_readers_never_mix_versions(spark, tmp_path):
    root = str(tmp_path)
    assert versions.open_version(spark, root) == {} and versions.list_versions(spark, root).count() == 0
    versions.publish(spark, root, tables(spark, 1))
    began = versions.open_version(spark, root)
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            opened = versions.open_version(spark, root)
            seen.append((set(opened), len(builds(opened))))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for build in (2, 3, 4):
            versions.publish(spark, root, tables(spark, build))
    finally:
        done.set()
        reader.join()
    assert set(map(lambda s: (frozenset(s[0]), s[1]), seen)) == {(frozenset("abc"), 1)}
    assert builds(began) == {1} and builds(versions.open_version(spark, root)) == {4}


def test_failed_builds_change_nothing_and_versions_return(spark, tmp_path):
    root = str(tmp_path)
    for build in (1, 2):
        assert versions.publish(spark, root, tables(spark, build)) == build
    broken = tables(spark, 3)
    broken["b"] = broken["b"].withColumn("build", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up"):
        versions.publish(spark, root, broken)
    assert builds(versions.open_version(spark, root)) == {2}
    versions.restore(spark, root, 1)
    assert builds(versions.open_version(spark, root)) == {1} and builds(versions.open_version(spark, root, 2)) == {2}
    listed = {(r["version"], r["table_name"]): (r["row_count"], r["filled"], r["current"]) for r in versions.list_versions(spark, root).collect()}
    assert listed == {(v, t): (5, 10, v == 1) for v in (1, 2) for t in "abc"}
    text = "WITH both AS (SELECT * FROM a JOIN b USING (id)) SELECT count(*) AS n FROM both"
    assert versions.sql_on_version(spark, root, text).first()["n"] == 5
    with pytest.raises(ValueError, match="no version 9"):
        versions.restore(spark, root, 9)


def test_answers_and_preview_come_from_the_stored_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    answers = jobs.warehouse_answers(spark, root)
    assert "indicator_series" not in answers._jdf.queryExecution().optimizedPlan().toString()
    found = answers.collect()
    cells = {(r["question"], r["position"], r["column_name"]): (r["text_value"], r["number_value"]) for r in found}
    assert len(cells) == len(found)
    filled = False
    for question in ("regional_gdp_unemployment", "regional_inequality", "health_spending_increases", "decile_ratio"):
        expected = getattr(jobs, question)(spark, root).collect()
        filled = filled or bool(expected)
        for position, row in enumerate(expected, 1):
            for name, value in row.asDict().items():
                text, number = cells.pop((question, position, name))
                assert text == value if isinstance(value, str) else (text, number) == (None, None if value is None else pytest.approx(value))
    assert filled
    expected = jobs.regional_statistics(spark, root)
    low = {c: expected.agg(F.min(c)).first()[0] for c in expected.columns}
    for position, name in enumerate(expected.columns, 1):
        assert cells["regional_profile", position, "column_name"] == (name, None)
        assert cells["regional_profile", position, "min"] == ((low[name], None) if name == "region_name" else (None, pytest.approx(low[name])))
    assert {question for question, _, _ in cells} == {"regional_profile"}

    shown = jobs.warehouse_preview(spark, root).where("table_name = 'country_indicators' and column_name in ('year', 'country_code')").collect()
    first = jobs.country_indicators(spark, root).orderBy("year", "country_code").limit(5).collect()
    value = {(r["position"], r["column_name"]): r["text_value"] or r["number_value"] for r in shown}
    assert value == {(i, c): r[c] for i, r in enumerate(first, 1) for c in ("year", "country_code")}
