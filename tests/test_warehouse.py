"""Stored tables, CSV export, year-partitioned store, CSV loading and schema checks."""

import os

import pytest
from pyspark.sql import functions as F

from povlens import jobs
from povlens.plans import surveys
from povlens.plans import warehouse as wh
from povlens.sources.io import read_csv, write_csv
from povlens.sources.validation import SchemaMismatchError, assert_raw_schemas, raw_schema_problems


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return wh.RawExports(spark, os.path.join(data_dir, "sf0.001"))


def test_build_twice_replaces_tables(spark, raw, tmp_path):
    out = str(tmp_path / "build")
    first = {r.table_name: (r.row_count, r.column_count) for r in wh.build_warehouse(spark, raw, out, "povtest").collect()}
    second = {r.table_name: (r.row_count, r.column_count) for r in wh.build_warehouse(spark, raw, out, "povtest").collect()}
    assert first == second
    assert {k: v[1] for k, v in first.items()} == {"country_indicators": 39, "poverty_surveys": 30, "region": 2}
    assert first["poverty_surveys"][0] == raw.poverty_estimates().count()
    assert spark.table("povtest.region").count() == first["region"][0]


def test_build_stops_on_missing_column(spark, raw, tmp_path):
    broken = wh.RawExports(spark, str(tmp_path))
    raw.poverty_estimates().drop("gini").write.parquet(str(tmp_path / "poverty_estimates.parquet"))
    raw.indicator_series().write.parquet(str(tmp_path / "indicator_series.parquet"))
    with pytest.raises(SchemaMismatchError):
        wh.build_warehouse(spark, broken, str(tmp_path / "out"))


def test_schema_problems_report(spark, raw):
    assert raw_schema_problems(spark, raw.poverty_estimates(), raw.indicator_series()).count() == 0
    poverty = raw.poverty_estimates().drop("gini").withColumn("survey_year", F.col("survey_year").cast("string"))
    poverty = poverty.withColumn("extra_note", F.lit("x"))
    problems = {(r.column_name, r.problem) for r in raw_schema_problems(spark, poverty, raw.indicator_series()).collect()}
    assert problems == {("gini", "missing"), ("survey_year", "type"), ("extra_note", "extra")}
    with pytest.raises(SchemaMismatchError):
        assert_raw_schemas(poverty, raw.indicator_series())


def test_csv_export_reads_back_identically(spark, raw, tmp_path):
    tables = wh.entity_tables(wh.Derived(raw))
    counts = {r.table_name: r.row_count for r in wh.export_csv(spark, tables, str(tmp_path)).collect()}
    for name, df in tables.items():
        assert counts[name] == df.count()
        back = read_csv(spark, str(tmp_path / name), df.schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_large_decile_table_is_sorted_in_many_ranges(spark, raw, monkeypatch):
    monkeypatch.setattr(surveys, "ROWS_SORTED", 500)
    table = surveys.decile(surveys.surveys_clean(raw.poverty_estimates()))
    ordered = surveys.decile_for_export(table)
    parts = [r["n"] for r in ordered.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(parts) == table.count() and max(parts) < 2000
    numbers = [int(r["name"].removeprefix("decile")) for r in ordered.collect()]
    assert numbers == sorted(numbers)


def test_survey_rows_are_not_sorted_to_join_their_means(spark, raw):
    d = wh.Derived(raw)
    joined = surveys.poverty_surveys(d.surveys_clean(), F.broadcast(d.country_dimension()), F.broadcast(d.region_dimension()))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up names exercising commas, quotes, line breaks, padding and NULLs.
    rows = [("Côte, d'Ivoire", 1.5), ('He said "hi"', None), ("two\nlines", 2.0), ("  padded  ", 3.0), (None, 4.0), ("", 5.0)]
    df = spark.createDataFrame(rows, "name string, v double")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_quoted_csv_has_quotes_around_every_field(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b,c", 2)], "name string, n int").coalesce(1)
    write_csv(df, str(tmp_path / "t"), quote_all=True)
    lines = [line for f in (tmp_path / "t").glob("*.csv") for line in f.read_text().splitlines()]
    assert lines[:2] == ['"name","n"', '"a","1"'] and lines[2] == '"b,c","2"'
    assert sorted(read_csv(spark, str(tmp_path / "t"), df.schema).collect()) == sorted(df.collect())


def test_partitioned_store(spark, raw, tmp_path):
    ci = wh.Derived(raw).country_indicators()
    path = str(tmp_path / "by_year")
    counts = {r.year: r.row_count for r in wh.store_partitioned_by_year(ci, path).collect()}
    assert counts == {r.year: r["count"] for r in ci.groupBy("year").count().collect()}
    back = wh.read_partitioned_indicators(spark, path)
    assert back.columns == ci.columns and dict(back.dtypes)["year"] == "int"
    assert back.exceptAll(ci).count() == 0 and ci.exceptAll(back).count() == 0
    one = wh.read_partitioned_indicators(spark, path, 2015)
    assert one.exceptAll(ci.where("year = 2015")).count() == 0
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain(mode="formatted")
    import re

    assert re.search(r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = 2015\)\]", buf.getvalue())


def test_quarantine_build_keeps_bad_rows_out(spark, raw, tmp_path):
    # Made-up damage: two rows lose their survey year, one its population.
    poverty = raw.poverty_estimates()
    first = poverty.limit(3).collect()
    damaged = spark.createDataFrame(
        [r.asDict() | {"survey_year": None} for r in first[:2]] + [first[2].asDict() | {"reporting_pop": None}],
        poverty.schema,
    )
    folder = tmp_path / "raw"
    poverty.unionByName(damaged).write.parquet(str(folder / "poverty_estimates.parquet"))
    raw.indicator_series().write.parquet(str(folder / "indicator_series.parquet"))
    broken = wh.RawExports(spark, str(folder))
    with pytest.raises(Exception):
        wh.build_tables(spark, broken, str(tmp_path / "strict"))
    paths = wh.build_tables(spark, broken, str(tmp_path / "lenient"), quarantine=True)
    assert spark.read.parquet(paths["surveys_clean"]).count() == poverty.count()
    reasons = spark.read.parquet(paths["survey_quarantine"]).groupBy("reason").count().collect()
    counts = {r.reason: r["count"] for r in reasons}
    assert counts["null_year"] == 2 and counts["null_pop"] == 1


def test_stored_tables_answer_sql_and_survive_a_failed_build(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    text = "SELECT region_code, region_name FROM region"
    want = sorted(map(tuple, jobs.region_dimension(spark, root).select("region_code", "region_name").collect()), key=str)
    jobs.build_warehouse(spark, root).collect()
    assert sorted(map(tuple, jobs.adhoc_sql_over_warehouse(spark, root, text).collect()), key=str) == want
    shapes = sorted(map(tuple, jobs.build_warehouse(spark, root).collect()))

    def fail(*_):
        raise ValueError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(wh.sv, "poverty_surveys", fail)
        with pytest.raises(ValueError):
            jobs.build_warehouse(spark, root)
    assert sorted(map(tuple, wh.stored_table_shapes(spark, list(wh.STORED_TABLES)).collect())) == shapes


def test_country_indicators_read_the_survey_table_once(spark, data_dir):
    derived = wh.Derived(wh.RawExports(spark, f"{data_dir}/sf0.001"))
    scans = lambda df: df._jdf.queryExecution().executedPlan().toString().count("poverty_estimates")
    assert scans(derived.country_indicators()) == 0 and scans(derived.poverty_surveys()) <= 2
    assert "SortAggregate" not in wh.sv.places(derived.raw.poverty_in_order())._jdf.queryExecution().executedPlan().toString()
